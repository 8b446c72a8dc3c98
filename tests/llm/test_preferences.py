"""Preference formatting on conversations made up for the test."""

import random

from biograph.llm.preferences import format_preferences

TURNS = "array<struct<role:string,text:string>>"


def plain(turns):
    return "".join(f"<|{r or ''}|>\n{t or ''}\n" for r, t in turns)


def test_random_pairs_share_exactly_their_common_start(spark):
    rng = random.Random(3)
    turn = lambda: (rng.choice(["user", "assistant", "system", None]), rng.choice(["a", "b", "", None]))
    rows = []
    for i in range(300):
        start = [turn() for _ in range(rng.randrange(4))]
        rows.append((i, start + [turn() for _ in range(rng.randrange(3))],
                     start + [turn() for _ in range(rng.randrange(3))], "x"))
    df = spark.createDataFrame(rows, f"id int, chosen {TURNS}, rejected {TURNS}, _common string")
    got = {r.id: r for r in format_preferences(df).collect()}
    assert all(r["_common"] == "x" for r in got.values())
    for i, chosen, rejected, _ in rows:
        n = 0
        while n < min(len(chosen), len(rejected)) and chosen[n] == rejected[n]:
            n += 1
        assert got[i].prompt == plain(chosen[:n])
        for segments, turns in ((got[i].chosen, chosen), (got[i].rejected, rejected)):
            assert "".join(s.text for s in segments) == plain(turns[n:])
            assert [s.text for s in segments if s.learned] == [
                f"{t or ''}\n" for r, t in turns[n:] if r == "assistant"]


def test_null_equal_and_very_long_conversations(spark):
    long = [("user", "word " * 50_000), *[("assistant", "ok")] * 2000]
    rows = [(1, None, None), (2, [("user", "hi")], None), (3, long, long), (3, long, long)]
    df = spark.createDataFrame(rows, f"id int, chosen {TURNS}, rejected {TURNS}")
    got = sorted(format_preferences(df).collect(), key=lambda r: r.id)
    assert [(r.prompt, len(r.chosen), len(r.rejected)) for r in got] == [
        ("", 0, 0), ("", 2, 0), (plain(long), 0, 0), (plain(long), 0, 0)]
    assert format_preferences(df.limit(0)).count() == 0
