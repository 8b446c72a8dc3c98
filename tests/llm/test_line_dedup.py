"""Repeated line windows against a brute-force version."""

import numpy as np

from biograph.llm.line_dedup import remove_repeated_lines


def plain(rows):
    """(doc, text) with unique ids -> deduplicated texts, by a single pass."""
    seen, out = set(), {}
    for doc, text in sorted(rows):
        lines = text.split("\n")
        solid = [i for i, x in enumerate(lines) if x.strip()]
        gone = set()
        for k in range(max(len(solid) - 2, min(len(solid), 1))):
            at = solid[k:k + 3]
            window = tuple(lines[i].strip() for i in at)
            if window in seen:
                gone.update(range(at[0], at[-1] + 1))
            seen.add(window)
        out[doc] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


def test_random_documents_match_single_pass(spark):
    rng = np.random.default_rng(1)
    words = ["", " ", "a", "b", "c", " d", "e ", "f", "g"]  # few lines, so that many repeat
    rows = [(int(i), "\n".join(words[k] for k in rng.integers(0, 9, rng.integers(1, 30))))
            for i in range(150)]
    got = {r.doc_id: r for r in remove_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {k: r.text for k, r in got.items()} == plain(rows)
    for doc, text in rows:
        gone = sum(s.last - s.first + 1 for s in got[doc].spans_removed)
        assert got[doc].lines_removed == gone
        assert len(text.split("\n")) - gone == (len(got[doc].text.split("\n"))
                                                if gone < len(text.split("\n")) else 0)


def test_odd_rows(spark):
    passage = "first line\nsecond line\nthird line"
    rows = [(2, passage, 1), (2, passage, 1), (4, f"x\n{passage}\ny", 2), (5, None, 3), (6, "", 4),
            (7, "first line\nsecond line", 5), (None, passage, 6), (9, "z\n" * 30000 + "end", 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lines_removed int")
    out = remove_repeated_lines(df)
    assert out.columns == ["doc_id", "text", "lines_removed", "spans_removed"]
    got = sorted(((r.doc_id or 0, r.text) for r in out.collect()), key=repr)
    assert got == sorted([(0, passage), (2, ""), (2, ""), (4, "x\ny"), (5, None), (6, ""),
                          (7, rows[5][1]), (9, "z\nend")], key=repr)
    assert remove_repeated_lines(df.limit(0)).count() == 0


def test_copies_of_one_and_two_lines(spark):
    rows = [(1, "one long line"), (2, " one long line\n"), (3, "first\n\nsecond"), (4, "first\nsecond"),
            (5, "first\nsecond\nthird"), (6, "second"), (7, "first\nsecond\n\n")]
    got = {r.doc_id: (r.text, r.lines_removed) for r in remove_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {**{i: (t, 0) for i, t in rows}, 2: ("", 1), 4: ("", 2), 7: ("\n", 2)}
