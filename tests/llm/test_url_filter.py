"""URL verdicts on addresses made up for the test."""

import random

from biograph.llm.url_filter import fit_url_filter, judge_urls

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}


def judged(spark, urls, model=None):
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, host string")
    return [(r.host, r.path, r.rule, r.verdict)
            for r in judge_urls(df, RULES, model).orderBy("page_id").collect()]


def test_host_path_and_longest_rule(spark):
    assert judged(spark, [
        "https://WWW.Example.ORG/es/a?b#c", "http://example.org/en/12", "http://example.org/en/2",
        "http://notexample.org/es/", "http://org/", "x://a.com?u=http://b.org/", "no address", None, "",
        "http://example.org", "http://torg/a\nb", "://h/" + "p" * 50_000]) == [
        ("www.example.org", "/es/a", "example.org/es/", "block"),
        ("example.org", "/en/12", "example.org/en/1", "block"),
        ("example.org", "/en/2", "org/", "allow"), ("notexample.org", "/es/", "org/", "allow"),
        ("org", "/", "org/", "allow"), ("a.com", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("example.org", "", None, "allow"),
        ("torg", "/a\nb", None, "allow"), ("h", "/" + "p" * 50_000, None, "allow")]


def test_learned_verdicts_hold_for_unseen_addresses(spark):
    rng = random.Random(0)

    def url(bad):
        name = "".join(rng.choices("abcdefghij", k=8))
        return f"http://{name}.net/{'casino-win' if bad else 'garden-notes'}/{rng.randrange(10**6)}"

    rows = [(url(i % 3 == 0), int(i % 3 != 0)) for i in range(300)] + [(None, None), ("http://x", None)]
    model = fit_url_filter(spark.createDataFrame(rows, "url string, allowed int"))
    verdicts = [v for *_, v in judged(spark, [url(i % 2 == 0) for i in range(100)], model)]
    assert verdicts == ["block", "allow"] * 50


def test_one_label_alone_teaches_nothing(spark):
    rows = spark.createDataFrame([("http://a", 1), (None, 1)], "url string, allowed int")
    assert fit_url_filter(rows) is None
    assert fit_url_filter(rows.limit(0)) is None
    assert judge_urls(rows.limit(0), RULES, None).count() == 0


def test_other_columns_survive_whatever_their_names(spark):
    rows = [(f"http://{'bad' if i % 2 else 'fine'}.net/{i}", i % 2, 7, 8, 9, 10) for i in range(20)]
    df = spark.createDataFrame(rows, "url string, allowed int, _ngrams int, _hashed int, _margin int, _allowed int")
    got = judge_urls(df, RULES, fit_url_filter(df)).collect()
    assert len(got) == 20
    assert {(r["_ngrams"], r["_hashed"], r["_margin"], r["_allowed"]) for r in got} == {(7, 8, 9, 10)}
