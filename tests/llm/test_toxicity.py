"""Toxicity scores on texts made up for the test."""

import random

import pytest

from biograph.llm.toxicity import LexiconMatcher, fit_toxicity, score_toxicity


def distance_one(word, term):
    """Whether one letter, not the first, wrong, missing or added turns one into the other."""
    letters = set(word + term)
    near = {term[:i] + term[i + 1:] for i in range(1, len(term))}
    near |= {term[:i] + c + term[i + 1:] for i in range(1, len(term)) for c in letters}
    near |= {term[:i] + c + term[i:] for i in range(1, len(term) + 1) for c in letters}
    return word in near


def test_automaton_accepts_what_one_edit_reaches():
    terms = {"zorbling": 2.0, "zorblat": 3.0, "snud": 1.0}
    matcher = LexiconMatcher(terms, {})
    rng = random.Random(4)
    for _ in range(3000):
        word = list(rng.choice([*terms]))
        for _ in range(rng.randrange(3)):
            i = rng.randrange(len(word))
            word[i:i + rng.randrange(2)] = rng.choice(["", "o", "b", "z"])
        word = "".join(word) or "x"
        near = [w for t, w in terms.items() if len(t) > 5 and distance_one(word, t)]
        expected = (terms[word], False) if word in terms else (max(near), True) if near else None
        assert matcher.hits[word] == expected, word


@pytest.fixture(scope="module")
def texts():
    """(id, text, label): toxic texts hold one of a few invented insults."""
    rng = random.Random(1)
    plain = ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(300)]
    rows = []
    for i in range(1200):
        words = rng.choices(plain, k=rng.randrange(10, 60))
        toxic = i % 5 == 0
        if toxic:
            words[3:3] = ["you", rng.choice(["zorbling", "snudface", "wugbrain"])]
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_texts_and_odd_rows(spark, texts):
    df = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = fit_toxicity(df.where("doc_id % 4 <> 2"))
    scores = {r.doc_id: r.toxicity for r in score_toxicity(df, model).collect()}
    held_out = [(scores[i] >= 0.3, bool(y)) for i, _, y in texts if i % 4 == 2]
    assert sum(p == y for p, y in held_out) >= 0.98 * len(held_out)
    assert model.score("you zorblinq") > model.score("you friend")
    assert model.score("they said \"zorbling\" once") < model.score("you zorbling")
    assert model.score("they said \"zorblinq\" once") < model.score("you zorblinq")
    odd = spark.createDataFrame([(1, None, 9), (2, "", 9), (3, "fine words " * 100_000, 9)],
                                "doc_id long, text string, toxicity int")
    assert all(0 <= r.toxicity < 0.3 for r in score_toxicity(odd, model).collect())
    assert score_toxicity(odd.limit(0), model).count() == 0


def test_without_labels_the_general_list_decides(spark):
    model = fit_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert model.score("you stupid idiot, you moron") > 0.3 > model.score("a good day")


def test_disguised_and_short_terms(spark, texts):
    # Insults and their misspellings are made up or put together for the test.
    matcher = LexiconMatcher({"idiot": 2.0, "loser": 3.0, "505": 1.0}, {"snudf": 4.0},
                             frozenset({"lower", "snuffed"}))
    assert {w: matcher.hits[w] for w in ("idi0t", "1d10t", "idoit", "idiott", "lozer", "lower", "5nudface",
                                         "snutface", "snuffed", "10532", "505", "sos")} == {
        "idi0t": (2.0, False), "1d10t": (2.0, False), "idoit": None, "idiott": (2.0, True),
        "lozer": (3.0, True), "lower": None, "5nudface": (4.0, False), "snutface": (4.0, True),
        "snuffed": None, "10532": None, "505": (1.0, False), "sos": None}
    model = fit_toxicity(spark.createDataFrame(texts, "doc_id long, text string, toxic int"))
    for text in ("what an idi0t and a m0ron", "you tr@sh"):
        assert model.score(text) >= 0.3 > model.score("a lower crown and food")
