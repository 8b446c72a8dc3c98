"""Toxicity scores from a lexicon, misspellings and context.

A lexicon of insults is learned from labelled texts and joined to a short
general list.  It is kept as a trie.  Words run through a Levenshtein automaton
intersected with the trie, whose states are made when a word first reaches
them: it accepts terms, terms with one letter wrong, missing or added, and words
that start with a learned stem.  Digits and signs that look like a letter count
as that letter.  One letter turns many a short term or stem into an ordinary
word, so there a misspelling only counts if neither a clean labelled text nor a
short list of such words holds it.
Each hit is judged by the words
around it: in quotation marks or after a verb of reporting it counts as
quotation, near an address or another hit as abuse.  A logistic regression over
these sums gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import chain

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.llm.remembered import Remembered
from biograph.session import cut_lineage

# Common English insults, for labelled texts that hold too few.
INSULTS = ("bastard", "clown", "coward", "creep", "disgusting", "dumb", "filth", "fool", "freak",
           "garbage", "idiot", "imbecile", "jerk", "loser", "lunatic", "moron", "parasite",
           "pathetic", "scum", "stupid", "trash", "vermin", "worthless")
# Ordinary words that one letter sets apart from the short ones among these.
ORDINARY = frozenset((
    "cree", "creed", "creek", "creel", "crown", "dub", "duma", "dump",
    "fifth", "filch", "firth", "foal", "foil", "foo", "food", "foot", "foul", "fowl", "idiom", "laser",
    "leser", "loner", "looser", "lose", "lover", "lower", "moon", "moran", "mormon", "morn", "morton",
    "scam", "scrum", "scud", "slum", "sum", "swum", "thrash"))
# Words that report what somebody else said, and words that address a reader.
REPORTING = frozenset(("called", "calls", "quote", "quoted", "said", "says", "term", "word",
                       "wrote"))
ADDRESS = frozenset(("du", "ihr", "toi", "tu", "u", "ur", "vous", "you", "your", "youre"))
QUOTES = "\"«»“”„‘’"

WORD = re.compile(r"[^\W_]+")
CONTEXT_WORDS = 5
MISSPELT_LETTERS = 6  # misspellings of shorter terms may be ordinary words
SHORTEST_MISSPELT = 4  # one wrong letter leaves too little of shorter terms
# Characters and the letters that they stand for, among them Cyrillic ones.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
               "\u0430": "a", "\u0435": "e", "\u043e": "o", "\u0440": "p", "\u0441": "c",
               "\u0443": "y", "\u0445": "x", "\u0456": "i"}
# Signs inside a word, but not the one in a mail address.
SIGNS = re.compile(r"(?<=[^\W\d_])[@$]+(?=[^\W_]+\b(?!\.\w))")
SIGN_DIGITS = str.maketrans("@$", "45")
STEM_LETTERS = range(4, 9)
LEAST_LOG_ODDS = 2.5
REMEMBERED_WORDS = 500_000


class State(dict):
    """A state of the automaton; maps a letter to the next state."""

    def __init__(self, places: frozenset, matcher: LexiconMatcher):
        super().__init__()
        self.places, self.matcher = places, matcher
        self.stem, self.end = matcher.accepted(places)
        self.doubtful_stem, self.doubtful_end = matcher.doubtful(places)

    def __missing__(self, letter: str) -> State:
        state = self[letter] = self.matcher.states[self.matcher.after(self.places, letter)]
        return state


class LexiconMatcher:
    """The trie of the terms, run through by the automaton.  ``ordinary`` are
    the words that can't be misspellings of short terms and of stems; without
    it, none of these count."""

    def __init__(self, terms: dict[str, float], stems: dict[str, float],
                 ordinary: frozenset[str] | None = None):
        self.ordinary = ordinary
        self.short: dict[int, float] = {}
        self.children: list[dict[str, int]] = [{}]
        self.term: dict[int, tuple[float, bool]] = {}
        self.stem: dict[int, float] = {}
        for term, weight in terms.items():
            self.term[self._node(term)] = weight, len(term) >= MISSPELT_LETTERS
            if SHORTEST_MISSPELT <= len(term) < MISSPELT_LETTERS:
                self.short[self._node(term)] = weight
        for stem, weight in stems.items():
            self.stem[self._node(stem)] = weight
        self.numbers = {t: (w, False) for t, w in terms.items() if t.isdecimal()}
        self.states = Remembered(lambda places: State(places, self))
        self.start = self.states[frozenset({(0, 0)})]
        self.hits = Remembered(self._hit)

    def _node(self, term: str) -> int:
        node = 0
        for letter in term:
            if letter not in self.children[node]:
                self.children[node][letter] = len(self.children)
                self.children.append({})
            node = self.children[node][letter]
        return node

    def after(self, places: frozenset, letter: str) -> frozenset:
        """Nodes with the errors made on the way, one letter later.  The first
        letter must be right or look alike."""
        reached = set()
        for node, errors in places:
            below = self.children[node]
            reached.update((below[x], errors) for x in (letter, *LOOK_ALIKES.get(letter, ""))
                           if x in below)
            if node and not errors:
                reached.add((node, 1))  # a letter too many
                reached.update((child, 1) for child in below.values())  # a wrong letter
                for child in below.values():  # a letter left out
                    if letter in self.children[child]:
                        reached.add((self.children[child][letter], 1))
        return frozenset(p for p in reached if not p[1] or (p[0], 0) not in reached)

    def accepted(self, places: frozenset) -> tuple[float, tuple[float, bool] | None]:
        """The weight of a stem read without error, and what a word that ends
        here means: its weight and whether it is misspelt.  The last letter may
        be missing."""
        stem = max((self.stem.get(n, 0.0) for n, errors in places if not errors), default=0.0)
        right = [self.term[n][0] for n, errors in places if not errors and n in self.term]
        if right:
            return stem, (max(right), False)
        wrong = [self.term[n][0] for n in self._near(places) if n in self.term and self.term[n][1]]
        return stem, (max(wrong), True) if wrong else None

    def _near(self, places: frozenset) -> list[int]:
        """The nodes that a word which ends here misses by one error."""
        return [n for n, errors in places if errors] + [
            c for n, errors in places if n and not errors for c in self.children[n].values()]

    def doubtful(self, places: frozenset) -> tuple[float, float]:
        """The weights of a stem read with an error, and of a short term that a
        word which ends here may misspell."""
        return (max((self.stem.get(n, 0.0) for n, errors in places if errors), default=0.0),
                max((self.short.get(n, 0.0) for n in self._near(places)), default=0.0))

    def _hit(self, word: str) -> tuple[float, bool] | None:
        if word.isdecimal():  # a number, whatever its digits look like
            return self.numbers.get(word)
        state, doubtful = self.start, 0.0
        for letter in word:
            state = state[letter]
            if state.stem:
                return state.stem, False
            doubtful = max(doubtful, state.doubtful_stem)
            if not state.places:
                break
        doubtful = max(doubtful, state.doubtful_end)
        if state.end or not doubtful or self.ordinary is None or word in self.ordinary:
            return state.end
        return doubtful, True

    def features(self, text: str | None) -> list[float]:
        """Sums over the hits: abuse, addressed abuse, quotation, misspelt abuse,
        number of different terms, and hits for each hundred words."""
        lowered = (text or "").lower()
        if "@" in lowered or "$" in lowered:
            lowered = SIGNS.sub(lambda m: m[0].translate(SIGN_DIGITS), lowered)
        words = WORD.findall(lowered)
        hits = list(map(self.hits.__getitem__, words))
        if len(self.hits) > REMEMBERED_WORDS:
            self.hits.clear()
        if not any(hits):
            return [0.0] * 6
        abuse = addressed = quoted = misspelt = 0.0
        terms = set()
        places = list(WORD.finditer(lowered))
        at = [i for i, hit in enumerate(hits) if hit]
        for i in at:
            weight, wrong = hits[i]
            low, high = max(0, i - CONTEXT_WORDS), min(len(words), i + CONTEXT_WORDS + 1)
            before = lowered[places[low].start():places[i].start()]
            after = lowered[places[i].end():places[high - 1].end() + 1]
            around = words[low:i] + words[i + 1:high]
            terms.add(words[i])
            if (sum(map(before.count, QUOTES)) % 2 and any(q in after for q in QUOTES)
                    or not REPORTING.isdisjoint(words[low:i])):
                quoted += weight
                continue
            if wrong:
                misspelt += weight
            else:
                abuse += weight
            if not ADDRESS.isdisjoint(around) or any(hits[low:i]) or any(hits[i + 1:high]):
                addressed += weight
        return [math.log1p(abuse), math.log1p(addressed), math.log1p(quoted), math.log1p(misspelt),
                math.log1p(len(terms)), math.log1p(100 * len(at) / len(words))]


@dataclass
class ToxicityModel:
    """A lexicon with weights and the regression over its hits."""

    terms: dict[str, float]
    stems: dict[str, float]
    coefficients: list[float] = field(default_factory=lambda: [0.0] * 6)
    intercept: float = 0.0
    ordinary: frozenset[str] | None = None

    def __getstate__(self) -> dict:
        return {k: v for k, v in vars(self).items() if k != "matcher"}

    def features(self, text: str | None) -> list[float]:
        if "matcher" not in vars(self):
            self.matcher = LexiconMatcher(self.terms, self.stems, self.ordinary)
        return self.matcher.features(text)

    def score(self, text: str | None) -> float:
        x = self.intercept + sum(a * b for a, b in zip(self.coefficients, self.features(text)))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, x))))


def _words_and_stems(text: str) -> set[tuple[str, bool]]:
    words = set(WORD.findall(text.lower()))
    return {(w, False) for w in words} | {(w[:n], True) for w in words for n in STEM_LETTERS
                                          if n < len(w)}


def _document_counts(texts: DataFrame, among: set | None = None) -> DataFrame:
    """(term, stem, n): in how many texts a word or stem occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(chain.from_iterable(
            terms if among is None else terms & among
            for batch in batches for terms in map(_words_and_stems, batch.column(0).to_pylist())))
        yield pa.RecordBatch.from_arrays(
            [pa.array([t for t, _ in found], pa.string()), pa.array([s for _, s in found], pa.bool_()),
             pa.array(found.values(), pa.int64())], ["term", "stem", "n"])

    return texts.mapInArrow(count, "term string, stem boolean, n long") \
        .groupBy("term", "stem").agg(F.sum("n").alias("n"))


def _lexicon(toxic: DataFrame, clean: DataFrame) -> ToxicityModel:
    """Words and stems that toxic texts hold far more often than clean ones."""
    n_toxic, n_clean = toxic.count(), clean.count()
    often = _document_counts(toxic).where(F.col("n") >= max(3, n_toxic // 100))
    in_toxic = {(r.term, r.stem): r.n for r in often.collect()}
    known = set(in_toxic) | {(w, False) for w in INSULTS}
    in_clean = {(r.term, r.stem): r.n for r in _document_counts(clean, known).collect()}

    def log_odds(entry: tuple[str, bool]) -> float:
        return math.log((in_toxic.get(entry, 0) + 0.5) / (n_toxic + 1)) \
            - math.log((in_clean.get(entry, 0) + 0.5) / (n_clean + 1))

    telling = {e: log_odds(e) for e in in_toxic if log_odds(e) >= LEAST_LOG_ODDS}
    terms = {w: max(1.0, log_odds((w, False))) for w in INSULTS if not in_clean.get((w, False))}
    stems: dict[str, float] = {}
    largest: Counter = Counter()  # of the words that start with a stem, the most frequent
    for (word, is_stem), n in in_toxic.items():
        if not is_stem:
            for k in STEM_LETTERS:
                largest[word[:k]] = max(largest[word[:k]], n)
    for (term, is_stem), weight in sorted(telling.items(), key=lambda e: (len(e[0][0]), e[0])):
        if any(term[:k] in stems for k in range(1, len(term) + 1)):
            continue
        if not is_stem:
            terms[term] = weight
        elif largest[term] < 0.6 * in_toxic[term, True]:
            stems[term] = weight
    return ToxicityModel(terms, stems)


def _mistakable_words(clean: DataFrame, model: ToxicityModel) -> dict[str, int]:
    """The words of clean texts that would count as misspellings, and in how
    many texts each occurs."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = LexiconMatcher(model.terms, model.stems, frozenset()).hits
        found = Counter(word for batch in batches for text in batch.column(0).to_pylist()
                        for word in set(WORD.findall(text.lower())) if (hits[word] or (0, False))[1])
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()),
                                          pa.array(found.values(), pa.int64())], ["word", "n"])

    counts = clean.mapInArrow(find, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word: r.n for r in counts.collect()}


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic",
                 max_documents: int = 20_000) -> ToxicityModel:
    """Learn a model from texts with labels 0 and 1.

    Fits on at most about ``max_documents`` of them, chosen by a hash of the
    text; that also bounds what reaches the driver.  Rows with a null label are
    left out, a null text counts as empty.  Without a toxic or without a clean
    text, the model only knows the general list and scores by it."""
    rows = labelled.where(F.col(label).isNotNull()).select(
        F.coalesce(text, F.lit("")).alias("text"), F.col(label).cast("double").alias("label"))
    share = min(1.0, max_documents / max(1, rows.count()))
    rows = cut_lineage(rows.where(F.pmod(F.xxhash64("text"), F.lit(10**6)) < round(share * 10**6)))
    toxic, clean = (rows.where(F.col("label") == x).select("text") for x in (1.0, 0.0))
    model = _lexicon(toxic, clean)
    if not toxic.limit(1).count() or not clean.limit(1).count():
        model.coefficients, model.intercept = [1.0, 0.5, 0.0, 0.5, 0.5, 0.5], -3.0
        return model

    # While the regression learns, a clean text's own words don't speak for it:
    # only those that another clean text holds too are ordinary.
    mistakable = _mistakable_words(clean, model)
    model.ordinary = ORDINARY.union(w for w, n in mistakable.items() if n > 1)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([model.features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    known = cut_lineage(rows.select(array_to_vector(features("text")).alias("features"), "label"))
    fitted = LogisticRegression(regParam=1e-4, maxIter=100).fit(known)
    model.coefficients, model.intercept = fitted.coefficients.tolist(), float(fitted.intercept)
    return replace(model, ordinary=ORDINARY.union(mistakable))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text",
                   into: str = "toxicity") -> DataFrame:
    """``documents`` with a score from 0 to 1 in the double column ``into``,
    higher for texts that are likelier toxic.  Null and empty texts get the
    score of a text without hits; a column named ``into`` is replaced."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return documents.withColumn(into, scores(text))
