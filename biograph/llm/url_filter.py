"""Allowing or blocking web pages by their address.

Listed rules decide first; a logistic regression on hashed character n-grams of
host and path, trained from a small table of labelled addresses, decides the
rest."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NGRAM_LETTERS = (3, 4, 5)
HASHED_FEATURES = 1 << 14
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first '://' and the next '/', '?' or '#', with
    A-Z in lower case; '' for null and for a url without '://'."""
    host = F.regexp_extract(url, _ADDRESS, 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to '?' or '#'."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or null.  A rule such as 'example.org/a/'
    fits its host and all subdomains where the path starts with '/a/'."""
    fitting = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        fitting.insert(-1, F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting)


def _ngrams(host: Column, path: Column) -> Column:
    address = F.concat(F.lit("^"), host, path, F.lit("$"))
    return F.concat(*[F.regexp_extract_all(address, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1))
                      for n in NGRAM_LETTERS])


def _features(rows: DataFrame, url: str) -> DataFrame:
    """``rows`` with host, path and the n-grams of both."""
    placed = rows.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    return placed.withColumn("_ngrams", _ngrams(F.col("host"), F.col("path")))


def fit_url_filter(labelled: DataFrame, url: str = "url", label: str = "allowed",
                   max_urls: int = 20_000) -> PipelineModel | None:
    """Learn from urls with labels 1 (allowed) and 0 (blocked).

    Fits on at most about ``max_urls`` of them, chosen by a hash of the url;
    each different pair of url and label counts once, null labels don't.  None,
    if only one of the two labels occurs."""
    known = labelled.where(F.col(label).isNotNull()).select(
        F.col(url).alias("url"), F.col(label).cast("double").alias("label")).distinct()
    share = min(1.0, max_urls / max(1, known.count()))
    known = _features(known.where(
        F.pmod(F.xxhash64("url"), F.lit(10**6)) < round(share * 10**6)), "url").cache()
    try:
        if known.select("label").distinct().count() < 2:
            return None
        return Pipeline(stages=[
            HashingTF(numFeatures=HASHED_FEATURES, binary=True, inputCol="_ngrams",
                      outputCol="_hashed"),
            LogisticRegression(featuresCol="_hashed", regParam=1e-3, maxIter=30,
                               predictionCol="_allowed", probabilityCol="_likelihood",
                               rawPredictionCol="_margin")]).fit(known)
    finally:
        known.unpersist()


def judge_urls(pages: DataFrame, rules: Mapping[str, str], model: PipelineModel | None,
               url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the longest that fits, or
    null) and ``verdict``: 'allow' or 'block', the rule's or else the model's.

    ``rules`` maps a rule to its verdict.  A null url and one without '://' have
    an empty host and path and get the model's verdict.  Without a model, urls
    that no rule decides are allowed.  Every row stays; columns named like the
    new ones are replaced."""
    judged = _features(pages.select(F.struct("*").alias("page"), F.col(url).alias("url")), "url")
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    judged = model.transform(judged) if model else judged.withColumn("_allowed", F.lit(1.0))
    learned = F.when(F.col("_allowed") == 1.0, "allow").otherwise("block")
    listed = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        listed = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(listed)
    new = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("rule"),
           "verdict": F.coalesce(listed, learned)}
    return judged.select(*[F.col("page")[c].alias(c) for c in pages.columns if c not in new],
                         *[column.alias(name) for name, column in new.items()])
