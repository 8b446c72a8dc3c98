"""Exact probabilities as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stirling's series is used for n + SHIFT, where its next term is below 1e-13.
SHIFT = 16


def log_factorial(n: Column) -> Column:
    """ln(n!) for n >= 0."""
    product = F.lit(1.0)
    for i in range(1, SHIFT + 1):
        product = product * (n + i)
    m = n.cast("double") + SHIFT
    series = 1 / (12 * m) - 1 / (360 * F.pow(m, F.lit(3.0))) + 1 / (1260 * F.pow(m, F.lit(5.0))) \
        - 1 / (1680 * F.pow(m, F.lit(7.0)))
    return m * F.log(m) - m + F.log(2 * math.pi * m) / 2 + series - F.log(product)


def _log_choose(n: Column, k: Column) -> Column:
    return log_factorial(n) - log_factorial(k) - log_factorial(n - k)


def hypergeometric_tail(hits: str, marked: str, drawn: str, population: str) -> Column:
    """Probability of at least ``hits`` marked items among ``drawn`` ones taken at
    random, without replacement, from a population with ``marked`` such items.

    Sums the tail that doesn't hold the mean, from its largest term on: each next
    term follows from the one before, so only one term needs logarithms."""
    k, m, n, size = (F.col(c).cast("long") for c in (hits, marked, drawn, population))

    def probability(i: Column) -> Column:
        return F.exp(_log_choose(m, i) + _log_choose(size - m, n - i) - _log_choose(size, n))

    def total(steps: Column, ratio) -> Column:
        """1 + r1 + r1 r2 + ... for the ratios between neighbouring terms."""
        start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))
        return F.aggregate(steps, start, lambda a, i: F.struct(
            (a["term"] * ratio(i.cast("double"))).alias("term"),
            (a["sum"] + a["term"] * ratio(i.cast("double"))).alias("sum")))["sum"]

    def steps(first: Column, last: Column, step: int) -> Column:
        empty = F.array().cast("array<bigint>")
        return F.when((last - first) * step >= 0, F.sequence(first, last, F.lit(step).cast("long"))).otherwise(empty)

    most, least = F.least(m, n), F.greatest(F.lit(0).cast("long"), m + n - size)
    upper = probability(k) * total(
        steps(k, most - 1, 1), lambda i: (m - i) * (n - i) / ((i + 1) * (size - m - n + i + 1)))
    lower = probability(k - 1) * total(
        steps(k - 1, least + 1, -1), lambda i: i * (size - m - n + i) / ((m - i + 1) * (n - i + 1)))
    return F.when(k > most, 0.0).when(k <= least, 1.0) \
        .when(k.cast("double") * size > m.cast("double") * n, F.least(upper, F.lit(1.0))) \
        .otherwise(F.greatest(1 - lower, F.lit(0.0)))
