"""Hypergeometric tails against exact fractions, and enrichment against SQL."""

from fractions import Fraction
from math import comb

import pytest

from biograph.functions.statistics import hypergeometric_tail
from biograph.operators.enrichment import DISEASE_GENE_ENRICHMENT_SQL
from biograph.plans import jobs
from tests.conftest import duck_for


def test_tails_equal_fractions(spark):
    cases = [(k, m, n, 12) for m in range(13) for n in range(13) for k in range(1, 13)]
    cases += [(1, 1, 1, 1), (30, 30, 900, 1000), (180, 300, 300, 20_000), (3, 3000, 5000, 20_000),
              (760, 3000, 5000, 20_000), (740, 3000, 5000, 20_000), (9, 40, 5000, 20_000_000)]
    df = spark.createDataFrame(cases, "k long, m long, n long, size long")
    smallest = 1.0
    for k, m, n, size, got in df.select("*", hypergeometric_tail("k", "m", "n", "size")).collect():
        ways = sum(comb(m, i) * comb(size - m, n - i) for i in range(k, min(m, n) + 1) if n - i <= size - m)
        exact = float(Fraction(ways, comb(size, n)))
        assert got == pytest.approx(exact, rel=1e-8, abs=1e-300), (k, m, n, size)
        smallest = min(smallest, exact or 1.0)
    assert smallest < 1e-200


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_enrichment_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = sorted(map(tuple, jobs.disease_gene_enrichment(spark, data_dir).collect()))
    expected = sorted(duck_for(data_dir).execute(DISEASE_GENE_ENRICHMENT_SQL).fetchall())
    assert got and [r[:6] for r in got] == [r[:6] for r in expected]
    assert [r[6] for r in got] == pytest.approx([r[6] for r in expected], rel=1e-6)
