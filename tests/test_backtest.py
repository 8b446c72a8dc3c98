"""The back-test of repurposing candidates on a small graph and on the tables."""

from biograph.operators.backtest import candidate_backtest
from biograph.plans import jobs


def test_a_candidate_lasts_from_its_first_path_to_its_treatment(spark):
    nodes = [("d", "Disease", 1), ("d2", "Disease", 4), ("a", "Anatomy", 1), ("g", "Gene", 2), ("c", "Compound", 1),
             ("c", "Compound", 3), ("c2", "Compound", 1)]
    edges = [("d", "DlA", "a", 1), ("a", "AuG", "g", 1), ("c", "CdG", "g", 1), ("c2", "CuG", "g", 1),
             ("c", "CtD", "d", 3), ("c", "CpD", "d", 5), ("c2", "CtD", "d2", 2), ("c", None, "d", 1)]
    got = candidate_backtest(spark.createDataFrame(nodes, "id string, kind string, release int"),
                             spark.createDataFrame(edges, "source string, metaedge string, target string, release int"))
    # Release 2 brings the gene, and with it the path; release 3 treats the disease.
    assert sorted(map(tuple, got.collect())) == [
        (1, 2, 1, 0, 0, None), (2, 2, 1, 1, 1, 2.0), (3, 1, 0, 0, 0, None), (4, 2, 0, 0, 0, None),
        (5, 2, 0, 0, 0, None)]


def test_the_newest_release_has_todays_candidates(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    newest = max(jobs.candidate_backtest(spark, data_dir).collect(), key=lambda r: r.release)
    assert (newest.treated_later, newest.candidates_treated_later, newest.lift) == (0, 0, None)
    assert newest.candidates == jobs.repurposing_candidates(spark, data_dir).count() > 0
