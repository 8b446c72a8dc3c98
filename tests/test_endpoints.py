"""Edges are checked against the nodes without being shuffled for it."""

import pytest
from pyspark.sql import functions as F

from biograph.operators import edges as edg
from biograph.operators import joins

THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"
NODES = ["a", "b", "c"]
LINES = [(1, 1, "a", "x", "b"), (1, 1, "a", "x", "b"), (1, 2, "a", "x", "b"), (1, 3, "a", "x", "none"), (1, 4, "none", "x", "b"),
         (1, 5, "a", None, "b"), (1, 6, "a", "x", None), (1, 7, "none", "", "b"), (1, 8, "c", "y", "c"), (1, 9, None, "x", "b")]


@pytest.fixture
def tables(spark):
    return (spark.createDataFrame(LINES, "file_id long, line_no long, source string, metaedge string, target string"),
            spark.createDataFrame([(i,) for i in NODES], "id string"))


def _load(lines, nodes):
    return edg.graph_edges(lines, nodes)


def _by_round(lines, nodes):
    first = nodes.selectExpr("id", "if(id = 'b', 3L, 1L) as r")
    return edg.after_their_nodes(lines.selectExpr("source", "metaedge", "target", "line_no as round"), first).distinct()


@pytest.mark.parametrize("check, expected", [
    (_load, {("a", "x", "b"), ("c", "y", "c")}),
    (edg.drop_dangling_edges, {LINES[0], LINES[2], LINES[5], LINES[8]}),
    (edg.quarantine_bad_edges, {
        (*LINES[3], "unknown_target"), (*LINES[4], "unknown_source"), (*LINES[5], "missing_field"),
        (*LINES[6], "missing_field"), (*LINES[7], "empty_code"), (*LINES[9], "unknown_source")}),
    (_by_round, {("a", None, "b", 5), ("c", "y", "c", 8)}),
], ids=["graph_edges", "drop_dangling_edges", "quarantine_bad_edges", "after_their_nodes"])
@pytest.mark.parametrize("threshold", ["1", "-1"])  # node ids too large for a broadcast; no broadcasts at all
def test_rows_are_checked_where_they_lie(spark, tables, check, expected, threshold):
    before = spark.conf.get(THRESHOLD)
    spark.conf.set(THRESHOLD, threshold)
    try:
        checked = check(*tables)
        rows = [tuple(r) for r in checked.collect()]
        plan = checked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(THRESHOLD, before)
    assert len(rows) == len(set(rows)) and set(rows) == expected
    assert threshold == "-1" or "SortMergeJoin" not in plan


def test_tasks_that_read_edges_remember_no_rows(spark):
    """A table of all rows that a task has seen takes many times the memory of its
    share of the files."""
    rows = spark.range(1000).select(F.col("id").cast("string").alias("source"), F.lit("x").alias("metaedge"),
                                    F.lit("1").alias("target"))
    kept = edg.keep_known_endpoints(rows.union(rows), rows.select(F.col("source").alias("id")))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange hashpartitioning"):]
    assert kept.count() == 1000


def test_large_tables_are_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
    rows = spark.range(1000).select(F.col("id").cast("string").alias("source"), F.col("id").cast("string").alias("target"))
    kept = edg.keep_known_endpoints(rows, rows.select(F.col("source").alias("id")))
    assert kept.rdd.getNumPartitions() == 20
    assert kept.count() == 1000
