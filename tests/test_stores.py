"""Graph, profile and report stores: reloads are idempotent, failed writes
leave the previous version readable, and incremental loads resume."""

import tempfile

import pytest
from pyspark.sql import functions as F

from biograph.operators import degrees as deg
from biograph.operators.profiles import disease_profiles
from biograph.plans import jobs
from biograph.plans.graph_load import GraphStore, IncrementalGraphStore, load_graph
from biograph.plans.profile_store import ProfileStore
from biograph.sources import export
from biograph.sources.tables import read_table
from tests.conftest import duck_for, duck_rows, spark_rows
from biograph.operators.edges import INCREMENTAL_GRAPH_LOAD_SQL


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return read_table(spark, data_dir, "kg_nodes"), read_table(spark, data_dir, "kg_edges")


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_reload_gives_identical_tables(spark, tables):
    nodes, edges = tables
    store = load_graph(spark, nodes, edges, scratch())
    first = store.latest()
    first_rows = (spark_rows(store.nodes(first)), spark_rows(store.edges(first)))
    store = load_graph(spark, nodes, edges, store.root)
    assert len(store.versions()) == 2
    assert (spark_rows(store.nodes()), spark_rows(store.edges())) == first_rows


def test_failed_load_keeps_previous_graph(spark, tables):
    nodes, edges = tables
    store = load_graph(spark, nodes, edges, scratch())
    before = spark_rows(store.edges())
    stop = F.raise_error(F.lit("stopped")).cast("string")
    broken = edges.withColumn("target", F.when(F.col("line_no") > 3, stop)
                              .otherwise(F.col("target")))
    with pytest.raises(Exception):
        load_graph(spark, nodes, broken, store.root)
    assert len(GraphStore(spark, store.root).versions()) == 1
    assert spark_rows(GraphStore(spark, store.root).edges()) == before


def test_edges_partitioned_by_code_prune_on_read(spark, tables):
    nodes, edges = tables
    store = load_graph(spark, nodes, edges, scratch())
    plan = store.edges().where(F.col("metaedge") == "CtD")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters" in plan and "CtD" in plan


def test_incremental_rounds_match_one_pass_and_sql(spark, tables, data_dir):
    nodes, edges = tables
    one_by_one = IncrementalGraphStore(spark, scratch())
    applied = one_by_one.apply_all(nodes, edges)
    assert applied == sorted(applied) and len(applied) > 3
    assert one_by_one.apply_all(nodes, edges) == []
    assert not one_by_one.apply_round(applied[0], nodes, edges)
    expected = duck_rows(duck_for(data_dir), INCREMENTAL_GRAPH_LOAD_SQL)
    assert spark_rows(one_by_one.edges()) == expected

    resumed = IncrementalGraphStore(spark, scratch())
    for r in applied[:3]:
        resumed.apply_round(r, nodes, edges)
    assert resumed.last_applied() == applied[2]
    assert resumed.apply_pending(nodes, edges) == applied[3:]
    assert spark_rows(resumed.edges()) == expected
    assert spark_rows(resumed.nodes()) == spark_rows(one_by_one.nodes())


def test_profiles_are_replaced_even_by_an_empty_build(spark, tables):
    nodes, edges = tables
    store = ProfileStore(spark, scratch())
    store.build(nodes, edges)
    assert store.profiles().count() == spark_rows(disease_profiles(nodes, edges)).__len__()
    store.write(disease_profiles(nodes.limit(0), edges))
    assert store.profiles().count() == 0
    assert store.lookup("Disease::DZ:0000001").count() == 0


def test_failed_profile_build_keeps_previous(spark, tables):
    nodes, edges = tables
    store = ProfileStore(spark, scratch())
    store.build(nodes, edges)
    before = store.profiles().count()
    broken = nodes.withColumn("name", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception):
        store.build(broken, edges)
    assert store.profiles().count() == before


def test_report_sections_round_trip(spark, tables):
    nodes, edges = tables
    report = export.degree_report_lines(deg.top_compounds_by_genes(edges),
                                        deg.top_drug_count_groups(edges),
                                        deg.top_compound_names(edges, nodes))
    root = scratch()
    export.write_report(spark, report, root)
    export.write_report(spark, report, root)
    for section in ("top_compounds", "drug_count_groups", "top_compound_names"):
        lines = [r.value for r in export.read_report_section(spark, root, section).collect()]
        want = [r.line for r in report.where(F.col("section") == section).orderBy("rank")
                .collect()]
        assert lines == want


def test_report_section_without_rows_replaces_old_lines(spark):
    root = scratch()
    lines = [("top_compounds", 1, "a"), ("drug_count_groups", 1, "b")]
    report = spark.createDataFrame(lines, "section string, rank int, line string")
    export.write_report(spark, report, root)
    export.write_report(spark, report.where("line = 'a'"), root)
    assert export.read_report_section(spark, root, "top_compounds").count() == 1
    assert export.read_report_section(spark, root, "drug_count_groups").count() == 0


def test_changed_deliveries_are_loaded_again_and_unchanged_ones_are_not(spark, tables):
    folder = scratch()
    nodes, edges = tables
    nodes.write.parquet(f"{folder}/kg_nodes.parquet")
    edges.where(F.col("metaedge") != "CuG").write.parquet(f"{folder}/kg_edges.parquet")
    assert jobs.graph_store(spark, folder).edges().where("metaedge = 'CuG'").count() == 0
    edges.where(F.col("metaedge") == "CuG").write.mode("append").parquet(f"{folder}/kg_edges.parquet")
    store = jobs.graph_store(spark, folder)
    assert store.edges().where("metaedge = 'CuG'").count() > 0
    version = store.latest()
    assert jobs.graph_store(spark, folder).latest() == version
