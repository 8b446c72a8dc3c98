"""Streaming jobs on small made-up deliveries: results equal the batch
operators, and a restart after more files land neither loses nor repeats."""

import tempfile

import pytest
from pyspark.sql import functions as F

from biograph.operators import degrees as deg
from biograph.operators import profiles as prof
from biograph.operators.edges import graph_edges
from biograph.operators.nodes import node_ids
from biograph.streaming import counts, requests
from biograph.streaming.common import read_landing
from tests.conftest import spark_rows

EDGE_SCHEMA = ("source string, metaedge string, target string, release int, "
               "file_id bigint, line_no bigint, loaded_at timestamp_ntz")

NODES = [("Compound::C1", "one", "Compound"), ("Compound::C2", "two", "Compound"),
         ("Gene::G1", "g1", "Gene"), ("Gene::G2", "g2", "Gene"),
         ("Disease::D1", "d1", "Disease")]

BATCHES = [
    [("Compound::C1", "CuG", "Gene::G1", 1, 1000001, 2),
     ("Compound::C1", "CbG", "Gene::G1", 1, 1000001, 3),
     ("Compound::C1", "CuG", "Gene::G1", 1, 1000001, 2)],       # exact copy
    [("Compound::C2", "CdG", "Gene::G2", 2, 2000001, 2),
     ("Compound::C1", "CtD", "Disease::D1", 2, 2000001, 3),
     ("Compound::C9", "CtD", "Disease::D1", 2, 2000001, 4),      # source not a node
     ("Compound::C2", None, "Gene::G1", 2, 2000001, 5)],
    [("Compound::C1", "CuG", "Gene::G1", 1, 1000001, 9),         # late row, old release
     ("Compound::C2", "CdG", "Gene::G2", 3, 3000001, 2),
     ("Compound::C2", "", "Gene::G1", 3, 3000001, 3)],
]


def land(spark, landing, batch, i):
    rows = [(*r, None) for r in batch]
    spark.createDataFrame(rows, EDGE_SCHEMA).coalesce(1).write.parquet(f"{landing}/part={i}")


@pytest.fixture()
def dirs():
    return {k: tempfile.mkdtemp(prefix="run-", dir="/tmp") for k in ("land", "out", "ckpt")}


@pytest.fixture(scope="module")
def nodes(spark):
    return spark.createDataFrame([(i, n, k, 1, 1000000, p + 2) for p, (i, n, k) in
                                  enumerate(NODES)],
                                 "id string, name string, kind string, release int, "
                                 "file_id bigint, line_no bigint")


def all_rows(spark):
    return spark.createDataFrame([(*r, None) for b in BATCHES for r in b], EDGE_SCHEMA)


def stream(spark, landing):
    schema = spark.createDataFrame([], EDGE_SCHEMA).schema
    return read_landing(spark, f"{landing}/*", schema)


def test_compound_degrees_stream(spark, dirs):
    for i, b in enumerate(BATCHES):
        land(spark, dirs["land"], b, i)
        counts.stream_compound_degrees(spark, stream(spark, dirs["land"]), dirs["out"],
                                       dirs["ckpt"])
    got = spark_rows(counts.compound_degree_counts(spark, dirs["out"]))
    assert got == spark_rows(deg.compound_degrees(all_rows(spark)))


def test_new_streams_keep_state_on_disk(spark, dirs):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    spark.conf.unset(key)
    try:
        land(spark, dirs["land"], BATCHES[0], 0)
        query = counts.stream_metaedge_counts(spark, stream(spark, dirs["land"]), dirs["out"], dirs["ckpt"])
        assert "rocksdb" in str(query.lastProgress)
        assert spark.conf.get(key, None) is None
    finally:
        if before is not None:
            spark.conf.set(key, before)


def test_metaedge_counts_stream(spark, dirs):
    for i, b in enumerate(BATCHES):
        land(spark, dirs["land"], b, i)
    counts.stream_metaedge_counts(spark, stream(spark, dirs["land"]), dirs["out"], dirs["ckpt"])
    got = spark_rows(counts.metaedge_counts(spark, dirs["out"]))
    rows = all_rows(spark).where(F.col("metaedge").isNotNull())
    want = rows.dropDuplicates(["file_id", "line_no"]).groupBy("release", "metaedge").agg(
        F.count(F.lit(1)).alias("lines"))
    assert got == spark_rows(want)


def test_profile_requests_stream(spark, dirs):
    summaries = spark.createDataFrame(
        [("Disease::D1", "d1", "x", "(none)", "(none)")],
        "disease_id string, name string, drugs string, genes string, anatomies string")
    schema = "request_id bigint, disease_id string, ask string, requested_at timestamp_ntz"
    batches = [[(1, "Disease::D1", "profile"), (2, "Disease::D1", "Profile")],
               [(3, "disease::d1", "profile"), (4, None, "profile"), (5, "Disease::D1", "profile")]]
    for i, b in enumerate(batches):
        spark.createDataFrame([(*r, None) for r in b], schema).coalesce(1) \
            .write.parquet(f"{dirs['land']}/part={i}")
        req = read_landing(spark, f"{dirs['land']}/*", spark.createDataFrame([], schema).schema)
        requests.stream_profile_requests(spark, req, summaries, dirs["out"], dirs["ckpt"])
    got = sorted(r.request_id for r in requests.answered_requests(spark, dirs["out"]).collect())
    assert got == [1, 5]
    static = spark.createDataFrame([(*r, None) for b in batches for r in b], schema)
    assert sorted(r.request_id for r in prof.answer_profile_requests(static, summaries)
                  .collect()) == [1, 5]


def test_recommended_state_store_restarts(spark, dirs):
    from biograph.session import RECOMMENDED_CONF
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, RECOMMENDED_CONF[key])
    try:
        for i, b in enumerate(BATCHES):
            land(spark, dirs["land"], b, i)
            counts.stream_compound_degrees(spark, stream(spark, dirs["land"]), dirs["out"],
                                           dirs["ckpt"])
        got = spark_rows(counts.compound_degree_counts(spark, dirs["out"]))
        assert got == spark_rows(deg.compound_degrees(all_rows(spark)))
    finally:
        spark.conf.set(key, before)
