"""Graph loads into a versioned store.

A load writes the node table (label, id, name) partitioned by label, reads
its ids back, and only then builds and writes the edge table partitioned by
metaedge, so edges are always checked against nodes that are on disk.  The
pair is committed by one marker written after both tables, so a failed or
stopped load leaves the previous graph readable, and loading the same input
again produces the same tables.  Within each file, rows are sorted by id
(nodes) or source (edges), so lookups by id skip most Parquet row groups.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biograph.functions import graph_label, null_as_empty
from biograph.operators.edges import TRIPLE, after_their_nodes, graph_edges, usable_edges
from biograph.operators.nodes import graph_nodes, node_ids
from biograph.sources.store import (VersionedTable, list_names, new_version_id, path_exists, read_text,
                                   write_text)
from biograph.sources.tsv import (EDGE_FIELDS, NODE_FIELDS, header_rejections, read_lines,
                                  scan_edges_tsv, scan_nodes_tsv)

NODE_TABLE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("label", T.StringType()),
])
EDGE_TABLE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("target", T.StringType()),
    T.StructField("metaedge", T.StringType()),
])


def write_node_table(nodes: DataFrame, path: str) -> None:
    (nodes.select("id", "name", "label").sortWithinPartitions("label", "id")
     .write.mode("errorifexists").partitionBy("label").parquet(path))


def write_edge_table(edges: DataFrame, path: str) -> None:
    (edges.select("source", "target", "metaedge").sortWithinPartitions("metaedge", "source")
     .write.mode("errorifexists").partitionBy("metaedge").parquet(path))


NODE_DELTA_SCHEMA = T.StructType([
    T.StructField("label", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
])
EDGE_DELTA_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("metaedge", T.StringType()),
    T.StructField("target", T.StringType()), T.StructField("first_round", T.LongType()),
])


class GraphStore:
    """Committed versions of a typed graph under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[str]:
        return list_names(self.spark, f"{self.root}/_commits")

    def latest(self) -> str | None:
        v = self.versions()
        return v[-1] if v else None

    def _path(self, version: str, table: str) -> str:
        return f"{self.root}/data/{version}/{table}"

    def inputs(self) -> list[str] | None:
        """What the latest version was loaded from, if that was recorded."""
        version = self.latest()
        return json.loads(read_text(self.spark, f"{self.root}/_commits/{version}"))["inputs"] \
            if version else None

    def load(self, graph_node_table: DataFrame, edges: DataFrame,
             inputs: list[str] | None = None) -> str:
        """Write nodes, then the edges among them; commit both as one version."""
        version = new_version_id()
        write_node_table(graph_node_table, self._path(version, "nodes"))
        written = self.spark.read.schema(NODE_TABLE_SCHEMA).parquet(self._path(version, "nodes"))
        write_edge_table(graph_edges(edges, node_ids(written)), self._path(version, "edges"))
        write_text(self.spark, f"{self.root}/_commits/{version}",
                   json.dumps({"inputs": inputs, "nodes": self._path(version, "nodes"),
                               "edges": self._path(version, "edges")}))
        return version

    def nodes(self, version: str | None = None) -> DataFrame:
        version = version or self.latest()
        return self.spark.read.schema(NODE_TABLE_SCHEMA).parquet(self._path(version, "nodes")) \
            .select("label", "id", "name")

    def edges(self, version: str | None = None) -> DataFrame:
        version = version or self.latest()
        return self.spark.read.schema(EDGE_TABLE_SCHEMA).parquet(self._path(version, "edges")) \
            .select(*TRIPLE)


def load_graph(spark: SparkSession, nodes: DataFrame, edges: DataFrame, root: str,
               inputs: list[str] | None = None) -> GraphStore:
    """Load delivered node and edge rows into the graph store at ``root``;
    ``inputs`` records what they were read from."""
    store = GraphStore(spark, root)
    store.load(graph_nodes(nodes), edges, inputs)
    return store


def graph_as_of_release(spark: SparkSession, nodes: DataFrame, edges: DataFrame, release: int,
                        root: str) -> GraphStore:
    """The graph as it stood at ``release``: rows of that release and earlier
    ones, however late they were delivered, stored under the release number."""
    kept_nodes = nodes.where(F.col("release") <= release)
    kept_edges = edges.where(F.col("release") <= release)
    return load_graph(spark, kept_nodes, kept_edges, f"{root.rstrip('/')}/release={release}")


def stage_tsv(spark: SparkSession, node_lines: DataFrame, edge_lines: DataFrame,
              root: str) -> tuple[DataFrame, DataFrame]:
    """Parse raw TSV lines by header name and stage them as Parquet tables
    keeping file_id and line_no; returns the staged (nodes, edges).  Files whose
    header lacks a required column are listed in a table ``rejected`` beside
    them: (table, file_id, missing)."""
    version = new_version_id()
    node_path = f"{root.rstrip('/')}/staged/{version}/nodes"
    edge_path = f"{root.rstrip('/')}/staged/{version}/edges"
    scan_nodes_tsv(node_lines).write.mode("errorifexists").parquet(node_path)
    scan_edges_tsv(edge_lines).write.mode("errorifexists").parquet(edge_path)
    rejected = header_rejections(node_lines, NODE_FIELDS, ("id",)).withColumn("table", F.lit("nodes"))
    rejected.unionByName(header_rejections(edge_lines, EDGE_FIELDS, EDGE_FIELDS)
                         .withColumn("table", F.lit("edges"))) \
        .select("table", "file_id", "missing").write.parquet(f"{root.rstrip('/')}/staged/{version}/rejected")
    return spark.read.parquet(node_path), spark.read.parquet(edge_path)


def load_graph_from_tsv(spark: SparkSession, node_lines: DataFrame, edge_lines: DataFrame,
                        root: str) -> GraphStore:
    """Stage raw TSV lines, then load them as a graph.  Parsed '' values are
    values: an empty target only matches an empty node id."""
    staged_nodes, staged_edges = stage_tsv(spark, node_lines, edge_lines, root)
    return load_graph(spark, staged_nodes, staged_edges, f"{root.rstrip('/')}/graph")


def load_graph_from_files(spark: SparkSession, nodes_path: str, edges_path: str,
                          root: str) -> GraphStore:
    """Load TSV files as a graph; each path names a file or a folder of files.
    Of nodes that repeat, the last by file path and line gives the name."""
    return load_graph_from_tsv(spark, read_lines(spark, nodes_path), read_lines(spark, edges_path), root)


class IncrementalGraphStore:
    """A graph built by applying delivery rounds in ascending order.

    Round r holds the rows whose ``file_id div 1,000,000`` is r.  Applying a
    round writes that round's node rows (last row per (label, id) within the
    round) and the edges first stored in it, then a marker recording the
    round as applied.  A round with a marker is never applied again, so a
    stopped run resumes with the next round, and re-applying is a no-op.
    An edge row is stored only if both endpoints were loaded in its round or
    earlier; a row dropped for a missing endpoint is not revived later.
    """

    ROUND = 1_000_000

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def applied_rounds(self) -> list[int]:
        return [int(n) for n in list_names(self.spark, f"{self.root}/_rounds")]

    def last_applied(self) -> int | None:
        rounds = self.applied_rounds()
        return rounds[-1] if rounds else None

    def _manifests(self) -> list[dict]:
        return [json.loads(read_text(self.spark, f"{self.root}/_rounds/{r:012d}"))
                for r in self.applied_rounds()]

    def node_deltas(self) -> DataFrame | None:
        paths = [m["nodes"] for m in self._manifests() if m["nodes"]]
        return self.spark.read.schema(NODE_DELTA_SCHEMA).parquet(*paths) if paths else None

    def edge_deltas(self) -> DataFrame | None:
        paths = [m["edges"] for m in self._manifests() if m["edges"]]
        return self.spark.read.schema(EDGE_DELTA_SCHEMA).parquet(*paths) if paths else None

    def nodes(self) -> DataFrame | None:
        """Current node table: per (label, id) the name of its last row so far."""
        deltas = self.node_deltas()
        if deltas is None:
            return None
        last = deltas.groupBy("label", "id").agg(F.max(F.struct("file_id", "line_no", "name"))
                                                  .alias("_last"))
        return last.select("label", "id", F.col("_last.name").alias("name"))

    def edges(self) -> DataFrame:
        """Stored edges with the round in which each was first stored."""
        deltas = self.edge_deltas()
        if deltas is None:
            return self.spark.createDataFrame([], EDGE_DELTA_SCHEMA)
        return deltas

    def store_recovered(self, recovered: DataFrame) -> DataFrame:
        """Store edges that no round took in, in place of those recovered before,
        and return them as stored."""
        table = VersionedTable(self.spark, f"{self.root}/recovered")
        table.write(recovered)
        return table.read()

    def all_edges(self) -> DataFrame:
        """The edges of all rounds and the recovered ones."""
        recovered = VersionedTable(self.spark, f"{self.root}/recovered").read()
        edges = self.edges().select(*TRIPLE)
        return edges if recovered is None else edges.unionByName(recovered.select(*TRIPLE)).distinct()

    def apply_round(self, r: int, nodes: DataFrame, edges: DataFrame) -> bool:
        """Apply round ``r`` from the delivered tables; False when already applied."""
        marker = f"{self.root}/_rounds/{r:012d}"
        if path_exists(self.spark, marker):
            return False
        last = self.last_applied()
        if last is not None and r < last:
            raise ValueError(f"round {r} comes before the last applied round {last}")
        lo, hi = r * self.ROUND, (r + 1) * self.ROUND
        in_round = (F.col("file_id") >= lo) & (F.col("file_id") < hi)
        attempt = new_version_id()
        node_path = f"{self.root}/nodes/{r:012d}/{attempt}"
        edge_path = f"{self.root}/edges/{r:012d}/{attempt}"

        round_nodes = nodes.where(in_round)
        labelled = graph_nodes_with_position(round_nodes)
        labelled.write.mode("errorifexists").parquet(node_path)

        prior_nodes = self.node_deltas()
        ids = self.spark.read.parquet(node_path).select("id")
        if prior_nodes is not None:
            ids = ids.unionByName(prior_nodes.select("id"))
        fresh = graph_edges(edges.where(in_round), ids.distinct())
        prior_edges = self.edge_deltas()
        if prior_edges is not None:
            fresh = fresh.join(prior_edges.select(*TRIPLE), TRIPLE, "left_anti")
        fresh.select(*TRIPLE, F.lit(r).cast("bigint").alias("first_round")) \
            .write.mode("errorifexists").parquet(edge_path)
        write_text(self.spark, marker, json.dumps({"nodes": node_path, "edges": edge_path}))
        return True

    def _pending_rounds(self, nodes: DataFrame, edges: DataFrame) -> list[int]:
        last = self.last_applied()
        rounds_df = nodes.select(_round().alias("r")).union(edges.select(_round().alias("r")))
        if last is not None:
            rounds_df = rounds_df.where(F.col("r") > last)
        # One row per delivery round: a short list for the driver.
        return sorted(int(row.r) for row in rounds_df.distinct().collect())

    def apply_all(self, nodes: DataFrame, edges: DataFrame) -> list[int]:
        """Apply every delivered round not yet applied, one round at a time."""
        applied = []
        for r in self._pending_rounds(nodes, edges):
            if self.apply_round(r, nodes, edges):
                applied.append(r)
        return applied

    def apply_pending(self, nodes: DataFrame, edges: DataFrame,
                      rounds_at_once: int = 6) -> list[int]:
        """Apply all pending rounds, several with one pass over the deliveries.
        Each group is committed before the next one starts, so a stop costs at
        most one group's work."""
        pending = self._pending_rounds(nodes, edges)
        for at in range(0, len(pending), rounds_at_once):
            self._apply_together(pending[at:at + rounds_at_once], nodes, edges)
        return pending

    def _apply_together(self, pending: list[int], nodes: DataFrame, edges: DataFrame) -> None:
        """Apply the next rounds in one pass.

        The stored result is the same as applying the rounds one by one: a
        node id counts from the first round holding one of its rows, an edge
        row of round r is valid when both endpoints count from round r or
        earlier, and an edge is first stored in its smallest valid round
        unless an earlier applied round already stored it.  The deltas of all
        rounds are written in one job, partitioned by round, and the
        rounds are then committed one marker at a time in ascending order, so
        a stop between markers resumes with the first uncommitted round."""
        newer = _round().between(pending[0], pending[-1])
        attempt = new_version_id()
        node_root = f"{self.root}/nodes/batch/{attempt}"
        edge_root = f"{self.root}/edges/batch/{attempt}"

        round_nodes = nodes.where(newer).withColumn("round", _round())
        labelled = round_nodes.select("id", "name", "file_id", "line_no", "round",
                                      graph_label(F.col("kind")).alias("label"))
        per_round = labelled.groupBy("round", "label", "id").agg(
            F.max(F.struct("file_id", "line_no", "name")).alias("_last"))
        per_round.select("label", "id", null_as_empty(F.col("_last.name")).alias("name"),
                         F.col("_last.file_id").alias("file_id"),
                         F.col("_last.line_no").alias("line_no"), "round") \
            .write.mode("errorifexists").partitionBy("round").parquet(node_root)

        first_round = round_nodes.groupBy("id").agg(F.min("round").alias("r"))
        prior_nodes = self.node_deltas()
        if prior_nodes is not None:
            first_round = first_round.unionByName(
                prior_nodes.select("id").distinct().select("id", F.lit(-1).cast("bigint")
                                                           .alias("r"))
            ).groupBy("id").agg(F.min("r").alias("r"))
        rows = usable_edges(edges.where(newer)).select(*TRIPLE, _round().alias("round"))
        fresh = after_their_nodes(rows, first_round).groupBy(*TRIPLE).agg(F.min("round").alias("first_round"))
        prior_edges = self.edge_deltas()
        if prior_edges is not None:
            fresh = fresh.join(prior_edges.select(*TRIPLE), TRIPLE, "left_anti")
        fresh.select(*TRIPLE, "first_round", F.col("first_round").alias("round")) \
            .write.mode("errorifexists").partitionBy("round").parquet(edge_root)

        for r in pending:
            parts = {"nodes": f"{node_root}/round={r}", "edges": f"{edge_root}/round={r}"}
            manifest = {k: (v if path_exists(self.spark, v) else None) for k, v in parts.items()}
            write_text(self.spark, f"{self.root}/_rounds/{r:012d}", json.dumps(manifest))


def _round():
    return F.expr("file_id div 1000000")


def graph_nodes_with_position(nodes: DataFrame) -> DataFrame:
    """Last row per (label, id) with its position, for round deltas."""
    labelled = nodes.select("id", "name", "file_id", "line_no",
                            graph_label(F.col("kind")).alias("label"))
    last = labelled.groupBy("label", "id").agg(
        F.max(F.struct("file_id", "line_no", "name")).alias("_last"))
    return last.select("label", "id", null_as_empty(F.col("_last.name")).alias("name"),
                       F.col("_last.file_id").alias("file_id"),
                       F.col("_last.line_no").alias("line_no"))


__all__ = ["GraphStore", "IncrementalGraphStore", "graph_as_of_release", "load_graph",
           "load_graph_from_tsv", "stage_tsv", "usable_edges"]
