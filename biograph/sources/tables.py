"""Readers for the delivered tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("kg_nodes", "kg_edges", "node_lines", "edge_lines", "metaedge_types",
          "lookup_requests")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One delivered table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def kg_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kg_nodes")


def kg_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kg_edges")
