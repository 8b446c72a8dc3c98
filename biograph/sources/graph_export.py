"""The graph as TSV files with a header each, for other graph and document
stores to load."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.operators.edges import GRAPH_EDGES_CTE
from biograph.operators.nodes import GRAPH_NODES_CTE
from biograph.sources.store import VersionedTable

HEADERS = {"nodes": ("id", "name", "kind"), "edges": ("source", "metaedge", "target")}
LINES_PER_FILE = 2_000_000


def quoted(field: Column) -> Column:
    """The field as it is, in double quotes only if it could be misread."""
    needs_quotes = field.rlike("[\t\n\r]") | field.startswith('"')
    return F.when(needs_quotes, F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))) \
        .otherwise(field)


def graph_lines(gn: DataFrame, ge: DataFrame) -> DataFrame:
    """(section, line): one line for every node and every edge."""
    tables = {"nodes": gn.select("id", "name", F.col("label").alias("kind")), "edges": ge}
    nodes, edges = (table.select(F.lit(section).alias("section"), F.concat_ws(
        "\t", *[quoted(F.col(c)) for c in HEADERS[section]]).alias("line")) for section, table in tables.items())
    return nodes.unionByName(edges)


def write_graph_lines(spark: SparkSession, lines: DataFrame, root: str) -> dict[str, str]:
    """Write each section as UTF-8 text files that all start with its header, in
    place of the last export; returns the folders."""
    folders = {}
    for section, columns in HEADERS.items():
        rows = lines.where(F.col("section") == section)
        files = max(1, math.ceil(rows.count() / LINES_PER_FILE))
        headers = spark.range(files).select(
            F.col("id").cast("int").alias("file"), F.lit(0).alias("place"), F.lit("\t".join(columns)).alias("line"))
        dealt = rows.select(F.pmod(F.xxhash64("line"), F.lit(files)).cast("int").alias("file"),
                            F.lit(1).alias("place"), "line")
        ordered = headers.unionByName(dealt).repartitionById(files, "file").sortWithinPartitions("place")
        table = VersionedTable(spark, f"{root}/{section}")
        version = table.write(ordered.select("line"), writer=lambda df, path: df.write.text(path))
        folders[section] = table.data_path(version)
    return folders


def _export_sql() -> str:
    def line(*columns: str) -> str:
        return " || chr(9) || ".join(
            f"""CASE WHEN regexp_matches({c}, '[\\t\\n\\r]') OR starts_with({c}, '"')
            THEN '"' || replace({c}, '"', '""') || '"' ELSE {c} END""" for c in columns)
    return f"""
WITH {GRAPH_NODES_CTE}, {GRAPH_EDGES_CTE}
SELECT 'nodes' AS section, {line("id", "name", "label")} AS line FROM gn
UNION ALL SELECT 'edges', {line("source", "metaedge", "target")} FROM ge
"""


# Reference SQL (DuckDB).
GRAPH_TSV_EXPORT_SQL = _export_sql()
