"""Ids that name no node, and the node that each most likely means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograph.operators.joins import join_unique
from biograph.operators.nodes import node_ids


def folded(value: Column) -> Column:
    """The value in lower case, without white space at its ends."""
    return F.regexp_replace(F.lower(value), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def unknown_id_repairs(nodes: DataFrame, edges: DataFrame, requests: DataFrame) -> DataFrame:
    """(id, edge_lines, requests, matches, node_id) for every id in edge rows or
    lookup requests that equals no node's.

    ``edge_lines`` and ``requests`` count the lines and requests that hold it,
    ``matches`` the node ids that differ from it only in case and in white space
    at the ends.  ``node_id`` is that node's id if there is exactly one."""
    ids = node_ids(nodes)
    ends = edges.select("file_id", "line_no", F.explode(F.array("source", "target")).alias("id"))
    asked = requests.groupBy(F.col("disease_id").alias("id")).agg(F.count("*").alias("requests"))
    # Few ids are unknown, so they are found first and only their lines compared.
    unknown = ends.select("id").union(asked.select("id")).where(F.col("id").isNotNull()).distinct() \
        .join(ids, "id", "left_anti")
    lines = join_unique(ends, unknown, "id", "left_semi").distinct().groupBy("id").agg(
        F.count("*").alias("edge_lines"))
    alike = ids.groupBy(folded(F.col("id")).alias("key")).agg(
        F.count("*").alias("matches"), F.min("id").alias("node_id"))
    found = unknown.withColumn("key", folded(F.col("id"))).join(alike, "key", "left") \
        .join(lines, "id", "left").join(asked, "id", "left").fillna(0, ["edge_lines", "requests", "matches"])
    return found.select("id", "edge_lines", "requests", "matches",
                        F.when(F.col("matches") == 1, F.col("node_id")).alias("node_id"))


# Reference SQL (DuckDB).  The class holds the characters that Unicode counts as
# white space.
_SPACE = r"[\x09-\x0D\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
UNKNOWN_ID_REPAIRS_SQL = f"""
WITH ids AS (SELECT DISTINCT id FROM kg_nodes),
ends AS (SELECT source AS id, file_id, line_no FROM kg_edges UNION SELECT target, file_id, line_no FROM kg_edges),
unknown AS (SELECT id FROM ends UNION SELECT disease_id FROM lookup_requests),
folded AS (SELECT id AS node, regexp_replace(lower(id), '^{_SPACE}+|{_SPACE}+$', '', 'g') AS key FROM ids)
SELECT u.id, (SELECT count(*) FROM ends e WHERE e.id = u.id) AS edge_lines,
  (SELECT count(*) FROM lookup_requests r WHERE r.disease_id = u.id) AS requests,
  count(node) AS matches, CASE WHEN count(node) = 1 THEN min(node) END AS node_id
FROM unknown u LEFT JOIN folded f
  ON f.key = regexp_replace(lower(u.id), '^{_SPACE}+|{_SPACE}+$', '', 'g')
WHERE u.id IS NOT NULL AND u.id NOT IN (FROM ids) GROUP BY u.id
"""
