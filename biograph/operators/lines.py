"""Selections over delivered node and edge lines.

Delivered rows carry ``file_id`` and ``line_no``; rows equal in both are exact
copies of one input line.  Every operator here returns one row per line.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.functions import edge_sign, edge_tag, graph_label
from biograph.schema import COMPOUND_PREFIX, DRUG_CODES, PROFILE_CODES


def distinct_lines(rows: DataFrame) -> DataFrame:
    """One row per input line.  Copies are identical, so the partial hash
    aggregate collapses them before the shuffle, without sorting."""
    return rows.distinct()


def nodes_of_kind(nodes: DataFrame, kind: str = "Compound") -> DataFrame:
    """Node lines whose kind equals ``kind`` exactly."""
    picked = nodes.where(F.col("kind") == F.lit(kind))
    return distinct_lines(picked.select("file_id", "line_no", "id", "name"))


def normalize_labels(nodes: DataFrame) -> DataFrame:
    """The graph label of every node line: a known kind, else ``Other``."""
    rows = distinct_lines(nodes.select("file_id", "line_no", "id", "kind"))
    return rows.select("file_id", "line_no", "id", graph_label(F.col("kind")).alias("label"))


def edges_of_type(edges: DataFrame, types: Iterable[str] = ("CuG", "CdG")) -> DataFrame:
    """Edge lines whose metaedge is one of ``types``, compared exactly."""
    picked = edges.where(F.col("metaedge").isin(*list(types)))
    return distinct_lines(picked.select("file_id", "line_no", "source", "metaedge", "target"))


def compound_edges(edges: DataFrame, prefix: str = COMPOUND_PREFIX) -> DataFrame:
    """Edge lines whose source starts with ``prefix`` (case-sensitive, untrimmed)."""
    picked = edges.where(F.col("source").startswith(prefix))
    return distinct_lines(picked.select("file_id", "line_no", "source", "metaedge", "target"))


def tag_edges(edges: DataFrame, prefix: str = COMPOUND_PREFIX) -> DataFrame:
    """Distinct (source, tag, target) of compound edges: tag 'G' for a gene hit,
    'D' for a treating or palliating edge.  Other codes are left out."""
    tagged = edges.where(
        F.col("source").startswith(prefix) & F.col("target").isNotNull()
    ).select("source", edge_tag(F.col("metaedge")).alias("tag"), "target")
    return tagged.where(F.col("tag").isNotNull()).distinct()


def orient_edges(edges: DataFrame, *more: str, dedupe: bool = True) -> DataFrame:
    """Profile edge lines keyed on their disease end.

    For treating and palliating edges the disease is the target, for the
    others (localizes, disease-gene codes) the source.  Kinds are not checked.
    ``dedupe=False`` skips the per-line de-duplication for callers that
    aggregate anyway.  Other columns are kept if named.
    """
    picked = edges.where(F.col("target").isNotNull() & F.col("metaedge").isin(*PROFILE_CODES))
    is_drug = F.col("metaedge").isin(*DRUG_CODES)
    oriented = picked.select(
        "file_id",
        "line_no",
        F.when(is_drug, F.col("target")).otherwise(F.col("source")).alias("anchor"),
        F.when(is_drug, F.col("source")).otherwise(F.col("target")).alias("neighbor"),
        F.col("metaedge").alias("relation"),
        *more,
    )
    return distinct_lines(oriented) if dedupe else oriented


def sign_edges(edges: DataFrame) -> DataFrame:
    """Regulation edge lines with their sign (+1 up, -1 down)."""
    signed = edges.select(
        "file_id", "line_no", "source", "metaedge", "target",
        edge_sign(F.col("metaedge")).alias("sign"),
    )
    return distinct_lines(signed.where(F.col("sign").isNotNull()))


# Reference SQL (DuckDB, tables as views under their names) stating the rows
# of the selections above with their default parameters.
NODES_OF_KIND_SQL = """
SELECT DISTINCT file_id, line_no, id, name FROM kg_nodes WHERE kind = 'Compound'
"""

NORMALIZE_LABELS_SQL = """
SELECT DISTINCT file_id, line_no, id,
       CASE WHEN kind IN ('Disease', 'Gene', 'Compound', 'Anatomy') THEN kind ELSE 'Other' END
         AS label
FROM kg_nodes
"""

EDGES_OF_TYPE_SQL = """
SELECT DISTINCT file_id, line_no, source, metaedge, target FROM kg_edges
WHERE metaedge IN ('CuG', 'CdG')
"""

COMPOUND_EDGES_SQL = """
SELECT DISTINCT file_id, line_no, source, metaedge, target FROM kg_edges
WHERE starts_with(source, 'Compound::')
"""

TAG_EDGES_SQL = """
SELECT DISTINCT source,
       CASE WHEN metaedge IN ('CbG', 'CuG', 'CdG') THEN 'G' ELSE 'D' END AS tag, target
FROM kg_edges
WHERE starts_with(source, 'Compound::') AND target IS NOT NULL
  AND metaedge IN ('CbG', 'CuG', 'CdG', 'CtD', 'CpD')
"""

ORIENT_EDGES_SQL = """
SELECT DISTINCT file_id, line_no,
       CASE WHEN metaedge IN ('CtD', 'CpD') THEN target ELSE source END AS anchor,
       CASE WHEN metaedge IN ('CtD', 'CpD') THEN source ELSE target END AS neighbor,
       metaedge AS relation
FROM kg_edges
WHERE target IS NOT NULL AND metaedge IN ('CtD', 'CpD', 'DlA', 'DuG', 'DdG', 'DaG')
"""

SIGN_EDGES_SQL = """
SELECT DISTINCT file_id, line_no, source, metaedge, target,
       CAST(CASE WHEN metaedge IN ('AuG', 'CuG') THEN 1 ELSE -1 END AS INTEGER) AS sign
FROM kg_edges WHERE metaedge IN ('AuG', 'AdG', 'CuG', 'CdG')
"""
