"""Node operators: last-row-wins reduction, graph nodes, versions, checks.

"Last row" always means last in input order (file_id, line_no).  It is found
with a grouped max over a (file_id, line_no, ...) struct: a map-side partial
aggregate, so an id delivered a huge number of times costs no single task more
than its share, unlike a per-id window sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biograph.functions import graph_label, null_as_empty
from biograph.operators.lines import distinct_lines
from biograph.schema import KNOWN_LABELS
from biograph.session import cut_lineage


def _last_by_position(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    last = F.max(F.struct("file_id", "line_no", *values)).alias("_last")
    out = rows.groupBy(*keys).agg(last)
    return out.select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values],
                      F.col("_last.file_id").alias("file_id"),
                      F.col("_last.line_no").alias("line_no"))


def latest_nodes(nodes: DataFrame) -> DataFrame:
    """One row per exact id: name, kind and position of its last delivered row.

    Nulls are kept; exact copies do not change the result."""
    return _last_by_position(nodes, ["id"], ["name", "kind"]).select(
        "id", "name", "kind", "file_id", "line_no"
    )


def node_names(nodes: DataFrame) -> DataFrame:
    """(id, name, kind) of every id's last row, with a null name read as ''."""
    last = latest_nodes(nodes)
    return last.select("id", null_as_empty(F.col("name")).alias("name"), "kind")


def compound_names(nodes: DataFrame, kind: str = "Compound") -> DataFrame:
    """(id, name) from the last row per id among rows of kind ``kind`` exactly."""
    rows = nodes.where(F.col("kind") == F.lit(kind))
    last = _last_by_position(rows, ["id"], ["name"])
    return last.select("id", null_as_empty(F.col("name")).alias("name"))


def graph_nodes(nodes: DataFrame) -> DataFrame:
    """Typed graph nodes (label, id, name): one per (label, id), named by the
    pair's last row, a null name becoming ''."""
    labelled = nodes.select("id", "name", "file_id", "line_no",
                            graph_label(F.col("kind")).alias("label"))
    last = _last_by_position(labelled, ["label", "id"], ["name"])
    return last.select("label", "id", null_as_empty(F.col("name")).alias("name"))


def node_ids(nodes: DataFrame) -> DataFrame:
    """Distinct ids of a node table (delivered rows or graph nodes)."""
    return nodes.select("id").distinct()


def check_unique_ids(nodes: DataFrame, labels: tuple[str, ...] = KNOWN_LABELS) -> DataFrame:
    """(label, id, n) for ids seen on more than one distinct line within one of
    the constrained kinds; copies of a line count once."""
    rows = nodes.where(F.col("kind").isin(*labels)).select(
        F.col("kind").alias("label"), "id", "file_id", "line_no"
    ).distinct()
    counts = rows.groupBy("label", "id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > 1)


def node_versions(nodes: DataFrame, partitions: int | None = None) -> DataFrame:
    """Version history per id: a version starts at the id's first row and at
    every row whose (name, kind) differs from the previous row's.

    No task holds a whole history.  Lines are range-partitioned by
    (id, file_id, line_no) into ``partitions`` (by default the session's
    shuffle partitions), so a long history is split over several partitions,
    and each partition is scanned in order on its own.  Only a partition's
    first id can continue from an earlier partition and only its last id into
    a later one; tables with one or two rows per partition carry those links
    (the row before the partition, version offsets, the next version start).
    The partitioned lines are written to the checkpoint folder so every
    branch sees the same partitions."""
    order = ["id", "file_id", "line_no"]
    rows = distinct_lines(nodes.select("id", "name", "kind", "file_id", "line_no", "loaded_at"))
    ranged = rows.repartitionByRange(partitions, *order) if partitions \
        else rows.repartitionByRange(*order)
    ranged = cut_lineage(ranged.withColumn("_part", F.spark_partition_id()))

    # one row per non-empty partition: its first id, last id and the last row
    # of the partition before it
    ends = ranged.groupBy("_part").agg(F.min(F.struct(*order)).alias("_first"),
                                       F.max(F.struct(*order, "name", "kind")).alias("_last"))
    ends = ends.select("_part", F.col("_first.id").alias("first_id"),
                       F.col("_last.id").alias("last_id"),
                       F.lag("_last").over(Window.orderBy("_part")).alias("_before"))

    in_part = Window.partitionBy("_part").orderBy(*order)
    lined = ranged.withColumn("_prev", F.lag(F.struct("id", "name", "kind")).over(in_part)) \
        .join(F.broadcast(ends.select("_part", "_before")), "_part")
    first_in_part = F.col("_prev").isNull()

    def prev(field):
        return F.when(first_in_part, F.col(f"_before.{field}")).otherwise(F.col(f"_prev.{field}"))
    same = prev("id").eqNullSafe(F.col("id")) & prev("name").eqNullSafe(F.col("name")) \
        & prev("kind").eqNullSafe(F.col("kind"))
    starts = lined.where(~same).select("_part", "id", "name", "kind", "file_id", "line_no",
                                       "loaded_at")

    per_id = Window.partitionBy("_part", "id").orderBy("file_id", "line_no")
    local = starts.select("_part", "id", "name", "kind", "loaded_at",
                          F.row_number().over(per_id).alias("_n"),
                          F.lead("loaded_at").over(per_id).alias("_next"))

    # ids that may span partitions: the first and last id of each partition
    edge_ids = ends.select("_part", F.col("first_id").alias("id")).unionByName(
        ends.select("_part", F.col("last_id").alias("id"))).distinct()
    spans = starts.join(F.broadcast(edge_ids), ["_part", "id"], "left_semi") \
        .groupBy("_part", "id").agg(
            F.count(F.lit(1)).alias("_count"),
            F.min(F.struct("file_id", "line_no", "loaded_at")).alias("_first_start"))
    chain = Window.partitionBy("id").orderBy("_part")
    links = spans.select(
        "_part", "id",
        F.coalesce(F.sum("_count").over(chain.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.lead(F.col("_first_start.loaded_at")).over(chain).alias("_next_start"))

    out = local.join(F.broadcast(links), ["_part", "id"], "left")
    return out.select(
        "id",
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_n")).cast("bigint").alias("version"),
        "name",
        "kind",
        F.col("loaded_at").alias("valid_from"),
        F.coalesce(F.col("_next"), F.col("_next_start")).alias("valid_to"),
    )


def upsert_nodes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge node rows into a stored (label, id, name) table.

    ``incoming`` holds delivered rows (id, name, kind, file_id, line_no); they
    are reduced to their last row per (label, id).  New pairs are inserted,
    existing ones take the incoming name, and nothing is deleted."""
    fresh = graph_nodes(incoming)
    kept = stored.select("label", "id", "name").join(fresh, ["label", "id"], "left_anti")
    return kept.unionByName(fresh)


def name_search(graph_node_table: DataFrame, term: str = "fib") -> DataFrame:
    """Graph nodes whose name contains ``term``, both lower-cased (Unicode rules)."""
    return graph_node_table.where(
        F.lower(F.col("name")).contains(F.lower(F.lit(term)))
    ).select("label", "id", "name")


# Reference SQL (DuckDB) for the node operators with default parameters.
# LAST_ROW_CTE: every id's last delivered row.
LAST_ROW_CTE = """
last_row AS (
  SELECT id, name, kind, file_id, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_id DESC, line_no DESC) AS rn
    FROM kg_nodes) WHERE rn = 1)
"""

# GRAPH_NODES_CTE: one typed node per (label, id), named by its last row.
GRAPH_NODES_CTE = """
labelled AS (
  SELECT *, CASE WHEN kind IN ('Disease', 'Gene', 'Compound', 'Anatomy') THEN kind
                 ELSE 'Other' END AS label FROM kg_nodes),
gn AS (
  SELECT label, id, coalesce(name, '') AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY label, id ORDER BY file_id DESC, line_no DESC)
      AS rn FROM labelled) WHERE rn = 1)
"""

LATEST_NODES_SQL = f"WITH {LAST_ROW_CTE} SELECT * FROM last_row"

CHECK_UNIQUE_IDS_SQL = """
SELECT kind AS label, id, count(DISTINCT (file_id, line_no)) AS n FROM kg_nodes
WHERE kind IN ('Disease', 'Gene', 'Compound', 'Anatomy')
GROUP BY kind, id HAVING count(DISTINCT (file_id, line_no)) > 1
"""

NODE_VERSIONS_SQL = """
WITH l AS (SELECT DISTINCT id, name, kind, file_id, line_no, loaded_at FROM kg_nodes),
s AS (
  SELECT *, lag(name) OVER w AS pn, lag(kind) OVER w AS pk, row_number() OVER w AS rn
  FROM l WINDOW w AS (PARTITION BY id ORDER BY file_id, line_no)),
v AS (
  SELECT * FROM s
  WHERE rn = 1 OR NOT (pn IS NOT DISTINCT FROM name AND pk IS NOT DISTINCT FROM kind))
SELECT id, row_number() OVER w AS version, name, kind, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY id ORDER BY file_id, line_no)
"""

UPSERT_NODES_SQL = """
WITH labelled AS (
  SELECT *, CASE WHEN kind IN ('Disease', 'Gene', 'Compound', 'Anatomy') THEN kind
                 ELSE 'Other' END AS label FROM kg_nodes),
stored AS (
  SELECT label, id, coalesce(name, '') AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY label, id ORDER BY file_id DESC, line_no DESC)
      AS rn FROM labelled WHERE release <= 6) WHERE rn = 1),
incoming AS (
  SELECT label, id, coalesce(name, '') AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY label, id ORDER BY file_id DESC, line_no DESC)
      AS rn FROM labelled WHERE release > 6) WHERE rn = 1)
SELECT s.* FROM stored s ANTI JOIN incoming i ON s.label = i.label AND s.id = i.id
UNION ALL SELECT * FROM incoming
"""

NAME_SEARCH_SQL = f"""
WITH {GRAPH_NODES_CTE}
SELECT label, id, name FROM gn WHERE contains(lower(name), lower('fib'))
"""
