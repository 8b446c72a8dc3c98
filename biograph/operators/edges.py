"""Edge operators: graph edges, dangling and rejected lines, audits.

A graph edge is a distinct (source, metaedge, target) whose code is present
and non-empty and whose endpoints are both node ids.  Endpoints that name no
node are mostly few: they are listed first, and rows are checked against the
list where they lie.  If the list is long, rows are joined with the node ids,
and adaptive execution splits the hub gene's share of the target join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biograph.operators.joins import distinct_rows, if_small, join_unique
from biograph.operators.lines import distinct_lines
from biograph.operators.nodes import GRAPH_NODES_CTE, latest_nodes, node_ids

TRIPLE = ["source", "metaedge", "target"]


def usable_edges(edges: DataFrame) -> DataFrame:
    """Edge rows that can be stored: code and target present, code not ''."""
    return edges.where(
        F.col("metaedge").isNotNull() & F.col("target").isNotNull() & (F.col("metaedge") != "")
    )


def endpoints(rows: DataFrame, *others: str) -> DataFrame:
    """Distinct (id, <others>) of the rows' sources and targets."""
    return rows.select(F.explode(F.array("source", "target")).alias("id"), *others) \
        .where(F.col("id").isNotNull()).distinct()


def without_endpoints(rows: DataFrame, exceptions: DataFrame, *others: str) -> DataFrame:
    """Rows with both endpoints, neither of which is in ``exceptions`` (id, <others>)."""
    kept = rows.where(F.col("source").isNotNull() & F.col("target").isNotNull())
    for end in ("source", "target"):
        kept = kept.join(exceptions.withColumnRenamed("id", end), [end, *others], "left_anti")
    return kept


def keep_known_endpoints(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Distinct rows whose source and target both equal an id in ``ids`` exactly."""
    unknown = if_small(endpoints(rows).join(ids, "id", "left_anti"))
    if unknown is not None:
        return distinct_rows(without_endpoints(rows, unknown).select(*rows.columns), rows.count())
    src = ids.select(F.col("id").alias("source"))
    dst = ids.select(F.col("id").alias("target"))
    return join_unique(join_unique(distinct_rows(rows), src, "source", "left_semi"), dst, "target", "left_semi")


def after_their_nodes(rows: DataFrame, first_round: DataFrame) -> DataFrame:
    """Rows (source, metaedge, target, round) whose endpoints both came in that
    round or earlier; ``first_round`` (id, r) tells when each node came."""
    early = if_small(endpoints(rows, "round").join(first_round, "id", "left").where(
        F.col("r").isNull() | (F.col("r") > F.col("round"))).select("id", "round"))
    if early is not None:
        return without_endpoints(rows, early, "round").select(*rows.columns)
    placed = rows.distinct()
    for end in ("source", "target"):
        placed = join_unique(placed, first_round.withColumnRenamed("id", end), end) \
            .where(F.col("r") <= F.col("round")).drop("r")
    return placed.select(*rows.columns)


def graph_edges(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Distinct usable triples whose two endpoints are in ``ids``."""
    return keep_known_endpoints(usable_edges(edges).select(*TRIPLE), ids).select(*TRIPLE)


def late_valid_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges that a load round by round drops for good, because all their rows
    came before both endpoints were nodes: (source, metaedge, target,
    delivered_round, ready_round), with the first round that held the edge and
    the one by whose end both its nodes had come."""
    delivery = F.expr("file_id div 1000000")
    first = nodes.groupBy("id").agg(F.min(delivery).alias("r"))
    rows = usable_edges(edges).groupBy(*TRIPLE).agg(
        F.min(delivery).alias("delivered_round"), F.max(delivery).alias("_last"))
    placed = join_unique(rows, first.select(F.col("id").alias("source"), F.col("r").alias("_rs")), "source")
    placed = join_unique(placed, first.select(F.col("id").alias("target"), F.col("r").alias("_rt")), "target") \
        .withColumn("ready_round", F.greatest("_rs", "_rt"))
    return placed.where(F.col("_last") < F.col("ready_round")) \
        .select(*TRIPLE, "delivered_round", "ready_round")


def drop_dangling_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edge lines whose source and target both name existing nodes; each line once."""
    return keep_known_endpoints(edges.select("file_id", "line_no", *TRIPLE), node_ids(nodes)) \
        .select("file_id", "line_no", *TRIPLE)


def quarantine_bad_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edge lines the graph load rejects, with the first reason that applies."""
    lines, ids = edges.select("file_id", "line_no", *TRIPLE), node_ids(nodes)
    unknown = if_small(endpoints(lines).join(ids, "id", "left_anti"))
    if unknown is not None:
        flagged = lines
        for end, flag in (("source", "_no_src"), ("target", "_no_dst")):
            flagged = flagged.join(unknown.select(F.col("id").alias(end), F.lit(True).alias(flag)), end, "left")
        no_source, no_target = F.col("source").isNull() | F.col("_no_src"), F.col("_no_dst")
    else:
        flagged = join_unique(
            distinct_lines(lines), ids.select(F.col("id").alias("source"), F.lit(True).alias("_src_ok")), "source", "left")
        flagged = join_unique(
            flagged, ids.select(F.col("id").alias("target"), F.lit(True).alias("_dst_ok")), "target", "left")
        no_source, no_target = F.col("_src_ok").isNull(), F.col("_dst_ok").isNull()
    reason = (
        F.when(F.col("metaedge").isNull() | F.col("target").isNull(), F.lit("missing_field"))
        .when(F.col("metaedge") == "", F.lit("empty_code"))
        .when(no_source, F.lit("unknown_source"))
        .when(no_target, F.lit("unknown_target"))
    )
    out = flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return distinct_lines(out.select("file_id", "line_no", *TRIPLE, "reason"))


def merge_edges(stored: DataFrame, incoming: DataFrame, ids: DataFrame) -> DataFrame:
    """Add incoming edge rows to a stored triple table, each triple once,
    keeping only incoming rows whose endpoints are in ``ids``."""
    fresh = graph_edges(incoming, ids)
    return stored.select(*TRIPLE).unionByName(fresh).distinct()


def metaedge_endpoint_check(graph_edge_table: DataFrame, nodes: DataFrame,
                            vocabulary: DataFrame) -> DataFrame:
    """Stored edges whose code is unknown or whose endpoint kinds differ from
    the vocabulary's; a node's kind is that of its last row, null as ''.

    The vocabulary is a fixed list of edge types, so it is broadcast."""
    kinds = latest_nodes(nodes).select("id", F.coalesce("kind", F.lit("")).alias("kind"))
    vocab = F.broadcast(vocabulary.select(
        F.col("code").alias("metaedge"), F.col("source_kind").alias("_want_src"),
        F.col("target_kind").alias("_want_dst"), F.lit(True).alias("_known"),
    ))
    joined = join_unique(
        graph_edge_table.join(vocab, "metaedge", "left"),
        kinds.select(F.col("id").alias("source"), F.col("kind").alias("_src_kind")), "source", "left")
    joined = join_unique(
        joined, kinds.select(F.col("id").alias("target"), F.col("kind").alias("_dst_kind")), "target", "left")
    src_kind = F.coalesce(F.col("_src_kind"), F.lit(""))
    dst_kind = F.coalesce(F.col("_dst_kind"), F.lit(""))
    problem = (
        F.when(F.col("_known").isNull(), F.lit("unknown_code"))
        .when(src_kind != F.col("_want_src"), F.lit("source_kind"))
        .when(dst_kind != F.col("_want_dst"), F.lit("target_kind"))
    )
    out = joined.withColumn("problem", problem).where(F.col("problem").isNotNull())
    return out.select(*TRIPLE, "problem")


def duplicate_edge_report(edges: DataFrame) -> DataFrame:
    """Triples delivered on two or more distinct lines, with the line count and
    the first file they appeared in."""
    rows = edges.where(F.col("metaedge").isNotNull() & F.col("target").isNotNull())
    lines = rows.select(*TRIPLE, "file_id", "line_no").distinct()
    per_edge = lines.groupBy(*TRIPLE).agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("file_id").alias("first_file_id")
    )
    return per_edge.where(F.col("n_lines") >= 2)


def late_rows_report(edges: DataFrame) -> DataFrame:
    """Per release: lines, lines loaded after the first line of any newer
    release, and the largest such delay in whole seconds.

    Releases are a short fixed list, so the per-release threshold table is
    tiny and is broadcast back to the lines."""
    lines = distinct_lines(edges.select("file_id", "line_no", "release", "loaded_at"))
    firsts = lines.groupBy("release").agg(F.min("loaded_at").alias("_first"))
    newer = Window.orderBy(F.col("release").desc()).rowsBetween(Window.unboundedPreceding, -1)
    thresholds = firsts.select("release", F.min("_first").over(newer).alias("_threshold"))
    marked = lines.join(F.broadcast(thresholds), "release", "left")
    is_late = F.col("_threshold").isNotNull() & (F.col("loaded_at") > F.col("_threshold"))
    delay = F.when(is_late, F.timestamp_diff("SECOND", F.col("_threshold"), F.col("loaded_at")))
    out = marked.groupBy("release").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_late).alias("late_lines"),
        F.coalesce(F.max(delay), F.lit(0)).cast("bigint").alias("max_delay_seconds"),
    )
    return out.select("release", "lines", "late_lines", "max_delay_seconds")


def release_changes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per release: ids first seen, ids renamed against earlier releases, and
    triples first seen.  The per-id window spans at most one row per release."""
    first_release = nodes.groupBy("id").agg(F.min("release").alias("release"))
    new_nodes = first_release.groupBy("release").agg(F.count(F.lit(1)).alias("new_nodes"))

    per_release = nodes.groupBy("id", "release").agg(
        F.max(F.struct("file_id", "line_no", "name")).alias("_last")
    )
    earlier = Window.partitionBy("id").orderBy("release").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_prev = per_release.select(
        "id", "release", F.col("_last.name").alias("_name"),
        F.max("_last").over(earlier).alias("_prev"),
    )
    renamed = with_prev.where(
        F.col("_prev").isNotNull() & ~F.col("_name").eqNullSafe(F.col("_prev.name"))
    ).groupBy("release").agg(F.count(F.lit(1)).alias("renamed_nodes"))

    triples = edges.where(F.col("metaedge").isNotNull() & F.col("target").isNotNull())
    edge_first = triples.groupBy(*TRIPLE).agg(F.min("release").alias("release"))
    new_edges = edge_first.groupBy("release").agg(F.count(F.lit(1)).alias("new_edges"))

    releases = nodes.select("release").union(edges.select("release")).distinct()
    out = (
        releases.join(new_nodes, "release", "left")
        .join(renamed, "release", "left")
        .join(new_edges, "release", "left")
    )
    return out.select(
        "release",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("new_nodes", "renamed_nodes", "new_edges")],
    )


def graph_summary(graph_node_table: DataFrame, graph_edge_table: DataFrame) -> DataFrame:
    """Node count per label and distinct edge count per code."""
    node_counts = graph_node_table.groupBy(F.col("label").alias("type")).agg(
        F.count(F.lit(1)).alias("n")
    ).select(F.lit("node").alias("element"), "type", "n")
    edge_counts = graph_edge_table.groupBy(F.col("metaedge").alias("type")).agg(
        F.count(F.lit(1)).alias("n")
    ).select(F.lit("edge").alias("element"), "type", "n")
    return node_counts.unionByName(edge_counts)


def node_degrees(graph_edge_table: DataFrame) -> DataFrame:
    """Out- and in-degree per (id, metaedge) over distinct graph edges."""
    ends = graph_edge_table.select(
        F.explode(F.array(
            F.struct(F.col("source").alias("id"), F.lit("out").alias("direction")),
            F.struct(F.col("target").alias("id"), F.lit("in").alias("direction")),
        )).alias("_end"),
        "metaedge",
    )
    counts = ends.groupBy(F.col("_end.id").alias("id"), "metaedge",
                          F.col("_end.direction").alias("direction")).agg(
        F.count(F.lit(1)).alias("degree"))
    return counts.select("id", "metaedge", "direction", "degree")


# Reference SQL (DuckDB) for the edge operators with default parameters.
# GRAPH_EDGES_CTE: the distinct usable triples between node ids.
GRAPH_EDGES_CTE = """
ge AS (
  SELECT DISTINCT source, metaedge, target FROM kg_edges
  WHERE metaedge IS NOT NULL AND target IS NOT NULL AND metaedge <> ''
    AND source IN (SELECT id FROM kg_nodes) AND target IN (SELECT id FROM kg_nodes))
"""

LOAD_GRAPH_SQL = f"WITH {GRAPH_EDGES_CTE} SELECT * FROM ge"

GRAPH_AS_OF_RELEASE_SQL = """
SELECT DISTINCT source, metaedge, target FROM kg_edges
WHERE release <= 6 AND metaedge IS NOT NULL AND target IS NOT NULL AND metaedge <> ''
  AND source IN (SELECT id FROM kg_nodes WHERE release <= 6)
  AND target IN (SELECT id FROM kg_nodes WHERE release <= 6)
"""

INCREMENTAL_GRAPH_LOAD_SQL = """
WITH node_round AS (SELECT id, min(file_id // 1000000) AS r FROM kg_nodes GROUP BY id),
u AS (
  SELECT source, metaedge, target, file_id // 1000000 AS r FROM kg_edges
  WHERE metaedge IS NOT NULL AND target IS NOT NULL AND metaedge <> '')
SELECT u.source, u.metaedge, u.target, min(u.r) AS first_round
FROM u JOIN node_round s ON s.id = u.source AND s.r <= u.r
       JOIN node_round t ON t.id = u.target AND t.r <= u.r
GROUP BY u.source, u.metaedge, u.target
"""

REPLAY_REJECTED_EDGES_SQL = f"""
WITH {GRAPH_EDGES_CTE},
dropped AS (SELECT * FROM ge EXCEPT
            SELECT source, metaedge, target FROM ({INCREMENTAL_GRAPH_LOAD_SQL}))
SELECT source, metaedge, target, min(e.file_id // 1000000) AS delivered_round,
       greatest((SELECT min(file_id // 1000000) FROM kg_nodes WHERE id = source),
                (SELECT min(file_id // 1000000) FROM kg_nodes WHERE id = target)) AS ready_round
FROM dropped JOIN kg_edges e USING (source, metaedge, target) GROUP BY source, metaedge, target
"""

DROP_DANGLING_EDGES_SQL = """
SELECT DISTINCT file_id, line_no, source, metaedge, target FROM kg_edges
WHERE source IN (SELECT id FROM kg_nodes) AND target IN (SELECT id FROM kg_nodes)
"""

QUARANTINE_BAD_EDGES_SQL = """
SELECT * FROM (
  SELECT DISTINCT file_id, line_no, source, metaedge, target,
    CASE WHEN metaedge IS NULL OR target IS NULL THEN 'missing_field'
         WHEN metaedge = '' THEN 'empty_code'
         WHEN source NOT IN (SELECT id FROM kg_nodes) THEN 'unknown_source'
         WHEN target NOT IN (SELECT id FROM kg_nodes) THEN 'unknown_target' END AS reason
  FROM kg_edges) WHERE reason IS NOT NULL
"""

MERGE_EDGES_SQL = """
WITH u AS (SELECT * FROM kg_edges
           WHERE metaedge IS NOT NULL AND target IS NOT NULL AND metaedge <> ''),
stored AS (
  SELECT DISTINCT source, metaedge, target FROM u
  WHERE release <= 6 AND source IN (SELECT id FROM kg_nodes WHERE release <= 6)
    AND target IN (SELECT id FROM kg_nodes WHERE release <= 6)),
incoming AS (
  SELECT DISTINCT source, metaedge, target FROM u
  WHERE release > 6 AND source IN (SELECT id FROM kg_nodes)
    AND target IN (SELECT id FROM kg_nodes))
SELECT * FROM stored UNION SELECT * FROM incoming
"""

METAEDGE_ENDPOINT_CHECK_SQL = f"""
WITH {GRAPH_EDGES_CTE},
k AS (
  SELECT id, coalesce(kind, '') AS kind FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_id DESC, line_no DESC) AS rn
    FROM kg_nodes) WHERE rn = 1),
flagged AS (
  SELECT ge.*, CASE WHEN m.code IS NULL THEN 'unknown_code'
                    WHEN ks.kind <> m.source_kind THEN 'source_kind'
                    WHEN kt.kind <> m.target_kind THEN 'target_kind' END AS problem
  FROM ge LEFT JOIN metaedge_types m ON m.code = ge.metaedge
          LEFT JOIN k ks ON ks.id = ge.source LEFT JOIN k kt ON kt.id = ge.target)
SELECT * FROM flagged WHERE problem IS NOT NULL
"""

DUPLICATE_EDGE_REPORT_SQL = """
SELECT source, metaedge, target, count(DISTINCT (file_id, line_no)) AS n_lines,
       min(file_id) AS first_file_id
FROM kg_edges WHERE metaedge IS NOT NULL AND target IS NOT NULL
GROUP BY source, metaedge, target HAVING count(DISTINCT (file_id, line_no)) >= 2
"""

LATE_ROWS_REPORT_SQL = """
WITH l AS (SELECT DISTINCT file_id, line_no, release, loaded_at FROM kg_edges),
f AS (SELECT release, min(loaded_at) AS first_at FROM l GROUP BY release),
t AS (SELECT a.release, (SELECT min(b.first_at) FROM f b WHERE b.release > a.release) AS thr
      FROM f a)
SELECT l.release, count(*) AS lines,
       count(*) FILTER (WHERE l.loaded_at > t.thr) AS late_lines,
       coalesce(max(CASE WHEN l.loaded_at > t.thr
                         THEN (epoch_us(l.loaded_at) - epoch_us(t.thr)) // 1000000 END), 0)
         AS max_delay_seconds
FROM l JOIN t ON l.release = t.release GROUP BY l.release
"""

RELEASE_CHANGES_SQL = """
WITH r AS (SELECT release FROM kg_nodes UNION SELECT release FROM kg_edges),
nn AS (SELECT r AS release, count(*) AS n FROM
         (SELECT id, min(release) AS r FROM kg_nodes GROUP BY id) GROUP BY r),
pr AS (
  SELECT id, release, name, file_id, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY id, release ORDER BY file_id DESC, line_no DESC)
      AS rn FROM kg_nodes) WHERE rn = 1),
prev AS (
  SELECT a.id, a.release, a.name,
         (SELECT b.name FROM pr b WHERE b.id = a.id AND b.release < a.release
          ORDER BY b.file_id DESC, b.line_no DESC LIMIT 1) AS prev_name,
         EXISTS (SELECT 1 FROM pr b WHERE b.id = a.id AND b.release < a.release) AS has_prev
  FROM pr a),
rn AS (SELECT release, count(*) AS n FROM prev
       WHERE has_prev AND name IS DISTINCT FROM prev_name GROUP BY release),
ne AS (SELECT r AS release, count(*) AS n FROM
         (SELECT source, metaedge, target, min(release) AS r FROM kg_edges
          WHERE metaedge IS NOT NULL AND target IS NOT NULL GROUP BY ALL) GROUP BY r)
SELECT r.release, coalesce(nn.n, 0) AS new_nodes, coalesce(rn.n, 0) AS renamed_nodes,
       coalesce(ne.n, 0) AS new_edges
FROM r LEFT JOIN nn USING (release) LEFT JOIN rn USING (release) LEFT JOIN ne USING (release)
"""


def _graph_sql(select: str) -> str:
    return f"WITH {GRAPH_NODES_CTE}, {GRAPH_EDGES_CTE} {select}"


GRAPH_SUMMARY_SQL = _graph_sql("""
SELECT 'node' AS element, label AS type, count(*) AS n FROM gn GROUP BY label
UNION ALL SELECT 'edge', metaedge, count(*) FROM ge GROUP BY metaedge
""")

NODE_DEGREES_SQL = _graph_sql("""
SELECT id, metaedge, direction, count(*) AS degree FROM (
  SELECT source AS id, metaedge, 'out' AS direction FROM ge
  UNION ALL SELECT target, metaedge, 'in' FROM ge) GROUP BY ALL
""")
