"""How disease profiles change from release to release.

A profile entry exists from the release on that has both its edge and its
neighbour, for as long as its disease is one.  Edges and node ids only ever come;
whether an id is a disease depends on its last row and can change back and forth.
So all releases are compared in one pass: entries are counted by the release
that completes them, and these counts meet the spans of releases in which the id
is a disease."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biograph.operators.joins import join_unique
from biograph.operators.lines import ORIENT_EDGES_SQL, orient_edges
from biograph.schema import DISEASE_GENE_CODES, DRUG_CODES, LOCALIZES

LISTS = {"drugs": DRUG_CODES, "genes": DISEASE_GENE_CODES, "anatomies": (LOCALIZES,)}


def disease_spans(nodes: DataFrame) -> DataFrame:
    """(disease_id, since, until): the releases from ``since`` on, and before
    ``until`` unless that is null, as of which the id's last row has the kind
    Disease.  An id has at most one row per release here, so its history is short."""
    last = nodes.groupBy("id", "release").agg(F.max(F.struct("file_id", "line_no", "kind")).alias("row"))
    releases = Window.partitionBy("id").orderBy("release")
    known = last.withColumn("row", F.max("row").over(releases)) \
        .withColumn("is_disease", F.coalesce(F.col("row.kind") == "Disease", F.lit(False)))
    turns = known.withColumn("before", F.lag("is_disease", 1, False).over(releases)) \
        .where(F.col("is_disease") != F.col("before"))
    return turns.withColumn("until", F.lead("release").over(releases)).where("is_disease") \
        .select(F.col("id").alias("disease_id"), F.col("release").alias("since"), "until")


def profile_changes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per release and disease the number of entries that its profile gained and
    lost in each list since the release before; rows of zeros are left out.  A
    profile as of a release is made from the rows of that release and earlier
    ones, however late they came."""
    first_edge = orient_edges(edges, "release", dedupe=False).groupBy("anchor", "neighbor", "relation").agg(
        F.min("release").alias("edge_since"))
    first_node = nodes.groupBy(F.col("id").alias("neighbor")).agg(F.min("release").alias("node_since"))
    complete = join_unique(first_edge, first_node, "neighbor") \
        .groupBy(F.col("anchor").alias("disease_id"), F.greatest("edge_since", "node_since").alias("complete")) \
        .agg(*[F.count_if(F.col("relation").isin(*codes)).alias(name) for name, codes in LISTS.items()])
    held = complete.join(disease_spans(nodes), "disease_id") \
        .where(F.col("until").isNull() | (F.col("complete") < F.col("until")))
    came, went = F.greatest("complete", "since").alias("release"), F.col("until").alias("release")
    none = F.lit(0).cast("long")
    gained = held.select(came, "disease_id", *[c for name in LISTS for c in (
        F.col(name).alias(f"{name}_gained"), none.alias(f"{name}_lost"))])
    lost = held.where(F.col("until").isNotNull()).select(went, "disease_id", *[c for name in LISTS for c in (
        none.alias(f"{name}_gained"), F.col(name).alias(f"{name}_lost"))])
    counts = [f"{name}_{way}" for name in LISTS for way in ("gained", "lost")]
    return gained.unionByName(lost).groupBy("release", "disease_id").agg(*[F.sum(c).alias(c) for c in counts])


def _changes_sql() -> str:
    counts = ",\n  ".join(f"count(*) FILTER (list = '{name}' AND way = '{way}') AS {name}_{way}"
                          for name in LISTS for way in ("gained", "lost"))
    return f"""
WITH releases AS (
  SELECT release, lead(release) OVER (ORDER BY release) AS next FROM (
    SELECT release FROM kg_nodes UNION SELECT release FROM kg_edges)),
last_rows AS (
  SELECT r.release, r.next, n.id, n.kind FROM releases r JOIN kg_nodes n ON n.release <= r.release
  QUALIFY row_number() OVER (PARTITION BY r.release, n.id ORDER BY n.file_id DESC, n.line_no DESC) = 1),
oriented AS (
  SELECT DISTINCT o.*, e.release,
    CASE WHEN relation IN ('CtD', 'CpD') THEN 'drugs' WHEN relation = 'DlA' THEN 'anatomies' ELSE 'genes' END AS list
  FROM ({ORIENT_EDGES_SQL}) o JOIN kg_edges e USING (file_id, line_no)),
entries AS (
  SELECT DISTINCT d.release, d.next, d.id AS disease_id, o.list, o.neighbor, o.relation
  FROM last_rows d JOIN oriented o ON o.anchor = d.id AND o.release <= d.release
  JOIN last_rows n ON n.id = o.neighbor AND n.release = d.release
  WHERE d.kind = 'Disease'),
changes AS (
  SELECT release, disease_id, list, 'gained' AS way FROM entries e WHERE NOT EXISTS (
    FROM entries p WHERE p.next = e.release AND p.disease_id = e.disease_id
      AND p.neighbor = e.neighbor AND p.relation = e.relation)
  UNION ALL
  SELECT next, disease_id, list, 'lost' FROM entries e WHERE next IS NOT NULL AND NOT EXISTS (
    FROM entries p WHERE p.release = e.next AND p.disease_id = e.disease_id
      AND p.neighbor = e.neighbor AND p.relation = e.relation))
SELECT release, disease_id,
  {counts}
FROM changes GROUP BY release, disease_id
"""


# Reference SQL (DuckDB): every release's entries in full, compared with the next.
PROFILE_CHANGES_SQL = _changes_sql()
