"""Nested profiles per disease and per compound, and their flat renderings.

A profile lists a node's neighbours by edge code.  Entries are unique per
(neighbour id, relation) and ordered by the first input line (file_id,
line_no) on which they appear.  First positions are found with a grouped min
(map-side partial aggregate); the per-node lists are gathered with one
collect_list per list and sorted by position inside the array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biograph.functions import join_names
from biograph.operators.joins import join_unique
from biograph.operators.lines import orient_edges
from biograph.operators.nodes import latest_nodes, node_names
from biograph.schema import (
    ANATOMY_ENTRY,
    DISEASE_GENE_CODES,
    DRUG_CODES,
    GENE_HIT_CODES,
    LOCALIZES,
    NEIGHBOR,
)


def first_seen_neighbors(edges: DataFrame) -> DataFrame:
    """First input position of every (anchor, neighbor, relation) of the
    oriented profile edges."""
    first = orient_edges(edges).groupBy("anchor", "neighbor", "relation").agg(
        F.min(F.struct("file_id", "line_no")).alias("_first"))
    return first.select("anchor", "neighbor", "relation",
                        F.col("_first.file_id").alias("first_file_id"),
                        F.col("_first.line_no").alias("first_line_no"))


def attach_neighbors(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Oriented profile edge lines with the neighbour's current name; lines
    whose neighbour is not a node id are dropped."""
    names = node_names(nodes).select(F.col("id").alias("neighbor"), "name")
    joined = join_unique(orient_edges(edges), names, "neighbor")
    return joined.select("file_id", "line_no", "anchor", "neighbor", "name", "relation")


def _ordered_list(in_list: Column, entry: Column) -> Column:
    # collect_list skips the nulls that rows of other lists produce.
    collected = F.collect_list(F.when(in_list, F.struct(F.col("_pos").alias("pos"),
                                                        entry.alias("e"))))
    return F.transform(F.array_sort(collected), lambda x: x["e"])


def _nest(anchors: DataFrame, entries: DataFrame, lists: dict[str, tuple[tuple[str, ...], bool]],
          key: str) -> DataFrame:
    """Gather ``entries`` (anchor, neighbor, name, relation, _pos) into one
    ordered list per name in ``lists``; anchors without entries get empty lists."""
    aggs = []
    for list_name, (codes, with_relation) in lists.items():
        fields = [F.col("neighbor").alias("id"), F.col("name").alias("name")]
        if with_relation:
            fields.append(F.col("relation").alias("relation"))
        aggs.append(_ordered_list(F.col("relation").isin(*codes), F.struct(*fields)).alias(list_name))
    nested = entries.groupBy(F.col("anchor").alias(key)).agg(*aggs)
    out = anchors.join(nested, key, "left")
    cols = [key, "name"]
    for list_name, (_, with_relation) in lists.items():
        entry_type = NEIGHBOR if with_relation else ANATOMY_ENTRY
        empty = F.array().cast(T.ArrayType(entry_type))
        cols.append(F.coalesce(F.col(list_name), empty).cast(T.ArrayType(entry_type))
                    .alias(list_name))
    return out.select(*cols)


def _entries(first: DataFrame, names: DataFrame, anchors: DataFrame, key: str) -> DataFrame:
    """Entries of first-seen neighbours whose anchor is in ``anchors`` and whose
    neighbour is a node id, carrying the neighbour's name."""
    kept = first.join(anchors.select(F.col(key).alias("anchor")), "anchor", "left_semi")
    return join_unique(kept, names.select(F.col("id").alias("neighbor"), "name"), "neighbor").select(
        "anchor", "neighbor", "name", "relation", "_pos")


def disease_profiles(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One profile per disease: treating or palliating drugs, genes and the
    anatomies where it localizes, each in first-appearance order."""
    names = node_names(nodes)
    diseases = names.where(F.col("kind") == "Disease").select(
        F.col("id").alias("disease_id"), "name")
    first = orient_edges(edges, dedupe=False).groupBy("anchor", "neighbor", "relation").agg(
        F.min(F.struct("file_id", "line_no")).alias("_pos"))
    entries = _entries(first, names, diseases, "disease_id")
    return _nest(diseases, entries, {
        "drugs": (DRUG_CODES, True),
        "genes": (DISEASE_GENE_CODES, True),
        "anatomies": ((LOCALIZES,), False),
    }, "disease_id")


def compound_profiles(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One profile per compound: the diseases it treats or palliates and the
    genes it binds or regulates, each in first-appearance order."""
    names = node_names(nodes)
    compounds = names.where(F.col("kind") == "Compound").select(
        F.col("id").alias("compound_id"), "name")
    rows = edges.where(F.col("target").isNotNull()
                       & F.col("metaedge").isin(*(DRUG_CODES + GENE_HIT_CODES)))
    first = rows.groupBy(F.col("source").alias("anchor"), F.col("target").alias("neighbor"),
                         F.col("metaedge").alias("relation")).agg(
        F.min(F.struct("file_id", "line_no")).alias("_pos"))
    entries = _entries(first, names, compounds, "compound_id")
    return _nest(compounds, entries, {
        "diseases": (DRUG_CODES, True),
        "genes": (GENE_HIT_CODES, True),
    }, "compound_id")


def disease_summaries(profiles: DataFrame) -> DataFrame:
    """Profiles as flat text: entry names joined with ', ', '(none)' when empty."""
    return profiles.select(
        "disease_id", "name",
        join_names(F.col("drugs.name")).alias("drugs"),
        join_names(F.col("genes.name")).alias("genes"),
        join_names(F.col("anatomies.name")).alias("anatomies"),
    )


def disease_gene_counts(profiles: DataFrame) -> DataFrame:
    """Gene entries per relation in each profile."""
    def count(code: str) -> Column:
        return F.size(F.filter("genes", lambda g: g["relation"] == code)).cast("bigint")
    return profiles.select("disease_id", count("DuG").alias("up_count"),
                           count("DdG").alias("down_count"), count("DaG").alias("assoc_count"))


def lookup_profile(profiles: DataFrame, disease_id: str | None) -> DataFrame:
    """The profile whose disease_id equals ``disease_id`` exactly, or no row.

    On a stored, sorted profile table the equality reaches the Parquet scan
    and skips every row group that cannot hold the id."""
    return profiles.where(F.col("disease_id") == F.lit(disease_id).cast("string"))


def answer_profile_requests(requests: DataFrame, summaries: DataFrame) -> DataFrame:
    """Each 'profile' request joined to its disease's summary; unknown ids and
    nulls give no row, repeated requests each get one."""
    asks = requests.where((F.col("ask") == "profile") & F.col("disease_id").isNotNull())
    joined = asks.select("request_id", "disease_id").join(summaries, "disease_id")
    return joined.select("request_id", "disease_id", "name", "drugs", "genes", "anatomies")


def requested_disease_counts(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """Requests per (disease_id, ask), with whether the id is a disease's."""
    counts = requests.where(F.col("disease_id").isNotNull()).groupBy("disease_id", "ask").agg(
        F.count(F.lit(1)).alias("requests"))
    known = latest_nodes(nodes).where(F.col("kind") == "Disease").select(
        F.col("id").alias("disease_id"), F.lit(True).alias("_known"))
    out = counts.join(known, "disease_id", "left")
    return out.select("disease_id", "ask", "requests",
                      F.coalesce("_known", F.lit(False)).alias("known"))


def candidate_requests(requests: DataFrame) -> DataFrame:
    """The requests that ask for a disease's candidates."""
    return requests.where((F.col("ask") == "candidates") & F.col("disease_id").isNotNull())


def answer_candidate_requests(requests: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each 'candidates' request joined to its disease's ranked candidates."""
    asks = candidate_requests(requests)
    joined = asks.select("request_id", "disease_id").join(candidates, "disease_id")
    return joined.select("request_id", "disease_id", "compound_id", "compound_name", "rank")


# Reference SQL (DuckDB) for the profile queries, with default parameters.
_PROFILE_CTE = """
last_row AS (
  SELECT id, coalesce(name, '') AS name, kind FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_id DESC, line_no DESC) AS rn
    FROM kg_nodes) WHERE rn = 1),
o AS (
  SELECT file_id, line_no,
         CASE WHEN metaedge IN ('CtD', 'CpD') THEN target ELSE source END AS anchor,
         CASE WHEN metaedge IN ('CtD', 'CpD') THEN source ELSE target END AS neighbor,
         metaedge AS relation
  FROM kg_edges
  WHERE target IS NOT NULL AND metaedge IN ('CtD', 'CpD', 'DlA', 'DuG', 'DdG', 'DaG')),
f AS (
  SELECT anchor, neighbor, relation, file_id AS ff, line_no AS fl FROM (
    SELECT *, row_number() OVER (PARTITION BY anchor, neighbor, relation
                                 ORDER BY file_id, line_no) AS rn FROM o) WHERE rn = 1),
diseases AS (SELECT id AS disease_id, name FROM last_row WHERE kind = 'Disease'),
e AS (SELECT f.*, n.name FROM f JOIN last_row n ON n.id = f.neighbor
      WHERE f.anchor IN (SELECT disease_id FROM diseases)),
profiles AS (
  SELECT d.disease_id, d.name,
    coalesce((SELECT list({'id': e.neighbor, 'name': e.name, 'relation': e.relation}
                          ORDER BY e.ff, e.fl) FROM e
              WHERE e.anchor = d.disease_id AND e.relation IN ('CtD', 'CpD')), []) AS drugs,
    coalesce((SELECT list({'id': e.neighbor, 'name': e.name, 'relation': e.relation}
                          ORDER BY e.ff, e.fl) FROM e
              WHERE e.anchor = d.disease_id AND e.relation IN ('DuG', 'DdG', 'DaG')), [])
      AS genes,
    coalesce((SELECT list({'id': e.neighbor, 'name': e.name} ORDER BY e.ff, e.fl) FROM e
              WHERE e.anchor = d.disease_id AND e.relation = 'DlA'), []) AS anatomies
  FROM diseases d),
summaries AS (
  SELECT disease_id, name,
    CASE WHEN len(drugs) > 0 THEN array_to_string(list_transform(drugs, lambda x: x.name), ', ')
         ELSE '(none)' END AS drugs,
    CASE WHEN len(genes) > 0 THEN array_to_string(list_transform(genes, lambda x: x.name), ', ')
         ELSE '(none)' END AS genes,
    CASE WHEN len(anatomies) > 0
         THEN array_to_string(list_transform(anatomies, lambda x: x.name), ', ')
         ELSE '(none)' END AS anatomies
  FROM profiles)
"""

FIRST_SEEN_NEIGHBORS_SQL = f"""
WITH {_PROFILE_CTE}
SELECT anchor, neighbor, relation, ff AS first_file_id, fl AS first_line_no FROM f
"""

ATTACH_NEIGHBORS_SQL = f"""
WITH {_PROFILE_CTE}
SELECT DISTINCT o.file_id, o.line_no, o.anchor, o.neighbor, n.name, o.relation
FROM o JOIN last_row n ON n.id = o.neighbor
"""

BUILD_DISEASE_PROFILES_SQL = f"WITH {_PROFILE_CTE} SELECT * FROM profiles"

LOOKUP_PROFILE_SQL = f"""
WITH {_PROFILE_CTE} SELECT * FROM profiles WHERE disease_id = 'Disease::DZ:0000001'
"""

DISEASE_SUMMARIES_SQL = f"WITH {_PROFILE_CTE} SELECT * FROM summaries"

DISEASE_GENE_COUNTS_SQL = f"""
WITH {_PROFILE_CTE}
SELECT disease_id, len(list_filter(genes, lambda x: x.relation = 'DuG')) AS up_count,
       len(list_filter(genes, lambda x: x.relation = 'DdG')) AS down_count,
       len(list_filter(genes, lambda x: x.relation = 'DaG')) AS assoc_count
FROM profiles
"""

ANSWER_PROFILE_REQUESTS_SQL = f"""
WITH {_PROFILE_CTE}
SELECT r.request_id, s.* FROM lookup_requests r JOIN summaries s ON s.disease_id = r.disease_id
WHERE r.ask = 'profile'
"""

REQUESTED_DISEASE_COUNTS_SQL = f"""
WITH {_PROFILE_CTE}
SELECT r.disease_id, r.ask, count(*) AS requests,
       r.disease_id IN (SELECT disease_id FROM profiles) AS known
FROM lookup_requests r WHERE r.disease_id IS NOT NULL GROUP BY r.disease_id, r.ask
"""

COMPOUND_PROFILES_SQL = """
WITH last_row AS (
  SELECT id, coalesce(name, '') AS name, kind FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_id DESC, line_no DESC) AS rn
    FROM kg_nodes) WHERE rn = 1),
f AS (
  SELECT source AS anchor, target AS neighbor, metaedge AS relation, file_id AS ff,
         line_no AS fl FROM (
    SELECT *, row_number() OVER (PARTITION BY source, target, metaedge
                                 ORDER BY file_id, line_no) AS rn FROM kg_edges
    WHERE target IS NOT NULL AND metaedge IN ('CtD', 'CpD', 'CbG', 'CuG', 'CdG'))
  WHERE rn = 1),
compounds AS (SELECT id AS compound_id, name FROM last_row WHERE kind = 'Compound'),
e AS (SELECT f.*, n.name FROM f JOIN last_row n ON n.id = f.neighbor
      WHERE f.anchor IN (SELECT compound_id FROM compounds))
SELECT c.compound_id, c.name,
  coalesce((SELECT list({'id': e.neighbor, 'name': e.name, 'relation': e.relation}
                        ORDER BY e.ff, e.fl) FROM e
            WHERE e.anchor = c.compound_id AND e.relation IN ('CtD', 'CpD')), []) AS diseases,
  coalesce((SELECT list({'id': e.neighbor, 'name': e.name, 'relation': e.relation}
                        ORDER BY e.ff, e.fl) FROM e
            WHERE e.anchor = c.compound_id AND e.relation IN ('CbG', 'CuG', 'CdG')), [])
    AS genes
FROM compounds c
"""
