"""Testing the search for repurposing candidates on the past: how many
candidates of each release became treatments later, compared with chance.

The graph only grows from release to release.  It is therefore enough to know
since when each label, edge and path has been there: a pair is a candidate from
the release that completes its first path to the one that brings its treatment.
One pass gives these two releases for every pair, and only their counts meet the
list of releases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograph.functions import edge_sign, graph_label
from biograph.operators.edges import TRIPLE, usable_edges
from biograph.operators.joins import join_unique
from biograph.schema import ANATOMY_DOWN, ANATOMY_UP, COMPOUND_DOWN, COMPOUND_UP, DRUG_CODES, LOCALIZES
from biograph.session import cut_lineage


def _hop(labels: DataFrame, triples: DataFrame, codes: list[str], source: str, target: str) -> DataFrame:
    """Edges of these codes between nodes with these labels, as (<source>,
    <target>, metaedge, edge_since, labels_since)."""
    rows = triples.where(F.col("metaedge").isin(*codes))
    for end, label in (("source", source), ("target", target)):
        ids = labels.where(F.col("label") == label).select(F.col("id").alias(end), F.col("since").alias(f"{end}_since"))
        rows = join_unique(rows, ids, end)
    return rows.select(F.col("source").alias(source), F.col("target").alias(target), "metaedge",
                       F.col("since").alias("edge_since"),
                       F.greatest("source_since", "target_since").alias("labels_since"))


def _candidates_since(labels: DataFrame, triples: DataFrame) -> DataFrame:
    """(Disease, Compound, since): pairs with an opposing path, and the release
    that completed the first."""
    whole = F.greatest("edge_since", "labels_since")
    sites = _hop(labels, triples, [LOCALIZES], "Disease", "Anatomy").select("Disease", "Anatomy", whole.alias("a"))
    genes = _hop(labels, triples, [ANATOMY_UP, ANATOMY_DOWN], "Anatomy", "Gene").select(
        "Anatomy", "Gene", (-edge_sign(F.col("metaedge"))).alias("sign"), whole.alias("b"))
    wanted = sites.join(genes, "Anatomy").groupBy("Disease", "Gene", "sign").agg(F.min(F.greatest("a", "b")).alias("a"))
    drugs = _hop(labels, triples, [COMPOUND_UP, COMPOUND_DOWN], "Compound", "Gene").select(
        "Compound", "Gene", edge_sign(F.col("metaedge")).alias("sign"), whole.alias("b"))
    return wanted.join(drugs, ["Gene", "sign"]).groupBy("Disease", "Compound") \
        .agg(F.min(F.greatest("a", "b")).alias("since"))


def candidate_backtest(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(release, open_pairs, treated_later, candidates, candidates_treated_later,
    lift) for every release of the delivered rows.

    Open pairs are a compound and a disease of the graph as of the release without
    a treating or palliating edge then; those with such an edge in the newest graph
    are treated later.  The candidates are the open pairs that the search finds in
    the graph as of the release.  ``lift`` is the share of candidates treated later
    over that of all open pairs: 1 means no better than chance; null, if there are
    no candidates or no pair is treated later."""
    labels = cut_lineage(nodes.select(graph_label(F.col("kind")).alias("label"), "id", "release")
                         .groupBy("label", "id").agg(F.min("release").alias("since")))
    codes = [LOCALIZES, ANATOMY_UP, ANATOMY_DOWN, COMPOUND_UP, COMPOUND_DOWN, *DRUG_CODES]
    triples = cut_lineage(usable_edges(edges).where(F.col("metaedge").isin(*codes))
                          .groupBy(*TRIPLE).agg(F.min("release").alias("since")))
    treated = cut_lineage(_hop(labels, triples, list(DRUG_CODES), "Compound", "Disease").groupBy("Compound", "Disease")
                          .agg(F.min("edge_since").alias("until"), F.min("labels_since").alias("since")))
    found = _candidates_since(labels, triples).join(treated.drop("since"), ["Disease", "Compound"], "left")

    # From here on, rows are counts for each pair of releases.
    def spans(rows: DataFrame, kind: str) -> DataFrame:
        return rows.groupBy("since", "until").agg(F.count("*").alias("n")).withColumn("kind", F.lit(kind))

    never = F.lit(None).cast("int").alias("until")
    counts = spans(treated, "treated").unionByName(spans(found, "candidate"))
    for label in ("Compound", "Disease"):
        counts = counts.unionByName(spans(labels.where(F.col("label") == label).select("since", never), label))
    releases = nodes.select("release").union(edges.select("release")).distinct()

    def total(kind: str, when: Column = F.lit(True)) -> Column:
        return F.coalesce(F.sum(F.when((F.col("kind") == kind) & when, F.col("n"))), F.lit(0)).cast("long")

    still_open = F.col("until").isNull() | (F.col("until") > F.col("release"))
    sums = releases.join(F.broadcast(counts), F.col("since") <= F.col("release"), "left").groupBy("release").agg(
        (total("Compound") * total("Disease") - total("treated", ~still_open)).alias("open_pairs"),
        total("treated", still_open).alias("treated_later"),
        total("candidate", still_open).alias("candidates"),
        total("candidate", still_open & F.col("until").isNotNull()).alias("candidates_treated_later"))
    shares = (F.col("candidates_treated_later") / F.col("candidates")) / (F.col("treated_later") / F.col("open_pairs"))
    known = (F.col("candidates") > 0) & (F.col("open_pairs") > 0) & (F.col("treated_later") > 0)
    return sums.withColumn("lift", F.when(known, shares))


# Searches the graph of every release anew.
CANDIDATE_BACKTEST_SQL = """
WITH rel AS (SELECT release AS r FROM kg_nodes UNION SELECT release FROM kg_edges),
n AS (SELECT DISTINCT r, id, kind FROM kg_nodes JOIN rel ON release <= r),
e AS (SELECT DISTINCT r, source AS s, metaedge AS m, target AS t FROM kg_edges JOIN rel ON release <= r
      WHERE metaedge IN ('DlA', 'AuG', 'AdG', 'CuG', 'CdG', 'CtD', 'CpD')),
typed AS (SELECT e.*, a.kind || '-' || b.kind AS ends
          FROM e JOIN n a ON a.r = e.r AND a.id = s JOIN n b ON b.r = e.r AND b.id = t),
drug AS (SELECT DISTINCT r, s AS c, t AS d FROM typed WHERE ends = 'Compound-Disease' AND m IN ('CtD', 'CpD')),
now AS (SELECT c, d FROM drug WHERE r = (SELECT max(r) FROM rel)),
pairs AS (SELECT c.r, c.id AS c, d.id AS d FROM n c JOIN n d ON d.r = c.r
          WHERE c.kind = 'Compound' AND d.kind = 'Disease'),
free AS (SELECT * FROM pairs EXCEPT SELECT r, c, d FROM drug),
want AS (SELECT DISTINCT x.r, x.s AS d, y.t AS g, CASE y.m WHEN 'AuG' THEN 'CdG' ELSE 'CuG' END AS m
         FROM typed x JOIN typed y ON y.r = x.r AND y.s = x.t
         WHERE x.ends = 'Disease-Anatomy' AND x.m = 'DlA' AND y.ends = 'Anatomy-Gene' AND y.m IN ('AuG', 'AdG')),
cand AS (SELECT DISTINCT r, z.s AS c, d FROM want JOIN typed z USING (r, m)
         WHERE z.t = g AND z.ends = 'Compound-Gene' INTERSECT SELECT * FROM free),
sums AS (
  SELECT r AS release, (SELECT count(*) FROM free f WHERE f.r = rel.r) AS open_pairs,
         (SELECT count(*) FROM free f JOIN now USING (c, d) WHERE f.r = rel.r) AS treated_later,
         (SELECT count(*) FROM cand k WHERE k.r = rel.r) AS candidates,
         (SELECT count(*) FROM cand k JOIN now USING (c, d) WHERE k.r = rel.r) AS candidates_treated_later
  FROM rel)
SELECT *, CASE WHEN candidates > 0 AND open_pairs > 0 AND treated_later > 0
  THEN (candidates_treated_later / candidates) / (treated_later / open_pairs) END AS lift FROM sums
"""
