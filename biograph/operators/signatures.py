"""How far compounds reverse the gene regulation of diseases.

A disease's signature is the set of genes that it regulates up or down.  A
compound that regulates them the other way may treat it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.operators.edges import GRAPH_EDGES_CTE
from biograph.operators.nodes import GRAPH_NODES_CTE
from biograph.operators.paths import expand_hop, known_treatments
from biograph.schema import COMPOUND_DOWN, COMPOUND_UP

DISEASE_UP, DISEASE_DOWN = "DuG", "DdG"


def _regulated(gn: DataFrame, ge: DataFrame, label: str, up: str, down: str, name: str) -> DataFrame:
    """One row for each regulated gene of a node: (name, gene_id, name_up,
    name_down), the last two telling in which directions."""
    hop = expand_hop(gn, ge, label, [up, down], "Gene")
    return hop.groupBy(F.col("from_id").alias(f"{name}_id"), F.col("to_id").alias("gene_id")).agg(
        F.max(F.col("metaedge") == up).alias(f"{name}_up"),
        F.max(F.col("metaedge") == down).alias(f"{name}_down"))


def signature_reversal(gn: DataFrame, ge: DataFrame) -> DataFrame:
    """(disease_id, compound_id, reversed_genes, agreeing_genes, known) for every
    disease and compound that regulate a gene in common.

    A gene that one of them regulates both ways counts as reversed and as
    agreeing.  ``known`` tells whether the compound treats or palliates the
    disease."""
    diseases = _regulated(gn, ge, "Disease", DISEASE_UP, DISEASE_DOWN, "disease")
    compounds = _regulated(gn, ge, "Compound", COMPOUND_UP, COMPOUND_DOWN, "compound")
    opposite = (F.col("disease_up") & F.col("compound_down")) | (F.col("disease_down") & F.col("compound_up"))
    alike = (F.col("disease_up") & F.col("compound_up")) | (F.col("disease_down") & F.col("compound_down"))
    counts = diseases.join(compounds, "gene_id").groupBy("disease_id", "compound_id").agg(
        F.sum(opposite.cast("long")).alias("reversed_genes"),
        F.sum(alike.cast("long")).alias("agreeing_genes"))
    known = known_treatments(ge).withColumn("known", F.lit(True))
    return counts.join(known, ["disease_id", "compound_id"], "left").select(
        "disease_id", "compound_id", "reversed_genes", "agreeing_genes",
        F.coalesce("known", F.lit(False)).alias("known"))


# Reference SQL (DuckDB).
SIGNATURE_REVERSAL_SQL = f"""
WITH {GRAPH_NODES_CTE}, {GRAPH_EDGES_CTE},
gene_edges AS (
  SELECT source, target AS gene, substr(metaedge, 2, 1) AS way, metaedge FROM ge
  WHERE target IN (SELECT id FROM gn WHERE label = 'Gene')),
d AS (SELECT * FROM gene_edges WHERE metaedge IN ('DuG', 'DdG')
      AND source IN (SELECT id FROM gn WHERE label = 'Disease')),
c AS (SELECT * FROM gene_edges WHERE metaedge IN ('CuG', 'CdG')
      AND source IN (SELECT id FROM gn WHERE label = 'Compound')),
pairs AS (
  SELECT d.source AS disease_id, c.source AS compound_id,
         count(DISTINCT gene) FILTER (d.way <> c.way) AS reversed_genes,
         count(DISTINCT gene) FILTER (d.way = c.way) AS agreeing_genes
  FROM d JOIN c USING (gene) GROUP BY ALL)
SELECT *, (compound_id, disease_id) IN (
  SELECT (source, target) FROM ge WHERE metaedge IN ('CtD', 'CpD')) AS known
FROM pairs
"""
