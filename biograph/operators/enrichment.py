"""Terms (pathways, processes, functions, cell components) in which the genes of
a disease are over-represented."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.functions.statistics import hypergeometric_tail
from biograph.operators.edges import GRAPH_EDGES_CTE
from biograph.operators.joins import join_unique
from biograph.operators.nodes import GRAPH_NODES_CTE
from biograph.operators.paths import expand_hop, ids_with_label
from biograph.schema import DISEASE_GENE_CODES

# Gene takes part in a pathway, process, molecular function or cell component.
TERM_CODES = ("GpPW", "GpBP", "GpMF", "GpCC")


def disease_gene_enrichment(gn: DataFrame, ge: DataFrame) -> DataFrame:
    """(disease_id, metaedge, term_id, shared_genes, disease_genes, term_genes,
    p_value) for every disease and term with a gene in common.

    Each edge code is a test of its own, over the genes with an edge of this
    code.  ``p_value`` is the probability that at least as many of the term's
    genes are among equally many genes drawn at random, without correction for
    the number of tests."""
    diseases = expand_hop(gn, ge, "Disease", DISEASE_GENE_CODES, "Gene").select(
        F.col("from_id").alias("disease_id"), F.col("to_id").alias("gene_id")).distinct()
    in_terms = join_unique(ge.where(F.col("metaedge").isin(*TERM_CODES)),
                           ids_with_label(gn, "Gene").withColumnRenamed("id", "source"), "source", "left_semi") \
        .select(F.col("source").alias("gene_id"), "metaedge", F.col("target").alias("term_id"))
    background = in_terms.select("gene_id", "metaedge").distinct()
    genes = background.groupBy("metaedge").agg(F.count("*").alias("all_genes"))
    term_genes = in_terms.groupBy("metaedge", "term_id").agg(F.count("*").alias("term_genes"))
    disease_genes = diseases.join(background, "gene_id").groupBy("disease_id", "metaedge").agg(
        F.count("*").alias("disease_genes"))
    shared = diseases.join(in_terms, "gene_id").groupBy("disease_id", "metaedge", "term_id").agg(
        F.count("*").alias("shared_genes"))
    counted = join_unique(join_unique(shared, disease_genes, ["disease_id", "metaedge"]),
                          term_genes, ["metaedge", "term_id"]) \
        .join(F.broadcast(genes), "metaedge")  # one row for each of the four codes
    return counted.select(
        "disease_id", "metaedge", "term_id", "shared_genes", "disease_genes", "term_genes",
        hypergeometric_tail("shared_genes", "term_genes", "disease_genes", "all_genes").alias("p_value"))


# Reference SQL (DuckDB): every term of the tail by gamma functions.
DISEASE_GENE_ENRICHMENT_SQL = f"""
WITH {GRAPH_NODES_CTE}, {GRAPH_EDGES_CTE},
genes AS (SELECT id FROM gn WHERE label = 'Gene'),
d AS (SELECT DISTINCT source AS disease_id, target AS gene FROM ge
      WHERE metaedge IN ('DuG', 'DdG', 'DaG') AND target IN (FROM genes)
        AND source IN (SELECT id FROM gn WHERE label = 'Disease')),
t AS (SELECT metaedge, source AS gene, target AS term_id FROM ge
      WHERE metaedge IN ('GpPW', 'GpBP', 'GpMF', 'GpCC') AND source IN (FROM genes)),
n_all AS (SELECT metaedge, count(DISTINCT gene) AS nn FROM t GROUP BY ALL),
n_disease AS (SELECT disease_id, metaedge, count(DISTINCT gene) AS n FROM d JOIN t USING (gene) GROUP BY ALL),
n_term AS (SELECT metaedge, term_id, count(*) AS m FROM t GROUP BY ALL),
n_shared AS (SELECT disease_id, metaedge, term_id, count(*) AS k FROM d JOIN t USING (gene) GROUP BY ALL)
SELECT disease_id, metaedge, term_id, k AS shared_genes, n AS disease_genes, m AS term_genes,
  list_sum(list_transform(range(k, least(m, n) + 1), lambda i: CASE WHEN n - i > nn - m THEN 0.0 ELSE exp(
    lgamma(m + 1) - lgamma(i + 1) - lgamma(m - i + 1)
    + lgamma(nn - m + 1) - lgamma(n - i + 1) - lgamma(nn - m - n + i + 1)
    - lgamma(nn + 1) + lgamma(n + 1) + lgamma(nn - n + 1)) END)) AS p_value
FROM n_shared JOIN n_disease USING (disease_id, metaedge) JOIN n_term USING (metaedge, term_id)
JOIN n_all USING (metaedge)
"""
