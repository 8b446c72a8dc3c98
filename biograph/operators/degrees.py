"""Counts over raw edges: compound degrees, drugs per disease, histograms,
top-k rankings and their approximate counterparts.

These read delivered edge rows and never consult the node table, so edges to
ids that are not nodes are counted.  Distinct counts are written as a
distinct followed by a grouped count; both steps aggregate map-side, so a hot
compound or the hub gene is combined before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biograph.operators.lines import tag_edges
from biograph.operators.nodes import compound_names
from biograph.schema import COMPOUND_PREFIX, DRUG_CODES, GENE_HIT_CODES
from biograph.session import cut_lineage


def compound_degrees(edges: DataFrame, prefix: str = COMPOUND_PREFIX) -> DataFrame:
    """Distinct genes and distinct diseases per compound source."""
    tagged = tag_edges(edges, prefix)
    return tagged.groupBy(F.col("source").alias("compound_id")).agg(
        F.count_if(F.col("tag") == "G").alias("gene_count"),
        F.count_if(F.col("tag") == "D").alias("disease_count"),
    )


def _compound_rows(edges: DataFrame, codes: tuple[str, ...], prefix: str) -> DataFrame:
    return edges.where(
        F.col("source").startswith(prefix)
        & F.col("metaedge").isin(*codes)
        & F.col("target").isNotNull()
    )


def drugs_per_disease(edges: DataFrame, prefix: str = COMPOUND_PREFIX) -> DataFrame:
    """Distinct treating or palliating compounds per target."""
    pairs = _compound_rows(edges, DRUG_CODES, prefix).select("target", "source").distinct()
    return pairs.groupBy(F.col("target").alias("disease_id")).agg(
        F.count(F.lit(1)).alias("drug_count")
    )


def gene_compound_counts(edges: DataFrame, prefix: str = COMPOUND_PREFIX) -> DataFrame:
    """Distinct binding or regulating compounds per target gene."""
    pairs = _compound_rows(edges, GENE_HIT_CODES, prefix).select("target", "source").distinct()
    return pairs.groupBy(F.col("target").alias("gene_id")).agg(
        F.count(F.lit(1)).alias("compound_count")
    )


def degree_histogram(degrees: DataFrame, degree: str = "drug_count",
                     count_name: str = "disease_count") -> DataFrame:
    """How many keys share each degree value."""
    return degrees.groupBy(degree).agg(F.count(F.lit(1)).alias(count_name))


def drug_count_histogram(edges: DataFrame) -> DataFrame:
    """Number of diseases per distinct drug count; there is no zero bucket."""
    return degree_histogram(drugs_per_disease(edges))


def top_k(rows: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    The sort and limit plan as one TakeOrderedAndProject (a per-partition
    top-k, then a merge of k rows per partition); the rank is then numbered
    over those k rows only."""
    head = rows.orderBy(*order).limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_compounds_by_genes(edges: DataFrame, k: int = 5) -> DataFrame:
    """The k compounds touching the most distinct genes, ties by id."""
    ranked = top_k(compound_degrees(edges),
                   [F.col("gene_count").desc(), F.col("compound_id").asc()], k)
    return ranked.select("rank", "compound_id", "gene_count", "disease_count")


def top_drug_count_groups(edges: DataFrame, k: int = 5) -> DataFrame:
    """The k largest drug-count groups of diseases, ties by drug count."""
    ranked = top_k(drug_count_histogram(edges),
                   [F.col("disease_count").desc(), F.col("drug_count").asc()], k)
    return ranked.select("rank", "drug_count", "disease_count")


def resolve_compound_names(degrees: DataFrame, nodes: DataFrame) -> DataFrame:
    """Attach each compound's display name: the last Compound row's name
    (null as ''), else the compound id itself."""
    names = compound_names(nodes).select(F.col("id").alias("compound_id"),
                                         F.col("name").alias("_name"))
    joined = degrees.join(names, "compound_id", "left")
    return joined.select(
        "compound_id",
        F.coalesce(F.col("_name"), F.col("compound_id")).alias("compound_name"),
        "gene_count",
        "disease_count",
    )


def top_compound_names(edges: DataFrame, nodes: DataFrame, k: int = 5) -> DataFrame:
    """The top compounds by gene count under their display names."""
    return name_top_compounds(top_compounds_by_genes(edges, k), nodes)


def name_top_compounds(top: DataFrame, nodes: DataFrame) -> DataFrame:
    """Display names for an already ranked top-k of compounds.

    The k rows are materialised once in the checkpoint folder, so the edge
    aggregation behind them runs once although two branches read them.  They
    are at most k rows, so they are broadcast, and the compound node rows are
    cut down to those ids before their last-row reduction."""
    top = cut_lineage(top)
    wanted = F.broadcast(top.select(F.col("compound_id").alias("id")))
    names = compound_names(nodes.join(wanted, "id", "left_semi")).select(
        F.col("id").alias("compound_id"), F.col("name").alias("_name"))
    joined = top.join(F.broadcast(names), "compound_id", "left")
    out = joined.select(
        "rank", "compound_id",
        F.coalesce(F.col("_name"), F.col("compound_id")).alias("compound_name"),
        "gene_count",
    )
    return out.orderBy("rank")


# -- approximate counterparts -------------------------------------------------

def approx_compound_degrees(edges: DataFrame, precision: int = 14,
                            prefix: str = COMPOUND_PREFIX) -> DataFrame:
    """Distinct gene and disease counts per compound from HyperLogLog sketches.

    One aggregation with map-side partial sketches: no exact distinct and no
    shuffle of (compound, target) pairs.  With 2^14 registers the standard error
    is below 1%, and small sets are counted nearly exactly, so estimates stay
    well inside 5%; an empty class gives exactly 0, and repeated rows never
    raise an estimate."""
    rows = edges.where(F.col("source").startswith(prefix) & F.col("target").isNotNull())
    gene = F.when(F.col("metaedge").isin(*GENE_HIT_CODES), F.col("target"))
    disease = F.when(F.col("metaedge").isin(*DRUG_CODES), F.col("target"))
    qualifying = rows.where(F.col("metaedge").isin(*(GENE_HIT_CODES + DRUG_CODES)))
    return qualifying.groupBy(F.col("source").alias("compound_id")).agg(
        *[F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(hit, precision)), F.lit(0))
          .cast("double").alias(name) for hit, name in ((gene, "gene_count"),
                                                        (disease, "disease_count"))]
    )


def approx_degree_quantiles(edges: DataFrame, probabilities=(0.5, 0.9, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Quantiles of the compound gene-count distribution from a mergeable
    quantile sketch; rank error is at most n / ``accuracy``."""
    degrees = compound_degrees(edges)
    probs = list(probabilities)
    est = degrees.agg(F.percentile_approx("gene_count", probs, accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                         F.col("_q").alias("value"))
    out = est.select(F.explode(pairs).alias("_pv"))
    return out.select(F.col("_pv.p").alias("p"), F.col("_pv.value").cast("bigint").alias("value"))


def approx_top_genes(edges: DataFrame, share: float = 0.01, gene_prefix: str = "Gene::",
                     rsd: float = 0.005) -> DataFrame:
    """Gene targets holding at least ``share`` of all distinct edge lines.

    The line total comes from one HyperLogLog++ sketch (a single number for
    the driver).  Row counts per target bound its distinct-line count from
    above, so only targets whose row count clears the bar are candidates:
    at most rows / bar of them, a small bounded list that is broadcast.  Only
    the candidates' lines are then de-duplicated and counted exactly."""
    n_lines = edges.agg(
        F.approx_count_distinct(F.struct("file_id", "line_no"), rsd)
    ).first()[0]
    # Halfway into the allowed band [0.9 * share, share) to absorb sketch error.
    bar = float(n_lines) * share * 0.95
    genes = edges.where(F.col("target").startswith(gene_prefix))
    row_counts = genes.groupBy("target").agg(F.count(F.lit(1)).alias("_rows"))
    candidates = F.broadcast(row_counts.where(F.col("_rows") >= F.lit(bar)).select("target"))
    lines = genes.join(candidates, "target", "left_semi").select(
        "target", "file_id", "line_no").distinct()
    counted = lines.groupBy("target").agg(F.count(F.lit(1)).alias("lines"))
    heavy = counted.where(F.col("lines") >= F.lit(bar))
    return heavy.select(F.col("target").alias("gene_id"), F.col("lines").cast("double"))


# Reference SQL (DuckDB) for the exact counts, with default parameters.
COMPOUND_DEGREES_SQL = """
WITH t AS (
  SELECT DISTINCT source,
         CASE WHEN metaedge IN ('CbG', 'CuG', 'CdG') THEN 'G' ELSE 'D' END AS tag, target
  FROM kg_edges
  WHERE starts_with(source, 'Compound::') AND target IS NOT NULL
    AND metaedge IN ('CbG', 'CuG', 'CdG', 'CtD', 'CpD'))
SELECT source AS compound_id, count(*) FILTER (WHERE tag = 'G') AS gene_count,
       count(*) FILTER (WHERE tag = 'D') AS disease_count
FROM t GROUP BY source
"""

DRUGS_PER_DISEASE_SQL = """
SELECT target AS disease_id, count(DISTINCT source) AS drug_count FROM kg_edges
WHERE starts_with(source, 'Compound::') AND metaedge IN ('CtD', 'CpD') AND target IS NOT NULL
GROUP BY target
"""

DRUG_COUNT_HISTOGRAM_SQL = f"""
SELECT drug_count, count(*) AS disease_count FROM ({DRUGS_PER_DISEASE_SQL}) GROUP BY drug_count
"""

GENE_COMPOUND_COUNTS_SQL = """
SELECT target AS gene_id, count(DISTINCT source) AS compound_count FROM kg_edges
WHERE starts_with(source, 'Compound::') AND metaedge IN ('CbG', 'CuG', 'CdG')
  AND target IS NOT NULL
GROUP BY target
"""

TOP_COMPOUNDS_BY_GENES_SQL = f"""
SELECT row_number() OVER (ORDER BY gene_count DESC, compound_id) AS rank,
       compound_id, gene_count, disease_count
FROM ({COMPOUND_DEGREES_SQL}) ORDER BY rank LIMIT 5
"""

TOP_DRUG_COUNT_GROUPS_SQL = f"""
SELECT row_number() OVER (ORDER BY disease_count DESC, drug_count) AS rank,
       drug_count, disease_count
FROM ({DRUG_COUNT_HISTOGRAM_SQL}) ORDER BY rank LIMIT 5
"""

COMPOUND_NAMES_CTE = """
compound_name AS (
  SELECT id, coalesce(name, '') AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_id DESC, line_no DESC) AS rn
    FROM kg_nodes WHERE kind = 'Compound') WHERE rn = 1)
"""

TOP_COMPOUND_NAMES_SQL = f"""
WITH {COMPOUND_NAMES_CTE}, top AS ({TOP_COMPOUNDS_BY_GENES_SQL})
SELECT top.rank, top.compound_id, coalesce(c.name, top.compound_id) AS compound_name,
       top.gene_count
FROM top LEFT JOIN compound_name c ON c.id = top.compound_id
"""

RESOLVE_COMPOUND_NAMES_SQL = f"""
WITH {COMPOUND_NAMES_CTE}, d AS ({COMPOUND_DEGREES_SQL})
SELECT d.compound_id, coalesce(c.name, d.compound_id) AS compound_name, d.gene_count,
       d.disease_count
FROM d LEFT JOIN compound_name c ON c.id = d.compound_id
"""
