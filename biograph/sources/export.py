"""Fixed-width text reports of the counting results.

Each section is its own text dataset.  A run writes a new version of every
section and commits it; readers always see the latest committed run, which
replaces the previous one without deleting it first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.functions import fixed_width
from biograph.operators.degrees import (
    TOP_COMPOUND_NAMES_SQL,
    TOP_COMPOUNDS_BY_GENES_SQL,
    TOP_DRUG_COUNT_GROUPS_SQL,
)
from biograph.operators.paths import REPURPOSING_CANDIDATES_SQL
from biograph.sources.store import VersionedTable

# Line layouts of the three sections (printf style; values are never cut).
TOP_COMPOUNDS_FORMAT = "%-30s %8d %10d"
DRUG_COUNT_GROUPS_FORMAT = "%8d   %10d"
TOP_COMPOUND_NAMES_FORMAT = "%-35s %8d"
SECTIONS = ("drug_count_groups", "top_compound_names", "top_compounds")


def degree_report_lines(top_compounds: DataFrame, drug_count_groups: DataFrame,
                        top_names: DataFrame) -> DataFrame:
    """(section, rank, line) for the three ranked results."""
    a = top_compounds.select(
        F.lit("top_compounds").alias("section"), "rank",
        fixed_width(TOP_COMPOUNDS_FORMAT, F.col("compound_id"), F.col("gene_count"),
                    F.col("disease_count")).alias("line"))
    b = drug_count_groups.select(
        F.lit("drug_count_groups").alias("section"), "rank",
        fixed_width(DRUG_COUNT_GROUPS_FORMAT, F.col("drug_count"),
                    F.col("disease_count")).alias("line"))
    c = top_names.select(
        F.lit("top_compound_names").alias("section"), "rank",
        fixed_width(TOP_COMPOUND_NAMES_FORMAT, F.col("compound_name"),
                    F.col("gene_count")).alias("line"))
    return a.unionByName(b).unionByName(c)


def write_report(spark: SparkSession, report: DataFrame, root: str) -> dict[str, str]:
    """Write every section as a text dataset (lines in rank order) under
    ``<root>/<section>``; returns the committed version per section."""
    versions = {}
    for section in SECTIONS:  # also those without rows, whose old lines must go
        rows = report.where(F.col("section") == section).orderBy("rank").coalesce(1)
        table = VersionedTable(spark, f"{root}/{section}")
        versions[section] = table.write(
            rows.select("line"), writer=lambda df, path: df.write.text(path))
    return versions


def read_report_section(spark: SparkSession, root: str, section: str) -> DataFrame | None:
    """The latest committed text lines of one section."""
    table = VersionedTable(spark, f"{root}/{section}")
    version = table.latest()
    return None if version is None else spark.read.text(table.data_path(version))


def candidate_lines(candidates: DataFrame) -> DataFrame:
    """(disease_id, rank, line) for ranked candidates, as '- id: name'."""
    return candidates.select("disease_id", "rank", F.concat(
        F.lit("- "), "compound_id", F.lit(": "), "compound_name").alias("line"))


def write_candidate_lines(spark: SparkSession, lines: DataFrame, root: str) -> str:
    """Write candidate lines as text, one folder per disease and in rank order
    within it; returns the committed version, which replaces the last one whole.
    A disease with very many lines gets several files, in the order of their
    names."""
    ordered = lines.repartitionByRange("disease_id", "rank").sortWithinPartitions("disease_id", "rank")
    return VersionedTable(spark, root).write(
        ordered.select("disease_id", "line"),
        writer=lambda df, path: df.write.partitionBy("disease_id").text(path))


CANDIDATE_REPORT_SQL = f"""
SELECT disease_id, rank, '- ' || compound_id || ': ' || compound_name AS line
FROM ({REPURPOSING_CANDIDATES_SQL})
"""


# Reference SQL (DuckDB) for the report lines, k = 5.
def _report_sql() -> str:
    return f"""
SELECT 'top_compounds' AS section, rank,
       printf('{TOP_COMPOUNDS_FORMAT}', compound_id, gene_count, disease_count) AS line
FROM ({TOP_COMPOUNDS_BY_GENES_SQL})
UNION ALL
SELECT 'drug_count_groups', rank, printf('{DRUG_COUNT_GROUPS_FORMAT}', drug_count, disease_count)
FROM ({TOP_DRUG_COUNT_GROUPS_SQL})
UNION ALL
SELECT 'top_compound_names', rank, printf('{TOP_COMPOUND_NAMES_FORMAT}', compound_name, gene_count)
FROM ({TOP_COMPOUND_NAMES_SQL})
"""


DEGREE_REPORT_EXPORT_SQL = _report_sql()
