"""Scans of raw TSV lines held as (file_id, line_no, line) rows.

Two dialects are offered:

* by header name, honouring double quotes (``scan_nodes_tsv``,
  ``scan_edges_tsv``): line 1 of each file names the columns in any order, a
  field opening with a quote may hold tabs and doubled quotes, blank lines are
  skipped, a repeated header is data, extra fields are dropped and missing
  ones read as '';
* by position, quotes being ordinary characters (``scan_edges_strict``,
  ``scan_nodes_positional``): every line equal to the file's header is
  dropped and lines are kept by their tab-separated field count.

In both, one trailing carriage return is removed from every line first.  The
header is joined back to its file's lines on ``file_id``; it is one row per
file, so adaptive execution broadcasts it while it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biograph.functions import split_tab_fields, split_tsv_fields, strip_one_cr

NODE_FIELDS = ("id", "name", "kind")
EDGE_FIELDS = ("source", "metaedge", "target")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_id, line_no, line) of a text file, or of all files in a folder and
    the folders below it; ``file_id`` is the file's path.

    Large files are read in splits.  A row's number within its split comes from
    ids that rise by one from row to row; the lines of earlier splits are added
    from a table of one row per split."""
    rows = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line"))
    earlier = Window.partitionBy("file_id").orderBy("_start").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = rows.groupBy("file_id", "_start").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines")) \
        .withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    return rows.join(splits, ["file_id", "_start"]).select(
        "file_id", (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_no"), "line")


def _clean(lines: DataFrame) -> DataFrame:
    return lines.select("file_id", "line_no", strip_one_cr(F.col("line")).alias("line"))


def _last_position(header: Column, name: str) -> Column:
    """1-based position of the last header field equal to ``name``, 0 if none
    (a repeated name binds its last column, as a dict built from the header)."""
    from_end = F.array_position(F.reverse(header), F.lit(name))
    return F.when(from_end > 0, F.size(header) - from_end + 1).otherwise(F.lit(0))


def _headers(clean: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    header = split_tsv_fields(F.col("line"))
    heads = clean.where(F.col("line_no") == 1).select("file_id", header.alias("_header"))
    return heads.select("file_id", *[_last_position(F.col("_header"), f).alias(f"_pos_{f}")
                                     for f in fields])


def header_rejections(lines: DataFrame, fields: tuple[str, ...],
                      required: tuple[str, ...]) -> DataFrame:
    """Files whose header lacks a required column: (file_id, missing)."""
    heads = _headers(_clean(lines), fields)
    missing = F.array_compact(F.array(*[
        F.when(F.col(f"_pos_{f}") == 0, F.lit(f)) for f in required]))
    return heads.select("file_id", missing.alias("missing")).where(F.size("missing") > 0)


def _scan_by_header(lines: DataFrame, fields: tuple[str, ...],
                    required: tuple[str, ...]) -> DataFrame:
    clean = _clean(lines)
    heads = _headers(clean, fields)
    accepted = heads.where(_all(*[F.col(f"_pos_{f}") > 0 for f in required]))
    body = clean.where((F.col("line_no") > 1) & (F.col("line") != ""))
    rows = body.join(accepted, "file_id").withColumn("_fields", split_tsv_fields(F.col("line")))
    values = [F.coalesce(F.get(F.col("_fields"), F.col(f"_pos_{f}") - 1), F.lit("")).alias(f)
              for f in fields]
    return rows.select("file_id", "line_no", *values)


def _all(*conds: Column) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def scan_nodes_tsv(lines: DataFrame) -> DataFrame:
    """Node lines parsed by header name: (file_id, line_no, id, name, kind).
    Files whose header lacks ``id`` are rejected; a missing name or kind
    column reads as ''."""
    return _scan_by_header(lines, NODE_FIELDS, ("id",))


def scan_edges_tsv(lines: DataFrame) -> DataFrame:
    """Edge lines parsed by header name: (file_id, line_no, source, metaedge,
    target).  Files whose header lacks any of the three are rejected."""
    return _scan_by_header(lines, EDGE_FIELDS, EDGE_FIELDS)


def _scan_by_position(lines: DataFrame, fields: tuple[str, ...], exact: bool) -> DataFrame:
    clean = _clean(lines)
    heads = clean.where(F.col("line_no") == 1).select("file_id", F.col("line").alias("_header"))
    body = clean.join(heads, "file_id", "left").where(
        F.col("_header").isNull() | (F.col("line") != F.col("_header")))
    split = body.withColumn("_fields", split_tab_fields(F.col("line")))
    n = F.size("_fields")
    kept = split.where(n == len(fields) if exact else n >= len(fields))
    return kept.select("file_id", "line_no",
                       *[F.get(F.col("_fields"), i).alias(f) for i, f in enumerate(fields)])


def scan_edges_strict(lines: DataFrame) -> DataFrame:
    """Edge lines by position, keeping lines with exactly three fields."""
    return _scan_by_position(lines, EDGE_FIELDS, exact=True)


def scan_nodes_positional(lines: DataFrame) -> DataFrame:
    """Node lines by position, keeping lines with at least three fields."""
    return _scan_by_position(lines, NODE_FIELDS, exact=False)


# Reference SQL (DuckDB) for the positional dialect.
_POSITIONAL_CTE = """
c AS (SELECT file_id, line_no,
             CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END
               AS line FROM {table}),
h AS (SELECT file_id, line AS header FROM c WHERE line_no = 1),
p AS (SELECT c.file_id, c.line_no, string_split(c.line, chr(9)) AS parts
      FROM c LEFT JOIN h ON h.file_id = c.file_id
      WHERE h.header IS NULL OR c.line <> h.header)
"""

SCAN_EDGES_STRICT_SQL = "WITH " + _POSITIONAL_CTE.format(table="edge_lines") + """
SELECT file_id, line_no, parts[1] AS source, parts[2] AS metaedge, parts[3] AS target
FROM p WHERE len(parts) = 3
"""

SCAN_NODES_POSITIONAL_SQL = "WITH " + _POSITIONAL_CTE.format(table="node_lines") + """
SELECT file_id, line_no, parts[1] AS id, parts[2] AS name, parts[3] AS kind
FROM p WHERE len(parts) >= 3
"""
