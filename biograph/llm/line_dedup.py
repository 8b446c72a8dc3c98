"""Removal of passages that repeat across documents, by windows of lines.

Every three consecutive lines form a window; a text of one or two lines is a
window of its own, which only equals other whole texts.  A window that occurs more than
once in the corpus stays where it comes first, in order of document id and
position, and goes everywhere else.  Windows overlap, so a longer repeated
passage is covered by several of them, whose positions are merged before the
lines are cut out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograph.session import cut_lineage

WINDOW_LINES = 3
_BLANKS = " \t\r\x0b\x0c"


def _trimmed(line: Column) -> Column:
    return F.trim(line, F.lit(_BLANKS))


def _windows(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc, digest, at, w1, w2) for every window: ``at`` counts the lines that
    aren't blank, w1 and w2 are two independent hashes of the window."""
    lines = F.filter(F.transform(F.split(F.col(text), "\n"), _trimmed), lambda x: x != "")
    hashed = documents.select(
        F.col(doc_id).alias("doc"), F.xxhash64(text).alias("digest"),
        F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("a"),
                                              F.xxhash64(F.lit(1), x).alias("b"))).alias("h"))
    last = F.greatest(F.size("h") - WINDOW_LINES, F.lit(0))
    starts = hashed.where(F.size("h") > 0).select(
        "doc", "digest", "h", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    # The number of lines keeps short texts apart from windows of longer ones.
    size = F.least(F.size("h"), F.lit(WINDOW_LINES))
    return starts.select("doc", "digest", "at", *[
        F.xxhash64(size, *[F.get("h", F.col("at") + i)[part] for i in range(WINDOW_LINES)]).alias(name)
        for part, name in (("a", "w1"), ("b", "w2"))])


def _later_windows(windows: DataFrame) -> DataFrame:
    """(doc, digest, starts): the ascending positions of windows that occur
    earlier in the corpus."""
    place, window = F.struct("doc", "digest", "at"), F.struct("w1", "w2").alias("window")
    repeated = windows.groupBy("w1", "w2").agg(F.min(place).alias("first"),
                                               F.max(place).alias("last")) \
        .where(~F.col("first").eqNullSafe(F.col("last"))).select(window, "first")
    # Joined by another expression than they are grouped by, both sides get
    # shuffled, and adaptive execution can split a very frequent window.
    later = windows.select("doc", "digest", "at", window).join(repeated, "window") \
        .where(~place.eqNullSafe(F.col("first")))
    return later.groupBy("doc", "digest").agg(F.sort_array(F.collect_set("at")).alias("starts"))


def remove_repeated_lines(documents: DataFrame, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """``documents`` with repeated passages cut from ``text``, and two columns
    after its own: ``lines_removed`` (int) and ``spans_removed``, the first and
    last line (from 0) of each stretch that went.

    Lines are compared without white space at their ends; blank lines don't
    count, but go with a passage around them.  A text of one or two lines that
    aren't blank goes if all of an earlier text has the same lines.  A blank, an
    empty and a null text have no window and stay as they are.  A text whose lines all occurred before becomes ''.  Rows that repeat
    an id and its text count as one document and stay alike; a null id comes
    first in the order.  Other columns stay; own ones named like the two new
    ones are replaced."""
    later = _later_windows(cut_lineage(_windows(documents, doc_id, text)))
    key = F.struct(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("digest"))
    own = [F.col(f"row.`{c}`").alias(c) for c in documents.columns
           if c not in ("lines_removed", "spans_removed")]
    rows = documents.select(F.struct("*").alias("row"), F.to_json(key).alias("key"))
    cuts = later.select(F.to_json(F.struct("doc", "digest")).alias("key"), "starts")
    joined = rows.join(cuts, "key", "left").drop("key")

    body = F.col(f"row.`{text}`")
    solid = F.filter(F.transform(F.col("lines"), lambda x, i: F.when(_trimmed(x) != "", i)),
                     lambda i: i.isNotNull())
    starts = F.col("starts")
    begins = F.filter(starts, lambda x, i: (i == 0) | (x - starts[i - 1] >= WINDOW_LINES))
    ends = F.filter(starts, lambda x, i: (i == F.size(starts) - 1)
                    | (starts[i + 1] - x >= WINDOW_LINES))
    split = joined.withColumn("lines", F.when(starts.isNotNull(), F.split(body, "\n"))) \
        .withColumn("solid", solid) \
        .withColumn("runs", F.arrays_zip(begins.alias("begin"), ends.alias("end")))
    spans = split.withColumn("spans", F.transform("runs", lambda r: F.struct(
        F.col("solid")[r["begin"]].alias("first"),
        F.col("solid")[F.least(r["end"] + WINDOW_LINES, F.size("solid")) - 1].alias("last"))))

    cut = F.col("spans")

    def kept(k: Column) -> Column:
        begin = F.when(k == 0, 0).otherwise(cut[k - 1]["last"] + 1)
        end = F.when(k == F.size(cut), F.size("lines")).otherwise(cut[k]["first"])
        return F.slice("lines", begin + 1, end - begin)

    rest = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(cut)), kept)), "\n")
    removed = F.aggregate(cut, F.lit(0), lambda n, s: n + s["last"] - s["first"] + 1)
    edited = F.when(cut.isNull(), body).otherwise(rest)
    return spans.select(
        *[edited.alias(c) if c == text else own_c for c, own_c in
          zip([c for c in documents.columns if c not in ("lines_removed", "spans_removed")], own)],
        F.coalesce(removed, F.lit(0)).alias("lines_removed"),
        F.coalesce(cut, F.array().cast("array<struct<first:int,last:int>>")).alias("spans_removed"))
