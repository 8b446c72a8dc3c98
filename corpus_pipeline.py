"""Prepare a folder's documents for training a language model.

The stages run in order, each over all that the one before kept: toxic
documents go, repeated passages are cut, one document of each group of near
duplicates stays, and the rest is packed into token sequences.  Every stage's
result is written to the shared checkpoint folder and read again by the next,
so a lost executor never costs more than one stage's tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.llm import jobs, line_dedup, packing, simhash, toxicity
from biograph.session import checkpoint_root
from biograph.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a model learned from the folder's labels doesn't
    count as toxic.  Null and empty texts stay."""
    whole = docs.select(F.struct("*").alias("document"), "text")
    scored = toxicity.score_toxicity(whole, jobs.learn_toxicity(spark, sf_dir), into="score")
    return scored.where(F.col("score") < jobs.TOXIC_FROM).select("document.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that occur earlier.  Every row stays, null
    and empty texts as they are."""
    cut = line_dedup.remove_repeated_lines(docs)
    changed = F.col("lines_removed") > 0
    return cut.select(*[
        F.when(changed, F.length("text")).otherwise(F.col(c)).cast(kind).alias(c)
        if c == "n_chars" else F.col(c) for c, kind in docs.dtypes])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id,
    and of different texts with that id the one with the smallest hash.  Rows
    without an id come last.  Null texts and texts without words form a group."""
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("a"),
                   F.xxhash64(F.lit(1), "text").alias("b"))
    keyed = docs.select(F.struct("*").alias("document"), "text", row.alias("row"))
    groups = simhash.near_duplicate_groups(keyed, "row", shingle_words=4, max_bits=4)
    first = groups.where(F.col("row") == F.col("component_id")).select("row").distinct()
    # Rows that repeat an id and its text share a key; one of them is enough.
    return keyed.dropDuplicates(["row"]).join(first, "row", "left_semi").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in sequences of 1024."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed sequences, none
    for an empty table."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
