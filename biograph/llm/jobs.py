"""One function of (spark, data_dir) per job: each applies an operator to a
whole table of the folder, stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.llm import (byte_bpe, cross_polytope, lexical_search, licenses, line_dedup, metric_tree, packing,
                          secrets, simhash, token_alignment, toxicity, url_filter)
from biograph.llm.stored import stored
from biograph.sources.tables import read_table

TOXIC_FROM = 0.3
# Documents whose id has this remainder are kept from training.
FOLDS, HELD_OUT_FOLD = 4, 2
# Vectors whose id is a multiple of this are searched for.
QUERY_STEP = 20
# Verdicts for hosts, with their subdomains, and the paths below them.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}


def _held_out(doc_id: str) -> Column:
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % FOLDS == HELD_OUT_FOLD


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in token sequences of 1024, with a checksum of
    each piece's ids."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of three lines or more, or whole shorter
    texts, that occur earlier in the table."""
    return line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents")) \
        .select("doc_id", "text", "lines_removed", "spans_removed")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash over four-word shingles and the group that
    fingerprints of at most four differing bits put it in."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"),
                                           shingle_words=4, max_bits=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def tokenize_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = byte_bpe.decode(byte_bpe.encode(documents))
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def learn_toxicity(spark: SparkSession, data_dir: str,
                   max_documents: int = 20_000) -> toxicity.ToxicityModel:
    """A toxicity model from the labelled documents outside the held-out fold;
    takes at most about ``max_documents`` labels, by a hash of the id."""
    labels = read_table(spark, data_dir, "labels").where(
        F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~_held_out("doc_id"))
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_documents / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(10**6)) < round(share * 10**6))
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.fit_toxicity(documents.join(F.broadcast(chosen), "doc_id"),
                                 max_documents=max_documents)


def score_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether it counts as toxic."""
    scored = toxicity.score_toxicity(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                     learn_toxicity(spark, data_dir), into="score")
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def top_integer_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the largest inner product
    once components are turned into whole 64ths."""
    whole = F.transform("embedding", lambda x: F.when(
        F.abs(x) < float("inf"), F.floor(x.cast("double") * 64)))
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", whole.alias("embedding"))
    return metric_tree.top_inner_products(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 nearest others that hashing finds."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return cross_polytope.near_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def find_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence text and notice in the documents."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's verdict by the rules, or by what the urls that the rules
    decide teach."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    host, path = url_filter.host_of(F.col("url")), url_filter.path_of(F.col("url"))
    rule = url_filter.matching_rule(host, path, URL_RULES)
    allowed = F.when(rule.isin([r for r, v in URL_RULES.items() if v == "allow"]), 1).otherwise(0)
    labelled = pages.where(rule.isNotNull()).select("url", allowed.alias("allowed"))
    model = url_filter.fit_url_filter(labelled)
    return url_filter.judge_urls(pages, URL_RULES, model) \
        .select("page_id", "host", "path", "rule", "verdict")


def align_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with digests
    of the token groups and how usual the aligned pairs are in all documents."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = token_alignment.align_tokens(documents, with_overlaps=False).select("doc_id", "alignment.*")
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    pairs = stored(aligned.select("doc_id", "n_a", "n_b", digest, "end_a", "end_b"), "token-pairs")
    n_pairs = F.size("end_a").cast("long")
    return token_alignment.weigh_pairs(pairs).select(
        "doc_id", "n_a", "n_b", n_pairs.alias("n_groups"), n_pairs.alias("n_links"), "weight.n_best",
        "weight.count_sum", "groups_sha256")


def find_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: the number of each kind that goes by its looks,
    a digest of these, and all spans."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.BY_LOOKS))
    return found.select("doc_id", *map(count, secrets.BY_LOOKS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed("secrets").alias("spans"))


def rank_documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every benchmark item the 50 documents that match its words best."""
    return lexical_search.rank_documents(read_table(spark, data_dir, "documents"),
                                         read_table(spark, data_dir, "benchmark"), k=50)
