"""Runnable corpus jobs: each takes the session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.llm import (
    bpe, fill_in_middle, jaccard_join, order_minhash, packing, piece_bpe, quality_rules, sharding, substring_dedup, suffix_dedup,
    toxicity, url_filter,
)

N_SHARDS = 40
END_ID = 2
URL_RULES = [
    url_filter.UrlRule("allow", "com/"),
    url_filter.UrlRule("block", "example.com/en/"),
    url_filter.UrlRule("allow", "www.example.com/en/"),
    url_filter.UrlRule("block", "net/es/"),
    url_filter.UrlRule("block", "net/fr/"),
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def run_shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    return sharding.assign_shards(records, "text_hash", "size", N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def run_encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    out = bpe.encode_texts(docs, "text", bpe.vocabulary())
    return out.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                      F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def run_fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Order-sensitive fingerprints of every document and of its text with the end replaced."""
    out = order_minhash.compare_neighbours(read_table(spark, folder, "documents"), "doc_id", "text")
    return out.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                      "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in sequences of power-of-two length."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    out = packing.pack_documents(docs, "text", bpe.vocabulary(), END_ID)
    return out.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    order = quality_rules.order_rules(docs, quality_rules.standard_rules("text"))
    taken = quality_rules.measures(F.col("text"))
    rules = quality_rules.standard_rules("text", {name: F.col(name) for name in taken})
    out = quality_rules.apply_rules(docs.withColumns(taken), rules, order)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                      failed.alias("base_failed"), (~failed & F.col("rejected_by").isNull()).alias("kept"), "rejected_by")


def toxicity_chain(spark: SparkSession, folder: str) -> toxicity.ToxicityChain:
    """The chain fitted on labelled documents: low quality first, then toxicity.

    The labels are drawn before they meet the texts, so that few texts travel; about
    ``toxicity.MAX_LABELLED`` short rows are broadcast.
    """
    categories = ["low_quality", "toxic"]
    labels = read_table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    drawn = toxicity.draw_labels(labels, categories)
    labelled = read_table(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    return toxicity.fit_drawn(labelled, "text", categories)


def run_score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by the chain fitted on the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity_chain(spark, folder).score(docs, "text")
    return scored.select("doc_id", "p_low_quality", "p_toxic", (F.col("p_toxic") > 0.5).alias("toxic"))


def run_filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, "url", URL_RULES).select("page_id", "host", "path", "rule", "verdict", "p_block")


def run_remove_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 13-word passages that an earlier one holds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeated_words(docs, "doc_id", "text").select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def run_remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-byte strings that an earlier one holds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    out = suffix_dedup.remove_repeated_bytes(docs, "doc_id", "text")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return out.select("doc_id", (F.length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def run_link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return jaccard_join.link_documents(read_table(spark, folder, "documents"), "doc_id", "text")


def run_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, with digests of that text and of the one restored from it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    out = fill_in_middle.fill_in_middle(docs, "doc_id", "text")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return out.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                      digest(F.col("fim_text")).alias("output_sha256"),
                      digest(fill_in_middle.restored(F.col("fim_text"), F.col("form"))).alias("restored_sha256"))


def run_encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids, closed by the end id, and of the text that they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    out = piece_bpe.encode_texts(docs, "text", piece_bpe.vocabulary(), END_ID)
    return out.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                      F.sha2(F.col("piece_text").cast("binary"), 256).alias("decoded_sha256"))
