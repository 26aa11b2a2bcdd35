"""From raw documents to packed training sequences.

The stages run in order. Each one's result is written as Parquet and read back as the next one's
documents, so a failed run repeats one stage at most. All but the last keep the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.llm import bpe, jaccard_join, packing, quality_rules, suffix_dedup
from gridsight.llm.frames import stored
from gridsight.llm.queries import END_ID, toxicity_chain


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    judged = quality_rules.apply_rules(docs, quality_rules.standard_rules("text"))
    return judged.where("rejected_by IS NULL").select(docs.columns)


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    return toxicity_chain(spark, sf_dir).score(docs, "text").where("p_toxic <= 0.5").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; those without an id all stay."""
    linked = jaccard_join.link_documents(docs.where("doc_id IS NOT NULL"), "doc_id", "text")
    first = linked.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.where("doc_id IS NULL")).select(docs.columns)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the strings that an earlier document holds; a character that is cut becomes U+FFFD."""
    out = suffix_dedup.remove_repeated_bytes(docs, "doc_id", "text")
    text = F.when(F.size("removed") > 0, F.make_valid_utf8(F.col("kept").cast("string"))).otherwise(F.col("text"))
    return out.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two length, a row for each."""
    return packing.pack_documents(docs.select("doc_id", "text"), "text", bpe.vocabulary(), END_ID)


STAGES = [
    ("quality rules", reject_low_quality),
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated strings", remove_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
