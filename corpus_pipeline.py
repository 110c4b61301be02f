"""A corpus pipeline: from raw documents to training tokens.

Each stage takes the documents that the stage before it kept, written as Parquet, and returns
what it keeps with the same columns. The mix adds each document's place, by which the last stage
orders the tokens that it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassabok.llm import byte_bpe, exact_dedup, jaccard_join, language_id, source_mix
from kassabok.llm.staging import staged
from kassabok.sources.tables import table_path

# A text is rejected when its best language explains less than this share of its trigrams.
MIN_LANGUAGE_SCORE = 0.3
# Column with a document's place in the mix: slot and place.
MIX = "mix_place"


def identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that are in none of the labelled languages."""
    others = [name for name in docs.columns if name != "text"]
    found = language_id.identify(docs.select("text", F.struct(*others).alias("doc")), language_id.train(docs))
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(
        "text", "doc.*"
    ).select(docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest doc_id of each group of identical texts."""
    kept = exact_dedup.exact_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept.hint("shuffle_hash"), "doc_id", "left_semi")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    kept = jaccard_join.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept.hint("shuffle_hash"), "doc_id", "left_semi")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give the documents their places in a mix with flattened source weights, as column
    mix_place, and put them into that order.

    The places keep the order where the written files are read in another one. Those of an
    earlier mix are replaced."""
    places = source_mix.mix_sources(docs).select("doc_id", F.struct("slot", "place").alias("at"))
    mixed = docs.drop(MIX).select("doc_id", F.struct("*").alias("doc")).join(places.hint("shuffle_hash"), "doc_id")
    return mixed.orderBy("at", "doc_id").select("doc.*", F.col("at").alias(MIX))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE token ids of every document, with its place in the mix: doc_id, slot,
    place, ids, in the order of (slot, place, doc_id). Documents that were never mixed have no
    places and come by doc_id."""
    at = F.col(MIX) if MIX in docs.columns else F.lit(None).cast("struct<slot: bigint, place: bigint>")
    placed = docs.select("doc_id", "text", at["slot"].alias("slot"), at["place"].alias("place"))
    return byte_bpe.encode(placed.orderBy("slot", "place", "doc_id"), keep=["slot", "place"])


STAGES = [
    ("language_id", identified_languages),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("source_mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of sf_dir."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
