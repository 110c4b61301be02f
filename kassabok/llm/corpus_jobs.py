"""Corpus jobs over a folder of tables: each takes (spark, root) and returns a DataFrame.

root holds documents.parquet (doc_id, text, lang, source, n_chars), pages.parquet (page_id,
url, html) and labels.parquet (doc_id, quality, toxic). Every job reads its whole tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassabok.llm import (
    byte_bpe,
    circulant_minhash,
    exact_dedup,
    importance,
    jaccard_join,
    language_id,
    long_repeats,
    minhash,
    source_mix,
    url_rules,
)
from kassabok.llm.hashing import texts
from kassabok.sources.tables import table_path
from kassabok.llm.staging import map_batches


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's byte-level BPE tokens and decoded bytes."""
    return byte_bpe.round_trip_digests(read(spark, root, "documents"))


def source_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in a mix with flattened source weights."""
    return source_mix.mix_sources(read(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 4-word shingles, over links."""
    return jaccard_join.near_duplicates(read(spark, root, "documents"), words=4, percent=85)


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 5-word shingles, and which
    document of each group stays."""
    return circulant_minhash.near_duplicates(read(spark, root, "documents"), words=5, percent=85)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    Documents whose crc32(doc_id) mod 4 is 2 are held out from training, so that accuracy can
    be measured on them: doc_id, held_out, lang_pred, score.
    """
    docs = read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    filters = language_id.train(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), filters).drop("text")


def _normalised_digests(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [hashlib.sha256(t.lower()).hexdigest() for t in texts(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests, pa.string())], ["doc_id", "text_sha256"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, text_sha256 string")


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents with identical texts, which one stays, and the SHA-256 of each text with A-Z
    lower-cased."""
    docs = read(spark, root, "documents")
    return exact_dedup.exact_duplicates(docs).join(_normalised_digests(docs), "doc_id")


def text_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every text and of an edited version of it, with their likeness.

    The edited text has its last third replaced by the start of the next document (in falling
    doc_id order), so likeness can be seen for half-equal and for unrelated texts.
    """
    docs = read(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lined = minhash.with_next(minhash.with_fingerprint(docs, "text", "digits"), ["text", "digits"])
    n_chars = F.length("text")
    third = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - third), F.substring("next_text", F.lit(1), third))
    edited_too = minhash.with_fingerprint(
        lined.select("doc_id", n_chars.cast("long").alias("n_chars"), "digits", "next_digits", edited.alias("edited")), "edited", "edited_digits"
    )
    return edited_too.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        minhash.packed("digits").alias("fingerprint"), minhash.packed("edited_digits").alias("edited_fingerprint"),
        minhash.likeness("digits", "edited_digits").alias("near_edited"), minhash.likeness("digits", "next_digits").alias("near_next"),
    )


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Importance of every document for resembling those labelled good, and which are drawn."""
    return importance.resample(read(spark, root, "documents"), read(spark, root, "labels"))


def repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 35 and more words that occur more than once."""
    kept = long_repeats.remove_long_repeats(read(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


# (verdict, host, path) of the sites that are decided by hand.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _document_number() -> F.Column:
    """The document that a page holds: the number that its URL's path ends in, before an
    extension or a slash; null without one."""
    return F.expr(r"try_cast(regexp_extract(path, r'/([0-9]+)(\.[^/.]*)?/?$', 1) AS BIGINT)")


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL: listed rules first, then rules mined from the
    labels of the documents made from the pages."""
    pages, labels = read(spark, root, "pages"), read(spark, root, "labels")
    bad = F.coalesce((F.col("quality") == 0) | (F.col("toxic") == 1), F.lit(False))
    numbered = url_rules.split_url(pages.select("url")).select("host", "path", _document_number().alias("doc_id"))
    labelled = numbered.join(labels.select("doc_id", bad.alias("bad")), "doc_id").select("host", "path", "bad")
    return url_rules.judge(pages, URL_RULES, url_rules.mine_rules(labelled))
