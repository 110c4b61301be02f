"""Document fingerprints by one-permutation MinHash, in Spark SQL functions only.

Each 5-word shingle is hashed once. The top bits of the hash choose one of 128 bins, and each
bin keeps its smallest hash. An empty bin copies a filled one, chosen by a random order of its
own that is the same for all documents (optimal densification), so short texts can be compared
too. Only the lowest 4 bits of each bin are stored, one hexadecimal digit per bin. Unequal
bins agree in 4 bits by chance in one case of 16; the likeness is corrected for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassabok.functions.prefix import running_totals
from kassabok.llm.staging import staged

BIN_BITS = 7
DIGIT_BITS = 4
SHINGLE_WORDS = 5
# Documents that one task lines up in doc_id order.
BLOCK_DOCS = 1024
# Rows up to which a table may be broadcast.
BROADCAST_ROWS = 100_000


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column: an array of one small number per bin.

    A text with fewer than five words has its whole word sequence as its only shingle. A null
    text or one without words has an empty fingerprint.
    """
    bin_of = lambda h: F.shiftright(h, 63 - BIN_BITS)
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "")
    n = F.size("_words")
    hashes = (
        F.when(n >= SHINGLE_WORDS, F.transform(
            F.sequence(F.lit(1), F.greatest(n - SHINGLE_WORDS + 1, F.lit(1))), lambda i: F.xxhash64(F.slice("_words", i, SHINGLE_WORDS))
        )).when(n > 0, F.array(F.xxhash64("_words"))).otherwise(F.array().cast("array<long>"))
    )
    smallest = F.filter(
        "_hashes", lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get("_hashes", F.greatest(i - 1, F.lit(0)))))
    )

    def digit(i: Column) -> Column:
        own = F.array_position("_bins", i).cast("int")
        copied = F.array_min(F.transform("_low", lambda h: F.struct(F.xxhash64(i, bin_of(h)).alias("rank"), h.alias("h"))))["h"]
        return F.when(own > 0, F.get("_low", own - 1)).otherwise(copied).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int")

    return (
        docs.withColumn("_words", words)
        .withColumn("_hashes", F.sort_array(F.transform(hashes, lambda h: F.shiftrightunsigned(h, 1))))
        .withColumn("_low", smallest)
        .withColumn("_bins", F.transform("_low", lambda h: bin_of(h)))
        .withColumn(name, F.when(F.size("_low") > 0, F.transform(F.sequence(F.lit(0).cast("long"), F.lit((1 << BIN_BITS) - 1).cast("long")), digit))
                    .otherwise(F.array().cast("array<int>")))
        .drop("_words", "_hashes", "_low", "_bins")
    )


def packed(fingerprint: str) -> Column:
    """The fingerprint as a string with one hexadecimal digit per bin."""
    return F.array_join(F.transform(fingerprint, lambda d: F.lower(F.hex(d))), "")


def likeness(one: str, two: str) -> Column:
    """Estimated Jaccard similarity of two fingerprints, 0 to 1. Two empty ones are alike, an
    empty and a filled one are not."""
    chance = 1 / (1 << DIGIT_BITS)
    equal = F.size(F.filter(F.zip_with(one, two, lambda a, b: a == b), lambda same: same)) / (1 << BIN_BITS)
    return (
        F.when((F.size(one) == 0) | (F.size(two) == 0), (F.size(one) == F.size(two)).cast("double"))
        .otherwise(F.greatest(F.lit(0.0), (equal - chance) / (1 - chance)))
    )


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add next_<column> of the document with the next smaller doc_id; the last one is followed
    by the first.

    Ranges of BLOCK_DOCS ids are lined up in tasks of their own. The first document after
    each range is copied into it, so no task needs more than one range.
    """
    block = F.floor(F.col("doc_id") / BLOCK_DOCS)
    tops = staged(docs.groupBy(block.alias("block")).agg(F.max("doc_id").alias("top")), "id-ranges")
    after = running_totals(tops, [], "block", maxes={"follows": F.col("top")}, inclusive=False)
    last = tops.agg(F.max("top").alias("last"))
    borders = staged(
        after.join(F.broadcast(last)).select(F.coalesce("follows", "last").alias("border_id"), F.col("block").alias("into")), "id-borders"
    )
    if borders.count() <= BROADCAST_ROWS:
        borders = F.broadcast(borders)
    rows = docs.select("doc_id", *columns)
    copies = rows.join(borders, F.col("doc_id") == F.col("border_id")).select("doc_id", *columns, F.col("into").alias("block"), F.lit(1).alias("copy"))
    line = Window.partitionBy("block").orderBy("copy", F.col("doc_id").desc())
    lined = rows.select("*", block.alias("block"), F.lit(0).alias("copy")).unionByName(copies)
    return lined.select("doc_id", *columns, "copy", *[F.lead(c).over(line).alias(f"next_{c}") for c in columns]).where("copy = 0").drop("copy")
