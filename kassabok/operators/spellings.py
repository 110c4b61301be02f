"""Descriptions that are stray spellings of a much commoner one."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Shorter descriptions are too often one letter apart by chance.
MIN_LENGTH = 5


@F.pandas_udf(StringType())
def comparable(text: pd.Series) -> pd.Series:
    """Text without outer blanks, case and the choice between composed and decomposed accents."""
    return text.map(lambda t: unicodedata.normalize("NFC", unicodedata.normalize("NFC", t.strip()).casefold()))


def _deletion_keys(form: str, digits: str) -> Column:
    """Hashes of a text and of all texts that leave out one of its characters, each with its digits.

    Texts one typing error apart always share one. Digits stay, as both texts must have the same.
    """
    return F.expr(f"""
        array_distinct(transform(
          filter(sequence(0, char_length({form})), i -> i = 0 OR substr({form}, i, 1) NOT BETWEEN '0' AND '9'),
          i -> xxhash64({digits}, if(i = 0, {form}, concat(left({form}, i - 1), substr({form}, i + 1))))))""")


def _one_error_apart(a: str, b: str) -> Column:
    """A character added, left out or replaced, or two neighbouring ones exchanged."""
    return F.expr(f"""
        CASE levenshtein({a}, {b}, 2)
          WHEN 1 THEN true
          WHEN 2 THEN char_length({a}) = char_length({b}) AND exists(
            sequence(1, char_length({a}) - 1),
            i -> concat(left({a}, i - 1), substr({a}, i + 1, 1), substr({a}, i, 1), substr({a}, i + 2)) = {b})
          ELSE false END""")


def similar_descriptions(tx: DataFrame, factor: float = 10) -> DataFrame:
    """Every description that is alike to one with at least `factor` (above 1) times its uses.

    Descriptions are alike if only outer blanks, case or the encoding of accents differ, or if
    they are also one typing error apart, have the same digits and at least 5 characters. Equal
    ones go before those with an error, then the most used, then the smallest. Returns
    description, uses, correction and correction_uses; null and blank descriptions are left out.
    """
    if factor <= 1:
        raise ValueError("factor must be above 1, or two descriptions could correct each other")
    uses = tx.where("description IS NOT NULL").groupBy("description").agg(F.count("*").alias("uses"))
    known = uses.withColumn("form", comparable("description")).where("form != ''").checkpoint()
    # Of equal descriptions only the most used one can be a correction.
    forms = known.groupBy("form").agg(
        F.min(F.struct((-F.col("uses")).alias("rank"), "description")).alias("top"), F.min("uses").alias("least")
    )
    long = forms.where(F.char_length("form") >= MIN_LENGTH).withColumn("digits", F.regexp_replace("form", "[^0-9]", ""))
    common = long.where(-F.col("top.rank") >= factor)
    # Most rare descriptions have a reference number of their own, and nothing to be compared with.
    rare = long.join(common.select("digits").distinct(), "digits", "left_semi")
    key = F.explode(_deletion_keys("form", "digits")).alias("key")
    near = (
        rare.select(key, "form", "digits", "least")
        .join(common.select(key, F.col("form").alias("other"), F.col("digits").alias("same"), F.col("top").alias("near")), "key")
        .where((-F.col("near.rank") >= factor * F.col("least")) & (F.col("form") != F.col("other")))
        .where(F.col("digits") == F.col("same")).where(_one_error_apart("form", "other"))
        .groupBy("form").agg(F.min("near").alias("near"))
    )

    def if_commoner(other: str) -> Column:
        return F.when(-F.col(f"{other}.rank") >= factor * F.col("uses"), F.col(other))

    best = F.coalesce(if_commoner("top"), if_commoner("near"))
    found = known.join(forms.select("form", "top"), "form").join(near, "form", "left").withColumn("best", best)
    return found.where("best IS NOT NULL").select(
        "description", "uses", F.col("best.description").alias("correction"), (-F.col("best.rank")).alias("correction_uses")
    )
