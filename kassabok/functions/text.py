"""Text rules: names that match ignoring case and accents, and lengths in code points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode collation that compares ignoring case and accents; canonically equivalent forms
# (a precomposed letter and its decomposed spelling) compare equal, blanks stay significant.
NAME_COLLATION = "UNICODE_CI_AI"


def match_key(name: Column) -> Column:
    """A grouping and join key under which 'Café', 'cafe' and 'CAFÉ' are one value while
    'Rent ' and 'Rent' stay apart. Show min(name) beside it for the binary smallest name."""
    return F.collate(name, NAME_COLLATION)


def too_long(text: Column, limit: int) -> Column:
    """True when text has more than limit code points (null text is never too long)."""
    return F.coalesce(F.char_length(text) > F.lit(limit), F.lit(False))


def name_groups(categories: DataFrame) -> DataFrame:
    """Every category with its name group across all users: (category_id, user_id, name,
    group_id, group_name). group_name is the group's binary-smallest name and group_id a
    64-bit hash of it, so large joins and groupings can use a plain BIGINT key instead of
    comparing collated strings row by row. Computed on the categories table only."""
    keyed = categories.select("category_id", "user_id", "name", match_key(F.col("name")).alias("_k"))
    names = keyed.groupBy("_k").agg(F.min("name").alias("group_name"))
    return keyed.join(names, "_k").select(
        "category_id", "user_id", "name", F.xxhash64("group_name").alias("group_id"), "group_name"
    )
