"""Reproducible synthetic activity: five starter categories and fifty random transactions
per user over the year before a given date.

Every draw is a hash of (seed, user_id, draw number, purpose), so the same seed and date
give the same rows however the input is partitioned. A user's category is picked by
numbering that user's categories and joining on the drawn number, so no per-user list is
ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassabok.functions.dates import as_date
from kassabok.functions.prefix import global_rank, running_totals
from kassabok.operators.reports import user_category_ids
from kassabok.session import bound_tasks

# Names of the five starter categories added to every user: food, rent, leisure, salary
# and other, in Swedish.
STARTER_CATEGORIES = ["Mat", "Hyra", "Nöjen", "Lön", "Övrigt"]

# Shape of the generated activity: rows per user, days back from as_of, size range.
ROWS_PER_USER = 50
DAYS_BACK = 365
MIN_SIZE = 100.0
MAX_SIZE = 5000.0
DESCRIPTION = "Test transaction"

_UNIT = float(1 << 53)


def _uniform(seed: int, purpose: str) -> F.Column:
    """A value in [0, 1) drawn from (seed, user_id, draw, purpose)."""
    h = F.xxhash64(F.lit(seed), F.col("user_id"), F.col("draw"), F.lit(purpose))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def starter_categories(users: DataFrame, start_after: int) -> DataFrame:
    """Five new categories per user, ids after start_after in (user_id, list position) order.
    Existing names are not checked: the starters are added again on every call."""
    n = len(STARTER_CATEGORIES)
    names = F.array(*[F.lit(x) for x in STARTER_CATEGORIES])
    per_user = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    # Dense user numbering without a global sort: rank users by id block-wise.
    ranked = global_rank(per_user, "user_id", "_urank")
    return ranked.select("user_id", "_urank", F.posexplode(names).alias("_pos", "name")).select(
        (F.lit(start_after) + (F.col("_urank") - 1) * n + F.col("_pos") + 1).cast("long").alias("category_id"),
        "user_id", "name",
    )


def generate_transactions(users: DataFrame, categories: DataFrame, as_of, seed: int) -> DataFrame:
    """ROWS_PER_USER rows per user: a category drawn from all the user's categories, a date
    in [as_of - DAYS_BACK, as_of], a size uniform in [MIN_SIZE, MAX_SIZE] rounded to cents,
    expense or income with equal odds, and a fixed description."""
    as_of = as_date(as_of)
    owned = user_category_ids(categories).where(F.col("user_id").isNotNull() & F.col("category_id").isNotNull())
    # Number each user's categories 0, 1, ... by id, block-wise so a user with very many
    # categories is not one task.
    numbered = running_totals(
        owned, ["user_id"], "category_id", sums={"_idx": F.lit(1).cast("long")}
    ).select("user_id", "category_id", (F.col("_idx") - 1).alias("_idx"))
    bound_tasks(users.sparkSession, ROWS_PER_USER * users.count())
    counts = owned.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    draws = (
        users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
        .join(counts, "user_id")
        .select("user_id", "_n", F.explode(F.sequence(F.lit(1), F.lit(ROWS_PER_USER))).alias("draw"))
    )
    size = F.lit(MIN_SIZE) + _uniform(seed, "size") * F.lit(MAX_SIZE - MIN_SIZE)
    picked = draws.select(
        "user_id", "draw",
        F.floor(_uniform(seed, "category") * F.col("_n")).cast("long").alias("_idx"),
        F.date_sub(F.lit(as_of), F.floor(_uniform(seed, "day") * F.lit(DAYS_BACK + 1)).cast("int")).alias("date"),
        F.round(size, 2).cast("decimal(10,2)").alias("_size"),
        (_uniform(seed, "sign") < F.lit(0.5)).alias("_expense"),
    )
    return picked.join(numbered, ["user_id", "_idx"]).select(
        "user_id", "category_id", "date",
        F.when(F.col("_expense"), -F.col("_size")).otherwise(F.col("_size")).cast("decimal(10,2)").alias("amount"),
        F.lit(DESCRIPTION).alias("description"),
        "draw",
    )
