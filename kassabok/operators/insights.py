"""Forward-looking views learned from the ledger: next month's expense per category name,
each user's risk of going below zero next month, and a suggested category for a new
submission. All are aggregates and joins; nothing is collected per user."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassabok.functions.dates import as_date, month_index
from kassabok.functions.money import as_total
from kassabok.functions.text import match_key, name_groups

# Weight of a month relative to the one after it.
DECAY = 0.6

# Share of the risk score that rests on how often a user's past months had warnings.
WARNING_WEIGHT = 0.2

# Most (word, name group) counts that every task gets whole.
MAX_FREQUENT = 100_000


def forecast_monthly_expense(tx: DataFrame, categories: DataFrame, as_of) -> DataFrame:
    """Expected expense per user and category name group for the month after as_of: an
    exponentially weighted mean over the whole history (empty months count as zero), so recent
    months weigh most. The plain mean runs from the group's first month with an expense."""
    as_of = as_date(as_of)
    last = as_of.year * 12 + as_of.month - 1
    hi = dt.date((last + 1) // 12, (last + 1) % 12 + 1, 1)
    per_cat = (
        tx.where((F.col("date") < F.lit(hi)) & (F.col("amount") < 0))
        .groupBy("user_id", "category_id", month_index(F.col("date")).alias("mi"))
        .agg((-F.sum("amount")).alias("spent"))
    )
    named = per_cat.join(categories.select("category_id", "name"), "category_id")
    monthly = named.groupBy("user_id", match_key(F.col("name")).alias("_k"), "mi").agg(
        F.min("name").alias("name"), F.sum("spent").alias("spent")
    )
    total_weight = 1 / (1 - DECAY)
    weight = F.pow(F.lit(DECAY), F.lit(last) - F.col("mi"))
    out = monthly.groupBy("user_id", "_k").agg(
        F.min("name").alias("category"),
        (F.sum(F.col("spent").cast("double") * weight) / F.lit(total_weight)).alias("_f"),
        F.count(F.lit(1)).alias("months_with_expense"),
        as_total(F.sum("spent") / (F.lit(last + 1) - F.min("mi"))).alias("mean_monthly_expense"),
        as_total(F.sum(F.when(F.col("mi") == last, F.col("spent")).otherwise(F.lit(0)))).alias("last_month_expense"),
    )
    nxt = last + 1
    return out.select(
        "user_id", "category",
        F.lit(nxt // 12).alias("year"), F.lit(nxt % 12 + 1).alias("month"),
        F.round(F.col("_f"), 2).cast("decimal(20,2)").alias("forecast_expense"),
        "mean_monthly_expense", "last_month_expense", "months_with_expense",
    )


def overdraft_risk_next_month(tx: DataFrame, warnings: DataFrame, as_of) -> DataFrame:
    """Per user with transactions: balance on as_of, mean and spread of monthly net flow
    since the user's first month, months with stored warnings, and a risk score in [0, 1]: the
    chance that balance plus one more month's net flow falls below zero if monthly nets are
    roughly normal (logistic approximation of the normal CDF), mixed with the share of months
    that had warnings."""
    as_of = as_date(as_of)
    last = as_of.year * 12 + as_of.month - 1
    dated = tx.where(F.col("date") <= F.lit(as_of))
    balance = dated.groupBy("user_id").agg(F.sum("amount").alias("balance"))
    nets = (
        dated.groupBy("user_id", month_index(F.col("date")).alias("mi"))
        .agg(F.sum("amount").cast("double").alias("net"))
    )
    n = F.col("months")
    flow = nets.groupBy("user_id").agg(
        (F.lit(last + 1) - F.min("mi")).cast("double").alias("months"),
        F.sum(F.col("net") * F.col("net")).alias("_sq"),
        F.sum("net").alias("_s"),
    ).select(
        "user_id", "months", (F.col("_s") / n).alias("mean_net"),
        F.sqrt(F.greatest(F.col("_sq") / n - (F.col("_s") / n) * (F.col("_s") / n), F.lit(0.0))).alias("std_net"),
    )
    wmonths = (
        warnings.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .select("user_id", (F.year("created_at") * 12 + F.month("created_at") - 1).alias("mi"))
        .where(F.col("mi") <= last)
        .groupBy("user_id").agg(F.countDistinct("mi").alias("warning_months"))
    )
    joined = balance.join(flow, "user_id", "left").join(wmonths, "user_id", "left")
    mean = F.coalesce(F.col("mean_net"), F.lit(0.0))
    spread = F.greatest(F.coalesce(F.col("std_net"), F.lit(0.0)), F.lit(1.0))
    z = (F.col("balance").cast("double") + mean) / spread
    warned = F.least(F.coalesce(F.col("warning_months") / F.col("months"), F.lit(0.0)), F.lit(1.0))
    flow_risk = F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(1.702) * z))
    risk = (1 - WARNING_WEIGHT) * flow_risk + WARNING_WEIGHT * warned
    return joined.select(
        "user_id",
        as_total(F.col("balance")).alias("balance"),
        F.round(mean, 2).alias("mean_monthly_net"),
        F.round(F.coalesce(F.col("std_net"), F.lit(0.0)), 2).alias("std_monthly_net"),
        F.coalesce(F.col("warning_months"), F.lit(0)).cast("long").alias("warning_months"),
        F.round(risk, 4).alias("risk_score"),
        F.when(risk >= 0.5, "high").when(risk >= 0.1, "medium").otherwise("low").alias("risk_band"),
    )


def _tokens(description, amount_sign) -> Column:
    """Distinct lower-cased words (runs of letters and digits) of the description, plus a token for the direction of the money."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce(description, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    return F.array_distinct(F.concat(words, F.array(F.concat(F.lit("#dir:"), amount_sign))))


def category_model(tx: DataFrame, categories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Word counts per category name group from booked transactions (a multinomial naive
    Bayes model): (token, group_id, n_tg) and per group (group_id, group_name, docs, tokens).
    Words are counted per category_id first, then regrouped by name group, so the large
    aggregation keys on plain ids and words."""
    docs = tx.select(
        "category_id",
        _tokens(F.col("description"), F.when(F.col("amount") < 0, "out").otherwise("in")).alias("toks"),
    )
    per_cat_words = docs.select("category_id", F.explode("toks").alias("token")).groupBy("category_id", "token").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_cat_docs = docs.groupBy("category_id").agg(F.count(F.lit(1)).alias("docs"), F.sum(F.size("toks")).alias("tokens"))
    groups_of = name_groups(categories).select("category_id", "group_id", "group_name")
    token_counts = per_cat_words.join(groups_of, "category_id").groupBy("token", "group_id").agg(
        F.sum("n").alias("n_tg")
    )
    groups = per_cat_docs.join(groups_of, "category_id").groupBy("group_id").agg(
        F.min("group_name").alias("group_name"), F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")
    )
    return token_counts, groups


def _score(evidence: Column, n_toks: Column, total_docs: float, vocab: float) -> Column:
    """Log probability of a name group (docs, tokens) given the summed evidence of n_toks words."""
    return F.log(F.col("docs") / F.lit(total_docs)) + evidence - n_toks * F.log(F.col("tokens") + F.lit(vocab))


def _best_groups(pairs: DataFrame, key: str, token_counts: DataFrame, groups: DataFrame, total_docs: float, vocab: float) -> DataFrame:
    """The best-scoring group of every key among the pairs (key, group_id, toks).

    Words that a group doesn't know add nothing to its score, so only the direction, which every
    pair has, goes on without a count. Frequent counts are looked up where the pairs are: most
    words of a text have one, and only the others are moved to their counts."""
    words = pairs.select(key, "group_id", F.size("toks").alias("n_toks"), F.explode("toks").alias("token"))
    counted = ["token", "group_id"]
    frequent = F.broadcast(token_counts.where("frequent").select(*counted, "n_tg"))
    others = words.join(frequent, counted, "left_anti").join(token_counts.where("not frequent").select(*counted, "n_tg"), counted, "left")
    told = words.join(frequent, counted).unionByName(others.where(F.col("n_tg").isNotNull() | F.col("token").startswith("#")))
    evidence = told.groupBy(key, "group_id", "n_toks").agg(
        F.sum(F.log(F.coalesce(F.col("n_tg"), F.lit(0)) + 1)).alias("_ll"),
        F.count("n_tg").alias("matched_tokens"),
    )
    scored = evidence.join(groups, "group_id").select(
        key, "group_id", "group_name", "matched_tokens", _score(F.col("_ll"), F.col("n_toks"), total_docs, vocab).alias("score")
    )
    best = Window.partitionBy(key).orderBy(F.col("score").desc(), F.col("group_name").asc())
    return scored.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1).drop("_r")


def _candidate_groups(word_sets: DataFrame, token_counts: DataFrame, groups: DataFrame, total_docs: float, vocab: float) -> DataFrame:
    """Pairs (toks, group_id) that hold the best of all groups for every word set.

    These are the groups that know one of its words, and the one that scores best without
    knowing any: that depends only on the direction and on how many words there are."""
    direction = F.element_at("toks", -1)
    shapes = word_sets.select(direction.alias("token"), F.size("toks").alias("n_toks")).distinct()
    both = groups.withColumn("token", F.explode(F.array(F.lit("#dir:in"), F.lit("#dir:out"))))
    score = _score(F.log(F.coalesce(F.col("n_tg"), F.lit(0)) + 1), F.col("n_toks"), total_docs, vocab)
    without_words = both.join(token_counts, ["token", "group_id"], "left").join(shapes, "token").groupBy("token", "n_toks").agg(
        F.min_by("group_id", F.struct(-score, "group_name")).alias("group_id")
    )
    usual = word_sets.join(
        without_words, (direction == F.col("token")) & (F.size("toks") == F.col("n_toks"))
    ).select("toks", "group_id")
    words = word_sets.select("toks", F.explode("toks").alias("token")).where(~F.col("token").startswith("#"))
    return words.join(token_counts, "token").select("toks", "group_id").unionByName(usual).distinct()


def suggest_categories(tx: DataFrame, categories: DataFrame, submissions: DataFrame) -> DataFrame:
    """For each distinct submission, the best of the submitting user's own category name
    groups under a naive Bayes score of its description words and direction (expense or
    income); a submission whose user owns no category gets the best of all groups.

    Only (submission word, candidate group) pairs are joined to the word counts. Users without
    categories share one answer per set of words, so repeated descriptions are scored once.
    """
    token_counts, groups = category_model(tx, categories)
    # The model and the tokenized submissions are read several times below: compute each
    # once and cut its lineage.
    groups = groups.checkpoint()
    total_docs, total_tokens = (float(total or 1) for total in groups.agg(F.sum("docs"), F.sum("tokens")).first())
    # All counts add up to total_tokens, so no more than MAX_FREQUENT of them are this large.
    token_counts = token_counts.withColumn("frequent", F.col("n_tg") >= total_tokens / MAX_FREQUENT).checkpoint()
    vocab = float(token_counts.select("token").distinct().count())
    model = (token_counts, groups, total_docs, vocab)
    subs = submissions.dropDuplicates(["seq"]).select(
        "seq", "user_id", "description",
        _tokens(
            F.col("description"),
            F.when(F.lower(F.col("tx_type")) == "expense", "out").otherwise("in"),
        ).alias("toks"),
    ).checkpoint()
    own = name_groups(categories).where(F.col("user_id").isNotNull()).groupBy("user_id", "group_id").agg(
        F.min("name").alias("own_name")
    )
    own_best = _best_groups(subs.join(own.select("user_id", "group_id"), "user_id"), "seq", *model)
    others = subs.join(own.select("user_id").distinct(), "user_id", "left_anti").select("seq", "toks").checkpoint()
    candidates = _candidate_groups(others.select("toks").distinct(), *model)
    other_best = others.join(_best_groups(candidates, "toks", *model), "toks").drop("toks")
    best = subs.join(own_best.unionByName(other_best), "seq", "left")
    return best.join(own, ["user_id", "group_id"], "left").select(
        "seq", "user_id", "description",
        F.coalesce(F.col("own_name"), F.col("group_name")).alias("suggested_category"),
        F.col("own_name").isNotNull().alias("owned_by_user"),
        F.round("score", 4).alias("score"),
        F.coalesce(F.col("matched_tokens"), F.lit(0)).cast("long").alias("matched_tokens"),
    )
