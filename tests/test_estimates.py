"""Estimates and learned views, checked against exact brute force or held-out data."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kassabok.functions.text import match_key
from kassabok.operators import insights
from kassabok.sources import load_ledger, read_table


@pytest.fixture(scope="module")
def ledger(spark, mid_root):
    return load_ledger(spark, mid_root)


def test_suggestions_beat_the_majority_label_on_held_out_rows(spark, ledger):
    """Train on four fifths of the booked rows, suggest for the held-out fifth."""
    tx, cats = ledger.transactions, ledger.categories
    fold = F.pmod(F.xxhash64("tx_id"), F.lit(5))
    train = tx.where(fold != 0)
    held = tx.where(fold == 0)
    as_subs = held.select(
        F.col("tx_id").alias("seq"), "user_id", "category_id", F.col("date").cast("string").alias("date"),
        F.abs(F.col("amount")).cast("double").alias("amount"),
        F.when(F.col("amount") < 0, "expense").otherwise("income").alias("tx_type"), "description",
    )
    truth = held.join(cats.select("category_id", match_key(F.col("name")).alias("k")), "category_id").select(
        F.col("tx_id").alias("seq"), "k"
    )
    got = insights.suggest_categories(train, cats, as_subs).select(
        "seq", match_key(F.col("suggested_category")).alias("g")
    )
    scored = truth.join(got, "seq")
    total = scored.count()
    hits = scored.where(F.col("k") == F.col("g")).count()
    majority = truth.groupBy("k").count().agg(F.max("count")).first()[0]
    assert total == truth.count()
    assert hits / total > 2 * majority / total


def test_forecast_beats_naive_forecasts_on_the_next_month(spark, ledger):
    """Forecast December 2025 from history up to November and compare, by squared error,
    with what happened and with the zero and last-month forecasts."""
    tx, cats = ledger.transactions, ledger.categories
    fc = insights.forecast_monthly_expense(tx, cats, dt.date(2025, 11, 30))
    actual = (
        tx.where((F.col("date") >= dt.date(2025, 12, 1)) & (F.col("date") < dt.date(2026, 1, 1)) & (F.col("amount") < 0))
        .join(cats.select("category_id", "name"), "category_id")
        .groupBy("user_id", match_key(F.col("name")).alias("k")).agg((-F.sum("amount")).alias("actual"))
    )
    joined = fc.withColumn("k", match_key(F.col("category"))).join(actual, ["user_id", "k"], "left").select(
        F.coalesce(F.col("actual"), F.lit(0)).cast("double").alias("a"),
        F.col("forecast_expense").cast("double").alias("f"),
        F.col("last_month_expense").cast("double").alias("last"),
    )

    def sq(c):
        return F.sum((F.col("a") - c) * (F.col("a") - c))

    errs = joined.agg(sq(F.col("f")).alias("model"), sq(F.lit(0.0)).alias("zero"), sq(F.col("last")).alias("last")).first()
    assert errs.model < errs.zero
    assert errs.model < errs.last


def test_risk_scores_are_probabilities_and_rank_overdrawn_users_high(ledger):
    risk = insights.overdraft_risk_next_month(ledger.transactions, ledger.warnings, dt.date(2025, 12, 31))
    stats = risk.agg(F.min("risk_score"), F.max("risk_score")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    neg = risk.where("balance < 0").agg(F.avg("risk_score")).first()[0]
    pos = risk.where("balance > 0").agg(F.avg("risk_score")).first()[0]
    assert neg > pos


def test_risk_scores_rank_next_month_overdrafts_on_held_out_data(ledger):
    """Score as of October 2025 and check against November: users whose running balance
    went below zero in November got higher scores on average than users whose did not."""
    from kassabok.operators.balances import running_balance

    tx = ledger.transactions
    history = tx.where(F.col("date") <= dt.date(2025, 10, 31))
    risk = insights.overdraft_risk_next_month(history, ledger.warnings, dt.date(2025, 10, 31))
    nov = running_balance(tx).where(
        (F.col("date") >= dt.date(2025, 11, 1)) & (F.col("date") < dt.date(2025, 12, 1))
    ).groupBy("user_id").agg(F.max(F.col("balance") < 0).alias("went_negative"))
    scored = risk.join(nov, "user_id").groupBy("went_negative").agg(F.avg("risk_score").alias("r")).collect()
    by = {r.went_negative: r.r for r in scored}
    assert by[True] > by[False]


def test_users_without_categories_get_the_best_of_all_names(spark):
    """Compared with scoring every name; the small ledger is made up for the test."""
    draw = random.Random(5)
    names = ["Home", "Travel", "Food", "Salary", "Gifts"]
    words = ["rent", "bus", "food", "gift", "a", "pay"]
    text = lambda known, most: " ".join(draw.choices(known, k=draw.randint(0, most)))
    tx = [(draw.randint(1, 5), draw.choice([-5, 5]), text(words, 3)) for _ in range(60)]
    subs = [(seq, 9, draw.choice(["expense", "income"]), text([*words, "new"], 4)) for seq in range(40)]

    tokens = lambda description, out: {*description.split(), "#out" if out else "#in"}
    counts, docs = {name: Counter() for name in names}, Counter()
    for category, amount, description in tx:
        counts[names[category - 1]].update(tokens(description, amount < 0))
        docs[names[category - 1]] += 1
    vocab = len(set().union(*counts.values()))

    def score(name, toks):
        likely = sum(math.log(counts[name][t] + 1) for t in toks)
        return math.log(docs[name] / len(tx)) + likely - len(toks) * math.log(counts[name].total() + vocab)

    got = insights.suggest_categories(
        spark.createDataFrame(tx, "category_id long, amount long, description string"),
        spark.createDataFrame([(i, 1, name) for i, name in enumerate(names, 1)], "category_id long, user_id long, name string"),
        spark.createDataFrame(subs, "seq long, user_id long, tx_type string, description string"),
    ).collect()
    assert len(got) == len(subs)
    for row in got:
        toks = tokens(subs[row.seq][3], subs[row.seq][2] == "expense")
        best = max(score(name, toks) for name in names)
        assert abs(row.score - best) < 1e-4 and abs(score(row.suggested_category, toks) - best) < 1e-9
        assert not row.owned_by_user


def test_frequent_counts_are_looked_up_in_place(spark, small_root, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lg, subs = load_ledger(session, small_root), read_table(session, small_root, "tx_submissions")
    found = []
    for most in (1, 100_000):
        monkeypatch.setattr(insights, "MAX_FREQUENT", most)
        got = insights.suggest_categories(lg.transactions, lg.categories, subs)
        assert "BroadcastHashJoin" in got._jdf.queryExecution().executedPlan().toString()
        found.append(sorted(map(tuple, got.select("seq", "suggested_category", "score", "matched_tokens").collect())))
    assert found[0] and found[0] == found[1]
