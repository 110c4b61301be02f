"""Row-level validators, sign normalisation and the period filter on small batches built
here; names and emails are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from kassabok.operators import reports, validation
from kassabok.sources import TRANSACTIONS, USERS


def _violations(df, key):
    return {r[key]: list(r["violations"]) for r in df.collect()}


def test_required_and_unique_emails(spark):
    batch = spark.createDataFrame(
        [(1, "A", "a@example.org"), (2, "B", "A@example.org"), (3, None, None), (4, "D", None), (5, "E", "é@x.se")],
        "seq long, name string, email string",
    )
    existing = spark.createDataFrame([(9, "Z", "E@X.SE")], USERS)
    checked = validation.check_required(batch, ["name"])
    checked = validation.check_unique(checked, existing, "email", "seq", ignore_case=True)
    got = _violations(checked, "seq")
    assert got == {1: [], 2: ["email_taken"], 3: ["name_missing"], 4: [], 5: ["email_taken"]}


def test_references_and_types(spark):
    batch = spark.createDataFrame(
        [(1, 1, "2025-02-03", 1.005, "x"), (2, 7, "2025-2-3", float("nan"), "y" * 256), (3, None, None, -0.004, None)],
        "seq long, user_id long, date string, amount double, description string",
    )
    users = spark.createDataFrame([(1, "A", None)], USERS)
    checked = validation.conform_types(validation.check_references(batch, users, "user_id"), "transactions")
    rows = {r.seq: r for r in checked.collect()}
    assert list(rows[1].violations) == [] and rows[1].amount == Decimal("1.01") and rows[1].date == dt.date(2025, 2, 3)
    assert sorted(rows[2].violations) == ["amount_invalid", "date_invalid", "description_too_long", "user_id_unknown"]
    assert list(rows[3].violations) == [] and rows[3].amount == Decimal("0.00")


def test_filter_period_ranges(spark):
    tx = spark.createDataFrame(
        [(i, 1, 1, d, Decimal("1.00"), None) for i, d in enumerate(
            [dt.date(2024, 12, 31), dt.date(2025, 1, 1), dt.date(2025, 12, 31), dt.date(2026, 1, 1)], start=1)],
        TRANSACTIONS,
    )
    assert reports.filter_period(tx, 2025).count() == 2
    assert reports.filter_period(tx, 2025, 12).count() == 1
    assert reports.filter_period(tx, 2025, 13).count() == 0
    assert reports.filter_period(tx, None).count() == 0
    assert [r.category_id for r in reports.user_category_ids(
        spark.createDataFrame([(5, 1, "a"), (6, 2, "b")], "category_id long, user_id long, name string"), 2
    ).collect()] == [6]
