"""Spending levels against a search over all divisions."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

from kassabok.operators.levels import level_starts, spending_change_points


def cheapest(series, penalty):
    n = len(series)
    per_run = penalty * Fraction(sum((b - a) ** 2 for a, b in zip(series, series[1:])), 2 * (n - 1))
    found = []
    for cuts in range(n // 3):
        for inner in combinations(range(3, n - 2), cuts):
            edges = [0, *inner, n]
            runs = [series[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, runs)) >= 3:
                cost = sum((x - Fraction(sum(run), len(run))) ** 2 for run in runs for x in run) + per_run * len(runs)
                found.append((cost, len(runs), tuple(edges[:-1])))
    return min(found)[2]


def test_finds_the_cheapest_division():
    rnd = random.Random(3)
    seen = set()
    for _ in range(150):
        level = [rnd.choice([0, 3, 50]) for _ in range(5)]
        series = [level[i // 3] + rnd.randrange(3) for i in range(rnd.randrange(6, 16))]
        penalty = rnd.choice([Fraction(0), Fraction(1, 2), Fraction(1)])
        starts = level_starts(series, penalty)
        assert starts == cheapest(series, penalty) == level_starts([x * 7 for x in series], penalty)
        seen.add(len(starts))
    assert len(seen) > 3 and level_starts([1, 1, 9, 9, 9], Fraction(0)) == (0,)


def test_months_without_expenses_count(spark):
    rows = [(1, f"2024-{m:02}-10", -100.0) for m in range(1, 13)] + [(1, "2025-12-01", 5.0), (2, "2024-01-01", -3.0), (1, "2024-01-11", 70.0)]
    tx = spark.createDataFrame(rows, "user_id long, date string, amount double").selectExpr(
        "user_id", "CAST(date AS DATE) AS date", "CAST(amount AS DECIMAL(10,2)) AS amount"
    )
    assert list(map(tuple, spending_change_points(tx).collect())) == [(1, 2025, 1, 100.0, 0.0)]
    assert spending_change_points(tx.limit(0)).isEmpty()
