"""Months in which a user's spending moves to another lasting level."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import accumulate
from math import lcm

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Months that a level lasts at least.
MIN_RUN = 3


def level_starts(series: Sequence[int], penalty: Fraction) -> tuple[int, ...]:
    """Positions at which the runs of the cheapest division of a series start.

    A division costs the squared distances of all values from their run's mean, and for each run
    penalty times half the mean squared difference between neighbours. Ties go to fewer runs,
    then to earlier starts. All sums are exact, so ties and scale don't depend on rounding.
    """
    n = len(series)
    if n < 2 * MIN_RUN:
        return (0,)
    sums = [0, *accumulate(series)]
    # All costs are multiplied by the same number, which makes them whole.
    neighbours = 2 * (n - 1) * penalty.denominator
    whole = lcm(*range(MIN_RUN, n + 1))
    per_run = penalty.numerator * sum((b - a) ** 2 for a, b in zip(series, series[1:])) * whole
    weights = [0, *(whole * neighbours // size for size in range(1, n + 1))]
    # Cost, number of runs, starts of all but the last run and start of the last one, for the best
    # division of the first `end` values. The squares belong to every division, so a run only takes
    # off what its mean explains.
    best = {0: (0, 0, (), ())}
    for end in range(MIN_RUN, n + 1):
        upto = sums[end]
        cost, runs, starts, start = min(
            (cost + per_run - (upto - sums[start]) ** 2 * weights[end - start], runs + 1, starts, start)
            for start, (cost, runs, starts, _) in best.items() if start <= end - MIN_RUN
        )
        best[end] = cost, runs, (*starts, start), start
    return best[n][2]


def spending_change_points(tx: DataFrame, penalty: float = 10) -> DataFrame:
    """Every change of a user's monthly spending: user_id, year and month of the new level's
    start, and the mean monthly expense before (level_before) and from then on (level).

    Spark adds up the months; a task then holds one number for each month of a user. Months
    without expenses between a user's first and last transaction count as 0.
    """
    month = F.year("date") * 12 + F.month("date") - 1
    spent = F.sum(F.when(F.col("amount") < 0, -F.col("amount")).otherwise(0)) * 100
    months = tx.where("user_id IS NOT NULL AND date IS NOT NULL").groupBy("user_id", month.alias("month")).agg(spent.cast("long").alias("cents"))
    users = months.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("month", "cents"))).alias("months"))
    weight = Fraction(str(penalty))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for user_id, own, cents in zip(frame["user_id"], frame["month"], frame["cents"]):
                known = dict(zip(map(int, own), map(int, cents)))
                first = min(known)
                series = [known.get(m, 0) for m in range(first, max(known) + 1)]
                starts = level_starts(series, weight)
                levels = [sum(series[a:b]) / (b - a) / 100 for a, b in zip(starts, [*starts[1:], len(series)])]
                for start, before, level in zip(starts[1:], levels, levels[1:]):
                    found.append((user_id, (first + start) // 12, (first + start) % 12 + 1, before, level))
            yield pd.DataFrame(found, columns=["user_id", "year", "month", "level_before", "level"])

    rows = users.select("user_id", F.col("months.month").alias("month"), F.col("months.cents").alias("cents"))
    return rows.mapInPandas(run, "user_id long, year int, month int, level_before double, level double")
