"""Periods in which a business was rated alike, and so the months in which its ratings changed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circlestat.functions.ratings import mean_rating

# What a further period must save in squared differences from the mean.
PERIOD_COST = 10.0


def divide_months(counts: np.ndarray, totals: np.ndarray, cost: float) -> list[int]:
    """The number of the period of each month, for the cheapest division into periods.

    A division costs the squared differences between ratings and the mean of their period, plus
    ``cost`` for each period. The sum of squared ratings is the same in every division and left
    out. Ties go to fewer periods, then to the earlier start where divisions first differ.
    """
    months = len(counts)
    count, total = (np.concatenate([[0.0], np.cumsum(a, dtype=float)]) for a in (counts, totals))
    rounding = 1e-9 + 1e-12 * count[-1]
    best, periods, following = np.zeros(months + 1), np.zeros(months + 1, int), np.zeros(months, int)
    for first in range(months - 1, -1, -1):
        sums = total[first + 1:] - total[first]
        costs = cost - sums * sums / (count[first + 1:] - count[first]) + best[first + 1:]
        best[first] = costs.min()
        ties = first + 1 + np.flatnonzero(costs <= best[first] + rounding)
        following[first] = ties[np.argmin(periods[ties])]
        periods[first] = periods[following[first]] + 1
    numbers, first = [], 0
    while first < months:
        numbers += [periods[0] - periods[first]] * (following[first] - first)
        first = following[first]
    return [int(n) for n in numbers]


def rating_periods(months: DataFrame, cost: float = PERIOD_COST) -> DataFrame:
    """``(business_id, period_start, review_count, avg_rating)``, one row a period.

    ``months (business_id, month, review_count, rating_sum)`` has one row for each business and
    calendar month with ratings, so a business has a few hundred rows at most, however many its
    reviews. A business without a lasting change has one period.
    """
    @F.pandas_udf("array<int>")
    def periods(counts: pd.Series, totals: pd.Series) -> pd.Series:
        return pd.Series([divide_months(n, t, cost) for n, t in zip(counts, totals)])

    # Ratings count from 3 here, which keeps the numbers small and the division the same.
    above = (F.col("rating_sum") - 3 * F.col("review_count")).cast("double")
    lists = months.groupBy("business_id").agg(F.array_sort(F.collect_list(
        F.struct("month", "review_count", "rating_sum", above.alias("above")))).alias("months"))
    numbered = lists.select("business_id", F.explode(F.arrays_zip(
        "months", periods("months.review_count", "months.above").alias("period"))).alias("m"))
    return (numbered.select("business_id", "m.months.*", "m.period").groupBy("business_id", "period")
            .agg(F.min("month").alias("period_start"), F.sum("review_count").alias("review_count"),
                 F.sum("rating_sum").alias("rating_sum"))
            .select("business_id", "period_start", "review_count",
                    mean_rating(F.col("rating_sum"), F.col("review_count")).alias("avg_rating")))
