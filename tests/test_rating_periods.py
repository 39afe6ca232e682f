import datetime as dt
import itertools
import random
from fractions import Fraction

from circlestat.operators.periods import divide_months
from circlestat.session import fresh_work_dir
from circlestat.sources.tables import BUSINESS_REVIEWS
from circlestat.streaming.reviews import read_rating_periods, review_stream, start_rating_periods


def brute(months, cost):
    """The best of all divisions in exact arithmetic; ``months`` are lists of ratings."""
    best = None
    for n in range(len(months)):
        for starts in itertools.combinations(range(1, len(months)), n):
            total = Fraction(cost) * (n + 1)
            for a, b in zip((0, *starts), (*starts, len(months))):
                ratings = [Fraction(r) for m in months[a:b] for r in m]
                mean = sum(ratings) / len(ratings)
                total += sum((r - mean) ** 2 for r in ratings)
            if best is None or (total, n, starts) < best:
                best = total, n, starts
    return [sum(s <= i for s in best[2]) for i in range(len(months))]


def test_division_equals_trying_all():
    rng = random.Random(1)
    for _ in range(150):
        months = [[rng.choice([1, 2.5, 4, 5]) for _ in range(rng.randint(1, 4))]
                  for _ in range(rng.randint(1, 8))]
        cost = rng.choice([0, 1, 2, 10])
        got = divide_months([len(m) for m in months], [sum(m) - 3 * len(m) for m in months], cost)
        assert got == brute(months, cost)


def test_ties_go_to_fewer_periods_then_earlier_starts():
    assert divide_months([1, 1], [-1, 1], 2) == [0, 0]
    assert divide_months([5, 1, 5], [-10, 0, 10], 1) == [0, 1, 2]
    assert divide_months([5, 1, 5], [-10, 0, 10], 9) == [0, 1, 1]


def test_late_rows_correct_earlier_periods_after_a_restart(spark):
    def reviews(month, stars, n, business="b"):
        return [(f"{month}-{i}", "u", business, stars, dt.datetime(2020, month, 1 + i)) for i in range(n)]

    folder, out, state = (fresh_work_dir(spark, "test") for _ in range(3))
    batches = [reviews(1, "1", 9) + reviews(5, "5.0", 9) + [("x", "u", "b", "five", None)],
               reviews(3, "5", 9) + [("y", "u", "b", "5", None)], reviews(2, "4", 1, "other")]
    seen = []
    for batch in batches:
        # Each start goes on from the checkpoint of the one before.
        spark.createDataFrame(batch, BUSINESS_REVIEWS).coalesce(1).write.mode("append").parquet(folder)
        start_rating_periods(review_stream(spark, folder), out, state).awaitTermination()
        seen.append(sorted((r.business_id, r.period_start.month, r.review_count, r.avg_rating)
                           for r in read_rating_periods(spark, out).collect()))
    assert seen[0] == [("b", 1, 9, 1.0), ("b", 5, 9, 5.0)]
    assert seen[1] == [("b", 1, 9, 1.0), ("b", 3, 18, 5.0)]
    assert seen[2] == seen[1] + [("other", 2, 1, 4.0)]
