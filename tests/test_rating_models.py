import numpy as np
import pytest
from pyspark.sql import functions as F
from circlestat.plans.jobs import run_business_recommendations_job, run_fair_ranking_job
from circlestat.session import fresh_work_dir

RATED = "user_id string, business_id string, rating double, posted_at timestamp"


def made_up_ratings(users=40, businesses=12, seed=3):
    """Ratings from harsh and generous users; one business has a rating from nearly everybody."""
    rng = np.random.default_rng(seed)
    of_user, of_business = rng.normal(0, .5, users), rng.normal(0, .8, businesses)
    rows = []
    for u in range(users):
        for b in {0, *rng.integers(0, businesses, 5)}:
            stars = float(np.clip(round(3.5 + of_user[u] + of_business[b] + rng.normal(0, .3)), 1, 5))
            rows.append((f"u{u}", f"b{b}", stars))
    return rows + rows[:7] + [(None, "b1", 5.0), (None, "alone", 1.0)]


def dense_offsets(rows, penalty):
    """The same least squares problem, solved whole."""
    mean = sum(r[2] for r in rows) / len(rows)
    names = sorted({("b", b) for _, b, _ in rows} | {("u", u) for u, _, _ in rows if u})
    place = {n: i for i, n in enumerate(names)}
    design = np.zeros((len(rows), len(names)))
    for i, (u, b, _) in enumerate(rows):
        design[i, place["b", b]] = 1
        if u:
            design[i, place["u", u]] = 1
    right = design.T @ (np.array([r[2] for r in rows]) - mean)
    return mean, dict(zip(names, np.linalg.solve(design.T @ design + penalty * np.eye(len(names)), right)))


def test_recommendation_job_beats_the_mean(spark, root):
    out = fresh_work_dir(spark, "test")
    run_business_recommendations_job(spark.read.parquet(f"{root}/sf0.001/business_reviews.parquet"), out)
    error = spark.read.parquet(f"{out}/error").first()
    assert error.held_out > 0 and error.error < error.error_of_mean
    got = spark.read.parquet(f"{out}/recommendations")
    assert got.groupBy("user_id", "rank").count().where("count > 1").isEmpty()
    assert got.agg(F.max("rank")).first()[0] == 10
