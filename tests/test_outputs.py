"""Outputs that survive a stop, and tables that loads are merged into."""

import random

import pytest
from pyspark.errors import AnalysisException

from circlestat.plans import jobs
from circlestat.sources import merged
from circlestat.sources.outputs import write_output
from tests.conftest import rows_of

# Reviews made up for the test; the same review comes back with other times and ratings.
SCHEMA = "review_id string, user_id string, business_id string, stars string, posted_at timestamp"


def made_up_reviews(spark, n, seed):
    rng = random.Random(seed)
    times = [None, "2020-01-01 00:00:00", "2021-05-05 10:00:00", "2021-05-05 10:00:01"]
    rows = [(f"r{rng.randrange(n // 4)}", rng.choice(["u1", "u2", None]), rng.choice(["b1", "b2"]),
             rng.choice(["1.0", "5.0", None]), rng.choice(times)) for _ in range(n)]
    return spark.createDataFrame(rows, SCHEMA.replace("timestamp", "string")).selectExpr(
        "* except (posted_at)", "cast(posted_at as timestamp) posted_at")


def current(reviews):
    """The greatest row of each review, null lowest."""
    def rank(r):
        return [(v is not None, v) for v in (r.posted_at, r.business_id, r.user_id, r.stars)]
    best = {}
    for r in reviews.collect():
        if r.review_id not in best or rank(r) > rank(best[r.review_id]):
            best[r.review_id] = r
    return best


def test_loads_in_any_order_and_repeated_give_one_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merged.merge_load, "__defaults__", (2,))
    reviews = made_up_reviews(spark, 200, 1)
    want = sorted(map(str, current(reviews).values()))
    parts = reviews.randomSplit([1.0] * 4, 3)
    for name, order in (("a", [0, 1, 2, 3]), ("b", [3, 3, 1, 0, 2, 0])):
        table = str(tmp_path / name)
        for i in order:
            jobs.run_review_merge_job(parts[i], table)
        # A load that was stopped has no marker and does not count.
        made_up_reviews(spark, 50, 9).write.parquet(f"{table}/load-000000099-stopped")
        (tmp_path / name / "load-000000099-stopped" / "_SUCCESS").unlink()
        assert sorted(str(r) for r in jobs.read_merged_reviews(spark, table).collect()) == want
        assert any(p.name.startswith("whole-") for p in (tmp_path / name).iterdir())


@pytest.mark.parametrize("moved", [0, 1, 2])
def test_a_stop_while_files_are_moved_is_completed(spark, tmp_path, moved):
    lines = spark.range(100).selectExpr("cast(id as string) line").repartition(3)
    out, part = tmp_path / "out", tmp_path / "out" / "_staged-first"
    lines.write.text(str(part))
    for file in sorted(part.glob("part-*"))[:moved]:
        file.rename(out / file.name)
    write_output(spark, str(out), lambda path: pytest.fail("written again"))
    assert rows_of(spark.read.text(str(out))) == rows_of(lines)
    with pytest.raises(AnalysisException):
        write_output(spark, str(out), lines.write.text)


def test_a_stop_while_writing_begins_anew(spark, tmp_path):
    lines = spark.range(10).selectExpr("cast(id as string) line")
    out = tmp_path / "out"
    lines.write.text(str(out / "_staged-first"))
    (out / "_staged-first" / "_SUCCESS").unlink()
    write_output(spark, str(out), lines.write.text)
    assert rows_of(spark.read.text(str(out))) == rows_of(lines)


def test_folders_with_other_files_are_refused(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(AnalysisException):
        write_output(spark, str(tmp_path), spark.range(1).write.parquet)
    assert [p.name for p in tmp_path.iterdir()] == ["notes.txt"]
