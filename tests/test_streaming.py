"""Streams give the batch result, also when stopped and restarted part way."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from circlestat.plans import graph, reviews
from circlestat.sources.tables import load_table
from circlestat.streaming import friends as sf
from circlestat.streaming import reviews as sr
from circlestat.streaming.tables import read_current, read_latest_batch
from tests.conftest import rows_of


def split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` parquet files in separate drops, like arriving data."""
    with_id = df.withColumn("_part", F.monotonically_increasing_id() % parts)
    return [with_id.filter(f"_part = {i}").drop("_part") for i in range(parts)]


def drop(df, folder, i):
    """Write one file into the streamed folder, as an upstream writer would."""
    staging = f"{folder}-staging-{i}"
    df.coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    part = next(p for p in os.listdir(staging) if p.endswith(".parquet"))
    shutil.copy(os.path.join(staging, part), os.path.join(folder, f"drop-{i}.parquet"))


@pytest.fixture
def review_drops(spark, root, tmp_path):
    table = load_table(spark, f"{root}/sf0.01", "business_reviews")
    return split_into_files(spark, table, tmp_path, 3)


def test_avg_rating_survives_restart(spark, root, tmp_path, review_drops):
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    drop(review_drops[0], src, 0)
    sr.start_avg_rating(sr.review_stream(spark, src, "*.parquet"), out, cp).awaitTermination()
    drop(review_drops[1], src, 1)
    drop(review_drops[2], src, 2)
    # A restart with the same checkpoint continues with the new files only.
    sr.start_avg_rating(sr.review_stream(spark, src, "*.parquet"), out, cp).awaitTermination()
    sr.start_avg_rating(sr.review_stream(spark, src, "*.parquet"), out, cp).awaitTermination()
    current = read_current(spark, out, ["business_id"], ["review_count", "avg_rating"])
    assert rows_of(current) == rows_of(reviews.avg_rating(spark, f"{root}/sf0.01"))


def test_top_rated_and_locality_streams_match_batch(spark, root, tmp_path, review_drops):
    data = f"{root}/sf0.01"
    listings = load_table(spark, data, "business_listings")
    src = str(tmp_path / "src")
    for i, part in enumerate(review_drops):
        drop(part, src, i)
    stream = sr.review_stream(spark, src, "*.parquet", max_files_per_trigger=1)
    sr.start_top_rated(stream, listings, str(tmp_path / "top"), str(tmp_path / "cp1")) \
        .awaitTermination()
    assert rows_of(read_latest_batch(spark, str(tmp_path / "top"))) == \
        rows_of(reviews.top_rated_businesses(spark, data))
    stream = sr.review_stream(spark, src, "*.parquet", max_files_per_trigger=1)
    sr.start_ratings_in_locality(stream, listings, str(tmp_path / "loc"), str(tmp_path / "cp2")) \
        .awaitTermination()
    assert rows_of(spark.read.parquet(str(tmp_path / "loc"))) == \
        rows_of(reviews.ratings_in_locality(spark, data))


def test_monthly_averages_in_a_non_utc_session(spark, root, tmp_path, review_drops):
    src = str(tmp_path / "src")
    for i, part in enumerate(review_drops):
        drop(part, src, i)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        stream = sr.review_stream(spark, src, "*.parquet", max_files_per_trigger=1)
        sr.start_monthly_avg_rating(stream, str(tmp_path / "m"), str(tmp_path / "cp")) \
            .awaitTermination()
        months = read_current(spark, str(tmp_path / "m"), ["business_id", "month"],
                              ["review_count"])
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        starts = {(r.month.day, r.month.hour, r.month.minute) for r in months.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert starts == {(1, 0, 0)}


def test_mutual_friend_counts_stream_and_replay(spark, root, tmp_path):
    data = f"{root}/odd"
    lists = load_table(spark, data, "friend_lists")
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    for i, part in enumerate(split_into_files(spark, lists, tmp_path, 3)):
        drop(part, src, i)
    rows = sf.friend_list_stream(spark, src, "*.parquet", max_files_per_trigger=1)
    sf.start_mutual_friend_counts(rows, out, str(tmp_path / "cp")).awaitTermination()
    expected = rows_of(graph.mutual_friend_counts(spark, data))
    assert rows_of(sf.read_mutual_friend_counts(spark, out)) == expected
    # Replaying the last batch, as after a failure before its commit, changes nothing.
    last = spark.read.parquet(f"{src}/drop-2.parquet")
    sf.update_counts(last, 2, out)
    assert rows_of(sf.read_mutual_friend_counts(spark, out)) == expected


def test_a_small_batch_recounts_only_the_pairs_it_touches(spark, tmp_path):
    schema, out = "user_id string, friends array<string>", str(tmp_path / "out")
    # Made up: 1, 2 and 3 list each other; 8 and 9 do; later 3 also lists 9.
    first = spark.createDataFrame([("1", ["2", "3"]), ("2", ["1", "3"]), ("3", ["1", "2"]),
                                   ("8", ["9"]), ("9", ["8", "3"])], schema)
    sf.update_top(first, 0, out, 2)
    top = lambda: rows_of(read_latest_batch(spark, f"{out}/top"))
    assert top() == [("1", "2", 1), ("1", "3", 1)]
    second = spark.createDataFrame([("3", ["9", "8"]), ("1", ["2"])], schema)
    for _ in range(2):  # the second time as after a failure
        sf.update_top(second, 1, out, 2)
        changed = spark.read.parquet(f"{out}/counts/batch_id=1").distinct()
        assert rows_of(changed) == [("1", "3", 1), ("2", "3", 1), ("3", "9", 1)]
        assert top() == [("1", "2", 1), ("1", "3", 1)]
    third = spark.createDataFrame([("9", ["2", "1"]), ("2", ["9"])], schema)
    sf.update_top(third, 2, out, 2)
    assert top() == [("2", "3", 2), ("3", "9", 3)]


def test_review_ingest_stream_restart_never_repeats(spark, root, tmp_path):
    lines = load_table(spark, f"{root}/sf0.01", "review_lines")
    src, cp = str(tmp_path / "src"), str(tmp_path / "cp")
    parts = split_into_files(spark, lines, tmp_path, 2)
    drop(parts[0], src, 0)
    for q in sr.start_review_ingest(sr.review_line_stream(spark, src), str(tmp_path / "t"),
                                    str(tmp_path / "q"), cp):
        q.awaitTermination()
    drop(parts[1], src, 1)
    for _ in range(2):
        for q in sr.start_review_ingest(sr.review_line_stream(spark, src), str(tmp_path / "t"),
                                        str(tmp_path / "q"), cp):
            q.awaitTermination()
    table = spark.read.parquet(str(tmp_path / "t"))
    assert table.count() == table.select("line_no").distinct().count()
    from circlestat.plans.ingest import typed_reviews
    assert rows_of(table) == rows_of(typed_reviews(lines))


def test_compacted_keyed_table_reads_the_same(spark, root, tmp_path, review_drops):
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    for i, part in enumerate(review_drops):
        drop(part, src, i)
    stream = sr.review_stream(spark, src, "*.parquet", max_files_per_trigger=1)
    sr.start_avg_rating(stream, out, cp, compact_every=2).awaitTermination()
    assert os.path.isdir(f"{out}/_snapshot/batch_id=1")
    current = read_current(spark, out, ["business_id"], ["review_count", "avg_rating"])
    assert rows_of(current) == rows_of(reviews.avg_rating(spark, f"{root}/sf0.01"))


def test_streams_read_tables_stored_as_folders(spark, root, tmp_path):
    from circlestat.plans import graph, reviews, streams
    for table in ("friend_lists", "business_reviews", "business_listings", "review_lines"):
        rows = spark.read.parquet(f"{root}/sf0.001/{table}.parquet")
        rows.repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    data = str(tmp_path)
    assert rows_of(streams.streaming_mutual_friend_counts(spark, data)) == \
        rows_of(graph.mutual_friend_counts(spark, data))
    assert rows_of(streams.streaming_avg_rating(spark, data)) == \
        rows_of(reviews.avg_rating(spark, data))
    assert rows_of(streams.streaming_top_rated_businesses(spark, data)) == \
        rows_of(reviews.top_rated_businesses(spark, data))
    assert streams.streaming_review_ingest(spark, data).count() > 0


def test_a_batch_without_rows_empties_the_published_top(spark, tmp_path):
    from circlestat.streaming.tables import append_batch, mark_batch, read_latest_batch
    top, root = spark.createDataFrame([("b", 5.0)], "business_id string, avg_rating double"), \
        str(tmp_path / "top")
    for batch_id, rows in enumerate((top, top.limit(0))):
        append_batch(rows, root, batch_id)
        mark_batch(spark, root, batch_id)
        assert read_latest_batch(spark, root).count() == 1 - batch_id
