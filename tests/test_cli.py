"""The command-line jobs on plain text files."""

import pytest

from circlestat.__main__ import main
from circlestat.sources.text_io import read_text_lines

# Friendship, review and business lines made up for the test.
FRIENDS = "1\t2,3,10,7\n2\t1,3,10,7\n3\t1,2,4\n4\t3,4\n10\t2,1\n8\t9\n9\t8\n"
REVIEWS = "r1::u1::bA::5.0\nr2::u2::bB::4\nr3::u1::bC:: 4.0 \r\nr4::u3::bC::five\n"
BUSINESSES = "bA::1 Elm StPalo Alto, CA::List(Food)\nbB::2 Oak StTroy, NY\nbC::3 Bay Rd::\n"


def lines(spark, path):
    return [r.line for r in read_text_lines(spark, path).collect()]


def test_mutual_friends_and_top_pairs_jobs(spark, tmp_path):
    friends = tmp_path / "friends.txt"
    friends.write_text(FRIENDS)
    main(["mutual-friends", str(friends), str(tmp_path / "mf"), "2", "1"])
    assert lines(spark, str(tmp_path / "mf")) == ["1,2\t10,3,7"]
    main(["mutual-friends-of", str(friends), str(tmp_path / "of"), "4"])
    assert lines(spark, str(tmp_path / "of")) == ["3,4\t4"]
    main(["top-pairs", str(friends), str(tmp_path / "top"), "--k", "3"])
    assert lines(spark, str(tmp_path / "top")) == ["1,2\t3", "1,10\t1", "1,3\t1"]
    with pytest.raises(Exception):
        main(["mutual-friends", str(friends), str(tmp_path / "mf"), "1", "2"])


def test_friendship_changes_job(spark, tmp_path):
    friends, loaded = tmp_path / "friends.txt", str(tmp_path / "loaded")
    friends.write_text(FRIENDS + "x\t1\n")
    spark.createDataFrame([("8", ["9"]), ("9", ["8"]), ("1", ["2", "3"]), ("2", ["1"])],
                          "user_id string, friends array<string>").write.parquet(loaded)
    main(["friendship-changes", loaded, str(friends), str(tmp_path / "out")])
    changes = spark.read.parquet(str(tmp_path / "out/changes")).collect()
    assert sorted(tuple(c) for c in changes) == [
        ("1", "10", None, 1), ("1", "2", 0, 3), ("1", "3", None, 1), ("10", "2", None, 1),
        ("2", "3", None, 1), ("3", "4", None, 1)]
    assert [r.line for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()] == ["x\t1"]


def test_review_jobs(spark, tmp_path):
    reviews, businesses = tmp_path / "review.csv", tmp_path / "business.csv"
    reviews.write_text(REVIEWS)
    businesses.write_text(BUSINESSES)
    main(["top-rated", str(reviews), str(businesses), str(tmp_path / "stage"),
          str(tmp_path / "top")])
    assert sorted(lines(spark, str(tmp_path / "stage"))) == ["bA\t5.0", "bB\t4.0", "bC\t4.0"]
    assert lines(spark, str(tmp_path / "top")) == [
        "bA\t1 Elm StPalo Alto, CA\tList(Food)\t5.0", "bB\t2 Oak StTroy, NY\t\t4.0",
        "bC\t3 Bay Rd\t\t4.0"]
    main(["locality-ratings", str(reviews), str(businesses), str(tmp_path / "loc")])
    assert lines(spark, str(tmp_path / "loc")) == ["u1\t5.0"]


def test_stream_command_runs_once(spark, root, tmp_path):
    import shutil
    from circlestat.plans import reviews
    from circlestat.streaming.tables import read_current
    from tests.conftest import rows_of
    src = tmp_path / "src"
    src.mkdir()
    shutil.copy(f"{root}/sf0.001/business_reviews.parquet", src / "part-0.parquet")
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    main(["stream-avg-rating", str(src), out, cp, "--once"])
    current = read_current(spark, out, ["business_id"], ["review_count", "avg_rating"])
    assert rows_of(current) == rows_of(reviews.avg_rating(spark, f"{root}/sf0.001"))
