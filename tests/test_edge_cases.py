"""Small hand-written inputs for the decisions that are easy to get wrong."""

import pytest
from pyspark.sql import functions as F

from circlestat.operators import friends as fr
from circlestat.operators import mutual as mu
from circlestat.operators import ratings as rt
from circlestat.plans.ingest import adjacency, business_rejects, friend_rejects, \
    review_rejects, typed_businesses, typed_reviews
from circlestat.plans.jobs import mutual_friend_lines

# Friendship and review lines below are made up for the tests.
FRIEND_LINES = [
    "1\t2,3,10,7",
    "2\t1,3,10,7",
    "3\t1,2,4",
    "4\t3,4",
    "5\t1,2",
    "6\t",
    "10\t2,1",
    "8\t9",
    "9\t8",
]


def lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")


@pytest.fixture
def edges(spark):
    return fr.friend_edges(adjacency(lines_df(spark, FRIEND_LINES)))


def mutual_line(spark, edges, a, b):
    request = spark.createDataFrame([(a, b)], "user_a string, user_b string")
    return [r.line for r in mutual_friend_lines(mu.mutual_friends_for_requests(request, edges))
            .collect()]


@pytest.mark.parametrize("a,b,expected", [
    ("1", "2", ["1,2\t10,3,7"]),
    ("2", "1", ["1,2\t10,3,7"]),
    ("2", "10", ["10,2\t1"]),
    ("8", "9", ["8,9\t"]),
    ("3", "4", ["3,4\t4"]),
    ("1", "5", []),
    ("3", "10", []),
    ("1", "6", []),
    ("4", "4", []),
])
def test_mutual_friends_of_two_users(spark, edges, a, b, expected):
    assert mutual_line(spark, edges, a, b) == expected


def test_top_pairs_ties_and_zero_counts(spark, edges):
    counts = mu.all_mutual_friend_counts(edges)
    top3 = [(r.user_a, r.user_b, r.mutual_count) for r in mu.top_pairs(counts, 3).collect()]
    assert top3 == [("1", "2", 3), ("1", "10", 1), ("1", "3", 1)]
    top10 = mu.top_pairs(counts, 10).collect()
    assert len(top10) == 7
    assert (top10[-1].user_a, top10[-1].user_b, top10[-1].mutual_count) == ("8", "9", 0)


def test_repeated_and_dirty_lines_change_nothing(spark, edges):
    dirty = FRIEND_LINES + ["1\t3,3,", "﻿# header", "", "x\t1", "2\r"]
    dirty_edges = fr.friend_edges(adjacency(lines_df(spark, dirty)))
    assert sorted(dirty_edges.collect()) == sorted(edges.collect())
    rejects = sorted((r.line, r.reason) for r in friend_rejects(lines_df(spark, dirty)).collect())
    assert rejects == [("", "blank"), ("x\t1", "bad_user"), ("﻿# header", "bad_user")]


def test_friend_sets_keep_ids_exactly(spark):
    rows = [("1", [" 2", "2", "", "1"]), ("1", None), ("7", None), ("8", [""])]
    lists = spark.createDataFrame(rows, "user_id string, friends array<string>")
    sets = {r.user_id: r.friends for r in fr.friend_sets(lists).collect()}
    assert sets == {"1": [" 2", "1", "2"], "7": [], "8": []}


REVIEW_LINES = [
    "r1::u1::bA::5.0",
    "r2::u2::bB::5.0",
    "r3::u1::bC::4.0",
    "r4::u1::bC::4.0",
    "r5::u3::bC::5.0",
    "r6::u3::bZ::5.0",
    "r7::u2::bD::1.0",
]
BUSINESS_LINES = [
    "bA::1 Elm StPalo Alto, CA::List(Food)",
    "bA::1 Elm StPalo Alto, CA::List(Food)",
    'bB::"The" Mall | 2 Oak StTroy, NY::List(Shopping, Antiques)',
    "bC::3 Bay RdEast PALO ALTO, CA::List(Doctors)",
    "bD::4 Palo Alto AveAustin, TX::List()",
    "bE::5 Ash StPalo Alto, CA::List(Spas)",
]
# Malformed lines made up for the test: a short review, a word rating, a bare id.
BAD_REVIEWS = ["r8::u1::bA", "r9::u1::bA::five", "r10::::bA::4.0", "r11::u1::bA::6.0"]
BAD_BUSINESSES = ["bF", "::addr::List()"]


@pytest.fixture
def review_tables(spark):
    reviews = typed_reviews(lines_df(spark, REVIEW_LINES + BAD_REVIEWS)) \
        .withColumn("stars", F.col("stars").cast("string"))
    listings = typed_businesses(lines_df(spark, BUSINESS_LINES + BAD_BUSINESSES))
    return reviews, listings


def test_top_rated_cut_before_join(review_tables):
    reviews, listings = review_tables
    top2 = rt.top_rated_with_details(reviews, listings, 2).collect()
    assert [r.business_id for r in top2] == ["bB"]
    top10 = {r.business_id: (r.full_address, r.avg_rating)
             for r in rt.top_rated_with_details(reviews, listings, 10).collect()}
    assert top10 == {
        "bA": ("1 Elm StPalo Alto, CA", 5.0),
        "bB": ('"The" Mall | 2 Oak StTroy, NY', 5.0),
        "bC": ("3 Bay RdEast PALO ALTO, CA", 13.0 / 3.0),
        "bD": ("4 Palo Alto AveAustin, TX", 1.0),
    }


def test_ratings_in_locality_keeps_repeats_without_fan_out(review_tables):
    reviews, listings = review_tables
    rows = sorted((r.user_id, r.stars) for r in rt.ratings_in_locality(reviews, listings).collect())
    assert rows == [("u1", 4.0), ("u1", 4.0), ("u1", 5.0), ("u2", 1.0), ("u3", 5.0)]


def test_locality_filter_comes_before_ranking(review_tables):
    reviews, listings = review_tables
    assert [r.business_id for r in rt.top_rated_in_locality(reviews, listings, k=1).collect()] \
        == ["bA"]


def test_malformed_lines_are_quarantined(spark):
    reasons = sorted((r.line, r.reason) for r in
                     review_rejects(lines_df(spark, REVIEW_LINES + BAD_REVIEWS)).collect())
    assert reasons == [("r10::::bA::4.0", "empty_id"), ("r11::u1::bA::6.0", "bad_rating"),
                       ("r8::u1::bA", "short"), ("r9::u1::bA::five", "bad_rating")]
    biz = sorted((r.line, r.reason) for r in
                 business_rejects(lines_df(spark, BUSINESS_LINES + BAD_BUSINESSES)).collect())
    assert biz == [("::addr::List()", "empty_id"), ("bF", "short")]


@pytest.mark.parametrize("text,value", [
    ("4", 4.0), (" 4.0 ", 4.0), ("+3.5", 3.5), ("1", 1.0), ("5.0", 5.0), ("\t2.5\r", 2.5),
    ("", None), ("NaN", None), ("Infinity", None), ("five", None), ("4,5", None),
    ("0.0", None), ("6.0", None), ("-1", None), ("4.", None), (None, None),
])
def test_rating_parsing(spark, text, value):
    from circlestat.functions.ratings import parse_rating
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_rating(F.col("s")).alias("v")).first().v == value


def test_line_splitting_details(spark):
    lines = ["a1::12 Oak St::Palo Alto::List(x)::extra", "b2::addr", "c3::addr::", " d4 ::x::y\r"]
    rows = {r.business_id: (r.full_address, r.categories)
            for r in typed_businesses(lines_df(spark, lines)).collect()}
    assert rows == {"a1": ("12 Oak St", "Palo Alto"), "b2": ("addr", ""), "c3": ("addr", ""),
                    "d4": ("x", "y")}


def test_readers_drop_or_fail_on_malformed_lines(spark, tmp_path):
    from pyspark.errors import PySparkException
    from circlestat.sources.lines import read_businesses, read_reviews
    src = tmp_path / "reviews.txt"
    src.write_text("\n".join(REVIEW_LINES + BAD_REVIEWS) + "\n")
    kept = read_reviews(spark, str(src), on_malformed="drop")
    assert sorted(r.review_id for r in kept.collect()) == sorted(
        line.split("::")[0] for line in REVIEW_LINES)
    with pytest.raises(PySparkException):
        read_reviews(spark, str(src), on_malformed="fail").collect()
    biz = tmp_path / "business.txt"
    biz.write_text("\n".join(BUSINESS_LINES) + "\n")
    assert read_businesses(spark, str(biz), on_malformed="fail").count() == len(BUSINESS_LINES)


def test_keyed_text_keeps_empty_values(spark, tmp_path):
    from circlestat.sources.text_io import read_text_lines, write_keyed_text
    df = spark.createDataFrame([("1", "2", ["10", "3"]), ("8", "9", [])],
                               "user_a string, user_b string, m array<string>")
    out = str(tmp_path / "keyed")
    write_keyed_text(df, out, ["user_a", "user_b"], ["m"])
    assert sorted(r.line for r in read_text_lines(spark, out).collect()) == \
        ["1,2\t10,3", "8,9\t"]


def test_user_filters(spark):
    lists = spark.createDataFrame([("1", ["2"]), ("2", []), ("3", None)],
                                  "user_id string, friends array<string>")
    assert [r.user_id for r in fr.drop_friendless(lists).collect()] == ["1"]
    assert sorted(r.user_id for r in fr.filter_users(lists, ["2", "3", "9"]).collect()) \
        == ["2", "3"]
