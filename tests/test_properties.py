"""Laws that hold whatever the data: symmetry, round trips, partition independence."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from circlestat.operators import friends as fr
from circlestat.operators import mutual as mu
from circlestat.operators import ratings as rt
from circlestat.plans import graph, reviews
from circlestat.plans.ingest import adjacency
from circlestat.plans.jobs import run_adjacency_export
from circlestat.sources.lines import read_lines
from circlestat.sources.tables import load_table
from circlestat.sources.text_io import (
    read_staged_averages, staged_average_lines, write_text,
)
from tests.conftest import rows_of


def test_two_user_query_is_symmetric_and_matches_all_pairs(spark, root):
    data = f"{root}/sf0.01"
    pairs = graph.reciprocal_pairs(spark, data).orderBy("user_a", "user_b").limit(3).collect()
    everything = {(r.user_a, r.user_b): r.mutual_friends
                  for r in graph.all_mutual_friends(spark, data).collect()}
    for p in pairs:
        ab = graph.mutual_friends(spark, data, p.user_a, p.user_b).collect()
        ba = graph.mutual_friends(spark, data, p.user_b, p.user_a).collect()
        assert ab == ba
        assert ab[0].mutual_friends == everything[(p.user_a, p.user_b)]


def test_counts_equal_list_lengths(spark, root):
    data = f"{root}/sf0.01"
    counts = graph.mutual_friend_counts(spark, data)
    lists = graph.all_mutual_friends(spark, data).select(
        "user_a", "user_b", F.size("mutual_friends").cast("bigint").alias("mutual_count"))
    assert rows_of(counts) == rows_of(lists)


def test_results_do_not_depend_on_partitioning(spark, root):
    lists = load_table(spark, f"{root}/sf0.01", "friend_lists")
    one = mu.all_mutual_friend_counts(fr.friend_edges(lists.coalesce(1)))
    many = mu.all_mutual_friend_counts(fr.friend_edges(lists.repartition(13)))
    assert rows_of(one) == rows_of(many)


def test_repeated_listing_rows_change_no_ranking(spark, root):
    data = f"{root}/sf0.01"
    revs = load_table(spark, data, "business_reviews")
    listings = load_table(spark, data, "business_listings")
    doubled = listings.unionByName(listings)
    assert rows_of(rt.top_rated_with_details(revs, listings)) == \
        rows_of(rt.top_rated_with_details(revs, doubled))
    assert rows_of(rt.ratings_in_locality(revs, listings)) == \
        rows_of(rt.ratings_in_locality(revs, doubled))


def test_adjacency_export_reads_back_to_the_same_sets(spark, root, tmp_path):
    lists = load_table(spark, f"{root}/odd", "friend_lists")
    out = str(tmp_path / "adjacency")
    run_adjacency_export(lists, out)
    back = adjacency(read_lines(spark, out, "text"))
    assert rows_of(back) == rows_of(fr.friend_sets(lists))


def test_staged_averages_read_back_bit_for_bit(spark, root, tmp_path):
    averages = reviews.avg_rating(spark, f"{root}/sf0.01").select("business_id", "avg_rating")
    out = str(tmp_path / "staged")
    write_text(staged_average_lines(averages), out)
    back = {r.business_id: r.avg_rating for r in read_staged_averages(spark, out).collect()}
    before = {r.business_id: r.avg_rating for r in averages.collect()}
    assert back == before  # exact float equality, no rounding


def test_text_writer_refuses_existing_folder(spark, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException
    out = str(tmp_path / "once")
    lines = spark.createDataFrame([("a",)], "line string")
    write_text(lines, out)
    with pytest.raises(AnalysisException):
        write_text(lines, out)
    assert os.path.isdir(out)


def test_approximate_counts_are_exact_below_the_threshold(spark, root):
    data = f"{root}/sf0.01"
    assert rows_of(graph.approx_mutual_friend_counts(spark, data)) == \
        rows_of(graph.mutual_friend_counts(spark, data))


def test_approximate_counts_with_sampling_keep_every_pair(spark, root):
    data = f"{root}/sf0.01"
    exact = {(r.user_a, r.user_b): r.mutual_count
             for r in graph.mutual_friend_counts(spark, data).collect()}
    approx = graph.approx_mutual_friend_counts(spark, data, exact_up_to=64).collect()
    assert len(approx) == len(exact)
    assert {(r.user_a, r.user_b) for r in approx} == set(exact)
    assert all(r.mutual_count >= 0 for r in approx)
    # Most pairs stay within the stated error even with a threshold this low, and the
    # estimates of large counts are unbiased in aggregate.
    within = sum(abs(r.mutual_count - exact[(r.user_a, r.user_b)])
                 <= max(1, 0.1 * exact[(r.user_a, r.user_b)]) for r in approx)
    assert within >= 0.95 * len(approx)
    big = [(r.mutual_count, exact[(r.user_a, r.user_b)]) for r in approx
           if exact[(r.user_a, r.user_b)] >= 40]
    assert big
    assert abs(sum(a for a, _ in big) - sum(e for _, e in big)) <= 0.15 * sum(e for _, e in big)


def test_approximate_top_pairs_are_near_the_exact_top(spark, root):
    data = f"{root}/sf0.01"
    exact = {(r.user_a, r.user_b): r.mutual_count
             for r in graph.mutual_friend_counts(spark, data).collect()}
    kth = sorted(exact.values(), reverse=True)[9]
    top = graph.approx_top_mutual_friend_pairs(spark, data).collect()
    assert len(top) == 10 and len({(r.user_a, r.user_b) for r in top}) == 10
    for r in top:
        true = exact[(r.user_a, r.user_b)]
        assert true >= 0.9 * kth
        assert abs(r.mutual_count - true) <= 0.1 * true


def test_ingest_completes_a_stopped_load_and_refuses_a_second(spark, root, tmp_path):
    from circlestat.plans.ingest import ingest_reviews, review_rejects, typed_reviews
    source = f"{root}/sf0.001/review_lines.parquet"
    table, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    lines = spark.read.parquet(source)
    # Made up for the test: the first try ended between the two tables.
    typed_reviews(lines).write.parquet(table)
    (tmp_path / "q" / "_temporary" / "0").mkdir(parents=True)
    ingest_reviews(spark, source, table, quarantine, "parquet")
    with pytest.raises(FileExistsError):
        ingest_reviews(spark, source, table, quarantine, "parquet")
    assert rows_of(spark.read.parquet(table)) == rows_of(typed_reviews(lines))
    assert rows_of(spark.read.parquet(quarantine)) == rows_of(review_rejects(lines))


def test_text_jobs_complete_an_unfinished_output_only(spark, tmp_path):
    from circlestat.sources.text_io import read_text_lines, write_text
    lines = spark.createDataFrame([("a",), ("b",)], "line string")
    out = tmp_path / "out"
    (out / "_temporary" / "0").mkdir(parents=True)
    write_text(lines, str(out))
    with pytest.raises(AnalysisException):
        write_text(lines, str(out))
    assert rows_of(read_text_lines(spark, str(out))) == [("a",), ("b",)]


def test_means_are_exact_sums_in_any_row_order(spark):
    import random
    from fractions import Fraction

    from circlestat.operators.ratings import average_ratings, valid_reviews
    random.seed(5)
    stars = {f"b{i}": [f"{random.uniform(1, 5):.{random.randrange(1, 15)}f}"
                       for _ in range(50)] for i in range(40)} | {"b": ["4.1"] * 3}
    rows = [(b, s) for b, own in stars.items() for s in own]
    want = {b: float(sum(map(Fraction, own))) / len(own) for b, own in stars.items()}
    assert want["b"] == 4.1000000000000005
    for _ in range(2):
        random.shuffle(rows)
        df = spark.createDataFrame(rows, "business_id string, stars string").repartition(5)
        got = average_ratings(valid_reviews(df)).collect()
        assert {r.business_id: r.avg_rating for r in got} == want


def test_estimates_keep_their_bound_for_large_sets(spark):
    """Made-up users with 12,000 friends each and from none to nearly all in common."""
    sets = {f"u{i:02}": set(range(i * 700, i * 700 + 12_000)) for i in range(16)}
    rows = [(u, [str(x) for x in own] + [v for v in sets if v != u]) for u, own in sets.items()]
    lists = spark.createDataFrame(rows, "user_id string, friends array<string>")
    edges = fr.friend_edges(lists)
    exact = {(a, b): len(sets[a] & sets[b]) + len(sets) - 2 for a in sets for b in sets if a < b}
    got = mu.approx_mutual_friend_counts(edges).collect()
    within = [abs(r.mutual_count - exact[r.user_a, r.user_b])
              <= max(1, 0.1 * exact[r.user_a, r.user_b]) for r in got]
    assert len(got) == len(exact) and sum(within) >= 0.95 * len(exact)
    top = mu.approx_top_pairs(edges, 5).collect()
    assert [r.mutual_count for r in top] == sorted(exact.values(), reverse=True)[:5]
    assert rows_of(mu.all_mutual_friend_counts(edges)) == sorted(
        (a, b, n) for (a, b), n in exact.items())


def test_no_join_key_meets_all_pairs_of_a_dense_group(spark, monkeypatch):
    """Made-up users who all list each other, with blocks of ten rows."""
    monkeypatch.setattr(mu, "BLOCK_ROWS", 10)
    names = [f"{i:02}" for i in range(60)]
    probed = spark.createDataFrame(
        [(a, b, a, b, 59) for a in names for b in names if a < b],
        "user_a string, user_b string, probe string, other string, small_degree int")
    members = spark.createDataFrame([(a, b) for a in names for b in names if a != b],
                                    "probe string, candidate string")
    joined = mu.join_members(probed, members)
    assert joined.count() == probed.count() * 59
    assert "chunk" in joined._jdf.queryExecution().optimizedPlan().toString()


def test_hot_user_paths_give_the_same_results(spark, root):
    """With a tiny threshold most users count as hot and take the broadcast paths."""
    edges = fr.friend_edges(load_table(spark, f"{root}/odd", "friend_lists"))
    assert rows_of(mu.all_mutual_friend_counts(edges, hot_degree=20)) == \
        rows_of(mu.all_mutual_friend_counts(edges))
    assert rows_of(mu.all_mutual_friend_lists(edges, hot_degree=20)) == \
        rows_of(mu.all_mutual_friend_lists(edges))
    assert rows_of(mu.approx_mutual_friend_counts(edges, exact_up_to=10**6, hot_degree=20)) \
        == rows_of(mu.all_mutual_friend_counts(edges))


def test_requested_pairs_with_hot_users(spark, root):
    data = f"{root}/odd"
    edges = fr.friend_edges(load_table(spark, data, "friend_lists"))
    requests = load_table(spark, data, "pair_requests")
    assert rows_of(mu.mutual_friends_for_requests(requests, edges, hot_degree=20)) == \
        rows_of(mu.mutual_friends_for_requests(requests, edges))


def test_semi_join_fallback_matches_broadcast(spark, root):
    from circlestat.operators.joins import semi_join
    data = f"{root}/odd"
    revs = load_table(spark, data, "business_reviews")
    listings = load_table(spark, data, "business_listings")
    broadcast = semi_join(revs, listings.select("business_id"), "business_id")
    shuffled = semi_join(revs, listings.select("business_id"), "business_id",
                         max_broadcast_rows=1)
    assert rows_of(broadcast) == rows_of(shuffled)


def test_cheap_hot_user_check_agrees_with_the_exact_one(spark, root):
    lists = load_table(spark, f"{root}/odd", "friend_lists")
    edges = fr.friend_edges(lists)
    for threshold in (20, 60, 10**6):
        cheap_df, cheap_n = fr.hot_users_of_lists(lists, threshold)
        exact_df, exact_n = fr.hot_users(edges, threshold)
        assert cheap_n == exact_n
        if exact_df is not None:
            assert rows_of(cheap_df) == rows_of(exact_df)
