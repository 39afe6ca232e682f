"""Mutual friends of reciprocal pairs.

The mutual friends of a pair ``(a, b)`` are the IDs in both friend sets, self-listings
included.  Instead of carrying both whole lists along every pair (which moves the sum of
squared degrees and puts a hub's list into every row of the hub), each pair is expanded
by the members of its *smaller* set and every candidate is looked up in the larger set
by an equi-join on ``(user_id, friend_id)``, a key that is unique in the edge table.
The work is the sum over pairs of the smaller degree.  For counts, a pair always keeps
at least one expanded row (its other member), so a left join yields zero counts without
a second pass; for lists, only the mutual friends are collected and pairs without any
get an empty list from a left join with the pair table.

Most pairs join two users with sets of ordinary size.  There the smaller set travels to the
larger one as a single row, which moves far fewer bytes than a row for each member; only
pairs with a larger set are expanded.

Hot users are handled by the shape of the plan: the lookup key is unique, a user is
the expanded side only for pairs where its set is the smaller one, and the joins keyed
by user are shuffled joins whose oversized partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circlestat.operators.friends import (
    HOT_DEGREE, degrees, edges_with_degrees, filter_users, friend_edges, hot_users,
    reciprocal_pairs_with_degrees,
)
from circlestat.operators.joins import DEFAULT_BROADCAST_ROWS, semi_join
from circlestat.operators.numbering import numbered
from circlestat.session import cut_lineage

# A join key meets at most about this many pairs and this many members of a friend set.
BLOCK_ROWS = 1000
# Sets of at most so many members are compared whole, one row for each pair.
WHOLE_SET = 2000
# A scaled-up count is used only with so many sampled hits: three standard errors are then
# under 10%. Other pairs are counted exactly.
ENOUGH_HITS = 1000
# Sampling resolution of the approximate counts.
_SAMPLE_BUCKETS = 1 << 20


def canonical_requests(requests: DataFrame) -> DataFrame:
    """Distinct unordered pairs of different, non-null users: ``user_a < user_b``."""
    a, b = F.col("user_a"), F.col("user_b")
    return (requests.filter(a.isNotNull() & b.isNotNull() & (a != b))
            .select(F.least(a, b).alias("user_a"), F.greatest(a, b).alias("user_b"))
            .distinct())


def reciprocal_among(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """The pairs of ``pairs`` (``user_a < user_b``) in which each user lists the other."""
    forward = edges.select(F.col("user_id").alias("user_a"), F.col("friend_id").alias("user_b"))
    backward = edges.select(F.col("friend_id").alias("user_a"), F.col("user_id").alias("user_b"))
    return (pairs.join(forward, ["user_a", "user_b"], "left_semi")
            .join(backward, ["user_a", "user_b"], "left_semi"))


def attach_degrees(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``degree_a`` and ``degree_b`` to a small-to-medium table of pairs.

    Degrees are counted only for the users that occur in ``pairs``.
    """
    users = pairs.select(F.col("user_a").alias("user_id")).unionByName(
        pairs.select(F.col("user_b").alias("user_id"))).distinct()
    deg = degrees(edges.join(users, "user_id", "left_semi"))
    return (pairs
            .join(deg.select(F.col("user_id").alias("user_a"), F.col("degree").alias("degree_a")),
                  "user_a")
            .join(deg.select(F.col("user_id").alias("user_b"), F.col("degree").alias("degree_b")),
                  "user_b"))


def _probe_side(pairs: DataFrame) -> DataFrame:
    """Choose the user with the smaller set (``user_a`` on ties) as the probe."""
    a_smaller = F.col("degree_a") <= F.col("degree_b")
    return pairs.select(
        "user_a", "user_b",
        F.when(a_smaller, F.col("user_a")).otherwise(F.col("user_b")).alias("probe"),
        F.when(a_smaller, F.col("user_b")).otherwise(F.col("user_a")).alias("other"),
        F.least("degree_a", "degree_b").alias("small_degree"))


def sample_rate(degree: Column, sample_up_to: int) -> Column:
    """Share of a set's members kept when at most ``sample_up_to`` should remain."""
    return F.least(F.lit(1.0), F.lit(float(sample_up_to)) / degree)


def join_members(probed: DataFrame, members: DataFrame) -> DataFrame:
    """Each pair with the members ``(probe, candidate)`` of its probe's set.

    A set of up to :data:`BLOCK_ROWS` members is one join key. A larger one is cut into
    chunks and its pairs are dealt into as many hands; each meeting of a chunk and a hand is
    a key of its own, so no task gets all pairs times all members of a popular user.
    """
    columns = [*probed.columns, "candidate"]
    small = probed.filter(F.col("small_degree") <= BLOCK_ROWS).join(members, "probe")
    large = probed.filter(F.col("small_degree") > BLOCK_ROWS).withColumn(
        "parts", F.ceil(F.col("small_degree") / BLOCK_ROWS).cast("int"))
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    chunks = (members.join(large.select("probe", "parts").distinct(), "probe")
              .withColumn("chunk", F.pmod(F.xxhash64("candidate"), "parts").cast("int"))
              .withColumn("hand", every_part).drop("parts"))
    hands = (large.withColumn("hand", F.pmod(F.xxhash64("other"), "parts").cast("int"))
             .withColumn("chunk", every_part))
    return small.select(*columns).unionByName(
        hands.join(chunks, ["probe", "chunk", "hand"]).select(*columns))


def expand_smaller_sets(pairs: DataFrame, edges: DataFrame, hot: DataFrame | None = None,
                        n_hot: int = 0, hot_degree: int = HOT_DEGREE,
                        sample_up_to: int | None = None) -> DataFrame:
    """``(user_a, user_b, other, candidate, small_degree)``: each pair with every member of
    its smaller set.

    Without hot users this is one join on the smaller set's user.  With hot users
    (``hot`` and ``n_hot`` from :func:`circlestat.operators.friends.hot_users`), pairs whose
    smaller set is small are joined with the edges of small-set users by a shuffle on the
    user, and a pair whose smaller set is hot, which joins two hot users, is broadcast to
    the hot users' edges, which are not moved.  There are at most ``n_hot * (n_hot - 1) / 2``
    such pairs, so they are broadcast only when that bound is within the broadcast limit.

    With ``sample_up_to``, a user's members are thinned to a fixed-hash share
    ``sample_up_to / degree`` before the join; the share depends only on the user's own
    degree, so the work saved is real and every pair probed through that user sees the
    same sample.
    """
    probed = _probe_side(pairs)
    columns = ["user_a", "user_b", "other", "candidate", "small_degree"]
    if hot is None and sample_up_to is None:
        members = edges.select(F.col("user_id").alias("probe"),
                               F.col("friend_id").alias("candidate"))
        return join_members(probed, members).select(*columns)
    members = edges_with_degrees(edges, hot, hot_degree).select(
        F.col("user_id").alias("probe"), F.col("friend_id").alias("candidate"), "degree")
    if sample_up_to is not None:
        members = members.filter(
            F.pmod(F.xxhash64("candidate"), F.lit(_SAMPLE_BUCKETS))
            < sample_rate(F.col("degree"), sample_up_to) * _SAMPLE_BUCKETS)
    if hot is None:
        return join_members(probed, members.drop("degree")).select(*columns)
    cold = join_members(probed.filter(F.col("small_degree") <= hot_degree),
                        members.filter(F.col("degree") <= hot_degree).drop("degree"))
    hot_pairs = probed.filter(F.col("small_degree") > hot_degree)
    if n_hot * (n_hot - 1) // 2 <= DEFAULT_BROADCAST_ROWS:
        hot_pairs = F.broadcast(hot_pairs)
    hot_side = members.filter(F.col("degree") > hot_degree).drop("degree").join(hot_pairs, "probe")
    return cold.select(*columns).unionByName(hot_side.select(*columns))


def candidate_matches(pairs: DataFrame, edges: DataFrame, hot: DataFrame | None = None,
                      n_hot: int = 0, hot_degree: int = HOT_DEGREE,
                      sample_up_to: int | None = None) -> DataFrame:
    """``(user_a, user_b, small_degree, candidate, hit)`` for reciprocal pairs with degrees.

    ``candidate`` runs over the smaller set (or its sample); ``hit`` is true when it is
    also in the other set and null otherwise.
    """
    expanded = expand_smaller_sets(pairs, edges, hot, n_hot, hot_degree, sample_up_to)
    lookup = edges.select(F.col("user_id").alias("other"), F.col("friend_id").alias("candidate"),
                          F.lit(True).alias("hit"))
    return expanded.join(lookup, ["other", "candidate"], "left")


def _travels_whole(hot_degree: int) -> Column:
    return F.greatest("degree_a", "degree_b") <= min(WHOLE_SET, hot_degree)


def _meet_whole(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``(user_a, user_b, common)`` of pairs whose users both have a row ``(user_id, friends)``.

    Each smaller set is sent to its pairs' other users; ``common`` is in no order.
    """
    sent = _probe_side(pairs).select("probe", "other").join(
        sets.select(F.col("user_id").alias("probe"), F.col("friends").alias("sent")), "probe")
    return (sent.join(sets.select(F.col("user_id").alias("other"), "friends"), "other")
            .select(F.least("probe", "other").alias("user_a"), F.greatest("probe", "other").alias("user_b"),
                    F.array_intersect("sent", "friends").alias("common")))


def _whole_sets(edges: DataFrame, hot: DataFrame | None, member: str) -> DataFrame:
    """``(user_id, friends)`` of users with at most :data:`WHOLE_SET` friends.

    The sets of ``hot`` users are never gathered.
    """
    if hot is not None:
        edges = edges.join(hot.select("user_id"), "user_id", "left_anti")
    return (edges.groupBy("user_id").agg(F.collect_list(member).alias("friends"))
            .filter(F.size("friends") <= WHOLE_SET))


def common_members(pairs: DataFrame, edges: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """``(user_a, user_b, common)`` of pairs whose sets have at most :data:`WHOLE_SET` members."""
    return _meet_whole(pairs, _whole_sets(edges, hot, "friend_id"))


def common_member_counts(pairs: DataFrame, edges: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """``(user_a, user_b, mutual_count)`` of pairs whose sets have at most :data:`WHOLE_SET` members.

    Members travel as numbers, which take a fraction of the bytes of their IDs.
    """
    names = numbered(edges.select("friend_id")).withColumnRenamed("id", "friend_id")
    sets = _whole_sets(edges.join(names, "friend_id"), hot, "number")
    return _meet_whole(pairs, sets).select(
        "user_a", "user_b", F.size("common").cast("bigint").alias("mutual_count"))


def mutual_friend_counts_of(pairs: DataFrame, edges: DataFrame, hot: DataFrame | None = None,
                            n_hot: int = 0, hot_degree: int = HOT_DEGREE) -> DataFrame:
    """``(user_a, user_b, mutual_count)`` for reciprocal pairs with degrees."""
    whole = _travels_whole(hot_degree)
    expanded = (candidate_matches(pairs.filter(~whole), edges, hot, n_hot, hot_degree)
                .groupBy("user_a", "user_b")
                .agg(F.count("hit").alias("mutual_count")))
    return common_member_counts(pairs.filter(whole), edges, hot).unionByName(expanded)


def mutual_hits(pairs: DataFrame, edges: DataFrame, hot: DataFrame | None = None,
                n_hot: int = 0, hot_degree: int = HOT_DEGREE) -> DataFrame:
    """``(user_a, user_b, candidate)`` for every mutual friend of the given pairs.

    The smaller set of each pair is expanded and kept only where the candidate is in
    the other set, by a left semi join on the unique ``(user_id, friend_id)`` key.
    """
    lookup = edges.select(F.col("user_id").alias("other"), F.col("friend_id").alias("candidate"))
    return (expand_smaller_sets(pairs, edges, hot, n_hot, hot_degree)
            .join(lookup, ["other", "candidate"], "left_semi")
            .select("user_a", "user_b", "candidate"))


def mutual_friend_lists_of(pairs: DataFrame, edges: DataFrame, hot: DataFrame | None = None,
                           n_hot: int = 0, hot_degree: int = HOT_DEGREE) -> DataFrame:
    """``(user_a, user_b, mutual_friends, mutual_count)`` for reciprocal pairs with degrees.

    Of expanded pairs only mutual friends reach the aggregation; those without any get an
    empty list from a left join with the pair table.  A pair's list holds at most its smaller degree, so
    no group is larger than the smaller of the two friend sets.
    """
    whole = _travels_whole(hot_degree)
    large = pairs.filter(~whole)
    listed = (mutual_hits(large, edges, hot, n_hot, hot_degree)
              .groupBy("user_a", "user_b")
              .agg(F.array_sort(F.collect_list("candidate")).alias("mutual_friends")))
    empty = F.array().cast("array<string>")
    expanded = (large.select("user_a", "user_b")
                .join(listed, ["user_a", "user_b"], "left")
                .select("user_a", "user_b",
                        F.coalesce("mutual_friends", empty).alias("mutual_friends")))
    return (common_members(pairs.filter(whole), edges, hot)
            .select("user_a", "user_b", F.array_sort("common").alias("mutual_friends"))
            .unionByName(expanded)
            .withColumn("mutual_count", F.size("mutual_friends").cast("bigint")))


def all_mutual_friend_counts(edges: DataFrame, hot_degree: int = HOT_DEGREE,
                             hot: tuple[DataFrame | None, int] | None = None) -> DataFrame:
    """Mutual-friend counts of every reciprocal pair, zero included.

    ``hot`` is the result of a hot-user check already made (for instance the cheap
    :func:`circlestat.operators.friends.hot_users_of_lists`); without it the edges are
    checked.
    """
    hot, n_hot = hot if hot is not None else hot_users(edges, hot_degree)
    pairs = reciprocal_pairs_with_degrees(edges, hot, hot_degree)
    return mutual_friend_counts_of(pairs, edges, hot, n_hot, hot_degree)


def all_mutual_friend_lists(edges: DataFrame, hot_degree: int = HOT_DEGREE,
                            hot: tuple[DataFrame | None, int] | None = None) -> DataFrame:
    """Mutual-friend lists of every reciprocal pair, empty lists included."""
    hot, n_hot = hot if hot is not None else hot_users(edges, hot_degree)
    pairs = reciprocal_pairs_with_degrees(edges, hot, hot_degree)
    return mutual_friend_lists_of(pairs, edges, hot, n_hot, hot_degree)


def edges_of_users(edges: DataFrame, users: DataFrame, materialize: bool = True) -> DataFrame:
    """The edges whose listing user is in ``users`` (one ``user_id`` column).

    Queries about a given set of users only ever look at those users' sets, so the
    edge table is cut down once, by a semi join that broadcasts the user set when it is
    small.  ``materialize`` writes the cut-down edges to the checkpoint folder once, so
    the several joins that follow read them instead of re-deriving them from the input.
    """
    local = semi_join(edges, users, "user_id").select("user_id", "friend_id")
    return cut_lineage(local) if materialize else local


def mutual_friends_for_requests(requests: DataFrame, edges: DataFrame,
                                materialize: bool = True,
                                hot_degree: int = HOT_DEGREE) -> DataFrame:
    """Mutual friends of each distinct requested pair that is reciprocal.

    ``requests`` has ``user_a`` and ``user_b`` in any order, repeats allowed; a null
    member or a user paired with itself gives nothing.
    """
    pairs = canonical_requests(requests)
    users = pairs.select(F.col("user_a").alias("user_id")).unionByName(
        pairs.select(F.col("user_b").alias("user_id")))
    local = edges_of_users(edges, users, materialize)
    reciprocal = reciprocal_among(pairs, local)
    hot, n_hot = hot_users(local, hot_degree)
    return mutual_friend_lists_of(attach_degrees(reciprocal, local), local, hot, n_hot,
                                  hot_degree)


def mutual_friends_of_two(friend_lists: DataFrame, user_a: str, user_b: str) -> DataFrame:
    """``(user_a, user_b, mutual_friends)`` of two users, or no row if they are no pair.

    The two users' rows are filtered at the scan and united by one aggregation on the
    friend: a mutual friend is one that both list.
    """
    a, b = sorted((user_a, user_b), key=str.encode)
    user, friend = F.col("user_id"), F.col("friend_id")
    listed = (friend_edges(filter_users(friend_lists, [a, b]))
              .groupBy("friend_id")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.bool_or((user == a) & (friend == b)).alias("a_lists_b"),
                   F.bool_or((user == b) & (friend == a)).alias("b_lists_a")))
    both = listed.agg(
        F.array_sort(F.collect_list(F.when(F.col("n") == 2, friend))).alias("mutual_friends"),
        F.bool_or("a_lists_b").alias("a_lists_b"), F.bool_or("b_lists_a").alias("b_lists_a"))
    return (both.filter(F.col("a_lists_b") & F.col("b_lists_a") & F.lit(a != b))
            .select(F.lit(a).alias("user_a"), F.lit(b).alias("user_b"), "mutual_friends"))


def mutual_friends_with_all(edges: DataFrame, user: str) -> DataFrame:
    """``(user_a, user_b, mutual_friends, mutual_count)`` of one user's reciprocal pairs.

    Only the sets of the user and of its reciprocal friends are read by the joins.
    """
    out = edges.filter(F.col("user_id") == user).select(F.col("friend_id").alias("other"))
    back = edges.filter(F.col("friend_id") == user).select(F.col("user_id").alias("other"))
    others = out.join(back, "other", "left_semi").filter(F.col("other") != user)
    users = others.select(F.col("other").alias("user_id")).unionByName(
        edges.sparkSession.createDataFrame([(user,)], "user_id string"))
    local = edges_of_users(edges, users)
    pairs = others.select(F.least(F.lit(user), F.col("other")).alias("user_a"),
                          F.greatest(F.lit(user), F.col("other")).alias("user_b"))
    hot, n_hot = hot_users(local)
    return mutual_friend_lists_of(attach_degrees(pairs, local), local, hot, n_hot)


def top_pairs(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pairs with the largest ``mutual_count``; ties by ``user_a, user_b``.

    Planned as a per-partition top-k followed by a merge of ``k`` rows per partition,
    never a global sort.
    """
    return counts.orderBy(F.desc("mutual_count"), "user_a", "user_b").limit(k)


def closest_friends(counts: DataFrame) -> DataFrame:
    """Per user, the reciprocal friend with the most mutual friends (smaller id on ties).

    Each pair counts for both of its users.  The choice is a ``min`` over
    ``(-mutual_count, friend_id)``, an aggregation with a map-side partial step, so a
    user with very many pairs is reduced before the shuffle instead of being sorted in
    one window partition.
    """
    ends = counts.select(F.col("user_a").alias("user_id"), F.col("user_b").alias("friend_id"),
                         "mutual_count").unionByName(
        counts.select(F.col("user_b").alias("user_id"), F.col("user_a").alias("friend_id"),
                      "mutual_count"))
    best = ends.groupBy("user_id").agg(
        F.min(F.struct((-F.col("mutual_count")).alias("neg_count"), "friend_id")).alias("b"))
    return best.select("user_id", F.col("b.friend_id").alias("friend_id"),
                       (-F.col("b.neg_count")).alias("mutual_count"))


def count_histogram(counts: DataFrame) -> DataFrame:
    """How many pairs share each mutual-friend count."""
    return counts.groupBy("mutual_count").agg(F.count(F.lit(1)).alias("pairs"))


def approx_mutual_friend_counts(edges: DataFrame, exact_up_to: int = 4096,
                                hot_degree: int = HOT_DEGREE,
                                hot: tuple[DataFrame | None, int] | None = None) -> DataFrame:
    """Estimated mutual-friend counts of every reciprocal pair.

    A pair whose smaller set has at most ``exact_up_to`` members is counted exactly.
    For larger pairs a fixed hash of the candidate ID keeps a share
    ``r = exact_up_to / smaller degree`` of the smaller set before it is expanded, and the
    hits are scaled back up by ``1 / r``.  Where fewer than :data:`ENOUGH_HITS` were found
    the estimate would be too rough, and the pair is counted exactly after all.
    """
    hot, n_hot = hot if hot is not None else hot_users(edges, hot_degree)
    pairs = reciprocal_pairs_with_degrees(edges, hot, hot_degree)
    least = F.least("degree_a", "degree_b")
    exact = mutual_friend_counts_of(pairs.filter(least <= exact_up_to), edges, hot, n_hot,
                                    hot_degree)
    large = pairs.filter(least > exact_up_to)
    sampled = (candidate_matches(large, edges, hot, n_hot, hot_degree, sample_up_to=exact_up_to)
               .groupBy("user_a", "user_b")
               .agg(F.count("hit").alias("hits"), F.first("small_degree").alias("small_degree"))
               .filter(F.col("hits") >= ENOUGH_HITS))
    estimate = F.round(F.col("hits") / sample_rate(F.col("small_degree"), exact_up_to))
    sampled = cut_lineage(sampled.select("user_a", "user_b",
                                         estimate.cast("bigint").alias("mutual_count")))
    rough = large.join(sampled, ["user_a", "user_b"], "left_anti")
    return exact.unionByName(sampled).unionByName(
        mutual_friend_counts_of(rough, edges, hot, n_hot, hot_degree))


def approx_top_pairs(edges: DataFrame, k: int = 10, exact_up_to: int = 4096,
                     hot: tuple[DataFrame | None, int] | None = None) -> DataFrame:
    """The ``k`` best of the ``10 k`` pairs with the largest estimates, counted exactly."""
    hot = hot if hot is not None else hot_users(edges)
    estimates = approx_mutual_friend_counts(edges, exact_up_to, hot=hot)
    best = cut_lineage(top_pairs(estimates, 10 * k).select("user_a", "user_b"))
    return top_pairs(mutual_friend_counts_of(attach_degrees(best, edges), edges, *hot), k)
