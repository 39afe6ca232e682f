"""Physical plans: top-k without a global sort, pushed-down filters, no Python."""

from circlestat.plans import graph, reviews


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rankings_use_top_k_not_a_global_sort(spark, root):
    data = f"{root}/sf0.01"
    for df in (graph.top_mutual_friend_pairs(spark, data),
               reviews.avg_rating(spark, data).orderBy("avg_rating").limit(3)):
        text = plan_text(df)
        assert "TakeOrderedAndProject" in text
    text = plan_text(reviews.top_rated_businesses(spark, data))
    assert "TakeOrderedAndProject" in text


def test_locality_ids_are_broadcast_and_reviews_not_shuffled(spark, root):
    text = plan_text(reviews.ratings_in_locality(spark, f"{root}/sf0.01"))
    join = text.index("BroadcastHashJoin")
    ids = text.index("BroadcastExchange", join)
    assert "LeftSemi" in text and "Exchange" not in text[join + 20:ids].replace(
        "BroadcastExchange", "") and "SortMergeJoin" not in text


def test_many_rows_of_few_keys_are_still_broadcast(spark):
    from circlestat.operators.joins import semi_join
    keys = spark.range(5000).selectExpr("cast(id % 50 as string) business_id")
    big = spark.range(1000).selectExpr("cast(id as string) business_id", "id")
    out = semi_join(big, keys, "business_id", max_broadcast_rows=60)
    assert "BroadcastHashJoin" in plan_text(out) and out.count() == 50


def test_reviews_scan_reads_only_needed_columns(spark, root):
    text = plan_text(reviews.avg_rating(spark, f"{root}/sf0.01"))
    assert "ReadSchema: struct<business_id:string,stars:string>" in text


def test_no_plan_evaluates_python(spark, root):
    data = f"{root}/sf0.01"
    for df in (graph.mutual_friend_counts(spark, data), graph.all_mutual_friends(spark, data),
               graph.approx_mutual_friend_counts(spark, data),
               reviews.top_rated_in_locality(spark, data),
               reviews.locality_ratings_by_user(spark, data)):
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_semi_join_fallback_splits_a_hot_key(spark):
    from pyspark.sql import functions as F
    from circlestat.operators.joins import semi_join
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # Made-up reviews: one business holds a third of them.
        reviews = spark.range(300000).select(
            F.when(F.col("id") % 3 == 0, F.lit("hot"))
            .otherwise((F.col("id") % 5000).cast("string")).alias("business_id"),
            F.col("id").alias("review_id")).repartition(8)
        listings = spark.range(5000).select(F.col("id").cast("string").alias("business_id")) \
            .union(spark.createDataFrame([("hot",)], "business_id string"))
        out = semi_join(reviews, listings, "business_id", max_broadcast_rows=10)
        assert len(out.collect()) == 300000
        assert "SortMergeJoin(skew=true)" in plan_text(out)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_user_edges_meet_broadcasts(spark):
    from pyspark.sql import functions as F
    from circlestat.operators import friends as fr
    from circlestat.operators import mutual as mu
    from tests.conftest import rows_of
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Made-up graph: a ring of small lists plus hub "h" that lists and is listed by
        # a third of all users.
        n = 3000
        ring = spark.range(n).select(
            F.col("id").cast("string").alias("user_id"),
            F.array(((F.col("id") + 1) % n).cast("string"), ((F.col("id") + 2) % n).cast("string"),
                    ((F.col("id") + n - 1) % n).cast("string"),
                    ((F.col("id") + n - 2) % n).cast("string"), F.lit("h")).alias("friends"))
        hub = spark.range(n // 3).select(F.lit("h").alias("user_id"),
                                         F.array(F.col("id").cast("string")).alias("friends"))
        lists = ring.unionByName(hub)
        edges = fr.friend_edges(lists)
        hot = fr.hot_users_of_lists(lists, hot_degree=100)
        assert hot[1] == 1
        counts = mu.all_mutual_friend_counts(edges, hot_degree=100, hot=hot)
        got = rows_of(counts)
        assert "BroadcastHashJoin" in plan_text(counts)
        assert got == rows_of(mu.all_mutual_friend_counts(edges, hot_degree=10**6))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
