"""Rating quantiles against the sorted ratings of every group."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from circlestat.operators.quantiles import region_of
from circlestat.operators.ratings import valid_reviews
from circlestat.plans import reviews


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_ranks_are_within_one_percent(spark, root, dataset):
    data = f"{root}/{dataset}"
    address = {}
    for r in spark.read.parquet(f"{data}/business_listings.parquet").collect():
        if r.full_address is not None:
            address[r.business_id] = min(r.full_address, address.get(r.business_id, r.full_address))
    groups = defaultdict(list)
    for r in valid_reviews(spark.read.parquet(f"{data}/business_reviews.parquet")).collect():
        if r.posted_at is not None:
            tail = address.get(r.business_id, "").rpartition(",")
            tail = tail[2].lstrip() if tail[1] else ""
            letters = next((i for i, c in enumerate(tail) if not c.isalpha()), len(tail))
            region, month = tail[:letters].upper(), (r.posted_at.year, r.posted_at.month)
            for key in ((region, month), (region, None), (None, None)):
                groups[key].append(r.rating)
    got = reviews.rating_quantiles(spark, data).collect()
    assert len(got) == len(groups)
    for r in got:
        own = groups[r.region, r.month and (r.month.year, r.month.month)]
        assert r.review_count == len(own)
        for q, value in ((0.1, r.p10), (0.5, r.median), (0.9, r.p90)):
            assert value in own
            assert sum(x < value for x in own) <= (q + 0.01) * len(own)
            assert sum(x <= value for x in own) >= (q - 0.01) * len(own)


def test_regions(spark):
    rows = [("1 Oak StPalo Alto, CA 94301", "CA"), ("a, b,\n ny", "NY"), ("no comma", ""), ("x,", ""),
            ("x, 12", ""), (None, "")]
    df = spark.createDataFrame(rows, "address string, region string")
    assert df.where(region_of(F.col("address")) != F.col("region")).collect() == []
