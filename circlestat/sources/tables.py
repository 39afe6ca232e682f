"""Parquet tables of the two domains.

Each table is one parquet file or folder named ``<table>.parquet`` inside a data folder.
Reads go through ``spark.read.parquet`` so that column pruning and filter pushdown reach
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Schemas of the tables, as stored.
FRIEND_LISTS = "user_id string, friends array<string>"
FRIEND_LINES = "line_no bigint, line string"
PAIR_REQUESTS = "request_id bigint, user_a string, user_b string"
BUSINESS_LISTINGS = "business_id string, full_address string, categories string"
BUSINESS_LINES = "line_no bigint, line string"
BUSINESS_REVIEWS = ("review_id string, user_id string, business_id string, "
                    "stars string, posted_at timestamp")
REVIEW_LINES = "line_no bigint, line string"

SCHEMAS = {
    "friend_lists": FRIEND_LISTS,
    "friend_lines": FRIEND_LINES,
    "pair_requests": PAIR_REQUESTS,
    "business_listings": BUSINESS_LISTINGS,
    "business_lines": BUSINESS_LINES,
    "business_reviews": BUSINESS_REVIEWS,
    "review_lines": REVIEW_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_location(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """The folder to stream a table from, and the pattern of its file names.

    A table stored as a folder of part files is streamed from that folder. A single file
    cannot be the root of a stream, so its parent is, narrowed to the file.
    """
    files = load_table(spark, data_dir, name).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return data_dir, f"{name}.parquet"
    return table_path(data_dir, name), "*.parquet"
