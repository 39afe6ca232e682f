"""Ingest of the three delimited text files into typed tables plus quarantine tables.

A line that cannot be used never stops the load and never disappears: it goes to the
quarantine table with the first reason that applies.  A rerun after a stop writes only the
tables that are missing; a load that was completed is refused, so no row is ever doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from circlestat.operators import friends as fr
from circlestat.session import fresh_work_dir
from circlestat.sources.lines import (
    accepted, parse_business_lines, parse_friend_lines, parse_review_lines, read_lines,
    rejected,
)
from circlestat.sources.outputs import write_outputs
from circlestat.sources.tables import table_path

REVIEW_COLUMNS = ("line_no", "review_id", "user_id", "business_id", "stars")
BUSINESS_COLUMNS = ("line_no", "business_id", "full_address", "categories")


def typed_reviews(lines: DataFrame) -> DataFrame:
    """Valid review lines as ``line_no, review_id, user_id, business_id, stars``."""
    return accepted(parse_review_lines(lines), *REVIEW_COLUMNS)


def review_rejects(lines: DataFrame) -> DataFrame:
    """Invalid review lines as ``line_no, line, reason``."""
    return rejected(parse_review_lines(lines))


def typed_businesses(lines: DataFrame) -> DataFrame:
    """Usable business lines as ``line_no, business_id, full_address, categories``."""
    return accepted(parse_business_lines(lines), *BUSINESS_COLUMNS)


def business_rejects(lines: DataFrame) -> DataFrame:
    """Unusable business lines as ``line_no, line, reason``."""
    return rejected(parse_business_lines(lines))


def adjacency(lines: DataFrame) -> DataFrame:
    """One row per user with a usable line: the merged, sorted friend set."""
    return fr.friend_sets(accepted(parse_friend_lines(lines), "user_id", "friends"))


def friend_rejects(lines: DataFrame) -> DataFrame:
    """Unusable friendship lines as ``line_no, line, reason``."""
    return rejected(parse_friend_lines(lines))


def _load(spark: SparkSession, source: str, fmt: str, table_out: str, quarantine_out: str,
          table, rejects) -> None:
    """Write the table and the quarantine, each from a read of the input of its own."""
    write_outputs(spark, [
        (table_out, lambda: table(read_lines(spark, source, fmt))),
        (quarantine_out, lambda: rejects(read_lines(spark, source, fmt)))])


def ingest_reviews(spark: SparkSession, source: str, table_out: str, quarantine_out: str,
                   fmt: str = "text") -> None:
    """Load review lines into a typed table and a quarantine table."""
    _load(spark, source, fmt, table_out, quarantine_out, typed_reviews, review_rejects)


def ingest_businesses(spark: SparkSession, source: str, table_out: str, quarantine_out: str,
                      fmt: str = "text") -> None:
    """Load business lines into a typed table and a quarantine table."""
    _load(spark, source, fmt, table_out, quarantine_out, typed_businesses, business_rejects)


def ingest_adjacency(spark: SparkSession, source: str, table_out: str, quarantine_out: str,
                     fmt: str = "text") -> None:
    """Load friendship lines into one row per user and a quarantine table."""
    _load(spark, source, fmt, table_out, quarantine_out, adjacency, friend_rejects)


def _run_ingest(spark: SparkSession, data_dir: str, name: str, table: str, loader) -> DataFrame:
    out = fresh_work_dir(spark, name)
    loader(spark, table_path(data_dir, table), f"{out}/table", f"{out}/quarantine", "parquet")
    return spark.read.parquet(f"{out}/table")


def review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``review_lines`` and return the typed review table."""
    return _run_ingest(spark, data_dir, "review_ingest", "review_lines", ingest_reviews)


def business_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``business_lines`` and return the typed business table."""
    return _run_ingest(spark, data_dir, "business_ingest", "business_lines", ingest_businesses)


def adjacency_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``friend_lines`` and return the merged adjacency table."""
    return _run_ingest(spark, data_dir, "adjacency_ingest", "friend_lines", ingest_adjacency)


def review_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine rows of review ingest."""
    return review_rejects(read_lines(spark, table_path(data_dir, "review_lines"), "parquet"))


def business_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine rows of business ingest."""
    return business_rejects(read_lines(spark, table_path(data_dir, "business_lines"), "parquet"))


def friend_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine rows of friendship ingest."""
    return friend_rejects(read_lines(spark, table_path(data_dir, "friend_lines"), "parquet"))
