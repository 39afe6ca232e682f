"""Structured Streaming versions of the ingest and rating queries.

Each ``start_*`` function starts a streaming query over a folder of parquet files and
returns it; progress lives in the given checkpoint folder, so a restarted query
continues where the stopped one ended.  Append-only outputs use Spark's file sink,
which records committed batches in its own log and therefore never repeats rows.
Keyed results that change over time are kept by Spark's state store and published per
micro-batch as full current values; see :mod:`circlestat.streaming.tables`.
"""
