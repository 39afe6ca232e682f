"""Intermediate tables, fixed-size filters and tables of a data folder."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circlestat.session import fresh_work_dir
from circlestat.sources.tables import table_path

FILTER_BITS = 24


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_filter(df: DataFrame, value: Column, bits: int = FILTER_BITS) -> np.ndarray:
    """A bitmap of ``2 ** bits`` bits that marks the last bits of every 64-bit ``value``.

    Its size is fixed (2 MB by default), whatever the size of ``df``. A value in ``df``
    always passes :func:`passes`; others pass more often the fuller the bitmap is, so it
    saves work before an exact join and never decides a result.
    """
    bucket = value.bitwiseAND(F.lit((1 << bits) - 1).cast("long"))
    words = (df.where(value.isNotNull()).select(bucket.alias("bucket"))
             .groupBy(F.shiftrightunsigned("bucket", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bucket & 63 as int)))").alias("bits")))
    found = words.toArrow()
    filled = np.zeros(1 << (bits - 6), np.int64)
    filled[found["word"].to_numpy()] = found["bits"].to_numpy()
    return filled.view(np.uint64)


def passes(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which 64-bit values may be among those that :func:`hash_filter` marked."""
    bits = len(bitmap).bit_length() - 1 + 6
    bucket = values.view(np.uint64) & np.uint64((1 << bits) - 1)
    return (bitmap[(bucket >> np.uint64(6)).astype(np.int64)]
            >> (bucket & np.uint64(63))) & np.uint64(1) == 1
