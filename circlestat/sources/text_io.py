"""Text output in the ``key<TAB>value`` style of the jobs, and staged averages.

Spark's CSV source is not used: it treats ``"`` as a quote character and prints empty
values as ``""``.  Lines are built with column expressions and written with the text
writer instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circlestat.functions.ratings import format_double
from circlestat.functions.text import split_fields, strip_controls
from circlestat.sources.outputs import write_output


def write_text(lines: DataFrame, path: str, mode: str | None = None) -> None:
    """Write a one-column string frame as a text folder.

    Without a ``mode``, a folder that already exists is refused, so a job never mixes its
    output with an older one. Only what a stopped job left unfinished is written anew.
    """
    if len(lines.columns) != 1:
        raise ValueError("write_text needs exactly one string column")
    if mode:
        lines.write.mode(mode).text(path)
    else:
        write_output(lines.sparkSession, path, lines.write.text)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text folder back as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_keyed_text(df: DataFrame, path: str, keys: list[str], values: list[str],
                     mode: str | None = None) -> None:
    """Write ``key<TAB>value`` lines.

    Several key columns are joined by commas (``a,b``); array values are joined by
    commas and several values by tabs.  A null or empty value keeps its tab, so a pair
    without mutual friends prints as ``a,b<TAB>``.
    """
    types = dict(df.dtypes)

    def text(name: str) -> Column:
        col = F.col(name)
        if types[name].startswith("array"):
            return F.coalesce(F.array_join(col, ","), F.lit(""))
        return F.coalesce(col.cast("string"), F.lit(""))

    key = F.concat_ws(",", *[text(k) for k in keys])
    write_text(df.select(F.concat_ws("\t", key, *[text(v) for v in values]).alias("line")),
               path, mode)


def tab_joined(*cols: Column) -> Column:
    """Join columns with tabs, printing nulls as empty text so every tab stays."""
    return F.concat_ws("\t", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def staged_average_lines(averages: DataFrame) -> DataFrame:
    """``business_id<TAB>avg`` lines, the average printed as its shortest decimal."""
    return averages.select(
        F.concat_ws("\t", F.col("business_id"), format_double(F.col("avg_rating")))
        .alias("line"))


def parse_staged_averages(lines: DataFrame) -> DataFrame:
    """Parse ``id<TAB>avg`` lines; both fields are trimmed of spaces and controls."""
    fields = split_fields(F.col("line"), "\t")
    return lines.select(strip_controls(F.get(fields, 0)).alias("business_id"),
                        strip_controls(F.get(fields, 1)).try_cast("double")
                        .alias("avg_rating"))


def read_staged_averages(spark: SparkSession, path: str) -> DataFrame:
    """Read a staged average folder into ``business_id, avg_rating``."""
    return parse_staged_averages(read_text_lines(spark, path))
