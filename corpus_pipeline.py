"""A training corpus from the documents of a data folder, in five stages.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return documents with the same
columns; :func:`run` writes each result to the shared folder and hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circlestat.llm.ngram_join import near_copy_groups
from circlestat.llm.packing import pack_documents
from circlestat.llm.quality_rules import judge_quality
from circlestat.llm.repeated_spans import without_repeated_spans
from circlestat.llm.source_mixing import mix_sources
from circlestat.llm.workspace import load, stored


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` as one column ``row``, so that helper columns cannot clash with its own.

    ``row_key`` is the hash of id and text that the operators' verdicts carry.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.xxhash64("doc_id", "text").alias("row_key"))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    verdicts = judge_quality(docs, load(spark, sf_dir, "labels"))
    rejected = verdicts.where("not kept").select("row_key").distinct()
    return _packed(docs).join(rejected, "row_key", "left_anti").select("row.*")


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-copies, the one with the smallest id.

    Rows that share that id, and null ids, are told apart by their text, then by a row number.
    Rows without words are nobody's copies and stay.
    """
    rows = stored(_packed(docs).withColumn("row_number", F.monotonically_increasing_id()),
                  "numbered-rows")
    texts = rows.select("row_number", F.col("row.text").alias("text"))
    groups = near_copy_groups(texts, "row_number").select("row_number", "component_id")
    rank = F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"), "row_key", "row_number")
    best = (groups.join(rows.select("row_number", rank.alias("rank")), "row_number")
            .groupBy("component_id").agg(F.min("rank")["row_number"].alias("row_number")))
    return rows.join(best, "row_number", "left_semi").select("row.*")


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the passages that an earlier document holds already."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    cut = without_repeated_spans(docs.select("doc_id", "text", others))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents until each source has its share of the words."""
    copies = mix_sources(docs).where("copies > 0").groupBy("row_key").agg(
        F.max("copies").alias("copies"))
    return (_packed(docs).join(copies, "row_key")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("row.*"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return pack_documents(docs)


STAGES = [("quality rules", quality), ("n-gram Jaccard join", near_copies),
          ("substring dedup", repeated_passages), ("mixing sources", mix),
          ("best-fit packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
