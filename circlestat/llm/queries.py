"""The corpus operators over the tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circlestat.llm.language_id import predict_languages, train_language_model
from circlestat.llm.ngram_join import near_copy_groups
from circlestat.llm.packing import pack_documents
from circlestat.llm.quality_rules import judge_quality
from circlestat.llm.repeated_spans import without_repeated_spans
from circlestat.llm.source_audit import audit_sources
from circlestat.llm.source_mixing import mix_sources
from circlestat.llm.url_reputation import judge_urls
from circlestat.llm.vector_groups import near_vector_groups
from circlestat.llm.vector_search import index_vectors, search_vectors
from circlestat.llm.warc_bundles import archive_round_trip
from circlestat.llm.workspace import load

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 words, near-copies apart."""
    documents = load(spark, data_dir, "documents")
    keyed = documents.select(F.xxhash64("doc_id", "text").alias("row_key"), "text")
    return pack_documents(documents, groups=near_copy_groups(keyed, "row_key"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of 150% of all words uses each document."""
    return mix_sources(load(spark, data_dir, "documents")).drop("copies", "row_key")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document and whether it is kept."""
    return judge_quality(load(spark, data_dir, "documents"),
                         load(spark, data_dir, "labels")).drop("row_key")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives, as read back from them."""
    return archive_round_trip(load(spark, data_dir, "pages"))


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.95."""
    return near_vector_groups(load(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of them.

    Documents whose ``crc32`` of the id leaves a remainder of 1 by 3 are held out.
    """
    documents = load(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train_language_model(documents.where(~held_out))
    return predict_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document holds already."""
    return without_repeated_spans(load(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page allowed or blocked, by rule or by the reputation of its host."""
    return judge_urls(load(spark, data_dir, "pages"), URL_RULES)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles."""
    return near_copy_groups(load(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, found among all."""
    vectors = load(spark, data_dir, "embeddings")
    return search_vectors(index_vectors(vectors), vectors.where("vec_id % 100 = 0"))


def source_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sets the vocabulary of each source apart within its language."""
    return audit_sources(load(spark, data_dir, "documents"))
