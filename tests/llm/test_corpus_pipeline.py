import pytest

import corpus_pipeline
from tests.conftest import rows_of

# Made-up documents with columns named like those that the stages work with.
CLASHING = ("row_key", "row", "copy", "copies", "row_number", "removed_chars", "component_id",
            "kept", "size", "id")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(
    f"{c} string" for c in CLASHING)


def documents(spark, rows):
    return spark.createDataFrame(
        [(i, text, lang, source, len(text or ""), *(f"{c}{i}" for c in CLASHING))
         for i, text, lang, source in rows], SCHEMA)


@pytest.fixture
def labels(spark, tmp_path):
    rows = [(1, 1, 0), (2, 0, 0), (3, None, 0)]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_stages_keep_columns_and_handle_odd_rows(spark, labels):
    clean = " ".join(f"Sentence {i} speaks of thing{i} and other{i}." for i in range(9))
    other = " ".join(f"word{i}" for i in range(40))
    rows = [(1, clean, "en", "a"), (1, clean, "en", "a"), (2, None, None, None), (3, "", "en", "b"),
            (None, other, None, "b"), (5, "too short", "de", None), (6, f"{other} end", "de", "b")]
    docs = documents(spark, rows)
    given = {r.doc_id: r for r in docs.collect()}
    want = {"quality rules": [1, 1, 6, None], "n-gram Jaccard join": [1, 2, 3, 5, 6],
            "substring dedup": [1, 1, 2, 3, 5, 6, None]}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, labels)
        assert left.columns == docs.columns and left.dtypes == docs.dtypes
        left = left.collect()
        assert all(r[c] == given[r.doc_id][c] for r in left for c in CLASHING)
        if name in want:
            assert sorted((r.doc_id for r in left), key=lambda i: (i is None, i)) == want[name]
    assert {r.doc_id for r in corpus_pipeline.pack(spark, docs, labels).collect()} == set(given)


def test_the_whole_pipeline_runs_on_few_and_no_documents(spark, labels):
    docs = documents(spark, [(1, " ".join(f"word{i}" for i in range(50)), "en", "a")])
    docs.write.parquet(f"{labels}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, labels).collect()} == {1}
    for _, stage in corpus_pipeline.STAGES:
        assert rows_of(stage(spark, docs.limit(0), labels)) == []


def test_one_row_of_each_group_of_near_copies_stays(spark):
    def text(name, last="end"):
        return " ".join([*(f"{name}{i}" for i in range(60)), last])

    rows = [(1, text("a")), (1, text("a")), (2, text("a", "other")),  # a repeated row
            (3, text("b")), (None, text("b", "other")),  # a null id among near-copies
            (None, text("c")), (None, text("c")), (None, text("c", "other")),  # only null ids
            (4, text("d")), (5, text("d", "other")), (5, text("e")),  # an id with two texts
            (6, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.near_copies(spark, docs, "").collect()
    left = sorted((str(r.doc_id), (r.text or "").split(" ")[0]) for r in got)
    assert left == [("1", "a0"), ("3", "b0"), ("4", "d0"), ("5", "e0"), ("6", ""), ("7", ""),
                    ("None", "c0")]
