"""Removal of passages that occur more than once in a corpus.

Every run of consecutive sentences that is just long enough is hashed. A run found again
anywhere, in another document or further on in the same one, is cut from every place but
the first. Only runs whose hash may repeat are sent to the exact join; a fixed-size bitmap
tells them apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circlestat.llm.words import Words, iter_words, run_hashes
from circlestat.llm.workspace import hash_filter, passes, stored

MIN_SENTENCES = 2
MIN_WORDS = 20
WORDS_A_CUT = 10
LONGEST_SENTENCE = 24
HOT_SHARE = 1000
_LAST_ID = 2**63 - 1


def sentence_starts(words: Words) -> np.ndarray:
    """The first word of each sentence, and the number of words at the end.

    A sentence ends with a word that ends in ``.``, ``!`` or ``?``, or with its line. One in
    :data:`WORDS_A_CUT` words, chosen by its hash, begins a sentence as well, so that long
    sentences are cut alike wherever a copy of them begins. Where no such word comes for
    :data:`LONGEST_SENTENCE` words, as when one word is repeated, the sentence is cut there.
    """
    size = len(words.hash)
    lines = np.zeros(len(words.data) + 1, np.int32)
    np.cumsum(words.data == 10, out=lines[1:])
    last = words.data[words.end - 1]
    new = words.hash % np.uint64(WORDS_A_CUT) == 0
    new[:1] = True
    new[1:] |= ((words.text[1:] != words.text[:-1]) | np.isin(last[:-1], list(b".!?"))
                | (lines[words.start[1:]] != lines[words.end[:-1]]))
    starts = np.flatnonzero(new)
    place = np.arange(size) - np.repeat(starts, np.diff(np.append(starts, size)))
    return np.append(np.flatnonzero(place % LONGEST_SENTENCE == 0), size)


def sentence_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of every run of sentences that is just long enough.

    For each sentence, these are the shortest run that begins with it and the shortest one
    that ends with it, of at least two sentences and 20 words inside one text. So every
    sentence of a repeated passage of that length lies in a run that repeats as well.
    """
    starts = sentence_starts(words)
    if len(starts) <= MIN_SENTENCES:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    count = len(starts) - 1
    here = np.arange(count)
    end = np.maximum(np.searchsorted(starts, starts[:-1] + MIN_WORDS), here + MIN_SENTENCES)
    begin = np.minimum(np.searchsorted(starts, starts[1:] - MIN_WORDS, "right") - 1,
                       here + 1 - MIN_SENTENCES)
    first = np.concatenate([here[end <= count], begin[begin >= 0]])
    last = np.concatenate([end[end <= count], here[begin >= 0] + 1])
    runs = np.unique(first * (count + 1) + last)
    first, last = starts[runs // (count + 1)], starts[runs % (count + 1)]
    inside = words.text[first] == words.text[last - 1]
    return first[inside], last[inside]


def _run_counts(texts: DataFrame) -> DataFrame:
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in iter_words(batch.column(0)):
                hashes = run_hashes(words, *sentence_runs(words))
                yield pa.record_batch([pa.array(hashes.view(np.int64))], ["run"])

    return texts.mapInArrow(make, "run long").groupBy("run").count()


def _runs(documents: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``(run, id, key, start, stop)``: the characters that each wanted run covers."""
    bitmap = documents.sparkSession.sparkContext.broadcast(wanted)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch.column(i).to_numpy() for i in (1, 2))
            for words in iter_words(batch.column(0)):
                first, last = sentence_runs(words)
                hashes = run_hashes(words, first, last)
                keep = passes(bitmap.value, hashes)
                if not keep.any():
                    continue
                first, last, hashes = first[keep], last[keep], hashes[keep]
                chars = np.zeros(len(words.data) + 1, np.int64)
                np.cumsum((words.data & 0xC0) != 0x80, out=chars[1:])
                text = words.text[first]
                base = chars[words.offsets[text]]
                # Cut up to the next word, so that no doubled space stays behind.
                after = np.append(words.start, len(words.data))[last]
                after = np.minimum(after, words.offsets[text + 1])
                text = text + words.first
                yield pa.record_batch(
                    [pa.array(hashes.view(np.int64)), pa.array(ids[text]), pa.array(keys[text]),
                     pa.array(chars[words.start[first]] - base), pa.array(chars[after] - base)],
                    ["run", "id", "key", "start", "stop"])

    return documents.mapInArrow(make, "run long, id long, key long, start long, stop long")


def later_copies(runs: DataFrame, hot_share: int = HOT_SHARE) -> DataFrame:
    """``(key, span)`` of every run but the first of its kind.

    A span is one number, its start in the upper and its end in the lower 32 bits. Runs with
    more than one in ``hot_share`` of all rows, of which there are fewer than ``hot_share``,
    meet a broadcast, so that no task holds all copies of a common passage.
    """
    limit = runs.count() // hot_share
    runs = runs.select("run", "id", "key", F.expr("shiftleft(start, 32) | stop").alias("span"))
    firsts = (runs.groupBy("run")
              .agg(F.min(F.struct("id", "key", "span")).alias("first"), F.count("*").alias("n"))
              .where("n > 1"))
    hot = F.broadcast(firsts.where(F.col("n") > limit).select("run", "first"))
    marked = runs.join(hot, "run", "left")
    rest = (marked.where("first is null").drop("first")
            .join(firsts.where(F.col("n") <= limit), "run"))
    later = "struct(id, key, span) != first"
    return (marked.where("first is not null").where(later).select("key", "span")
            .unionAll(rest.where(later).select("key", "span")))


def without_repeated_spans(documents: DataFrame, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``documents`` with repeated passages cut from ``text_col``, and ``removed_chars``.

    A passage stays where it is met first, in the order of ids and then of places; sentences
    that lie in a later copy go. Case and white space make no difference. A copy of a whole
    document keeps its row, with an empty text; texts under 20 words or two sentences are
    never cut. Null texts stay null, rows without an id count as the last ones, and rows
    that repeat with the same id and text are one document and treated alike. All columns
    stay as they are, but an existing ``removed_chars`` is replaced.
    """
    text = F.col(text_col).cast("string")
    key = F.xxhash64(id_col, text_col).alias("key")
    rows = documents.select(
        text.alias("text"), F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)).alias("id"),
        key)
    repeated = _run_counts(rows.select("text")).where("count > 1")
    runs = stored(_runs(rows, hash_filter(repeated, F.col("run"))), "sentence-runs")
    cuts = stored(later_copies(runs).groupBy("key")
                  .agg(F.sort_array(F.collect_set("span")).alias("cuts")), "repeated-spans")
    kept = F.expr("""
        aggregate(transform(cuts, c -> struct(shiftright(c, 32) as start,
                                              c & 4294967295L as stop)),
            struct(0L as at, '' as done),
            (a, c) -> struct(greatest(a.at, c.stop) as at,
                             if(c.start > a.at,
                                concat(a.done, substring(text, cast(a.at + 1 as int),
                                                         cast(c.start - a.at as int))),
                                a.done) as done),
            a -> concat(a.done, substring(text, cast(a.at + 1 as int), 2147483647)))""")
    # The text travels once, inside its row.
    cut = (documents.select(
               F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), key)
           .join(cuts, "key", "left")
           .select("row", "cuts", F.col(f"row.`{text_col}`").cast("string").alias("text"))
           .select("row", "text", F.when(F.col("cuts").isNull(), F.col("text"))
                   .otherwise(kept).alias("kept")))
    return cut.select(
        *[(F.col("kept") if c == text_col else F.col(f"row.`{c}`")).alias(c)
          for c in documents.columns if c != "removed_chars"],
        (F.length("text") - F.length("kept")).cast("long").alias("removed_chars"))
