"""How far the vocabulary of each source is from its language and from other sources.

Each task counts the terms of a few megabytes of whole texts before anything is moved. A document
is never spread over tasks, so its terms are counted once each however they are spelt, and the
numbers of documents of all parts simply add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circlestat.llm.words import text_bytes
from circlestat.llm.workspace import stored
from circlestat.operators.joins import bounded_broadcast

#: Documents of its language that must hold a term.
LEAST_DOCUMENTS = 30
#: Added to every count, so that no kept term has a share of zero.
SMOOTHING = 5
SHARE_UNIT = 1_000_000_000
TOP_TERMS = 50
SLICE_BYTES = 4 << 20
#: Sources and terms that one task compares at a time.
BLOCK_SOURCES = 256
BLOCK_TERMS = 4096

# The byte of a term in lower case; all bytes that end a term become spaces.
_TERM_BYTE = np.arange(256, dtype=np.uint8)
_TERM_BYTE[:128] = 0x20
_TERM_BYTE[0x41:0x5B] = _TERM_BYTE[0x61:0x7B] = np.arange(0x61, 0x7B)


def _terms(texts: pa.Array) -> pa.Array:
    """The terms of each text as a list, with empty strings where a text begins or ends otherwise."""
    data, offsets = text_bytes(texts)
    spaced = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets - offsets[0]),
        pa.py_buffer(_TERM_BYTE[data[offsets[0]:offsets[-1]]]))
    return pc.ascii_split_whitespace(spaced)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and occurrences of each term in each group, for a few megabytes of text."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(2)).to_numpy())
        begin = 0
        while begin < len(batch):
            before = ends[begin - 1] if begin else 0
            stop = max(begin + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            part = batch.slice(begin, stop - begin)
            begin = stop
            lang, source = part.column(0).dictionary_encode(), part.column(1).dictionary_encode()
            n_sources = len(source.dictionary)
            group = lang.indices.to_numpy() * n_sources + source.indices.to_numpy()
            split = _terms(part.column(2))
            row = np.repeat(np.arange(len(part)), split.value_lengths().to_numpy())
            term = split.flatten().dictionary_encode()
            n = len(term.dictionary)
            held, times = np.unique(row * n + term.indices.to_numpy(), return_counts=True)
            counted, at = np.unique(group[held // n] * n + held % n, return_inverse=True)
            yield pa.record_batch(
                [lang.dictionary.take(pa.array(counted // n // n_sources)),
                 source.dictionary.take(pa.array(counted // n % n_sources)),
                 term.dictionary.cast(pa.string()).take(pa.array(counted % n)),
                 pa.array(np.bincount(at).astype(np.int64)),
                 pa.array(np.bincount(at, times).astype(np.int64))],
                ["lang", "source", "term", "documents", "occurrences"])


def _share(count: str) -> Column:
    """One plus the smoothed share of ``count`` in billionths, rounded down exactly."""
    return F.expr(f"1 + cast({count} + {SMOOTHING} as decimal(20)) * {SHARE_UNIT} div "
                  f"cast(greatest(total + {SMOOTHING} * kept, 1) as decimal(20))")


def _differences(table: pa.Table) -> pa.Table:
    """Summed differences of the sources of two blocks over some terms.

    A row without a term gives the share that its source has for every term it lacks. What
    two sources differ by for such terms is ``gap``; the sums hold only what exceeds it.
    """
    table = table.combine_chunks()
    source = table["source"].combine_chunks().dictionary_encode()
    row, share = source.indices.to_numpy(), table["share"].to_numpy()
    term = table["term"].combine_chunks().dictionary_encode()
    base = table["term"].is_null().to_numpy()
    lacking = np.zeros(len(source.dictionary), np.int64)
    lacking[row[base]] = share[base]
    shares = np.repeat(lacking[:, None], len(term.dictionary), 1)
    shares[row[~base], term.indices.drop_null().to_numpy()] = share[~base]
    block = np.zeros(len(lacking), np.int64)
    block[row] = table["block"].to_numpy()
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    second = np.flatnonzero(block == high)
    found = [(np.zeros(0, np.int64),) * 4]
    for i in np.flatnonzero(block == low):
        others = second[second > i] if low == high else second
        gap = np.abs(lacking[others] - lacking[i])
        over = np.abs(shares[others] - shares[i]).sum(1) - gap * shares.shape[1]
        found.append((np.full(len(others), i), others, over, gap))
    a, b, over, gap = (np.concatenate(x) for x in zip(*found))
    return pa.table({"lang": pa.repeat(table["lang"][0], len(a)),
                     "source": source.dictionary.take(pa.array(a)),
                     "item": source.dictionary.take(pa.array(b)), "over": over, "gap": gap})


def _source_pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """``(lang, source, item, value)`` for every two sources of a language, both ways round.

    Terms and sources are dealt into blocks, so that each task compares a bounded number of
    sources over a bounded number of terms; only sums for each pair leave it.
    """
    plan = groups.groupBy("lang").agg(
        F.max("kept").alias("kept"),
        F.greatest(F.ceil(F.max("kept") / BLOCK_TERMS), F.lit(1)).cast("int").alias("term_blocks"),
        F.ceil(F.count("*") / BLOCK_SOURCES).cast("int").alias("blocks"))
    plan = bounded_broadcast(plan)
    base = groups.select("lang", "source", F.lit(None).cast("string").alias("term"),
                         _share("0").alias("share"))
    every = F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1))
    part = F.pmod(F.xxhash64("term"), "term_blocks").cast("int")
    rows = (base.join(plan, "lang").withColumn("part", every)
            .unionByName(shares.select("lang", "source", "term", "share")
                         .join(plan, "lang").withColumn("part", part)))
    rows = (rows.withColumn("block", F.pmod(F.xxhash64("source"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("lang", "source", "term", "share", "part", "block",
                    F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    pairs = rows.groupBy("lang", "part", "low", "high").applyInArrow(
        _differences, "lang string, source string, item string, over long, gap long")
    pairs = stored(pairs.groupBy("lang", "source", "item")
                   .agg(F.sum("over").alias("over"), F.first("gap").alias("gap"))
                   .join(plan, "lang")
                   .select("lang", "source", "item", F.expr("over + gap * kept").alias("value")),
                   "source-pairs")
    return pairs.unionByName(pairs.select("lang", F.col("item").alias("source"),
                                          F.col("source").alias("item"), "value"))


def audit_sources(documents: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source", least_documents: int = LEAST_DOCUMENTS,
                  top_terms: int = TOP_TERMS) -> DataFrame:
    """What sets each source apart within its language, as ``(lang, source, part, item, value, rank)``.

    The terms of a text are its runs of letters and characters beyond ASCII, with A-Z in lower
    case. A language keeps those that ``least_documents`` of its documents hold. A source's
    share of a kept term is smoothed, in billionths and exact.

    * ``part = 'pair'``: ``item`` is each other source of the language, ``value`` the summed
      difference of their shares over all kept terms.
    * ``part = 'term'``: ``item`` is a term that the source has more of than its language, and
      ``value`` by how much; the first ``top_terms`` of them.

    ``rank`` counts from 1 by falling value, ties by item. Null texts, languages and sources
    count as empty; each row is a document, also one that repeats another. Sources without
    any term take part with equal shares. Other columns are ignored.
    """
    empty = F.lit("")
    texts = documents.select(F.coalesce(lang_col, empty).alias("lang"),
                             F.coalesce(source_col, empty).alias("source"),
                             F.coalesce(text_col, empty).alias("text"))
    counts = stored(texts.mapInArrow(_count_terms, "lang string, source string, term string, "
                                                   "documents long, occurrences long")
                    .where("term != ''")
                    .groupBy("lang", "source", "term")
                    .agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("count")),
                    "source-terms")
    frequent = stored(counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
                      .where(F.col("documents") >= least_documents).select("lang", "term"),
                      "frequent-terms")
    found = stored(counts.drop("documents").join(bounded_broadcast(frequent), ["lang", "term"], "left_semi"),
                   "term-counts")
    kept = frequent.groupBy("lang").agg(F.count("*").alias("kept"))
    groups = (texts.select("lang", "source").distinct()
              .join(found.groupBy("lang", "source").agg(F.sum("count").alias("total")),
                    ["lang", "source"], "left")
              .join(kept, "lang", "left").fillna(0, ["total", "kept"]))
    groups = stored(groups, "source-totals")
    shares = found.join(bounded_broadcast(groups), ["lang", "source"]).withColumn("share", _share("count"))

    languages = groups.groupBy("lang").agg(F.sum("total").alias("total"),
                                           F.max("kept").alias("kept"))
    overall = (found.groupBy("lang", "term").agg(F.sum("count").alias("count"))
               .join(bounded_broadcast(languages), "lang")
               .select("lang", "term", _share("count").alias("usual")))
    above = shares.join(overall, ["lang", "term"]).where("share > usual").select(
        "lang", "source", F.col("term").alias("item"), F.expr("share - usual").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order)
    columns = "lang", "source", "part", "item", "value", "rank"
    return (_source_pairs(groups, shares).withColumn("part", F.lit("pair")).withColumn("rank", rank)
            .select(*columns)
            .unionByName(above.withColumn("part", F.lit("term")).withColumn("rank", rank)
                         .where(F.col("rank") <= top_terms).select(*columns)))
