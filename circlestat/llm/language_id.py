"""Language identification by words, with a fallback to character n-grams.

A known word counts with its log frequency in each language. An unseen word counts with the
mean log frequency of its longest character n-grams that are known: those of five
characters, else of four, and so on down to single characters.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The model learns from about this many labelled texts at most, chosen by a hash.
TRAINING_TEXTS = 20_000
#: The model keeps this many words and n-grams at most, the most frequent ones.
FEATURES = 300_000
MIN_COUNT = 3
LONGEST_NGRAM = 5
UNKNOWN = "und"
_CACHED_WORDS = 500_000
# Letters with the marks that follow them; number signs such as fractions are no letters.
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def _ngrams(word: str, n: int) -> list[str]:
    """The n-grams of a word between a space on each side; words are marked by a tab."""
    padded = f" {word} "
    return [padded[i:i + n] for i in range(len(padded) - n + 1)]


@dataclass
class LanguageModel:
    languages: list[str]
    features: dict[str, int]  # a word after a tab, or an n-gram -> row of scores
    scores: np.ndarray        # log frequency of each feature in each language

    def word_score(self, word: str) -> np.ndarray:
        row = self.features.get("\t" + word)
        if row is not None:
            return self.scores[row]
        for n in range(LONGEST_NGRAM, 0, -1):
            rows = [self.features[g] for g in _ngrams(word, n) if g in self.features]
            if rows:
                return self.scores[rows].mean(0)
        return np.zeros(len(self.languages))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its probability."""
        known: dict[str, int] = {}
        rows = np.zeros((1024, len(self.languages)))
        found, sure = [], []
        for text in texts:
            words = Counter(_WORD.findall(text.lower())) if text else {}
            if not words or not self.languages:
                found.append(UNKNOWN)
                sure.append(0.0)
                continue
            if len(known) > _CACHED_WORDS:
                known = {}
            for word in words:
                if word not in known:
                    if len(known) == len(rows):
                        rows = np.concatenate([rows, np.zeros_like(rows)])
                    rows[len(known)] = self.word_score(word)
                    known[word] = len(known)
            at = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
            total = np.fromiter(words.values(), float, len(words)) @ rows[at]
            best = int(total.argmax())
            found.append(self.languages[best])
            sure.append(float(1 / np.exp(total - total[best]).sum()))
        return found, sure


def train_language_model(labelled: DataFrame, text_col: str = "text",
                         lang_col: str = "lang") -> LanguageModel:
    """Learn from ``labelled``; rows with a null text or language are ignored."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")
    share = min(1.0, TRAINING_TEXTS / max(1, rows.count()))
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: dict[str, Counter] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words.setdefault(lang, Counter()).update(_WORD.findall(text.lower()))
            for lang, own in words.items():
                features: Counter = Counter()
                for word, times in own.items():
                    features["\t" + word] += times
                    for n in range(1, LONGEST_NGRAM + 1):
                        for gram in _ngrams(word, n):
                            features[gram] += times
                yield pa.record_batch(
                    [pa.array([lang] * len(features)), pa.array(list(features)),
                     pa.array(list(features.values()), pa.int64())], ["lang", "feature", "times"])

    counts = (rows.mapInArrow(count, "lang string, feature string, times long")
              .groupBy("feature", "lang").agg(F.sum("times").alias("times"))
              .groupBy("feature").agg(F.sum("times").alias("total"),
                                      F.collect_list(F.struct("lang", "times")).alias("by_lang"))
              .where(F.col("total") >= MIN_COUNT)
              .orderBy(F.desc("total"), "feature").limit(FEATURES)).toArrow()
    features = counts["feature"].to_pylist()
    by_lang = counts["by_lang"].to_pylist()
    languages = sorted({x["lang"] for own in by_lang for x in own})
    place = {lang: i for i, lang in enumerate(languages)}
    times = np.full((len(features), len(languages)), 0.5)
    for row, own in enumerate(by_lang):
        for x in own:
            times[row, place[x["lang"]]] += x["times"]
    # Frequencies are taken within words, and within the n-grams of each length.
    kind = np.array([0 if f[0] == "\t" else len(f) for f in features], int)
    for k in np.unique(kind):
        times[kind == k] /= times[kind == k].sum(0)
    return LanguageModel(languages, {f: i for i, f in enumerate(features)}, np.log(times))


def predict_languages(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``(id_col, lang_pred, score)``, one row for each row of ``documents``.

    A null text, or one without a letter, is ``und`` with score 0, as is every text when the
    model has learned nothing. Whole texts are read; ties go to the first language by name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    id_type = documents.schema[id_col].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sure = shared.value.predict(batch.column(1).to_pylist())
            yield pa.record_batch([batch.column(0), pa.array(found, pa.string()),
                                   pa.array(sure, pa.float64())], ["id", "lang_pred", "score"])

    return documents.select(F.col(id_col).alias("id"), F.col(text_col)).mapInArrow(
        predict, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_col)
