"""Quality rules whose cutoffs are certified on labelled documents.

Each rule is a share that is high in bad documents. A cutoff is used in a stratum (by
default a language) only if it provably rejects few good documents there: of the labelled
good documents, so few lie above it that a true false-rejection rate above the limit has
an exact binomial probability under the error level. The level is divided by the number of
all cutoffs tested (Bonferroni), so all certificates hold at once and the one that rejects
the most bad documents may be picked. It must also reject many bad documents for each good
one. A stratum with too few labels rejects nothing. Each rule keeps to the limit by itself; a
document goes if any rule rejects it, so all three together may reject three times as many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circlestat.llm.workspace import stored

#: Share of symbols among word characters, of repeated lines per word, of repeated words.
RULES = {"symbols": "try_divide(n_symbols, word_chars)",
         "dup_lines": "try_divide(n_dup_lines, n_words)",
         "repeats": "try_divide(n_repeat_words, n_words)"}
CUTOFFS = (0.005, 0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.16)
FALSE_REJECTION_LIMIT = 0.02
ERROR_LEVEL = 0.05
BAD_FOR_EACH_GOOD = 10
WINDOW = 5

_SPACE = r" \t\n\x0B\f\r"

#: Words that lie in five-word windows found at least twice: sort the windows by hash, keep
#: the places of those equal to a neighbour, add up what each covers beyond the one before.
_REPEATED_WORDS = """
    transform(array(sort_array(transform(windows, (h, i) -> struct(h as h, i as i)))), s ->
        aggregate(
            sort_array(filter(transform(s, (x, k) ->
                if((k > 0 and s[greatest(k - 1, 0)].h = x.h)
                   or (k + 1 < size(s) and s[least(k + 1, size(s) - 1)].h = x.h),
                   x.i, null)), i -> i is not null)),
            struct(0L as covered, -5 as last),
            (a, i) -> struct(a.covered + least(5, i - a.last) as covered, i as last),
            a -> a.covered))[0]"""

#: log P(X <= k) for X ~ Binomial(n, limit), adding up the terms in logarithms.
_LOG_BINOMIAL = """
    aggregate(if(k > 0, sequence(1L, k), cast(array() as array<bigint>)),
        struct(n * ln(1 - {p}) as term, n * ln(1 - {p}) as total),
        (a, i) -> transform(array(a.term + ln((n - i + 1) / i) + ln({p} / (1 - {p}))), t ->
            struct(t as term, greatest(a.total, t)
                   + ln(1 + exp(least(a.total, t) - greatest(a.total, t))) as total))[0],
        a -> a.total)"""


def text_measures(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """``rows`` without ``text_col`` but with its word, symbol, line and repetition counts."""
    others = [c for c in rows.columns if c != text_col]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\f\r")) != "")
    step = rows.select(
        *others, lines.alias("lines"),
        F.when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, f"[{_SPACE}]+")).alias("words"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).alias("n_symbols"))
    window = "xxhash64(" + ", ".join(f"words[i + {j}]" for j in range(WINDOW)) + ")"
    step = step.select(
        *others, F.size("words").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.expr(f"if(size(words) > {WINDOW}, transform(sequence(0, size(words) - {WINDOW}),"
               f" i -> {window}), cast(array() as array<bigint>))").alias("windows"))
    repeated = (F.when(F.size(F.array_distinct("windows")) == F.size("windows"), F.lit(0))
                .otherwise(F.expr(_REPEATED_WORDS)))
    return step.select(*others, *[F.col(c).cast("long") for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines")],
        repeated.cast("long").alias("n_repeat_words"))


def certified_cutoffs(labelled: DataFrame, limit: float = FALSE_REJECTION_LIMIT,
                      level: float = ERROR_LEVEL) -> DataFrame:
    """``(stratum, <rule>...)``: each rule's certified cutoff, or null.

    ``labelled`` has ``stratum``, ``good`` (boolean) and a column for each rule.
    """
    tests = [(rule, i, cutoff) for rule in RULES for i, cutoff in enumerate(CUTOFFS)]
    counts = labelled.groupBy("stratum").agg(
        F.count_if("good").alias("n"),
        *[F.count_if(F.col("good") & (F.col(r) > c)).alias(f"{r}_good_{i}") for r, i, c in tests],
        *[F.count_if(~F.col("good") & (F.col(r) > c)).alias(f"{r}_bad_{i}") for r, i, c in tests])
    each = counts.select("stratum", "n", F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(c).alias("cutoff"),
                 F.col(f"{r}_good_{i}").alias("k"), F.col(f"{r}_bad_{i}").alias("bad"))
        for r, i, c in tests])).alias("test")).select("stratum", "n", "test.*")
    # One row for each stratum and test, so this window is small.
    each = each.withColumn("tests", F.count("*").over(Window.partitionBy(F.lit(0))))
    sure = (each.where((F.col("bad") > BAD_FOR_EACH_GOOD * F.col("k"))
                       & (F.col("k") < limit * F.col("n")))
            .where(F.expr(_LOG_BINOMIAL.format(p=f"{limit}D"))
                   <= F.log(F.lit(level) / F.col("tests"))))
    best = F.max(F.struct("bad", "cutoff"))["cutoff"]
    return sure.groupBy("stratum").pivot("rule", list(RULES)).agg(best)


def judge_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """One verdict for each row of ``documents``.

    Returns ``id_col``, the counts of :func:`text_measures`, ``base_failed`` (under ten
    words, or over 20% of words in repeated five-word windows), ``kept`` and ``row_key``, a
    hash of id and text. ``labels (id_col, quality)`` gives 1 for good documents and 0 for
    bad ones; a document with both is bad, null labels are ignored. Null and empty texts
    have no words and fail. Rows with a null stratum form a stratum of their own.
    """
    rows = documents.select(
        F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row_key"),
        F.coalesce(F.concat(F.lit("="), F.col(stratum_col)), F.lit("")).alias("stratum"),
        F.col(text_col).alias("text"))
    measured = stored(text_measures(rows), "text-measures").withColumn(
        "base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
    values = measured.select(
        "*", *[F.coalesce(F.expr(rule), F.lit(0.0)).alias(name) for name, rule in RULES.items()])
    known = (labels.where("quality is not null").groupBy(F.col(id_col).alias("id"))
             .agg((F.min("quality") > 0).alias("good")))
    cutoffs = stored(certified_cutoffs(
        values.where("not base_failed").join(known, "id")), "quality-cutoffs")
    limits = cutoffs.select("stratum", *[F.col(r).alias(f"{r}_limit") for r in RULES])
    over = F.lit(False)
    for rule in RULES:
        over = over | F.coalesce(F.col(rule) > F.col(f"{rule}_limit"), F.lit(False))
    return values.join(limits, "stratum", "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", (~F.col("base_failed") & ~over).alias("kept"), "row_key")
