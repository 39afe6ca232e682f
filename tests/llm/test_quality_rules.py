import math
import re
from collections import Counter

from circlestat.llm.quality_rules import certified_cutoffs, judge_quality
from tests.llm.brute import WORD

SCHEMA = "doc_id long, text string, lang string, kept int, n_words string"


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    found = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if found[w] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def judged(spark, rows, labels=()):
    docs = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int")
    return judge_quality(docs, known).collect()


def test_counts_match_plain_python(spark, rng):
    texts = [None, "", " \n", "a b c d", "a b c d e", "a b c d e a b c d e", "x " * 30,
             "é€😀 # * <b>\x0b|\f&\n\nsame line\nsame line \nsame line\n", "w x \x1cy z " * 9,
             "a b c d e " * 5000]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(60)]
    texts += ["\n".join(rng.choices(["a b", "", " ", "c|"], k=9)) for _ in range(20)]
    rows = [(i, t, None, 1, "x") for i, t in enumerate(texts)]
    got = {r.doc_id: tuple(r[1:6]) for r in judged(spark, rows + rows[:3])}
    assert got == {i: measures(t) for i, t in enumerate(texts)}
    assert judged(spark, []) == []


def test_symbol_rule_needs_enough_labels(spark):
    clean = "plain words number {} that say a thing or two to somebody here"
    noisy = "no*** words### {} that%%% say$$$ a|| thing&& or** two## to## somebody**"
    rows = [(i, (noisy if i % 5 == 0 else clean).format(i), "aa", 0, "") for i in range(1200)]
    rows += [(5000 + i, (noisy if i % 5 == 0 else clean).format(i), None, 0, "")
             for i in range(50)]
    labels = [(i, int(i % 5 > 0), 0) for i in range(1200)] + [(5001, 1, 0), (5000, None, 0)]
    got = {r.doc_id: r.kept for r in judged(spark, rows, labels)}
    assert all(got[i] == (i % 5 > 0) for i in range(1200))
    assert all(got[i] for i in got if i >= 5000)  # one label certifies nothing


def test_certificate_is_the_exact_binomial_bound(spark):
    """Just enough good documents certify a cutoff; one more false rejection does not."""
    n, tests = 1000, 24
    tail, k = 0.98 ** n, 0
    while tail + math.comb(n, k + 1) * 0.02 ** (k + 1) * 0.98 ** (n - k - 1) <= 0.05 / tests:
        k += 1
        tail += math.comb(n, k) * 0.02 ** k * 0.98 ** (n - k)
    for rejected, certified in ((k, True), (k + 1, False)):
        rows = [("s", True, 1.0 if i < rejected else 0.0, 0.0, 0.0) for i in range(n)]
        rows += [("s", False, 1.0, 0.0, 0.0)] * 200
        df = spark.createDataFrame(
            rows, "stratum string, good boolean, symbols double, dup_lines double, repeats double")
        assert (certified_cutoffs(df).count() == 1) is certified
