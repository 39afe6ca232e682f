import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from circlestat.llm import source_audit
from circlestat.llm.source_audit import audit_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, term string, rank int"


def brute(rows, least):
    """The audit of ``(text, lang, source)`` rows by plain counting."""
    held, counts, sources = Counter(), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ([x or "" for x in row] for row in rows):
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        held.update((lang, t) for t in set(terms))
        counts[lang, source].update(terms)
        sources[lang].add(source)
    out = []
    for lang, names in sources.items():
        kept = [t for (x, t), n in held.items() if x == lang and n >= least]

        def shares(counted):
            total = sum(counted[t] for t in kept)
            return {t: 1 + 10**9 * (counted[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {s: shares(counts[lang, s]) for s in names}
        usual = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in names if o != s]
            terms = [(own[s][t] - usual[t], t) for t in kept
                     if counts[lang, s][t] and own[s][t] > usual[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, 50)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, i + 1)
                        for i, (value, item) in enumerate(found[:most])]
    return sorted(out)


def result(spark, rows, least):
    df = spark.createDataFrame([(1, *r, "x", 2) for r in rows], SCHEMA)
    return sorted(tuple(r) for r in audit_sources(df, least_documents=least).collect())


@pytest.mark.parametrize("sources, terms", [(256, 4096), (2, 5)])
def test_matches_plain_counting(spark, monkeypatch, sources, terms):
    monkeypatch.setattr(source_audit, "BLOCK_SOURCES", sources)
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", terms)
    monkeypatch.setattr(source_audit, "SLICE_BYTES", 500)
    rng = random.Random(sources)
    stems = [f"{a}{b}" for a in ("haus", "Zug", "été", "NA-na", "x1y") for b in "abcdefg"]
    ends = ["", ",", ".", "!", "'s", " ", "-", "\x1c"]
    rows = [("".join(rng.choice(stems) + rng.choice(ends) + rng.choice([" ", "\n", "\x0b", "  "])
                     for _ in range(rng.randrange(12))), rng.choice(["de", "fr", None]),
             rng.choice("abcdefg")) for _ in range(300)]
    assert result(spark, rows, 6) == brute(rows, 6)


def test_spellings_of_a_term_in_one_document_count_once(spark):
    rows = [("House house, house. other", "en", s) for s in "ab"] + [("other", "en", "c")]
    assert result(spark, rows, 3) == brute(rows, 3)


def test_odd_rows(spark):
    long_chunk = "ab-" * 50_000
    rows = [(None, None, None), ("", "en", "web"), ("12 !?", "en", "book"), ("word", "en", "a"),
            (long_chunk + " word", "en", "a"), (long_chunk, "en", "b"), ("Word wörd", "en", "b"),
            ("word", "en", "a"), ("word", "en", "a"), ("lonely", "fr", "only")]
    assert result(spark, rows, 2) == brute(rows, 2)
    assert result(spark, rows, 100) == brute(rows, 100)
    assert result(spark, [], 2) == []


def test_intermediate_tables_stay_smaller_than_the_texts(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("circlestat.session.checkpoint_root", lambda _: str(tmp_path))
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(20_000)]
    # Made-up words, each spelt in several ways.
    rows = [(" ".join(rng.choice((w, w.title(), w + ",", w + ".")) for w in rng.choices(words, k=500)),
             "en", rng.choice("ab")) for _ in range(200)]
    assert result(spark, rows, 8) == brute(rows, 8)
    written = sum(f.stat().st_size for f in tmp_path.rglob("*.parquet"))
    assert written < sum(len(text) for text, *_ in rows)
