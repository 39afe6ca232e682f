from collections import Counter, defaultdict

from circlestat.llm.packing import best_fit, pack_documents
from circlestat.llm.queries import packed_documents


def plain_best_fit(sizes, sources, copies, capacity, per_source):
    """Look at every sequence for every piece."""
    bins, chosen = [], []
    for item in zip(sizes, sources, copies):
        fits = [(capacity - sum(x[0] for x in held), i) for i, held in enumerate(bins)
                if sum(x[0] for x in held) + item[0] <= capacity
                and sum(x[1] == item[1] for x in held) < per_source
                and all(x[2] != item[2] for x in held)]
        at = min(fits)[1] if fits else len(bins)
        if not fits:
            bins.append([])
        bins[at].append(item)
        chosen.append(at)
    return chosen


def test_best_fit_matches_a_full_search(rng):
    for _ in range(60):
        sizes = sorted((rng.randrange(1, 60) for _ in range(rng.randrange(90))), reverse=True)
        rest = [rng.choices("aaabc", k=len(sizes)), rng.choices(range(30), k=len(sizes)), 60, 2]
        assert best_fit(sizes, *rest) == plain_best_fit(sizes, *rest)


def test_every_word_is_packed_once_without_conflicts(spark, rng):
    rows = [(i, " ".join(["w", str(i % 50)] * rng.randrange(0, 300)), rng.choice("aab"), "x")
            for i in range(900)] + [(9000, None, None, None), (None, "long " * 9000, None, None)]
    rows += [(5, rows[5][1], "a", "")] * 30
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, start string")
    got = pack_documents(df).collect()
    words = Counter()
    for i, text, *_ in rows:
        words[i] += len((text or "").split())
    packed, bins = Counter(), defaultdict(list)
    for r in got:
        packed[r.doc_id] += r.n_words
        if r.sequence_id is not None:
            bins[r.sequence_id].append(r)
    assert packed == words
    source = {r[0]: r[2] for r in rows}
    for held in bins.values():
        held.sort(key=lambda r: r.start)
        assert [r.start for r in held] == [sum(x.n_words for x in held[:i]) for i in range(len(held))]
        assert sum(r.n_words for r in held) <= 2048
        assert max(Counter(source[r.doc_id] for r in held).values()) <= 2
        assert len({r.doc_id for r in held}) == len(held)
    assert {r.doc_id for r in got if r.sequence_id is None} >= {9000}


def test_near_copies_lie_in_different_sequences(spark, tmp_path):
    """Copies that differ in a word, in case or in a space."""
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words), " ".join(words).upper(), "  ".join(words), " ".join(words[:-1] + ["x"])]
    rows = [(i, text, str(i)) for i, text in enumerate(texts)] + [(9, "some other text", "9")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.sequence_id for r in packed_documents(spark, str(tmp_path)).collect()}
    assert len(got) == 5 and len({got[i] for i in range(4)}) == 4


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert pack_documents(df).collect() == []
