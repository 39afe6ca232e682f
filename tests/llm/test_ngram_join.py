from circlestat.llm.ngram_join import near_copy_groups
from tests.llm.brute import groups, shingles


def jaccard_linked(texts):
    sets = {i: shingles(t) for i, t in texts.items()}

    def linked(a, b):
        both = len(sets[a] & sets[b])
        return both > 0 and 100 * both >= 80 * len(sets[a] | sets[b])

    return linked


def edited(rng, words, share):
    return " ".join(w if rng.random() > share else f"x{rng.randrange(10 ** 6)}" for w in words)


def result(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string, a int")
    return near_copy_groups(df).collect()


def test_groups_match_all_pairs(spark, rng):
    vocabulary = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    texts, i = {}, 100
    for size in (3, 9, 30, 60, 200):
        for copies in (1, 2, 12, 40):
            words = rng.choices(vocabulary, k=size)
            for _ in range(copies):
                texts[i] = edited(rng, words, rng.choice([0, 0.01, 0.02, 0.03]))
                i += 1
    for k in range(40):  # texts that share a passage but little else
        texts[i + k] = passage + " " + " ".join(rng.choices(vocabulary, k=rng.randrange(30)))
    want = groups(texts, jaccard_linked(texts))
    rows = [(d, t, "clash", 1) for d, t in texts.items()]
    rng.shuffle(rows)
    got = result(spark, rows)
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.n_shingles for r in got} == {d: len(shingles(t)) for d, t in texts.items()}


def test_odd_rows(spark):
    long_text = " ".join(f"t{i}" for i in range(50_000))
    rows = [(1, None, None, 1), (2, "", None, 1), (3, " \n\t ", None, 1), (4, "One two", None, 1),
            (5, "one  TWO\n", None, 1), (5, "one  TWO\n", None, 1), (7, long_text, None, 1),
            (6, long_text + " end", None, 1), (8, "É a", None, 1), (9, "é a", None, 1),
            (None, "one two", None, 1)]
    got = sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in result(spark, rows))
    assert got == sorted([
        ("1", 0, 1), ("2", 0, 2), ("3", 0, 3), ("4", 1, 4), ("5", 1, 4), ("5", 1, 4),
        ("None", 1, 4), ("6", 49_997, 6), ("7", 49_996, 6), ("8", 1, 8), ("9", 1, 9)])


def test_no_rows(spark):
    assert result(spark, []) == []
