from circlestat.llm.repeated_spans import later_copies, without_repeated_spans

OWN = [f"Own{i} text number {i} says only this. It ends here with {i * 7} things." for i in range(9)]


def cut(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, key string, row int")
    return sorted(((r.doc_id, r.text) for r in without_repeated_spans(df).collect()),
                  key=str)


def passage(rng, words=60):
    # Random words made up for the test, in sentences of one to fifteen words.
    out = []
    while len(out) < words:
        out += [f"aé{rng.randrange(10**6)}" for _ in range(rng.randrange(1, 16))]
        out[-1] += rng.choice([".", "!", ".\n", "?"])
    return " ".join(out).strip()


def test_passages_stay_only_where_first_met(spark, rng):
    for _ in range(3):
        p, q = passage(rng), passage(rng)
        rows = [(1, f"{OWN[0]} {p} {OWN[1]}"), (2, f"{OWN[2]}\n{p.replace("a", "A")}\n{OWN[3]}"),
                (3, f"{q} {OWN[4]} {q} {OWN[5]}"), (4, q), (5, OWN[6])]
        got = cut(spark, [(i, t, None, 0) for i, t in rows])
        assert got == [(1, rows[0][1]), (2, f"{OWN[2]}\n{OWN[3]}"),
                       (3, f"{q} {OWN[4]} {OWN[5]}"), (4, ""), (5, OWN[6])]


def test_one_long_sentence_is_found(spark):
    p = " ".join(f"w{i}" for i in range(51))
    got = cut(spark, [(1, f"{OWN[0]} {p}", "", 0), (2, f"{OWN[1]} {p}", "", 0)])
    assert len(got[1][1].split()) <= len(OWN[1].split()) + 3


def test_odd_rows(spark, rng):
    p = passage(rng, 3000)
    rows = [(1, None), (2, ""), (3, "Short. Text."), (4, "Short. Text."), (6, p), (6, p),
            (None, p), (8, " \n ")]
    got = cut(spark, [(i, t, None, 0) for i, t in rows])
    assert got == sorted([(1, None), (2, ""), (3, "Short. Text."), (4, "Short. Text."), (6, p),
                          (6, p), (None, ""), (8, " \n ")], key=str)
    assert cut(spark, []) == []


def test_common_runs_give_the_same_copies_as_rare_ones(spark):
    # Run 7 is in every document, run 8 in two, run 9 in one.
    rows = [(7, i, 100 + i, 5, 9) for i in range(40)] + [
        (8, 3, 103, 20, 30), (8, 1, 101, 40, 50), (8, 1, 101, 60, 70), (9, 2, 102, 0, 4)]
    runs = spark.createDataFrame(rows, "run long, id long, key long, start long, stop long")
    expected = sorted([(100 + i, 5 << 32 | 9) for i in range(1, 40)]
                      + [(103, 20 << 32 | 30), (101, 60 << 32 | 70)])
    for hot_share in (1, 4, 1000):  # no run is common, only run 7 is, all are
        assert sorted(map(tuple, later_copies(runs, hot_share).collect())) == expected
