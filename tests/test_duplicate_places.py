import random

from circlestat.operators.duplicates import LEAST_LENGTH, MOST_EDITS, duplicate_places, pair_quality

LISTINGS = "business_id string, full_address string, categories string"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute(rows):
    pairs = set()
    for i, (a, x, c) in enumerate(rows):
        for b, y, d in rows[:i]:
            if x and y and x.strip(" ") and y.strip(" ") and c == d:
                edits = MOST_EDITS if min(len(x), len(y)) >= LEAST_LENGTH else 0
                if distance(x.lower(), y.lower()) <= edits:
                    pairs.add((min(a, b), max(a, b)))
    return pairs


def test_pairs_equal_comparing_all(spark):
    """Addresses made up from few letters, with up to five random edits each."""
    rng = random.Random(5)
    rows = []
    for place in range(40):
        address = "".join(rng.choice("ab1 é") for _ in range(rng.choice([1, 3, 8, 9, 10, 13, 30, 400])))
        for copy in range(4):
            text = list(address)
            for _ in range(rng.randrange(6)):
                at = rng.randrange(len(text) + 1)
                text[at:at + rng.randrange(2)] = rng.choice(["", "b", "x"])
            rows.append((f"p{place}-{copy}", "".join(text).upper() if copy % 2 else "".join(text),
                         rng.choice(["List()", "List()", None])))
    rows += [("n1", None, None), ("n2", None, None), ("e1", "", None), ("e2", "  ", None)]
    got = [tuple(r) for r in duplicate_places(spark.createDataFrame(rows, LISTINGS)).collect()]
    assert len(got) == len(set(got)) > 40
    assert set(got) == brute(rows)


def test_no_listings(spark):
    assert duplicate_places(spark.createDataFrame([], LISTINGS)).count() == 0


def test_pair_quality(spark):
    def pairs(*names):
        return spark.createDataFrame([tuple(n) for n in names], "business_a string, business_b string")

    assert tuple(pair_quality(pairs("ab", "cd", "ef", "gh"), pairs("ab", "xy")).first()) == (0.5, 0.75)
    assert tuple(pair_quality(pairs(), pairs("ab")).first()) == (0.0, None)
