import random

from ludoframe.operators.similar_names import similar_names


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_names_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    bases = ["anna maria", "wolfgang krämer", "li", "reiner", "sid 桌遊 sackson", "abcde", "aaaaaaaaaaaa"]
    names = {*bases, ""}
    for _ in range(400):
        name = list(rng.choice(bases))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(name) + 1)
            name[at : at + rng.randrange(2)] = rng.choice(["", "a", "x", "桌"])
        names.add("".join(name))
    expected = set()
    for a in names:
        for b in names:
            if a < b and (d := distance(a, b)) <= min(2, min(len(a), len(b)) // 5):
                expected.add((a, b, d))
    rows = spark.createDataFrame([(n,) for n in [*names, *bases, None]], "name string")
    assert {tuple(r) for r in similar_names(rows).collect()} == expected and len(expected) > 200
