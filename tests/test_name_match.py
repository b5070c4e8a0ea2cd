"""Matched names against a comparison of all pairs."""

import random

from mediaspend.operators.name_match import match_names


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(left, right):
    def only(name, others):
        near = sorted((distance(name, o), o) for o in others)
        return near[0] if near and (len(near) == 1 or near[0][0] < near[1][0]) else (None, None)

    found = {}
    for name in left:
        d, other = only(name, right)
        good = d is not None and only(other, left)[1] == name and 2 * d <= max(len(name), len(other))
        found[name] = (other, d) if good else (None, None)
    return found


def check(spark, left, right):
    frames = [spark.createDataFrame([(n,) for n in names], "name string") for names in (left, right)]
    got = match_names(*frames).collect()
    want = expected({n for n in left if n is not None}, {n for n in right if n is not None})
    assert len(got) == len(want) and {r["name"]: (r["other"], r["distance"]) for r in got} == want


def test_misspelled_names_match_as_by_all_pairs(spark):
    draw = random.Random(4)
    names = ["".join(draw.choice("abcdefgh ") for _ in range(draw.randint(6, 24))) + " network" for _ in range(120)]

    def misspelled(name):
        letters = list(name)
        for _ in range(draw.randint(0, 7)):
            letters[draw.randrange(len(letters))] = draw.choice(["", "x", "ab"])
        return "".join(letters)

    check(spark, [*names, None, names[0]], [misspelled(n) for n in names[20:]] + ["zzz", None])


def test_short_and_odd_names_match_as_by_all_pairs(spark):
    draw = random.Random(5)
    for _ in range(3):
        left, right = ([*{"".join(draw.choice("abcé") for _ in range(draw.randint(0, 5))) for _ in range(12)}] for _ in "lr")
        check(spark, left, right)
    check(spark, ["", "abcde"], ["", "abcdefghij", "xyz"])  # "xyz" is as near to "abcde" as the longer name
    check(spark, ["a"], [])
    check(spark, [], ["a"])
