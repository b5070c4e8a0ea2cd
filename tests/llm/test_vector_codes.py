import math
import random

from mediaspend.llm import vector_codes

SCHEMA = "id long, v array<float>, kind string, key string, numbers int"


def by_hand(vectors, parts, entries, rounds):
    """Codes and errors of {id: numbers}, and the codebooks, one vector at a time."""
    width = len(next(iter(vectors.values()))) // parts
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, part: min(range(len(books[p])), key=lambda e: (far(part, books[p][e]), e))
    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for v in cut.values():
                groups.setdefault(nearest(p, v[p]), []).append(v[p])
            for e, members in groups.items():
                books[p][e] = tuple(sum(x) // len(members) for x in zip(*members))
    codes = {i: [nearest(p, v[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (codes[i], sum(far(cut[i][p], books[p][codes[i][p]]) for p in range(parts))) for i in cut}, books


def test_codes_equal_a_plain_computation(spark):
    draw = random.Random(8)
    rows = [(i, [draw.choice([draw.gauss(0, 0.01), draw.gauss(0, 3), 0.0]) for _ in range(8)]) for i in range(300)]
    rows += [(i + 300, v) for i, v in rows[:50]]  # repeated vectors
    odd = [(-1, None), (-2, [None] + [0.0] * 7), (-3, [math.nan] * 8), (-4, [math.inf] * 8), (-5, []), (-6, [1.0]), (-7, [1e30] * 8)]
    table = spark.createDataFrame([(i, v, None if i % 3 else "a", "x", 0) for i, v in rows + odd], SCHEMA).repartition(5)
    coded, books = vector_codes.compress(table, "v", "id", "kind", parts=4, entries=16, rounds=3)
    exact = {r["id"]: [math.floor(1024 * x) for x in r["v"]] for r in table.collect() if r["id"] >= 0}
    expected, expected_books = by_hand(exact, 4, 16, 3)
    assert {r["key"]: (r["codes"], r["error"]) for r in coded.collect()} == expected
    assert [[tuple(e) for e in part.tolist()] for part in books.entries] == expected_books
    assert {r["key"]: r["label"] for r in coded.collect()} == {i: None if i % 3 else "a" for i in exact}


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(1, [0.5, -0.5, 0.25], None, "x", 0)], SCHEMA)  # parts of unequal length
    coded, _ = vector_codes.compress(one, "v", "id", "kind")
    assert [tuple(r) for r in coded.collect()] == [(1, None, [0, 0, 0, 0], 0)]
    coded, books = vector_codes.compress(one.where("id > 1"), "v", "id", "kind")
    assert books is None and coded.count() == 0
