import hashlib
import random
import re

from pyspark.sql import functions as F

from mediaspend.llm import exact_dedup, near_duplicates


def words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefgh") for _ in range(4)) for _ in range(n)]


ODD = [
    (5, "a  b\n c"), (2, "a b c"), (9, " a b c"), (3, None), (4, ""), (7, "  "), (8, " "), (6, "A b c"),
    (10, "a b c"), (11, "a b c"), (12, "x" * 300_000), (13, "x" * 300_000), (13, "x" * 300_000),
]


def expected(rows):
    plain = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in rows]
    groups = {}
    for i, t in plain:
        groups.setdefault(t, []).append(i)
    return sorted(
        (i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in plain
    )


def test_exact_groups_match_brute_force(corpus):
    rows = ODD + [(100 + i, f"text {i % 40}") for i in range(400)]
    found = exact_dedup.exact_groups(corpus(rows), bucket_size=4)
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_colliding_keys_are_chained(corpus):
    rows = ODD + [(100 + i, f"text {i % 7}") for i in range(30)]
    for key_of in (lambda t: F.lit(3).cast("long"), lambda t: F.length(t).cast("long")):
        found = exact_dedup.exact_groups(corpus(rows), bucket_size=2, key_of=key_of)
        assert sorted(map(tuple, found.collect())) == expected(rows)


def test_buckets_split_until_they_fit(corpus):
    index = exact_dedup.build_index(corpus([(i, f"t{i}") for i in range(200)]), bucket_size=8)
    assert max(r["count"] for r in index.groupBy("depth", "bucket").count().collect()) <= 8
    assert index.count() == 200


def test_texts_are_found_through_the_directory(corpus):
    docs = corpus([(i, f"t{i % 150}") for i in range(300)])
    index = exact_dedup.build_index(docs, bucket_size=8)
    rows = docs.select("doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256"))
    whole = exact_dedup.directory(index)
    assert sorted((r["doc_id"], r["keep_id"]) for r in exact_dedup.find(rows, index, whole).collect()) == [(i, i % 150) for i in range(300)]
    lost = index.groupBy("depth", "bucket").count().orderBy("bucket").first()
    damaged = whole.withColumn("buckets", F.filter("buckets", lambda b: (b["bucket"] != lost["bucket"]) | (b["depth"] != lost["depth"])))
    assert exact_dedup.find(rows, index, damaged).count() == 300 - 2 * lost["count"]


def test_dropping_copies_keeps_one_full_row(corpus):
    docs = corpus(ODD)
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 6, 7, 9, 10, 12]
    assert exact_dedup.drop_exact_copies(docs.limit(0)).count() == 0


def similarity(a, b):
    grams = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in (a.split(), b.split())]
    return len(grams[0] & grams[1]) / max(1, len(grams[0] | grams[1]))


def near_rows():
    draw, rows = random.Random(3), []
    for group in range(12):
        base = words(group, 80)
        for _ in range(group + 1):
            copy = list(base)
            for _ in range(draw.randint(0, 2)):
                copy[draw.randrange(80)] = "new" + str(draw.random())
            rows.append((len(rows) * 3, " ".join(copy)))
    odd = [(900, None), (901, ""), (902, "one two"), (903, "one  two"), (904, "two one"), (905, "solo"), (906, " ")]
    return rows + odd + [(907, " ".join(words(0, 80)) + "\n")]


def check_near(corpus):
    rows = near_rows()
    text = {i: t or "" for i, t in rows}
    linked = {i: {j for j in text if j != i and text[i].split() and similarity(text[i], text[j]) >= 0.8} for i in text}
    smallest = {i: i for i in text}
    for _ in text:
        smallest = {i: min([smallest[i], *(smallest[j] for j in linked[i])]) for i in text}
    found = near_duplicates.near_duplicates(corpus(rows)).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in found} == {
        i: (smallest[i], len(linked[i])) for i in text
    }


def test_near_duplicates_match_brute_force(corpus):
    check_near(corpus)


def test_groups_dealt_out_in_blocks_lose_no_link(corpus, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    check_near(corpus)


def test_one_document_of_each_class_stays(corpus):
    docs = corpus(near_rows() + [(None, "no id")])
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    left = [r["doc_id"] for r in kept.collect()]
    assert None in left and len(left) == len(set(left)) and {900, 901, 902, 904, 905, 906} <= set(left)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    needed = near_duplicates.least_agreements()
    assert needed == sorted(needed) and needed[-1] < 0.8 * near_duplicates.VALUES
    assert needed[-1] > 0.5 * near_duplicates.VALUES
