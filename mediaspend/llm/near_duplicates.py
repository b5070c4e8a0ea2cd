"""Near-duplicate documents by the Jaccard similarity of their word 5-grams.

Words are runs of anything but ASCII white space. Two texts are linked when
their sets of 5-grams have a similarity of at least ``THRESHOLD``; a shorter text
has one gram, all its words. Linked texts, directly or through others, form a
class.

1. Equal word sequences become one text that remembers its number of copies.
2. Texts that agree in a whole band of MinHash values are candidates. At the
   threshold, a link is missed once in about 20 million pairs.
3. MinHash values are compared in small steps. A pair goes as soon as the
   posterior probability that it reaches the threshold, given its agreements so
   far and a uniform prior, is below ``TOLERANCE``.
4. The remaining pairs are verified on the 5-grams themselves.

A band value that many texts share is dealt out in blocks of at most about
``BLOCK`` texts, and each pair of blocks is one group. Groups return a count per
text and a forest of edges, so that rows grow with the texts and not with the
pairs, and no link is left out. Texts without words are linked to nothing.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaspend.llm.corpus import map_batches, texts
from mediaspend.session import stored

GRAM = 5
THRESHOLD = 0.8
TOLERANCE = 1e-9
BANDS, ROWS = 32, 4
VALUES = BANDS * ROWS
STEP = 16
BLOCK = 512
FILTER_BITS = 1 << 24

_MIX = np.uint64(0x9E3779B97F4A7C15)
_GROUP = ["band", "key", "low", "high"]


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def gram_hashes(tokens: list[bytes]) -> np.ndarray:
    """The 64-bit hashes of a text's word 5-grams, in order."""
    from xxhash import xxh3_64_intdigest

    hashed = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    size = min(GRAM, len(hashed))
    n = len(hashed) - size + 1 if size else 0
    mixed = hashed[:n].copy()
    for i in range(1, size):
        mixed = mixed * _MIX + hashed[i : n + i]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX
    return mixed ^ (mixed >> np.uint64(29))


def band_values(grams: np.ndarray) -> np.ndarray:
    """128 MinHash values of 16 bits, four to each of the 32 band values."""
    draw = np.random.default_rng(5)
    factor = draw.integers(0, 2**31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shift = draw.integers(0, 2**32, VALUES, dtype=np.uint32)
    low = (grams >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 1024):
        hashed = (low[at : at + 1024] ^ shift) * factor
        hashed ^= hashed >> np.uint32(15)
        np.minimum(least, (hashed * np.uint32(0x2C1B3C6D)).min(0), out=least)
    return (least * np.uint32(0x85EBCA6B) >> np.uint32(16)).astype("<u2").view("<i8")


def least_agreements(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """For each step, how many of the values so far must agree for a pair to
    stay. With ``m`` of ``n`` in agreement and a uniform prior, the similarity is
    above ``t`` with the probability that ``n + 1`` draws of chance ``t`` hit at
    most ``m`` times."""
    needed = []
    for n in range(STEP, VALUES + 1, STEP):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return needed


def _groups(batches: Iterator[dict], enough: int = 20_000) -> Iterator[dict]:
    """Batches of a sorted stream, cut only between groups."""
    held: dict | None = None
    for batch in batches:
        if not batch["key"]:
            continue
        held = {k: held[k] + v for k, v in batch.items()} if held else batch
        n = len(held["key"])
        if n < enough:
            continue
        last = tuple(held[g][-1] for g in _GROUP)
        cut = n - 1
        while cut and tuple(held[g][cut - 1] for g in _GROUP) == last:
            cut -= 1
        if cut:
            yield {k: v[:cut] for k, v in held.items()}
            held = {k: v[cut:] for k, v in held.items()}
    if held:
        yield held


def _survivors(batches: Iterator[dict]) -> Iterator[dict]:
    """Candidate pairs of each group that outlast the pruning: a row for each
    text in such a pair, with its partners of a higher id."""
    needed = least_agreements()
    for rows in _groups(batches):
        n = len(rows["id"])
        group = np.zeros(n, np.int64)
        group[1:] = np.cumsum(
            [any(rows[g][i] != rows[g][i - 1] for g in _GROUP) for i in range(1, n)]
        )
        bands = np.array(rows["bands"], np.int64).reshape(n, BANDS)
        values = bands.astype("<i8").view("<u2")
        band, block = np.array(rows["band"]), np.array(rows["block"])
        across = np.array(rows["low"]) != np.array(rows["high"])
        partners: dict[int, list[int]] = {}
        for distance in range(1, n):
            a = np.flatnonzero(group[distance:] == group[:-distance])
            if not len(a):
                break
            b = a + distance
            new = ~across[a] | (block[a] != block[b])
            a, b = a[new], b[new]
            # Texts that meet in several bands are compared in the first one only.
            first = (bands[a] == bands[b]).argmax(1) == band[a]
            a, b = a[first], b[first]
            agreed = np.zeros(len(a), np.int64)
            for step, least in enumerate(needed):
                part = slice(step * STEP, (step + 1) * STEP)
                agreed += (values[a, part] == values[b, part]).sum(1)
                stay = agreed >= least
                a, b, agreed = a[stay], b[stay], agreed[stay]
            for i, j in zip(a.tolist(), b.tolist()):
                partners.setdefault(i, []).append(rows["id"][j])
                partners.setdefault(j, [])
        some = sorted(partners)
        yield {c: [rows[c][i] for i in some] for c in (*_GROUP, "id", "copies")} | {
            "partners": [partners[i] for i in some]
        }


def _links(ids: list[int], copies: list[int], partners: list[list[int]], sets: list[np.ndarray]) -> dict:
    """Exact links of one group: per text its linked texts and documents, and
    the smallest id that it hangs together with."""
    n = len(ids)
    place = {d: i for i, d in enumerate(ids)}
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column = np.cumsum(shared) - 1
    keep = shared[gram]
    owner, gram = owner[keep], column[gram[keep]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    common = np.zeros((n, n), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        lo, hi = np.searchsorted(gram, (start, start + 4096))
        part = np.zeros((n, min(4096, int(shared.sum()) - start)), np.float32)
        part[owner[lo:hi], gram[lo:hi] - start] = 1
        common += part @ part.T
    size = np.array([len(s) for s in sets])
    linked = np.zeros((n, n), bool)
    for i, others in enumerate(partners):
        linked[i, [place[o] for o in others if o in place]] = True
    linked |= linked.T
    linked &= common >= THRESHOLD * (size[:, None] + size[None, :] - common) - 1e-3
    root = np.array(ids)
    while True:
        lower = np.where(linked, root[None, :], root[:, None]).min(1, initial=np.iinfo(np.int64).max)
        lower = np.minimum(lower, root)
        if (lower == root).all():
            break
        root = lower
    return {"id": ids, "texts": linked.sum(1), "documents": linked @ np.array(copies), "root": root}


def _verified(batches: Iterator[dict]) -> Iterator[dict]:
    for rows in _groups(batches, 2_000):
        n = len(rows["id"])
        keys = list(zip(*(rows[g] for g in _GROUP)))
        starts = [0, *(i for i in range(1, n) if keys[i] != keys[i - 1]), n]
        found: dict[str, list] = {"id": [], "texts": [], "documents": [], "root": []}
        for lo, hi in zip(starts, starts[1:]):
            one = {rows["id"][i]: i for i in range(lo, hi)}  # a repeated id counts once
            at = list(one.values())
            out = _links(
                list(one), [rows["copies"][i] for i in at], [rows["partners"][i] for i in at],
                [np.unique(gram_hashes(words(rows["text"][i]))) for i in at],
            )
            for k, v in out.items():
                found[k].extend(v)
        yield found


def components(edges: DataFrame) -> DataFrame:
    """``id`` and the smallest id (``root``) of its component, for each id with
    an edge (``id``, ``root``), by alternating stars. Each round hangs nodes
    closer to their smallest neighbour and is written to the shared folder."""

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first())

    now = stored(edges.where("id <> root").select(
        F.greatest("id", "root").alias("id"), F.least("id", "root").alias("root")).distinct(), "near_duplicates/edges")
    before, after = None, state(now)
    while before != after:
        both = now.unionByName(now.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.least(F.min("root"), F.first("id")).alias("least"))
        large = both.join(least, "id").where("root > id").select(F.col("root").alias("id"), F.col("least").alias("root"))
        large = large.distinct()
        least = large.groupBy("id").agg(F.min("root").alias("least"))
        hung = large.join(least, "id").where("root <> least").select(F.col("root").alias("id"), F.col("least").alias("root"))
        now = stored(hung.unionByName(least.withColumnRenamed("least", "root")).distinct(), "near_duplicates/edges")
        before, after = after, state(now)
    return now


def _maybe_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``id`` may be in ``ids``: all that are, and few
    others while ``ids`` is small. The ids are marked in a field of
    ``FILTER_BITS`` bits, which every task gets; its size does not grow."""
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    word, place = F.shiftright(bit, 6), (bit % 64).cast("int")
    marks = ids.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place)).alias("bits"))
    marked = docs.join(F.broadcast(marks), word == F.col("word"))
    return marked.where(F.call_function("getbit", F.col("bits"), place) == 1).select(*docs.columns)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id`` (the smallest id of
    its class, its own if it is alone), ``n_links`` (other documents linked to
    it, copies included) and ``n_linked_texts`` (different texts among them)."""

    def features(batches):
        from xxhash import xxh3_128_digest

        for b in batches:
            tokens = [words(t) for t in b["text"]]
            yield {
                "doc_id": b["doc_id"],
                "print": [xxh3_128_digest(b" ".join(t)) if t else None for t in tokens],
                "bands": [band_values(gram_hashes(t)) if t else None for t in tokens],
            }

    all_docs = stored(
        map_batches(texts(docs), features, "doc_id long, print binary, bands array<long>"), "near_duplicates/features"
    )
    distinct = stored(
        all_docs.where("print IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("print")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.any_value("bands").alias("bands")),
        "near_duplicates/texts",
    )
    members = distinct.select("id", F.posexplode("bands").alias("band", "key"))
    meeting = members.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    met = (
        members.join(meeting, ["band", "key"])
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("band", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "block", "id")
    )
    candidates = met.join(distinct.select("id", "copies", "bands"), "id").repartition(*_GROUP)
    pairs = stored(
        map_batches(
            candidates.sortWithinPartitions(*_GROUP, "id"), _survivors,
            "band int, key long, low int, high int, id long, copies long, partners array<long>",
        ),
        "near_duplicates/pairs",
    )
    candidates = _maybe_in(texts(docs).withColumnRenamed("doc_id", "id"), pairs.select("id"))
    whole = pairs.join(candidates, "id").repartition(*_GROUP)
    links = stored(
        map_batches(
            whole.sortWithinPartitions(*_GROUP, "id"), _verified, "id long, texts long, documents long, root long"
        ),
        "near_duplicates/links",
    )
    counts = links.groupBy("id").agg(F.sum("texts").alias("texts"), F.sum("documents").alias("documents"))
    classes = components(links.select("id", "root"))
    of_text = distinct.select("print", "id", "copies").join(counts, "id", "left").join(classes, "id", "left")
    zero = F.lit(0).cast("long")
    return (
        all_docs.select("doc_id", "print")
        .join(of_text, "print", "left")
        .select(
            "doc_id",
            F.coalesce("root", "id", "doc_id").alias("class_id"),
            (F.coalesce(F.col("copies") - 1, zero) + F.coalesce("documents", zero)).alias("n_links"),
            F.coalesce("texts", zero).alias("n_linked_texts"),
        )
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of the smallest id in each class, and all its
    columns. Documents without an id stay."""
    dropped = near_duplicates(docs).where("doc_id <> class_id").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
