"""Language-model scores by prediction by partial matching (PPM).

A text is its words (ASCII capitals lowered, cut at ASCII white space), each
closed by a blank, and one end mark. The model predicts it byte by byte from the
``ORDER`` bytes before, which reach into earlier words. A context that has not
seen a byte escapes to the next shorter one (method C), where the bytes that the
longer one had seen are excluded. A byte's probability follows from it and the
bytes before it alone, so each distinct sequence of these is scored once:

1. Every sequence in the corpus is counted over the training documents. Their
   ends are the shorter contexts, so all counts together are the context trie.
2. The trie is dealt out by the last bytes of its contexts. A part holds every
   context that its sequences can escape to, and scores them.
3. The most frequent sequences, ``COMMON`` at most, go to every task, which adds
   them up on the spot. The others meet their scores in a join. Nothing is left
   out of the model, however large the corpus is.

The same passes give a base score from smoothed word frequencies. Null and empty
texts have the end mark alone. Without training documents every byte is equally
likely, and the base score follows from zero counts.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaspend.llm.corpus import map_batches, texts
from mediaspend.session import stored

ORDER = 5
SHARED = 2  # last bytes of a context that tell its part of the trie; shorter contexts go to all parts
COMMON = 1_000_000
COMMON_WORDS = 100_000
NODES_PER_TASK = 2_000_000
BYTES_AT_ONCE = 1 << 20
DOCUMENTS_AT_ONCE = 500
END = b"\n"  # never inside a word
ALPHABET = 256


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def blocks(documents: Iterable[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The sequences of documents, given as words, in blocks of about equal size.

    A sequence is a byte and the ``ORDER`` bytes before it as one number. Each
    block has an array of these, the documents in it by number, and where the
    sequences of each start and end. Between them lie some that belong to none.
    """
    held: list[tuple[int, bytes]] = []
    size = 0
    for i, tokens in enumerate(documents):
        data = b" " * ORDER + b"".join([w + b" " for w in tokens]) + END
        for start in range(0, len(data) - ORDER, BYTES_AT_ONCE):
            held.append((i, data[start : start + BYTES_AT_ONCE + ORDER]))
            size += len(held[-1][1])
            if size >= BYTES_AT_ONCE:
                yield _block(held)
                held, size = [], 0
    if held:
        yield _block(held)


def _block(held: list[tuple[int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(part for _, part in held), np.uint8)
    grams = np.zeros(len(data) - ORDER, np.int64)
    for at in range(ORDER + 1):
        grams <<= 8
        grams |= data[at : at + len(grams)]
    ends = np.cumsum([len(part) for _, part in held])
    return grams, np.array([i for i, _ in held]), np.concatenate(([0], ends[:-1])), ends - ORDER


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


@dataclass(frozen=True)
class Level:
    """The contexts of one length: what followed them, and how often."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    distinct: np.ndarray
    shorter: np.ndarray  # count of the same followers after the context without its first byte


class Trie:
    """The contexts of 0 to ``ORDER`` bytes. ``nodes`` gives for each length the
    grams (context and follower as one number) and their counts; the suffix of
    every gram must be a gram of the next shorter length."""

    def __init__(self, nodes: list[tuple[np.ndarray, np.ndarray]]):
        self.levels: list[Level] = []
        for length, (grams, counts) in enumerate(nodes):
            order = np.argsort(grams)
            grams, counts = grams[order], counts[order]
            contexts, first, distinct = np.unique(grams >> 8, return_index=True, return_counts=True)
            shorter = np.zeros(len(contexts), np.int64)
            if length and len(grams):
                below = self.levels[-1]
                suffix = below.counts[_find(below.grams, grams & ((1 << 8 * length) - 1))]
                shorter = np.add.reduceat(suffix, first)
            total = np.add.reduceat(counts, first) if len(grams) else shorter
            self.levels.append(Level(grams, counts, contexts, total, distinct, shorter))

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """The log10 probability of each gram's last byte after the others."""
        out = np.zeros(len(grams))
        open_ = np.arange(len(grams))
        gone, gone_kinds = np.zeros(len(grams), np.int64), np.zeros(len(grams), np.int64)
        for length in range(len(self.levels) - 1, -1, -1):
            level = self.levels[length]
            key = grams[open_] & ((1 << 8 * (length + 1)) - 1)
            context = _find(level.contexts, key >> 8)
            known = context >= 0
            total = np.where(known, level.total[context] - gone, 0) if len(level.total) else gone * 0
            kinds = np.where(known, level.distinct[context] - gone_kinds, 0) if len(level.total) else gone * 0
            node = _find(level.grams, key)
            hit = node >= 0
            if hit.any():
                out[open_[hit]] += np.log10(level.counts[node[hit]] / (total[hit] + kinds[hit]))
            escape = ~hit & (kinds > 0)
            out[open_[escape]] += np.log10(kinds[escape] / (total[escape] + kinds[escape]))
            if len(level.total):
                gone = np.where(known, level.shorter[context], 0)
                gone_kinds = np.where(known, level.distinct[context], 0)
            open_, gone, gone_kinds = open_[~hit], gone[~hit], gone_kinds[~hit]
        out[open_] -= np.log10(np.maximum(1, ALPHABET - gone_kinds))
        return out


class Lookup:
    """Values of numbers by open addressing, so that most are found at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, (2 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.zeros(1 << self.bits, np.float64)
        at = self._first(keys)
        while len(keys):
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[free]  # of several for one place, the last stays
            placed = self.keys[at] == keys
            self.values[at[placed]] = values[placed]
            keys, values, at = keys[~placed], values[~placed], (at[~placed] + 1) & (len(self.keys) - 1)

    def _first(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, 0 for unknown ones, and the places of these."""
        at = self._first(keys)
        there = self.keys[at]
        found = np.where(there == keys, self.values[at], 0.0)
        rest = np.flatnonzero((there != keys) & (there >= 0))
        unknown = [np.flatnonzero(there < 0)]
        at = at[rest]
        while len(rest):
            at = (at + 1) & (len(self.keys) - 1)
            there = self.keys[at]
            hit = there == keys[rest]
            found[rest[hit]] = self.values[at[hit]]
            unknown.append(rest[there < 0])
            more = ~hit & (there >= 0)
            rest, at = rest[more], at[more]
        return found, np.concatenate(unknown)


def word_counts(docs: DataFrame, training: Column) -> DataFrame:
    """Every word of ``docs`` with its number of uses in training documents."""

    def step(batches):
        taught: Counter[bytes] = Counter()
        others: set[bytes] = set()

        def flush():
            others.difference_update(taught)
            rows = {"word": [*taught, *others], "n": [*taught.values(), *repeat(0, len(others))]}
            taught.clear()
            others.clear()
            return rows

        for b in batches:
            for text, teaches in zip(b["text"], b["training"]):
                if teaches:
                    taught.update(words(text))
                    taught[END] += 1
                else:
                    others.update(words(text))
                    others.add(END)
                if len(taught) + len(others) > 400_000:
                    yield flush()
        yield flush()

    marked = docs.select(F.col("text").cast("string"), training.alias("training"))
    return map_batches(marked, step, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def gram_counts(docs: DataFrame, training: Column) -> DataFrame:
    """Every sequence in ``docs`` with its number of uses in training documents."""

    def step(batches):
        held = [(np.empty(0, np.int64), np.empty(0, np.int64))]

        def merged():
            grams, n = (np.concatenate(x) for x in zip(*held))
            kinds, place = np.unique(grams, return_inverse=True)
            return kinds, np.bincount(place, n, len(kinds)).astype(np.int64)

        for b in batches:
            teaches = np.array(b["training"], bool)
            for grams, document, start, end in blocks(map(words, b["text"])):
                for taught in (True, False):
                    own = np.concatenate([grams[s:e] for i, s, e in zip(document, start, end) if teaches[i] == taught] or [grams[:0]])
                    kinds, n = np.unique(own, return_counts=True)
                    held.append((kinds, n * taught))
                if sum(len(kinds) for kinds, _ in held) > NODES_PER_TASK:
                    held = [merged()]
                    if len(held[0][0]) > NODES_PER_TASK // 2:
                        yield dict(zip(("gram", "n"), held.pop()))
                        held = [(grams[:0], grams[:0])]
        yield dict(zip(("gram", "n"), merged()))

    marked = docs.select(F.col("text").cast("string"), F.coalesce(training, F.lit(False)).alias("training"))
    return map_batches(marked, step, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def gram_scores(counts: DataFrame) -> DataFrame:
    """``gram``, ``n`` and ``ppm``, its last byte's log10 probability, for every
    sequence in ``counts`` (``gram``, ``n``), which are also what the model learns from."""
    counts = stored(counts, "ppm/grams")
    ends = F.array(*[
        F.struct(F.lit(k).alias("length"), F.col("gram").bitwiseAND(F.lit((1 << 8 * (k + 1)) - 1)).alias("gram"))
        for k in range(ORDER)
    ])
    shorter = counts.where("n > 0").select("n", F.explode(ends).alias("g")).groupBy("g.length", "g.gram").agg(F.sum("n").alias("n"))
    nodes = stored(counts.select(F.lit(ORDER).alias("length"), "gram", "n").unionByName(shorter), "ppm/nodes")
    top = nodes.where(F.col("length") < SHARED).toArrow()  # 256 + 256 * 256 rows at most
    top_length, top_gram, top_n = (top[c].to_numpy() for c in ("length", "gram", "n"))

    def step(batches):
        parts = [[c.to_numpy() for c in b.columns] for b in batches]
        if not parts:
            return
        length, gram, n = (np.concatenate(x) for x in zip(*parts))
        levels = [(top_gram[top_length == k], top_n[top_length == k]) for k in range(SHARED)]
        levels += [(gram[own], n[own]) for k in range(SHARED, ORDER + 1) for own in [(length == k) & (n > 0)]]
        asked = length == ORDER
        gram, n = gram[asked], n[asked]
        ppm = Trie(levels).log10(gram)
        for at in range(0, len(gram), 100_000):
            rows = slice(at, at + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(x[rows]) for x in (gram, n, ppm)], ["gram", "n", "ppm"])

    context_end = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    tasks = 1 + nodes.count() // NODES_PER_TASK
    dealt = nodes.where(F.col("length") >= SHARED).repartition(max(tasks, 32), context_end)
    return stored(dealt.mapInArrow(step, "gram long, n long, ppm double"), "ppm/scores")


def most_frequent(counted: DataFrame, most: int) -> DataFrame:
    """The rows of ``counted`` with the highest ``n``: all from some power of two
    on, ``most`` at most."""
    size = F.floor(F.log2(F.col("n") + 1)).cast("int").alias("size")
    by_size = {r["size"]: r["count"] for r in counted.groupBy(size).count().collect()}  # 64 rows at most
    least = 0
    while sum(n for s, n in by_size.items() if s >= least) > most:
        least += 1
    return counted.where(F.floor(F.log2(F.col("n") + 1)) >= least)


def score(
    docs: DataFrame, training: Column, common_words: int = COMMON_WORDS, common: int = COMMON
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``n_known`` (seen in
    training), ``train_tokens``, ``base_score`` and ``score``, the log10
    probabilities of the text by word frequency and by PPM."""
    spark = docs.sparkSession
    counts = stored(word_counts(docs, training), "ppm/words")
    seen = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    n_tokens, n_words = int(seen[0]), int(seen[1])
    scores = gram_scores(gram_counts(docs, training))

    # The most frequent words and sequences, a bounded number of them, are known to every task.
    top = counts.orderBy(F.desc("n"), "word").limit(common_words).toArrow()
    number = {w: i for i, w in enumerate(top["word"].to_pylist())}
    top_grams = most_frequent(scores, common).toArrow()
    known_to_all = spark.sparkContext.broadcast((number, top["n"].to_numpy(), top_grams["gram"].to_numpy(), top_grams["ppm"].to_numpy()))
    smooth = n_tokens + 0.5 * (n_words + 1)

    def add_up(batches):
        number, uses, grams, values = known_to_all.value
        lookup = Lookup(grams, values)
        base = np.log10((uses + 0.5) / smooth)
        known = (uses > 0).astype(np.int64)
        row = TaskContext.get().partitionId() << 33
        for b in batches:
            for first in range(0, len(b["text"]), DOCUMENTS_AT_ONCE):
                own = slice(first, first + DOCUMENTS_AT_ONCE)
                yield add_up_some(b["doc_id"][own], b["text"][own], row, number, known, base, lookup)
                row += len(b["text"][own])

    def add_up_some(ids, some_texts, row, number, known, base, lookup):
        out: dict[str, list] = {c: [] for c in ("tokens", "known", "base", "rare")}

        def read():
            for text in some_texts:
                split = words(text)
                tokens = [*split, END]
                at = np.fromiter(map(number.get, tokens, repeat(-1)), np.int64, len(tokens))
                rare = Counter(tokens[i] for i in np.flatnonzero(at < 0))
                at = at[at >= 0]
                for column, value in zip(out.values(), (len(tokens), known[at].sum(), base[at].sum(), list(rare.items()))):
                    column.append(value)
                yield split

        ppm = np.zeros(len(ids))
        rare_grams: list[Counter] = [Counter() for _ in ids]
        for grams, document, start, end in blocks(read()):
            found, unknown = lookup.find(grams)
            edges = np.append(np.column_stack((start, end)).ravel(), len(found))
            np.add.at(ppm, document, np.add.reduceat(np.append(found, 0.0), edges)[:-1:2])
            part = np.searchsorted(end, unknown, "right")
            inside = (part < len(end)) & (unknown >= start[np.minimum(part, len(start) - 1)])
            for i, gram in zip(document[part[inside]].tolist(), grams[unknown[inside]].tolist()):
                rare_grams[i][gram] += 1
        return out | {"row": range(row, row + len(ids)), "doc_id": ids, "ppm": ppm, "rare_grams": [list(r.items()) for r in rare_grams]}

    partial = stored(
        map_batches(
            texts(docs), add_up,
            "row long, doc_id long, tokens long, known long, base double, ppm double, "
            "rare array<struct<word: binary, uses: long>>, rare_grams array<struct<gram: long, uses: long>>",
        ),
        "ppm/documents",
    )
    none = F.lit(None)
    rare = partial.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.uses").join(counts, "word")
    rare_grams = partial.select("row", F.explode("rare_grams").alias("r")).select("row", "r.gram", "r.uses").join(scores, "gram")
    parts = partial.drop("rare", "rare_grams").unionByName(
        rare.select(
            "row", none.cast("long").alias("doc_id"), none.cast("long").alias("tokens"),
            F.when(F.col("n") > 0, F.col("uses")).otherwise(0).alias("known"),
            (F.col("uses") * F.log10((F.col("n") + 0.5) / smooth)).alias("base"), none.cast("double").alias("ppm"),
        )
    ).unionByName(rare_grams.select("row", (F.col("uses") * F.col("ppm")).alias("ppm")), allowMissingColumns=True)
    return parts.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("tokens").alias("n_tokens"), F.sum("known").alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"), F.sum("base").alias("base_score"), F.sum("ppm").alias("score"),
    ).drop("row")
