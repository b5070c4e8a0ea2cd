"""Compression of vectors to one small code for each of their parts.

Components become whole numbers, and each vector is cut into consecutive parts.
Every part position has a codebook, refined in rounds: parts go to their nearest
entry, and each entry moves to the mean of its parts. Distances come from value
dictionaries. Each dimension of a batch of vectors holds few distinct numbers, so
the squared difference of every distinct number to every entry is tabulated once,
and a part's distances to all entries are rows of these tables added up.

All arithmetic is in whole numbers, so results don't depend on how the vectors
are spread over tasks.

Left out are vectors that are null, hold a null, a NaN or an infinity, or hold a
component beyond ``LARGEST``, whose squared errors may not fit a long. So are
vectors that don't have the most common length. An empty table gives an empty
result.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaspend.session import ship_package, stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
STEPS_PER_UNIT = 1024
LARGEST = 2.0**17
VECTORS_AT_ONCE = 1024


@dataclass(frozen=True)
class Codebooks:
    """``entries[p]`` holds the entries of part ``p``, one in each row."""

    entries: tuple[np.ndarray, ...]

    @classmethod
    def of_vectors(cls, vectors: np.ndarray, parts: int) -> "Codebooks":
        """Codebooks that start as the parts of some vectors."""
        edges = [p * vectors.shape[1] // parts for p in range(parts + 1)]
        return cls(tuple(vectors[:, a:b].copy() for a, b in zip(edges, edges[1:])))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector, the nearest entry of each part (the first of equally
        near ones) and the squared distances to them."""
        codes, errors = (np.empty((len(vectors), len(self.entries)), np.int64) for _ in range(2))
        first = 0
        for p, entries in enumerate(self.entries):
            part = vectors[:, first : first + entries.shape[1]]
            first += entries.shape[1]
            tables = [_squares(part[:, d], entries[:, d], part.shape[1]) for d in range(part.shape[1])]
            for start in range(0, len(part), VECTORS_AT_ONCE):
                rows = slice(start, start + VECTORS_AT_ONCE)
                far = np.zeros((len(part[rows]), len(entries)), tables[0][0].dtype if tables else np.int64)
                for table, number in tables:
                    far += table[number[rows]]
                codes[rows, p] = far.argmin(1)
                errors[rows, p] = far.min(1)
        return codes, errors


def _squares(values: np.ndarray, entries: np.ndarray, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """The squared difference of each distinct value to each entry, and the
    place of every value in that table."""
    distinct, number = np.unique(values, return_inverse=True)
    widest = max(int(distinct[-1]) - int(entries.min()), int(entries.max()) - int(distinct[0]))
    table = (distinct[:, None] - entries) ** 2
    return table.astype(np.int32 if dimensions * widest**2 < 2**31 else np.int64), number


def _numbers(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(len(column), -1)


def whole_vectors(vectors: DataFrame, vector: str, key: str, label: str) -> DataFrame:
    """``key``, ``label`` and ``numbers`` of every vector that can be compressed."""
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS_PER_UNIT).cast("int"))
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))  # NaN is above all numbers
    whole = stored(
        vectors.where(usable).select(F.col(key).alias("key"), F.col(label).alias("label"), numbers.alias("numbers")),
        "vector_codes/whole",
    )
    lengths = whole.groupBy(F.size("numbers").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    usual = lengths.first()
    return whole.where(F.size("numbers") == usual["length"]) if usual else whole


def _improved(whole: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry moved to the mean of the parts nearest to it, rounded down.
    Every task adds up its own parts; one sum for each entry and task is shuffled."""

    def add_up(batches):
        sums = [np.zeros_like(entries) for entries in books.entries]
        counts = [np.zeros(len(entries), np.int64) for entries in books.entries]
        for batch in batches:
            vectors, first = _numbers(batch.column(0)), 0
            codes, _ = books.nearest(vectors)
            for p, entries in enumerate(books.entries):
                np.add.at(sums[p], codes[:, p], vectors[:, first : first + entries.shape[1]])
                counts[p] += np.bincount(codes[:, p], minlength=len(entries))
                first += entries.shape[1]
        rows = [(p, e, int(counts[p][e]), sums[p][e].tolist()) for p in range(len(sums)) for e in np.flatnonzero(counts[p])]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())))],
            ["part", "entry", "n", "sums"],
        )

    widest = max(entries.shape[1] for entries in books.entries)
    totals = (
        whole.select("numbers").mapInArrow(add_up, "part int, entry int, n long, sums array<long>")
        .groupBy("part", "entry")
        .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(d))) for d in range(widest)]).alias("sums"))
    )
    better = [entries.copy() for entries in books.entries]
    for r in totals.collect():  # one row for each entry of the codebooks at most
        entry = better[r["part"]][r["entry"]]
        entry[:] = np.array(r["sums"][: len(entry)], np.int64) // r["n"]
    return Codebooks(tuple(better))


def fit(whole: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks that start from the ``entries`` first vectors by key; nothing
    for an empty table."""
    first = whole.orderBy("key", "numbers").select("numbers").limit(entries).collect()
    if not first:
        return None
    start = Codebooks.of_vectors(np.array([r["numbers"] for r in first], np.int64), parts)
    return reduce(lambda books, _: _improved(whole, books), range(rounds), start)


def encode(whole: DataFrame, books: Codebooks) -> DataFrame:
    """``key``, ``label``, ``codes`` (the entry of each part) and ``error`` (the
    squared distances to them added up) of every vector."""

    def look_up(batches):
        for batch in batches:
            codes, errors = books.nearest(_numbers(batch.column(2)))
            at = pa.array(np.arange(0, codes.size + 1, codes.shape[1]), pa.int32())
            listed = pa.ListArray.from_arrays(at, pa.array(codes.ravel(), pa.int32()))
            columns = [batch.column(0), batch.column(1), listed, pa.array(errors.sum(1))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "label", "codes", "error"])

    kinds = dict(whole.dtypes)
    return whole.mapInArrow(look_up, f"key {kinds['key']}, label {kinds['label']}, codes array<int>, error long")


def compress(
    vectors: DataFrame, vector: str, key: str, label: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, Codebooks | None]:
    """Fit codebooks on all usable vectors and encode them with these."""
    ship_package(vectors.sparkSession)
    whole = whole_vectors(vectors, vector, key, label)
    books = fit(whole, parts, entries, rounds)
    coded = encode(whole, books or Codebooks(tuple(np.zeros((1, 0), np.int64) for _ in range(parts))))
    return stored(coded, "vector_codes/codes"), books
