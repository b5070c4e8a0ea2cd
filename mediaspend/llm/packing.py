"""Packing tokenised documents into training sequences of one fixed length.

A document's tokens are its ids and one closing id. Only documents longer than
a sequence are cut, into full pieces and a last shorter one. Pieces then share
sequences by hierarchical best fit: each task packs the pieces it tokenised,
sequences that are nearly full are finished, and the others are merged with
those of other tasks as whole items, round after round, until nothing is gained.
A task holds at most ``ITEMS_PER_TASK`` items, however large the corpus is.

Documents can have a slot that puts them in order, such as that of a mixture.
Then only pieces from the same few consecutive slots share sequences, and these
are numbered in the order of their slots.

Null and empty texts have the closing id alone. Repeated rows are packed each.
"""

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaspend.llm.corpus import map_batches
from mediaspend.session import stored

LENGTH = 2048
CLOSING_ID = 0
NEARLY_FULL = 0.998
ITEMS_PER_TASK = 50_000
CACHED_CHUNKS = 1_000_000
SLOTS_TOGETHER = 8  # consecutive slots whose pieces share sequences

_PIECE = "doc_id: long, piece: int, start: long, length: int, ids_crc32: long, slot: long"
_BINS = f"slot long, filled int, pieces array<struct<{_PIECE}>>"


# A dot or comma after another sign, which belongs to one run with it.
_RUN = re.compile(r"[.,](?<=[^\w\s][.,]|[_\x1c-\x1f][.,])")


def _chunks(text: str | None) -> list[str]:
    """The text in chunks that can be tokenised one by one, as alike as can be."""
    text = (text or "").replace("\n", " ")
    if "İ" in text or "Σ" in text or "<|" in text:  # letters with rules of their own, special tokens
        return text.split(" ")
    text = text.lower()
    return (text if _RUN.search(text) else text.replace(".", " .").replace(",", " ,")).split(" ")


class Encoder:
    """Token ids of texts by a tokenizer that lowers case and drops white space.

    Such a tokenizer never joins characters across a blank, or a letter with a
    sign, so each distinct chunk is tokenised once and looked up afterwards.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.clear()

    def ids_of(self, chunks: list[str]) -> list[list[int]]:
        """Plain words go straight to the vocabulary's model."""
        plain = self.tokenizer.model.tokenize
        found = [[t.id for t in plain(c)] if c.isascii() and c.isalpha() and c.islower() else None for c in chunks]
        others = [i for i, f in enumerate(found) if f is None]
        encoded = self.tokenizer.encode_batch_fast([chunks[i] for i in others], add_special_tokens=False)
        for i, e in zip(others, encoded):
            found[i] = e.ids
        return found

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.start = self.count = np.empty(0, np.int64)

    def encode(self, batch: list[str | None]) -> Iterator[np.ndarray]:
        split = [_chunks(t) for t in batch]
        new = list(set().union(*split).difference(self.number))
        if len(self.number) + len(new) > CACHED_CHUNKS or len(self.ids) > 16 * CACHED_CHUNKS:
            self.clear()
            new = list(set().union(*split))
        if new:
            found = self.ids_of(new)
            count = np.fromiter(map(len, found), np.int64, len(found))
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.start = np.concatenate((self.start, len(self.ids) + np.cumsum(count) - count))
            self.count = np.concatenate((self.count, count))
            self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.uint32, count.sum())))
        for chunks in split:
            at = np.fromiter(map(self.number.__getitem__, chunks), np.int64, len(chunks))
            count = self.count[at]
            first = self.start[at] - (np.cumsum(count) - count)
            yield self.ids[np.repeat(first, count) + np.arange(count.sum())]


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    """Kept by each Python worker for its next tasks."""
    return Encoder(path)


def best_fit(items: Iterable[tuple[int, list]], length: int = LENGTH) -> list[tuple[int, list]]:
    """Put items of (size, pieces), largest first, each into the fullest bin
    that has room for it; returns the bins as (filled, pieces)."""
    bins: list[tuple[int, list]] = []
    with_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms = 0  # bit r: some bin has r places left
    for size, pieces in sorted(items, key=lambda i: -i[0]):
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[b] = (length - room + size, bins[b][1] + pieces)
        else:
            room, b = length, len(bins)
            bins.append((size, pieces))
        with_room[room - size].append(b)
        rooms |= 1 << (room - size)
    return bins


def _columns(bins: list[tuple[int, list]]) -> dict:
    names = [f.split(":")[0] for f in _PIECE.split(", ")]
    return {
        "slot": [min(p[-1] for p in b[1]) for b in bins],
        "filled": [b[0] for b in bins],
        "pieces": [[dict(zip(names, p)) for p in b[1]] for b in bins],
    }


def _packed_apart(groups: dict[int, list], length: int) -> list[tuple[int, list]]:
    """The bins of each group, which share none."""
    return [b for items in groups.values() for b in best_fit(items, length)]


def _tokenised(docs: DataFrame, tokenizer: str, length: int) -> DataFrame:
    """Each task's pieces in locally packed bins."""

    def step(batches):
        encoder = _encoder(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer))
        short: dict[int, list] = {}
        held = 0
        for batch in batches:
            full = []
            for at in range(0, len(batch["text"]), 500):
                ids_of = encoder.encode(batch["text"][at : at + 500])
                for doc_id, slot, ids in zip(batch["doc_id"][at : at + 500], batch["slot"][at : at + 500], ids_of):
                    ids = np.append(ids, np.uint32(CLOSING_ID)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), length)):
                        part = ids[start : start + length]
                        item = (len(part), [(doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), slot)])
                        if len(part) == length:
                            full.append(item)
                        else:
                            short.setdefault(slot // SLOTS_TOGETHER, []).append(item)
                            held += 1
            if held >= ITEMS_PER_TASK:
                full += _packed_apart(short, length)
                short, held = {}, 0
            yield _columns(full)
        yield _columns(_packed_apart(short, length))

    return map_batches(docs, step, _BINS)


def _merged(bins: DataFrame, length: int) -> DataFrame:
    def step(batches):
        items: dict[int, list] = {}
        held = 0
        for batch in batches:
            for slot, filled, pieces in zip(batch["slot"], batch["filled"], batch["pieces"]):
                items.setdefault(slot // SLOTS_TOGETHER, []).append((filled, [tuple(p.values()) for p in pieces]))
            held += len(batch["slot"])
            if held >= 2 * ITEMS_PER_TASK:  # far more than its share, as when very many have no slot
                yield _columns(_packed_apart(items, length))
                items, held = {}, 0
        yield _columns(_packed_apart(items, length))

    return map_batches(bins, step, _BINS)


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, slot: str | None = None) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start`` in its document,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence.

    ``tokenizer`` is the path of a tokenizer file; a relative one is looked up
    in the folder that ``TOKENIZER_DIR`` names on each machine.

    ``slot`` names a column of whole numbers from 0 on; ``sequence_id`` then
    rises with the first slot in a sequence. Documents without one come first.
    """
    place = F.lit(0) if slot is None else F.coalesce(F.col(slot), F.lit(-1))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), place.cast("long").alias("slot"))
    bins = stored(_tokenised(docs, tokenizer, length), "packing/round")
    is_open = F.col("filled") < int(NEARLY_FULL * length)
    finished = bins.where(~is_open)
    left = bins.where(is_open)
    n = left.count()
    while n > 1:
        tasks = -(-n // ITEMS_PER_TASK)
        near = [] if slot is None else [F.floor(F.col("slot") / SLOTS_TOGETHER)]
        bins = stored(_merged(left.repartition(tasks, *near), length), "packing/round")
        finished = finished.unionByName(bins.where(~is_open))
        left, before, n = bins.where(is_open), n, bins.where(is_open).count()
        if slot is not None or tasks == 1 or n > 0.98 * before:
            break

    def step(batches):
        for batch in batches:
            rows = []
            for sequence, pieces in zip(batch["sequence_id"], batch["pieces"]):
                offset = 0
                for p in pieces:
                    rows.append((*list(p.values())[:-1], sequence, offset))
                    offset += p["length"]
            yield dict(zip(names, zip(*rows) if rows else [[]] * len(names)))

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    packed = finished.unionByName(left)
    if slot is not None:
        order = ["slot", F.xxhash64("pieces")]
        packed = packed.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = packed.select(F.monotonically_increasing_id().alias("sequence_id"), "pieces")
    if slot is not None:  # the ranges are sampled anew each time they are computed
        numbered = stored(numbered, "packing/numbered")
    return map_batches(
        numbered, step,
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
