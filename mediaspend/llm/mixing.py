"""Mixing the sources of a corpus to target weights, block by block.

The documents of each source, in hashed order, are cut into blocks of about
``block_chars`` characters. A Pfair schedule deals the blocks to slots: block
``j`` of a source with weight ``w`` is released at slot ``j / w`` and due at slot
``(j + 1) / w``, and each slot takes the released block that is due first. At
every slot each source is then less than one block away from its target share.

Releases and deadlines are computed from the weights for each block, so nothing
adds up over time. When a source runs out, the others go on from that slot with
their weights relative to each other, so that every document has a place. Without
given weights, a source weighs its size to the power ``TEMPER``, which lifts small
sources.

A missing source is a source of its own. Null and empty texts count as one
character. Only one row per source reaches the driver. One task deals the blocks,
which are a millionth of the text, and passes them on as it goes.
"""

import heapq
from collections.abc import Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mediaspend.session import stored

TEMPER = 0.7
BLOCK_CHARS = 1_000_000
CELLS = 1024  # parts of a source whose lengths are summed separately
WEIGHT_STEPS = 1 << 40  # of the largest weight


def deal(blocks: list[int], weights: list[float]) -> Iterator[tuple[int, int]]:
    """The source and the block for one slot after the other, earliest deadline
    first among the released blocks, until all ``blocks`` of each source are dealt."""
    share = [max(1, round(w / max(weights) * WEIGHT_STEPS)) for w in weights]
    dealt = [0] * len(blocks)
    while active := [s for s, n in enumerate(blocks) if dealt[s] < n]:
        total, start, slot = sum(share[s] for s in active), list(dealt), 0
        waiting = [(0, s) for s in active]  # (release, source)
        ready: list[tuple[int, int]] = []  # (deadline, source)
        s = active[0]
        while not slot or dealt[s] < blocks[s]:
            while waiting and waiting[0][0] <= slot:
                s = heapq.heappop(waiting)[1]
                heapq.heappush(ready, (-(-(dealt[s] - start[s] + 1) * total // share[s]), s))
            s = heapq.heappop(ready)[1]
            yield s, dealt[s]
            dealt[s] += 1
            slot += 1
            heapq.heappush(waiting, ((dealt[s] - start[s]) * total // share[s], s))


def mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``source``, ``text``): ``doc_id``,
    ``source``, ``block`` of the source, ``slot`` of that block in the mixture,
    and ``place`` of the document's first character in its source. ``slot`` and
    ``place`` order the mixture. ``weights`` must name every source."""
    spark = docs.sparkSession
    hashed = F.xxhash64("doc_id")
    sized = stored(
        docs.select(
            F.col("doc_id").cast("long"), F.col("source").cast("string"),
            F.greatest(F.length("text"), F.lit(1)).cast("long").alias("chars"),
        ).withColumn("cell", F.pmod(hashed, F.lit(CELLS))),
        "mixing/sizes",
    )
    cells = sized.groupBy("source", "cell").agg(F.sum("chars").alias("chars"))
    before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select("source", "cell", F.coalesce(F.sum("chars").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", "cell").orderBy(hashed, "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.select("*", F.coalesce(F.sum("chars").over(inside), F.lit(0)).alias("inside")).alias("a").join(
        offsets.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")) & (F.col("a.cell") == F.col("b.cell"))
    ).select("doc_id", "a.source", (F.col("inside") + F.col("offset")).alias("place"))
    placed = placed.withColumn("block", F.floor(F.col("place") / block_chars).cast("long"))
    placed = stored(placed, "mixing/places")

    # A document longer than a block leaves numbers unused; blocks are counted as they stand.
    sources = placed.groupBy("source").agg((F.max("block") + 1).alias("n"), F.max("place").alias("size")).collect()
    sources.sort(key=lambda r: (r["source"] is not None, r["source"]))
    shares = [float(r["size"] + 1) ** TEMPER if weights is None else weights[r["source"]] for r in sources]
    if any(w <= 0 for w in shares):
        raise ValueError("every source needs a weight above 0")
    names, blocks = [r["source"] for r in sources], [r["n"] for r in sources]

    def slots(_):
        dealt, slot = deal(blocks, shares), 0
        while some := list(islice(dealt, 100_000)):
            number, block = zip(*some)
            columns = [pa.array([names[s] for s in number], pa.string()), pa.array(block, pa.int64()), pa.array(range(slot, slot + len(some)), pa.int64())]
            slot += len(some)
            yield pa.RecordBatch.from_arrays(columns, ["source", "block", "slot"])

    schedule = stored(spark.range(0, 1, 1, 1).mapInArrow(slots, "source string, block long, slot long"), "mixing/slots")
    same = F.col("p.source").eqNullSafe(F.col("t.source")) & (F.col("p.block") == F.col("t.block"))
    return placed.alias("p").join(schedule.alias("t"), same).select("doc_id", "p.source", "p.block", "slot", "place")


def in_mixed_order(docs: DataFrame, slot: str | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with all its columns, laid out in the order of the mixture: file
    by file and row by row. Documents without an id come first. Readers need not
    keep that order, so a column named ``slot`` can hold each document's slot."""
    places = mix(docs, block_chars=block_chars).groupBy(F.col("doc_id").alias("_id")).agg(F.min(F.struct("slot", "place")).alias("_at"))
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col("doc_id").alias("_row_id"))
    placed = rows.join(places, F.col("_row_id") == F.col("_id"), "left").select("_row", "_at")
    found = [] if slot is None else [F.col("_at.slot").alias(slot)]
    return placed.repartitionByRange("_at").sortWithinPartitions("_at").select("_row.*", *found)
