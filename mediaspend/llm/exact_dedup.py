"""Exact deduplication through an extendible-hash index on shared files.

Texts are equal when they match byte for byte after each run of ASCII white
space is replaced by one space. The index holds one entry per distinct text:
its 64-bit key, its SHA-256, the smallest ``doc_id`` that carries it and the
number of rows that do.

* Equal texts meet by comparing their bytes (a grouping on the text itself),
  after each task has merged its own copies. A text that fills a third of the
  corpus therefore crosses the network once per task, not once per row.
* A bucket is the range of keys that share their first ``depth`` bits. While a
  bucket holds more than ``bucket_size`` entries, the directory doubles: its
  depth grows by one bit and only the overfull buckets are split again.
* Entries whose keys collide stay in one bucket and are told apart by their
  place (``link``) in the key's chain.
* A row finds its text through the index: the directory gives the bucket of its
  key, and in that bucket the chain of the key is followed to the entry with the
  same SHA-256. Whole texts are compared once, when the index is built.

Every step is a DataFrame operation. Null texts count as empty; empty texts
equal each other. An empty corpus gives an empty index and result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediaspend.llm.corpus import texts
from mediaspend.session import stored

KEY_BITS = 64
BUCKET_SIZE = 1024


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _prefix(key: Column, depth: Column) -> Column:
    """The first ``depth`` bits of a key."""
    return F.when(depth == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", key, KEY_BITS - depth))


def build_index(
    docs: DataFrame, bucket_size: int = BUCKET_SIZE, key_of: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """One row per distinct text: ``depth``, ``bucket``, ``key``, ``link``,
    ``text_sha256``, ``keep_id``, ``group_size``."""
    distinct = (
        texts(docs)
        .select("doc_id", normalised(F.col("text")).alias("text"))
        .select("doc_id", "text", key_of(F.col("text")).alias("key"))
        .groupBy("key", "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    pending = stored(distinct, "exact_dedup/entries")
    depth = (pending.count() // bucket_size).bit_length()
    buckets = []
    while True:
        placed = pending.select(F.lit(depth).alias("depth"), _prefix(F.col("key"), F.lit(depth)).alias("bucket"), "*")
        load = placed.groupBy("bucket").agg(
            ((F.count("*") > bucket_size) & (F.min("key") < F.max("key"))).alias("overfull")
        )
        placed = stored(placed.join(load, "bucket"), "exact_dedup/buckets")
        buckets.append(placed.where(~F.col("overfull")))
        split = placed.where("overfull").select(*pending.columns)
        if depth == KEY_BITS or split.isEmpty():
            break
        pending, depth = split, depth + 1
    index = buckets[0]
    for more in buckets[1:]:
        index = index.unionByName(more)
    chain = Window.partitionBy("depth", "bucket", "key").orderBy("text_sha256")
    return stored(
        index.select(
            "depth", "bucket", "key", F.row_number().over(chain).alias("link"), "text_sha256", "keep_id", "group_size"
        ).repartitionByRange("key"),
        "exact_dedup/index",
    )


def directory(index: DataFrame) -> DataFrame:
    """``slot_depth``, ``slot`` and ``buckets``: for each range of keys as wide as the widest bucket,
    the (``depth``, ``bucket``) of the buckets in it. Hashed keys fill buckets evenly,
    so a slot has few; keys that collide can split one at most ``KEY_BITS`` times."""
    buckets = index.groupBy("depth", "bucket").agg(F.min("key").alias("first"))
    widest = F.lit(index.agg(F.min("depth")).first()[0] or 0)
    return buckets.groupBy(widest.alias("slot_depth"), _prefix(F.col("first"), widest).alias("slot")).agg(
        F.collect_list(F.struct("depth", "bucket")).alias("buckets")
    )


def find(rows: DataFrame, index: DataFrame, buckets: DataFrame) -> DataFrame:
    """``rows`` (``doc_id``, ``key``, ``text_sha256``) with the ``keep_id`` and
    ``group_size`` of their text's entry. ``buckets`` is the index's directory."""
    depth = F.lit(buckets.agg(F.min("slot_depth")).first()[0] or 0)
    slotted = rows.withColumn("slot", _prefix(F.col("key"), depth))
    own = F.filter("buckets", lambda b: _prefix(F.col("key"), b["depth"]) == b["bucket"])
    placed = slotted.join(buckets.select("slot", "buckets"), "slot").withColumn("own", F.get(own, F.lit(0)))
    return placed.select(*rows.columns, "own.*").join(index, ["depth", "bucket", "key", "text_sha256"]).select(
        *rows.columns, "keep_id", "group_size"
    )


def exact_groups(
    docs: DataFrame, bucket_size: int = BUCKET_SIZE, key_of: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id`` (the smallest id
    with an equal text), ``group_size``, ``kept``, ``text_sha256``."""
    index = build_index(docs, bucket_size, key_of)
    rows = (
        texts(docs)
        .select("doc_id", normalised(F.col("text")).alias("text"))
        .select("doc_id", key_of(F.col("text")).alias("key"), F.sha2("text", 256).alias("text_sha256"))
    )
    return find(rows, index, stored(directory(index), "exact_dedup/directory")).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text, the one with the smallest
    ``doc_id``, and all its columns. Fully repeated rows leave one row."""
    kept = exact_groups(docs).where("kept").select(F.col("doc_id").alias("_keep_id"), "text_sha256").distinct()
    sha = F.sha2(normalised(F.col("text").cast("string")), 256)
    keyed = docs.select(F.struct(*docs.columns).alias("_row"), F.col("doc_id").alias("_row_id"), sha.alias("_row_sha"))
    same = F.col("_row_id").eqNullSafe(F.col("_keep_id")) & (F.col("_row_sha") == F.col("text_sha256"))
    return keyed.join(kept, same, "left_semi").dropDuplicates(["_row_id", "_row_sha"]).select("_row.*")
