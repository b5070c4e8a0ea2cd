"""What filters over documents remove in every order that they can run in.

Each filter has a table with the ids of the documents that fail it. These tables
split the documents filter by filter: a left-semi join with the table gives the
documents that the filter removes, a left-anti join the survivors, and both go on
to the next filter. After the last one, the documents are parted by the exact set
of filters that they fail. What a filter removes after any others, finds already
removed, or costs in labelled documents is then a sum over a few such sets, for
all orders at once: only the set of filters that ran before matters, not their order.

Rows are told apart by ``doc_id``: of rows that share an id, each is counted, and
all of them fail what one of them fails. Null ids count as one id of their own.
A null text is empty, a null ``source`` is the part ''. Without documents there
are no parts and no rows.
"""

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaspend.session import run_dir, stored

FILTERS = "ABCDE"
_WORD = r"[^\x20\x09-\x0D]+"


def conditions(text: Column) -> dict[str, Column]:
    """When a text fails the filters that look at one text alone."""
    words = F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,  # few words
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),  # few different words
        "C": 100 * capitals > 5 * F.length(text),  # many capitals
        "D": text.rlike("[#$%&*|]"),  # symbols
    }


def _measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, ``fails`` (the filters that a row fails by itself)
    and a digest of the text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    fails = F.array_compact(F.array(*[F.when(failed, F.lit(f)) for f, failed in conditions(F.col("text")).items()]))
    rows = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text")
    )
    return rows.select("doc_id", "part", fails.alias("fails"), F.unhex(F.sha2("text", 256)).alias("digest"))


def failing_ids(measured: DataFrame) -> dict[str, DataFrame]:
    """For each filter, the table of ids that fail it. Filter E fails repeated
    texts: those that a smaller id has too."""
    first = measured.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    repeated = measured.join(first.where("last > first"), "digest").where("doc_id > first")
    own = measured.select(F.explode("fails").alias("filter"), "doc_id")
    path = run_dir(measured.sparkSession, "filter_audit/ids")
    own.unionByName(repeated.select(F.lit("E").alias("filter"), "doc_id")).write.partitionBy("filter").parquet(path)
    every = measured.sparkSession.read.schema("doc_id long, filter string").parquet(path)
    return {f: every.where(F.col("filter") == f).select(F.col("doc_id").alias("failing")) for f in FILTERS}


def _split(docs: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Documents with ``failed``, one bit for each filter that they fail."""
    docs = docs.withColumn("failed", F.lit(0))
    for i, failing in enumerate(tables.values()):
        same = F.col("doc_id").eqNullSafe(F.col("failing"))
        removed = docs.join(failing, same, "left_semi").withColumn("failed", F.col("failed") + (1 << i))
        docs = stored(removed.unionByName(docs.join(failing, same, "left_anti")), "filter_audit/split")
    return docs


def _steps() -> list[tuple[str, int, int, int]]:
    """Every order with each of its steps: the order, the step from 1 on, the
    filters that ran before as bits, and the filter's own bit."""
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            rows.append(("".join(FILTERS[j] for j in order), step, before, 1 << i))
            before |= 1 << i
    return rows


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per ``part`` (source), ``filter_order`` and ``step``: documents
    ``kept`` after the step and ``removed`` by it; ``redundant`` ones, removed
    earlier; ``unique_fails``, which no other filter removes; removed ones that
    ``labels`` calls good or toxic; and ``shapley``, the filter's removals over all orders."""
    spark = docs.sparkSession
    measured = stored(_measured(docs), "filter_audit/measured")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = measured.select("doc_id", "part").join(marks, F.col("doc_id") == F.col("labelled"), "left").drop("labelled")
    sets = _split(rows, failing_ids(measured)).groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")
    )

    steps = _steps()
    pairs = sorted({(before, own) for _, _, before, own in steps})
    weight = {b: factorial(b.bit_count()) * factorial(len(FILTERS) - 1 - b.bit_count()) for b, _ in pairs}
    pair = F.explode(F.array(*[F.struct(*[F.lit(x).alias(n) for n, x in zip(("before", "own", "weight"), (b, o, weight[b]))]) for b, o in pairs]))
    cells = sets.withColumn("pair", pair).select("*", "pair.*")
    fails, survived = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("before")) == 0
    count = lambda which, n="n": F.sum(F.when(which, F.col(n)).otherwise(0))
    effects = cells.groupBy("part", "own", "before").agg(
        count(survived & ~fails).alias("kept"), count(survived & fails).alias("removed"),
        count(~survived & fails).alias("redundant"), count(F.col("failed") == F.col("own")).alias("unique_fails"),
        count(survived & fails, "good").alias("good_lost"), count(survived & fails, "toxic").alias("toxic_lost"),
    )
    shares = cells.where(survived & fails).groupBy("part", "own").agg(F.sum(F.col("n") * F.col("weight")).alias("shapley"))
    orders = spark.createDataFrame(steps, "filter_order string, step int, before int, own int")
    return effects.join(shares, ["part", "own"], "left").join(F.broadcast(orders), ["before", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        F.coalesce("shapley", F.lit(0)).alias("shapley"),
    )
