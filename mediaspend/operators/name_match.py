"""One-to-one matching of names that two lists spell differently.

Two names match when each is the other's only nearest name, by the number of
characters to insert, delete or replace, and that number is at most half the longer
name's length.

No name is compared with a whole list. A few edits leave most of a name's short
pieces (grams) as they are, so names within ``edits`` of each other share one of any
``edits * size + 1`` grams; the rarest ones are looked up. Names that have their
nearest one by then are done, and only the others are looked up by single characters.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaspend.session import stored

ROUNDS = [(2, 3), (4, 2)]  # edits up to which all near names are found, and the size of the grams


def _grams(size: int) -> Column:
    last = F.length("name") - size + 1
    every = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.col("name").substr(i, F.lit(size)))
    return F.when(last > 0, every).otherwise(F.array().cast("array<string>"))


def _rare_grams(names: DataFrame, keyed: DataFrame, edits: int, size: int) -> DataFrame:
    """The grams to look up for each name; none for names so short that the edits
    may change all of them."""
    needed = edits * size + 1
    use = keyed.groupBy("key").agg(F.count("*").alias("n"))
    grams = names.where(F.length("name") - size + 1 >= needed).select("name", F.explode(_grams(size)).alias("key"))
    ranked = grams.join(use, "key", "left").groupBy("name").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key"))).alias("grams")
    )
    return ranked.select("name", F.explode(F.array_distinct(F.slice("grams", 1, needed)["key"])).alias("key"))


def _pairs(lookups: DataFrame, keyed: DataFrame) -> DataFrame:
    """The pairs of names with a common key, with their distance."""
    met = lookups.join(keyed.withColumnRenamed("name", "other"), "key").select("name", "other").distinct()
    return met.withColumn("distance", F.levenshtein("name", "other"))


def _nearest(pairs: DataFrame) -> DataFrame:
    """``name``, ``distance`` to its nearest ones, their number ``n`` and the first of them."""
    same = pairs.groupBy("name", "distance").agg(F.count("*").alias("n"), F.min("other").alias("other"))
    return same.groupBy("name").agg(F.min(F.struct("distance", "n", "other")).alias("best")).select("name", "best.*")


def only_nearest(names: DataFrame, others: DataFrame) -> DataFrame:
    """``name``, ``other`` and ``distance`` for each of ``names`` with one nearest
    name among ``others`` that is near enough to match. Both have one column ``name``
    of distinct values."""
    left, found = names, []
    for edits, size in ROUNDS:
        keyed = others.select("name", F.explode(F.array_distinct(_grams(size))).alias("key"))
        near = _nearest(_pairs(_rare_grams(left, keyed, edits, size), keyed)).where(F.col("distance") <= edits)
        found.append(stored(near, "name_match/near"))
        left = left.join(found[-1], "name", "left_anti")
    letters = F.explode(F.array_distinct(_grams(1))).alias("key")
    pairs = stored(_pairs(left.select("name", letters), others.select("name", letters)), "name_match/pairs")
    # A name without a common character is as far away as the longer name is long. That
    # only counts where the nearest one so far is as far as the name itself is long.
    size = F.length("name")
    far = left.join(_nearest(pairs), "name", "left").where(F.coalesce("distance", F.lit(0)) == size)
    shorter = _pairs(far.select("name", F.explode(F.sequence(F.lit(0), size)).alias("key")), others.select("name", size.alias("key")))
    found.append(_nearest(pairs.unionByName(shorter).distinct()))
    longer = F.greatest(F.length("name"), F.length("other"))
    return reduce(DataFrame.unionByName, found).where((F.col("n") == 1) & (2 * F.col("distance") <= longer)).drop("n")


def match_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row per name of ``left``: ``name``, its match ``other`` in ``right`` and
    their ``distance``, both null without a match. Nulls and repeated names are left out."""
    left, right = (stored(df.where("name IS NOT NULL").distinct(), "name_match/names") for df in (left, right))
    back = only_nearest(right, left).select(F.col("name").alias("other"), F.col("other").alias("name"))
    both = only_nearest(left, right).join(back, ["name", "other"], "left_semi")
    return left.join(both, "name", "left").select("name", "other", "distance")
