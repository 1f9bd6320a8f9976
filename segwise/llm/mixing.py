"""Mixing sources to target weights with hash-threshold histograms.

Every document has a fixed random place given by a hash.  Word counts are summed
by source and by range of places; a source's budget ends inside one range, and
only that range is summed again in finer steps until its end is exact to one
document.  A document is taken if its place lies before its source's end.
Nothing is sorted, and a source of any size adds up over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segwise.llm.tables import small_side, stored

WEIGHTS = (1, 2, 3)
MOST = 3  # copies of a document at most
WORD = r"[^\x20\x09-\x0D]+"
STEP_BITS, PLACE_BITS = 12, 60


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """Words that each source (source, source_size) is to give.

    Sources in code point order, null last, take the weights in turn and share
    the sum of all sizes.  No target exceeds ``most`` times its source's size;
    what a source cannot give is shared by the others by weight.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.withColumn("weight", turn).withColumn("cap", F.col("source_size") * most)
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "weight").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    before = lambda name: F.coalesce(F.sum(name).over(filling), F.lit(0))
    # The common level per weight once the sources before this one are full; it is highest at the first that is not.
    level = (F.sum("source_size").over(whole) - before("cap")) / (F.sum("weight").over(whole) - before("weight"))
    rows = rows.withColumn("level", level)
    return rows.select("source", "source_size", F.least(
        F.col("cap").cast("double"), F.max("level").over(whole) * F.col("weight")).alias("target"))


def _range(level: int) -> Column:
    """The place's first ``level`` steps of bits."""
    return F.shiftright("place", PLACE_BITS - STEP_BITS * level)


def _ends(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the place (end) before which documents are taken once more than ``rounds`` times."""
    ends = stored(targets.withColumn("rounds", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
                  .select("source", F.col("target").alias("goal"), "source_size", "rounds",
                          (F.col("target") - F.col("rounds") * F.col("source_size")).alias("open"),
                          F.lit(0).cast("bigint").alias("prefix")), "ends")
    by_source = Window.partitionBy("key").orderBy("prefix").rowsBetween(Window.unboundedPreceding, -1)
    for level in range(1, PLACE_BITS // STEP_BITS + 1):
        bounds = small_side(ends.select(F.col("source").alias("key"), F.col("prefix").alias("within"), "open"))
        sums = (sized.join(bounds, F.col("source").eqNullSafe(F.col("key")) & (_range(level - 1) == F.col("within")))
                .groupBy("key", "open", _range(level).alias("prefix")).agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows")))
        sums = sums.withColumn("before", F.coalesce(F.sum("words").over(by_source), F.lit(0)))
        last = (sums.where("before <= open").groupBy("key")
                .agg(F.max(F.struct("prefix", "before", "words", "rows")).alias("last")))
        ends = stored(ends.join(small_side(last), F.col("source").eqNullSafe(F.col("key")), "left").select(
            "source", "goal", "source_size", "rounds", (F.col("open") - F.coalesce("last.before", F.lit(0))).alias("open"),
            F.coalesce("last.prefix", F.shiftleft("prefix", STEP_BITS)).alias("prefix"),
            F.coalesce("last.words", F.lit(0)).alias("words"), F.coalesce("last.rows", F.lit(0)).alias("rows")), "ends")
        if not ends.where("rows > 1").limit(1).count():
            break
    # The last range is one document (or rows of one place): it is taken if that comes nearer to the budget.
    return ends.select("source", F.col("goal").alias("target"), "source_size", "rounds", F.shiftleft(
        F.col("prefix") + F.when(F.col("open") * 2 >= F.col("words"), 1).otherwise(0), PLACE_BITS - STEP_BITS * level).alias("end"))


def _place() -> Column:
    """A document's fixed random place."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.crc32(F.col("text").cast("binary"))), 64 - PLACE_BITS)


def _sized_with_ends(documents: DataFrame, weights: tuple[int, ...], most: int) -> tuple[DataFrame, DataFrame]:
    """The documents' words and places, and the ends of their sources (key)."""
    sized = stored(documents.select("doc_id", F.col("source").cast("string").alias("source"),
                                    F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
                                    _place().alias("place")), "sizes")
    ends = _ends(sized, source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most))
    return sized, small_side(ends.withColumnRenamed("source", "key"))


def mixed_words(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  Returns one row per input row: ``doc_id``, ``size`` (words; null
    text: 0), ``source``, ``source_size``, ``target`` and ``taken``, a multiple
    of ``size``.  A null source is a source of its own.  Equal rows have one
    place and are taken equally often; reruns take the same documents.
    """
    sized, ends = _sized_with_ends(documents, weights, most)
    return sized.join(ends, F.col("source").eqNullSafe(F.col("key"))).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("size") * (F.col("rounds") + (F.col("place") < F.col("end")).cast("int"))).cast("bigint").alias("taken"))


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """The documents themselves, each as often as ``mixed_words`` takes it.

    Documents that the mix does not take are left out.  Those without words
    count towards no target and stay once.  Every row is decided by its own
    place, so null and repeated ids are mixed like all others.
    """
    _, ends = _sized_with_ends(documents, weights, most)
    ends = ends.select(F.struct("key", "rounds", "end").alias("_mix"))
    copies = F.when(F.col("text").rlike(WORD), F.col("_mix.rounds") + (_place() < F.col("_mix.end")).cast("int")).otherwise(1)
    return (documents.join(ends, F.col("source").cast("string").eqNullSafe(F.col("_mix.key")))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int")))).select(documents.columns))
