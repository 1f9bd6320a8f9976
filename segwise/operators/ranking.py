"""Exact global ranks without a single-partition window.

``row_number() OVER (ORDER BY ...)`` without ``PARTITION BY`` moves every row
into one task.  Here the rows are range-partitioned on the full sort key
(which ends in a unique id, so a value shared by a third of all customers is
still split evenly), sorted inside each partition, and numbered locally.  The
numbered rows are checkpointed so the sampled range bounds cannot change
between uses, per-partition counts become offsets on a table of at most
(partitions + groups) rows, and ``rank = offset + local index``.

Ranks come out for several metrics and groups at once: callers stack the
metrics in long form, and ``group_cols`` restarts numbering per group (for
instance per snapshot date).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segwise.session import shared_dir

# Largest lookup table joined by broadcast.  Above it, a shuffle join is used.
BROADCAST_MAX_ROWS = 2_000_000

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def broadcast_bounded(df: DataFrame, row_bound: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its proven row bound is small enough."""
    return F.broadcast(df) if row_bound <= max_rows else df


def rank_rows(df: DataFrame, partition_cols: list[str], order_cols: list[str],
              group_count: int = 1) -> DataFrame:
    """Add ``rank`` (0-based position in ``order_cols`` order within
    ``partition_cols``) and ``n`` (rows in that partition group).

    ``order_cols`` must make the order total (end with a unique id).
    ``group_count`` bounds the number of distinct ``partition_cols`` values;
    it sizes the offsets table for a broadcast.
    """
    shared_dir(df.sparkSession)
    keys = list(partition_cols) + list(order_cols)
    staged = (df.repartitionByRange(*keys)
              .sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    staged = (staged
              .withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_li", F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK)))
              .drop("_mid"))
    blocks = staged.groupBy("_pid", *partition_cols).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_li").alias("_first"))
    before = Window.partitionBy(*partition_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*partition_cols)
    blocks = blocks.select(
        "_pid", *partition_cols, "_first",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(whole).alias("n"),
    )
    bound = staged.rdd.getNumPartitions() + group_count
    ranked = staged.join(broadcast_bounded(blocks, bound), ["_pid", *partition_cols])
    return (ranked
            .withColumn("rank", F.col("_offset") + F.col("_li") - F.col("_first"))
            .drop("_pid", "_li", "_first", "_offset"))


def values_at_ranks(rows: DataFrame, keys: list[str], ranks: Callable[[Column], Column], shares: list[float],
                    group_count: int, accuracy: int = 10_000) -> DataFrame:
    """The values at a few ranks of each group, exactly and without sorting the rows.

    ``rows`` has ``keys`` and ``value``; ``ranks`` gives an array of 0-based ranks
    for a group's number of rows, near the given ``shares`` of it.  Returns
    ``keys``, ``n`` (rows of the group), ``rank``, ``value`` and ``below`` (rows
    with a smaller value).  ``group_count`` bounds the number of groups.

    A sketch of each group proposes values a little below and above each share.
    They split the group into ranges whose rows are counted exactly, so it is
    certain which range holds a rank, and only the distinct values of these
    narrow ranges are counted one by one.
    """
    margin = 3 / accuracy
    probes = sorted({min(1.0, max(0.0, share + step)) for share in shares for step in (-margin, margin)})
    bounds = rows.groupBy(*keys).agg(F.percentile_approx("value", probes, accuracy).alias("_bounds"))
    ranged = (rows.join(broadcast_bounded(bounds, group_count), keys)
              .select(*keys, "value", sum((F.col("_bounds")[i] < F.col("value")).cast("int") for i in range(len(probes))).alias("_range")))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        *keys, "_range", "_rows", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_rows").over(Window.partitionBy(*keys)).alias("n"))
    wanted = (counts.withColumn("_ranks", F.filter(ranks(F.col("n")), lambda rank: (rank >= F.col("_before"))
                                                   & (rank < F.col("_before") + F.col("_rows"))))
              .where(F.size("_ranks") > 0).select(*keys, "_range", "_before", "n", "_ranks"))
    smaller = Window.partitionBy(*keys, "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    values = (ranged.join(broadcast_bounded(wanted, group_count * (len(probes) + 1)), [*keys, "_range"])
              .groupBy(*keys, "_range", "value").agg(F.count(F.lit(1)).alias("_rows"), *[F.any_value(c).alias(c) for c in ("_before", "n", "_ranks")])
              .withColumn("below", F.col("_before") + F.coalesce(F.sum("_rows").over(smaller), F.lit(0))))
    return (values.withColumn("rank", F.explode("_ranks"))
            .where((F.col("rank") >= F.col("below")) & (F.col("rank") < F.col("below") + F.col("_rows")))
            .select(*keys, "n", "rank", "value", "below"))
