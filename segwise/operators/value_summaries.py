"""Quantiles of purchase amounts for any period, from one stored summary per day.

A summary is a KLL sketch of the day's amounts with their exact number.  Sketches merge,
so a month or year is answered from its days without reading purchases again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKETCH_SIZE = 800  # ranks are then off by less than half a percent
PERIODS = ("month", "quarter", "year")
SUMMARIES = "day date, purchases bigint, sketch binary, month date"


def daily_summaries(purchases: DataFrame) -> DataFrame:
    """One row per purchase day with amounts: ``day``, ``purchases`` and ``sketch``."""
    return purchases.where("purchase_ts is not null and value is not null").groupBy(F.to_date("purchase_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("purchases"), F.kll_sketch_agg_double(F.col("value").cast("double"), SKETCH_SIZE).alias("sketch"))


def store_summaries(purchases: DataFrame, path: str, days: list[dt.date] | None = None) -> None:
    """Store the summaries of ``purchases``, or renew those of ``days`` alone after late rows came in.

    The table is split by month.  Months without a renewed day are not touched.
    """
    spark = purchases.sparkSession
    if days is not None:
        purchases = purchases.where(F.to_date("purchase_ts").isin(days))
    renewed = daily_summaries(purchases).withColumn("month", F.trunc("day", "month"))
    if days is not None:
        months = {day.replace(day=1) for day in days}
        renewed = renewed.unionByName(read_summaries(spark, path).where(F.col("month").isin(months) & ~F.col("day").isin(days)))
    renewed.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARIES).parquet(path)


def period_edges(summaries: DataFrame, first: dt.date, last: dt.date, tiles: int = 5) -> DataFrame:
    """Inner quantile edges of the amounts in each month, quarter and year from ``first`` to ``last``.

    Returns ``period``, ``period_start``, ``edge``, ``purchases`` and ``edge_value``, an amount
    of the period whose rank is off by at most 1 % of its purchases.
    """
    starts = F.array(*[F.struct(F.lit(name).alias("period"), F.trunc("day", name).alias("period_start")) for name in PERIODS])
    merged = summaries.where(F.col("day").between(first, last)).select("purchases", "sketch", F.inline(starts)).groupBy("period", "period_start").agg(
        F.sum("purchases").alias("purchases"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    edges = [F.struct(F.lit(j).alias("edge"), F.kll_sketch_get_quantile_double("sketch", F.lit(j / tiles)).alias("edge_value")) for j in range(1, tiles)]
    return merged.select("period", "period_start", "purchases", F.inline(F.array(*edges))).select("period", "period_start", "edge", "purchases", "edge_value")
