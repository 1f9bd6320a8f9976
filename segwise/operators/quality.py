"""Data-quality counts of the purchase table, taken before scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwise.functions.days import ntz_constant

DAY_MICROS = 86_400_000_000


def quality_report(raw: DataFrame, as_of: str = "2026-01-01",
                   floor_date: str = "2000-01-01") -> DataFrame:
    """One row per check with the failing rows and their share of all rows.

    All ten counts come from one aggregation pass; the repeated-line count is
    rows minus distinct ``line_id`` values.  A null value fails only its own
    null check.
    """
    as_of_ts = ntz_constant(as_of)
    floor_ts = ntz_constant(floor_date)
    ts, value = F.col("purchase_date"), F.col("order_value")
    late = F.timestamp_diff("MICROSECOND", ts, F.col("ingested_at")) > F.lit(DAY_MICROS)

    def failing(cond):
        return F.sum(F.when(cond, 1).otherwise(0))

    checks = [
        ("null customer_id", failing(F.col("customer_id").isNull())),
        ("null order_id", failing(F.col("order_id").isNull())),
        ("null purchase_date", failing(ts.isNull())),
        ("null order_value", failing(value.isNull())),
        ("negative order_value", failing(value < 0)),
        ("zero order_value", failing(value == 0)),
        ("purchase after as-of", failing(ts >= as_of_ts)),
        ("purchase before 2000", failing(ts < floor_ts)),
        ("repeated line", F.count(F.lit(1)) - F.count_distinct("line_id")),
        ("late arrival", failing(late)),
    ]
    counts = raw.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.coalesce(expr, F.lit(0)).alias(f"_c{i}") for i, (_, expr) in enumerate(checks)])
    entries = [F.struct(F.lit(name).alias("check_name"), F.col(f"_c{i}").cast("bigint").alias("failing_rows"))
               for i, (name, _) in enumerate(checks)]
    return counts.select("_rows", F.inline(F.array(*entries))).select(
        "check_name", "failing_rows",
        F.try_divide(F.col("failing_rows").cast("double"), F.col("_rows").cast("double")).alias("share"))
