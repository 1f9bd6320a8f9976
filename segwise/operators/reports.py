"""Segment report over exported segment records.

Records carry ``segment`` (trimmed label), ``recency``, ``frequency`` and
``monetary``.  Groups are case-sensitive labels, per file or pooled.  Sums are
taken on exact decimals so shares and averages do not depend on row order;
windows run on the aggregated groups only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segwise.functions.rules import CLUSTER_LABELS, REPORT_ORDER
from segwise.operators.segments import ActionCatalog

NO_ACTION = "—"  # em dash shown for labels without a report action
_EXACT = "decimal(38,10)"


def _exact(col: str) -> Column:
    return F.col(col).try_cast(_EXACT)


def _sum_parts(col: str, name: str) -> list:
    """Exact decimal sum of the values that fit ``decimal(38,10)``, plus a
    double sum of any that do not, so no value is ever dropped."""
    exact = _exact(col)
    return [F.sum(exact).alias(f"{name}_d"),
            F.sum(F.when(exact.isNull() & F.col(col).isNotNull(), F.col(col))).alias(f"{name}_x")]


def _joined(name: str) -> Column:
    return F.coalesce(F.col(f"{name}_d").cast("double"), F.lit(0.0)) + F.coalesce(F.col(f"{name}_x"), F.lit(0.0))


def matches_label(segment: Column, name: str) -> Column:
    """Label equals ``name`` ignoring case; an empty name matches every row."""
    if not name:
        return F.lit(True)
    return F.lower(segment) == F.lower(F.lit(name))


def filter_segment(records: DataFrame, name: str) -> DataFrame:
    """Records whose (already trimmed) label equals ``name`` ignoring case."""
    return records.where(matches_label(F.col("segment"), name))


def segment_points(records: DataFrame) -> DataFrame:
    """Points of the five cluster segments (exact, case-sensitive labels)."""
    return records.where(F.col("segment").isin(*CLUSTER_LABELS)).select(
        "file_id", "line_no", "segment", "recency", "frequency", "monetary")


def segment_report(records: DataFrame, catalog: ActionCatalog, by_file: bool = True,
                   segment_filter: str = "") -> DataFrame:
    """Per (file and) label: customers, revenue, shares, means, action and position.

    The fixed labels come first in report order, then other labels by revenue
    descending and label ascending.  Shares are within the file (or pool) and
    within the filtered rows when ``segment_filter`` is given.
    """
    keys = ["file_id"] if by_file else []
    rows = filter_segment(records, segment_filter)
    grouped = rows.groupBy(*keys, "segment").agg(
        F.count(F.lit(1)).alias("customers"),
        *_sum_parts("monetary", "_rev"), *_sum_parts("recency", "_rec"), *_sum_parts("frequency", "_freq"),
    )
    scope = Window.partitionBy(*keys)
    grouped = grouped.withColumn(
        "_total", F.coalesce(F.sum("_rev_d").over(scope).cast("double"), F.lit(0.0))
        + F.coalesce(F.sum("_rev_x").over(scope), F.lit(0.0))) \
        .select("*", *[_joined(n).alias(n) for n in ("_rev", "_rec", "_freq")])
    fixed = F.array_position(F.array(*[F.lit(x) for x in REPORT_ORDER]), F.col("segment"))
    order = Window.partitionBy(*keys).orderBy(
        F.when(fixed > 0, fixed).otherwise(F.lit(len(REPORT_ORDER) + 1)),
        F.desc("_rev"), F.asc("segment"))
    total_rev = F.col("_total")
    count = F.col("customers").cast("double")
    action = F.coalesce(catalog.english(F.col("segment")), F.lit(NO_ACTION))
    return grouped.select(
        *keys,
        "segment",
        F.row_number().over(order).cast("int").alias("position"),
        F.col("customers").cast("bigint"),
        (F.lit(100.0) * count / F.sum("customers").over(scope).cast("double")).alias("pct_customers"),
        F.col("_rev").alias("revenue"),
        F.when(total_rev != 0, F.lit(100.0) * F.col("_rev") / total_rev).alias("pct_revenue"),
        (F.col("_rec") / count).alias("avg_recency"),
        (F.col("_freq") / count).alias("avg_frequency"),
        (F.col("_rev") / count).alias("avg_monetary"),
        action.alias("action"),
    )


def printed_reports(records: DataFrame, catalog: ActionCatalog, requested: list[str]) -> DataFrame:
    """The report of each file for each ``requested`` label ('' for all), with its totals, as it is printed.

    All come from one aggregation.  Values are rounded half-up where they are exact:
    to whole numbers, but to one place for ``pct_revenue`` and ``avg_frequency`` and to
    two for ``total_revenue``.  The totals are those of the rows that match.
    """
    labels = F.filter(F.array(*[F.lit(name) for name in requested]), lambda name: (name == "") | (F.lower("segment") == F.lower(name)))
    groups = records.withColumn("requested", F.explode(labels)).groupBy("requested", "file_id", "segment").agg(
        F.count(F.lit(1)).alias("customers"), *_sum_parts("monetary", "_rev"), *_sum_parts("recency", "_rec"), *_sum_parts("frequency", "_freq"))
    file = Window.partitionBy("requested", "file_id")
    groups = groups.select("*", *[_joined(name).alias(name) for name in ("_rev", "_rec", "_freq")], F.sum("_rev_d").over(file).alias("_total_d"),
                           F.sum("_rev_x").over(file).alias("_total_x"), F.sum("customers").over(file).alias("total_customers"))
    groups = groups.withColumn("_total", _joined("_total"))

    def rounded(name: str, places: int, by: str | None = None, times: int = 1) -> Column:
        """The value, or ``times`` its ratio to ``by``, exactly if no part is too large for a decimal."""
        decimal = lambda part: (F.when(F.col(f"{part}_x").isNull(), F.col(f"{part}_d")) if f"{part}_x" in groups.columns else F.col(part)).try_cast("decimal(22,4)")
        exact, double = decimal(name) * times, F.col(name).cast("double") * times
        if by:
            exact, double = F.try_divide(exact, decimal(by)), F.try_divide(double, F.col(by).cast("double"))
        return F.coalesce(F.round(exact, places).cast("double"), F.round(double, places))

    fixed = F.array_position(F.array(*[F.lit(x) for x in REPORT_ORDER]), F.col("segment"))
    order = file.orderBy(F.when(fixed > 0, fixed).otherwise(len(REPORT_ORDER) + 1), F.desc("_rev"), "segment")
    return groups.select(
        "requested", "file_id", "segment", F.row_number().over(order).alias("position"), "customers",
        rounded("customers", 0, "total_customers", 100).alias("pct_customers"), rounded("_rev", 0).alias("revenue"),
        rounded("_rev", 1, "_total", 100).alias("pct_revenue"), rounded("_rec", 0, "customers").alias("avg_recency"),
        rounded("_freq", 1, "customers").alias("avg_frequency"), rounded("_rev", 0, "customers").alias("avg_monetary"),
        F.coalesce(catalog.english(F.col("segment")), F.lit(NO_ACTION)).alias("action"),
        "total_customers", F.count(F.lit(1)).over(file).alias("total_segments"), rounded("_total", 2).alias("total_revenue"))


def report_totals(records: DataFrame) -> DataFrame:
    """Per file: rows, distinct labels (case-sensitive, empty included), revenue to 2 places."""
    grouped = records.groupBy("file_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_distinct("segment").cast("bigint").alias("segments"),
        *_sum_parts("monetary", "_rev"))
    rounded = (F.coalesce(F.round(F.col("_rev_d"), 2).cast("double"), F.lit(0.0))
               + F.coalesce(F.round(F.col("_rev_x"), 2), F.lit(0.0)))
    return grouped.select("file_id", "customers", "segments", rounded.alias("total_revenue"))


def with_file_actions(records: DataFrame, catalog: ActionCatalog) -> DataFrame:
    """English and Spanish action of the exact label; other labels get nulls."""
    return records.select("file_id", "line_no", "customer_id", "segment",
                          catalog.english(F.col("segment")).alias("action_en"),
                          catalog.spanish(F.col("segment")).alias("action_es"))
