"""Map stored tables onto the canonical purchase shape.

The canonical purchase rows have four columns:

``customer_id``   grouping key, any type, compared exactly
``order_id``      counted distinct per customer
``purchase_ts``   ``timestamp_ntz``; only a customer's latest one matters
``value``         exact ``decimal`` amount, summed over every row

Only these four columns are selected, so Parquet scans read nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Decimal used for amounts that arrive as doubles: wide enough for any sum,
# with enough fractional digits to keep a double's shortest decimal form.
DOUBLE_AMOUNT_TYPE = "decimal(38,10)"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table by name from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def exact_amount(df: DataFrame, value: str) -> Column:
    """The amount as an exact decimal, so sums do not depend on row order."""
    return F.col(value) if dict(df.dtypes)[value].startswith("decimal") else F.col(value).cast(DOUBLE_AMOUNT_TYPE)


def as_transactions(df: DataFrame, customer: str, order: str, date: str, value: str,
                    value_type: str | None = None) -> DataFrame:
    """Select and rename the four purchase columns of any table.

    Amounts are cast to an exact decimal (``value_type``, or a wide decimal
    for floating-point sources) so sums do not depend on row order.
    """
    amount = F.col(value).cast(value_type) if value_type else exact_amount(df, value)
    return df.select(
        F.col(customer).alias("customer_id"),
        F.col(order).alias("order_id"),
        F.col(date).cast("timestamp_ntz").alias("purchase_ts"),
        amount.alias("value"),
    )


def purchase_transactions(raw: DataFrame) -> DataFrame:
    """Purchase lines of ``customer_transactions`` in canonical form."""
    return as_transactions(raw, "customer_id", "order_id", "purchase_date", "order_value")


def deduplicate_lines(raw: DataFrame, key: str = "line_id") -> DataFrame:
    """Keep one row per source line.

    Re-delivered copies agree in every column, so any survivor will do;
    ``dropDuplicates`` on the key aggregates map-side first, so a hot key
    never gathers all of its copies in one task.
    """
    return raw.dropDuplicates([key])


def order_transactions(orders: DataFrame) -> DataFrame:
    """One purchase per order of the shared ``orders`` table."""
    return as_transactions(orders, "o_custkey", "o_orderkey", "o_orderdate", "o_totalprice")


def lineitem_transactions(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines summed per order and joined to their orders.

    Both sides are large and keyed by order.  The sum comes first, so the join
    reuses its partitioning and carries one row per order.
    """
    amount = exact_amount(lineitem, "l_extendedprice")
    lines = lineitem.groupBy("l_orderkey").agg(F.sum(amount).alias("l_extendedprice"))
    heads = orders.select("o_orderkey", "o_custkey", "o_orderdate")
    joined = lines.join(heads, lines.l_orderkey == heads.o_orderkey, "inner")
    return as_transactions(joined, "o_custkey", "l_orderkey", "o_orderdate", "l_extendedprice")


def event_transactions(events: DataFrame, event_type: str = "purchase") -> DataFrame:
    """Purchase events (exact, case-sensitive type match) as purchases."""
    chosen = events.where(F.col("event_type") == F.lit(event_type))
    return as_transactions(chosen, "user_id", "event_id", "ts", "value")
