"""Hand-made cases for metrics, scorers and rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from segwise.functions.rules import rule_segment
from segwise.operators import metrics as M
from segwise.operators import scoring as S
from segwise.operators.ranking import values_at_ranks


def _metrics(spark, column, values):
    # Other metrics get distinct values so only ``column`` can repeat edges.
    rows = [(f"C{i:03d}", i + 1, i + 1, Decimal(i + 1)) for i in range(len(values))]
    df = spark.createDataFrame(rows, "customer_id string, recency_days bigint, frequency bigint, monetary decimal(12,2)")
    return df.withColumn(column, F.element_at(F.array(*[F.lit(v) for v in values]),
                                              (F.substring("customer_id", 2, 3).cast("int") + 1)).cast(
        df.schema[column].dataType))


def _scores(df, score):
    return [r[score] for r in df.orderBy("customer_id").collect()]


def test_remainders_and_ties(spark):
    money = _metrics(spark, "monetary", [10, 20, 30, 40, 50, 60, 70])
    assert _scores(S.ntile_scores(money), "m_score") == [1, 1, 2, 2, 3, 4, 5]
    assert _scores(S.quantile_scores(money), "m_score") == [1, 1, 2, 3, 4, 5, 5]
    freq = _metrics(spark, "frequency", [1, 2, 2, 2, 3, 4, 5, 6, 7, 8, 9])
    assert _scores(S.ntile_scores(freq), "f_score") == [1, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    assert _scores(S.quantile_scores(freq), "f_score") == [1, 1, 1, 1, 2, 3, 3, 4, 4, 5, 5]
    three = _metrics(spark, "recency_days", [30, 20, 10])
    assert _scores(S.ntile_scores(three), "r_score") == [1, 2, 3]
    repeated = _metrics(spark, "frequency", [1, 1, 1, 1, 1, 1, 2, 3, 4, 5])
    with pytest.raises(S.DuplicateEdgesError):
        S.quantile_scores(repeated)
    kept = S.quantile_scores(repeated, on_duplicate_edges="keep")
    assert len(kept.collect()) == 10


@pytest.mark.parametrize("rows, accuracy", [(3, 100), (1000, 100), (5003, 20)])
def test_values_at_ranks_equal_a_sort(spark, rows, accuracy):
    # Made-up values: a third are equal, the others spread out.
    df = spark.range(rows).select((F.col("id") % 2).alias("g"), F.when(F.col("id") % 3 == 0, 50.0).otherwise(
        F.pmod(F.xxhash64("id"), F.lit(997)).cast("double")).alias("value"))
    shares = [0.2, 0.5, 0.8]
    found = values_at_ranks(df, ["g"], lambda n: F.array(*[F.floor(n * share).cast("bigint") for share in shares]), shares, 2, accuracy).collect()
    expected = set()
    for g in (0, 1):
        values = sorted(row["value"] for row in df.where(f"g = {g}").collect())
        for share in shares:
            rank = int(len(values) * share)
            expected.add((g, len(values), rank, values[rank], sum(v < values[rank] for v in values)))
    assert {tuple(row) for row in found} == expected


def test_equal_count_scores_with_a_hot_value_equal_a_sort(spark):
    # Made-up customers: two thirds bought once.
    df = spark.range(2003).select(F.md5(F.col("id").cast("string")).alias("customer_id"), (F.col("id") % 50).alias("recency_days"),
                                  F.greatest(F.col("id") % 9 - 4, F.lit(1)).alias("frequency"), F.col("id").cast("decimal(12,2)").alias("monetary"))
    ordered = [row["customer_id"] for row in df.orderBy("frequency", "customer_id").collect()]
    scores = {row["customer_id"]: row["f_score"] for row in S.ntile_scores(df).collect()}
    size, more = divmod(len(ordered), 5)
    expected = [score for score in range(1, 6) for _ in range(size + (score <= more))]
    assert [scores[customer] for customer in ordered] == expected


def test_rules_over_all_triples(spark):
    triples = spark.createDataFrame([(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)],
                                    "r int, f int, m int")
    counts = {row["s"]: row["count"] for row in triples.select(
        rule_segment(F.col("r"), F.col("f"), F.col("m")).alias("s")).groupBy("s").count().collect()}
    assert counts == {"Champions": 8, "Loyal": 12, "New Customers": 20, "At Risk": 10, "Lost": 20, "Potential": 55}
    cases = spark.createDataFrame([(1, 5, 5), (2, 3, 3), (5, 1, 5), (2, 2, 5), (1, 5, 2)], "r int, f int, m int")
    got = [r[0] for r in cases.select(rule_segment(F.col("r"), F.col("f"), F.col("m"))).collect()]
    assert got == ["Loyal", "At Risk", "New Customers", "Lost", "Potential"]


def test_metric_rules(spark):
    # Made-up purchases: an order over two rows, a return, tiny amounts, nulls.
    rows = [("A", 1, dt.datetime(2026, 1, 8, 15), Decimal("10.00")),
            ("A", 1, dt.datetime(2026, 1, 5), Decimal("5.50")),
            ("A", 2, dt.datetime(2026, 1, 6), Decimal("-3.00")),
            ("B", 3, dt.datetime(2026, 1, 10, 15), Decimal("0.004")),
            ("B", 3, None, Decimal("0.004")),
            ("C", None, None, None),
            (None, 9, dt.datetime(2026, 1, 1), Decimal("100"))]
    tx = spark.createDataFrame(rows, "customer_id string, order_id bigint, purchase_ts timestamp_ntz, value decimal(12,3)")
    cal = {r["customer_id"]: r for r in M.customer_metrics(tx, "2026-01-10").collect()}
    assert set(cal) == {"A", "B", "C"}
    assert (cal["A"]["recency_days"], cal["A"]["frequency"], cal["A"]["monetary"]) == (2, 2, Decimal("12.500"))
    assert cal["B"]["recency_days"] == 0 and cal["C"]["recency_days"] is None
    assert cal["C"]["frequency"] == 0 and cal["C"]["monetary"] == 0
    rounded = {r["customer_id"]: r for r in M.customer_metrics(tx, "2026-01-10", money_places=2).collect()}
    assert rounded["B"]["monetary"] == Decimal("0.01")
    el = {r["customer_id"]: r for r in M.customer_metrics(tx, "2026-01-10 00:00:00", day_count="elapsed").collect()}
    assert el["A"]["recency_days"] == 1 and el["B"]["recency_days"] == -1
    dated = M.customer_metrics(tx, "2026-01-10", drop_undated=True).collect()
    assert {r["customer_id"] for r in dated} == {"A", "B"}


def test_scores_survive_repartitioning(spark):
    rows = [(f"C{i:04d}", (i * 37) % 101, (i * 11) % 7 + 1, Decimal(i % 53)) for i in range(300)]
    df = spark.createDataFrame(rows, "customer_id string, recency_days bigint, frequency bigint, monetary decimal(12,2)")
    a = {r["customer_id"]: (r["r_score"], r["f_score"], r["m_score"]) for r in S.ntile_scores(df).collect()}
    b = {r["customer_id"]: (r["r_score"], r["f_score"], r["m_score"])
         for r in S.ntile_scores(df.repartition(7, "frequency")).collect()}
    assert a == b
    sizes = {}
    for r, f, m in a.values():
        sizes[f] = sizes.get(f, 0) + 1
    assert max(sizes.values()) - min(sizes.values()) <= 1
