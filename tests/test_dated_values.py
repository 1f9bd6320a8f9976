"""Amounts by period from daily summaries, and actions with periods of validity."""

from __future__ import annotations

import bisect
import datetime as dt
from collections import defaultdict
from decimal import Decimal

from segwise.operators.dated_actions import overlapping_periods, with_dated_actions
from segwise.operators.value_summaries import period_edges, read_summaries, store_summaries
from segwise.plans import rfm
from tests.conftest import scale_dir

TX = "customer_id string, order_id bigint, purchase_ts timestamp_ntz, value decimal(12,2)"


def _period(day: dt.date, name: str) -> dt.date:
    return day.replace(day=1, month={"month": day.month, "quarter": (day.month - 1) // 3 * 3 + 1, "year": 1}[name])


def test_edges_are_near_their_ranks(spark):
    data_dir, amounts = scale_dir("sf0.01"), defaultdict(list)
    for row in rfm.purchases(spark, data_dir).where("value is not null and year(purchase_ts) between 2023 and 2025").collect():
        for name in ("month", "quarter", "year"):
            amounts[name, _period(row["purchase_ts"].date(), name)].append(float(row["value"]))
    found = rfm.purchase_value_edges(spark, data_dir).collect()
    assert {(row["period"], row["period_start"], row["edge"]) for row in found} == {(*key, j) for key in amounts for j in range(1, 5)}
    for row in found:
        values = sorted(amounts[row["period"], row["period_start"]])
        low, high = bisect.bisect_left(values, row["edge_value"]), bisect.bisect_right(values, row["edge_value"]) - 1
        wanted, allowed = row["edge"] / 5 * (len(values) - 1), max(1, 0.01 * len(values))
        assert row["purchases"] == len(values) and low <= high  # an amount of the period
        assert low - allowed <= wanted <= high + allowed


def test_late_rows_change_only_their_day(spark, tmp_path):
    path, first, last = str(tmp_path / "summaries"), dt.date(2024, 1, 1), dt.date(2024, 2, 29)
    rows = [("C1", i, dt.datetime(2024, 1 + i % 2, 1 + i % 28, 9), Decimal(i)) for i in range(200)] + [("C1", 1, None, Decimal(1)), ("C1", 1, dt.datetime(2024, 1, 2), None)]
    store_summaries(spark.createDataFrame(rows, TX), path)
    before = {row["day"]: (row["purchases"], bytes(row["sketch"])) for row in read_summaries(spark, path).collect()}
    late = [("C2", 7, dt.datetime(2024, 1, 3, 8), Decimal(5000))]
    store_summaries(spark.createDataFrame(rows + late, TX), path, [dt.date(2024, 1, 3)])
    after = {row["day"]: (row["purchases"], bytes(row["sketch"])) for row in read_summaries(spark, path).collect()}
    assert [day for day in before if before[day] != after[day]] == [dt.date(2024, 1, 3)] and before.keys() == after.keys()
    year = [row for row in period_edges(read_summaries(spark, path), first, last).collect() if row["period"] == "year"]
    assert [row["purchases"] for row in year] == [201] * 4


def test_actions_follow_their_periods(spark):
    day = lambda text: dt.date.fromisoformat(text)
    catalog = spark.createDataFrame([
        ("Lost", "call", "llamar", day("2024-01-01"), day("2024-03-01")), ("Lost", "write", None, day("2024-02-01"), day("2024-04-01")),
        ("Loyal", "thank", "gracias", day("2024-03-01"), None), ("Lost", "wait", "esperar", day("2024-04-01"), None),
    ], "segment string, action_en string, action_es string, valid_from date, valid_to date")
    rows = [(day(f"2024-0{month}-01"), customer, segment) for month in range(1, 5) for customer, segment in (("a", "Lost"), ("b", "Lost"), ("c", "Loyal"), ("d", None))]
    found = with_dated_actions(spark.createDataFrame(rows, "as_of date, customer_id string, segment string"), catalog).collect()
    assert len(found) == len(rows)
    actions = {(row["as_of"].month, row["customer_id"]): row["action_en"] for row in found}
    assert [actions[month, "b"] for month in range(1, 5)] == ["call", "write", "write", "wait"]
    assert [actions[month, "c"] for month in range(1, 5)] == [None, None, "thank", "thank"] and actions[4, "d"] is None
    assert [tuple(row) for row in overlapping_periods(catalog).collect()] == [("Lost", day("2024-02-01"), day("2024-03-01"), "write")]
