"""The orders slice against known segment sizes and revenue at three scales."""

from __future__ import annotations

import pytest

from segwise.operators import reports as R
from segwise.operators.segments import ActionCatalog
from segwise.plans import rfm
from tests.conftest import scale_dir

EXPECTED = {
    "sf0.001": {"Champions": (29, 100171346.83), "Loyal": (21, 75964933.92), "New Customers": (13, 26081587.66),
                "At Risk": (8, 21458471.91), "Potential": (39, 85859075.01), "Lost": (40, 64911376.28)},
    "sf0.01": {"Champions": (255, 897035789.36), "Loyal": (237, 821714287.24), "New Customers": (163, 295787056.76),
               "At Risk": (103, 267428801.90), "Potential": (434, 954166346.10), "Lost": (308, 522307338.70)},
    "sf0.1": {"Champions": (2370, 8418791547.57), "Loyal": (2394, 8306693628.44),
              "New Customers": (1891, 3458700013.22), "At Risk": (1075, 2848437246.19),
              "Potential": (4204, 9283303269.18), "Lost": (3065, 5207465553.96)},
}


@pytest.mark.parametrize("scale", sorted(EXPECTED))
def test_orders_segment_revenue(spark, scale):
    rows = rfm.orders_segment_revenue(spark, scale_dir(scale)).collect()
    got = {r["segment"]: (r["customers"], r["total_revenue"]) for r in rows}
    assert got == EXPECTED[scale]
    revenues = [r["total_revenue"] for r in rows]
    assert revenues == sorted(revenues, reverse=True)


def test_invalid_amounts_count_as_zero(spark):
    actions = spark.createDataFrame([("report", "Lost", "Win back", None)],
                                    "action_set string, segment string, action_en string, action_es string")
    # Made-up records of one segment whose amounts are 'abc', empty and '10' after parsing.
    recs = spark.createDataFrame([(1, 2, None, "Lost", 1.0, 1.0, 0.0), (1, 3, None, "Lost", 1.0, 1.0, 0.0),
                                  (1, 4, None, "Lost", 1.0, 1.0, 10.0)],
                                 "file_id bigint, line_no int, customer_id string, segment string, "
                                 "recency double, frequency double, monetary double")
    row = R.segment_report(recs, ActionCatalog.load(actions, "report")).first()
    assert (row["customers"], row["revenue"], row["pct_revenue"]) == (3, 10.0, 100.0)
