"""Segment rules and label constants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six rule segments, in the order their rules are tried.
RULE_LABELS = ["Champions", "Loyal", "New Customers", "At Risk", "Lost", "Potential"]

# Cluster names by rank of the centroid's coordinate sum, best first.
CLUSTER_LABELS = ["Champions", "Loyal", "At Risk", "Potential", "Lost"]

# Fixed head of the segment report's row order; other labels follow.
REPORT_ORDER = ["Champions", "Loyal", "At Risk", "Potential", "Lost"]


def rule_segment(r: Column, f: Column, m: Column) -> Column:
    """First matching business rule wins; anything unmatched is 'Potential'.

    A lapsed big spender (1, 5, 5) is 'Loyal' because that rule precedes 'At Risk'.
    """
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), F.lit("Champions"))
            .when((f >= 4) & (m >= 4), F.lit("Loyal"))
            .when((r >= 4) & (f <= 2), F.lit("New Customers"))
            .when((r <= 2) & (f >= 3) & (m >= 3), F.lit("At Risk"))
            .when((r <= 2) & (f <= 2), F.lit("Lost"))
            .otherwise(F.lit("Potential")))


def rf_code(r: Column, f: Column) -> Column:
    """Two-character recency-frequency grid cell, e.g. '54'."""
    return F.concat(r.cast("string"), f.cast("string"))
