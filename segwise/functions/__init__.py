"""Column expressions shared by the operators: all built-in Spark SQL, no UDFs."""

from segwise.functions.days import calendar_days, elapsed_days
from segwise.functions.numbers import half_up, half_up_ratio
from segwise.functions.rules import (
    CLUSTER_LABELS,
    REPORT_ORDER,
    RULE_LABELS,
    rf_code,
    rule_segment,
)

__all__ = [
    "calendar_days", "elapsed_days", "half_up", "half_up_ratio",
    "CLUSTER_LABELS", "REPORT_ORDER", "RULE_LABELS", "rf_code", "rule_segment",
]
