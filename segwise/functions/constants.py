"""Bounded constants shipped to executors inside expressions."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_constant(value, ddl: str) -> Column:
    """A bounded nested constant as one JSON literal, parsed and constant-folded by Spark.

    One literal instead of hundreds of ``lit`` calls keeps plan building cheap
    in iterative loops; Python's float repr round-trips exactly.
    """
    return F.from_json(F.lit(json.dumps(value)), ddl)
