"""Small numeric helpers of the text classifiers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwise.llm.tables import small_side

SLICE = 4096  # numbers in one row of a summed array


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` from each ``first`` to the next; empty ranges give zeros."""
    result = np.zeros((len(first) - 1, *values.shape[1:]), dtype=values.dtype)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        result[filled] = np.add.reduceat(values, first[:-1][filled], axis=0)
    return result


def slices(total: np.ndarray) -> pd.DataFrame:
    """A task's partial sums as rows (slice, numbers); slices of zeros are left out."""
    parts = total.astype(np.float32).reshape(-1, SLICE)
    used = np.flatnonzero(parts.any(axis=1))
    return pd.DataFrame({"slice": used.astype(np.int32), "numbers": [parts[i].tobytes() for i in used]})


def summed(partial: DataFrame, size: int) -> np.ndarray:
    """Add up the partial arrays of all tasks; ``size`` is fixed, so the result fits the driver."""

    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(SLICE)
        for numbers in rows["numbers"]:
            total += np.frombuffer(numbers, dtype=np.float32)
        return pd.DataFrame({"slice": [key[0]], "numbers": [total.tobytes()]})

    result = np.zeros(size)
    for row in partial.groupBy("slice").applyInPandas(add, "slice int, numbers binary").collect():
        result[row["slice"] * SLICE:(row["slice"] + 1) * SLICE] = np.frombuffer(row["numbers"])
    return result


def wide_tasks(df: DataFrame) -> DataFrame:
    """``df`` in a few partitions per core at most, where every task keeps a large array."""
    return df.coalesce(4 * df.sparkSession.sparkContext.defaultParallelism)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts (text, label) of about ``rows`` labelled documents, or of all if there are fewer.

    The choice depends on the id alone, so a rerun fits the same model.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label in (0, 1) and doc_id is not null")
    count = known.count()
    if count > rows:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * rows // count)
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(
        small_side(known.dropDuplicates(["doc_id"])), "doc_id").select("text", "label")
