"""Records of CSV files whose quoted fields may run over several lines.

A file is read in ranges by many tasks, none of which can tell on its own whether
its first line is inside quotes.  But every line says what it would do in either
case: leave the state as it is, swap it, or set it.  A first pass joins these steps
over each range and keeps one row per range.  With the state at the start of every
range known, a second pass puts the records together where they are read.  Only the
pieces of records that run over the border of two ranges are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segwise.operators.scoring import materialize

# The text of a quoted field without its closing quote, and a whole field that ends before a comma.
_OPEN = '[^"]*+(?:""[^"]*+)*+'
_FIELD = f'[ \\t]*+(?:"{_OPEN}"|(?:[^,"][^,]*+)?+)'
OPENS = f'^(?:{_FIELD},)*+[ \\t]*+"{_OPEN}\\z'  # a line that leaves a quoted field open
STAYS_OPEN = f'^{_OPEN}(?:\\z|"[^,]*+,(?:{_FIELD},)*+[ \\t]*+"{_OPEN}\\z)'  # the same for a line that begins inside quotes
RECORDS = ["file_name", "block", "line_no", "line", "continues", "open"]


def _quoted_before(rows: DataFrame, keys: list[str], order: str) -> Column:
    """The joined steps of all earlier rows: ``set`` (the state last set, or null) and ``swaps`` since then."""
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    swaps = F.coalesce(F.sum("swaps").over(Window.partitionBy(*keys).orderBy(order)), F.lit(0))
    # Swaps are counted from the start; those up to the last set state are taken off again.
    rows = rows.withColumn("_set", F.when(F.col("set").isNotNull(), F.struct("set", (swaps - F.col("swaps")).alias("at"))))
    rows = rows.withColumn("_last", F.last("_set", ignorenulls=True).over(before)).withColumn("_swaps", F.coalesce(F.sum("swaps").over(before), F.lit(0)))
    return rows.withColumn("earlier", F.struct(F.col("_last.set").alias("set"), (F.col("_swaps") - F.coalesce("_last.at", F.lit(0))).alias("swaps"))).drop(
        "_set", "_last", "_swaps")


def _state(start: Column, steps: Column) -> Column:
    """Whether a line is inside quotes, from the state before ``steps``."""
    return F.coalesce(steps["set"], start) != (steps["swaps"] % 2 == 1)


def _runs(batch: pa.RecordBatch) -> list[tuple[int, int]]:
    """First and last border of the lines of each range in ``batch``."""
    before, after = batch.slice(0, max(batch.num_rows - 1, 0)), batch.slice(1)
    new = pc.or_(pc.not_equal(before["file_name"], after["file_name"]), pc.not_equal(before["block"], after["block"]))
    borders = [0, *(np.flatnonzero(new.to_numpy(zero_copy_only=False)) + 1), batch.num_rows]
    return list(zip(borders, borders[1:])) if batch.num_rows else []


def _open_after(outside: np.ndarray, inside: np.ndarray, start: bool) -> np.ndarray:
    """Whether each line leaves a quoted field open, with ``start`` before the first of them."""
    swaps = np.cumsum(outside & ~inside)
    last = np.maximum.accumulate(np.where(outside == inside, np.arange(len(outside)), -1))  # the last line that sets the state
    return np.where(last >= 0, outside[last], start) ^ ((swaps - np.where(last >= 0, swaps[last], 0)) % 2 == 1)


def _flags(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in ("outside", "inside")]


def _joined_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per range: its number of lines, and its state at the end if it begins outside or inside of quotes."""
    ranges: dict[tuple, list] = {}
    for batch in batches:
        outside, inside = _flags(batch)
        for a, b in _runs(batch):
            found = ranges.setdefault((batch["file_name"][a].as_py(), batch["block"][a].as_py()), [0, False, True])
            found[:] = [found[0] + b - a, *(bool(_open_after(outside[a:b], inside[a:b], start)[-1]) for start in found[1:])]
    if ranges:
        columns = zip(*[(*key, *found) for key, found in ranges.items()])
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["file_name", "block", "lines", "outside", "inside"])


def _put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each range; the first one may continue an earlier range, and the last one may stay open."""
    key, held, state, continues, number = None, [], False, False, 0

    def rows(text: pa.Array, starts: np.ndarray, stays_open: bool) -> pa.RecordBatch:
        lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(text)), "int32"), text)
        first = np.arange(len(starts)) == 0
        return pa.RecordBatch.from_arrays([
            pa.array([key[0]]).take(pa.array(np.zeros(len(starts), "int64"))), pa.array(np.full(len(starts), key[1])), pa.array(number + starts),
            pc.binary_join(lists, "\n"), pa.array(first & continues), pa.array(np.full(len(starts), stays_open))], RECORDS)

    for batch in batches:
        outside, inside = _flags(batch)
        for a, b in _runs(batch):
            if key != (now := (batch["file_name"][a].as_py(), batch["block"][a].as_py())):
                if held:
                    yield rows(pa.concat_arrays(held), np.array([0]), True)
                key, held, state, number = now, [], batch["start"][a].as_py(), batch["offset"][a].as_py() + 1
                continues = state
            after = _open_after(outside[a:b], inside[a:b], state)
            begins = np.flatnonzero(~np.append(state, after[:-1]))
            closed, state = np.flatnonzero(~after), bool(after[-1])
            end = closed[-1] + 1 if len(closed) else 0
            if end:
                text = pa.concat_arrays([*held, batch["line"].slice(a, end)])
                yield rows(text, np.unique(np.append(0, len(text) - end + begins[begins < end])), False)
                held, continues, number = [], False, number + len(text)
            if end < b - a:
                held.append(batch["line"].slice(a + end, b - a - end))
    if held:
        yield rows(pa.concat_arrays(held), np.array([0]), True)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV files under ``path``: ``file_name``, ``line_no`` of its first line, and ``line``.

    A record ends at a line feed outside of quotes.  Line breaks inside quotes are
    kept as they are.  A quote inside a field that does not begin with one is an
    ordinary character.  An open quote at the end of a file takes in all that
    follows it.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    raw = raw.select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    # Both passes must see the same ranges, also if the cluster grows in between; an RDD keeps them.
    raw = DataFrame(spark._jsparkSession.createDataFrame(raw._jdf.toJavaRDD(), raw._jdf.schema()), spark)
    quoted = F.col("line").contains('"')  # most lines have no quotes and keep the state
    lines = raw.withColumns({"outside": quoted & F.col("line").rlike(OPENS), "inside": ~quoted | F.col("line").rlike(STAYS_OPEN)})

    blocks = materialize(lines.drop("line").mapInArrow(_joined_steps, "file_name string, block long, lines long, outside boolean, inside boolean"))
    # A swap turns both states around; equal ends of both mean that the range sets the state.
    swaps, sets = (F.col("outside") & ~F.col("inside")).cast("int"), F.when(F.col("outside") == F.col("inside"), F.col("outside"))
    blocks = _quoted_before(blocks.select("file_name", "block", "lines", sets.alias("set"), swaps.alias("swaps")), ["file_name"], "block")
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = materialize(blocks.select("file_name", "block", _state(F.lit(False), F.col("earlier")).alias("start"),
                                       F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("offset")))

    # One small row per range; a broadcast join leaves the lines in their order.
    records = lines.join(F.broadcast(blocks), ["file_name", "block"]).mapInArrow(
        _put_together, "file_name string, block long, line_no long, line string, continues boolean, open boolean")
    whole = records.where("not continues and not open").select("file_name", "line_no", "line")
    pieces = materialize(records.where("continues or open"))  # two per range at most
    return whole.unionByName(materialize(_joined_lines(pieces)))


def _joined_lines(lines: DataFrame) -> DataFrame:
    """The records that run over several ranges, from their pieces."""
    starts = F.when(~F.col("continues"), F.col("line_no"))
    within = Window.partitionBy("file_name", "block").orderBy("line_no")
    lines = lines.withColumn("first", F.last(starts, ignorenulls=True).over(within))
    # A record that comes from an earlier range started with the last start there.
    last = lines.groupBy("file_name", "block").agg(F.max("first").alias("last"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = last.select("file_name", "block", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    return (lines.join(last, ["file_name", "block"]).groupBy("file_name", F.coalesce("first", "carried").alias("line_no"))
            .agg(F.array_sort(F.collect_list(F.struct(F.col("line_no").alias("no"), "line"))).alias("lines"))
            .select("file_name", "line_no", F.array_join("lines.line", "\n").alias("line")))
