"""Chat formatting with a rotating perspective.

A conversation of several parties gives one training text per participant: that
speaker is the assistant, the others are users under their names, and the spans
of the assistant's turns are the ones to train on.

Conversations are rendered whole.  Only one too large for a single row is cut,
between turns and in reading order, and each of its parts opens with the system
turns shown before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segwise.llm.tables import small_side, stored

ROW_CHARACTERS = 16_000_000  # a text and its working copies then fit a task's memory
SYSTEM = "system"
ASSISTANT, END = "<|assistant|>\n", "<|end|>\n"
READING_ORDER = ("last", "turn", "role", "text")


def _opening(role: Column) -> Column:
    """The mark before a turn of anyone but the assistant; names lose the signs and line breaks that could end it."""
    return F.when(role == SYSTEM, F.lit("<|system|>\n")).otherwise(
        F.concat(F.lit("<|user name="), F.regexp_replace(F.coalesce(role, F.lit("unknown")), r"[<|>\r\n]+", " "), F.lit("|>\n")))


def _size() -> Column:
    """Characters of a rendered turn."""
    return (F.length(_opening(F.col("role"))) + F.coalesce(F.length("text"), F.lit(0)) + len(END)).cast("bigint")


def _in_parts(turns: DataFrame, most: int) -> DataFrame:
    """``turns`` of large conversations with their part, and the system turns that later parts repeat.

    Running sums over ranges of the reading order spread one conversation over many tasks.
    """
    ranges = turns.repartitionByRange("conv_id", "last", "turn", "role", F.substring("text", 1, 256))
    ranges = stored(ranges.withColumn("range", F.spark_partition_id()), "turns")
    earlier = Window.partitionBy("c").orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(F.col("conv_id").alias("c"), F.col("range").alias("r")).agg(F.sum("size").alias("sum")).select(
        "c", "r", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("conv_id", "range").orderBy(*READING_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    place = F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    own = (ranges.join(small_side(starts), F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("range") == F.col("r")))
           .withColumn("part", F.floor(place / most).cast("bigint")).withColumn("repeated", F.lit(False)).drop("c", "r", "start", "range"))

    first = own.where(F.col("role") == SYSTEM).groupBy("conv_id", "role", "text", "size").agg(F.min(F.struct("part", "last", "turn")).alias("first"))
    parts = own.select(F.col("conv_id").alias("c"), "part").distinct()
    again = first.join(parts, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") > F.col("first.part"))).select(
        "conv_id", "first.last", "first.turn", "role", "text", "size", "part", F.lit(True).alias("repeated"))
    return own.unionByName(again)


def rotated_dialogues(conversations: DataFrame, most: int = ROW_CHARACTERS) -> DataFrame:
    """Each conversation (conv_id, turn, role, text) from the view of every participant.

    Returns ``conv_id``, ``speaker``, ``part``, ``repeated``, ``n_turns``,
    ``text`` and ``trained``: the spans (start, end, in characters) of the
    speaker's words and their end marks.  ``system`` turns are shown to all and
    are no participant's.  Markers inside texts lose their bars, and names the signs of
    markers, so neither can open a turn.

    A conversation is one text (part 0) unless it has over ``most`` characters.
    Then a new part starts with the first turn after each multiple of ``most``.
    The first ``repeated`` characters of a part are the different system turns of
    earlier parts, which ``n_turns`` does not count.  The parts of a speaker in
    ascending order, each without these characters, join to the whole text.

    Turns are ordered by number, then role and text.  Rows equal in all four
    columns are one turn.  A null text is an empty turn, a null role an unknown
    user, and null turn numbers come last.  A null conv_id is a conversation of
    its own.  Conversations without participants give no rows.
    """
    rows = conversations.select("conv_id", "turn", "role", "text")
    turns = rows.distinct().select("conv_id", F.col("turn").isNull().alias("last"), "turn", "role", F.regexp_replace(
        F.coalesce("text", F.lit("")), r"<\|+", "<").alias("text")).withColumn("size", _size())
    shown = turns.withColumn("part", F.lit(0).cast("bigint")).withColumn("repeated", F.lit(False))
    large = stored(rows.groupBy(F.col("conv_id").alias("c")).agg(F.sum(_size()).alias("sum")).where(F.col("sum") > most).select("c"), "large")
    if count := large.count():
        large, same = small_side(large, count), F.col("conv_id").eqNullSafe(F.col("c"))
        shown = shown.join(large, same, "left_anti").unionByName(_in_parts(turns.join(large, same, "left_semi"), most))

    before = Window.partitionBy("conv_id", "part").orderBy(F.desc("repeated"), *READING_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    parts = shown.withColumn("at", F.coalesce(F.sum("size").over(before), F.lit(0))).groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_list(F.struct("at", "role", "text"))).alias("turns"), F.count_if(~F.col("repeated")).cast("int").alias("n_turns"),
        F.sum(F.when(F.col("repeated"), F.col("size")).otherwise(0)).cast("int").alias("repeated"))

    speakers = rows.where(F.col("role") != SYSTEM).select(F.col("conv_id").alias("c"), F.col("role").alias("speaker")).distinct()
    views = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("c"))).drop("c")
    speaks = lambda turn: F.coalesce(turn["role"] == F.col("speaker"), F.lit(False))
    text = F.array_join(F.transform("turns", lambda t: F.concat(
        F.when(speaks(t), F.lit(ASSISTANT)).otherwise(_opening(t["role"])), t["text"], F.lit(END))), "")

    def span(turn: Column, earlier: Column) -> Column:
        # Places count the speaker's turns with a user's mark; each one before this turn moves it by the difference.
        start = turn["at"] + earlier * (len(ASSISTANT) - F.length(_opening(F.col("speaker")))) + len(ASSISTANT)
        return F.struct(start.cast("int").alias("start"), (start + F.length(turn["text"]) + len(END)).cast("int").alias("end"))

    return views.select("conv_id", "speaker", "part", "repeated", "n_turns", text.alias("text"),
                        F.transform(F.filter("turns", speaks), span).alias("trained"))
