"""Repair of conversations whose turns do not alternate as they should.

A well-formed conversation is empty, or an optional system turn and then pairs
of a user and an assistant turn.  A generalised LR parser reads the turns and may
delete, rerole or insert some at a price.  It follows all readings at once in a
graph-structured stack, whose equal tops are merged: of their readings only the
cheapest lives on, of equally cheap ones that with the least audit.

The readings of a run of turns, from each stack top to each other one, do not
depend on what surrounds the run.  So a long conversation is read in runs by many
tasks, and the readings of neighbouring runs are joined afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwise.llm.tables import stored

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
RUN_BITS = 12  # a run has at most 4096 turns

# Stack tops: nothing read, a system turn, a user turn, complete pairs.
START, SYSTEM, USER, PAIRS = "^sup"
# Top after a turn of that role.  An assistant turn completes a pair, which is
# reduced at once together with the pairs before it.
GOTO = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (PAIRS, "u"): USER, (USER, "a"): PAIRS}
ACCEPTED = (START, PAIRS)

# One character per turn: the initial of its role (o for others), as a capital if
# the turn is truncated, as a digit if it must go.
SOUND, TRUNCATED, MUST_GO = "suao", "SUAO", "1234"

Reading = tuple[int, str]  # cost and audit, the initials of the edits in order
MOVES = "array<struct<before:string,after:string,cost:bigint,audit:string>>"


def _actions(code: str) -> list[tuple[str, int, str | None]]:
    """Edits that a turn allows: initial, cost and the role it then has (None: no turn)."""
    if code in MUST_GO:
        return [(DELETE, DELETE_COST, None)]
    extra = TRUNCATED_COST if code in TRUNCATED else 0
    rerole = [(REROLE, REROLE_COST + extra, role) for role in "ua"]
    return [(DELETE, DELETE_COST, None), (KEEP, extra, code.lower()), *rerole]


ACTIONS = {code: _actions(code) for code in SOUND + TRUNCATED + MUST_GO}


def _merge(tops: dict[str, Reading], top: str, reading: Reading) -> bool:
    """Let ``reading`` end in ``top`` if no better one does."""
    if top in tops and tops[top] <= reading:
        return False
    tops[top] = reading
    return True


def _with_inserts(tops: dict[str, Reading]) -> dict[str, Reading]:
    """``tops`` and all that inserted turns make of them."""
    waiting = list(tops)
    while waiting:
        top = waiting.pop()
        cost, audit = tops[top]
        for role in "ua":
            after = GOTO.get((top, role))
            if after and _merge(tops, after, (cost + INSERT_COST, audit + INSERT)):
                waiting.append(after)
    return tops


@lru_cache(maxsize=100_000)
def read_run(codes: str) -> dict[tuple[str, str], Reading]:
    """The best reading of a run of turns from each stack top to each other one."""
    result = {}
    for before in (START, SYSTEM, USER, PAIRS):
        tops = _with_inserts({before: (0, "")})
        for code in codes:
            after: dict[str, Reading] = {}
            for top, (cost, audit) in tops.items():
                for edit, price, role in ACTIONS[code]:
                    target = GOTO.get((top, role)) if role else top
                    if target:
                        _merge(after, target, (cost + price, audit + edit))
            tops = _with_inserts(after)
        result |= {(before, top): reading for top, reading in tops.items()}
    return result


def join_runs(runs: list[dict[tuple[str, str], Reading]]) -> dict[tuple[str, str], Reading]:
    """The best readings of consecutive runs together, joined pair by pair."""
    while len(runs) > 1:
        joined = []
        for left, right in zip(runs[::2], runs[1::2]):
            both: dict = {}
            for (before, middle), (cost, audit) in left.items():
                for (start, after), (more, rest) in right.items():
                    if start == middle:
                        _merge(both, (before, after), (cost + more, audit + rest))
            joined.append(both)
        runs = joined + runs[len(runs) // 2 * 2:]
    return runs[0]


def _read_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the readings of each run as ``moves``."""
    for batch in batches:
        moves = [[{"before": before, "after": after, "cost": cost, "audit": audit} for (before, after), (cost, audit) in read_run(codes).items()]
                 for codes in batch["codes"].to_pylist()]
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(moves, kind)], [*batch.schema.names, "moves"])


def _choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and audit of each conversation from the readings of its runs."""
    for batch in batches:
        best = []
        for runs in batch["runs"].to_pylist():
            whole = join_runs([{(m["before"], m["after"]): (m["cost"], m["audit"]) for m in run["moves"]} for run in runs])
            best.append(min(whole[START, top] for top in ACCEPTED if (START, top) in whole))
        names = ["cost", "audit"]
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["starts"], batch["codes"], pa.array([b[0] for b in best], pa.int64()),
                                          pa.array([b[1] for b in best], pa.string())], ["conv_id", "starts", "codes", *names])


def _edited_turns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each turn of the repaired conversations: its place in the input (null if inserted) and its role.

    A kept turn has no role here, as it keeps its own.
    """
    for batch in batches:
        rows: list[tuple] = []
        for conversation, starts, codes, audit in zip(*(batch[name].to_pylist() for name in ("conv_id", "starts", "codes", "audit"))):
            places = (start["place"] + k for start in starts for k in range(start["turns"]))
            initials, position, after_user = iter(codes), 0, False
            for edit in audit:
                place, initial = (None, None) if edit == INSERT else (next(places), next(initials))
                if edit == DELETE:
                    continue
                role = None if edit == KEEP else "assistant" if after_user else "user"
                after_user = initial in "uU" if edit == KEEP else not after_user
                rows.append((conversation, position, place, role, edit))
                position += 1
                if len(rows) == 50_000:
                    yield _turn_batch(rows, batch.schema.field("conv_id").type)
                    rows = []
        yield _turn_batch(rows, batch.schema.field("conv_id").type)


def _turn_batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    types = [id_type, pa.int64(), pa.int64(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "position", "place", "new_role", "edit"])


def _placed(conversations: DataFrame) -> DataFrame:
    """All turns with their ``place`` in reading order and their code.

    Ranges of the order spread a long conversation, and many equal turns, over tasks.
    """
    order = ["conv_id", "turn", "role", "text", "arrival"]
    last = F.substring(F.rtrim("text", F.lit(" \t\n\v\f\r")), -1, 1)
    rows = (conversations.select("conv_id", "turn", "role", "text").withColumn("arrival", F.monotonically_increasing_id())
            .repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 256), "arrival").sortWithinPartitions(*order)
            .withColumn("place", F.monotonically_increasing_id()).drop("arrival")
            .withColumn("last", F.coalesce(last, F.lit(""))).withColumn("key", F.sha2(F.coalesce("text", F.lit("")), 256)))
    rows = stored(rows, "turns")
    first = rows.groupBy("conv_id", "role", "key").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated").otherwise("none"))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), F.translate(initial, SOUND, MUST_GO))
            .when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial))
    flagged = rows.drop("text", "key").join(first, "place", "left").withColumn("fault", fault)
    return rows.select("place", "role", "text"), flagged.select("conv_id", "turn", "place", "fault", code.alias("code"))


def repaired_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations (conv_id, turn, role, text) at the least cost.

    Turns are read by number (nulls first), then role and text.  The first of these
    faults counts: ``blank`` (no text), ``duplicate`` (role and text were there
    before) and ``truncated`` (does not end in ``.``, ``!`` or ``?``).  Blank and
    duplicate turns go, truncated ones cost more to keep.

    Returns two tables:

    * a row per conversation: ``gaps`` (missing turn numbers), the counts of the
      three faults, ``illegal`` (neighbours whose roles do not follow each other),
      ``cost`` and ``audit`` (initials of the edits Keep, Rerole, Delete, Insert);
    * a row per repaired turn: ``conv_id``, ``position``, ``role``, ``text``, ``edit``.

    A null conv_id is a conversation of its own, a null text is blank, and a null
    role is one that must be changed.
    """
    texts, turns = _placed(conversations)
    turns = stored(turns, "faults")
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    counts = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"),
        count("blank"), count("duplicate"), count("truncated"))

    runs = turns.groupBy("conv_id", F.shiftright("place", RUN_BITS).alias("run")).agg(
        F.min("place").alias("place"), F.array_sort(F.collect_list(F.struct("place", "code"))).alias("codes"))
    runs = runs.select("conv_id", "place", F.array_join("codes.code", "").alias("codes"))
    runs = runs.mapInArrow(_read_runs, f"{_ddl(runs)}, moves {MOVES}")
    whole = runs.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "codes", "moves"))).alias("runs"))
    whole = whole.select("conv_id", F.transform("runs", lambda run: F.struct(run["place"].alias("place"), F.length(run["codes"]).alias("turns")))
                         .alias("starts"), F.array_join("runs.codes", "").alias("codes"), F.transform("runs", lambda run: F.struct(run["moves"].alias("moves"))).alias("runs"))
    whole = stored(whole.mapInArrow(_choose, f"{_ddl(whole.drop('runs'))}, cost bigint, audit string"), "audits")

    initials = F.translate("codes", TRUNCATED + MUST_GO, SOUND + SOUND)
    illegal = F.length("codes") - 1 - F.regexp_count(initials, F.lit("(?=su|ua|au)"))
    same = F.col("conv_id").eqNullSafe(F.col("id"))
    report = counts.join(whole.select(F.col("conv_id").alias("id"), illegal.cast("bigint").alias("illegal"), "cost", "audit"), same).drop("id")

    edits = whole.mapInArrow(_edited_turns, f"{_ddl(whole.select('conv_id'))}, position bigint, place bigint, new_role string, edit string")
    edits = stored(edits, "edits")
    inserted = edits.where("place is null").select("conv_id", "position", F.col("new_role").alias("role"), F.lit("").alias("text"), "edit")
    others = edits.where("place is not null").join(texts, "place").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), "text", "edit")
    return report, others.unionByName(inserted)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns as ``role:text`` lines (``conv_id``, ``sha256``).

    The turns stream through the hash in order, so even a conversation larger than
    memory is hashed in full.
    """

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, kind = None, None, None
        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for conversation, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if state is None or conversation != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conversation, hashlib.sha256(line)
                else:
                    state.update(b"\n" + line)
            yield rows(done, kind)
        if state is not None:
            yield rows([(current, state.hexdigest())], kind)

    def rows(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])

    lines = turns.select("conv_id", "position", F.concat_ws(":", "role", "text").cast("binary").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(digests, f"{_ddl(turns.select('conv_id'))}, sha256 string")


def repair_report(conversations: DataFrame, conversation_ids: DataFrame | None = None) -> DataFrame:
    """The report of ``repaired_conversations`` with ``repaired_sha256``, the digest of the repaired turns.

    Conversations listed in ``conversation_ids`` without any turn are reported as empty.
    """
    report, turns = repaired_conversations(conversations)
    ids = (conversations if conversation_ids is None else conversation_ids).select("conv_id").distinct()
    for part in (report, conversation_digests(turns)):
        part = part.withColumnRenamed("conv_id", "id")
        ids = ids.join(part, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
    numbers = [F.coalesce(name, F.lit(0)).alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return ids.select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
                      F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
