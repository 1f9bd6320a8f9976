"""Sharding by fixed virtual slots.

Records are hashed into 4096 slots, for good.  Slots, not records, are assigned
to shards: the bytes of each slot are summed, and a stored, versioned map says
which shard holds which slot.  When shards are added or sizes drift, the map is
edited: only the slots that must move do, and only their records are copied.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segwise.llm.tables import stored
from segwise.session import new_output_dir
from segwise.sources.files import publish, read_current

SLOTS = 4096
SLOT_MAP = "version int, slot int, shard int, bytes bigint, records bigint, start bigint"


def assign_slots(sizes: dict[int, int], shards: int, previous: dict[int, int] | None = None) -> dict[int, int]:
    """Shard of each slot, with near equal bytes.

    Without ``previous`` the largest slots go first, each to the lightest shard.
    With it slots keep their shard unless that is gone or overfull.
    """
    loads = [0] * shards
    kept: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    free = []
    for slot, size in sizes.items():
        shard = (previous or {}).get(slot, shards)
        if shard < shards:
            kept[shard].append((size, slot))
            loads[shard] += size
        else:
            free.append((size, slot))
    mean = sum(sizes.values()) / shards
    for shard, own in enumerate(kept):
        own.sort()
        while own and loads[shard] - own[0][0] >= mean:  # the smallest slots level it most closely
            size, slot = own.pop(0)
            loads[shard] -= size
            free.append((size, slot))
    lightest = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(lightest)
    result = {slot: shard for shard, own in enumerate(kept) for _, slot in own}
    for size, slot in sorted(free, key=lambda x: (-x[0], x[1])):
        load, shard = heapq.heappop(lightest)
        result[slot] = shard
        heapq.heappush(lightest, (load + size, shard))
    return result


def _sizes(documents: DataFrame) -> DataFrame:
    """Size of each record in bytes, its checksum and its virtual slot, beside the columns it has."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = documents.select("*", (F.octet_length(text).cast("bigint") + 1).alias("size"), F.crc32(text).alias("text_crc32")).drop("text")
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOTS)).cast("int"))


def publish_slot_map(records: DataFrame, shards: int, map_folder: str) -> DataFrame:
    """Edit the map in ``map_folder`` for the sizes of ``records``, store it as the next version and return it.

    Each of the ``SLOTS`` rows holds the slot's shard, its bytes and records, and
    the position of its first record in the shard.
    """
    spark = records.sparkSession
    try:
        previous = read_current(spark, map_folder).collect()
    except FileNotFoundError:
        previous = []
    # One row per slot, so at most SLOTS rows come to the driver.
    sums = {slot: (size, count) for slot, size, count in
            records.groupBy("virtual_slot").agg(F.sum("size"), F.count(F.lit(1))).collect()}
    shard_of = assign_slots({slot: sums.get(slot, (0, 0))[0] for slot in range(SLOTS)}, shards, {row["slot"]: row["shard"] for row in previous})
    version = max((row["version"] for row in previous), default=0) + 1
    rows, filled = [], [0] * shards
    for slot in range(SLOTS):
        size, count = sums.get(slot, (0, 0))
        rows.append((version, slot, shard_of[slot], size, count, filled[shard_of[slot]]))
        filled[shard_of[slot]] += count
    publish(spark.createDataFrame(rows, SLOT_MAP), map_folder, partitions=1)
    return read_current(spark, map_folder)


def _placed(records: DataFrame, shards: int, map_folder: str | None) -> DataFrame:
    """``records`` with the shard that the stored map names, their position in it and the map's version."""
    slots = publish_slot_map(records, shards, map_folder or new_output_dir(records.sparkSession, "slot-map"))
    slots = F.broadcast(slots.select(F.col("slot").alias("virtual_slot"), "shard", "start", F.col("version").alias("map_version")))
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (records.withColumn("place", F.row_number().over(in_slot) - 1).join(slots, "virtual_slot")
            .withColumn("position", F.col("place") + F.col("start")).drop("place", "start"))


def sharded(documents: DataFrame, shards: int = 16, map_folder: str | None = None) -> DataFrame:
    """All columns of ``documents`` with ``shard`` and ``position``, counted from 0 in each shard.

    Shards hold near equal bytes.  With ``map_folder`` the map stored there is
    edited instead of made anew, and stored as its next version.  A null text
    counts as empty; ``doc_id`` may be null or repeat.  Input columns named
    ``shard`` or ``position`` are replaced.
    """
    # Only ids and sizes are put in order; whole rows then meet their place by a key of their own.
    row = F.struct(*(F.col(f"`{name}`") for name in documents.columns if name not in ("shard", "position")))
    rows = stored(documents.select(F.monotonically_increasing_id().alias("key"), row.alias("row")), "rows")
    records = stored(_sizes(rows.select("key", "row.doc_id", "row.text")), "records")
    places = _placed(records, shards, map_folder).select("key", "shard", "position")
    return rows.join(places, "key").select("row.*", "shard", "position")


def shard_index(documents: DataFrame, shards: int = 16, map_folder: str | None = None) -> DataFrame:
    """Where each document goes, without its text, by the same rules as ``sharded``.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``position``, ``virtual_slot``
    and ``map_version``, the version of the stored map that placed it.
    """
    records = stored(_sizes(documents.select("doc_id", "text")), "records")
    return _placed(records, shards, map_folder).select("doc_id", "size", "text_crc32", "shard", "position", "virtual_slot", "map_version")
