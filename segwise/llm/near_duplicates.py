"""Near-duplicate documents with b-bit MinHash.

1. Every text becomes its set of five-word shingles and 384 MinHash minima.
   32 band keys are hashed from six minima each; of the minima themselves only
   the two lowest bits are kept, packed into twelve 64-bit numbers.
2. Texts with equal shingle sets form one class, so copies are compared once.
3. Classes that share a band key are candidates.  Their packed bits are compared
   by counting bits, corrected for the quarter of lanes that agree by chance,
   and pairs far below the threshold are dropped.
4. What remains is confirmed on the full shingle sets.

Two texts of similarity 0.85 share no band with a probability of 3 in ten
million ((1 - 0.85^6)^32), two of similarity 0.8 with one of 6 in a hundred
thousand.

Candidates are taken in three steps, so that a large group of copies does not
cost all its pairs: every member of a bucket against the bucket's smallest id;
where the bucket still falls into several components, every member against its
most central one; and only then the members of different components against
each other, each pair in the first band it shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwise.llm.components import connected_components
from segwise.llm.tables import small_side, stored
from segwise.llm.words import mix, shingle_sets, text_chunks

BANDS, ROWS = 32, 6
MINIMA = 384
LANES = 32  # two-bit lanes in a 64-bit number
PACKED = MINIMA // LANES
MARGIN = 0.1  # over four standard errors of the estimate from 384 two-bit lanes
BLOCK = 2048  # members of one band that are compared with each other in one task
_SLICE = 4096
_TILE = 64
_LOW_BITS = np.uint64(0x5555555555555555)

_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(0, 1 << 31, MINIMA, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, MINIMA, dtype=np.uint32)[:, None]
_BAND_FACTORS = _random.integers(0, 1 << 63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LANE_SHIFTS = np.arange(LANES, dtype=np.uint64) * np.uint64(2)

SIGNATURES = ("doc_id bigint, n_shingles bigint, content_1 bigint, content_2 bigint, "
              "bands array<bigint>, bits array<bigint>")


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the shingles under each of the 384 permutations."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(MINIMA, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(short), _SLICE):
        values = short[start:start + _SLICE] * _FACTORS
        values += _SHIFTS
        np.minimum(lowest, values.min(axis=1), out=lowest)
    return lowest


def band_keys(lowest: np.ndarray) -> np.ndarray:
    rows = (lowest[:BANDS * ROWS].astype(np.uint64) + np.uint64(1)).reshape(BANDS, ROWS)
    return mix((mix(rows * _BAND_FACTORS) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64))


def packed_bits(lowest: np.ndarray) -> np.ndarray:
    """Two bits of each minimum, mixed first: the low bits alone would agree under all permutations at once."""
    lanes = (mix(lowest.astype(np.uint64)) & np.uint64(3)).reshape(PACKED, LANES)
    return (lanes << _LANE_SHIFTS).sum(axis=1, dtype=np.uint64)


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    for group in text_chunks(text.as_py() for text in column):
        yield from shingle_sets(group)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, contents, bands, bits = [], [], [], []
        for shingles in _sets(batch.column("text")):
            sizes.append(len(shingles))
            contents.append((shingles.sum(dtype=np.uint64), mix(shingles ^ _BAND_FACTORS[0, 0]).sum(dtype=np.uint64)))
            lowest = minima(shingles) if len(shingles) else None
            bands.append(None if lowest is None else band_keys(lowest).view(np.int64))
            bits.append(None if lowest is None else packed_bits(lowest).view(np.int64))
        both = np.array(contents, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        lists = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(both[:, 0]), pa.array(both[:, 1]),
             pa.array(bands, lists), pa.array(bits, lists)],
            ["doc_id", "n_shingles", "content_1", "content_2", "bands", "bits"])


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def estimated_similarity(left: str, right: str) -> Column:
    """Similarity of two packed signatures: the share of equal lanes, corrected for chance."""
    differing = F.lit(0)
    for i in range(PACKED):
        other = F.col(left)[i].bitwiseXOR(F.col(right)[i])
        lanes = other.bitwiseOR(F.shiftright(other, 1)).bitwiseAND(F.lit(0x5555555555555555))
        differing = differing + F.bit_count(lanes)
    return 1 - differing / F.lit(MINIMA * 0.75)


def _with_bits(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Distinct pairs (a, b) whose packed bits allow the threshold."""
    bits = classes.select(F.col("doc_id").alias("a"), F.col("bits").alias("bits_a"))
    return (pairs.where("a <> b").select("a", "b").distinct().join(bits, "a").join(bits.toDF("b", "bits_b"), "b")
            .where(estimated_similarity("bits_a", "bits_b") >= threshold - MARGIN).select("a", "b"))


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets reach the threshold."""
    pairs = stored(pairs, "pairs")
    ends = small_side(stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "ends"))
    needed = stored(texts.join(ends, "doc_id", "left_semi"), "texts")
    both = (pairs.join(needed.toDF("b", "text_b"), "b").join(needed.toDF("a", "text_a"), "a")
            .select("a", "b", "text_a", "text_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            enough = []
            for left, right in zip(_sets(batch.column("text_a")), _sets(batch.column("text_b"))):
                shared = len(np.intersect1d(left, right, assume_unique=True))
                enough.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(enough, pa.bool_()))

    return stored(both.mapInArrow(compare, "a bigint, b bigint"), "edges")


def _divided(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members (band, b, component) of the buckets that still hold several components."""
    placed = members.join(groups.withColumnRenamed("id", "b"), "b", "left").select(
        "band", "b", F.coalesce("component", "b").alias("component"))
    several = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return stored(placed.join(several.where("low < high").select("band"), "band"), "divided")


def _central_pairs(divided: DataFrame) -> DataFrame:
    """Every member with the one of its bucket that meets most others over all buckets."""
    sizes = divided.groupBy("band").agg(F.count(F.lit(1)).alias("size"))
    met = divided.join(sizes, "band").groupBy("b").agg(F.sum("size").alias("met"))
    centres = (divided.join(met, "b").groupBy("band")
               .agg(F.max(F.struct("met", F.col("b").alias("a"), F.col("component").alias("centre"))).alias("top"))
               .select("band", "top.a", "top.centre"))
    return divided.join(centres, "band").where("component <> centre")


def _blocks(divided: DataFrame) -> DataFrame:
    """Rows of each band dealt into blocks of about ``BLOCK`` rows, once for every pair of blocks they take part in."""
    sizes = divided.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = divided.join(sizes, "band").withColumn("own", F.pmod(F.xxhash64("b"), F.col("blocks")).cast("int"))
    return (own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other")))


_PLACED = "band bigint, first int, second int, own int, b bigint, component bigint, bits array<bigint>, bands array<bigint>"
_BLOCK_KEYS = ["band", "first", "second"]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows cut into one batch for each band and pair of blocks."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = np.stack([batch.column(name).to_numpy() for name in _BLOCK_KEYS], axis=1)
        starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1)))) if len(keys) else keys[:0, 0]
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            if held and tuple(keys[start]) != last:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = tuple(keys[start])
    if held:
        yield pa.concat_batches(held)


def _lists(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _promising(rows: pa.RecordBatch, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of members of different components that may match, in order of the first.

    ``rows`` are one or two blocks of a band.  A pair is left to the first band it shares.
    """
    most = int((1 - threshold + MARGIN) * MINIMA * 0.75)  # lanes that may differ
    ids, groups, own = (rows.column(name).to_numpy() for name in ("b", "component", "own"))
    words = np.ascontiguousarray(_lists(rows.column("bits"), PACKED).view(np.uint64).T)
    bands = _lists(rows.column("bands"), BANDS)
    first, second = rows.column("first")[0].as_py(), rows.column("second")[0].as_py()
    left, right = np.flatnonzero(own == first), np.flatnonzero(own == second)
    before = np.flatnonzero(bands[0] == rows.column("band")[0].as_py())[0]
    for start in range(0, len(left), _TILE):
        some = left[start:start + _TILE]
        differing = np.zeros((len(some), len(right)), dtype=np.uint16)
        for word in words:
            other = word[some, None] ^ word[right]
            differing += np.bitwise_count((other | (other >> np.uint64(1))) & _LOW_BITS)
        may = (differing <= most) & (groups[some, None] != groups[right])
        if first == second:
            may &= ids[some, None] < ids[right]
        i, k = np.nonzero(may)
        i, k = some[i], right[k]
        fresh = ~(bands[i, :before] == bands[k, :before]).any(axis=1)
        yield i[fresh], k[fresh]


def _links_across(divided: DataFrame, classes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join different components.

    The blocks of a band are compared twice: by their packed bits, to find the
    members that have any promising partner, and then these on their full sets.
    Only links that join something are returned, so a group gives no more rows
    than it has members.
    """

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches):
            needed = np.zeros(len(rows), dtype=bool)
            for i, k in _promising(rows, percent / 100):
                needed[i] = needed[k] = True
            yield rows.filter(pa.array(needed))

    def links(table: pa.Table) -> pa.Table:
        rows = table.combine_chunks().to_batches()[0]
        sets = [*_sets(rows.column("text"))]
        sizes, ids = np.array([len(x) for x in sets]), rows.column("b").to_numpy()
        groups = rows.column("component").to_numpy().copy()
        found = []
        for left, right in _promising(rows, percent / 100):
            for i in np.unique(left):
                may = right[left == i]
                may = may[groups[may] != groups[i]]
                if not len(may):
                    continue
                others = np.concatenate([sets[k] for k in may])
                same = sets[i][np.minimum(np.searchsorted(sets[i], others), sizes[i] - 1)] == others
                shared = np.add.reduceat(same.astype(np.int64), np.cumsum(sizes[may]) - sizes[may])
                for k in may[100 * shared >= percent * (sizes[i] + sizes[may] - shared)]:
                    if groups[k] != groups[i]:
                        found.append((ids[i], ids[k]))
                        groups[groups == groups[k]] = groups[i]
        ends = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    columns = [column.split()[0] for column in _PLACED.split(", ")]
    rows = _blocks(divided.join(classes.withColumnRenamed("doc_id", "b"), "b")).select(columns)
    rows = stored(rows.repartition(*_BLOCK_KEYS).sortWithinPartitions(*_BLOCK_KEYS).mapInArrow(members, _PLACED), "promising")
    ends = small_side(stored(rows.select(F.col("b").alias("doc_id")).distinct(), "ends"))
    needed = stored(texts.join(ends, "doc_id", "left_semi").dropDuplicates(["doc_id"]).toDF("b", "text"), "texts")
    return stored(rows.join(needed, "b").groupBy(*_BLOCK_KEYS).applyInArrow(links, "a bigint, b bigint"), "edges")


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose five-word shingle sets are ``percent`` % alike or more.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links) and ``kept`` (true for that
    document).  A null or blank text has no shingles, links with nothing and is
    kept.  Rows without an id are left out of all groups and kept.  Rows that
    repeat an id count as one document.
    """
    threshold = percent / 100
    texts = _texts(documents)
    signatures = stored(texts.mapInArrow(_signatures, SIGNATURES), "signatures")
    linked = signatures.where("n_shingles > 0 and doc_id is not null")
    content = ["content_1", "content_2"]
    owners = linked.groupBy(*content).agg(F.min("doc_id").alias("class_id"))
    classes = stored(linked.join(owners, content).where("doc_id = class_id")
                     .select("doc_id", "bands", "bits").dropDuplicates(["doc_id"]), "classes")

    buckets = classes.select(F.explode("bands").alias("band"), F.col("doc_id").alias("b"))
    shared = (buckets.groupBy("band").agg(F.min("b").alias("a"), F.max("b").alias("z"))
              .where("a < z").select("band", "a"))
    members = stored(buckets.join(shared, "band"), "members")

    edges = _confirmed(_with_bits(members, classes, threshold), texts, percent)
    divided = _divided(members.select("band", "b"), connected_components(edges))
    edges = edges.union(_confirmed(_with_bits(_central_pairs(divided), classes, threshold), texts, percent))
    divided = _divided(divided.select("band", "b"), connected_components(edges))
    edges = edges.union(_links_across(divided, classes, texts, percent))
    groups = connected_components(edges)

    of_class = owners.join(groups.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        *content, F.coalesce("component", "class_id").alias("component"))
    return (signatures.join(of_class, content, "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
