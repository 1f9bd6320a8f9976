"""Near-duplicate embeddings by counting collisions of projections.

Every vector is projected on 32 random directions.  The vectors of a block are
sorted by each projection; around each query a window is cut from every sorted
list, and a vector's collisions with the query are counted over the lists.  The
window and the count are calibrated so that a pair at the wanted cosine is missed
with a probability below one in a million.  Pairs that reach the count are
verified by their cosine in double precision.

Blocks come from one more projection: unit vectors at the wanted cosine differ
by no more than their distance in any direction, so bins of that width need only
be compared with themselves and the next.  Large bins are dealt into blocks, and
every pair of blocks is a task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwise.llm.components import connected_components
from segwise.llm.tables import small_side, stored

PROJECTIONS = 32
WIDTH = 2.0  # half a window, in standard deviations of a projected difference
LOSS = 1e-6  # chance to miss a pair at the wanted cosine
BLOCK = 2048  # vectors that are compared with each other in one task


def least_collisions(projections: int = PROJECTIONS, width: float = WIDTH, loss: float = LOSS) -> int:
    """The highest count that a pair at the wanted distance fails with probability ``loss`` at most."""
    hit = math.erf(width / math.sqrt(2))
    missed = 0.0
    for count in range(projections + 1):
        missed += math.comb(projections, count) * hit ** count * (1 - hit) ** (projections - count)
        if missed > loss:
            return count
    return projections


def candidates(points: np.ndarray, queries: np.ndarray, distance: float) -> list[np.ndarray]:
    """For each query the points that collide with it in enough projections."""
    directions = np.random.default_rng(points.shape[1]).normal(size=(points.shape[1], PROJECTIONS))
    lists, wanted = points @ directions, queries @ directions
    order = np.argsort(lists, axis=0)
    low, high = np.empty(wanted.shape, dtype=np.int64), np.empty(wanted.shape, dtype=np.int64)
    for k in range(PROJECTIONS):
        ascending = lists[order[:, k], k]
        low[:, k] = np.searchsorted(ascending, wanted[:, k] - WIDTH * distance, side="left")
        high[:, k] = np.searchsorted(ascending, wanted[:, k] + WIDTH * distance, side="right")
    order, least = np.ascontiguousarray(order.T), least_collisions()
    return [np.flatnonzero(np.bincount(np.concatenate([order[k, a:b] for k, (a, b) in enumerate(zip(*ends))]), minlength=len(points)) >= least)
            for ends in zip(low.tolist(), high.tolist())]


def _classes(vectors: DataFrame) -> DataFrame:
    """One row per distinct usable vector of a label: class_id (smallest id), copies."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    return (vectors.where("vec_id is not null and label is not null and embedding is not null").where(usable)
            .groupBy("label", "embedding").agg(F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("copies")))


def _block_pairs(classes: DataFrame, distance: float) -> DataFrame:
    """Every class once for each pair of blocks it is compared in; ``left`` and ``right`` say on which side."""

    def bins(batches):
        for batch in batches:
            found = []
            for vector in batch["embedding"]:
                direction = np.random.default_rng(len(vector) + 1).normal(size=len(vector))
                vector = np.asarray(vector, dtype=np.float64)
                vector = vector / np.abs(vector).max()
                found.append(math.floor(vector @ direction / np.linalg.norm(vector) / np.linalg.norm(direction) / (distance * 1.000001)))
            yield batch.assign(bin=found, size=batch["embedding"].map(len))

    kind = classes.schema["label"].dataType.simpleString()
    binned = stored(classes.mapInPandas(bins, f"label {kind}, embedding array<double>, class_id bigint, copies bigint, bin int, size int"), "bins")
    blocks = small_side(stored(binned.groupBy("label", "size", "bin").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")), "blocks"))
    own = binned.join(blocks, ["label", "size", "bin"]).withColumn("own", F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")).drop("blocks")
    met = own.withColumn("step", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))).withColumn("met", F.col("bin") + F.col("step"))
    met = met.join(blocks.withColumnRenamed("bin", "met"), ["label", "size", "met"]).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    left = (F.col("step") > 0) | ((F.col("step") == 0) & (F.col("own") <= F.col("other")))
    right = (F.col("step") < 0) | ((F.col("step") == 0) & (F.col("own") >= F.col("other")))
    return met.select("label", "size", F.least("bin", "met").alias("low"), F.abs("step").alias("apart"),
                      F.when(left, F.col("own")).otherwise(F.col("other")).alias("first"), F.when(left, F.col("other")).otherwise(F.col("own")).alias("second"),
                      left.alias("left"), right.alias("right"), "class_id", "copies", "embedding")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Group vectors of equal label whose cosine is ``cosine`` or more.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  Returns one row per input row: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest id reachable) and
    ``kept`` (true for that vector).  Vectors that are null, empty or zero, hold
    null or non-finite numbers, or lack a label or an id link with nothing and
    are kept.  Only vectors of equal length are compared.
    """
    distance = math.sqrt(2 - 2 * cosine)
    vectors = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    classes = stored(_classes(vectors), "classes")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("class_id", ignore_index=True)
        ids, copies = rows["class_id"].to_numpy(), rows["copies"].to_numpy()
        points = np.stack([*rows["embedding"]]).astype(np.float64)
        points /= np.abs(points).max(axis=1, keepdims=True)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        left, right = np.flatnonzero(rows["left"]), np.flatnonzero(rows["right"])
        links, group = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        for query, near in zip(left, candidates(points[right], points[left], distance) if len(right) else []):
            near = right[near]
            near = near[(points[near] @ points[query] >= cosine) & (near != query)]
            links[query] += copies[near].sum()
            if not rows["right"].iat[query]:  # in a block against itself each pair comes from both of its ends
                links[near] += copies[query]
            if len(near) and (group[near] != group[query]).any():
                joined = np.unique(np.append(group[near], group[query]))
                group[np.isin(group, joined)] = joined[0]
        return pd.DataFrame({"class_id": ids, "links": links, "nearest": ids[group]})

    keys = ["label", "size", "low", "apart", "first", "second"]
    found = stored(_block_pairs(classes, distance).groupBy(*keys).applyInPandas(compare, "class_id bigint, links bigint, nearest bigint"), "links")
    groups = connected_components(found.select(F.col("class_id").alias("a"), F.col("nearest").alias("b")))
    linked = (classes.join(found.groupBy("class_id").agg(F.sum("links").alias("links")), "class_id")
              .join(groups.withColumnRenamed("id", "class_id"), "class_id", "left")
              .select("label", "embedding", (F.col("links") + F.col("copies") - 1).alias("links"), F.coalesce("component", "class_id").alias("component")))
    return (vectors.join(linked, ["label", "embedding"], "left")
            .select("vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).cast("bigint").alias("n_links"),
                    F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
