"""Score recency, frequency and monetary value 1 to 5.

Two scorers:

* equal-count (``ntile_scores``): five groups of sizes differing by at most
  one, in metric order with ties broken by customer id, as SQL ``NTILE(5)``;
* value-based (``quantile_scores``): bins cut at the interpolated 20/40/60/80%
  quantiles, right-closed, so equal values always share a score.

Neither sorts the customers.  Both need only the values at a few ranks, which
:func:`segwise.operators.ranking.values_at_ranks` reads off exact counts; then
each customer is scored by comparison.  Where equal values straddle a border of
two equal-count groups, the customers with that value are ranked by id.  5 is
always best: recency is ranked descending.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwise.functions.rules import rf_code
from segwise.operators.ranking import broadcast_bounded, rank_rows, values_at_ranks
from segwise.session import shared_dir

TILES = 5

# (metric name in long form, metrics column, score column, higher value is better)
METRICS = [
    ("recency_days", "recency_days", "r_score", False),
    ("frequency", "frequency", "f_score", True),
    ("monetary", "monetary", "m_score", True),
]


class DuplicateEdgesError(ValueError):
    """Two quantile edges of one metric are equal, so a score would be empty."""


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used where one result feeds several jobs, so the expensive upstream
    aggregation runs once and reruns after a lost executor see the same rows.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _stacked(metrics: DataFrame, columns: list[str], negate: bool) -> DataFrame:
    """One row per customer and metric: ``columns``, ``metric`` and ``value``, with recency negated if ``negate``."""
    entries = []
    for name, column, _, higher_better in METRICS:
        value = F.col(column).cast("double")
        entries.append(F.struct(F.lit(name).alias("metric"), (-value if negate and not higher_better else value).alias("value")))
    return metrics.where(F.col("recency_days").isNotNull()).select(*columns, F.inline(F.array(*entries)))


def _borders(metrics: DataFrame, groups: list[str], group_count: int, tiles: int) -> DataFrame:
    """First customer of each equal-count group but the lowest: (groups, metric, value, customer_id).

    The id is null where all customers with the value belong to the upper group.
    """
    keys = [*groups, "metric"]
    rows = _stacked(metrics, [*groups, "customer_id"], negate=True)

    def starts(n: Column) -> Column:
        size = F.floor(n / tiles).cast("bigint")
        return F.array(*[size * j + F.least(F.lit(j), n - size * tiles) for j in range(1, tiles)])

    bound = group_count * len(METRICS)
    found = materialize(values_at_ranks(rows, keys, starts, [j / tiles for j in range(1, tiles)], bound)
                        .withColumn("place", F.col("rank") - F.col("below")))
    inside = found.where("place > 0")
    tied = rows.join(broadcast_bounded(inside.select(*keys, "value").distinct(), bound * (tiles - 1)), [*keys, "value"], "left_semi")
    ranked = rank_rows(tied, [*keys, "value"], ["customer_id"], bound * (tiles - 1)).withColumnRenamed("rank", "place")
    split = ranked.join(broadcast_bounded(inside.select(*keys, "value", "place"), bound * (tiles - 1)), [*keys, "value", "place"])
    whole = found.where("place = 0").withColumn("customer_id", F.lit(None).cast(metrics.schema["customer_id"].dataType))
    columns = [*keys, "value", "customer_id"]
    return whole.select(columns).unionByName(split.select(columns))


def ntile_scores(metrics: DataFrame, tiles: int = TILES, group_cols: list[str] = (),
                 group_count: int = 1) -> DataFrame:
    """Equal-count scores for customers with a dated purchase.

    Adds ``r_score, f_score, m_score`` (int); equal values may get different
    scores, the customer id decides.  ``group_cols`` scores each of the
    ``group_count`` groups (for example each snapshot date) on its own.
    """
    groups = list(group_cols) or ["_all"]
    metrics = materialize(metrics.where(F.col("recency_days").isNotNull()))
    grouped = metrics if group_cols else metrics.withColumn("_all", F.lit(0))
    # At most (tiles - 1) borders for each metric in the row of a group.
    borders = _borders(grouped, groups, group_count, tiles).groupBy(*groups).agg(*[
        F.collect_list(F.when(F.col("metric") == name, F.struct("value", F.col("customer_id").alias("id")))).alias(f"_{name}")
        for name, _, _, _ in METRICS])
    scored = grouped.join(broadcast_bounded(borders, group_count), groups, "left")

    def score(name: str, column: str, higher_better: bool) -> Column:
        value = F.col(column).cast("double") if higher_better else -F.col(column).cast("double")
        borders = [F.get(f"_{name}", F.lit(i)) for i in range(tiles - 1)]
        reached = [(b["value"] < value) | ((b["value"] == value) & (b["id"].isNull() | (b["id"] <= F.col("customer_id")))) for b in borders]
        return sum((F.when(r, 1).otherwise(0) for r in reached), F.lit(1)).cast("int")

    return scored.select(*group_cols, "customer_id", "recency_days", "frequency", "monetary",
                         *[score(name, column, higher).alias(score_col) for name, column, score_col, higher in METRICS])


def quantile_edges(metrics: DataFrame, tiles: int = TILES) -> DataFrame:
    """The ``tiles - 1`` inner quantile edges of each metric, exactly: (metric, edge, edge_value).

    Edge ``j`` lies at 0-based position ``p * (n - 1)``, ``p = j / tiles``, of the
    ascending values and interpolates linearly between the values at the floor
    and ceiling positions.
    """
    edges = range(1, tiles)

    def around(n: Column) -> Column:
        low = [F.floor((n - 1) * j / tiles).cast("bigint") for j in edges]
        return F.array_distinct(F.array(*low, *[F.least(rank + 1, n - 1) for rank in low]))

    found = values_at_ranks(_stacked(metrics, [], negate=False), ["metric"], around, [j / tiles for j in edges], len(METRICS))
    values = found.groupBy("metric").agg(F.max("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))
    parts = []
    for j in edges:
        scaled = (F.col("n") - 1) * j
        low = F.floor(scaled / tiles).cast("bigint")
        value, following = F.element_at("at", low), F.element_at("at", F.least(low + 1, F.col("n") - 1))
        share = (scaled - low * tiles).cast("double") / F.lit(float(tiles))
        parts.append(F.struct(F.lit(j).alias("edge"), (value + (following - value) * share).alias("edge_value")))
    return values.select("metric", F.inline(F.array(*parts)))


def approx_quantile_edges(metrics: DataFrame, tiles: int = TILES,
                          accuracy: int = 10_000) -> DataFrame:
    """Quantile edges from Greenwald-Khanna sketches (``percentile_approx``).

    One aggregation pass with map-side partial sketches; each edge is a data
    value whose rank is within ``n / accuracy`` of the exact position.
    """
    fractions = [j / tiles for j in range(1, tiles)]
    dated = metrics.where(F.col("recency_days").isNotNull())
    aggs = [F.percentile_approx(F.col(column).cast("double"), fractions, accuracy).alias(name)
            for name, column, _, _ in METRICS]
    edges = dated.agg(*aggs)
    stacks = [F.struct(F.lit(name).alias("metric"), F.col(name).alias("values"))
              for name, _, _, _ in METRICS]
    return (edges.select(F.inline(F.array(*stacks)))
            .select("metric", F.posexplode("values").alias("pos", "edge_value"))
            .select("metric", (F.col("pos") + 1).cast("int").alias("edge"),
                    F.col("edge_value").cast("double")))


@dataclass(frozen=True)
class Edges:
    """Quantile edges of the three metrics, small enough to ship as literals."""

    values: dict  # metric name -> list of edge values, ascending

    @classmethod
    def from_frame(cls, edges: DataFrame) -> "Edges":
        # At most 3 * (tiles - 1) rows: bounded by the scorer, not by the data.
        rows = edges.orderBy("metric", "edge").collect()
        values: dict = {}
        for row in rows:
            values.setdefault(row["metric"], []).append(row["edge_value"])
        return cls(values)

    def check_distinct(self) -> None:
        for metric, vals in self.values.items():
            if len(set(vals)) != len(vals):
                raise DuplicateEdgesError(
                    f"quantile edges of {metric} repeat ({vals}); scores would leave a bin empty")

    def score(self, metric: str, value: Column, higher_better: bool) -> Column:
        below = sum((F.when(value.cast("double") > F.lit(e), 1).otherwise(0)
                     for e in self.values.get(metric, [])), F.lit(0))
        tiles = len(self.values.get(metric, [])) + 1
        return ((below + 1) if higher_better else (F.lit(tiles) - below)).cast("int")


def apply_edges(metrics: DataFrame, edges: Edges) -> DataFrame:
    """Score each customer by the number of edges strictly below its value."""
    dated = metrics.where(F.col("recency_days").isNotNull())
    scores = [edges.score(name, F.col(column), higher).alias(score_col)
              for name, column, score_col, higher in METRICS]
    return dated.select("customer_id", "recency_days", "frequency", "monetary", *scores)


def quantile_scores(metrics: DataFrame, tiles: int = TILES,
                    on_duplicate_edges: str = "raise") -> DataFrame:
    """Value-based scores; equal edges raise :class:`DuplicateEdgesError` unless
    ``on_duplicate_edges='keep'``."""
    metrics = materialize(metrics)
    edges = Edges.from_frame(quantile_edges(metrics, tiles))
    if on_duplicate_edges == "raise":
        edges.check_distinct()
    return apply_edges(metrics, edges)


def approx_quantile_scores(metrics: DataFrame, tiles: int = TILES,
                           accuracy: int = 10_000) -> DataFrame:
    """Value-based scores on sketch edges; repeated edges are accepted."""
    metrics = materialize(metrics)
    edges = Edges.from_frame(approx_quantile_edges(metrics, tiles, accuracy))
    return apply_edges(metrics, edges)


def with_composite(scores: DataFrame) -> DataFrame:
    """Add ``rfm_total`` (3..15) and the two-digit ``rf_code``."""
    return scores.withColumn(
        "rfm_total", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    ).withColumn("rf_code", rf_code(F.col("r_score"), F.col("f_score")))


def scores_output(scores: DataFrame) -> DataFrame:
    """Public column types of a scores table."""
    cols = [F.col("customer_id"), F.col("recency_days").cast("bigint"),
            F.col("frequency").cast("bigint"), F.col("monetary").cast("double"),
            F.col("r_score").cast("int"), F.col("f_score").cast("int"), F.col("m_score").cast("int")]
    extra = [c for c in scores.columns if c not in
             ("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")]
    return scores.select(*cols, *extra)
