"""Clustering jobs over the purchase table.

The deterministic variant refines five reference centroids (the images of
the score triples (c, c, c)) with Lloyd iterations; the k-means variant seeds
with k-means++ and keeps the best of 20 restarts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segwise.functions.numbers import half_up, half_up_ratio
from segwise.functions.rules import CLUSTER_LABELS
from segwise.operators import clustering as C
from segwise.operators import feature_clustering as FC
from segwise.operators import scoring as S
from segwise.operators.metrics import customer_metrics
from segwise.operators.segments import with_rule_segments
from segwise.plans.outputs import publish_reports
from segwise.plans.rfm import AS_OF, metrics_table
from segwise.sources.tables import purchase_transactions, read_table

K = 5
RESTARTS = 20
SEED = 42
CLUSTER_COUNTS = range(2, 11)


@dataclass
class DeterministicClusters:
    scores: DataFrame          # quantile scores, materialised
    std: C.Standardizer
    fit: C.Fit
    labels: dict               # cluster index (0-based) -> (rank, label)


def _quantile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.materialize(S.quantile_scores(metrics_table(spark, data_dir)))


def deterministic_clusters(spark: SparkSession, data_dir: str) -> DeterministicClusters:
    scores = _quantile_scores(spark, data_dir)
    points = C.score_points(scores)
    std = C.Standardizer.from_points(points)
    fit = C.lloyd_from(points, C.reference_centroids(std, K), std)
    present = [c for c, s in enumerate(fit.sums) if s and s[0] > 0]
    return DeterministicClusters(scores, std, fit, C.rank_labels(fit.centroids, present))


def _with_z(scores: DataFrame, std: C.Standardizer) -> DataFrame:
    return scores.select("*", *std.z_columns())


def standardized_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the quantile scores (population deviation; constant gives 0)."""
    scores = _quantile_scores(spark, data_dir)
    return C.standardized(scores, C.Standardizer.fit(scores))


def nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of the five reference centroids for every customer."""
    scores = _quantile_scores(spark, data_dir)
    std = C.Standardizer.fit(scores)
    out = C.assign(_with_z(scores, std), C.reference_centroids(std, K), base=1)
    return out.select("customer_id", "cluster", "distance")


def lloyd_from_fixed_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final cluster (1-5) and squared distance after Lloyd iterations."""
    dc = deterministic_clusters(spark, data_dir)
    out = C.assign(_with_z(dc.scores, dc.std), dc.fit.centroids, base=1)
    return out.select("customer_id", "cluster", "sq_distance")


def _assigned(dc: DeterministicClusters) -> DataFrame:
    out = C.assign(_with_z(dc.scores, dc.std), dc.fit.centroids, base=1)
    return out.withColumn("segment", F.element_at(C.label_map(dc.labels, base=1), F.col("cluster")))


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean z-coordinates of each non-empty cluster."""
    dc = deterministic_clusters(spark, data_dir)
    grouped = _assigned(dc).groupBy("cluster").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        *[F.avg(c).alias(c) for c in C.Z_COLS])
    return grouped.withColumn("total", F.col("r_z") + F.col("f_z") + F.col("m_z"))


def cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster names by rank of the centroid coordinate sum."""
    dc = deterministic_clusters(spark, data_dir)
    grouped = _assigned(dc).groupBy("cluster").agg(F.first("segment").alias("segment"))
    ranks = F.create_map(*[x for c, (r, _) in sorted(dc.labels.items()) for x in (F.lit(c + 1), F.lit(r))])
    return grouped.select("cluster", F.element_at(ranks, F.col("cluster")).cast("int").alias("label_rank"),
                          "segment")


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the deterministic clustering."""
    dc = deterministic_clusters(spark, data_dir)
    return C.silhouette(dc.fit.points, dc.fit.centroids, K)


def summarize_clusters(segments: DataFrame) -> DataFrame:
    """Per segment name, rounded as the clustering report rounds (1 place).

    The revenue share divides the rounded revenue by the sum of rounded revenues.
    """
    scale = getattr(segments.schema["monetary"].dataType, "scale", 0)
    grouped = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("recency_days").alias("_rec"),
        F.sum("frequency").alias("_freq"), F.sum("monetary").alias("_money"))
    rounded = grouped.withColumn("_rev1", F.round(F.col("_money"), 1))
    whole = Window.partitionBy()  # over the few aggregated segment rows
    return rounded.select(
        "segment", F.col("customers").cast("bigint"),
        half_up_ratio(F.col("customers"), F.sum("customers").over(whole), 1, multiplier=100).alias("pct_customers"),
        half_up_ratio(F.col("_rec"), F.col("customers"), 1).alias("avg_recency"),
        half_up_ratio(F.col("_freq"), F.col("customers"), 1).alias("avg_frequency"),
        half_up_ratio(F.col("_money"), F.col("customers"), 1).alias("avg_monetary"),
        half_up(F.col("_money"), 1).alias("total_revenue"),
        half_up_ratio(F.col("_rev1"), F.sum("_rev1").over(whole), 1, scale=max(scale, 1),
                      multiplier=100).alias("pct_revenue"),
    ).orderBy("segment")


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per named cluster: customers, means, revenue and shares."""
    return summarize_clusters(_assigned(deterministic_clusters(spark, data_dir)))


def rules_vs_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule segments (equal-count scores) against cluster names (quantile scores).

    Both scorers read the same materialised metrics; the quantile edges, the
    standardiser and the final centroids are applied row by row to the
    equal-count result, so no join between the two is needed.
    """
    metrics = S.materialize(metrics_table(spark, data_dir))
    edges = S.Edges.from_frame(S.quantile_edges(metrics))
    edges.check_distinct()
    points = C.score_points(S.apply_edges(metrics, edges))
    std = C.Standardizer.from_points(points)
    fit = C.lloyd_from(points, C.reference_centroids(std, K), std)
    present = [c for c, s in enumerate(fit.sums) if s and s[0] > 0]
    labels = C.rank_labels(fit.centroids, present)
    ruled = with_rule_segments(S.ntile_scores(metrics))
    q = [edges.score(name, F.col(col), higher) for name, col, _, higher in S.METRICS]
    zs = [std.z(i, q[i]) for i in range(3)]
    index, _ = C.nearest(zs, C.centroid_constant(fit.centroids))
    named = ruled.select(F.col("segment").alias("rule_segment"),
                         F.element_at(C.label_map(labels), index).alias("cluster_segment"))
    return named.groupBy("rule_segment", "cluster_segment").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))


# ---------------------------------------------------------------- k-means++

@dataclass
class KMeansSegments:
    scores: DataFrame
    std: C.Standardizer
    fit: C.Fit
    labels: dict


def kmeans_segments(scores: DataFrame, k: int = K, restarts: int = RESTARTS,
                    seed: int = SEED) -> KMeansSegments:
    """Fit k-means++ with restarts on the scores and name clusters by rank."""
    scores = S.materialize(scores)
    fit, std = C.fit_kmeans(scores, k, restarts, seed)
    present = [c for c, s in enumerate(fit.sums) if s and s[0] > 0]
    return KMeansSegments(scores, std, fit, C.rank_labels(fit.centroids, present))


def assign_segments(ks: KMeansSegments) -> DataFrame:
    """Customers with ``cluster`` (0-based) and ``segment`` name."""
    out = C.assign(_with_z(ks.scores, ks.std), ks.fit.centroids, base=0)
    return out.withColumn("segment", F.element_at(C.label_map(ks.labels), F.col("cluster")))


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best of 20 k-means++ fits: centroids, sizes and total cost."""
    ks = kmeans_segments(_quantile_scores(spark, data_dir))
    coords = F.element_at(C.centroid_constant(ks.fit.centroids), F.col("cluster") + 1)
    sizes = assign_segments(ks).groupBy("cluster").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    return sizes.select("cluster", *[coords[i].alias(c) for i, c in enumerate(C.Z_COLS)], "customers",
                        F.lit(float(ks.fit.cost)).alias("cost"))


def kmeans_restart_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and iterations of each restart; the chosen one is flagged."""
    ks = kmeans_segments(_quantile_scores(spark, data_dir))
    rows = [(r["restart"], r["seed"], float(r["cost"]), r["iterations"], r["restart"] == ks.fit.restart)
            for r in ks.fit.restarts]
    return spark.createDataFrame(rows, "restart int, seed int, cost double, iterations int, chosen boolean")


def kmeans_on_ntile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means on equal-count scores, clusters named by rank."""
    ks = kmeans_segments(S.ntile_scores(metrics_table(spark, data_dir)))
    return assign_segments(ks).select("customer_id", "r_score", "f_score", "m_score", "cluster", "segment")


# ---------------------------------------------------------------- how good and how stable the clusters are

def stable_segments(scores: DataFrame, k: int = K, restarts: int = RESTARTS, seed: int = SEED) -> DataFrame:
    """``scores`` with the best restart's ``segment`` and ``restarts_kept``, the restarts that give the same name.

    Names are worked out on the at most 125 distinct score triples and joined back.
    """
    fit, _ = C.fit_kmeans(scores, k, restarts, seed)

    def name(centroids: list) -> Column:
        # Equal sums rank by recency, then frequency, as rank_labels puts earlier centroids first.
        ordered = sorted(centroids, key=lambda c: (-round(c[0], 9), -round(c[1], 9)))
        index, _ = C.nearest([F.col(c) for c in C.Z_COLS], C.centroid_constant(ordered))
        return F.element_at(C.label_map(C.rank_labels(ordered, list(range(k)))), index)

    named = fit.points.select(*C.SCORE_COLS, name(fit.centroids).alias("segment"),
                              F.array(*[name(run["centroids"]) for run in fit.restarts]).alias("names"))
    kept = F.size(F.filter("names", lambda other: other == F.col("segment")))
    return scores.join(F.broadcast(named.select(*C.SCORE_COLS, "segment", kept.alias("restarts_kept"))), list(C.SCORE_COLS))


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """In how many of the 20 k-means restarts each customer keeps its segment; the mean share is published as a report."""
    segments = stable_segments(_quantile_scores(spark, data_dir))
    share = segments.agg((F.avg("restarts_kept") / RESTARTS).alias("mean_share_kept"))
    publish_reports(spark, "cluster_stability", {"mean_share_kept": share}, data_dir)
    return segments.select("customer_id", *C.SCORE_COLS, "segment", "restarts_kept")


def compare_cluster_counts(scores: DataFrame, counts: range = CLUSTER_COUNTS, restarts: int = RESTARTS,
                           seed: int = SEED) -> DataFrame:
    """Cost, silhouette and smallest cluster of the best k-means fit for each number of clusters.

    The fits are series of small jobs over the distinct score triples; they run side by side.
    """
    points = C.score_points(scores)
    std = C.Standardizer.from_points(points)
    if points.count() < max(counts):
        raise C.TooFewPointsError(f"fewer than {max(counts)} distinct score triples")

    def fitted(k: int) -> tuple:
        fit = C.fit_points(points, std, k, restarts, seed)
        found = C.silhouette(fit.points, fit.centroids, k).first()
        return k, found["customers"], fit.cost, found["silhouette"], min(total[0] for total in fit.sums)

    with ThreadPoolExecutor(len(counts)) as pool:
        rows = list(pool.map(fitted, counts))
    return scores.sparkSession.createDataFrame(rows, "k int, customers bigint, cost double, silhouette double, smallest_cluster bigint")


def cluster_count_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well two to ten clusters separate the customers."""
    return compare_cluster_counts(_quantile_scores(spark, data_dir))


def metric_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five k-means segments on the logarithms of the metrics, with each customer's silhouette.

    Clusters are named by frequency + monetary - recency of their centroid.  The mean
    silhouette is published next to the segments.
    """
    purchases = purchase_transactions(read_table(spark, data_dir, "customer_transactions")).where(F.col("purchase_ts") < F.lit(AS_OF).cast("timestamp_ntz"))
    metrics = customer_metrics(purchases, AS_OF)
    features = [F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in ("recency_days", "frequency", "monetary")]
    points = FC.feature_points(metrics, "customer_id", features)
    fit = FC.fit_clusters(points, K, RESTARTS, SEED)
    ranked = sorted(range(K), key=lambda c: (fit.centroids[c][0] - fit.centroids[c][1] - fit.centroids[c][2], c))
    names = F.create_map(*[F.lit(x) for place, c in enumerate(ranked) for x in (c, CLUSTER_LABELS[place])])
    scored = S.materialize(FC.silhouettes(S.materialize(FC.assign_clusters(points, fit.centroids))).drop("features", "draw"))
    publish_reports(spark, "metric_clusters_report", {"silhouette": scored.agg(F.avg("silhouette").alias("silhouette"), F.count(F.lit(1)).alias("customers"))}, data_dir)
    return scored.select("customer_id", F.col("recency_days").cast("bigint").alias("recency_days"), "frequency",
                         F.col("monetary").cast("double").alias("monetary"), names[F.col("cluster")].alias("segment"), "silhouette")
