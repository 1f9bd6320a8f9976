"""A segmentation that is fitted once, saved, and applied to later customers.

The model is the quantile edges, the standardiser, the centroids and their
names: a few dozen numbers, stored as one row.  Applying it looks at one customer
at a time, so segment names keep their meaning from run to run.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segwise.operators import clustering as C
from segwise.operators import scoring as S
from segwise.sources.files import publish, read_current


@dataclass(frozen=True)
class SegmentModel:
    edges: dict      # metric -> ascending quantile edges
    means: list      # of the three scores
    deviations: list
    centroids: list  # in standardised score space
    names: list      # of the centroids

    @classmethod
    def fit(cls, metrics: DataFrame, k: int = 5, restarts: int = 20, seed: int = 42) -> SegmentModel:
        """Quantile edges of the customers' metrics and the k-means clusters of their scores."""
        metrics = S.materialize(metrics)
        edges = S.Edges.from_frame(S.quantile_edges(metrics))
        edges.check_distinct()
        fit, std = C.fit_kmeans(S.apply_edges(metrics, edges), k, restarts, seed)
        labels = C.rank_labels(fit.centroids, list(range(k)))
        return cls(edges.values, list(std.means), list(std.sds), [list(c) for c in fit.centroids],
                   [labels[c][1] for c in range(k)])

    def save(self, spark: SparkSession, folder: str) -> str:
        """Store the model as the current one below ``folder``; earlier ones stay readable until then."""
        return publish(spark.createDataFrame([(json.dumps(asdict(self)),)], "model string"), folder, partitions=1)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SegmentModel:
        return cls(**json.loads(read_current(spark, folder).first()["model"]))

    def segments(self, metrics: DataFrame) -> DataFrame:
        """Scores and segment name of each customer, by the saved edges and centroids."""
        scores = S.apply_edges(metrics, S.Edges(self.edges))
        std = C.Standardizer(C.SCORE_COLS, tuple(self.means), tuple(self.deviations), 0)
        index, _ = C.nearest([std.z(i, F.col(c)) for i, c in enumerate(C.SCORE_COLS)], C.centroid_constant(self.centroids))
        return scores.withColumn("segment", F.element_at(F.array(*map(F.lit, self.names)), index + 1))
