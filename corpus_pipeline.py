"""From raw documents to training shards, one stage after the other.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps;
its result is written as Parquet and read again as the next stage's input, so a
stopped run loses one stage at most.  The last stage adds ``shard`` and
``position``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segwise.llm.contamination import without_benchmark
from segwise.llm.mixing import mixed_documents
from segwise.llm.near_duplicates import near_duplicates
from segwise.llm.quality import quality_scores
from segwise.llm.sharding import sharded
from segwise.llm.tables import small_side, stored

LEAST_QUALITY = 0.5
SHARDS = 16


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` whose id is not in ``dropped``; rows without an id stay."""
    ids = small_side(stored(dropped.select("doc_id").distinct(), "dropped"))
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    scores = quality_scores(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _without(docs, scores.where(F.col("score") < LEAST_QUALITY))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixed_documents(docs)


def in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the documents into shards of near equal bytes."""
    return sharded(docs, SHARDS)


STAGES = [
    ("good quality", good_quality),
    ("one of each group", one_of_each_group),
    ("free of benchmarks", free_of_benchmarks),
    ("mixed sources", mixed_sources),
    ("in shards", in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
