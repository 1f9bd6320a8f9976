"""Jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segwise.llm import (collocations, contamination, dialogues, embeddings, licenses, mixing, near_duplicates, page_text, quality,
                         secrets, sharding, toxicity)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles, and the one to keep."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), percent=85)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix in which the sources weigh 1, 2, 3 in turn."""
    return mixing.mixed_words(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item."""
    found = contamination.benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select(
        "doc_id", "n_words", contamination.words_hit().alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("matches") > 0).alias("contaminated"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of near equal bytes, with each document's place in its shard."""
    return sharding.shard_index(_table(spark, data_dir, "documents"), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")


def _fold(parts: int):
    """Remainder of the checksum of the id as text, which sets aside labelled documents for tests."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality probability of every document; a quarter of the labels is held out."""
    labels = _table(spark, data_dir, "labels").where(_fold(4) != 2)
    return quality.quality_scores(_table(spark, data_dir, "documents"), labels).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity probability of every document and its worst sentence; a fifth of the labels is held out."""
    labels = _table(spark, data_dir, "labels").where(_fold(5) != 0)
    return toxicity.toxicity_scores(_table(spark, data_dir, "documents"), labels).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentence")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return embeddings.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), cosine=0.98)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, access keys and other secrets in each document, with their places."""
    found = secrets.secret_spans(_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda span: span["rank"] < secrets.BASE_RULES)
    listed = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices that each document holds."""
    return licenses.license_notices(_table(spark, data_dir, "documents"))


def conversation_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as a training text for each of its participants."""
    return dialogues.rotated_dialogues(_table(spark, data_dir, "conversations"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return page_text.page_texts(_table(spark, data_dir, "pages"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
