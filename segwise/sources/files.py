"""Versioned outputs that are replaced as one unit.

A job never overwrites or deletes an earlier output.  Each run writes into a
fresh folder ``<base>/run-<time>-<id>``; once Spark's own commit of that
folder succeeds, a small commit file naming it is created under
``<base>/_commits``.  Readers take the newest commit, so they see the
previous complete result or the new complete result, never a half-written
one, and a run stopped at any point leaves the current result untouched.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


def filesystem(spark: SparkSession, path: str):
    """Hadoop file system and path object for ``path`` (any scheme Spark can write)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _new_run_path(base: str) -> str:
    return f"{base.rstrip('/')}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _commit(spark: SparkSession, base: str, run_path: str) -> None:
    jvm = spark.sparkContext._jvm
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    fs, tmp = filesystem(spark, f"{base.rstrip('/')}/{COMMITS}/.{name}.tmp")
    stream = fs.create(tmp, False)
    stream.write(bytearray(run_path.encode("utf-8")))
    stream.close()
    if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{COMMITS}/{name}")):
        raise IOError(f"could not commit {run_path}")


def current_run(spark: SparkSession, base: str) -> str | None:
    """Folder of the newest committed run below ``base``, or None."""
    fs, commits = filesystem(spark, f"{base.rstrip('/')}/{COMMITS}")
    if not fs.exists(commits):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(commits)
                   if not s.getPath().getName().startswith("."))
    if not names:
        return None
    fs2, latest = filesystem(spark, f"{base.rstrip('/')}/{COMMITS}/{names[-1]}")
    stream = fs2.open(latest)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def publish(df: DataFrame, base: str, fmt: str = "parquet", options: dict | None = None,
            partitions: int | None = None) -> str:
    """Write ``df`` as a new run below ``base`` and make it the current one."""
    spark = df.sparkSession
    run_path = _new_run_path(base)
    out = df.coalesce(partitions) if partitions else df
    out.write.format(fmt).options(**(options or {})).mode("errorifexists").save(run_path)
    _commit(spark, base, run_path)
    return run_path


def read_current(spark: SparkSession, base: str, fmt: str = "parquet", schema=None,
                 options: dict | None = None) -> DataFrame:
    """Read the current run below ``base``."""
    run_path = current_run(spark, base)
    if run_path is None:
        raise FileNotFoundError(f"nothing committed below {base}")
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(run_path)
