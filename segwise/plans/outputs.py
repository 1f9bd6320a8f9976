"""Where jobs publish their outputs: below the shared folder, as new versions."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from segwise.session import shared_dir
from segwise.sources.files import publish


def output_base(spark: SparkSession, name: str, data_dir: str | None = None) -> str:
    """Folder of one named output below ``spark.checkpoint.dir``.

    With ``data_dir`` the folder is specific to that input, so jobs over
    different inputs never read each other's newest version.
    """
    base = f"{shared_dir(spark).rstrip('/')}/outputs/{name}"
    if data_dir is None:
        return base
    return f"{base}/input-{hashlib.sha1(data_dir.rstrip('/').encode('utf-8')).hexdigest()[:12]}"


def publish_reports(spark: SparkSession, name: str, reports: dict, data_dir: str | None = None) -> dict:
    """Publish each small report table below ``outputs/<name>/<report>``."""
    base = output_base(spark, name, data_dir)
    return {key: publish(df, f"{base}/{key}") for key, df in reports.items()}
