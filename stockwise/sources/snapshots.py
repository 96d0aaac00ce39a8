"""Versioned table snapshots on plain Parquet.

Parquet has no MERGE, so a changed table is written as a new version folder
and a small pointer naming it is switched afterwards. Readers follow the
pointer; a plan never overwrites the path it is reading.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "_current"


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version under ``root`` and switch the pointer to it last."""
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    path = os.path.join(root, f"v={version}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("overwrite").text(
        os.path.join(root, POINTER))
    return path


def current_path(spark: SparkSession, root: str) -> str | None:
    try:
        row = spark.read.text(os.path.join(root, POINTER)).first()
    except Exception:
        return None
    return row[0] if row else None


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    path = current_path(spark, root)
    return spark.read.parquet(path) if path else None
