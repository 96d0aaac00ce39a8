"""Build small tables with the real schemas from hand-written rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, base: str, name: str, rows: list[dict]) -> DataFrame:
    schema = spark.read.parquet(os.path.join(base, f"{name}.parquet")).schema
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
