"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockwise.session import new_run_dir


def saved(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and read it from there.

    Cuts the lineage: what several later steps read is computed once, and a lost
    executor costs only its own tasks.
    """
    path = new_run_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
