"""Spark session and shared work folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WORK_CONF = "stockwise.work.dir"


def build_session(master: str = "local[*]", app: str = "stockwise", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Session with adaptive execution, skew-join splitting and no web UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and versioned snapshots.

    The cluster names it in ``spark.checkpoint.dir``. Only when that is unset
    (a local session) is a private folder created; it is remembered for the
    session under ``stockwise.work.dir``.
    """
    path = spark.conf.get(WORK_CONF, None)
    if not path:
        path = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
        if not path:
            if not spark.sparkContext.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            path = tempfile.mkdtemp(prefix="stockwise-")
        spark.conf.set(WORK_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, never reused sub-folder of the work folder for one run."""
    return os.path.join(work_dir(spark), kind, uuid.uuid4().hex)


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a frame is read by several branches of one plan (so its inputs
    are scanned once) or where a multi-step run would otherwise carry an
    ever-growing plan. Never a local checkpoint: the files survive executor loss.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, spark=None):
    """Write ``df`` to a new Parquet folder of the work folder and return it as read from there.

    Serves the same purpose as ``checkpointed`` for frames as large as the input:
    compressed columns take a fraction of the space, and each reader fetches only
    those it needs. With ``spark``, that session reads it.
    """
    path = new_run_dir(df.sparkSession, "frames")
    df.write.parquet(path)
    return (spark or df.sparkSession).read.schema(df.schema).parquet(path)
