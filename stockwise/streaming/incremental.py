"""Incremental interface runs with Structured Streaming.

Each stream reads newly arrived input files, and ``foreachBatch`` applies the
batch operators of the package to every micro-batch. Progress lives in the
stream checkpoint, so a restarted stream neither skips nor repeats input
files. Every write is keyed by the micro-batch id and overwrites only that
batch's folder, so a batch replayed after a failure leaves one copy.

What has been seen before is known from Spark's own stream state, keyed by movement,
file line or receipt event, so no batch reads the input of earlier ones again. What a
batch must know of earlier results lies in folders by key, of which it reads those of
its own keys.

``trigger(availableNow=True)`` processes everything present and stops, which
suits scheduled runs; drop it to run continuously.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from stockwise.operators import inventory, receiving
from stockwise.session import checkpointed, stored
from stockwise.sources import feeds


def table_stream(spark: SparkSession, folder: str, name: str, schema, pattern: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream of rows of the Parquet files of table ``name`` in ``folder``.

    The table is a single file or a folder of part files; ``pattern`` instead
    names the files that arrive in ``folder``. ``files_per_batch`` limits a micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table = os.path.join(folder, f"{name}.parquet")
    if pattern is None and _is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", pattern or f"{name}.parquet").parquet(folder)


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id:012d}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema=None, before: int | None = None) -> DataFrame | None:
    """All batch folders under ``root`` (optionally only those before a batch id)."""
    if not _exists(spark, root):
        return None
    df = spark.read.schema(schema).parquet(root) if schema is not None else spark.read.parquet(root)
    if before is not None:
        df = df.filter(F.col("batch") < before)
    return df.drop("batch")


BUCKETS = 256
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def write_keyed(df: DataFrame, key: str, root: str, batch_id: int) -> None:
    """Write what later batches look up by ``key``; a replayed batch replaces its own rows."""
    rows = df.withColumns({"bucket": _bucket(key), "batch": F.lit(batch_id)})
    (rows.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket", "batch").parquet(root))


def read_keyed(keys: DataFrame, key: str, root: str, batch_id: int, schema) -> DataFrame:
    """Rows that earlier batches wrote for the given keys, from the folders of these keys only."""
    spark = keys.sparkSession
    buckets = [r[0] for r in keys.select(_bucket(key)).distinct().collect()]  # BUCKETS rows at most
    paths = [path for b in buckets if _exists(spark, path := os.path.join(root, f"bucket={b}"))]
    if not paths:
        return spark.createDataFrame([], schema)
    with_batch = StructType([*schema, StructField("batch", IntegerType())])
    rows = spark.read.schema(with_batch).option("basePath", root).parquet(*paths)
    return rows.filter(F.col("batch") < batch_id).join(keys.select(key).distinct(), key, "left_semi").select(
        *schema.names)


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def _is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def run_incremental(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                    available_now: bool = True, mode: str = "append"):
    """Apply ``process(batch, batch_id)`` to every micro-batch; returns the query.

    What the stream must remember lies in RocksDB, on disk, as it grows with all input.
    """
    conf = stream.sparkSession.conf
    provider = conf.get(STATE_STORE, None)
    writer = stream.writeStream.outputMode(mode).foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = writer.start()
    finally:
        conf.unset(STATE_STORE) if provider is None else conf.set(STATE_STORE, provider)
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------------------
# Movement interface


def movement_interface_stream(spark: SparkSession, stage_stream: DataFrame, dims: dict[str, DataFrame],
                              out_root: str, reprocess: bool = False) -> DataFrame:
    """Run the inventory interface over staged movements as they arrive.

    ``dims`` holds code_lookups, orgs, org_items, txn_types, item_costs and
    org_periods. Writes postings, rejects and the settled stage per batch
    and returns all postings written so far.
    """
    status_root = os.path.join(out_root, "stage_status")

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = stored(batch, spark)  # the stream's own session doesn't adapt plans to the data
        res = inventory.run_inventory_interface(
            rows, dims["code_lookups"], dims["orgs"], dims["org_items"], dims["txn_types"], dims["item_costs"],
            dims["org_periods"], reprocess=reprocess, request_id=batch_id)
        write_batch(res["postings"], os.path.join(out_root, "postings"), batch_id)
        write_batch(res["rejects"], os.path.join(out_root, "rejects"), batch_id)
        write_batch(res["next_stage"].select("source_header_id", "status_flag", "error_description"),
                    status_root, batch_id)

    # a movement delivered again in a later file is not posted twice
    run_incremental(stage_stream.dropDuplicates(["source_header_id"]), process, os.path.join(out_root, "_checkpoint"))
    postings = read_batches(spark, os.path.join(out_root, "postings"))
    if postings is None:  # nothing has arrived yet
        process_none = spark.createDataFrame([], stage_stream.schema)
        return inventory.run_inventory_interface(
            process_none, dims["code_lookups"], dims["orgs"], dims["org_items"], dims["txn_types"],
            dims["item_costs"], dims["org_periods"])["postings"]
    return postings


# ---------------------------------------------------------------------------
# Receiving interface


def complete_events(records: DataFrame) -> DataFrame:
    """Records of events that have their EVENT, a HEADER and at least one LINE."""
    done = records.groupBy("event_id").agg(
        (F.bool_or(F.col("record_level") == "EVENT") & F.bool_or(F.col("record_level") == "HEADER")
         & F.bool_or(F.col("record_level") == "LINE")).alias("complete")).filter("complete")
    return records.join(done.select("event_id"), "event_id", "left_semi")


def records_to_run(events: DataFrame) -> DataFrame:
    """Records that changed events bring to a run, with ``new``: whether they are settled by it.

    ``events`` hold an event's ``records`` so far, each with the time of the batch that
    brought it. An event runs when it becomes complete. Records that arrive later run on
    their own, together with the event and its headers, which are not settled again.
    """
    seen = events.select("event_id", F.inline("records"))
    columns = [c for c in seen.columns if c != "arrived"]
    seen = seen.groupBy(*columns).agg(F.min("arrived").alias("arrived"), F.max("arrived").alias("last"))
    first = lambda level: F.min(F.when(F.col("record_level") == level, F.col("arrived")))
    times = seen.groupBy(F.col("event_id").alias("of_event")).agg(
        F.max("last").alias("now"), first("EVENT").alias("event"), first("HEADER").alias("header"), first("LINE").alias("line"))
    times = times.filter("event is not null and header is not null and line is not null").withColumn(
        "complete", F.greatest("event", "header", "line"))
    new = (F.col("arrived") == F.col("now")) | (F.col("complete") == F.col("now"))
    found = (seen.join(times, F.col("event_id") == F.col("of_event")).withColumn("new", new)
             .withColumn("any_new", F.max("new").over(Window.partitionBy("event_id"))))
    return found.filter(F.col("any_new") & (F.col("new") | (F.col("record_level") != "LINE"))).select(*columns, "new")


def receipt_interface_stream(spark: SparkSession, feed_stream: DataFrame, dims: dict[str, DataFrame],
                             out_root: str) -> DataFrame:
    """Run the receiving interface over receipt events once they are complete.

    Spark's stream state holds the records of each event, so an event waits for its
    missing records, and a line that arrives after its event has run is still settled.
    A record that is delivered again isn't. The keys of settled receipts are kept by
    receipt number; a copy under a new event is recognised however late it comes, so
    no watermark is used. Returns the settled statuses.
    """
    settled_root, keys_root = os.path.join(out_root, "settled"), os.path.join(out_root, "receipts")
    schema = feed_stream.schema
    key_schema = StructType([schema[c] for c in ("event_id", "record_level", "record_id", "status", *receiving.KEY)])
    arriving = feed_stream.withColumn("arrived", F.current_timestamp())  # the same for all records of a batch
    records = F.struct(*[c for c in arriving.columns if c != "event_id"])
    events = arriving.groupBy("event_id").agg(F.collect_set(records).alias("records"))

    def with_receipt(rows: DataFrame, feed: DataFrame) -> DataFrame:
        """Each record with the receipt number of its event's header."""
        numbers = receiving.level(feed, "HEADER").groupBy("event_id").agg(F.min("receipt_num").alias("of_receipt"))
        return rows.join(numbers, "event_id")

    def process(batch: DataFrame, batch_id: int) -> None:
        # the stream's own session doesn't adapt plans to the data
        ready = checkpointed(records_to_run(stored(batch, spark)).select(*schema.names, "new"))
        feed = ready.select(*schema.names)
        by_receipt = StructType([*key_schema, StructField("of_receipt", StringType())])
        history = read_keyed(with_receipt(feed, feed), "of_receipt", keys_root, batch_id, by_receipt)
        # what was published counts as imported when a copy arrives under a new event
        history = history.withColumn("status", F.when(F.col("status") == "P", "I").otherwise(F.col("status")))
        res = receiving.run_receipt_interface(feed, dims["po_shipments"], dims["code_lookups"], dims["orgs"],
                                              dims["org_items"], dims["org_periods"], dims["item_costs"], mode="U",
                                              history=history)
        key = ["event_id", "record_level", F.coalesce("record_id", F.lit(-1)).alias("record")]
        new = ready.filter("new").select(*key).distinct()
        settled = checkpointed(res["next_state"].withColumn("record", F.coalesce("record_id", F.lit(-1)))
                               .join(new, ["event_id", "record_level", "record"], "left_semi").drop("record"))
        write_batch(settled.select(*schema.names), settled_root, batch_id)
        write_batch(res["interface"], os.path.join(out_root, "interface"), batch_id)
        write_keyed(with_receipt(settled, feed).select(*by_receipt.names).filter("record_level <> 'EVENT'"),
                    "of_receipt", keys_root, batch_id)

    run_incremental(events, process, os.path.join(out_root, "_checkpoint"), mode="update")
    settled = read_batches(spark, settled_root, schema)
    return spark.createDataFrame([], schema) if settled is None else settled


# ---------------------------------------------------------------------------
# Cost feed staging


def cost_feed_stream(spark: SparkSession, lines_stream: DataFrame, out_root: str) -> DataFrame:
    """Parse cost CSV lines into the cost staging table as files arrive.

    File headers are kept by file name, so a file whose lines span batches is
    still split correctly; a line delivered again counts once.
    """
    stage_root = os.path.join(out_root, "cost_stage")
    header_root = os.path.join(out_root, "headers")

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = batch.filter(F.col("file_name").startswith("inbound/cm/")
                             | F.col("file_name").startswith("inbound/opm/"))
        new_headers = feeds.header_lines(lines)
        known = read_keyed(lines, "file_name", header_root, batch_id, new_headers.schema)
        headers = new_headers.unionByName(known).dropDuplicates(["file_name"])
        write_keyed(new_headers, "file_name", header_root, batch_id)
        write_batch(feeds.parse_cost_feed(lines, headers), stage_root, batch_id)

    run_incremental(lines_stream.dropDuplicates(["file_name", "line_no"]), process, os.path.join(out_root, "_checkpoint"))
    staged = read_batches(spark, stage_root)
    if staged is None:  # nothing has arrived yet
        lines = spark.createDataFrame([], lines_stream.schema)
        return feeds.parse_cost_feed(lines, feeds.header_lines(lines))
    return staged
