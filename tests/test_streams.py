"""Incremental runs equal the batch runs and survive a replay."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from stockwise.plans import jobs
from stockwise.sources import feeds
from stockwise.sources.tables import Tables
from stockwise.streaming import incremental


def test_cost_stream_equals_batch_and_replays(spark, sf_small):
    t = Tables(spark, sf_small)
    out = tempfile.mkdtemp(prefix="cost-stream-")
    stream = incremental.table_stream(spark, sf_small, "feed_lines", t.feed_lines.schema)
    first = incremental.cost_feed_stream(spark, stream, out).collect()
    batch = feeds.parse_cost_feed(t.feed_lines).collect()
    assert sorted(first) == sorted(batch)
    # a restart with the same checkpoint finds nothing new and adds nothing
    stream = incremental.table_stream(spark, sf_small, "feed_lines", t.feed_lines.schema)
    again = incremental.cost_feed_stream(spark, stream, out).collect()
    assert sorted(again) == sorted(first)


def test_movement_stream_equals_batch(spark, sf_small):
    streamed = jobs.movement_stage_stream(spark, sf_small).drop("request_id")
    batch = jobs.inventory_interface_run(spark, sf_small).drop("request_id")
    cols = ["source_header_id", "leg", "org_code", "subinventory", "transaction_quantity", "type_id"]
    assert sorted(streamed.select(*cols).collect()) == sorted(batch.select(*cols).collect())


def test_receipt_stream_settles_every_record(spark, sf_small):
    out = jobs.receipt_feed_stream(spark, sf_small)
    feed = spark.read.parquet(os.path.join(sf_small, "receipt_feed.parquet"))
    complete = incremental.complete_events(feed.distinct())
    assert out.count() == complete.count()


def test_receipt_stream_holds_incomplete_events(spark, sf_small):
    import time

    from pyspark.sql import functions as F

    t = Tables(spark, sf_small)
    feed = t.receipt_feed
    folder = tempfile.mkdtemp(prefix="receipt-files-")
    odd = (F.col("event_id") % 2 == 1) & (F.col("record_level") == "LINE")
    import pyarrow.parquet as pq
    pq.write_table(feed.filter(~odd).toArrow(), os.path.join(folder, "receipt_feed_1.parquet"))
    time.sleep(1.5)
    pq.write_table(feed.filter(odd).toArrow(), os.path.join(folder, "receipt_feed_2.parquet"))
    dims = {n: getattr(t, n) for n in ("code_lookups", "orgs", "org_items", "txn_types", "item_costs",
                                       "org_periods", "po_shipments")}
    stream = incremental.table_stream(spark, folder, "receipt_feed", feed.schema, "receipt_feed_*.parquet", 1)
    out = incremental.receipt_interface_stream(spark, stream, dims, tempfile.mkdtemp(prefix="receipt-out-"))
    complete = incremental.complete_events(feed.distinct())
    assert out.count() == complete.count()
    assert out.select("event_id", "record_level", "record_id").distinct().count() == \
        complete.select("event_id", "record_level", "record_id").distinct().count()


def test_movement_stream_posts_redelivered_rows_once(spark, sf_small):
    import time

    import pyarrow.parquet as pq

    t = Tables(spark, sf_small)
    stage = t.movement_stage
    folder = tempfile.mkdtemp(prefix="stage-files-")
    pq.write_table(stage.toArrow(), os.path.join(folder, "movement_stage_1.parquet"))
    time.sleep(1.5)
    pq.write_table(stage.limit(50).toArrow(), os.path.join(folder, "movement_stage_2.parquet"))
    dims = {n: getattr(t, n) for n in ("code_lookups", "orgs", "org_items", "txn_types", "item_costs",
                                       "org_periods")}
    stream = incremental.table_stream(spark, folder, "movement_stage", stage.schema, "movement_stage_*.parquet", 1)
    out = incremental.movement_interface_stream(spark, stream, dims, tempfile.mkdtemp(prefix="stage-out-"))
    batch = jobs.inventory_interface_run(spark, sf_small)
    assert out.count() == batch.count()


def test_a_table_stored_as_part_files_streams_like_the_batch(spark, sf_small):
    t = Tables(spark, sf_small)
    folder = tempfile.mkdtemp(prefix="parts-")
    t.feed_lines.repartition(3).write.parquet(os.path.join(folder, "feed_lines.parquet"))
    state = tempfile.mkdtemp(prefix="state-")
    streamed = jobs.cost_feed_stream(spark, folder, state)
    expected = jobs.cost_feed_parse(spark, sf_small).count()
    assert streamed.count() == expected
    assert jobs.cost_feed_stream(spark, folder, state).count() == expected  # resumes: nothing is staged twice


def test_a_stream_without_files_gives_an_empty_table(spark, sf_small):
    t = Tables(spark, sf_small)
    folder = tempfile.mkdtemp(prefix="none-")
    stream = incremental.table_stream(spark, folder, "feed_lines", t.feed_lines.schema)
    assert incremental.cost_feed_stream(spark, stream, tempfile.mkdtemp(prefix="state-")).count() == 0


def test_a_receipt_delivered_twice_is_settled_once(spark, sf_small):
    t = Tables(spark, sf_small)
    folder = tempfile.mkdtemp(prefix="twice-")
    for _ in range(2):
        t.receipt_feed.coalesce(1).write.mode("append").parquet(folder)
    stream = incremental.table_stream(spark, folder, "receipt_feed", t.receipt_feed.schema, "part-*", 1)
    dims = {n: getattr(t, n) for n in ("code_lookups", "orgs", "org_items", "txn_types", "item_costs",
                                       "org_periods", "po_shipments")}
    out = incremental.receipt_interface_stream(spark, stream, dims, tempfile.mkdtemp(prefix="receipt-out-"))
    assert out.count() == incremental.complete_events(t.receipt_feed.distinct()).count()


def test_lines_that_follow_their_event_are_settled_once(spark, sf_small):
    t = Tables(spark, sf_small)
    feed = t.dock_receipts.unionByName(t.receipt_feed)
    later = feed.groupBy("event_id").agg(F.max(F.when(F.col("record_level") == "LINE", F.col("record_id"))).alias("record_id"))
    last_lines = feed.join(later, ["event_id", "record_id"], "left_semi").select(*feed.columns)
    folder = tempfile.mkdtemp(prefix="late-lines-")
    # the last line of every event comes in the second file, and some first records come again
    for part in (feed.exceptAll(last_lines), last_lines.unionByName(feed.limit(20))):
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.5)
    dims = {n: getattr(t, n) for n in ("code_lookups", "orgs", "org_items", "org_periods", "item_costs", "po_shipments")}
    stream = incremental.table_stream(spark, folder, "receipt_feed", feed.schema, "part-*", 1)
    out = incremental.receipt_interface_stream(spark, stream, dims, tempfile.mkdtemp(prefix="receipt-out-"))
    complete = incremental.complete_events(feed)
    key = ["event_id", "record_level", "record_id"]
    assert sorted(out.select(*key).collect(), key=str) == sorted(complete.select(*key).collect(), key=str)


def test_what_a_stream_remembers_lies_on_disk(spark, sf_small):
    t = Tables(spark, sf_small)
    out = tempfile.mkdtemp(prefix="state-")
    before = spark.conf.get(incremental.STATE_STORE, None)
    stream = incremental.table_stream(spark, sf_small, "feed_lines", t.feed_lines.schema)
    incremental.cost_feed_stream(spark, stream, out)
    names = [name for _, _, files in os.walk(os.path.join(out, "_checkpoint", "state")) for name in files]
    assert any(name.endswith((".zip", ".changelog")) for name in names)  # RocksDB's files
    assert spark.conf.get(incremental.STATE_STORE, None) == before
