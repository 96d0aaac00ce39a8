"""Lasting tables and the jobs that continue them from run to run."""

import datetime as dt
import os
import re
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stockwise.operators import costing, inventory
from stockwise.plans import cost_loads, jobs, movement_loads, routing_loads
from stockwise.sources import feeds
from stockwise.sources.lasting import LastingTables
from stockwise.sources.tables import Tables


def new_folder():
    return tempfile.mkdtemp(prefix="lasting-")


def ids(store, table, parts=None):
    return sorted(r.id for r in store.read(table, "id long", parts).collect())


def test_versions_change_all_tables_or_none(spark):
    root = new_folder()
    store = LastingTables(spark, root)
    assert store.version == 0 and ids(store, "a") == []
    store.commit({"a": {"1": spark.range(2), "2": spark.range(2, 4)}, "b": {"1": spark.range(9, 10)}})
    kept = store.tables["a"]["2"]

    broken = spark.range(3).select(F.raise_error(F.lit("made up")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up"):
        store.commit({"a": {"1": None}, "b": {"2": broken}})
    reader = LastingTables(spark, root)
    assert (reader.version, ids(reader, "a"), ids(reader, "b")) == (1, [0, 1, 2, 3], [9])

    reader.commit({"a": {"1": None, "3": spark.range(5, 6)}})
    assert ids(LastingTables(spark, root), "a") == [2, 3, 5]
    assert reader.tables["a"]["2"] == kept  # what isn't named isn't written again
    with pytest.raises(Exception, match="[Ee]xist"):  # the other writer took the next version
        store.commit({"a": {"9": spark.range(1)}})
    assert ids(LastingTables(spark, root), "a") == [2, 3, 5]


def plain_cost_table(t):
    """The cost table by converting and merging one load day after the other."""
    files = defaultdict(list)
    for (name,) in t.feed_lines.select("file_name").distinct().collect():
        if found := re.fullmatch(r"inbound/(cm|opm)/\1_(\d{8})_[^/]*\.csv", name):
            try:
                files[dt.datetime.strptime(found[2], "%Y%m%d").date()].append(name)
            except ValueError:
                pass
    table = {}
    for day in sorted(files):
        lines = t.feed_lines.filter(F.col("file_name").isin(files[day]))
        costs = defaultdict(list)
        for r in costing.import_discrete_costs(lines, t.orgs, t.org_items)["details"].collect():
            costs["DISCRETE", r.item_id, r.org_id, None, r.cost_element].append(r.item_cost)
        for r in costing.import_process_costs(lines, t.orgs, t.org_items, t.org_periods, day)["components"].collect():
            costs["PROCESS", r.item_id, r.org_id, r.period_id, r.cost_class].append(r.cost)
        for key, found in costs.items():
            cost, first, _, changes = table.get(key, (None, day, None, 0))
            table[key] = (max(found), first, day, changes + (max(found) != cost))
    return table


@pytest.fixture(scope="module")
def few_files(spark, sf_small):
    """Cost files of a few load days, with one file whose name has no valid date."""
    t = Tables(spark, sf_small)
    day = cost_loads.load_date(F.col("file_name"))
    days = sorted(r[0] for r in t.feed_lines.select(day).distinct().collect() if r[0])[:6]
    lines = t.feed_lines.filter(day.isin(days))
    undated = lines.withColumn("file_name", F.regexp_replace("file_name", r"_\d{8}_", "_20251399_"))
    folder = new_folder()
    lines.unionByName(undated).write.parquet(os.path.join(folder, "feed_lines.parquet"))
    t.feed_lines = spark.read.parquet(os.path.join(folder, "feed_lines.parquet"))
    return t, days


def as_table(rows):
    return {tuple(r)[:5]: tuple(r)[5:] for r in rows.collect()}


def test_costs_equal_a_loop_over_days(spark, few_files):
    t, days = few_files
    expected = plain_cost_table(t)
    load = lambda root, lines: cost_loads.load_costs(spark, root, lines, t.orgs, t.org_items, t.org_periods)
    once = new_folder()
    assert as_table(load(once, t.feed_lines)) == expected and expected
    assert as_table(load(once, t.feed_lines)) == expected
    assert LastingTables(spark, once).version == 1  # a run without new files writes nothing

    day = cost_loads.load_date(F.col("file_name"))
    parts = new_folder()
    for some in (days[:1], days[2:], days[1:2]):  # the last ones come late
        result = load(parts, t.feed_lines.filter(day.isin(some)))
    assert as_table(result) == expected
    assert LastingTables(spark, parts).version == 3


def test_movements_post_once_by_day(spark, sf_small):
    t = Tables(spark, sf_small)
    dims = jobs._dims(t)
    first = dt.date(2025, 3, 1)
    stage = t.movement_stage.filter((movement_loads.staged_day() >= first)
                                    & (movement_loads.staged_day() < first + dt.timedelta(40))).cache()
    once = new_folder()
    whole = [tuple(r) for r in movement_loads.post_days(spark, once, stage, dims).orderBy("day").collect()]
    assert [tuple(r) for r in movement_loads.post_days(spark, once, stage, dims).orderBy("day").collect()] == whole
    assert LastingTables(spark, once).version == 1

    run = inventory.run_inventory_interface(stage.withColumn("status_flag", F.lit("NEW")), *[
        dims[n] for n in ("code_lookups", "orgs", "org_items", "txn_types", "item_costs", "org_periods")])
    day_of = {r[0]: r[1] for r in stage.select("source_header_id", movement_loads.staged_day()).collect()}
    legs, rejected = defaultdict(int), defaultdict(int)
    for r in run["postings"].select("source_header_id").collect():
        legs[day_of[r[0]]] += 1
    for r in run["rejects"].select("source_header_id").collect():
        rejected[day_of[r[0]]] += 1
    day, last = min(day_of.values()), max(day_of.values())
    assert len(whole) == (last - day).days + 1
    for d, received, posted, rejects, n_legs, archived, so_far in whole:
        assert received == posted + rejects == sum(x == d for x in day_of.values())
        assert (rejects, n_legs) == (rejected[d], legs[d])
        assert archived == sum(legs[d - dt.timedelta(i)] for i in range(8))
        assert so_far == sum(n for x, n in rejected.items() if x <= d)

    parts, half = new_folder(), first + dt.timedelta(20)
    movement_loads.post_days(spark, parts, stage.filter(movement_loads.staged_day() < half), dims)
    before = LastingTables(spark, parts).tables["archive"]
    again = movement_loads.post_days(spark, parts, stage, dims).orderBy("day").collect()
    assert [tuple(r) for r in again] == whole
    store = LastingTables(spark, parts)
    assert store.read("archive", "source_header_id long").count() == whole[-1][5]
    assert all(before[d] == store.tables["archive"][d] for d in set(before) & set(store.tables["archive"]))


def plain_routings(t):
    """The operation table by applying one row after the other."""
    orgs = {r.org_code: r.org_id for r in t.orgs.collect()}
    stocked = {(r.org_id, r.item_number) for r in t.org_items.select("org_id", "item_number").collect()}
    rows = []
    for r in feeds.parse_operation_feeds(t.feed_lines).collect():
        if found := re.fullmatch(r"inbound/(\w+)/\1_(\d{8})_[^/]*\.csv", r.file_name):
            rows.append((dt.datetime.strptime(found[2], "%Y%m%d").date(), r.feed, r.file_name, r.line_no, r))
    table, org_of = {}, {}
    for day, feed, _, _, r in sorted(rows, key=lambda x: x[:4]):
        if feed == "CREATE" and r.oprn_no and r.resources and (orgs.get(r.organization_code), r.item_number) in stocked:
            primary = r.oprn_no not in org_of
            org_of.setdefault(r.oprn_no, r.organization_code)
            table.setdefault((r.oprn_no, r.resources), [org_of[r.oprn_no], primary, r.resource_usage, day, None])
        elif feed == "UPDATE" and r.new_value is not None and r.item_number:
            for (number, resource), row in table.items():
                if resource == r.resources and r.item_number in number:
                    row[2], row[4] = r.new_value, day
    return {key: tuple(row) for key, row in table.items()}


def test_routings_equal_a_loop_over_rows(spark, sf_small):
    t = Tables(spark, sf_small)
    load = lambda root, lines: {tuple(r)[:2]: tuple(r)[2:] for r in routing_loads.load_routings(
        spark, root, lines, t.orgs, t.org_items).collect()}
    expected, once, parts = plain_routings(t), new_folder(), new_folder()
    assert expected and load(once, t.feed_lines) == expected == load(once, t.feed_lines)
    assert LastingTables(spark, once).version == 1
    half = dt.date(2025, 4, 1)
    load(parts, t.feed_lines.filter(routing_loads.load_date(F.col("file_name")) < half))
    assert load(parts, t.feed_lines) == expected


def test_parts_written_together_have_one_file_each(spark, tmp_path):
    store = LastingTables(spark, str(tmp_path))
    rows = spark.range(0, 100, 1, 10).selectExpr("id", "id % 5 as part_of")
    folders = store.written("numbers", rows, "part_of")
    assert len(folders) == 5
    assert {len(list((tmp_path / f).glob("*.parquet"))) for f in folders.values()} == {1}
