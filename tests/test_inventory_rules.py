"""Movement interface rules on hand-built rows (all values made up for the tests)."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from stockwise.operators import inventory
from stockwise.sources.tables import Tables

D = decimal.Decimal


def stage_rows(spark, rows):
    cols = ("source_header_id bigint, item_segment1 string, transaction_quantity decimal(18,4), "
            "transaction_uom string, transaction_date timestamp, reason_code string, transaction_code string, "
            "status_code string, as400_source_warehouse string, as400_dest_warehouse string, producing_org string, "
            "status_flag string, error_description string, batch_complete string, transaction_reference string, "
            "lot_number string, batch_size string, batch_completion_date string")
    full = [r + (None,) * (18 - len(r)) for r in rows]
    return spark.createDataFrame(full, cols)


def dims(spark):
    orgs = spark.createDataFrame([(1, "001", "Plant 1", True, 10, 100), (2, "002", "Plant 2", False, 10, 100)],
                                 "org_id bigint, org_code string, org_name string, is_process boolean, "
                                 "legal_entity_id bigint, operating_unit_id bigint")
    lookups = spark.createDataFrame([
        ("AS400_WAREHOUSE", "W1", "W1", "001", None, True, None),
        ("AS400_WAREHOUSE", "W2", "w2", "002", None, True, None),
        ("AS400_WAREHOUSE", "W9", "W9", "009", None, True, None),
        ("CATALOG_SUBINV", "Tabs", "Tabs", "RAW MTL", None, True, None),
        ("REASON_ACCOUNT", "TI", "TI", "01.100.13921.0000.000.0000.000.000", None, True, None),
        ("REASON_ACCOUNT", "MI", "MI", "01.100.52010.0000.000.0000.000.000", None, True, None),
    ], "lookup_type string, code string, meaning string, description string, tag string, enabled boolean, "
       "end_date date")
    items = spark.createDataFrame([(7, 1, "IT7", "Tabs"), (7, 2, "IT7", "Tabs")],
                                  "item_id bigint, org_id bigint, item_number string, catalog_group string")
    types = spark.createDataFrame([(1, "TI Add", "TI", "A", None, None), (2, "TI Deduct", "TI", "D", None, None),
                                   (3, "MI Deduct", "MI", "D", None, None), (4, "MI Deduct Q", "MI", "D", "Q", None)],
                                  "type_id bigint, type_name string, reason_code string, txn_code string, "
                                  "status_code string, accounting_class string")
    costs = spark.createDataFrame([
        (7, 1, "ACCTG_COST", 5, None, None, None, None, None, None, D("2.5"), None),
        (7, 2, "FROZEN_DETAIL", None, 1, None, "Material", None, 1, None, D("3.0"), None),
    ], "item_id bigint, org_id bigint, cost_source string, period_id bigint, cost_type_id int, cost_class string, "
       "cost_element string, resource_code string, cost_level int, rate decimal(18,8), item_cost decimal(18,8), "
       "deleted boolean")
    periods = spark.createDataFrame([(o, 5, "MAY-25", dt.date(2025, 5, 1), dt.date(2025, 5, 31), False, "Open", None,
                                      True) for o in (1, 2)],
                                    "org_id bigint, period_id bigint, period_code string, start_date date, "
                                    "end_date date, is_adjustment boolean, period_status string, "
                                    "schedule_close_date date, purchasing_open boolean")
    return lookups, orgs, items, types, costs, periods


def test_run_rules_and_legs(spark):
    ts = dt.datetime(2025, 5, 10, 12)
    stage = stage_rows(spark, [
        (1, " IT7 ", D(4), "EA", ts, "TI", "A", None, "W1", "w2", None, "NEW"),      # valid transfer in
        (2, "IT7", D(-1), "EA", ts, "MI", "D", "Q", "W1", None, None, " new"),      # negative quantity
        (3, "IT7", D(1), "EA", ts, "ZZ", "A", None, "W1", None, None, "NEW"),       # no type, no account
        (4, "IT7", D(1), "EA", ts, "MI", "D", None, "W9", None, None, "NEW"),       # org 009 is unknown
        (5, "IT7", D(1), "EA", ts, "MI", "D", None, "W1", None, None, "ERROR", "old message"),
        (6, "XX", D(1), "EA", ts, "MI", "D", None, "W1", None, None, "NEW"),        # item not in org
    ])
    res = inventory.run_inventory_interface(stage, *dims(spark))
    errs = {r.source_header_id: list(r.errors) for r in res["rejects"].collect()}
    assert 1 not in errs
    assert errs[2] == ["NEGATIVE_QUANTITY"]
    assert errs[3] == ["NO_TXN_TYPE", "NO_REASON_ACCOUNT", "NO_TYPE_ID"]
    assert errs[4] == ["NO_ITEM_ORG"]
    assert errs[6] == ["NO_ITEM_ORG"]
    counts = res["counts"].first()
    assert counts.total == counts.valid + counts.errors == 5
    legs = {(r.source_header_id, r.leg): r for r in res["postings"].collect()}
    assert legs[(1, "ORIGINAL")].org_code == "002" and legs[(1, "TRANSIT")].org_code == "001"
    assert legs[(1, "TRANSIT")].subinventory == "INTRANSIT" and legs[(1, "TRANSIT")].type_id == 2
    assert legs[(1, "ORIGINAL")].transaction_quantity + legs[(1, "TRANSIT")].transaction_quantity == 0
    nxt = {r.source_header_id: r.status_flag for r in res["next_stage"].collect()}
    assert nxt[1] == "PROCESSED" and nxt[2] == "ERROR" and nxt[5] == "ERROR"
    # requeue: row 5 returns to NEW and is validated again
    again = inventory.run_inventory_interface(stage, *dims(spark), reprocess=True)
    assert again["counts"].first().total == 6


def test_transit_pairs_net_to_zero(spark, sf_small):
    t = Tables(spark, sf_small)
    legs = inventory.movement_finalize(t.movement_stage, t.code_lookups)
    pairs = legs.groupBy("source_header_id").agg(F.count("*").alias("n"), F.sum("quantity").alias("q")) \
        .filter("n = 2")
    assert pairs.count() > 0
    assert pairs.filter("q <> 0").count() == 0


def test_type_match_exact_beats_wildcard(spark):
    types = dims(spark)[3]
    rows = spark.createDataFrame([(1, "MI", "D", "Q"), (2, "MI", "D", None), (3, "MI", "D", "Z")],
                                 "source_header_id bigint, reason_code string, transaction_code string, "
                                 "status_code string")
    got = {r.source_header_id: r.type_id for r in inventory.match_transaction_type(rows, types).collect()}
    assert got == {1: 4, 2: 3, 3: 3}


def test_rule_order_negative_and_no_account(spark):
    ts = dt.datetime(2025, 5, 10, 12)
    lookups, orgs, items, types, costs, periods = dims(spark)
    types = types.unionByName(spark.createDataFrame([(9, "XA", "XA", "A", None, None)], types.schema))
    stage = stage_rows(spark, [
        (1, "IT7", D(-1), "EA", ts, "XA", "A", None, "W1", None, None, "NEW"),
        (2, "IT7", D(0), "EA", ts, "XA", "A", None, "W1", None, None, "NEW")])
    res = inventory.run_inventory_interface(stage, lookups, orgs, items, types, costs, periods)
    errs = {r.source_header_id: list(r.errors) for r in res["rejects"].collect()}
    assert errs == {1: ["NEGATIVE_QUANTITY", "NO_REASON_ACCOUNT"], 2: ["NO_REASON_ACCOUNT"]}
