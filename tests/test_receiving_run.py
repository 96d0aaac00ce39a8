"""Receiving runs over small hand-made feeds, from raw records to settled statuses; all values are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from stockwise.operators import receiving
from tests.rows import table

DAY = dt.datetime(2026, 6, 10)
BEFORE = dt.datetime(2026, 1, 5)

ENTRY = ("txn_id", "parent_txn_id", "txn_type", "txn_ts", "destination_type", "quantity", "legacy_receipt_num")


def delivery(txn_id, quantity, parent=None, kind="DELIVER"):
    return dict(zip(ENTRY, (txn_id, parent, kind, BEFORE, "EXPENSE", float(quantity), "R0")))


@pytest.fixture(scope="module")
def masters(spark, sf_small):
    """One org, one open purchasing period, one vendor, and orders for expense with two shipments."""
    org = {"org_id": 7, "org_code": "007", "org_name": "Seven", "is_process": False, "legal_entity_id": 1,
           "operating_unit_id": 5}
    period = {"org_id": 7, "period_id": 1, "period_code": "JUN-26", "start_date": dt.date(2026, 6, 1),
              "end_date": dt.date(2026, 6, 30), "is_adjustment": False, "period_status": "Open", "purchasing_open": True}
    lookups = [{"lookup_type": "VENDOR_SITE", "code": "V1", "meaning": "MAIN", "description": "9", "tag": "5", "enabled": True},
               {"lookup_type": "CURRENCY", "code": "USD", "meaning": "Dollar", "tag": "2", "enabled": True},
               {"lookup_type": "UOM", "code": "EA", "meaning": "Each", "enabled": True},
               {"lookup_type": "UOM", "code": "BX", "meaning": "Box", "enabled": True, "end_date": dt.date(2026, 6, 10)}]
    shipment = {"po_header_id": 1, "po_num": "P1", "po_type": "STANDARD", "approved": True, "operating_unit_id": 5,
                "vendor_id": 9, "release_num": 0, "shipment_num": 1, "ship_to_org_id": 7, "destination_type": "EXPENSE",
                "quantity": Decimal(100), "quantity_received": Decimal(0), "unit_price": Decimal(2)}
    orders = [
        shipment | {"distribution_id": 11, "po_line_id": 21, "line_num": 1, "line_location_id": 31, "category": "Repairs",
                    "receipts": [delivery(1, 15, kind="RECEIVE"), delivery(2, 10, 1), delivery(4, 5, 1)]},
        shipment | {"distribution_id": 12, "po_line_id": 22, "line_num": 2, "line_location_id": 32, "category": "Retired"},
    ]
    categories = [{"category_id": 1, "category": "Repairs", "enabled": True, "active_from": dt.date(2026, 6, 10)},
                  {"category_id": 2, "category": "Retired", "enabled": True, "disable_date": dt.date(2026, 6, 9)}]
    rows = {"orgs": [org], "org_periods": [period], "code_lookups": lookups, "po_shipments": orders,
            "item_categories": categories, "org_items": [], "item_costs": []}
    return {name: table(spark, sf_small, name, r) for name, r in rows.items()}


def event(number, *lines, status="U", attempts=0, **header):
    """An event with its header and lines; each line has a type, a quantity and further fields."""
    records = [{"event_id": number, "record_level": "EVENT", "status": status, "attempts": attempts, "created_ts": DAY},
               {"event_id": number, "record_level": "HEADER", "status": status, "record_id": 10 * number,
                "attempts": attempts, "receipt_num": f"R{number}", "legacy_vendor_num": "V1", "legacy_site_code": "main",
                "currency_code": "USD", "expected_date": DAY, "creation_date": DAY} | header]
    for i, (kind, quantity, *more) in enumerate(lines, 1):
        records.append({"event_id": number, "record_level": "LINE", "status": status, "record_id": 100 * number + i,
                        "txn_type": kind, "txn_date": DAY, "quantity": Decimal(quantity), "uom": "EA",
                        "document_num": "P1", "document_line_num": 1, "document_shipment_line_num": 1,
                        "release_num": 0} | (more[0] if more else {}))
    return records


def inputs(spark, sf_small, events, errors=()):
    """The feed of some events and import errors given as (event, level, record); dates fit the feed's own types."""
    types = {f.name: f.dataType.typeName() for f in spark.read.parquet(f"{sf_small}/receipt_feed.parquet").schema}
    day = lambda c, v: v.date() if types[c] == "date" and isinstance(v, dt.datetime) else v
    feed = [{c: day(c, v) for c, v in r.items()} for e in events for r in e]
    errors = spark.createDataFrame([(*e, "made up") for e in errors],
                                   "event_id long, record_level string, record_id long, message string")
    return table(spark, sf_small, "receipt_feed", feed), errors


@pytest.fixture
def run(spark, sf_small, masters):
    """Runs events in a mode."""
    def started(events, errors=(), mode="U", posted=None):
        feed, errors = inputs(spark, sf_small, events, errors)
        return receiving.run_receipt_interface(feed, mode=mode, import_errors=errors, posted=posted, **masters)
    return started


def statuses(result):
    return {(r.event_id, r.record_id): r.status for r in result["next_state"].collect()}


def test_a_run_publishes_corrects_and_settles(run):
    result = run([
        event(1, ("deliver", 3), ("RECEIVE", 1)),
        event(2, ("CORRECT", -12)),
        event(3, ("CORRECT", -6)),
        event(4, ("RECEIVE", 1), ("RECEIVE", 2)),
        event(5, ("RECEIVE", 1), currency_code="XXX"),
    ], errors=[(4, "LINE", 402), (99, "HEADER", 990)])
    sent = {(r.event_id, r.level, r.record_id): (r.txn_type, r.quantity) for r in result["interface"].collect()}
    assert sent == {
        (1, "HEADER", 10): (None, None), (1, "LINE", 101): ("RECEIVE", 3), (1, "LINE", 102): ("RECEIVE", 1),
        (2, "LINE", 201): ("CORRECT", -12), (3, "LINE", 301): ("CORRECT", -6),
        (4, "HEADER", 40): (None, None), (4, "LINE", 401): ("RECEIVE", 1), (4, "LINE", 402): ("RECEIVE", 2),
    }
    postings = {tuple(r) for r in result["postings"].collect() if r.target_type != "RECEIVE"}
    assert postings == {(2, 201, 4, "DELIVER", -5), (2, 201, 2, "DELIVER", -7), (3, 301, 2, "DELIVER", -3),
                        (3, 301, None, "SHORT", -3)}
    assert statuses(result) == {
        (1, None): "I", (1, 10): "I", (1, 101): "I", (1, 102): "I",
        (2, None): "I", (2, 20): "I", (2, 201): "I",  # no header row was sent, yet the header is done
        (3, None): "E", (3, 30): "E", (3, 301): "E",  # finds too little delivered
        (4, None): "E", (4, 40): "E", (4, 401): "I", (4, 402): "E",
        (5, None): "E", (5, 50): "E", (5, 501): "E",
    }


def test_a_second_run_reverses_nothing_twice(run):
    first = run([event(2, ("CORRECT", -12))])["postings"]
    second = run([event(2, ("CORRECT", -12)), event(6, ("CORRECT", -2))], posted=first)
    amounts = {(r.event_id, r.target_txn_id, r.target_type): r.amount for r in second["postings"].collect()}
    assert amounts == {(6, 2, "DELIVER"): -2, (6, 1, "RECEIVE"): -2}


LINES = [
    (("RECEIVE", 1), []),
    ((None, 1), ["NO_TXN_TYPE"]),
    (("RECEIVE", 0), ["BAD_QUANTITY"]),
    (("RECEIVE", 1, {"record_id": None}), ["NO_RECORD_ID"]),
    (("RECEIVE", 1, {"txn_date": dt.datetime(2026, 7, 1)}), ["PERIOD_NOT_OPEN"]),
    (("RECEIVE", 1, {"legacy_item_num": "unknown"}), ["ITEM_NOT_ACTIVE"]),
    (("RECEIVE", 1, {"document_line_num": 2}), ["NO_CATEGORY"]),
    (("RECEIVE", 1, {"uom": "each"}), []),
    (("RECEIVE", 1, {"uom": "BX"}), ["BAD_UOM"]),
    (("RECEIVE", 1, {"document_num": "P9"}), ["PERIOD_NOT_OPEN", "NO_CATEGORY", "NO_PO_MATCH"]),
    (("CORRECT", 1), ["POSITIVE_CORRECTION"]),
    (("CORRECT", -16), ["CORRECTION_EXCEEDS_RECEIPTS"]),
]


def test_each_line_rule(run):
    events = [event(i, line) for i, (line, _) in enumerate(LINES, 1)]
    found = {r.event_id: r.errors for r in run(events)["lines"].collect()}
    assert found == {i: errors for i, (_, errors) in enumerate(LINES, 1)}


def test_retries_judge_the_same_records_no_more_than_twice(spark, sf_small, masters, monkeypatch):
    judged = []
    validate = receiving.validate_receipt_lines
    monkeypatch.setattr(receiving, "validate_receipt_lines", lambda *a: judged.append(1) or validate(*a))
    feed, errors = inputs(spark, sf_small, [
        event(1, ("RECEIVE", 1), status="E"),
        event(2, ("RECEIVE", 0), status="E"),
        event(3, ("RECEIVE", 1), status="P"),  # can be retried only after the first settlement
    ], [(3, "LINE", 301)])
    found = receiving.run_retry_cycles(feed, import_errors=errors, max_attempts=3, **masters)
    assert sorted(map(tuple, found.collect())) == [(1, "I", 0), (2, "E", 3), (3, "E", 3)]
    assert len(judged) == 2
