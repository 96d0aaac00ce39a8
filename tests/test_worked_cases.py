"""Hand-worked cases: every row below is made up for the test."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from stockwise.operators import costing, receiving, resolve, routing
from stockwise.plans import reports, valuation
from stockwise.sources import extracts
from tests.rows import table

JAN = dict(org_id=1, period_id=1, period_code="JAN-25", start_date=dt.date(2025, 1, 1),
           end_date=dt.date(2025, 1, 31), is_adjustment=False, period_status="Closed",
           schedule_close_date=dt.date(2025, 1, 31))
FEB = dict(JAN, period_id=2, period_code="FEB-25", start_date=dt.date(2025, 2, 1), end_date=dt.date(2025, 2, 28),
           period_status="Future", schedule_close_date=None)
MAR = dict(JAN, period_id=3, period_code="MAR-25", start_date=dt.date(2025, 3, 1), end_date=dt.date(2025, 3, 31),
           period_status="Future", schedule_close_date=None)
ORGS = [dict(org_id=1, org_code="001", org_name="P1", is_process=True, legal_entity_id=1, operating_unit_id=9),
        dict(org_id=2, org_code="002", org_name="P2", is_process=False, legal_entity_id=1, operating_unit_id=9)]


def test_period_covers_last_second(spark, sf_small):
    periods = table(spark, sf_small, "org_periods", [JAN, FEB])
    mv = table(spark, sf_small, "movements", [dict(txn_id=1, org_id=1, txn_ts=dt.datetime(2025, 1, 31, 23, 59, 59))])
    assert resolve.period_lookup(mv, periods).first().period_code == "JAN-25"


def test_process_unit_cost_collapses_equal_costs(spark, sf_small):
    rows = [dict(item_id=1, org_id=1, cost_source="PROCESS_COMPONENT", period_id=1, cost_class=c, cost_level=l,
                 item_cost=D(v)) for c, l, v in (("RMW", 0, "2.00"), ("RMW", 1, "2.00"), ("MAT_OH", 0, "0.50"))]
    costs = table(spark, sf_small, "item_costs", rows)
    assert resolve.process_unit_cost(costs).first().unit_cost == D("2.5")
    assert resolve.process_unit_cost(costs, level=1).first().unit_cost == D("2.0")


def test_valuation_totals(spark, sf_small):
    mv = table(spark, sf_small, "movements", [
        dict(txn_id=1, item_id=5, org_id=2, subinventory="A", onhand_quantity=D(10)),
        dict(txn_id=2, item_id=5, org_id=2, subinventory="B", onhand_quantity=D(5))])
    items = table(spark, sf_small, "org_items", [dict(item_id=5, org_id=2, item_number="X", catalog_group="tabs")])
    lookups = table(spark, sf_small, "code_lookups", [dict(lookup_type="CATALOG_SUBINV", code="Tabs", meaning="Tabs",
                                                            enabled=True)])
    costs = table(spark, sf_small, "item_costs", [dict(item_id=5, org_id=2, cost_source="FROZEN_DETAIL",
                                                       cost_type_id=1, cost_element="Material", cost_level=1,
                                                       item_cost=D("2.50"))])
    out = valuation.inventory_valuation(mv, table(spark, sf_small, "orgs", ORGS), items, costs, lookups, 1)
    got = {(r.level, r.subinventory): r.value for r in out.collect()}
    assert got == {(3, "A"): D("25.000000000000"), (3, "B"): D("12.500000000000"), (2, None): D("37.5"),
                   (1, None): D("37.5"), (4, None): D("37.5")}


def test_archive_keeps_seven_days(spark):
    arch = spark.createDataFrame([(1, dt.date(2025, 6, 23)), (2, dt.date(2025, 6, 22))],
                                 "source_header_id bigint, archived_date date")
    run = spark.createDataFrame([(3,)], "source_header_id bigint")
    got = {r.source_header_id for r in extracts.archive_with_retention(arch, run, dt.date(2025, 6, 30)).collect()}
    assert got == {1, 3}


def feed_rows(spark, sf_small, rows):
    return table(spark, sf_small, "receipt_feed", rows)


def receipt(event, status, receipt_num="R1", attempts=0, line_status=None):
    return [dict(event_id=event, record_level="EVENT", status=status, attempts=attempts),
            dict(event_id=event, record_level="HEADER", record_id=event * 10, status=status, attempts=attempts,
                 receipt_num=receipt_num),
            dict(event_id=event, record_level="LINE", record_id=event * 100, status=line_status or status,
                 document_num="PO1", document_line_num=1, document_shipment_line_num=1, quantity=D(1), uom="EA")]


def test_dedupes(spark, sf_small):
    new = feed_rows(spark, sf_small, receipt(5, "U") + receipt(9, "U"))
    assert {r.event_id for r in receiving.dedupe_new_receipts(new).collect()} == {5}
    hist = feed_rows(spark, sf_small, receipt(5, "I") + receipt(9, "U"))
    assert {r.event_id for r in receiving.dedupe_against_history(hist).collect()} == {9}


def test_selection_attempt_limit(spark, sf_small):
    feed = feed_rows(spark, sf_small, receipt(1, "E", attempts=4) + receipt(2, "E", attempts=5))
    assert [r.event_id for r in receiving.select_receipts(feed, "B").collect()] == [1]


def test_whole_event_rejection(spark, sf_small):
    rows = receipt(1, "U")
    rows += [dict(rows[2], record_id=101), dict(rows[2], record_id=102, quantity=D(0))]
    feed = feed_rows(spark, sf_small, rows)
    lookups = table(spark, sf_small, "code_lookups", [dict(lookup_type="UOM", code="EA", meaning="Each",
                                                            enabled=True)])
    out = receiving.reject_whole_events(feed, receiving.quick_line_verdicts(feed, lookups)).collect()
    assert len(out) == 5 and all(r.new_status == "E" for r in out)
    assert [r.attempts for r in out if r.record_level == "HEADER"] == [1]
    assert sorted(r.record_id for r in out if r.sibling_error) == [100, 101]


def test_correction_balance(spark, sf_small):
    po = table(spark, sf_small, "po_shipments", [dict(
        distribution_id=1, po_header_id=1, po_num="PO1", po_type="STANDARD", approved=True, po_line_id=1,
        line_num=1, release_num=0, release_approved=None, line_location_id=1, shipment_num=1, ship_to_org_id=2,
        quantity=D(20), quantity_received=D(15),
        receipts=[dict(txn_id=1, parent_txn_id=None, txn_type="RECEIVE", txn_ts=None, destination_type="RECEIVING",
                       quantity=10.0, legacy_receipt_num="R"),
                  dict(txn_id=2, parent_txn_id=1, txn_type="DELIVER", txn_ts=None, destination_type="INVENTORY",
                       quantity=10.0, legacy_receipt_num="R"),
                  dict(txn_id=3, parent_txn_id=None, txn_type="RECEIVE", txn_ts=None, destination_type="RECEIVING",
                       quantity=5.0, legacy_receipt_num="R"),
                  dict(txn_id=4, parent_txn_id=3, txn_type="DELIVER", txn_ts=None, destination_type="INVENTORY",
                       quantity=5.0, legacy_receipt_num="R")])])
    lines = feed_rows(spark, sf_small, [
        dict(event_id=1, record_level="LINE", record_id=1, status="U", txn_type="correct", quantity=D(-12),
             document_num="PO1", document_line_num=1, document_shipment_line_num=1, release_num=0),
        dict(event_id=1, record_level="LINE", record_id=2, status="U", txn_type="CORRECT", quantity=D(-16),
             document_num="PO1", document_line_num=1, document_shipment_line_num=1, release_num=0)])
    got = {r.record_id: r.ok for r in receiving.check_corrections(lines, po).collect()}
    assert got == {1: True, 2: False}
    corr = spark.createDataFrame([(1, 9, 12.0)], "distribution_id bigint, txn_id bigint, need double")
    alloc = {(r.target_txn_id, r.target_type): r.amount
             for r in receiving.allocate(corr, receiving.delivery_history(po)).collect()}
    assert alloc == {(4, "DELIVER"): -5.0, (3, "RECEIVE"): -5.0, (2, "DELIVER"): -7.0, (1, "RECEIVE"): -7.0}


def test_discrete_shapes(spark):
    rows = spark.createDataFrame([(1, D(10), D(5), None, None, None), (2, None, None, D(4), D("1.5"), None)],
                                 "line_no int, material_cost decimal(18,8), mat_cost_oh_pcnt decimal(18,8), "
                                 "resource_cost decimal(18,8), overhead decimal(18,8), yield_res_cost decimal(18,8)")
    got = {(r.line_no, r.cost_element): r.item_cost
           for r in costing.discrete_shapes(rows).select("line_no", F.inline("details")).collect()}
    assert got == {(1, "Item"): D(10), (1, "MAT_OH"): D("0.5"), (2, "CON_RES"): D(4), (2, "RES_OH"): D(6)}


def test_process_to_discrete_copy(spark, sf_small):
    as_of = dt.date(2025, 1, 15)
    periods = table(spark, sf_small, "org_periods", [JAN, dict(JAN, org_id=3)])
    orgs = table(spark, sf_small, "orgs", ORGS + [dict(ORGS[0], org_id=3, org_code="003")])
    costs = table(spark, sf_small, "item_costs", [
        dict(item_id=5, org_id=o, cost_source="PROCESS_COMPONENT", period_id=1, cost_class="RMW", cost_level=l,
             item_cost=D(v)) for o, l, v in ((1, 0, 3), (3, 0, 4), (1, 1, 1), (3, 1, 2))])
    items = table(spark, sf_small, "org_items", [
        dict(item_id=5, org_id=2, item_number="X", process_category="FG_Bulk_Liquid", costing_enabled=True,
             in_rollup=True, inventory_asset=True)])
    out = costing.copy_process_to_discrete(costs, orgs, items, periods, as_of).collect()
    assert [(r.org_id, r.cost_element, r.item_cost) for r in out] == [(2, "Item", D(5))]


def test_yield_usage_rounding(spark, sf_small):
    parsed = spark.createDataFrame([("OP-X1-1", "001", "YIELD_RES")],
                                   "oprn_no string, organization_code string, resources string") \
        .withColumn("feed", F.lit("CREATE"))
    orgs = table(spark, sf_small, "orgs", ORGS)
    items = table(spark, sf_small, "org_items", [dict(item_id=7, org_id=1, item_number="X1",
                                                      process_category="FG_Bulk_Liquid")])
    lookups = table(spark, sf_small, "code_lookups", [dict(lookup_type="YIELD_RATE", code="FG_Bulk_Liquid",
                                                            meaning="FG_Bulk_Liquid", tag="0.02", enabled=True)])
    periods = table(spark, sf_small, "org_periods", [JAN])
    costs = table(spark, sf_small, "item_costs", [dict(item_id=7, org_id=1, cost_source="PROCESS_COMPONENT",
                                                       period_id=1, cost_class="RMW", cost_level=1,
                                                       item_cost=D("12.345678"))])
    out = routing.recalculate_yield_usage(parsed, orgs, items, costs, lookups, periods, dt.date(2025, 1, 10)).first()
    assert (out.usage, out.status) == (D("0.24691"), "OK")
    no_cost = routing.recalculate_yield_usage(parsed, orgs, items, costs.limit(0), lookups, periods,
                                              dt.date(2025, 1, 10)).first()
    assert no_cost.usage == D("0.00000")


def test_period_opening(spark, sf_small):
    periods = table(spark, sf_small, "org_periods", [JAN, FEB, MAR])
    out = {r.period_code: r.status_after for r in
           routing.open_periods(periods, table(spark, sf_small, "orgs", ORGS)).collect()}
    assert out == {"JAN-25": "Closed", "FEB-25": "Open", "MAR-25": "Future"}


def test_absorption_process_rows(spark, sf_small):
    types = table(spark, sf_small, "txn_types", [dict(type_id=1, type_name="WIP", reason_code="WI", txn_code="D",
                                                      accounting_class="WIP ISSUE")])
    mv = table(spark, sf_small, "movements", [dict(txn_id=t, item_id=5, org_id=1, type_id=1, batch_id="B1")
                                              for t in (1, 2)])
    lines = [dict(line_id=10, txn_id=1, costing_model="PROCESS", org_id=1, line_type="WIP", cost_class="RES_COST",
                  amount=D(8), account_class="IVA"),
             dict(line_id=11, txn_id=1, costing_model="PROCESS", org_id=1, line_type="WIP", cost_class="RES_OH",
                  amount=D(4), account_class="IVA")]
    lines += [dict(l, line_id=l["line_id"] + 10, txn_id=2) for l in lines]
    lines += [dict(lines[0], line_id=30, txn_id=2, cost_class="YIELD_RES", amount=D(0))]
    cl = table(spark, sf_small, "cost_lines", lines + [lines[0]])
    out = reports.absorption_detail(mv, cl, types, table(spark, sf_small, "item_costs", []),
                                    table(spark, sf_small, "orgs", ORGS)).collect()
    assert [(r.txn_id, r.total) for r in out] == [(1, D(12))]


def test_purchase_price_variance_rounding(spark, sf_small):
    po = table(spark, sf_small, "po_shipments", [dict(
        distribution_id=1, item_id=5, ship_to_org_id=2, destination_type="INVENTORY", unit_price=D("10.50"),
        currency_code="USD", vendor_id=1,
        receipts=[dict(txn_id=2, parent_txn_id=1, txn_type="DELIVER", txn_ts=dt.datetime(2025, 1, 5),
                       destination_type="INVENTORY", quantity=100.0, legacy_receipt_num="R")])])
    costs = table(spark, sf_small, "item_costs", [dict(item_id=5, org_id=2, cost_source="FROZEN_DETAIL",
                                                       cost_type_id=1, cost_element="Material", cost_level=1,
                                                       item_cost=D(10))])
    lookups = table(spark, sf_small, "code_lookups", [dict(lookup_type="CURRENCY", code="USD", meaning="US Dollar",
                                                            tag="2", enabled=True)])
    out = reports.purchase_price_variance(po, costs, table(spark, sf_small, "orgs", ORGS),
                                          table(spark, sf_small, "org_periods", [JAN]), lookups).first()
    assert out.variance == 50.0
    overhead = spark.createDataFrame([(5, 2, D("0.20"))], "item_id bigint, org_id bigint, overhead decimal(18,8)")
    with_oh = reports.purchase_price_variance(po, costs, table(spark, sf_small, "orgs", ORGS),
                                              table(spark, sf_small, "org_periods", [JAN]), lookups,
                                              absorbed_overhead=overhead).first()
    assert with_oh.variance == 70.0


def test_export_formats(spark):
    df = spark.createDataFrame([(1, dt.datetime(2025, 3, 5, 8), D("-1234.5"))],
                               "txn_id bigint, txn_ts timestamp, quantity decimal(18,4)")
    r = extracts.movement_export(df).first()
    assert (r.txn_date, r.quantity, r.quantity_money) == ("05-Mar-25", "-1,234.5000", "-$1,234.50")


def variance_inputs(spark, sf_small, yielded):
    types = table(spark, sf_small, "txn_types", [
        dict(type_id=1, type_name="Issue", reason_code="WI", txn_code="D", accounting_class="WIP ISSUE"),
        dict(type_id=2, type_name="WIP comp", reason_code="WC", txn_code="A", accounting_class="WIP COMP"),
        dict(type_id=3, type_name="Batch comp", reason_code="BC", txn_code="A", accounting_class="BATCH COMP")])
    ts = dt.datetime(2025, 1, 20)
    mv = table(spark, sf_small, "movements", [
        dict(txn_id=1, item_id=8, org_id=1, type_id=1, batch_id="B1", txn_ts=ts, last_update_date=ts,
             quantity=D(-50)),
        dict(txn_id=2, item_id=5, org_id=1, type_id=2, batch_id="B1", txn_ts=ts, last_update_date=ts,
             quantity=D(90)),
        dict(txn_id=3, item_id=5, org_id=1, type_id=3, batch_id="B1", txn_ts=ts, last_update_date=ts,
             quantity=D(yielded), batch_size=D(100), lot_number="L1", batch_complete="Y", uom="KG")])
    lines = table(spark, sf_small, "cost_lines", [
        dict(line_id=10, txn_id=1, costing_model="PROCESS", org_id=1, line_type="INV", valuation_type="STD",
             amount=D(-200)),
        dict(line_id=11, txn_id=1, costing_model="PROCESS", org_id=1, line_type="INV", valuation_type="STD",
             amount=D(-30))])
    costs = table(spark, sf_small, "item_costs", [dict(item_id=5, org_id=1, cost_source="PROCESS_COMPONENT",
                                                       period_id=1, cost_class="RMW", cost_level=1,
                                                       item_cost=D(2))])
    return mv, lines, types, costs, table(spark, sf_small, "orgs", ORGS), table(spark, sf_small, "org_periods", [JAN])


def test_yield_usage_variance(spark, sf_small):
    out = reports.yield_usage_variance(*variance_inputs(spark, sf_small, 90)).filter("section = 'VARIANCE'").first()
    assert (out.total_difference, out.yield_variance, out.usage_variance, out.status) == (D(50), D(20), D(30), "OK")
    bad = reports.yield_usage_variance(*variance_inputs(spark, sf_small, 89)).filter("section = 'VARIANCE'").first()
    assert bad.status == "ERROR" and bad.yield_variance is None


def test_ordered_csv_has_one_header_and_order(spark):
    import glob
    import tempfile

    df = spark.createDataFrame([(i, dt.datetime(2025, 1, 1) + dt.timedelta(minutes=(i * 37) % 101), D(i))
                                for i in range(1, 300)], "txn_id bigint, txn_ts timestamp, quantity decimal(18,4)")
    path = tempfile.mkdtemp(prefix="ordered-") + "/out"
    extracts.write_ordered_csv(extracts.movement_export(df.repartition(5), keep_keys=True), path,
                               ["txn_ts", "txn_key"], ["txn_id", "txn_date", "quantity", "quantity_money"])
    lines = []
    for part in sorted(glob.glob(path + "/part-*")):
        lines += open(part).read().splitlines()
    assert lines[0] == "txn_id,txn_date,quantity,quantity_money"
    assert sum(1 for ln in lines if ln.startswith("txn_id")) == 1
    want = [str(r.txn_id) for r in df.orderBy("txn_ts", "txn_id").collect()]
    assert [ln.split(",")[0] for ln in lines[1:]] == want
