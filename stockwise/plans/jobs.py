"""Packaged jobs: each takes ``(spark, base)`` - a folder holding the input
tables - and returns the job's result DataFrame with default parameters.

Parameters default to the values in ``stockwise.config``; call the operator
functions directly for other values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise import config
import os

from stockwise.operators import accounting, costing, inventory, receiving, resolve, routing
from stockwise.plans import balances, cost_loads, cost_rollup, movement_loads, reports, routing_loads, valuation
from stockwise.session import new_run_dir, stored
from stockwise.streaming import incremental
from stockwise.sources import extracts, feeds, snapshots
from stockwise.sources.lasting import LastingTables
from stockwise.sources.tables import Tables


def default_period_id(spark: SparkSession, base: str, as_of=config.DEFAULT_AS_OF) -> int:
    """Id of the calendar period containing ``as_of`` (ids are shared by all orgs).

    Reads one value from the fixed-size period calendar.
    """
    t = Tables(spark, base)
    row = (resolve.period_containing(t.org_periods, as_of)
           .agg(F.min("period_id").alias("p")).first())
    return int(row["p"])


# ---- resolvers -----------------------------------------------------------

def org_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Org code, name, costing model, legal entity and operating unit of each movement."""
    t = Tables(spark, base)
    return resolve.org_enrichment(t.movements, t.orgs)


def period_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Accounting period covering each movement (the whole last day belongs to the period)."""
    t = Tables(spark, base)
    return resolve.period_lookup(t.movements, t.org_periods)


def discrete_unit_cost(spark: SparkSession, base: str) -> DataFrame:
    """Frozen unit cost per item and discrete org over distinct detail rows."""
    return resolve.discrete_unit_cost(Tables(spark, base).item_costs)


def process_unit_cost(spark: SparkSession, base: str) -> DataFrame:
    """Process unit cost per item, org and period over distinct class/cost pairs."""
    return resolve.process_unit_cost(Tables(spark, base).item_costs)


def posting_unit_cost(spark: SparkSession, base: str) -> DataFrame:
    """The cost that gates posting: frozen (discrete) or accounting cost (process)."""
    t = Tables(spark, base)
    return resolve.posting_unit_cost(t.movements, t.orgs, t.org_periods, t.item_costs)


def code_crosswalk(spark: SparkSession, base: str) -> DataFrame:
    """Legacy warehouse code to org code, with the number of matching lookups."""
    t = Tables(spark, base)
    return resolve.code_crosswalk(t.movement_stage, t.code_lookups)


def gl_account_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Final journal account of each subledger line of a class."""
    return resolve.gl_account_lookup(Tables(spark, base).cost_lines, "IVA")


# ---- accounting sources --------------------------------------------------

def subinventory_account(spark: SparkSession, base: str) -> DataFrame:
    """Material account of the movement's org and subinventory, else 0."""
    t = Tables(spark, base)
    return accounting.subinventory_account(t.movements, t.orgs, t.code_lookups)


def revaluation_account(spark: SparkSession, base: str) -> DataFrame:
    """The single account over a movement's inventory lines, else 0."""
    t = Tables(spark, base)
    return accounting.revaluation_account(t.movements, t.cost_lines)


def absorption_account(spark: SparkSession, base: str) -> DataFrame:
    """Material account of RAW MTL in the producing org, else 0."""
    t = Tables(spark, base)
    return accounting.absorption_account(t.movements, t.code_lookups)


def accounting_class_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Accounting class and producing org from the transaction type."""
    t = Tables(spark, base)
    return accounting.accounting_class_lookup(t.movements, t.txn_types)


def item_form_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Product form of the item in the master org."""
    t = Tables(spark, base)
    return accounting.item_form_lookup(t.movements, t.org_items)


def listed_supplier_flag(spark: SparkSession, base: str) -> DataFrame:
    """Whether the PO supplier is listed on the movement's day."""
    t = Tables(spark, base)
    return accounting.listed_supplier_flag(t.movements, t.po_shipments, t.code_lookups, config.DEFAULT_AS_OF)


# ---- valuation -----------------------------------------------------------

def inventory_valuation(spark: SparkSession, base: str) -> DataFrame:
    """On-hand value at period cost at four levels (flagship)."""
    t = Tables(spark, base)
    return valuation.inventory_valuation(t.movements, t.orgs, t.org_items, t.item_costs, t.code_lookups,
                                         default_period_id(spark, base))


def inventory_valuation_flat(spark: SparkSession, base: str) -> DataFrame:
    """Level-3 valuation with org and item labels."""
    t = Tables(spark, base)
    return valuation.inventory_valuation_flat(t.movements, t.orgs, t.org_items, t.item_costs, t.code_lookups,
                                              default_period_id(spark, base))


# ---- inventory interface -------------------------------------------------

def pending_movement_select(spark: SparkSession, base: str) -> DataFrame:
    """Pending staged movements, cleaned, optionally after requeueing errors."""
    pending = inventory.select_pending(Tables(spark, base).movement_stage, reprocess=False)
    return (pending.select(*inventory.PENDING_COLUMNS)
            .withColumn("transaction_date", F.col("transaction_date").cast("timestamp")))


def item_org_screen(spark: SparkSession, base: str) -> DataFrame:
    """Item must exist in the org its warehouse maps to; inbound transfers need a destination."""
    t = Tables(spark, base)
    screened = inventory.screen_item_org(inventory.select_pending(t.movement_stage), t.code_lookups, t.orgs,
                                         t.org_items)
    return screened.select("source_header_id", "org_id", "item_id", "passed", "failure")


def txn_type_match(spark: SparkSession, base: str) -> DataFrame:
    """Transaction type by reason, code and status, exact status before wildcard."""
    t = Tables(spark, base)
    return inventory.txn_type_match(inventory.select_pending(t.movement_stage), t.txn_types)


def movement_field_derivation(spark: SparkSession, base: str) -> DataFrame:
    """Org, subinventory, account, transfer fields and all rule failures in order."""
    t = Tables(spark, base)
    out = inventory.derive_fields(inventory.select_pending(t.movement_stage), t.code_lookups, t.orgs, t.org_items,
                                  t.txn_types, t.item_costs, t.org_periods)
    return out.select("source_header_id", "type_id", "org_id", "source_org_code", "subinventory", "account",
                      "account_segments", "transfer_org_code", "transfer_subinventory", "source_cost",
                      "dest_cost", "batch_complete", "errors", "status")


def in_transit_expansion(spark: SparkSession, base: str) -> DataFrame:
    """In-transit legs of transfers; inbound originals move to the destination."""
    t = Tables(spark, base)
    return inventory.in_transit_expansion(t.movement_stage, t.code_lookups)


def movement_finalize(spark: SparkSession, base: str) -> DataFrame:
    """Signed quantities and yield routing of the legs."""
    t = Tables(spark, base)
    return inventory.movement_finalize(t.movement_stage, t.code_lookups)


def _inventory_run(spark: SparkSession, base: str, reprocess: bool) -> dict[str, DataFrame]:
    t = Tables(spark, base)
    return inventory.run_inventory_interface(t.movement_stage, t.code_lookups, t.orgs, t.org_items, t.txn_types,
                                             t.item_costs, t.org_periods, reprocess=reprocess, one_output=True)


def inventory_interface_run(spark: SparkSession, base: str) -> DataFrame:
    """Interface rows of one run over the NEW staged movements."""
    return _inventory_run(spark, base, False)["postings"]


def inventory_interface_reprocess(spark: SparkSession, base: str) -> DataFrame:
    """Interface rows of a run that first returns ERROR rows to NEW."""
    return _inventory_run(spark, base, True)["postings"]


def movement_stage_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Staged rows and quantity per status and warehouse."""
    return inventory.movement_stage_status_counts(Tables(spark, base).movement_stage)


# ---- extracts and archive ------------------------------------------------

def staging_error_extract(spark: SparkSession, base: str) -> DataFrame:
    """Rejected movements, also written as an all-quoted CSV with a header."""
    stage = Tables(spark, base).movement_stage
    out = extracts.staging_error_extract(stage)
    keyed = out.withColumn("__id", F.col("source_header_id").try_cast("bigint"))
    extracts.write_ordered_csv(keyed, new_run_dir(spark, "staging_error_extract"), ["__id"], out.columns,
                               quote_all=True)
    return out.select(*extracts.STAGING_ERROR_COLUMNS)


def interface_error_extract(spark: SparkSession, base: str) -> DataFrame:
    """Interface rows of the run after the default request cut-off, written as CSV."""
    org_ids = Tables(spark, base).orgs.groupBy("org_code").agg(F.min("org_id").alias("org_id"))
    postings = inventory_interface_run(spark, base).join(org_ids, "org_code", "left")
    out = stored(extracts.interface_error_extract(postings, config.DEFAULT_REQUEST_CUTOFF))  # for the file and the caller
    extracts.write_csv(out, new_run_dir(spark, "interface_error_extract"))
    return out


def report_export(spark: SparkSession, base: str) -> DataFrame:
    """Movements as an ordered, formatted CSV report."""
    movements = Tables(spark, base).movements
    out = extracts.movement_export(movements)
    keyed = extracts.movement_export(movements, keep_keys=True)
    extracts.write_ordered_csv(keyed, new_run_dir(spark, "report_export"), ["txn_ts", "txn_key"],
                               ["txn_id", "txn_date", "quantity", "quantity_money"])
    return out


def archive_retention(spark: SparkSession, base: str) -> DataFrame:
    """Seven-day movement archive plus this run, written as a new partitioned version."""
    out = extracts.stage_archive_retention(Tables(spark, base).movement_stage, config.DEFAULT_AS_OF)
    path = extracts.write_archive(out, new_run_dir(spark, "movement_archive"))
    return spark.read.parquet(path).select("source_header_id", "archived_date", "status_flag")


# ---- feeds ---------------------------------------------------------------

def cost_feed_parse(spark: SparkSession, base: str) -> DataFrame:
    """Typed cost staging rows, appended to the cost staging table."""
    out = feeds.parse_cost_feed(Tables(spark, base).feed_lines)
    feeds.append_to_table(out, new_run_dir(spark, "cost_stage"))
    return out


def onhand_feed_load(spark: SparkSession, base: str) -> DataFrame:
    """On-hand lines: a new version of the on-hand stage, and appended to the interface."""
    lines = Tables(spark, base).feed_lines
    out = feeds.parse_onhand_feed(lines)
    root = new_run_dir(spark, "onhand")
    full = feeds.onhand_to_interface(lines)
    snapshots.write_version(full, os.path.join(root, "onhand_stage"))
    feeds.append_to_table(full, os.path.join(root, "movement_interface"))
    return out


def operation_feed_parse(spark: SparkSession, base: str) -> DataFrame:
    """Routing create and update files in one frame with defaults."""
    return feeds.parse_operation_feeds(Tables(spark, base).feed_lines)


def feed_load_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Per-file load counts; rejected lines go to a quarantine folder with their reason."""
    counts, rejects = feeds.reconcile_load(Tables(spark, base).feed_lines)
    rejects.write.mode("errorifexists").parquet(new_run_dir(spark, "feed_quarantine"))
    return counts


# ---- cost conversion -----------------------------------------------------

def process_cost_validation(spark: SparkSession, base: str) -> DataFrame:
    """Process feed rows against the item-org master, every failure kept."""
    t = Tables(spark, base)
    v = costing.validate_process_costs(costing.process_feed(t.feed_lines), t.orgs, t.org_items)
    return v.select("file_name", "line_no", "status", "errors")


def discrete_cost_validation(spark: SparkSession, base: str) -> DataFrame:
    """Discrete feed rows against the item-org master, every failure kept."""
    t = Tables(spark, base)
    v = costing.validate_discrete_costs(costing.discrete_feed(t.feed_lines), t.orgs, t.org_items)
    return v.select("file_name", "line_no", "status", "errors")


def discrete_cost_import(spark: SparkSession, base: str) -> DataFrame:
    """Cost details of valid discrete feed rows; rejects quarantined, unprocessed
    rows reported, details merged into a new version of the cost-detail table."""
    t = Tables(spark, base)
    res = costing.import_discrete_costs(t.feed_lines, t.orgs, t.org_items)
    root = new_run_dir(spark, "discrete_cost_import")
    res["rejects"].select("file_name", "line_no", "organization_code", "item_number", "errors") \
        .write.parquet(os.path.join(root, "quarantine"))
    res["unprocessed"].select("file_name", "line_no", "organization_code", "item_number") \
        .write.parquet(os.path.join(root, "unprocessed"))
    key = ["item_id", "org_id", "cost_type_id", "cost_element"]
    current = (t.item_costs.filter(F.col("cost_source") == "PENDING_DETAIL")
               .select("item_id", "org_id", "cost_type_id", "cost_element", "item_cost"))
    incoming = res["details"].groupBy(*key).agg(F.max("item_cost").alias("new_cost"))
    merged = (current.groupBy(*key).agg(F.max("item_cost").alias("old_cost"))
              .join(incoming, key, "full_outer")
              .select(*key, F.coalesce("new_cost", "old_cost").alias("item_cost")))
    snapshots.write_version(merged, os.path.join(root, "cost_details"))
    return res["details"]


def process_cost_import(spark: SparkSession, base: str) -> DataFrame:
    """RMW components of valid process feed rows; rejects quarantined, components
    upserted into a new snapshot version, run summary written."""
    t = Tables(spark, base)
    res = costing.import_process_costs(t.feed_lines, t.orgs, t.org_items, t.org_periods, config.DEFAULT_AS_OF)
    root = new_run_dir(spark, "process_cost_import")
    res["rejects"].select("file_name", "line_no", "organization_code", "item_number", "errors") \
        .write.parquet(os.path.join(root, "quarantine"))
    snapshot = costing.upsert_cost_components(costing.current_components(t.item_costs), res["components"])
    snapshots.write_version(snapshot, os.path.join(root, "components"))
    res["validated"].agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") == "VALID").alias("valid"),
                         F.count_if(F.col("status") == "ERROR").alias("errors")) \
        .write.parquet(os.path.join(root, "summary"))
    return res["components"]


def cost_component_upsert(spark: SparkSession, base: str) -> DataFrame:
    """New component snapshot, written as a new version before the pointer switches."""
    t = Tables(spark, base)
    incoming = costing.import_process_costs(t.feed_lines, t.orgs, t.org_items, t.org_periods,
                                            config.DEFAULT_AS_OF)["components"]
    out = costing.upsert_cost_components(costing.current_components(t.item_costs), incoming)
    path = snapshots.write_version(out, new_run_dir(spark, "cost_components"))
    return spark.read.parquet(path)


def process_to_discrete_cost_copy(spark: SparkSession, base: str) -> DataFrame:
    """Bulk items' process costs as discrete elements."""
    t = Tables(spark, base)
    return costing.copy_process_to_discrete(t.item_costs, t.orgs, t.org_items, t.org_periods, config.DEFAULT_AS_OF)


def discrete_total_to_process_copy(spark: SparkSession, base: str) -> DataFrame:
    """Discrete items' conversion total as FG_MTL in process orgs."""
    t = Tables(spark, base)
    return costing.copy_discrete_total_to_process(t.item_costs, t.orgs, t.org_items, t.org_periods,
                                                  config.DEFAULT_AS_OF)


def discrete_elements_to_process_copy(spark: SparkSession, base: str) -> DataFrame:
    """Discrete items' frozen elements as process classes."""
    t = Tables(spark, base)
    return costing.copy_discrete_elements_to_process(t.item_costs, t.orgs, t.org_items, t.org_periods,
                                                     config.DEFAULT_AS_OF)


def conversion_summary(spark: SparkSession, base: str) -> DataFrame:
    """Total, valid, error and unprocessed rows per cost file."""
    t = Tables(spark, base)
    return costing.conversion_summary(t.feed_lines, t.orgs, t.org_items)


def item_cost_model_gap(spark: SparkSession, base: str) -> DataFrame:
    """Frozen against process cost per item, to check conversions."""
    t = Tables(spark, base)
    return costing.item_cost_model_gap(t.item_costs, t.orgs, default_period_id(spark, base))


# ---- cost reports --------------------------------------------------------

def transaction_cost_detail(spark: SparkSession, base: str) -> DataFrame:
    """Each movement with each cost line and element, signed quantities."""
    t = Tables(spark, base)
    detail = reports.transaction_cost_detail(t.movements, t.cost_lines, t.item_costs, t.txn_types)
    return detail.withColumn("txn_ts", F.col("txn_ts").cast("timestamp"))


def latest_batch_completions(spark: SparkSession, base: str) -> DataFrame:
    """Completions at their latest update, with lower-level unit cost."""
    t = Tables(spark, base)
    return reports.latest_batch_completions(t.movements, t.txn_types, t.item_costs, t.org_periods, t.orgs)


def wip_activity(spark: SparkSession, base: str) -> DataFrame:
    """Issue and completion amounts of completed batches."""
    t = Tables(spark, base)
    return reports.wip_activity(t.movements, t.cost_lines, t.txn_types, t.item_costs, t.orgs, t.org_periods)


def yield_usage_variance(spark: SparkSession, base: str) -> DataFrame:
    """Yield and usage variance per batch and item, with error states."""
    t = Tables(spark, base)
    return reports.yield_usage_variance(t.movements, t.cost_lines, t.txn_types, t.item_costs, t.orgs,
                                        t.org_periods)


def yield_usage_variance_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per-batch variance totals."""
    return reports.yield_usage_variance_totals(yield_usage_variance(spark, base))


def absorption_detail(spark: SparkSession, base: str) -> DataFrame:
    """Labor, overhead and yield loss per batch WIP movement."""
    t = Tables(spark, base)
    return reports.absorption_detail(t.movements, t.cost_lines, t.txn_types, t.item_costs, t.orgs)


def absorption_totals(spark: SparkSession, base: str) -> DataFrame:
    """Subtotals by form, org totals and grand total."""
    t = Tables(spark, base)
    detail = absorption_detail(spark, base)
    forms = accounting.item_form_lookup(t.movements, t.org_items)
    return reports.absorption_totals(detail.join(forms, "txn_id", "left"))


def wip_gl_entries(spark: SparkSession, base: str) -> DataFrame:
    """WIP ledger debit, credit and net per account and month."""
    t = Tables(spark, base)
    return reports.wip_gl_entries(t.movements, t.cost_lines, t.txn_types)


def wip_gl_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """WIP activity against the WIP ledger per batch."""
    t = Tables(spark, base)
    activity = wip_activity(spark, base)
    ledger = reports.wip_ledger_lines(t.movements, t.cost_lines, t.txn_types)
    return reports.wip_gl_reconciliation(activity, ledger)


def invoice_price_variance(spark: SparkSession, base: str) -> DataFrame:
    """Invoice price and exchange-rate variance."""
    t = Tables(spark, base)
    return reports.invoice_price_variance(t.po_shipments, t.org_items)


def purchase_price_variance(spark: SparkSession, base: str) -> DataFrame:
    """PO price against standard cost per delivery."""
    t = Tables(spark, base)
    return reports.purchase_price_variance(t.po_shipments, t.item_costs, t.orgs, t.org_periods, t.code_lookups)


def receiving_register(spark: SparkSession, base: str) -> DataFrame:
    """Receiving transactions with PO, vendor and item."""
    register = reports.receiving_register(Tables(spark, base).po_shipments)
    return register.withColumn("txn_ts", F.col("txn_ts").cast("timestamp"))


# ---- receiving interface -------------------------------------------------

def receipt_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Records missing their event, header or lines."""
    return receiving.find_orphans(Tables(spark, base).receipt_feed)


def new_receipt_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """New receipts repeating a line key: the highest event wins."""
    return receiving.dedupe_new_receipts(Tables(spark, base).receipt_feed)


def receipt_history_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """Pending copies of keys already imported or held by a higher event."""
    return receiving.dedupe_against_history(Tables(spark, base).receipt_feed)


def receipt_selection(spark: SparkSession, base: str) -> DataFrame:
    """Events for a new or a retry run."""
    return receiving.select_receipts(Tables(spark, base).receipt_feed, mode="U")


def receipt_header_validation(spark: SparkSession, base: str) -> DataFrame:
    """Header checks, shipped date and verdict."""
    t = Tables(spark, base)
    out = receiving.validate_receipt_headers(t.receipt_feed, t.code_lookups, t.orgs)
    return out.select("event_id", "record_id", F.col("verdict").alias("status"), "shipped_date", "errors")


def receipt_line_po_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Item, category and destination from a unique PO shipment match."""
    t = Tables(spark, base)
    out = receiving.enrich_lines_from_po(receiving.level(t.receipt_feed, "LINE"), t.po_shipments)
    return out.select("event_id", "record_id", F.col("po_item_id").alias("item_id"),
                      F.col("po_category").alias("category"), F.col("po_destination_type").alias("destination_type"),
                      "enriched")


def po_shipment_match(spark: SparkSession, base: str) -> DataFrame:
    """PO header, line, release, shipment and distribution of each line."""
    t = Tables(spark, base)
    out = receiving.match_po_shipment(receiving.level(t.receipt_feed, "LINE"), t.po_shipments)
    return out.select("event_id", "record_id", "po_header_id", "po_line_id", "line_location_id", "distribution_id",
                      "ship_to_org_id", "remaining_qty", "failed_step")


def correction_balance_check(spark: SparkSession, base: str) -> DataFrame:
    """Corrections need enough delivered quantity."""
    t = Tables(spark, base)
    out = receiving.check_corrections(receiving.level(t.receipt_feed, "LINE"), t.po_shipments)
    return out.select("event_id", "record_id", "available", "ok")


def whole_event_rejection(spark: SparkSession, base: str) -> DataFrame:
    """One rejected line puts the whole event in error."""
    t = Tables(spark, base)
    verdicts = receiving.quick_line_verdicts(t.receipt_feed, t.code_lookups)
    return receiving.reject_whole_events(t.receipt_feed, verdicts)


def receipt_interface_rows(spark: SparkSession, base: str) -> DataFrame:
    """Interface rows of valid headers and open lines."""
    headers, lines = receiving.verdicts_from_statuses(Tables(spark, base).receipt_feed)
    return receiving.build_receipt_interface(headers, lines)


def correction_allocation(spark: SparkSession, base: str) -> DataFrame:
    """Corrections spread over deliveries, newest first."""
    return receiving.allocate_corrections(Tables(spark, base).po_shipments)


def attempt_reset(spark: SparkSession, base: str) -> DataFrame:
    """Retry counters of exhausted unfinished events back to 1."""
    return receiving.reset_attempts(Tables(spark, base).receipt_feed, config.DEFAULT_RESET_SINCE)


def receipt_audit(spark: SparkSession, base: str) -> DataFrame:
    """Passed and failed headers and lines of a validation run."""
    t = Tables(spark, base)
    headers = receiving.validate_receipt_headers(t.receipt_feed, t.code_lookups, t.orgs)
    lines = receiving.quick_line_verdicts(t.receipt_feed, t.code_lookups)
    return receiving.receipt_audit(headers, lines)


# ---- routings and periods ------------------------------------------------

def resource_usage_update(spark: SparkSession, base: str) -> DataFrame:
    """Resource usage of operations whose number contains the item."""
    return routing.update_resource_usage(feeds.parse_operation_feeds(Tables(spark, base).feed_lines))


def yield_usage_recalc(spark: SparkSession, base: str) -> DataFrame:
    """Yield-loss usage from the raw-material cost and the category's rate."""
    t = Tables(spark, base)
    return routing.recalculate_yield_usage(feeds.parse_operation_feeds(t.feed_lines), t.orgs, t.org_items,
                                           t.item_costs, t.code_lookups, t.org_periods, config.DEFAULT_AS_OF)


def period_opening(spark: SparkSession, base: str) -> DataFrame:
    """Next Future period opens once the last close has passed its start."""
    t = Tables(spark, base)
    return routing.open_periods(t.org_periods, t.orgs)


def operation_create(spark: SparkSession, base: str) -> DataFrame:
    """Every create row marked processed, with its errors and the resource role it took."""
    t = Tables(spark, base)
    res = routing.create_operations(feeds.parse_operation_feeds(t.feed_lines), t.orgs, t.org_items)
    roles = res["resources"].select("file_name", "line_no", "role")
    return res["rows"].join(roles, ["file_name", "line_no"], "left").select(
        "file_name", "line_no", "oprn_no", "org_id", "resources", "row_status", "errors",
        F.when(F.col("valid"), F.col("role")).alias("role"))


def whole_receipt_feed(t: Tables) -> DataFrame:
    """Receipts of both sources: the legacy receiving feed and the docks of the latest month."""
    return t.receipt_feed.unionByName(t.dock_receipts)


def _receipt_run(spark: SparkSession, base: str, mode: str, event_id: int | None = None) -> dict[str, DataFrame]:
    t = Tables(spark, base)
    return receiving.run_receipt_interface(
        whole_receipt_feed(t), t.po_shipments, t.code_lookups, t.orgs, t.org_items, t.org_periods, t.item_costs,
        mode=mode, event_id=event_id, item_categories=t.item_categories, import_errors=t.receipt_import_errors)


def _receipt_results(run: dict[str, DataFrame]) -> DataFrame:
    """Every record of the run's events with its next status, and what was sent to the receiving interface."""
    sent = run["interface"].select(
        F.col("event_id").alias("__event"), F.col("level").alias("__level"), F.col("record_id").alias("__record"),
        F.col("txn_type").alias("sent_type"), F.col("quantity").alias("sent_quantity"), "interface_id",
        "header_interface_id")
    records = run["next_state"].join(run["selected"], "event_id", "left_semi")
    same = ((F.col("event_id") == F.col("__event")) & (F.col("record_level") == F.col("__level"))
            & F.col("record_id").eqNullSafe(F.col("__record")))
    return records.join(sent, same, "left").select(
        "event_id", "record_level", "record_id", "status", "attempts", "sent_type", "sent_quantity", "interface_id",
        "header_interface_id")


def receipt_line_validation(spark: SparkSession, base: str) -> DataFrame:
    """Verdict, errors and posting fields of every receipt line of the feed."""
    t = Tables(spark, base)
    headers = receiving.validate_receipt_headers(t.receipt_feed, t.code_lookups, t.orgs)
    lines = receiving.validate_receipt_lines(receiving.level(t.receipt_feed, "LINE"), headers, t.po_shipments,
                                             t.code_lookups, t.orgs, t.org_items, t.org_periods, t.item_costs)
    return lines.select("event_id", "record_id", "txn_type_norm", "item_id", "po_header_id", "po_line_id",
                        "line_location_id", "distribution_id", "ship_to_org_id", "destination_type", "subinventory",
                        "unit_cost", "verdict", "errors")


def receipt_interface_run(spark: SparkSession, base: str) -> DataFrame:
    """Run new receipts and settle them: next statuses of their records, and the interface rows sent."""
    return _receipt_results(_receipt_run(spark, base, "U"))


def receipt_interface_retry(spark: SparkSession, base: str, event_id: int | None = None) -> DataFrame:
    """The same for receipts in error below the attempt limit, or for one event."""
    return _receipt_results(_receipt_run(spark, base, "B", event_id))


def import_result_apply(spark: SparkSession, base: str) -> DataFrame:
    """Records of published events, settled by the receiving processor's errors."""
    t = Tables(spark, base)
    feed = whole_receipt_feed(t)
    published = feed.filter(F.col("status") == "P").select("event_id").distinct()
    return (receiving.apply_import_results(feed, t.receipt_import_errors).join(published, "event_id", "left_semi")
            .select("event_id", "record_level", "record_id", "status", "attempts"))


def receipt_import_settlement(spark: SparkSession, base: str) -> DataFrame:
    """Import audit of a receiving run: published headers and lines that were imported or failed."""
    return _receipt_run(spark, base, "U")["audit"].filter(F.col("phase") == "IMPORT")


def receipt_retry_cycles(spark: SparkSession, base: str) -> DataFrame:
    """Final status and attempts of every event once no receipt can be retried any more."""
    t = Tables(spark, base)
    return receiving.run_retry_cycles(
        whole_receipt_feed(t), t.po_shipments, t.code_lookups, t.orgs, t.org_items, t.org_periods, t.item_costs,
        t.receipt_import_errors, t.item_categories)


# ---- incremental runs ----------------------------------------------------
# Each takes a lasting ``state`` folder, from which the next call resumes; without
# one it starts anew in a folder of its own.

def _dims(t: Tables) -> dict[str, DataFrame]:
    return {n: getattr(t, n) for n in ("code_lookups", "orgs", "org_items", "txn_types", "item_costs",
                                       "org_periods", "po_shipments")}


def movement_stage_stream(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Postings of the movement interface run incrementally over arriving stage files."""
    t = Tables(spark, base)
    stream = incremental.table_stream(spark, base, "movement_stage", t.movement_stage.schema)
    return incremental.movement_interface_stream(spark, stream, _dims(t), state or new_run_dir(spark, "movement_stream"))


def receipt_feed_stream(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Settled statuses of receipt events run incrementally once complete."""
    t = Tables(spark, base)
    stream = incremental.table_stream(spark, base, "receipt_feed", t.receipt_feed.schema)
    out = incremental.receipt_interface_stream(spark, stream, _dims(t), state or new_run_dir(spark, "receipt_stream"))
    return out.select("event_id", "record_level", "record_id", "status", "attempts")


def cost_feed_stream(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Cost staging rows parsed incrementally from arriving feed files."""
    t = Tables(spark, base)
    stream = incremental.table_stream(spark, base, "feed_lines", t.feed_lines.schema)
    out = incremental.cost_feed_stream(spark, stream, state or new_run_dir(spark, "cost_stream"))
    return out.select("file_name", "line_no", "model", "item_number", "organization_code", "material_cost",
                      "parse_ok")


def month_end_close(spark: SparkSession, base: str) -> DataFrame:
    """Valuation, variances, absorption and WIP ledger of the default month, per org."""
    t = Tables(spark, base)
    month = config.DEFAULT_AS_OF.replace(day=1)
    nxt = (month.replace(year=month.year + 1, month=1) if month.month == 12
           else month.replace(month=month.month + 1))
    val = valuation.inventory_valuation(t.movements, t.orgs, t.org_items, t.item_costs, t.code_lookups,
                                        default_period_id(spark, base))
    var = reports.yield_usage_variance_totals(reports.yield_usage_variance(
        t.movements, t.cost_lines, t.txn_types, t.item_costs, t.orgs, t.org_periods, date_from=month, date_to=nxt))
    month_txns = t.movements.filter(reports.in_range(F.col("txn_ts"), month, nxt)).select("txn_id")
    absorb = reports.absorption_detail(t.movements, t.cost_lines, t.txn_types, t.item_costs, t.orgs) \
        .join(month_txns, "txn_id", "left_semi")
    wip = reports.wip_ledger_lines(t.movements, t.cost_lines, t.txn_types, month)
    return reports.month_end_close(val, var, absorb, wip, t.orgs)


# ---- further reports -----------------------------------------------------

def conversion_error_list(spark: SparkSession, base: str) -> DataFrame:
    """Numbered list of rejected cost-feed rows per file: org, item and messages."""
    t = Tables(spark, base)
    d = costing.import_discrete_costs(t.feed_lines, t.orgs, t.org_items)["validated"]
    p = costing.validate_process_costs(costing.process_feed(t.feed_lines), t.orgs, t.org_items)
    cols = ["file_name", "line_no", "organization_code", "item_number", "status", "errors"]
    return costing.conversion_error_list(d.select(*cols).unionByName(p.select(*cols)))


def absorption_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Absorption per batch WIP movement with its product form, subinventory
    account and the producing org's absorption account."""
    t = Tables(spark, base)
    detail = absorption_detail(spark, base)
    forms = accounting.item_form_lookup(t.movements, t.org_items)
    sub = accounting.subinventory_account(t.movements, t.orgs, t.code_lookups) \
        .withColumnRenamed("material_account_id", "subinventory_account_id")
    absn = accounting.absorption_account(t.movements, t.code_lookups) \
        .withColumnRenamed("material_account_id", "absorption_account_id")
    return (detail.join(forms, "txn_id", "left").join(sub, "txn_id", "left").join(absn, "txn_id", "left")
            .select("txn_id", "org_id", "batch_id", "product_form", "subinventory_account_id",
                    "absorption_account_id", "labor", "overhead", "yield_loss", "total"))


def receiving_register_summary(spark: SparkSession, base: str) -> DataFrame:
    """Receiving register in summary mode: quantity and entries per PO, type and org."""
    return reports.receiving_register(Tables(spark, base).po_shipments, summary=True)


def inventory_interface_counts(spark: SparkSession, base: str) -> DataFrame:
    """Total, valid and error counts of a movement interface run over NEW rows."""
    return _inventory_run(spark, base, False)["counts"]


def receipt_error_detail(spark: SparkSession, base: str) -> DataFrame:
    """One row per failed validation check of every receipt header and line,
    with the receipt number and the line's original receipt number."""
    t = Tables(spark, base)
    headers = receiving.validate_receipt_headers(t.receipt_feed, t.code_lookups, t.orgs)
    lines = receiving.validate_receipt_lines(receiving.level(t.receipt_feed, "LINE"), headers, t.po_shipments,
                                             t.code_lookups, t.orgs, t.org_items, t.org_periods, t.item_costs)
    receipt_nums = headers.groupBy("event_id").agg(F.min("receipt_num").alias("receipt_num"))
    h = headers.select("event_id", "record_level", "record_id", "receipt_num",
                       F.lit(None).cast("string").alias("original_receipt_num"), F.explode("errors").alias("error"))
    ln = lines.drop("receipt_num").join(receipt_nums, "event_id", "left").select(
        "event_id", "record_level", "record_id", "receipt_num", "original_receipt_num",
        F.explode("errors").alias("error"))
    return h.unionByName(ln)


# ---- balances ------------------------------------------------------------

def stock_rollforward(spark: SparkSession, base: str) -> DataFrame:
    """Opening, received, issued and closing stock per org, item and month."""
    t = Tables(spark, base)
    return balances.stock_rollforward(t.movements, t.orgs, t.org_periods, t.item_costs)


def open_wip_balance(spark: SparkSession, base: str) -> DataFrame:
    """Value and age of unfinished batches."""
    t = Tables(spark, base)
    return balances.open_wip_balance(t.movements, t.cost_lines, t.txn_types, t.item_costs, t.orgs, t.org_periods)


def received_not_invoiced(spark: SparkSession, base: str) -> DataFrame:
    """Goods received but not invoiced, and the reverse, per purchase order distribution."""
    return balances.received_not_invoiced(Tables(spark, base).po_shipments)


def material_cost_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Actual material cost of every made or used item, through all production levels."""
    t = Tables(spark, base)
    return cost_rollup.material_cost_rollup(t.movements, t.txn_types, t.po_shipments)


def legacy_posting_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Processed legacy movements against posted ones per org, item and month."""
    t = Tables(spark, base)
    return balances.legacy_posting_reconciliation(t.movement_stage, t.movements, t.code_lookups, t.orgs, t.org_items,
                                                  t.txn_types)


# ---- lasting tables ------------------------------------------------------
# Each takes the folder of its lasting tables, which the next call continues; without
# one it starts anew in a folder of its own.

def daily_cost_conversion(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Final costs of all cost files, merged by load date, with their load history."""
    t = Tables(spark, base)
    return cost_loads.load_costs(spark, state or new_run_dir(spark, "costs"), t.feed_lines, t.orgs, t.org_items,
                                 t.org_periods)


def daily_movement_posting(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Control totals of every day after posting all legacy movements day by day."""
    t = Tables(spark, base)
    return movement_loads.post_days(spark, state or new_run_dir(spark, "movements"), t.movement_stage, _dims(t))


def daily_routing_conversion(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Final routings after loading all operation files day by day."""
    t = Tables(spark, base)
    return routing_loads.load_routings(spark, state or new_run_dir(spark, "routings"), t.feed_lines, t.orgs, t.org_items)


def receipt_correction_posting(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Deliveries and receipts that the feed's corrections reverse, and what they find too little of.

    Postings last: a later run neither posts a correction again nor draws on what
    earlier corrections took.
    """
    t = Tables(spark, base)
    store = LastingTables(spark, state or new_run_dir(spark, "corrections"))
    schema = "event_id bigint, record_id bigint, target_txn_id bigint, target_type string, amount decimal(38,4)"
    new = receiving.run_receipt_interface(
        whole_receipt_feed(t), t.po_shipments, t.code_lookups, t.orgs, t.org_items, t.org_periods, t.item_costs,
        item_categories=t.item_categories, posted=store.read("postings", schema))["postings"]
    if not new.isEmpty():
        store.commit({"postings": {f"{store.version + 1:012d}": new}})
    return store.read("postings", schema)
