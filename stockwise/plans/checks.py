"""Cross-check SQL for the packaged jobs, with their default parameters.

Each entry is SQL over the input tables registered as views under their own
names. It states the job's result in a different form (plain joins, unioned
aggregates, correlated subqueries) and is used by the test suite.
"""

from __future__ import annotations

from stockwise import config
from stockwise.operators import accounting, costing, inventory, receiving, resolve, routing
from stockwise.plans import balances, reports, valuation
from stockwise.sources import extracts, feeds

# Period id containing the default run date (period ids are shared by all orgs).
DEFAULT_PERIOD_SQL = (
    "(select min(period_id) from org_periods where not is_adjustment "
    f"and start_date <= date '{config.DEFAULT_AS_OF.isoformat()}' "
    f"and end_date >= date '{config.DEFAULT_AS_OF.isoformat()}')"
)


def check_sql() -> dict[str, str]:
    return {
        "org_enrichment": resolve.ORG_ENRICHMENT_SQL,
        "period_lookup": resolve.PERIOD_LOOKUP_SQL,
        "discrete_unit_cost": resolve.DISCRETE_UNIT_COST_SQL,
        "process_unit_cost": resolve.PROCESS_UNIT_COST_SQL,
        "posting_unit_cost": resolve.POSTING_UNIT_COST_SQL,
        "code_crosswalk": resolve.CODE_CROSSWALK_SQL,
        "gl_account_lookup": resolve.gl_account_lookup_sql("IVA"),
        "subinventory_account": accounting.SUBINVENTORY_ACCOUNT_SQL,
        "revaluation_account": accounting.REVALUATION_ACCOUNT_SQL,
        "absorption_account": accounting.ABSORPTION_ACCOUNT_SQL,
        "accounting_class_lookup": accounting.ACCOUNTING_CLASS_LOOKUP_SQL,
        "item_form_lookup": accounting.ITEM_FORM_LOOKUP_SQL,
        "listed_supplier_flag": accounting.listed_supplier_flag_sql(config.DEFAULT_AS_OF),
        "inventory_valuation": valuation.inventory_valuation_sql(DEFAULT_PERIOD_SQL),
        "inventory_valuation_flat": valuation.inventory_valuation_flat_sql(DEFAULT_PERIOD_SQL),
        "pending_movement_select": inventory.PENDING_MOVEMENT_SELECT_SQL,
        "item_org_screen": inventory.ITEM_ORG_SCREEN_SQL,
        "txn_type_match": inventory.TXN_TYPE_MATCH_SQL,
        "in_transit_expansion": inventory.IN_TRANSIT_EXPANSION_SQL,
        "movement_finalize": inventory.MOVEMENT_FINALIZE_SQL,
        "movement_stage_status_counts": inventory.MOVEMENT_STAGE_STATUS_COUNTS_SQL,
        "staging_error_extract": extracts.STAGING_ERROR_EXTRACT_SQL,
        "report_export": extracts.REPORT_EXPORT_SQL,
        "archive_retention": extracts.archive_retention_sql(config.DEFAULT_AS_OF),
        "cost_feed_parse": feeds.cost_feed_parse_sql(),
        "onhand_feed_load": feeds.onhand_feed_load_sql(),
        "operation_feed_parse": feeds.operation_feed_parse_sql(),
        "feed_load_reconcile": feeds.feed_load_reconcile_sql(),
        "process_cost_validation": costing.cost_validation_sql("PROCESS"),
        "discrete_cost_validation": costing.cost_validation_sql("DISCRETE"),
        "discrete_cost_import": costing.discrete_cost_import_sql(),
        "process_cost_import": costing.process_cost_import_sql(config.DEFAULT_AS_OF),
        "conversion_summary": costing.conversion_summary_sql(),
        "cost_component_upsert": costing.cost_component_upsert_sql(config.DEFAULT_AS_OF),
        "process_to_discrete_cost_copy": costing.process_to_discrete_cost_copy_sql(config.DEFAULT_AS_OF),
        "discrete_total_to_process_copy": costing.discrete_total_to_process_copy_sql(config.DEFAULT_AS_OF),
        "discrete_elements_to_process_copy": costing.discrete_elements_to_process_copy_sql(config.DEFAULT_AS_OF),
        "item_cost_model_gap": costing.item_cost_model_gap_sql(DEFAULT_PERIOD_SQL),
        "transaction_cost_detail": reports.TRANSACTION_COST_DETAIL_SQL,
        "latest_batch_completions": reports.LATEST_BATCH_COMPLETIONS_SQL,
        "absorption_detail": reports.ABSORPTION_DETAIL_SQL,
        "absorption_totals": reports.ABSORPTION_TOTALS_SQL,
        "wip_gl_entries": reports.WIP_GL_ENTRIES_SQL,
        "invoice_price_variance": reports.INVOICE_PRICE_VARIANCE_SQL,
        "purchase_price_variance": reports.PURCHASE_PRICE_VARIANCE_SQL,
        "receiving_register": reports.RECEIVING_REGISTER_SQL,
        "receipt_orphans": receiving.RECEIPT_ORPHANS_SQL,
        "new_receipt_dedupe": receiving.NEW_RECEIPT_DEDUPE_SQL,
        "receipt_history_dedupe": receiving.RECEIPT_HISTORY_DEDUPE_SQL,
        "receipt_selection": receiving.RECEIPT_SELECTION_SQL,
        "receipt_header_validation": receiving.RECEIPT_HEADER_VALIDATION_SQL,
        "receipt_line_po_enrich": receiving.RECEIPT_LINE_PO_ENRICH_SQL,
        "po_shipment_match": receiving.PO_SHIPMENT_MATCH_SQL,
        "correction_balance_check": receiving.correction_balance_check_sql(),
        "whole_event_rejection": receiving.WHOLE_EVENT_REJECTION_SQL,
        "receipt_interface_rows": receiving.RECEIPT_INTERFACE_ROWS_SQL,
        "correction_allocation": receiving.CORRECTION_ALLOCATION_SQL,
        "attempt_reset": receiving.attempt_reset_sql(config.DEFAULT_RESET_SINCE),
        "receipt_audit": receiving.receipt_audit_sql(),
        "resource_usage_update": routing.resource_usage_update_sql(feeds.operation_feed_parse_sql()),
        "yield_usage_recalc": routing.yield_usage_recalc_sql(feeds.operation_feed_parse_sql(), config.DEFAULT_AS_OF),
        "period_opening": routing.PERIOD_OPENING_SQL,
        "receiving_register_summary": "select po_num, txn_type, ship_to_org_id, sum(quantity) as quantity, "
                                      "count(*) as entries from (" + reports.RECEIVING_REGISTER_SQL + ") group by all",
        "absorption_accounts": """
with a as (""" + reports.ABSORPTION_DETAIL_SQL + """),
f as (""" + accounting.ITEM_FORM_LOOKUP_SQL + """),
s as (""" + accounting.SUBINVENTORY_ACCOUNT_SQL + """),
b as (""" + accounting.ABSORPTION_ACCOUNT_SQL + """)
select a.txn_id, a.org_id, a.batch_id, f.product_form, s.material_account_id as subinventory_account_id,
       b.material_account_id as absorption_account_id, a.labor, a.overhead, a.yield_loss, a.total
from a left join f on f.txn_id = a.txn_id left join s on s.txn_id = a.txn_id left join b on b.txn_id = a.txn_id
""",
        "stock_rollforward": balances.STOCK_ROLLFORWARD_SQL,
        "open_wip_balance": balances.OPEN_WIP_BALANCE_SQL,
        "received_not_invoiced": balances.RECEIVED_NOT_INVOICED_SQL,
        "legacy_posting_reconciliation": balances.LEGACY_POSTING_RECONCILIATION_SQL,
        "cost_feed_stream": "select file_name, line_no, model, item_number, organization_code, material_cost, "
                            "parse_ok from (" + feeds.cost_feed_parse_sql() + ")",
    }
