"""Inventory transaction interface: legacy stock movements to postings.

Pipeline, each step a set-based DataFrame function:

1. ``select_pending``        - requeue errors (optional), keep NEW rows, clean values
2. ``screen_item_org``       - the item must exist in the org its warehouse maps to
3. ``match_transaction_type``- reason/code/status to a transaction type
4. ``derive_fields``         - org, subinventory, account, transfer fields and the
                               ordered list of every rule failure
5. ``expand_in_transit``     - in-transit legs of inter-org transfers
6. ``finalize_movements``    - signs and yield routing for the interface
7. ``run_inventory_interface`` composes them and returns every output

Lookups against fixed-size masters are broadcast. Items and their costs are gathered
per item number, so the staged movements are shuffled once, to meet both the source's
and the destination's item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stockwise.functions.columns import clean, error_list
from stockwise.operators.resolve import accounting_unit_cost, crosswalk, discrete_unit_cost, with_period
from stockwise.sources.extracts import archive_with_retention, staging_error_extract
from stockwise.session import stored

# In-transit leg rules: (reason, code) of a transfer -> (reason, code, subinventory)
# of the extra leg booked at the source org.
TRANSIT_LEG_RULES = {
    ("TI", "A"): ("TI", "D", "INTRANSIT"),
    ("TO", "D"): ("TO", "A", "INTRANSIT"),
}

# Reasons whose transfers move the original leg to the destination org.
INBOUND_TRANSFER = ("TI", "A")

# Reasons that book completions into the yield subinventory.
YIELD_REASONS = ("WC", "BC")
YIELD_SUBINVENTORY = "YIELD COMP"

# Reasons that need a producing org when they add stock.
PRODUCING_REASONS = ("RB", "RS", "PA")

# Rule failures of field derivation, in the order they are checked and listed.
DERIVATION_RULES = (
    "NO_TXN_TYPE", "NEGATIVE_QUANTITY", "NO_PRODUCING_ORG", "UNKNOWN_SOURCE_ORG", "NO_SUBINVENTORY",
    "NO_SOURCE_COST", "NO_REASON_ACCOUNT", "UNKNOWN_DEST_ORG", "NO_DEST_SUBINVENTORY", "NO_DEST_COST",
    "NO_TYPE_ID",
)

PENDING_COLUMNS = (
    "source_header_id", "item_segment1", "transaction_quantity", "transaction_uom", "transaction_date",
    "reason_code", "transaction_code", "status_code", "as400_source_warehouse", "as400_dest_warehouse",
    "producing_org", "status_flag", "error_description",
)


def _status(c="status_flag"):
    return F.upper(F.trim(F.col(c)))


def requeue_errors(stage: DataFrame) -> DataFrame:
    """ERROR rows return to NEW with their error text cleared."""
    err = _status() == "ERROR"
    return (stage.withColumn("error_description", F.when(err, F.lit(None)).otherwise(F.col("error_description")))
            .withColumn("status_flag", F.when(err, F.lit("NEW")).otherwise(F.col("status_flag"))))


def select_pending(stage: DataFrame, reprocess: bool = False) -> DataFrame:
    """Pending movements with every string trimmed (empty is NULL), status NEW."""
    if reprocess:
        stage = requeue_errors(stage)
    pending = stage.filter(_status() == "NEW")
    cols = [clean(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in stage.schema.fields]
    return pending.select(*cols).withColumn("status_flag", F.lit("NEW"))


PENDING_MOVEMENT_SELECT_SQL = """
select source_header_id, nullif(trim(item_segment1), '') as item_segment1, transaction_quantity,
       nullif(trim(transaction_uom), '') as transaction_uom, transaction_date,
       nullif(trim(reason_code), '') as reason_code, nullif(trim(transaction_code), '') as transaction_code,
       nullif(trim(status_code), '') as status_code,
       nullif(trim(as400_source_warehouse), '') as as400_source_warehouse,
       nullif(trim(as400_dest_warehouse), '') as as400_dest_warehouse,
       nullif(trim(producing_org), '') as producing_org, 'NEW' as status_flag,
       nullif(trim(error_description), '') as error_description
from movement_stage where upper(trim(status_flag)) = 'NEW'
"""


def with_org_codes(pending: DataFrame, code_lookups: DataFrame) -> DataFrame:
    """Source and destination org codes through the warehouse crosswalk."""
    out = crosswalk(pending, F.col("as400_source_warehouse"), code_lookups, "AS400_WAREHOUSE", True,
                    "source_org_code")
    return crosswalk(out, F.col("as400_dest_warehouse"), code_lookups, "AS400_WAREHOUSE", True,
                     "dest_org_code")


def _item_by_number(org_items: DataFrame) -> DataFrame:
    """One item per org and item number."""
    return org_items.groupBy("org_id", "item_number").agg(F.min("item_id").alias("item_id"))


def screen_item_org(pending: DataFrame, code_lookups: DataFrame, orgs: DataFrame,
                    org_items: DataFrame) -> DataFrame:
    """Adds source/dest org codes, ``org_id``, ``item_id``, ``passed`` and ``failure``."""
    df = with_org_codes(pending, code_lookups)
    org_ids = orgs.select(F.col("org_code").alias("__oc"), F.col("org_id").alias("org_id"))
    df = df.join(org_ids, F.col("source_org_code") == F.col("__oc"), "left").drop("__oc")
    items = _item_by_number(org_items).select(
        F.col("org_id").alias("__io"), F.col("item_number").alias("__in"), "item_id")
    df = df.join(items, (F.col("org_id") == F.col("__io")) & (F.col("item_segment1") == F.col("__in")), "left") \
        .drop("__io", "__in")
    return with_screen(df)


def with_screen(df: DataFrame) -> DataFrame:
    """Adds ``passed`` and ``failure`` to movements that were looked up in their source org."""
    needs_dest = (F.col("reason_code") == INBOUND_TRANSFER[0]) & (F.col("transaction_code") == INBOUND_TRANSFER[1])
    failure = (F.when(F.col("item_id").isNull(), F.lit("NO_ITEM_ORG"))
               .when(needs_dest & F.col("as400_dest_warehouse").isNull(), F.lit("NO_DESTINATION")))
    return df.withColumn("failure", failure).withColumn("passed", F.col("failure").isNull())


ITEM_ORG_SCREEN_SQL = """
with p as (""" + PENDING_MOVEMENT_SELECT_SQL + """),
w as (select upper(code) as k, count(*) as n, min(description) as d from code_lookups
      where lookup_type = 'AS400_WAREHOUSE' and upper(code) = upper(meaning) group by upper(code)),
i as (select org_id, item_number, min(item_id) as item_id from org_items group by all),
x as (select p.*, o.org_id, i.item_id from p
      left join w on w.k = upper(p.as400_source_warehouse)
      left join orgs o on o.org_code = case when w.n = 1 then w.d end
      left join i on i.org_id = o.org_id and i.item_number = p.item_segment1)
select source_header_id, org_id, item_id,
       case when item_id is null then 'NO_ITEM_ORG'
            when reason_code = 'TI' and transaction_code = 'A' and as400_dest_warehouse is null
            then 'NO_DESTINATION' end is null as passed,
       case when item_id is null then 'NO_ITEM_ORG'
            when reason_code = 'TI' and transaction_code = 'A' and as400_dest_warehouse is null
            then 'NO_DESTINATION' end as failure
from x
"""


def type_dims(txn_types: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Transaction types reduced to one row per exact and per wildcard key."""
    exact = (txn_types.filter(F.col("status_code").isNotNull())
             .groupBy(F.col("reason_code").alias("__te_r"), F.col("txn_code").alias("__te_c"),
                      F.col("status_code").alias("__te_s"))
             .agg(F.count(F.lit(1)).alias("__te_n"), F.min("type_id").alias("__te_id"),
                  F.min("accounting_class").alias("__te_cls")))
    wild = (txn_types.filter(F.col("status_code").isNull())
            .groupBy(F.col("reason_code").alias("__tw_r"), F.col("txn_code").alias("__tw_c"))
            .agg(F.count(F.lit(1)).alias("__tw_n"), F.min("type_id").alias("__tw_id"),
                 F.min("accounting_class").alias("__tw_cls")))
    return exact, wild


def match_transaction_type(df: DataFrame, txn_types: DataFrame, reason: str = "reason_code",
                           code: str = "transaction_code", status: str = "status_code",
                           prefix: str = "") -> DataFrame:
    """Adds ``type_id``, ``accounting_class`` and ``match_count``.

    Candidates share reason and code; a type status equal to the row's beats a
    NULL (wildcard) type status. No candidate or a tie leaves the type NULL.
    """
    exact, wild = type_dims(txn_types)
    out = (df.join(F.broadcast(exact), (F.col(reason) == F.col("__te_r")) & (F.col(code) == F.col("__te_c"))
                   & (F.col(status) == F.col("__te_s")), "left")
           .join(F.broadcast(wild), (F.col(reason) == F.col("__tw_r")) & (F.col(code) == F.col("__tw_c")), "left"))
    use_exact = F.coalesce(F.col("__te_n"), F.lit(0)) > 0
    n = F.when(use_exact, F.col("__te_n")).otherwise(F.coalesce(F.col("__tw_n"), F.lit(0)))
    tid = F.when(n == 1, F.when(use_exact, F.col("__te_id")).otherwise(F.col("__tw_id")))
    cls = F.when(n == 1, F.when(use_exact, F.col("__te_cls")).otherwise(F.col("__tw_cls")))
    out = (out.withColumn(prefix + "match_count", n.cast("int"))
           .withColumn(prefix + "type_id", tid)
           .withColumn(prefix + "accounting_class", cls))
    return out.drop(*[c for c in out.columns if c.startswith("__t")])


def txn_type_match(pending: DataFrame, txn_types: DataFrame) -> DataFrame:
    out = match_transaction_type(pending, txn_types)
    bc = F.when(F.col("accounting_class") == "BATCH COMP", F.lit("Y")).otherwise(F.trim("batch_complete"))
    return out.select("source_header_id", "type_id", "accounting_class", "match_count", bc.alias("batch_complete"))


TXN_TYPE_MATCH_SQL = """
with p as (select source_header_id, trim(reason_code) as r, trim(transaction_code) as c,
                  nullif(trim(status_code), '') as s, nullif(trim(batch_complete), '') as bc
           from movement_stage where upper(trim(status_flag)) = 'NEW'),
e as (select p.source_header_id, count(t.type_id) as n, min(t.type_id) as id, min(t.accounting_class) as cls
      from p left join txn_types t on t.reason_code = p.r and t.txn_code = p.c and t.status_code = p.s
      group by p.source_header_id),
w as (select p.source_header_id, count(t.type_id) as n, min(t.type_id) as id, min(t.accounting_class) as cls
      from p left join txn_types t on t.reason_code = p.r and t.txn_code = p.c and t.status_code is null
      group by p.source_header_id),
b as (select p.source_header_id, p.bc,
             case when e.n > 0 then e.n else w.n end as n,
             case when e.n > 0 then e.id else w.id end as id,
             case when e.n > 0 then e.cls else w.cls end as cls
      from p join e using (source_header_id) join w using (source_header_id))
select source_header_id, case when n = 1 then id end as type_id,
       case when n = 1 then cls end as accounting_class, cast(n as integer) as match_count,
       case when n = 1 and cls = 'BATCH COMP' then 'Y' else bc end as batch_complete
from b
"""


def items_by_number(org_items: DataFrame, code_lookups: DataFrame, item_costs: DataFrame) -> DataFrame:
    """Per item number, a map from each org to its item there: the item's id, the subinventory
    of its catalog group (case-insensitive), its frozen cost and its accounting cost by period."""
    groups = (code_lookups.filter(F.col("lookup_type") == "CATALOG_SUBINV")
              .groupBy(F.upper("code").alias("__cg"))
              .agg(F.when(F.count(F.lit(1)) == 1, F.min("description")).alias("subinventory")))
    items = (org_items.filter("org_id is not null and item_number is not null").groupBy("org_id", "item_number")
             .agg(F.min_by(F.struct("item_id", F.upper("catalog_group").alias("__cg")), "item_id").alias("i"))
             .select("org_id", "item_number", "i.*"))
    frozen = discrete_unit_cost(item_costs).withColumnRenamed("unit_cost", "frozen_cost")
    by_period = (accounting_unit_cost(item_costs).filter("period_id is not null").groupBy("item_id", "org_id")
                 .agg(F.map_from_entries(F.collect_list(F.struct("period_id", "acctg_cost"))).alias("acctg_costs")))
    items = (items.join(F.broadcast(groups), "__cg", "left").join(frozen, ["item_id", "org_id"], "left")
             .join(by_period, ["item_id", "org_id"], "left"))
    item = F.struct("item_id", "subinventory", "frozen_cost", "acctg_costs")
    return items.groupBy("item_number").agg(F.map_from_entries(F.collect_list(F.struct("org_id", item))).alias("items"))


def with_items(pending: DataFrame, code_lookups: DataFrame, orgs: DataFrame, org_items: DataFrame,
               item_costs: DataFrame, org_periods: DataFrame) -> DataFrame:
    """Org, item, subinventory and posting cost of each movement at its source and its destination.

    ``source_cost`` and ``dest_cost`` gate posting at each side: the frozen cost in
    discrete orgs, the accounting cost of the covering period in process orgs; NULL
    without exactly one covering period.
    """
    df = with_org_codes(pending, code_lookups)
    for side, code, org in (("src", "source_org_code", "org_id"), ("dest", "dest_org_code", "dest_org_id")):
        dim = orgs.select(F.col("org_code").alias("__oc"), F.col("org_id").alias(org), F.col("is_process").alias(f"__{side}_proc"))
        df = df.join(F.broadcast(dim), F.col(code) == F.col("__oc"), "left").drop("__oc")
        df = with_period(df, org_periods, "transaction_date", org_col=org, prefix=f"__{side}_")
    items = items_by_number(org_items, code_lookups, item_costs)
    df = df.join(items, F.col("item_segment1") == F.col("item_number"), "left")

    def cost(side, item):
        period, process = F.col(f"__{side}_period_id"), F.col(f"__{side}_proc")
        return (F.when(period.isNull(), F.lit(None)).when(process, F.try_element_at(item["acctg_costs"], period))
                .when(~process, item["frozen_cost"]).cast("decimal(38,8)"))

    src, dest = (F.try_element_at("items", F.col(c)) for c in ("org_id", "dest_org_id"))
    found = {"item_id": src["item_id"], "subinventory": src["subinventory"], "source_cost": cost("src", src),
             "dest_item_id": dest["item_id"], "transfer_subinventory": dest["subinventory"], "dest_cost": cost("dest", dest)}
    own = [c for c in df.columns if c.startswith(("__src_", "__dest_"))]
    return df.withColumns(found).drop("item_number", "items", *own)


def _cost_bad(c: str):
    return F.col(c).isNull() | (F.col(c) == 0)


def derive_fields(pending: DataFrame, code_lookups: DataFrame, orgs: DataFrame, org_items: DataFrame,
                  txn_types: DataFrame, item_costs: DataFrame, org_periods: DataFrame) -> DataFrame:
    """Org, subinventory, account segments, transfer org/subinventory, posting
    costs and the ordered list of rule failures of pending movements.

    Rows that fail the item and org screen keep only their screen failure; the
    derivation rules are not applied to them. ``status`` is VALID or ERROR.
    """
    df = with_screen(with_items(pending, code_lookups, orgs, org_items, item_costs, org_periods))
    df = match_transaction_type(df, txn_types)
    df = crosswalk(df, F.col("reason_code"), code_lookups, "REASON_ACCOUNT", False, "account")
    r, c = F.col("reason_code"), F.col("transaction_code")
    src_known = F.col("org_id").isNotNull()
    dest_given = F.col("as400_dest_warehouse").isNotNull()
    dest_known = F.col("dest_org_id").isNotNull()
    transfer = ((r == "TI") & (c == "A")) | ((r == "TO") & (c == "D"))
    errors = error_list(
        (F.col("type_id").isNull(), "NO_TXN_TYPE"),
        (F.col("transaction_quantity") < 0, "NEGATIVE_QUANTITY"),
        (F.col("type_id").isNotNull() & r.isin(*PRODUCING_REASONS) & (c == "A") & F.col("producing_org").isNull(),
         "NO_PRODUCING_ORG"),
        (~src_known, "UNKNOWN_SOURCE_ORG"),
        (src_known & F.col("subinventory").isNull(), "NO_SUBINVENTORY"),
        (src_known & _cost_bad("source_cost"), "NO_SOURCE_COST"),
        (F.col("account").isNull(), "NO_REASON_ACCOUNT"),
        (dest_given & ~dest_known, "UNKNOWN_DEST_ORG"),
        (dest_known & F.col("transfer_subinventory").isNull(), "NO_DEST_SUBINVENTORY"),
        (transfer & dest_known & _cost_bad("dest_cost"), "NO_DEST_COST"),
        (F.col("type_id").isNull(), "NO_TYPE_ID"),
    )
    errors = F.when(F.col("passed"), errors).otherwise(F.array(F.col("failure")))
    df = df.withColumn("errors", errors)
    segments = F.coalesce(F.split("account", r"\."), F.array().cast("array<string>"))
    return (df.withColumn("account_segments", segments)
            .withColumn("transfer_org_code", F.col("dest_org_code"))
            .withColumn("batch_complete",
                        F.when(F.col("accounting_class") == "BATCH COMP", F.lit("Y")).otherwise(F.col("batch_complete")))
            .withColumn("status", F.when(F.size("errors") == 0, F.lit("VALID")).otherwise(F.lit("ERROR"))))


def expand_in_transit(rows: DataFrame, quantity: str = "transaction_quantity",
                      subinventory: str | None = None) -> DataFrame:
    """One ORIGINAL leg per row plus a TRANSIT leg for inter-org transfers.

    Needs ``source_org_code`` and ``dest_org_code``. Inbound transfers move the
    original leg to the destination org; the transit leg is booked at the
    source org in the in-transit subinventory. Legs are built as an array per
    row and inlined, so no join or shuffle is involved.
    """
    r, c = F.col("reason_code"), F.col("transaction_code")
    inbound = (r == INBOUND_TRANSFER[0]) & (c == INBOUND_TRANSFER[1])
    orig_sub = F.col(subinventory) if subinventory else F.lit(None).cast("string")
    legs = [F.struct(F.lit("ORIGINAL").alias("leg"), r.alias("leg_reason"), c.alias("leg_code"),
                     F.when(inbound, F.col("dest_org_code")).otherwise(F.col("source_org_code")).alias("leg_org"),
                     orig_sub.alias("leg_subinventory"))]
    for (rr, rc), (lr, lc, lsub) in TRANSIT_LEG_RULES.items():
        legs.append(F.when((r == rr) & (c == rc), F.struct(
            F.lit("TRANSIT").alias("leg"), F.lit(lr).alias("leg_reason"), F.lit(lc).alias("leg_code"),
            F.col("source_org_code").alias("leg_org"), F.lit(lsub).alias("leg_subinventory"))))
    out = rows.withColumn("__legs", F.array_compact(F.array(*legs)))
    out = out.select("*", F.inline("__legs")).drop("__legs")
    return out.withColumn("leg_quantity", F.col(quantity))


def in_transit_expansion(stage: DataFrame, code_lookups: DataFrame) -> DataFrame:
    pending = select_pending(stage)
    legs = expand_in_transit(with_org_codes(pending, code_lookups))
    return legs.select("source_header_id", "leg", F.col("leg_reason").alias("reason_code"),
                       F.col("leg_code").alias("transaction_code"), F.col("leg_org").alias("org_code"),
                       F.col("leg_subinventory").alias("subinventory"),
                       F.col("leg_quantity").cast("decimal(18,4)").alias("quantity"))


_XW_SQL = """(select upper(code) as k, case when count(*) = 1 then min(description) end as d
      from code_lookups where lookup_type = 'AS400_WAREHOUSE' and upper(code) = upper(meaning) group by upper(code))"""

IN_TRANSIT_EXPANSION_SQL = """
with p as (select source_header_id, trim(reason_code) as r, trim(transaction_code) as c,
                  transaction_quantity as q, s.d as src, d.d as dst
           from movement_stage m
           left join """ + _XW_SQL + """ s on s.k = upper(nullif(trim(m.as400_source_warehouse), ''))
           left join """ + _XW_SQL + """ d on d.k = upper(nullif(trim(m.as400_dest_warehouse), ''))
           where upper(trim(status_flag)) = 'NEW')
select source_header_id, 'ORIGINAL' as leg, r as reason_code, c as transaction_code,
       case when r = 'TI' and c = 'A' then dst else src end as org_code, cast(null as varchar) as subinventory,
       cast(q as decimal(18,4)) as quantity from p
union all
select source_header_id, 'TRANSIT', 'TI', 'D', src, 'INTRANSIT', q from p where r = 'TI' and c = 'A'
union all
select source_header_id, 'TRANSIT', 'TO', 'A', src, 'INTRANSIT', q from p where r = 'TO' and c = 'D'
"""


def finalize_movements(legs: DataFrame) -> DataFrame:
    """Yield subinventory for completions; D legs deduct (-abs), others add (+abs)."""
    sub = F.when(F.col("leg_reason").isin(*YIELD_REASONS), F.lit(YIELD_SUBINVENTORY)).otherwise(
        F.col("leg_subinventory"))
    qty = F.when(F.col("leg_code") == "D", -F.abs("leg_quantity")).otherwise(F.abs("leg_quantity"))
    return (legs.withColumn("leg_subinventory", sub)
            .withColumn("leg_quantity", qty.cast("decimal(18,4)"))
            .withColumn("transfer_org", F.lit(None).cast("string"))
            .withColumn("transfer_subinventory_out", F.lit(None).cast("string")))


def movement_finalize(stage: DataFrame, code_lookups: DataFrame) -> DataFrame:
    pending = select_pending(stage)
    legs = finalize_movements(expand_in_transit(with_org_codes(pending, code_lookups)))
    return legs.select("source_header_id", "leg", F.col("leg_org").alias("org_code"),
                       F.col("leg_subinventory").alias("subinventory"), F.col("leg_quantity").alias("quantity"),
                       "transfer_org", F.col("transfer_subinventory_out").alias("transfer_subinventory"))


MOVEMENT_FINALIZE_SQL = """
with l as (""" + IN_TRANSIT_EXPANSION_SQL + """)
select source_header_id, leg, org_code,
       case when reason_code in ('WC', 'BC') then 'YIELD COMP' else subinventory end as subinventory,
       cast(case when transaction_code = 'D' then -abs(quantity) else abs(quantity) end as decimal(18,4)) as quantity,
       cast(null as varchar) as transfer_org, cast(null as varchar) as transfer_subinventory
from l
"""


def movement_stage_status_counts(stage: DataFrame) -> DataFrame:
    """Rows and quantity per cleaned status and source warehouse."""
    return (stage.groupBy(F.upper(F.trim("status_flag")).alias("status"),
                          F.upper(F.trim("as400_source_warehouse")).alias("warehouse"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("transaction_quantity").cast("decimal(38,4)").alias("quantity")))


MOVEMENT_STAGE_STATUS_COUNTS_SQL = """
select upper(trim(status_flag)) as status, upper(trim(as400_source_warehouse)) as warehouse,
       count(*) as rows, cast(sum(transaction_quantity) as decimal(38,4)) as quantity
from movement_stage group by all
"""


VALIDATED_COLUMNS = (
    "source_header_id", "status", "errors", "item_segment1", "item_id", "dest_item_id", "source_org_code",
    "dest_org_code", "subinventory", "transaction_quantity", "transaction_uom", "transaction_date", "reason_code",
    "transaction_code", "status_code", "type_id", "account", "account_segments", "transaction_reference",
    "lot_number", "batch_complete", "batch_size", "batch_completion_date", "producing_org",
    "legacy_type", "legacy_reason", "sending_warehouse", "receiving_warehouse", "pallet", "source_code",
    "source_line_id", "vendor_lot_number", "shipment_number", "process_flag", "transaction_mode",
)


# Stage columns carried unchanged to the interface when the stage has them.
PASS_THROUGH = ("legacy_type", "legacy_reason", "sending_warehouse", "receiving_warehouse", "pallet", "source_code",
                "source_line_id", "vendor_lot_number", "shipment_number", "process_flag", "transaction_mode")


def run_inventory_interface(stage: DataFrame, code_lookups: DataFrame, orgs: DataFrame, org_items: DataFrame,
                            txn_types: DataFrame, item_costs: DataFrame, org_periods: DataFrame,
                            reprocess: bool = False, request_id: int = 1, archive: DataFrame | None = None,
                            as_of=None, one_output: bool = False, keep: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Screen, validate, derive, expand and sign pending movements.

    Returns ``postings`` (interface rows), ``rejects`` (with ordered errors),
    ``next_stage`` (stage with statuses and messages written back),
    ``error_extract`` (rejected stage rows as text for the error CSV),
    ``counts`` (total / valid / error) and, when an ``archive`` and ``as_of``
    are given, the new ``archive`` (seven days kept plus this run). The
    validated frame feeds several outputs, so it is stored once; with
    ``one_output`` the caller reads a single one of them, and nothing is written.
    ``keep`` names further stage columns that postings, rejects and the validated frame carry.
    """
    pending = select_pending(stage, reprocess)
    validated = derive_fields(pending, code_lookups, orgs, org_items, txn_types, item_costs, org_periods)
    # keep only what the outputs use, so the stage scan and the stored frame stay narrow
    validated = validated.select(*[c for c in VALIDATED_COLUMNS if c in validated.columns], *keep)
    if not one_output:
        validated = stored(validated)
    valid = validated.filter(F.col("status") == "VALID")
    legs = finalize_movements(expand_in_transit(valid, subinventory="subinventory"))
    # the transit leg gets the type of its own reason and code
    legs = match_transaction_type(legs, txn_types, reason="leg_reason", code="leg_code", prefix="leg_")
    postings = legs.select(
        "source_header_id", "leg", "item_segment1",
        F.when((F.col("leg") == "ORIGINAL") & (F.col("leg_org") == F.col("dest_org_code"))
               & (F.col("leg_org") != F.col("source_org_code")), F.col("dest_item_id"))
        .otherwise(F.col("item_id")).alias("item_id"),
        F.col("leg_org").alias("org_code"), F.col("leg_subinventory").alias("subinventory"),
        F.col("leg_quantity").alias("transaction_quantity"), "transaction_uom", "transaction_date",
        F.col("leg_reason").alias("reason_code"), F.col("leg_code").alias("transaction_code"),
        F.when(F.col("leg") == "ORIGINAL", F.col("type_id")).otherwise(F.col("leg_type_id")).alias("type_id"),
        "account", "account_segments", "transaction_reference", "lot_number", "batch_complete", "batch_size",
        "batch_completion_date", "producing_org",
        *[F.col(c) if c in legs.columns else F.lit(None).cast("string").alias(c) for c in PASS_THROUGH],
        "transfer_org",
        F.col("transfer_subinventory_out").alias("transfer_subinventory"),
        F.lit(request_id).cast("bigint").alias("request_id"), *keep,
    )
    rejects = validated.filter(F.col("status") == "ERROR").select(
        "source_header_id", "errors", F.array_join("errors", "; ").alias("error_description"), *keep)
    verdict = validated.select(F.col("source_header_id").alias("__v_id"), F.col("status").alias("__v_status"),
                               F.array_join("errors", "; ").alias("__v_msg"))
    base = requeue_errors(stage) if reprocess else stage
    next_stage = (base.join(verdict, F.col("source_header_id") == F.col("__v_id"), "left")
                  .withColumn("status_flag", F.when(F.col("__v_status") == "VALID", F.lit("PROCESSED"))
                              .when(F.col("__v_status") == "ERROR", F.lit("ERROR")).otherwise(F.col("status_flag")))
                  .withColumn("error_description", F.when(F.col("__v_status") == "ERROR", F.col("__v_msg"))
                              .otherwise(F.col("error_description")))
                  .drop("__v_id", "__v_status", "__v_msg"))
    counts = validated.agg(F.count(F.lit(1)).alias("total"),
                           F.count_if(F.col("status") == "VALID").alias("valid"),
                           F.count_if(F.col("status") == "ERROR").alias("errors"))
    out = {"validated": validated, "postings": postings, "rejects": rejects, "next_stage": next_stage,
           "counts": counts, "error_extract": staging_error_extract(next_stage)}
    if archive is not None and as_of is not None:
        out["archive"] = archive_with_retention(archive, pending, as_of)
    return out
