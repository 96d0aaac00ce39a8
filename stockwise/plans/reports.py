"""Cost reports over posted movements and their subledger lines.

* ``transaction_cost_detail``  - each movement with each qualifying cost line
* ``latest_batch_completions`` - batch completions at their latest update
* ``wip_activity``             - issue and completion amounts of completed batches
* ``yield_usage_variance``     - yield and usage variance per batch and item
* ``absorption_detail`` / ``absorption_totals`` - labor, overhead and yield loss
* ``wip_gl_entries``           - WIP ledger activity per account and month
* ``invoice_price_variance``, ``purchase_price_variance``, ``receiving_register``

Every per-class or per-element measure is one conditional aggregate over the
lines of a movement (one shuffle on ``txn_id``) rather than a join per class.
Batch totals are aggregates joined back on ``batch_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.config import WIP_NATURAL_ACCOUNTS
from stockwise.operators.resolve import discrete_unit_cost, process_unit_cost, with_period
from stockwise.session import checkpointed

WIP_ISSUE, WIP_COMP, BATCH_COMP = "WIP ISSUE", "WIP COMP", "BATCH COMP"

# Cost element names of discrete element ids and of process cost classes.
DISCRETE_ELEMENT_NAMES = {1: "Material", 2: "Material Overhead", 3: "Resource", 5: "Overhead"}
PROCESS_CLASS_NAMES = {"RMW": "Material", "MAT_OH": "Overhead", "RES_COST": "Resource", "RES_OH": "Overhead"}


def _map(d: dict) -> Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


def typed_movements(movements: DataFrame, txn_types: DataFrame) -> DataFrame:
    """Movements with their type's accounting class and reason code."""
    t = (txn_types.dropDuplicates(["type_id"]).select(
        "type_id", "accounting_class", F.col("reason_code").alias("type_reason")))
    return movements.join(t, "type_id", "left")


def natural_account(account: Column) -> Column:
    """Third segment of a dotted account."""
    return F.get(F.split(account, r"\."), 2)


def in_range(c: Column, start, end) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start))
    if end is not None:
        cond = cond & (c < F.lit(end))
    return cond


def lines_by_movement(cost_lines: DataFrame, wanted: Column) -> DataFrame:
    """The wanted cost lines with copies removed, hash-partitioned by movement.

    The filter comes first, so that it reaches the scan. Copies of a line share its movement, so one shuffle on ``txn_id`` serves
    both the de-duplication and the per-movement aggregates that follow.
    """
    return cost_lines.filter(wanted).repartition("txn_id").dropDuplicates(["txn_id", "line_id"])


def process_std_inv(lines: DataFrame) -> Column:
    return (F.col("costing_model") == "PROCESS") & (F.col("valuation_type") == "STD") & (F.col("line_type") == "INV")


def discrete_posted(lines: DataFrame) -> Column:
    return (F.col("costing_model") == "DISCRETE") & (F.col("line_type") != "2")


# ---------------------------------------------------------------------------
# Transaction cost detail


# Sort keys a transaction report may be ordered by; the date is the default.
DETAIL_SORTS = {"date": ["txn_ts"], "batch": ["batch_id", "txn_ts"], "item": ["item_id", "txn_ts"],
                "type": ["type_id", "txn_ts"], "unit": ["uom", "txn_ts"], "org": ["org_id", "txn_ts"]}


def transaction_cost_detail(movements: DataFrame, cost_lines: DataFrame, item_costs: DataFrame,
                            txn_types: DataFrame, org_id: int | None = None, date_from=None, date_to=None,
                            batch_id: str | None = None, item_id: int | None = None,
                            type_id: int | None = None, lot_number: str | None = None,
                            operating_unit_id: int | None = None, legal_entity_id: int | None = None,
                            orgs: DataFrame | None = None, sort_by: str = "date") -> DataFrame:
    m = typed_movements(movements, txn_types)
    if org_id is not None:
        m = m.filter(F.col("org_id") == org_id)
    if batch_id is not None:
        m = m.filter(F.col("batch_id") == batch_id)
    if item_id is not None:
        m = m.filter(F.col("item_id") == item_id)
    if type_id is not None:
        m = m.filter(F.col("type_id") == type_id)
    if lot_number is not None:
        m = m.filter(F.col("lot_number") == lot_number)
    if orgs is not None and (operating_unit_id is not None or legal_entity_id is not None):
        o = orgs
        if operating_unit_id is not None:
            o = o.filter(F.col("operating_unit_id") == operating_unit_id)
        if legal_entity_id is not None:
            o = o.filter(F.col("legal_entity_id") == legal_entity_id)
        m = m.join(o.select("org_id"), "org_id", "left_semi")
    m = m.filter(in_range(F.col("txn_ts"), date_from, date_to))
    costed = item_costs.select("item_id", "org_id").distinct()
    m = m.join(costed, ["item_id", "org_id"], "left_semi")
    lines = cost_lines.filter(process_std_inv(cost_lines) | discrete_posted(cost_lines))
    element = (F.when(F.col("costing_model") == "DISCRETE", _map(DISCRETE_ELEMENT_NAMES)[F.col("cost_element_id")])
               .otherwise(_map(PROCESS_CLASS_NAMES)[F.col("cost_class")]))
    lines = lines.select("txn_id", "line_id", element.alias("cost_element"), "amount")
    qty = (F.when(F.col("type_reason") == "MI", -F.abs("quantity"))
           .when(F.col("type_reason") == "MR", F.abs("quantity")).otherwise(F.col("quantity")))
    out = m.select("txn_id", "org_id", "item_id", "txn_ts", "batch_id", "type_id", "uom",
                   qty.cast("decimal(18,4)").alias("quantity")).join(lines, "txn_id")
    keys = [F.col(k).asc_nulls_last() for k in DETAIL_SORTS[sort_by]] + [F.col("txn_id"), F.col("line_id")]
    return out.orderBy(*keys).select(
        "txn_id", "line_id", "org_id", "item_id", "txn_ts", "cost_element", "quantity",
        F.col("amount").cast("decimal(18,8)").alias("amount"))


TRANSACTION_COST_DETAIL_SQL = """
select m.txn_id, l.line_id, m.org_id, m.item_id, m.txn_ts,
       case when l.costing_model = 'DISCRETE' then
              case l.cost_element_id when 1 then 'Material' when 2 then 'Material Overhead'
                   when 3 then 'Resource' when 5 then 'Overhead' end
            else case l.cost_class when 'RMW' then 'Material' when 'MAT_OH' then 'Overhead'
                   when 'RES_COST' then 'Resource' when 'RES_OH' then 'Overhead' end end as cost_element,
       cast(case when t.reason_code = 'MI' then -abs(m.quantity) when t.reason_code = 'MR' then abs(m.quantity)
            else m.quantity end as decimal(18,4)) as quantity,
       cast(l.amount as decimal(18,8)) as amount
from movements m
join cost_lines l on l.txn_id = m.txn_id
left join (select distinct on (type_id) * from txn_types) t on t.type_id = m.type_id
where ((l.costing_model = 'PROCESS' and l.valuation_type = 'STD' and l.line_type = 'INV')
       or (l.costing_model = 'DISCRETE' and l.line_type <> '2'))
  and exists (select 1 from item_costs c where c.item_id = m.item_id and c.org_id = m.org_id)
"""


# ---------------------------------------------------------------------------
# Batch completions


def with_lower_level_cost(m: DataFrame, item_costs: DataFrame, org_periods: DataFrame, orgs: DataFrame) -> DataFrame:
    """Adds ``is_process`` and ``unit_cost``: what the item's inputs cost in its org, in process
    orgs in the period of the movement. NULL where no such cost is known."""
    m = m.join(orgs.select("org_id", "is_process"), "org_id", "left")
    m = with_period(m, org_periods, "txn_ts", prefix="__p_")
    proc = process_unit_cost(item_costs, level=1).select(
        "item_id", "org_id", F.col("period_id").alias("__p_period_id"), F.col("unit_cost").alias("__pc"))
    disc = discrete_unit_cost(item_costs, level=2).select("item_id", "org_id", F.col("unit_cost").alias("__dc"))
    m = m.join(proc, ["item_id", "org_id", "__p_period_id"], "left").join(disc, ["item_id", "org_id"], "left")
    unit_cost = F.when(F.col("is_process"), F.col("__pc")).when(~F.col("is_process"), F.col("__dc"))
    return m.withColumn("unit_cost", unit_cost.cast("decimal(38,8)")).drop(
        "__pc", "__dc", *[c for c in m.columns if c.startswith("__p_")])


def latest_batch_completions(movements: DataFrame, txn_types: DataFrame, item_costs: DataFrame,
                             org_periods: DataFrame, orgs: DataFrame) -> DataFrame:
    """Completions at the latest update per item, batch and lot, summed per
    org, day, type, batch, item, unit, unit cost and complete flag."""
    m = typed_movements(movements, txn_types).filter(
        (F.col("accounting_class") == BATCH_COMP) & F.col("lot_number").isNotNull() & F.col("batch_id").isNotNull())
    latest = m.groupBy("item_id", "batch_id", "lot_number").agg(F.max("last_update_date").alias("__latest"))
    m = m.join(latest, ["item_id", "batch_id", "lot_number"]).filter(F.col("last_update_date") == F.col("__latest"))
    m = with_lower_level_cost(m, item_costs, org_periods, orgs)
    return (m.groupBy("org_id", F.to_date("txn_ts").alias("txn_date"), "type_id", "batch_id", "item_id", "uom",
                      "unit_cost", F.trim("batch_complete").alias("batch_complete"))
            .agg(F.sum("quantity").cast("decimal(38,4)").alias("yield_qty"),
                 F.sum("batch_size").cast("decimal(38,4)").alias("theoretical_qty")))


LATEST_BATCH_COMPLETIONS_SQL = """
with m as (select m.* from movements m join (select distinct on (type_id) * from txn_types) t
             on t.type_id = m.type_id and t.accounting_class = 'BATCH COMP'
           where m.lot_number is not null and m.batch_id is not null),
k as (select m.* from m where m.last_update_date = (select max(x.last_update_date) from m x
        where x.item_id = m.item_id and x.batch_id = m.batch_id and x.lot_number = m.lot_number)),
p as (select distinct org_id, period_id, start_date, end_date from org_periods where not is_adjustment),
kp as (select k.txn_id, count(p.period_id) as n, min(p.period_id) as period_id
       from k left join p on p.org_id = k.org_id and k.txn_ts >= p.start_date
            and k.txn_ts < p.end_date + interval 1 day group by k.txn_id),
pc as (select item_id, org_id, period_id, sum(item_cost) as c from (select distinct item_id, org_id, period_id,
         cost_class, item_cost from item_costs where cost_source = 'PROCESS_COMPONENT'
         and not coalesce(deleted, false) and cost_level = 1) group by all),
dc as (select item_id, org_id, sum(item_cost) as c from (select distinct item_id, org_id, cost_element,
         resource_code, rate, item_cost from item_costs where cost_source = 'FROZEN_DETAIL' and cost_level = 2)
       group by all),
v as (select k.*, case when o.is_process then pc.c when not o.is_process then dc.c end as uc
      from k join kp on kp.txn_id = k.txn_id left join orgs o on o.org_id = k.org_id
      left join pc on pc.item_id = k.item_id and pc.org_id = k.org_id and pc.period_id = kp.period_id
                 and kp.n = 1
      left join dc on dc.item_id = k.item_id and dc.org_id = k.org_id)
select org_id, cast(txn_ts as date) as txn_date, type_id, batch_id, item_id, uom,
       cast(uc as decimal(38,8)) as unit_cost, trim(batch_complete) as batch_complete,
       cast(sum(quantity) as decimal(38,4)) as yield_qty, cast(sum(batch_size) as decimal(38,4)) as theoretical_qty
from v group by all
"""


# ---------------------------------------------------------------------------
# WIP activity and yield / usage variance


def _wip_accounts(cost_lines: DataFrame, natural: str = "13921") -> DataFrame:
    """Per movement, the final journal account on the WIP natural account."""
    return (cost_lines.filter(F.col("is_final") & (natural_account(F.col("account")) == natural))
            .groupBy("txn_id").agg(F.max("account").alias("wip_account")))


def wip_activity(movements: DataFrame, cost_lines: DataFrame, txn_types: DataFrame, item_costs: DataFrame,
                 orgs: DataFrame, org_periods: DataFrame, date_from=None, date_to=None,
                 completions: DataFrame | None = None) -> DataFrame:
    """Issue and completion amounts of batches completed in the date range.

    Issues are WIP ISSUE movements: process orgs take ``abs`` of the summed
    STD INV line amounts (0 without lines), discrete orgs the sum of distinct
    absolute line amounts of line type other than 2. Completions are WIP COMP
    movements valued at ``-abs(quantity * unit cost)`` with the unit cost of
    the batch's latest completion of that item.
    """
    comp = completions if completions is not None else latest_batch_completions(
        movements, txn_types, item_costs, org_periods, orgs)
    done = comp.filter(in_range(F.col("txn_date"), date_from, date_to)).select("batch_id").distinct()
    m = (typed_movements(movements, txn_types)
         .filter(F.col("accounting_class").isin(WIP_ISSUE, WIP_COMP) & F.col("batch_id").isNotNull())
         .join(done, "batch_id", "left_semi")
         .join(orgs.select("org_id", "is_process"), "org_id", "left"))
    process, discrete = process_std_inv(cost_lines), discrete_posted(cost_lines)
    amounts = lines_by_movement(cost_lines, process | discrete).groupBy("txn_id").agg(
        F.sum(F.when(process, F.col("amount"))).alias("__proc"),
        F.sum_distinct(F.when(discrete, F.abs("amount"))).alias("__disc"))
    unit = comp.groupBy("batch_id", "item_id").agg(F.max("unit_cost").alias("__uc"))
    m = (m.join(amounts, "txn_id", "left")
         .join(unit, ["batch_id", "item_id"], "left").join(_wip_accounts(cost_lines), "txn_id", "left"))
    issue = F.when(F.col("is_process"), F.abs(F.coalesce("__proc", F.lit(0)))).otherwise(F.col("__disc"))
    completion = -F.abs(F.col("quantity").cast("decimal(18,4)") * F.col("__uc").cast("decimal(19,8)"))
    section = F.when(F.col("accounting_class") == WIP_ISSUE, F.lit("ISSUE")).otherwise(F.lit("COMPLETION"))
    amount = F.when(F.col("accounting_class") == WIP_ISSUE, issue).otherwise(completion)
    return m.select("batch_id", "org_id", section.alias("section"), "txn_id", "item_id",
                    F.to_date("txn_ts").alias("txn_date"), F.col("quantity").cast("decimal(18,4)").alias("quantity"),
                    amount.cast("decimal(38,8)").alias("amount"), "wip_account")


def yield_usage_variance(movements: DataFrame, cost_lines: DataFrame, txn_types: DataFrame,
                         item_costs: DataFrame, orgs: DataFrame, org_periods: DataFrame, date_from=None,
                         date_to=None, batch_id: str | None = None, item_id: int | None = None,
                         complete_flag: str | None = None) -> DataFrame:
    """WIP activity rows followed by one variance row per latest-completion row.

    ``yield_variance = (theoretical - yield) * unit_cost``;
    ``usage_variance = (total_difference - batch yield variance) / batch
    theoretical total * theoretical`` (0 when that total is 0), where
    ``total_difference`` sums the batch's activity amounts. A batch whose WIP
    completed quantity differs from its yield gets status ERROR, an incomplete
    flag other than Y gets NOT_APPLICABLE; both carry NULL amounts.
    """
    comp = latest_batch_completions(movements, txn_types, item_costs, org_periods, orgs)
    comp = comp.filter(in_range(F.col("txn_date"), date_from, date_to))
    if batch_id is not None:
        comp = comp.filter(F.col("batch_id") == batch_id)
    if item_id is not None:
        comp = comp.filter(F.col("item_id") == item_id)
    if complete_flag == "N":
        comp = comp.filter(F.col("batch_complete").isNull())
    elif complete_flag is not None:
        comp = comp.filter(F.col("batch_complete") == complete_flag)
    # both frames feed several branches; materialise them so movements are scanned once each
    comp = checkpointed(comp)
    act = checkpointed(wip_activity(movements, cost_lines, txn_types, item_costs, orgs, org_periods,
                                    completions=comp)
                       .filter(F.lit(True) if item_id is None else F.col("item_id") == item_id))
    batch_act = act.groupBy("batch_id").agg(
        F.sum("amount").alias("total_difference"),
        F.sum(F.when(F.col("section") == "COMPLETION", F.col("quantity"))).alias("wip_completed_qty"))
    v = comp.withColumn("yield_variance", (F.col("theoretical_qty").cast("decimal(18,4)")
                                           - F.col("yield_qty").cast("decimal(18,4)"))
                        * F.col("unit_cost").cast("decimal(18,8)"))
    batch_v = v.groupBy("batch_id").agg(
        F.sum("yield_variance").alias("batch_yield_variance"), F.sum("theoretical_qty").alias("batch_size_total"),
        F.sum("yield_qty").alias("batch_yield"))
    v = v.join(batch_v, "batch_id").join(batch_act, "batch_id", "left")
    diff = F.coalesce(F.col("total_difference").cast("decimal(20,8)"), F.lit(0))
    net = (diff - F.coalesce(F.col("batch_yield_variance").cast("decimal(20,8)"), F.lit(0))).cast("decimal(20,8)")
    # multiply before dividing, with operand precisions that keep 8 decimals
    usage = F.when(F.coalesce("batch_size_total", F.lit(0)) == 0, F.lit(0)).otherwise(
        net * F.col("theoretical_qty").cast("decimal(17,4)") / F.col("batch_size_total").cast("decimal(17,4)"))
    status = (F.when(~F.abs(F.coalesce("wip_completed_qty", F.lit(0))).eqNullSafe(F.abs("batch_yield")), F.lit("ERROR"))
              .when(F.col("batch_complete").isNotNull() & (F.col("batch_complete") != "Y"), F.lit("NOT_APPLICABLE"))
              .otherwise(F.lit("OK")))
    ok = status == "OK"
    variance = v.select(
        "batch_id", "org_id", F.lit("VARIANCE").alias("section"), F.lit(None).cast("bigint").alias("txn_id"),
        "item_id", "txn_date", F.col("yield_qty").cast("decimal(18,4)").alias("quantity"),
        F.lit(None).cast("decimal(38,8)").alias("amount"), F.lit(None).cast("string").alias("wip_account"),
        "yield_qty", "theoretical_qty", "unit_cost", "batch_complete",
        F.when(ok, diff).cast("decimal(38,8)").alias("total_difference"),
        F.when(ok, F.col("yield_variance")).cast("decimal(38,8)").alias("yield_variance"),
        F.when(ok, usage).cast("decimal(38,8)").alias("usage_variance"),
        status.alias("status"))
    detail = act.select(*act.columns, *[F.lit(None).cast(t).alias(c) for c, t in (
        ("yield_qty", "decimal(38,4)"), ("theoretical_qty", "decimal(38,4)"), ("unit_cost", "decimal(38,8)"),
        ("batch_complete", "string"), ("total_difference", "decimal(38,8)"), ("yield_variance", "decimal(38,8)"),
        ("usage_variance", "decimal(38,8)"), ("status", "string"))])
    section_order = F.when(F.col("section") == "ISSUE", 1).when(F.col("section") == "COMPLETION", 2).otherwise(3)
    return detail.unionByName(variance).orderBy(F.col("batch_id").asc_nulls_last(), section_order,
                                                F.col("item_id").asc_nulls_last())


def yield_usage_variance_totals(variance: DataFrame) -> DataFrame:
    """Per-batch totals of the variance rows."""
    v = variance.filter(F.col("section") == "VARIANCE")
    return v.groupBy("batch_id", "org_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.max("total_difference").cast("decimal(38,8)").alias("total_difference"),
        F.sum("yield_variance").cast("decimal(38,8)").alias("yield_variance"),
        F.sum("usage_variance").cast("decimal(38,8)").alias("usage_variance"),
        F.count_if(F.col("status") != "OK").alias("rows_not_ok"))


# ---------------------------------------------------------------------------
# Absorption


def _nz(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != 0)


def absorption_detail(movements: DataFrame, cost_lines: DataFrame, txn_types: DataFrame, item_costs: DataFrame,
                      orgs: DataFrame) -> DataFrame:
    """Labor, overhead and yield loss per batch WIP movement, both costing models."""
    m = (typed_movements(movements, txn_types)
         .filter(F.col("accounting_class").isin(WIP_ISSUE, WIP_COMP) & F.col("batch_id").isNotNull())
         .join(orgs.select("org_id", "is_process"), "org_id"))
    process = (F.col("costing_model") == "PROCESS") & (F.col("account_class") == "IVA")
    discrete = discrete_posted(cost_lines)
    total_of = lambda model, column, value: F.sum(F.when(model & (F.col(column) == value), F.col("amount")))
    amounts = lines_by_movement(cost_lines, process | discrete).groupBy("txn_id").agg(
        total_of(process, "cost_class", "RES_COST").alias("p_labor"),
        total_of(process, "cost_class", "RES_OH").alias("p_overhead"),
        total_of(process, "cost_class", "YIELD_RES").alias("p_yield"),
        (-total_of(discrete, "cost_element_id", 3)).alias("d_labor"),
        (-total_of(discrete, "cost_element_id", 5)).alias("d_overhead"))
    resource_items = (item_costs.filter((F.col("cost_source") == "FROZEN_DETAIL")
                                        & (F.col("cost_element") == "Resource"))
                      .select("item_id", "org_id").distinct().withColumn("has_resource", F.lit(True)))
    m = (m.join(amounts, "txn_id", "left")
         .join(resource_items, ["item_id", "org_id"], "left"))
    labor = F.when(F.col("is_process"), F.col("p_labor")).otherwise(F.col("d_labor"))
    overhead = F.when(F.col("is_process"), F.col("p_overhead")).otherwise(F.col("d_overhead"))
    yld = F.when(F.col("is_process"), F.col("p_yield")).otherwise(F.lit(0))
    keep = F.when(F.col("is_process"), _nz("p_labor") & _nz("p_overhead") & (F.col("p_yield").isNull() | _nz("p_yield"))) \
        .otherwise(_nz("d_labor") & (F.col("d_overhead").isNull() | _nz("d_overhead"))
                   & F.coalesce("has_resource", F.lit(False)))
    out = m.filter(keep).select(
        "txn_id", "org_id", "batch_id", labor.cast("decimal(38,8)").alias("labor"),
        overhead.cast("decimal(38,8)").alias("overhead"), yld.cast("decimal(38,8)").alias("yield_loss"))
    d = "decimal(30,8)"
    total = (F.col("labor").cast(d) + F.coalesce(F.col("overhead").cast(d), F.lit(0))
             + F.coalesce(F.col("yield_loss").cast(d), F.lit(0)))
    return out.withColumn("total", total.cast("decimal(38,8)"))


ABSORPTION_DETAIL_SQL = """
with m as (select m.*, o.is_process from movements m
           join (select distinct on (type_id) * from txn_types) t on t.type_id = m.type_id
           join orgs o on o.org_id = m.org_id
           where t.accounting_class in ('WIP ISSUE', 'WIP COMP') and m.batch_id is not null),
l as (select distinct on (line_id) * from cost_lines),
p as (select txn_id, sum(case when cost_class = 'RES_COST' then amount end) as lab,
             sum(case when cost_class = 'RES_OH' then amount end) as ovh,
             sum(case when cost_class = 'YIELD_RES' then amount end) as yld
      from l where costing_model = 'PROCESS' and account_class = 'IVA' group by txn_id),
d as (select txn_id, -sum(case when cost_element_id = 3 then amount end) as lab,
             -sum(case when cost_element_id = 5 then amount end) as ovh
      from l where costing_model = 'DISCRETE' and line_type <> '2' group by txn_id),
r as (select m.txn_id, m.org_id, m.batch_id,
             cast(case when m.is_process then p.lab else d.lab end as decimal(38,8)) as labor,
             cast(case when m.is_process then p.ovh else d.ovh end as decimal(38,8)) as overhead,
             cast(case when m.is_process then p.yld else 0 end as decimal(38,8)) as yield_loss,
             case when m.is_process then coalesce(p.lab, 0) <> 0 and coalesce(p.ovh, 0) <> 0
                                        and (p.yld is null or p.yld <> 0)
                  else coalesce(d.lab, 0) <> 0 and (d.ovh is null or d.ovh <> 0)
                       and exists (select 1 from item_costs c where c.item_id = m.item_id and c.org_id = m.org_id
                                   and c.cost_source = 'FROZEN_DETAIL' and c.cost_element = 'Resource') end as keep
      from m left join p on p.txn_id = m.txn_id left join d on d.txn_id = m.txn_id)
select txn_id, org_id, batch_id, cast(labor as decimal(38,8)) as labor, cast(overhead as decimal(38,8)) as overhead,
       cast(yield_loss as decimal(38,8)) as yield_loss,
       cast(labor + coalesce(overhead, 0) + coalesce(yield_loss, 0) as decimal(38,8)) as total
from r where keep
"""


def absorption_totals(detail_with_form: DataFrame) -> DataFrame:
    """Org/form subtotals (1), org totals (2) and a grand total (3)."""
    agg = detail_with_form.rollup("org_id", "product_form").agg(
        F.sum("labor").cast("decimal(38,8)").alias("labor"),
        F.sum("overhead").cast("decimal(38,8)").alias("overhead"),
        F.sum("yield_loss").cast("decimal(38,8)").alias("yield_loss"),
        F.sum("total").cast("decimal(38,8)").alias("total"),
        F.count(F.lit(1)).alias("movements"), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, 1).when(F.col("gid") == 1, 2).otherwise(3).cast("int")
    return agg.select(level.alias("level"), "org_id", "product_form", "labor", "overhead", "yield_loss", "total",
                      "movements")


ABSORPTION_TOTALS_SQL = """
with d as (select a.*, f.product_form from (""" + ABSORPTION_DETAIL_SQL + """) a
           join movements m on m.txn_id = a.txn_id
           left join (select distinct item_id, product_form from org_items where org_id = 122) f
             on f.item_id = m.item_id)
select 1 as level, org_id, product_form, cast(sum(labor) as decimal(38,8)) as labor,
       cast(sum(overhead) as decimal(38,8)) as overhead, cast(sum(yield_loss) as decimal(38,8)) as yield_loss,
       cast(sum(total) as decimal(38,8)) as total, count(*) as movements from d group by org_id, product_form
union all
select 2, org_id, null, sum(labor), sum(overhead), sum(yield_loss), sum(total), count(*) from d group by org_id
union all
select 3, null, null, sum(labor), sum(overhead), sum(yield_loss), sum(total), count(*) from d
"""


# ---------------------------------------------------------------------------
# WIP ledger entries


def batch_completion_months(movements: DataFrame, txn_types: DataFrame) -> DataFrame:
    """Per batch, the month of its earliest BATCH COMP movement."""
    return (typed_movements(movements, txn_types).filter(F.col("accounting_class") == BATCH_COMP)
            .groupBy("batch_id").agg(F.trunc(F.min("txn_ts"), "month").alias("completion_month")))


def wip_ledger_lines(movements: DataFrame, cost_lines: DataFrame, txn_types: DataFrame,
                     month: dt.date | None = None,
                     accounts: tuple[str, ...] = WIP_NATURAL_ACCOUNTS) -> DataFrame:
    """Distinct final WIP journal lines of WIP movements of completed batches."""
    months = batch_completion_months(movements, txn_types)
    if month is not None:
        months = months.filter(F.col("completion_month") == F.trunc(F.lit(month), "month"))
    m = (typed_movements(movements, txn_types)
         .filter(F.col("accounting_class").isin(WIP_ISSUE, WIP_COMP))
         .join(months, "batch_id").select("txn_id", "batch_id", "completion_month"))
    lines = cost_lines.filter(
        F.col("is_final") & natural_account(F.col("account")).isin(*accounts)
        & ((F.col("costing_model") != "PROCESS")
           | ((F.col("account_class") == "IVA") & F.coalesce(F.col("transferred"), F.lit(False)))))
    return (lines.join(m, "txn_id")
            .select("account", "org_id", "debit", "credit", "completion_month", "txn_id", "batch_id",
                    F.trunc("accounting_date", "month").alias("accounting_month"))
            .distinct())


def wip_gl_entries(movements: DataFrame, cost_lines: DataFrame, txn_types: DataFrame,
                   month: dt.date | None = None) -> DataFrame:
    lines = wip_ledger_lines(movements, cost_lines, txn_types, month)
    return lines.groupBy("account", "accounting_month").agg(
        F.round(F.sum("debit"), 2).cast("decimal(38,2)").alias("debit"),
        F.round(F.sum("credit"), 2).cast("decimal(38,2)").alias("credit"),
        (F.sum("debit") - F.sum("credit")).cast("decimal(38,8)").alias("net"))


WIP_GL_ENTRIES_SQL = """
with t as (select distinct on (type_id) * from txn_types),
b as (select m.batch_id, date_trunc('month', min(m.txn_ts)) as cm from movements m
      join t on t.type_id = m.type_id where t.accounting_class = 'BATCH COMP' group by m.batch_id),
w as (select m.txn_id, b.cm from movements m join t on t.type_id = m.type_id
      join b on b.batch_id = m.batch_id where t.accounting_class in ('WIP ISSUE', 'WIP COMP')),
l as (select distinct l.account, l.org_id, l.debit, l.credit, w.cm, l.txn_id,
             date_trunc('month', l.accounting_date) as am
      from cost_lines l join w on w.txn_id = l.txn_id
      where l.is_final and split_part(l.account, '.', 3) in ('13921', '13922', '13927')
        and (l.costing_model <> 'PROCESS' or (l.account_class = 'IVA' and coalesce(l.transferred, false))))
select account, cast(am as date) as accounting_month, cast(round(sum(debit), 2) as decimal(38,2)) as debit,
       cast(round(sum(credit), 2) as decimal(38,2)) as credit, cast(sum(debit) - sum(credit) as decimal(38,8)) as net
from l group by account, am
"""


def wip_gl_reconciliation(activity: DataFrame, ledger_lines: DataFrame) -> DataFrame:
    """WIP activity against WIP ledger net per batch and completion month."""
    a = activity.groupBy("batch_id").agg(F.sum(F.col("amount").cast("decimal(28,8)")).alias("activity_amount"))
    g = ledger_lines.groupBy("batch_id", "completion_month").agg(
        (F.sum("debit") - F.sum("credit")).alias("ledger_net"))
    out = a.join(g, "batch_id", "full_outer")
    return out.select("batch_id", "completion_month",
                      F.col("activity_amount").cast("decimal(38,8)"), F.col("ledger_net").cast("decimal(38,8)"),
                      (F.coalesce(F.col("activity_amount").cast("decimal(30,8)"), F.lit(0))
                       - F.coalesce(F.col("ledger_net").cast("decimal(30,8)"), F.lit(0)))
                      .cast("decimal(38,8)").alias("difference"))


# ---------------------------------------------------------------------------
# Purchasing reports


def invoice_price_variance(po_shipments: DataFrame, org_items: DataFrame,
                           vendor_range: tuple[int, int] | None = None,
                           category_range: tuple[str, str] | None = None,
                           date_from=None, date_to=None) -> DataFrame:
    """Invoice price and exchange-rate variance of inventory-bound PO lines.

    Optional filters: vendor id range, category range and invoice date range
    (half-open)."""
    po = po_shipments.filter(F.col("po_type").isin("STANDARD", "BLANKET", "PLANNED")
                             & F.col("destination_type").isin("INVENTORY", "SHOP FLOOR"))
    if vendor_range is not None:
        po = po.filter(F.col("vendor_id").between(*vendor_range))
    if category_range is not None:
        po = po.filter(F.col("category").between(*category_range))
    po = po.join(org_items.select("item_id", F.col("org_id").alias("ship_to_org_id")).distinct(),
                 ["item_id", "ship_to_org_id"], "left_semi")
    inv = po.select("distribution_id", "po_num", "release_num", "vendor_id", F.inline("invoices")).distinct()
    inv = inv.filter(~F.coalesce("cancelled", F.lit(False)) & ~F.coalesce("discarded", F.lit(False))
                     & in_range(F.col("invoice_date"), date_from, date_to))
    kind = (F.when(F.col("quantity") > 0, F.lit("Entry")).when(F.col("quantity") < 0, F.lit("Reversal"))
            .when(F.col("quantity") == 0, F.lit("Adjustment")))
    label = F.when(F.coalesce(F.col("release_num"), F.lit(0)) != 0,
                   F.concat(F.col("po_num"), F.lit("-"), F.col("release_num").cast("string"))).otherwise(F.col("po_num"))
    rate = F.coalesce(F.col("exchange_rate"), F.lit(1.0))
    base = F.when(F.col("exchange_rate").isNotNull(), F.col("base_price_variance")).otherwise(
        F.col("price_variance") * rate)
    out = inv.select("distribution_id", "invoice_num", "invoice_date", label.alias("po_label"), "vendor_id",
                     kind.alias("line_kind"), "quantity", "price_variance", base.alias("base_price_variance"),
                     F.coalesce("exchange_rate_variance", F.lit(0.0)).alias("exchange_rate_variance"))
    return out.orderBy("vendor_id", "po_label", "invoice_date", "invoice_num")


INVOICE_PRICE_VARIANCE_SQL = """
with po as (select * from po_shipments p
            where po_type in ('STANDARD', 'BLANKET', 'PLANNED') and destination_type in ('INVENTORY', 'SHOP FLOOR')
              and exists (select 1 from org_items i where i.item_id = p.item_id and i.org_id = p.ship_to_org_id)),
i as (select distinct distribution_id, po_num, release_num, vendor_id, unnest(invoices, recursive := true)
      from po)
select distribution_id, invoice_num, invoice_date,
       case when coalesce(release_num, 0) <> 0 then po_num || '-' || cast(release_num as varchar) else po_num end
         as po_label, vendor_id,
       case when quantity > 0 then 'Entry' when quantity < 0 then 'Reversal' when quantity = 0 then 'Adjustment' end
         as line_kind, quantity, price_variance,
       case when exchange_rate is not null then base_price_variance else price_variance * 1 end as base_price_variance,
       coalesce(exchange_rate_variance, 0) as exchange_rate_variance
from i where not coalesce(cancelled, false) and not coalesce(discarded, false)
"""


def _round_to(c: Column, places: Column, max_places: int = 8) -> Column:
    """Half-away-from-zero rounding to a per-row number of places: 2 if missing, none above ``max_places``."""
    out = F.when(places > max_places, c).otherwise(F.round(c, 2))
    for p in range(max_places, -1, -1):
        out = F.when(places == p, F.round(c, p)).otherwise(out)
    return out


def purchase_price_variance(po_shipments: DataFrame, item_costs: DataFrame, orgs: DataFrame,
                            org_periods: DataFrame, code_lookups: DataFrame, date_from=None, date_to=None,
                            vendor_range: tuple[int, int] | None = None,
                            absorbed_overhead: DataFrame | None = None) -> DataFrame:
    """PO price against standard cost per inventory delivery, rounded to currency precision.

    ``variance = round((unit_price - standard + absorbed overhead) * quantity, p)``
    with ``p`` the currency's precision (default 2). ``absorbed_overhead``
    optionally gives (item_id, org_id, overhead) per unit; without it the
    overhead is 0."""
    po = po_shipments.filter(F.col("item_id").isNotNull() & (F.col("destination_type") == "INVENTORY"))
    if vendor_range is not None:
        po = po.filter(F.col("vendor_id").between(*vendor_range))
    r = po.select("distribution_id", "vendor_id", "item_id", "ship_to_org_id", "unit_price", "currency_code",
                  F.inline("receipts")).filter(F.col("txn_type") == "DELIVER")
    r = r.filter(in_range(F.col("txn_ts"), date_from, date_to))
    r = r.join(orgs.select(F.col("org_id").alias("ship_to_org_id"), "is_process"), "ship_to_org_id", "left")
    r = with_period(r, org_periods, "txn_ts", org_col="ship_to_org_id", prefix="__p_")
    disc = discrete_unit_cost(item_costs).select("item_id", F.col("org_id").alias("ship_to_org_id"),
                                                 F.col("unit_cost").alias("__dc"))
    proc = process_unit_cost(item_costs).select("item_id", F.col("org_id").alias("ship_to_org_id"),
                                                F.col("period_id").alias("__p_period_id"),
                                                F.col("unit_cost").alias("__pc"))
    r = r.join(disc, ["item_id", "ship_to_org_id"], "left").join(
        proc, ["item_id", "ship_to_org_id", "__p_period_id"], "left")
    cur = (code_lookups.filter(F.col("lookup_type") == "CURRENCY")
           .groupBy(F.col("code").alias("currency_code")).agg(F.min("tag").try_cast("int").alias("__prec")))
    r = r.join(cur, "currency_code", "left")
    standard = F.when(F.col("is_process"), F.coalesce("__pc", F.lit(0))).otherwise(F.col("__dc"))
    r = r.withColumn("standard_cost", standard.cast("decimal(38,8)"))
    if absorbed_overhead is not None:
        r = r.join(absorbed_overhead.select("item_id", F.col("org_id").alias("ship_to_org_id"),
                                            F.col("overhead").alias("__oh")), ["item_id", "ship_to_org_id"], "left")
    else:
        r = r.withColumn("__oh", F.lit(None).cast("decimal(18,8)"))
    oh = F.coalesce(F.col("__oh").cast("decimal(18,8)"), F.lit(0).cast("decimal(18,8)"))
    raw = (F.col("unit_price").cast("decimal(18,8)") - F.col("standard_cost").cast("decimal(18,8)") + oh) \
        .cast("decimal(19,8)") * F.col("quantity").cast("decimal(18,6)")
    variance = _round_to(raw, F.coalesce("__prec", F.lit(2))).cast("double")
    return r.select("txn_id", "distribution_id", "vendor_id", "item_id", "quantity", "unit_price", "standard_cost",
                    variance.alias("variance"))


PURCHASE_PRICE_VARIANCE_SQL = """
with r as (select distribution_id, vendor_id, item_id, ship_to_org_id, unit_price, currency_code,
                  unnest(receipts, recursive := true)
           from po_shipments where item_id is not null and destination_type = 'INVENTORY'),
d as (select * from r where txn_type = 'DELIVER'),
p as (select distinct org_id, period_id, start_date, end_date from org_periods where not is_adjustment),
dp as (select d.txn_id, count(p.period_id) as n, min(p.period_id) as period_id from d
       left join p on p.org_id = d.ship_to_org_id and d.txn_ts >= p.start_date
            and d.txn_ts < p.end_date + interval 1 day group by d.txn_id),
dc as (select item_id, org_id, sum(item_cost) as c from (select distinct item_id, org_id, cost_element,
         resource_code, rate, item_cost from item_costs where cost_source = 'FROZEN_DETAIL') group by all),
pc as (select item_id, org_id, period_id, sum(item_cost) as c from (select distinct item_id, org_id, period_id,
         cost_class, item_cost from item_costs where cost_source = 'PROCESS_COMPONENT'
         and not coalesce(deleted, false)) group by all),
cur as (select code, try_cast(min(tag) as integer) as prec from code_lookups where lookup_type = 'CURRENCY'
        group by code),
v as (select d.*, cast(case when o.is_process then coalesce(pc.c, 0) else dc.c end as decimal(38,8)) as sc,
             coalesce(cur.prec, 2) as prec
      from d join dp on dp.txn_id = d.txn_id left join orgs o on o.org_id = d.ship_to_org_id
      left join dc on dc.item_id = d.item_id and dc.org_id = d.ship_to_org_id
      left join pc on pc.item_id = d.item_id and pc.org_id = d.ship_to_org_id and pc.period_id = dp.period_id
                 and dp.n = 1
      left join cur on cur.code = d.currency_code)
select txn_id, distribution_id, vendor_id, item_id, quantity, unit_price, sc as standard_cost,
       case prec when 0 then cast(round(x, 0) as double) when 1 then cast(round(x, 1) as double)
                 when 3 then cast(round(x, 3) as double) when 4 then cast(round(x, 4) as double)
                 when 5 then cast(round(x, 5) as double) when 6 then cast(round(x, 6) as double)
                 else cast(round(x, 2) as double) end as variance
from (select *, (cast(unit_price as decimal(18,8)) - cast(sc as decimal(18,8))) * cast(quantity as decimal(18,6)) as x
      from v)
"""


def receiving_register(po_shipments: DataFrame, summary: bool = False, ship_to_org_id: int | None = None,
                       txn_type: str | None = None, date_from=None, date_to=None,
                       legacy_receipt_num: str | None = None, item_id: int | None = None,
                       vendor_id: int | None = None, po_num: str | None = None) -> DataFrame:
    """Receiving transactions with PO, vendor and item, as detail or summary."""
    po = po_shipments
    for col, val in (("ship_to_org_id", ship_to_org_id), ("item_id", item_id), ("vendor_id", vendor_id),
                     ("po_num", po_num)):
        if val is not None:
            po = po.filter(F.col(col) == val)
    r = po.select("po_num", "line_num", "vendor_id", "item_id", "ship_to_org_id", F.inline("receipts"))
    if txn_type is not None:
        r = r.filter(F.col("txn_type") == txn_type)
    if legacy_receipt_num is not None:
        r = r.filter(F.col("legacy_receipt_num") == legacy_receipt_num)
    r = r.filter(in_range(F.col("txn_ts"), date_from, date_to))
    if summary:
        return r.groupBy("po_num", "txn_type", "ship_to_org_id").agg(
            F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("entries"))
    return r.select("txn_id", "txn_type", "txn_ts", "po_num", "line_num", "vendor_id", "item_id", "ship_to_org_id",
                    "quantity", "legacy_receipt_num")


RECEIVING_REGISTER_SQL = """
select txn_id, txn_type, txn_ts, po_num, line_num, vendor_id, item_id, ship_to_org_id, quantity, legacy_receipt_num
from (select po_num, line_num, vendor_id, item_id, ship_to_org_id, unnest(receipts, recursive := true)
      from po_shipments)
"""


# ---------------------------------------------------------------------------
# Month-end close


def month_end_close(valuation: DataFrame, variance_totals: DataFrame, absorption: DataFrame,
                    wip_entries: DataFrame, orgs: DataFrame) -> DataFrame:
    """One month's reports side by side per org: on-hand value, yield and usage
    variance, absorption total and WIP ledger net (the ledger is per account,
    so it is attributed to orgs through the account's owning movements)."""
    v = valuation.filter(F.col("level") == 1).select("org_code", F.col("value").cast("decimal(38,8)").alias("onhand_value"))
    org_codes = orgs.select("org_id", "org_code")
    yv = (variance_totals.join(org_codes, "org_id", "left").groupBy("org_code").agg(
        F.sum(F.col("yield_variance").cast("decimal(28,8)")).alias("yield_variance"),
        F.sum(F.col("usage_variance").cast("decimal(28,8)")).alias("usage_variance")))
    ab = (absorption.join(org_codes, "org_id", "left").groupBy("org_code")
          .agg(F.sum(F.col("total").cast("decimal(28,8)")).alias("absorption_total")))
    gl = (wip_entries.join(org_codes, "org_id", "left").groupBy("org_code")
          .agg((F.sum(F.col("debit").cast("decimal(28,8)")) - F.sum(F.col("credit").cast("decimal(28,8)")))
               .alias("wip_ledger_net")))
    out = v.join(yv, "org_code", "full_outer").join(ab, "org_code", "full_outer").join(gl, "org_code", "full_outer")
    return out.select("org_code", *[F.col(c).cast("decimal(38,8)").alias(c) for c in (
        "onhand_value", "yield_variance", "usage_variance", "absorption_total", "wip_ledger_net")])
