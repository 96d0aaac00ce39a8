"""Balances at a date or month end, and the reconciliation of both movement systems.

* ``stock_rollforward``             - opening, received, issued and closing stock per month
* ``open_wip_balance``              - value and age of unfinished batches
* ``received_not_invoiced``         - accrual per purchase order distribution
* ``legacy_posting_reconciliation`` - legacy against posted movements per org, item and month

Movements are summed before anything is ordered or joined, so an item with a third of
all movements leaves no more rows than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.config import EXCLUDED_ORG_CODES, MASTER_ORG_ID
from stockwise.operators import inventory
from stockwise.operators.resolve import discrete_unit_cost, process_unit_cost, with_period
from stockwise.plans.reports import (
    BATCH_COMP, WIP_COMP, WIP_ISSUE, discrete_posted, lines_by_movement, process_std_inv, typed_movements,
    with_lower_level_cost,
)

DEFAULT_MONTH = dt.date(2026, 6, 1)
DEFAULT_DAY = dt.date(2026, 3, 31)


def month_of(ts: str) -> F.Column:
    return F.trunc(ts, "month")


def stock_rollforward(movements: DataFrame, orgs: DataFrame, org_periods: DataFrame, item_costs: DataFrame,
                      last_month: dt.date = DEFAULT_MONTH) -> DataFrame:
    """Stock of each org and item for every month from its first movement through ``last_month``.

    Each opening is the closing of the month before. The closing is valued at the
    frozen cost or, in process orgs, at the cost of the period that holds the month's
    last day; 0 if there is none. Movements of excluded orgs and of the yield
    subinventory don't count.
    """
    org = orgs.select("org_id", "org_code", "is_process")
    end = F.lit(last_month).cast("date")
    counted = (movements.filter((F.col("txn_ts") < F.add_months(F.trunc(end, "month"), 1))
                                & ~F.col("subinventory").eqNullSafe(inventory.YIELD_SUBINVENTORY))
               .groupBy("org_id", "item_id", month_of("txn_ts").alias("first"))
               .agg(F.sum(F.greatest("quantity", F.lit(0))).alias("received"),
                    F.sum(F.least("quantity", F.lit(0))).alias("issued"))
               .join(org, "org_id", "left").filter(~F.coalesce(F.col("org_code").isin(*EXCLUDED_ORG_CODES), F.lit(False))))
    by_month = Window.partitionBy("org_id", "item_id").orderBy("first")
    # a month with movements also stands for the quiet months after it
    until = F.coalesce(F.add_months(F.lead("first").over(by_month), -1), F.trunc(end, "month"))
    net = F.col("received") + F.col("issued")
    months = (counted.withColumns({"closing": F.sum(net).over(by_month).cast("decimal(18,4)"), "until": until})
              .withColumn("month", F.explode(F.sequence("first", "until", F.expr("interval 1 month")))))
    moved = F.col("month") == F.col("first")
    received, issued = (F.when(moved, F.col(c)).otherwise(0).cast("decimal(38,4)") for c in ("received", "issued"))
    months = months.select("org_id", "item_id", "month", "is_process", "closing", received.alias("received"),
                           issued.alias("issued"), F.last_day("month").alias("last_day"))
    months = with_period(months, org_periods, "last_day")
    frozen = discrete_unit_cost(item_costs).withColumnRenamed("unit_cost", "frozen_cost")
    of_period = process_unit_cost(item_costs).withColumnRenamed("unit_cost", "period_cost")
    priced = (months.join(frozen, ["item_id", "org_id"], "left")
              .join(of_period, ["item_id", "org_id", "period_id"], "left"))
    cost = F.when(F.col("is_process"), F.col("period_cost")).when(~F.col("is_process"), F.col("frozen_cost"))
    cost = F.coalesce(cost, F.lit(0)).cast("decimal(19,8)")
    return priced.select(
        "org_id", "item_id", "month", (F.col("closing") - F.col("received").cast("decimal(18,4)")
                                       - F.col("issued").cast("decimal(18,4)")).cast("decimal(38,4)").alias("opening"),
        "received", "issued", F.col("closing").cast("decimal(38,4)").alias("closing"),
        cost.cast("decimal(38,8)").alias("unit_cost"), (F.col("closing") * cost).cast("decimal(38,12)").alias("closing_value"))


STOCK_ROLLFORWARD_SQL = """
with m as (select m.org_id, m.item_id, date_trunc('month', txn_ts)::date as month, quantity
           from movements m left join orgs o using (org_id)
           where txn_ts < timestamp '2026-07-01' and subinventory is distinct from 'YIELD COMP'
             and o.org_code is distinct from 'LEG' and o.org_code is distinct from 'ZZZ'),
f as (select org_id, item_id, min(month) as first from m group by all),
k as (select org_id, item_id, unnest(generate_series(first, date '2026-06-01', interval 1 month))::date as month from f),
s as (select k.*, coalesce(sum(quantity) filter (quantity > 0), 0) as received,
             coalesce(sum(quantity) filter (quantity < 0), 0) as issued
      from k left join m using (org_id, item_id, month) group by all),
c as (select *, sum(received + issued) over (partition by org_id, item_id order by month) as closing from s),
d as (select item_id, org_id, sum(item_cost) as c from (select distinct item_id, org_id, cost_element, resource_code,
        rate, item_cost from item_costs where cost_source = 'FROZEN_DETAIL') group by all),
p as (select item_id, org_id, period_id, sum(item_cost) as c from (select distinct item_id, org_id, period_id,
        cost_class, item_cost from item_costs where cost_source = 'PROCESS_COMPONENT' and not coalesce(deleted, false))
      group by all),
q as (select c.org_id, c.item_id, c.month, min(r.period_id) as period_id
      from c join (select distinct org_id, period_id, start_date, end_date from org_periods where not is_adjustment) r
        on r.org_id = c.org_id and last_day(c.month) between r.start_date and r.end_date
      group by all having count(*) = 1),
u as (select c.*, coalesce(case when o.is_process then p.c when not o.is_process then d.c end, 0) as cost
      from c left join orgs o using (org_id) left join d using (item_id, org_id)
      left join q using (org_id, item_id, month)
      left join p on p.item_id = c.item_id and p.org_id = c.org_id and p.period_id = q.period_id)
select org_id, item_id, month, (closing - received - issued)::decimal(38,4) as opening,
       received::decimal(38,4) as received, issued::decimal(38,4) as issued, closing::decimal(38,4) as closing,
       cost::decimal(38,8) as unit_cost, closing::decimal(18,4) * cost::decimal(19,8) as closing_value
from u
"""


def open_wip_balance(movements: DataFrame, cost_lines: DataFrame, txn_types: DataFrame, item_costs: DataFrame,
                     orgs: DataFrame, org_periods: DataFrame, as_of: dt.date = DEFAULT_DAY) -> DataFrame:
    """Consumed less completed value of each batch that is unfinished at the end of ``as_of``.

    A batch is unfinished while it has issues or completions of work in process but no
    batch completion. Missing amounts and costs count as 0.
    """
    known = typed_movements(movements.filter((F.col("txn_ts") < F.lit(as_of + dt.timedelta(1)))
                                             & F.col("batch_id").isNotNull()), txn_types)
    done = known.filter(F.col("accounting_class") == BATCH_COMP).select("batch_id").distinct()
    work = (known.filter(F.col("accounting_class").isin(WIP_ISSUE, WIP_COMP))
            .select("txn_id", "batch_id", "org_id", "item_id", "txn_ts", "quantity", "accounting_class")
            .join(done, "batch_id", "left_anti"))
    process, discrete = process_std_inv(cost_lines), discrete_posted(cost_lines)
    amounts = lines_by_movement(cost_lines, process | discrete).groupBy("txn_id").agg(
        F.sum(F.when(process, F.col("amount"))).alias("process_amount"),
        F.sum_distinct(F.when(discrete, F.abs("amount"))).alias("discrete_amount"))
    work = with_lower_level_cost(work, item_costs, org_periods, orgs).join(amounts, "txn_id", "left")
    is_issue = F.col("accounting_class") == WIP_ISSUE
    issued = F.when(F.col("is_process"), F.abs("process_amount")).otherwise(F.col("discrete_amount"))
    completed = F.abs(F.col("quantity").cast("decimal(18,4)") * F.col("unit_cost").cast("decimal(19,8)"))
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(36,12)")
    sums = work.groupBy("batch_id", "org_id").agg(
        total(F.when(is_issue, issued)).alias("issued_value"), total(F.when(~is_issue, completed)).alias("completed_value"),
        F.to_date(F.min("txn_ts")).alias("started"))
    wide = lambda amount: amount.cast("decimal(38,12)")
    return sums.select("batch_id", "org_id", wide(F.col("issued_value")).alias("issued_value"),
                       wide(F.col("completed_value")).alias("completed_value"),
                       wide(F.col("issued_value") - F.col("completed_value")).alias("balance"), "started",
                       F.datediff(F.lit(as_of), "started").alias("age_days"))


OPEN_WIP_BALANCE_SQL = """
with m as (select m.*, t.accounting_class as cls from movements m
           join (select distinct on (type_id) * from txn_types) t using (type_id)
           where txn_ts < timestamp '2026-04-01' and batch_id is not null),
w as (select m.*, o.is_process from m left join orgs o using (org_id)
      where cls in ('WIP ISSUE', 'WIP COMP') and batch_id not in (select batch_id from m where cls = 'BATCH COMP')),
l as (select txn_id, abs(sum(amount) filter (costing_model = 'PROCESS' and valuation_type = 'STD' and line_type = 'INV'))
               as pa, sum(distinct abs(amount)) filter (costing_model = 'DISCRETE' and line_type <> '2') as da
      from (select distinct * from cost_lines) group by txn_id),
p as (select distinct org_id, period_id, start_date, end_date from org_periods where not is_adjustment),
wp as (select w.txn_id, min(p.period_id) as period_id from w join p on p.org_id = w.org_id and w.txn_ts >= p.start_date
         and w.txn_ts < p.end_date + interval 1 day group by w.txn_id having count(*) = 1),
pc as (select item_id, org_id, period_id, sum(item_cost) as c from (select distinct item_id, org_id, period_id,
         cost_class, item_cost from item_costs where cost_source = 'PROCESS_COMPONENT'
         and not coalesce(deleted, false) and cost_level = 1) group by all),
dc as (select item_id, org_id, sum(item_cost) as c from (select distinct item_id, org_id, cost_element,
         resource_code, rate, item_cost from item_costs where cost_source = 'FROZEN_DETAIL' and cost_level = 2)
       group by all),
v as (select w.batch_id, w.org_id, w.txn_ts,
             case when cls = 'WIP ISSUE' then case when is_process then l.pa else l.da end end as issued,
             case when cls = 'WIP COMP' then abs(quantity::decimal(18,4) * (case when is_process then pc.c
                                                 when not is_process then dc.c end)::decimal(19,8)) end as completed
      from w left join l using (txn_id) left join wp using (txn_id)
      left join pc on pc.item_id = w.item_id and pc.org_id = w.org_id and pc.period_id = wp.period_id
      left join dc on dc.item_id = w.item_id and dc.org_id = w.org_id)
select batch_id, org_id, coalesce(sum(issued), 0)::decimal(38,12) as issued_value,
       coalesce(sum(completed), 0)::decimal(38,12) as completed_value,
       coalesce(sum(issued), 0)::decimal(36,12) - coalesce(sum(completed), 0)::decimal(36,12) as balance,
       min(txn_ts)::date as started, (date '2026-03-31' - min(txn_ts)::date)::int as age_days
from v group by all
"""


def received_not_invoiced(po_shipments: DataFrame, as_of: dt.date = DEFAULT_DAY) -> DataFrame:
    """Goods received but not invoiced of each distribution at the end of ``as_of``; negative if it is the reverse.

    Receipts and invoices are lists within the distribution's row and are summed there,
    so nothing is shuffled. What has no date doesn't count.
    """
    after = F.lit(as_of + dt.timedelta(1)).cast("timestamp")
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda n, x: n + F.coalesce(x.cast("double"), F.lit(0.0)))
    receipts = F.filter("receipts", lambda r: r["txn_type"].isin("DELIVER", "CORRECT") & (r["txn_ts"] < after))
    invoices = F.filter(F.array_distinct("invoices"), lambda i: (
        (i["invoice_date"] < after) & ~F.coalesce(i["cancelled"], F.lit(False)) & ~F.coalesce(i["discarded"], F.lit(False))))
    factor = lambda i: F.coalesce(F.nullif(i["uom_factor"], F.lit(0)), F.lit(1))
    none = F.array().cast("array<double>")
    sums = po_shipments.select(
        "distribution_id", "po_num", "vendor_id", "unit_price", "rate",
        total(F.coalesce(F.transform(receipts, lambda r: r["quantity"].cast("double")), none)).alias("received"),
        total(F.coalesce(F.transform(invoices, lambda i: i["quantity"].cast("double") / factor(i)), none)).alias("invoiced"),
        F.to_date(F.array_max(F.transform(receipts, lambda r: r["txn_ts"]))).alias("last_receipt"))
    sums = sums.withColumn("open_quantity", F.col("received") - F.col("invoiced"))
    price = F.col("unit_price").cast("double") * F.coalesce(F.col("rate").cast("double"), F.lit(1.0))
    return sums.filter(F.abs("open_quantity") >= 0.00005).select(
        "distribution_id", "po_num", "vendor_id", "received", "invoiced", "open_quantity",
        (F.col("open_quantity") * price).alias("accrual"), "last_receipt")


RECEIVED_NOT_INVOICED_SQL = """
with r as (select distribution_id, sum(coalesce(r.quantity, 0)) as received, max(r.txn_ts)::date as last_receipt
           from (select distribution_id, unnest(receipts) as r from po_shipments)
           where r.txn_type in ('DELIVER', 'CORRECT') and r.txn_ts < timestamp '2026-04-01' group by all),
i as (select distribution_id, sum(coalesce(i.quantity, 0) / coalesce(nullif(i.uom_factor, 0), 1)) as invoiced
      from (select distinct distribution_id, i from (select distribution_id, unnest(invoices) as i from po_shipments))
      where i.invoice_date < timestamp '2026-04-01' and not coalesce(i.cancelled, false)
        and not coalesce(i.discarded, false) group by all),
s as (select p.*, coalesce(received, 0)::double as received, coalesce(invoiced, 0)::double as invoiced, last_receipt
      from po_shipments p left join r using (distribution_id) left join i using (distribution_id))
select distribution_id, po_num, vendor_id, received, invoiced, received - invoiced as open_quantity,
       (received - invoiced) * unit_price::double * coalesce(rate, 1)::double as accrual, last_receipt
from s where abs(received - invoiced) >= 0.00005
"""


def legacy_posting_reconciliation(stage: DataFrame, movements: DataFrame, code_lookups: DataFrame, orgs: DataFrame,
                                  org_items: DataFrame, txn_types: DataFrame) -> DataFrame:
    """Processed legacy movements against posted ones per org, item and month.

    Both sides lie under each other and are summed once: no row of either is lost, and a
    missing org or item equals another missing one.
    """
    processed = stage.filter(F.upper(F.trim("status_flag")) == "PROCESSED").withColumn("status_flag", F.lit("NEW"))
    legs = inventory.finalize_movements(inventory.expand_in_transit(
        inventory.with_org_codes(inventory.select_pending(processed), code_lookups)))
    numbers = (org_items.filter(F.col("org_id") == MASTER_ORG_ID).groupBy("item_id")
               .agg(F.min("item_number").alias("item_number")))
    posted = (movements.join(txn_types.select("type_id").distinct(), "type_id", "left_semi")
              .groupBy("org_id", "item_id", month_of("txn_ts").alias("month"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("quantity"))
              .join(orgs.select("org_id", "org_code"), "org_id", "left").join(numbers, "item_id", "left"))
    key = ["org_code", "item_number", "month"]
    sides = legs.select(F.col("leg_org").alias("org_code"), F.col("item_segment1").alias("item_number"),
                        month_of("transaction_date").alias("month"), F.lit(1).cast("bigint").alias("legacy_count"),
                        F.lit(0).cast("bigint").alias("posted_count"), F.col("leg_quantity").alias("legacy_quantity"),
                        F.lit(0).cast("decimal(18,4)").alias("posted_quantity"))
    sides = sides.unionByName(posted.select(
        *key, F.lit(0).cast("bigint").alias("legacy_count"), F.col("n").alias("posted_count"),
        F.lit(0).cast("decimal(18,4)").alias("legacy_quantity"), F.col("quantity").alias("posted_quantity")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(37,4)").alias(c)
    sums = sides.groupBy(*key).agg(F.sum("legacy_count").alias("legacy_count"), F.sum("posted_count").alias("posted_count"),
                                   total("legacy_quantity"), total("posted_quantity"))
    difference = F.col("posted_quantity") - F.col("legacy_quantity")
    result = (F.when(F.col("posted_count") == 0, F.lit("NOT_POSTED")).when(F.col("legacy_count") == 0, F.lit("NOT_IN_LEGACY"))
              .when(difference == 0, F.lit("MATCHED")).otherwise(F.lit("DIFFERENT")))
    return sums.select(*key, "legacy_count", "posted_count", F.col("legacy_quantity").cast("decimal(38,4)"),
                       F.col("posted_quantity").cast("decimal(38,4)"), difference.cast("decimal(38,4)").alias("difference"),
                       result.alias("result"))


LEGACY_POSTING_RECONCILIATION_SQL = """
with l as (select org_code, nullif(trim(m.item_segment1), '') as item_number,
                  date_trunc('month', m.transaction_date)::date as month, x.quantity
           from (""" + inventory.MOVEMENT_FINALIZE_SQL.replace("= 'NEW'", "= 'PROCESSED'") + """) x
           join movement_stage m using (source_header_id)),
i as (select item_id, min(item_number) as item_number from org_items where org_id = 122 group by all),
p as (select o.org_code, i.item_number, date_trunc('month', m.txn_ts)::date as month, m.quantity
      from movements m left join orgs o using (org_id) left join i using (item_id)
      where m.type_id in (select type_id from txn_types)),
s as (select org_code, item_number, month, 1 as l, 0 as p, quantity as lq, 0 as pq from l
      union all select org_code, item_number, month, 0, 1, 0, quantity from p),
g as (select org_code, item_number, month, sum(l)::bigint as legacy_count, sum(p)::bigint as posted_count,
             sum(lq)::decimal(38,4) as legacy_quantity, sum(pq)::decimal(38,4) as posted_quantity from s group by all)
select *, posted_quantity::decimal(30,4) - legacy_quantity::decimal(30,4) as difference,
       case when posted_count = 0 then 'NOT_POSTED' when legacy_count = 0 then 'NOT_IN_LEGACY'
            when posted_quantity = legacy_quantity then 'MATCHED' else 'DIFFERENT' end as result
from g
"""
