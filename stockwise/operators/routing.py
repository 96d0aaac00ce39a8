"""Routings and periods: operations from the legacy operation feeds, resource
usage updates, yield-loss usage recalculation and opening of periods.

Operation numbers embed item numbers (``OP-<item>-<n>``), and updates find
their operations by substring. Instead of a nested-loop ``LIKE`` join, each
operation number is exploded into its substrings of the lengths that item
numbers have, which turns containment into an equi-join on (substring,
resource) that Spark can hash-partition. The rows grow in proportion to the
length of an operation number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions.columns import error_list
from stockwise.operators.resolve import period_containing, process_unit_cost


def with_contained_keys(df: DataFrame, text_col: str, keys: DataFrame, out_col: str = "fragment") -> DataFrame:
    """One row for each distinct substring of ``text_col`` that is as long as one of the ``keys``, a table of one column."""
    lengths = [r[0] for r in keys.select(F.length(keys.columns[0])).distinct().collect() if r[0]]  # few numbers
    text = F.col(text_col)

    def of_length(n: int) -> Column:
        starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - n + 1))
        return F.coalesce(F.transform(starts, lambda s: F.substring(text, s, F.lit(n))), F.array().cast("array<string>"))

    found = F.flatten(F.array(*map(of_length, sorted(lengths)))) if lengths else F.array().cast("array<string>")
    return df.withColumn(out_col, F.explode(F.array_distinct(found)))


def operations(parsed: DataFrame) -> DataFrame:
    """Distinct (oprn_no, resources) of create rows, with the usage of the first row."""
    create = parsed.filter((F.col("feed") == "CREATE") & F.col("oprn_no").isNotNull())
    return create.groupBy("oprn_no", "resources").agg(
        F.min_by("resource_usage", F.struct("file_name", "line_no")).alias("old_usage"))


def update_resource_usage(parsed: DataFrame) -> DataFrame:
    """Usage of every operation, replaced by the latest update whose item number
    the operation number contains (same resource)."""
    ops = operations(parsed)
    upd = (parsed.filter((F.col("feed") == "UPDATE") & F.trim("item_number").isNotNull()
                         & F.col("resources").isNotNull())
           .select(F.trim("item_number").alias("u_frag"), F.col("resources").alias("u_res"),
                   "new_value", "file_name", "line_no"))
    keys = with_contained_keys(ops.select("oprn_no", "resources"), "oprn_no", upd.select("u_frag"))
    hits = keys.join(upd, (F.col("fragment") == F.col("u_frag")) & (F.col("resources") == F.col("u_res"))) \
        .select("oprn_no", "resources", "new_value", "file_name", "line_no").distinct()
    best = hits.groupBy("oprn_no", "resources").agg(
        F.max_by("new_value", F.struct("file_name", "line_no")).alias("new_usage"))
    out = ops.join(best, ["oprn_no", "resources"], "left")
    return out.select("oprn_no", "resources",
                      F.when(F.col("new_usage").isNotNull() | F.col("oprn_no").isNull(), F.col("new_usage"))
                      .otherwise(F.col("old_usage")).cast("decimal(18,8)").alias("usage"),
                      F.col("new_usage").isNotNull().alias("updated"))


def resource_usage_update_sql(parsed_sql: str) -> str:
    return f"""
with p as ({parsed_sql}),
o as (select oprn_no, resources, arg_min(resource_usage, (file_name, line_no)) as old_usage
      from p where feed = 'CREATE' and oprn_no is not null group by all),
u as (select trim(item_number) as item, resources, new_value, file_name, line_no
      from p where feed = 'UPDATE' and trim(item_number) is not null and resources is not null),
h as (select o.oprn_no, o.resources, arg_max(u.new_value, (u.file_name, u.line_no)) as nv, count(*) as n
      from o join u on u.resources = o.resources and contains(o.oprn_no, u.item) group by all)
select o.oprn_no, o.resources, cast(case when h.n > 0 then h.nv else o.old_usage end as decimal(18,8)) as usage,
       coalesce(h.n > 0, false) as updated
from o left join h on h.oprn_no = o.oprn_no and h.resources = o.resources
"""


def recalculate_yield_usage(parsed: DataFrame, orgs: DataFrame, org_items: DataFrame, item_costs: DataFrame,
                            code_lookups: DataFrame, org_periods: DataFrame, as_of: dt.date,
                            resource: str = "YIELD_RES") -> DataFrame:
    """Yield-loss usage = round(rate * current RMW lower-level cost, 5) per operation.

    The item is the process-categorised item of the operation's org whose
    number the operation number contains; several give AMBIGUOUS, none
    NO_ITEM, and an item whose category has no yield rate NO_RATE.
    """
    ops = (parsed.filter((F.col("feed") == "CREATE") & F.col("oprn_no").isNotNull()
                         & (F.col("resources") == resource))
           .select("oprn_no", F.col("organization_code").alias("org_code")).distinct())
    ops = ops.join(orgs.select(F.col("org_code"), "org_id"), "org_code", "left")
    items = (org_items.filter(F.col("process_category").isNotNull())
             .select(F.col("org_id").alias("i_org"), F.col("item_number").alias("i_frag"), "item_id",
                     "process_category").distinct())
    keys = with_contained_keys(ops.select("oprn_no", "org_code", "org_id"), "oprn_no", items.select("i_frag"))
    hits = keys.join(items, (F.col("fragment") == F.col("i_frag")) & (F.col("org_id") == F.col("i_org"))) \
        .select("oprn_no", "org_code", "item_id", "process_category").distinct()
    per_op = hits.groupBy("oprn_no", "org_code").agg(
        F.count_distinct("item_id").alias("n_items"),
        F.min_by(F.struct("item_id", "process_category"), "item_id").alias("item"))
    rates = (code_lookups.filter(F.col("lookup_type") == "YIELD_RATE")
             .groupBy(F.col("code").alias("process_category"))
             .agg(F.min(F.col("tag").try_cast("decimal(18,8)")).alias("rate")))
    periods = period_containing(org_periods, as_of)
    cost = (process_unit_cost(item_costs, level=1, cost_class="RMW").join(periods, ["org_id", "period_id"])
            .select("item_id", "org_id", F.col("unit_cost").alias("rmw_cost")))
    out = (ops.join(per_op, ["oprn_no", "org_code"], "left")
           .withColumn("item_id", F.when(F.col("n_items") == 1, F.col("item.item_id")))
           .withColumn("process_category", F.when(F.col("n_items") == 1, F.col("item.process_category")))
           .join(rates, "process_category", "left")
           .join(cost, ["item_id", "org_id"], "left"))
    usage = F.round(F.col("rate").cast("decimal(18,8)") * F.coalesce(F.col("rmw_cost"), F.lit(0)).cast("decimal(20,8)"), 5)
    status = (F.when(F.col("n_items") > 1, F.lit("AMBIGUOUS"))
              .when(F.col("item_id").isNull(), F.lit("NO_ITEM"))
              .when(F.col("rate").isNull(), F.lit("NO_RATE")).otherwise(F.lit("OK")))
    return out.select("oprn_no", "org_code", "item_id",
                      F.when(status == "OK", usage).cast("decimal(18,5)").alias("usage"), status.alias("status"))


def yield_usage_recalc_sql(parsed_sql: str, as_of: dt.date) -> str:
    d = f"date '{as_of.isoformat()}'"
    return f"""
with p as ({parsed_sql}),
o as (select distinct oprn_no, organization_code as org_code from p
      where feed = 'CREATE' and oprn_no is not null and resources = 'YIELD_RES'),
oo as (select o.*, g.org_id from o left join orgs g on g.org_code = o.org_code),
i as (select distinct org_id, item_number, item_id, process_category from org_items where process_category is not null),
h as (select oo.oprn_no, oo.org_code, count(distinct i.item_id) as n, min(i.item_id) as item_id,
             arg_min(i.process_category, i.item_id) as cat
      from oo join i on i.org_id = oo.org_id and contains(oo.oprn_no, i.item_number) group by all),
r as (select code, min(try_cast(tag as decimal(18,8))) as rate from code_lookups where lookup_type = 'YIELD_RATE'
      group by code),
pr as (select distinct org_id, period_id from org_periods where not is_adjustment and start_date <= {d}
       and end_date >= {d}),
c as (select u.item_id, u.org_id, sum(u.item_cost) as c from (select distinct item_id, org_id, period_id, cost_class,
        item_cost from item_costs where cost_source = 'PROCESS_COMPONENT' and not coalesce(deleted, false)
        and cost_level = 1 and cost_class = 'RMW') u join pr on pr.org_id = u.org_id and pr.period_id = u.period_id
      group by all),
x as (select oo.oprn_no, oo.org_code, h.n, case when h.n = 1 then h.item_id end as item_id, r.rate,
             coalesce(c.c, 0) as cost
      from oo left join h on h.oprn_no = oo.oprn_no and h.org_code is not distinct from oo.org_code
      left join r on r.code = case when h.n = 1 then h.cat end
      left join c on c.item_id = h.item_id and h.n = 1 and c.org_id = oo.org_id)
select oprn_no, org_code, item_id,
       case when coalesce(n, 0) = 1 and rate is not null
            then cast(round(cast(rate as decimal(18,8)) * cast(cost as decimal(20,8)), 5) as decimal(18,5)) end
         as usage,
       case when n > 1 then 'AMBIGUOUS' when item_id is null then 'NO_ITEM' when rate is null then 'NO_RATE'
            else 'OK' end as status
from x
"""


def open_periods(org_periods: DataFrame, orgs: DataFrame) -> DataFrame:
    """Future periods of process orgs open once the latest scheduled close + 1
    day reaches their start. Returns status before and after per org period."""
    periods = org_periods.dropDuplicates(["org_id", "period_id"]).join(
        orgs.filter(F.col("is_process")).select("org_id"), "org_id", "left_semi")
    st = F.upper(F.col("period_status"))
    last = periods.filter(st == "CLOSED").groupBy("org_id").agg(F.max("schedule_close_date").alias("last_close"))
    out = periods.join(last, "org_id", "left")
    opens = (st == "FUTURE") & ~F.col("is_adjustment") & (F.date_add("last_close", 1) >= F.col("start_date"))
    norm = (F.when(st == "OPEN", F.lit("Open")).when(st == "CLOSED", F.lit("Closed"))
            .when(st == "FUTURE", F.lit("Future")).otherwise(F.col("period_status")))
    return out.select("org_id", "period_id", "period_code", F.col("period_status").alias("status_before"),
                      F.when(F.coalesce(opens, F.lit(False)), F.lit("Open")).otherwise(norm).alias("status_after"))


PERIOD_OPENING_SQL = """
with p as (select distinct on (org_id, period_id) * from org_periods
           where org_id in (select org_id from orgs where is_process)),
l as (select org_id, max(schedule_close_date) as lc from p where upper(period_status) = 'CLOSED' group by org_id)
select p.org_id, p.period_id, p.period_code, p.period_status as status_before,
       case when upper(p.period_status) = 'FUTURE' and not p.is_adjustment and l.lc + interval 1 day >= p.start_date
              then 'Open'
            when upper(p.period_status) = 'OPEN' then 'Open' when upper(p.period_status) = 'CLOSED' then 'Closed'
            when upper(p.period_status) = 'FUTURE' then 'Future' else p.period_status end as status_after
from p left join l on l.org_id = p.org_id
"""


OPERATION_ERRORS = ("NO_OPERATION", "UNKNOWN_ORG", "UNKNOWN_ITEM", "NO_RESOURCE")


def create_operations(parsed: DataFrame, orgs: DataFrame, org_items: DataFrame,
                      existing: DataFrame | None = None) -> dict[str, DataFrame]:
    """Operations from create rows: the first valid row of a new operation
    creates it (status 700) with its primary resource, later valid rows add
    secondary resources. Every row is marked processed with its errors.

    ``existing`` optionally lists operation numbers already present; rows for
    those only add resources.
    """
    rows = parsed.filter(F.col("feed") == "CREATE")
    rows = rows.join(orgs.select(F.col("org_code").alias("organization_code"), "org_id"),
                     "organization_code", "left")
    uoms = org_items.groupBy(F.col("org_id").alias("__o"), F.col("item_number").alias("__n")).agg(
        F.min("primary_uom").alias("item_uom"))
    rows = rows.join(uoms, (F.col("org_id") == F.col("__o")) & (F.trim("item_number") == F.col("__n")), "left") \
        .drop("__o", "__n")
    errors = error_list(
        (F.col("oprn_no").isNull(), "NO_OPERATION"),
        (F.col("org_id").isNull(), "UNKNOWN_ORG"),
        (F.col("org_id").isNotNull() & F.col("item_uom").isNull(), "UNKNOWN_ITEM"),
        (F.col("resources").isNull(), "NO_RESOURCE"))
    rows = rows.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)
    first = Window.partitionBy("oprn_no", "org_id").orderBy("file_name", "line_no")
    valid = rows.filter("valid").withColumn("seq", F.row_number().over(first))
    if existing is not None:
        valid = valid.join(existing.select("oprn_no").distinct().withColumn("__exists", F.lit(True)), "oprn_no",
                           "left")
    else:
        valid = valid.withColumn("__exists", F.lit(None).cast("boolean"))
    creates_op = (F.col("seq") == 1) & F.col("__exists").isNull()
    ops = valid.filter(creates_op).select(
        "oprn_no", "org_id", "oprn_desc", "effective_start_date", "activity", "process_qty",
        F.col("item_uom").alias("process_uom"), F.col("version"), F.col("status"),
        F.col("resources").alias("primary_resource"))
    resources = valid.select("file_name", "line_no", "oprn_no", "org_id", "resources", "resource_usage", "seq",
                             F.when(creates_op, F.lit("PRIMARY")).otherwise(F.lit("SECONDARY")).alias("role"))
    marked = rows.select("file_name", "line_no", "oprn_no", "org_id", "resources",
                         F.lit("PROCESSED").alias("row_status"), "errors", "valid")
    return {"operations": ops, "resources": resources, "rows": marked}
