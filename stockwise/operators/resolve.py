"""Shared resolvers: org attributes, accounting periods, unit costs, code
crosswalks and final journal accounts.

Each resolver turns what would be a per-row lookup into a set-based join.
Lookups against fixed-size masters (orgs, periods, code lookups) are
pre-aggregated to one row per key and broadcast, so the fact side never
shuffles for them. Cost resolvers pre-aggregate ``item_costs`` to one row per
item and org (and period), which is what the fact joins against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions.columns import not_deleted

# --------------------------------------------------------------------------
# Orgs


def org_dim(orgs: DataFrame) -> DataFrame:
    """One row per org with its costing model spelled out."""
    return orgs.select(
        "org_id", "org_code", "org_name", "is_process",
        F.when(F.col("is_process"), F.lit("PROCESS"))
        .when(~F.col("is_process"), F.lit("DISCRETE")).alias("costing_model"),
        "legal_entity_id", "operating_unit_id",
    )


def with_org(df: DataFrame, orgs: DataFrame, org_col: str = "org_id") -> DataFrame:
    """Left-join org code, name, costing model, legal entity and operating unit."""
    dim = org_dim(orgs).withColumnRenamed("org_id", "__org_id")
    return df.join(dim, F.col(org_col) == F.col("__org_id"), "left").drop("__org_id")


ORG_ENRICHMENT_SQL = """
select m.txn_id, m.org_id, o.org_code, o.org_name,
       case when o.is_process then 'PROCESS' when not o.is_process then 'DISCRETE' end as costing_model,
       o.legal_entity_id, o.operating_unit_id
from movements m left join orgs o on o.org_id = m.org_id
"""


def org_enrichment(movements: DataFrame, orgs: DataFrame) -> DataFrame:
    return with_org(movements.select("txn_id", "org_id"), orgs).select(
        "txn_id", "org_id", "org_code", "org_name", "costing_model", "legal_entity_id", "operating_unit_id")


# --------------------------------------------------------------------------
# Periods


def period_days(org_periods: DataFrame) -> DataFrame:
    """Per org and calendar day: the single covering non-adjustment period.

    The calendar is a fixed-size master, so exploding it to days stays small
    and lets facts find their period by an equi-join on (org_id, day) rather
    than a range join. ``match_count`` > 1 marks overlapping periods, whose
    period columns are then NULL.
    """
    periods = (org_periods.filter(~F.col("is_adjustment"))
               .dropDuplicates(["org_id", "period_id"]))
    days = periods.select(
        "org_id", "period_id", "period_code", "period_status",
        F.explode(F.sequence("start_date", "end_date")).alias("day"))
    return days.groupBy("org_id", "day").agg(
        F.count(F.lit(1)).cast("int").alias("match_count"),
        F.when(F.count(F.lit(1)) == 1, F.first("period_id")).alias("period_id"),
        F.when(F.count(F.lit(1)) == 1, F.first("period_code")).alias("period_code"),
        F.when(F.count(F.lit(1)) == 1, F.first("period_status")).alias("period_status"),
    )


def with_period(df: DataFrame, org_periods: DataFrame, ts_col: str, org_col: str = "org_id",
                prefix: str = "") -> DataFrame:
    """Left-join the org's period covering ``ts_col`` (start <= ts < end + 1 day)."""
    pd_ = period_days(org_periods).select(
        F.col("org_id").alias("__p_org"), F.col("day").alias("__p_day"),
        F.col("period_id").alias(prefix + "period_id"),
        F.col("period_code").alias(prefix + "period_code"),
        F.col("period_status").alias(prefix + "period_status"),
        F.col("match_count").alias(prefix + "period_matches"),
    )
    out = df.join(F.broadcast(pd_), (F.col(org_col) == F.col("__p_org"))
                  & (F.to_date(F.col(ts_col)) == F.col("__p_day")), "left")
    return out.drop("__p_org", "__p_day")


PERIOD_LOOKUP_SQL = """
with p as (select distinct org_id, period_id, period_code, period_status, start_date, end_date
           from org_periods where not is_adjustment),
m as (select m.txn_id, count(p.period_id) as n, min(p.period_id) as period_id,
             min(p.period_code) as period_code, min(p.period_status) as period_status
      from movements m left join p on p.org_id = m.org_id
           and m.txn_ts >= p.start_date and m.txn_ts < p.end_date + interval 1 day
      group by m.txn_id)
select txn_id, case when n = 1 then period_id end as period_id,
       case when n = 1 then period_code end as period_code,
       case when n = 1 then period_status end as period_status,
       cast(n as integer) as match_count
from m
"""


def period_lookup(movements: DataFrame, org_periods: DataFrame) -> DataFrame:
    out = with_period(movements.select("txn_id", "org_id", "txn_ts"), org_periods, "txn_ts")
    return out.select("txn_id", "period_id", "period_code", "period_status",
                      F.coalesce("period_matches", F.lit(0)).cast("int").alias("match_count"))


def period_containing(org_periods: DataFrame, as_of) -> DataFrame:
    """Per org, the non-adjustment period containing the date ``as_of``."""
    d = F.lit(as_of).cast("date")
    return (org_periods.filter(~F.col("is_adjustment") & (F.col("start_date") <= d) & (F.col("end_date") >= d))
            .dropDuplicates(["org_id", "period_id"])
            .select("org_id", "period_id"))


# --------------------------------------------------------------------------
# Unit costs


def discrete_unit_cost(item_costs: DataFrame, level: int | None = None) -> DataFrame:
    """Frozen unit cost per item and org: sum over distinct detail tuples."""
    rows = item_costs.filter(F.col("cost_source") == "FROZEN_DETAIL")
    if level is not None:
        rows = rows.filter(F.col("cost_level") == level)
    return (rows.select("item_id", "org_id", "cost_element", "resource_code", "rate", "item_cost")
            .distinct()
            .groupBy("item_id", "org_id")
            .agg(F.sum("item_cost").cast("decimal(38,8)").alias("unit_cost")))


DISCRETE_UNIT_COST_SQL = """
select item_id, org_id, cast(sum(item_cost) as decimal(38,8)) as unit_cost
from (select distinct item_id, org_id, cost_element, resource_code, rate, item_cost
      from item_costs where cost_source = 'FROZEN_DETAIL')
group by item_id, org_id
"""


def process_unit_cost(item_costs: DataFrame, level: int | None = None,
                      cost_class: str | None = None) -> DataFrame:
    """Process unit cost per item, org and period: sum over distinct (class, cost)."""
    rows = item_costs.filter((F.col("cost_source") == "PROCESS_COMPONENT") & not_deleted())
    if level is not None:
        rows = rows.filter(F.col("cost_level") == level)
    if cost_class is not None:
        rows = rows.filter(F.col("cost_class") == cost_class)
    return (rows.select("item_id", "org_id", "period_id", "cost_class", "item_cost")
            .distinct()
            .groupBy("item_id", "org_id", "period_id")
            .agg(F.sum("item_cost").cast("decimal(38,8)").alias("unit_cost")))


PROCESS_UNIT_COST_SQL = """
select item_id, org_id, period_id, cast(sum(item_cost) as decimal(38,8)) as unit_cost
from (select distinct item_id, org_id, period_id, cost_class, item_cost
      from item_costs where cost_source = 'PROCESS_COMPONENT' and not coalesce(deleted, false))
group by item_id, org_id, period_id
"""


def accounting_unit_cost(item_costs: DataFrame) -> DataFrame:
    """Process accounting cost per item, org and period: sum of distinct costs."""
    return (item_costs.filter((F.col("cost_source") == "ACCTG_COST") & not_deleted())
            .select("item_id", "org_id", "period_id", "item_cost")
            .distinct()
            .groupBy("item_id", "org_id", "period_id")
            .agg(F.sum("item_cost").cast("decimal(38,8)").alias("acctg_cost")))


def with_posting_cost(df: DataFrame, orgs: DataFrame, org_periods: DataFrame, item_costs: DataFrame,
                      ts_col: str, item_col: str = "item_id", org_col: str = "org_id",
                      out_col: str = "unit_cost") -> DataFrame:
    """Unit cost that gates posting: frozen cost (discrete) or accounting cost
    (process), NULL without exactly one covering period."""
    dim = orgs.select(F.col("org_id").alias("__c_org"), F.col("is_process").alias("__c_proc"))
    with_p = with_period(df, org_periods, ts_col, org_col=org_col, prefix="__c_")
    with_p = with_p.join(dim, F.col(org_col) == F.col("__c_org"), "left")
    disc = discrete_unit_cost(item_costs).select(
        F.col("item_id").alias("__d_item"), F.col("org_id").alias("__d_org"), F.col("unit_cost").alias("__d_cost"))
    proc = accounting_unit_cost(item_costs).select(
        F.col("item_id").alias("__a_item"), F.col("org_id").alias("__a_org"),
        F.col("period_id").alias("__a_period"), F.col("acctg_cost").alias("__a_cost"))
    out = (with_p
           .join(disc, (F.col(item_col) == F.col("__d_item")) & (F.col(org_col) == F.col("__d_org"))
                 & ~F.col("__c_proc"), "left")
           .join(proc, (F.col(item_col) == F.col("__a_item")) & (F.col(org_col) == F.col("__a_org"))
                 & (F.col("__c_period_id") == F.col("__a_period")) & F.col("__c_proc"), "left"))
    cost = F.when(F.col("__c_period_id").isNull(), F.lit(None)) \
        .when(F.col("__c_proc"), F.col("__a_cost")).when(~F.col("__c_proc"), F.col("__d_cost"))
    out = out.withColumn(out_col, cost.cast("decimal(38,8)"))
    own = ("__c_org", "__c_proc", "__c_period_id", "__c_period_code", "__c_period_status", "__c_period_matches",
           "__d_item", "__d_org", "__d_cost", "__a_item", "__a_org", "__a_period", "__a_cost")
    return out.drop(*own)


def posting_unit_cost(movements: DataFrame, orgs: DataFrame, org_periods: DataFrame,
                      item_costs: DataFrame) -> DataFrame:
    out = with_posting_cost(movements.select("txn_id", "item_id", "org_id", "txn_ts"),
                            orgs, org_periods, item_costs, "txn_ts")
    return out.select("txn_id", "unit_cost",
                      (F.col("unit_cost").isNotNull() & (F.col("unit_cost") != 0)).alias("cost_ok"))


POSTING_UNIT_COST_SQL = """
with p as (select distinct org_id, period_id, start_date, end_date from org_periods where not is_adjustment),
mp as (select m.txn_id, m.item_id, m.org_id, count(p.period_id) as n, min(p.period_id) as period_id
       from movements m left join p on p.org_id = m.org_id
            and m.txn_ts >= p.start_date and m.txn_ts < p.end_date + interval 1 day
       group by m.txn_id, m.item_id, m.org_id),
d as (""" + DISCRETE_UNIT_COST_SQL + """),
a as (select item_id, org_id, period_id, sum(item_cost) as c
      from (select distinct item_id, org_id, period_id, item_cost from item_costs
            where cost_source = 'ACCTG_COST' and not coalesce(deleted, false))
      group by all),
r as (select mp.txn_id,
        case when mp.n <> 1 then null when o.is_process then a.c when not o.is_process then d.unit_cost end as uc
      from mp left join orgs o on o.org_id = mp.org_id
      left join d on d.item_id = mp.item_id and d.org_id = mp.org_id
      left join a on a.item_id = mp.item_id and a.org_id = mp.org_id and a.period_id = mp.period_id)
select txn_id, cast(uc as decimal(38,8)) as unit_cost, coalesce(uc <> 0, false) as cost_ok from r
"""


# --------------------------------------------------------------------------
# Code crosswalk


def crosswalk_dim(code_lookups: DataFrame, lookup_type: str, ignore_case: bool,
                  value_col: str = "description") -> DataFrame:
    """Per lookup key: matching row count and the single value.

    A row matches a key when both its code and meaning equal the key (ignoring
    case if asked). The enabled flag and end date are deliberately not applied.
    """
    norm = (lambda c: F.upper(F.col(c))) if ignore_case else (lambda c: F.col(c))
    rows = code_lookups.filter((F.col("lookup_type") == lookup_type) & (norm("code") == norm("meaning")))
    return rows.groupBy(norm("code").alias("xw_key")).agg(
        F.count(F.lit(1)).cast("int").alias("xw_count"),
        F.when(F.count(F.lit(1)) == 1, F.first(value_col)).alias("xw_value"),
    )


def crosswalk(df: DataFrame, key: str | object, code_lookups: DataFrame, lookup_type: str,
              ignore_case: bool, out_col: str, count_col: str | None = None,
              value_col: str = "description") -> DataFrame:
    """Translate ``key`` through a code lookup; NULL unless exactly one match."""
    key_c = F.col(key) if isinstance(key, str) else key
    k = F.upper(key_c) if ignore_case else key_c
    dim = crosswalk_dim(code_lookups, lookup_type, ignore_case, value_col)
    out = df.join(F.broadcast(dim), k == F.col("xw_key"), "left")
    out = out.withColumn(out_col, F.col("xw_value"))
    if count_col:
        out = out.withColumn(count_col, F.coalesce(F.col("xw_count"), F.lit(0)).cast("int"))
    return out.drop("xw_key", "xw_count", "xw_value")


def code_crosswalk(movement_stage: DataFrame, code_lookups: DataFrame) -> DataFrame:
    stage = movement_stage.select("source_header_id", F.trim("as400_source_warehouse").alias("warehouse"))
    out = crosswalk(stage, "warehouse", code_lookups, "AS400_WAREHOUSE", True, "org_code", "match_count")
    return out.select("source_header_id", "warehouse", "org_code", "match_count")


CODE_CROSSWALK_SQL = """
with l as (select upper(code) as k, count(*) as n, min(description) as d
           from code_lookups where lookup_type = 'AS400_WAREHOUSE' and upper(code) = upper(meaning)
           group by upper(code))
select s.source_header_id, trim(s.as400_source_warehouse) as warehouse,
       case when l.n = 1 then l.d end as org_code, cast(coalesce(l.n, 0) as integer) as match_count
from movement_stage s left join l on l.k = upper(trim(s.as400_source_warehouse))
"""


# --------------------------------------------------------------------------
# Final journal account of subledger lines


def gl_account_lookup(cost_lines: DataFrame, account_class: str) -> DataFrame:
    """Final journal account per subledger line of one account class."""
    model = "PROCESS" if account_class == "IVA" else "DISCRETE"
    lines = cost_lines.filter((F.col("account_class") == account_class) & (F.col("costing_model") == model))
    final_acct = F.when(F.col("is_final"), F.col("account"))
    agg = lines.groupBy("line_id").agg(
        F.first("txn_id").alias("txn_id"),
        F.count_distinct(final_acct).alias("n_acct"),
        F.max(final_acct).alias("acct"),
    )
    return agg.select(
        "line_id", "txn_id",
        F.when(F.col("n_acct") == 1, F.col("acct")).alias("account"),
        (F.col("n_acct") > 1).alias("ambiguous"),
    )


def gl_account_lookup_sql(account_class: str) -> str:
    model = "PROCESS" if account_class == "IVA" else "DISCRETE"
    return f"""
select line_id, min(txn_id) as txn_id,
       case when count(distinct case when is_final then account end) = 1
            then max(case when is_final then account end) end as account,
       count(distinct case when is_final then account end) > 1 as ambiguous
from cost_lines where account_class = '{account_class}' and costing_model = '{model}'
group by line_id
"""
