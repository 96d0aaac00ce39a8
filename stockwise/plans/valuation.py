"""On-hand inventory valuation at period cost.

On-hand layers are movements that still carry an ``onhand_quantity``. Each
layer is priced at the frozen cost (discrete orgs) or the period's process
cost (process orgs) and totalled at four levels in one ``rollup`` pass -
org/item/subinventory, org/item, org and a grand total - instead of four
separate aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.config import EXCLUDED_ORG_CODES
from stockwise.operators.resolve import discrete_unit_cost, process_unit_cost


def mapped_item_orgs(org_items: DataFrame, code_lookups: DataFrame) -> DataFrame:
    """Item-orgs whose catalog group has a CATALOG_SUBINV mapping (case-insensitive)."""
    groups = (code_lookups.filter(F.col("lookup_type") == "CATALOG_SUBINV")
              .select(F.upper("code").alias("cg")).distinct())
    return (org_items.select("item_id", "org_id", F.upper("catalog_group").alias("cg"))
            .join(groups, "cg", "left_semi")
            .select("item_id", "org_id").distinct())


def valued_layers(movements: DataFrame, orgs: DataFrame, org_items: DataFrame, item_costs: DataFrame,
                  code_lookups: DataFrame, period_id: int,
                  excluded_orgs: tuple[str, ...] = EXCLUDED_ORG_CODES) -> DataFrame:
    """Priced on-hand layers: org, item, subinventory, quantity, unit cost, value."""
    layers = movements.filter(F.col("onhand_quantity").isNotNull()).select(
        "org_id", "item_id", "subinventory", "onhand_quantity")
    org_dim = (orgs.filter(~F.col("org_code").isin(*excluded_orgs))
                    .select("org_id", "org_code", "org_name", "is_process"))
    layers = (layers.join(org_dim, "org_id")
              .filter(~F.col("subinventory").eqNullSafe("YIELD COMP"))
              .join(mapped_item_orgs(org_items, code_lookups), ["item_id", "org_id"], "left_semi"))
    disc = discrete_unit_cost(item_costs).withColumnRenamed("unit_cost", "d_cost")
    proc = (process_unit_cost(item_costs).filter(F.col("period_id") == period_id)
            .drop("period_id").withColumnRenamed("unit_cost", "p_cost"))
    priced = layers.join(disc, ["item_id", "org_id"], "left").join(proc, ["item_id", "org_id"], "left")
    unit_cost = F.coalesce(F.when(F.col("is_process"), F.col("p_cost")).otherwise(F.col("d_cost")),
                           F.lit(0)).cast("decimal(19,8)")
    return priced.select(
        "org_id", "org_code", "org_name", "item_id", "subinventory",
        F.col("onhand_quantity").cast("decimal(18,4)").alias("quantity"),
        unit_cost.alias("unit_cost"),
        (F.col("onhand_quantity").cast("decimal(18,4)") * unit_cost).alias("value"),
    )


def inventory_valuation(movements: DataFrame, orgs: DataFrame, org_items: DataFrame, item_costs: DataFrame,
                        code_lookups: DataFrame, period_id: int) -> DataFrame:
    """Quantity and value at four levels (3 org/item/sub, 2 org/item, 1 org, 4 total)."""
    v = valued_layers(movements, orgs, org_items, item_costs, code_lookups, period_id)
    agg = v.rollup("org_code", "item_id", "subinventory").agg(
        F.sum("quantity").cast("decimal(38,4)").alias("quantity"),
        F.sum("value").cast("decimal(38,12)").alias("value"),
        F.grouping_id().alias("gid"),
    )
    level = (F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2)
             .when(F.col("gid") == 3, 1).otherwise(4).cast("int"))
    return agg.select(level.alias("level"), "org_code", "item_id", "subinventory", "quantity", "value")


def inventory_valuation_sql(period_id: str) -> str:
    """Four unioned aggregates over priced layers, for cross-checking.

    ``period_id`` is a SQL scalar expression.
    """
    return f"""
with mapped as (select distinct i.item_id, i.org_id from org_items i
                join (select distinct upper(code) as cg from code_lookups where lookup_type = 'CATALOG_SUBINV') c
                  on c.cg = upper(i.catalog_group)),
d as (select item_id, org_id, sum(item_cost) as c from
        (select distinct item_id, org_id, cost_element, resource_code, rate, item_cost from item_costs
         where cost_source = 'FROZEN_DETAIL') group by all),
p as (select item_id, org_id, sum(item_cost) as c from
        (select distinct item_id, org_id, period_id, cost_class, item_cost from item_costs
         where cost_source = 'PROCESS_COMPONENT' and not coalesce(deleted, false) and period_id = {period_id})
        group by item_id, org_id),
l as (select o.org_code, m.item_id, m.subinventory, cast(m.onhand_quantity as decimal(18,4)) as q,
             cast(m.onhand_quantity as decimal(18,4)) *
             cast(coalesce(case when o.is_process then p.c else d.c end, 0) as decimal(19,8)) as v
      from movements m join orgs o on o.org_id = m.org_id
      left join d on d.item_id = m.item_id and d.org_id = m.org_id
      left join p on p.item_id = m.item_id and p.org_id = m.org_id
      where m.onhand_quantity is not null and o.org_code not in ('LEG', 'ZZZ')
        and m.subinventory is distinct from 'YIELD COMP'
        and exists (select 1 from mapped x where x.item_id = m.item_id and x.org_id = m.org_id))
select 3 as level, org_code, item_id, subinventory, cast(sum(q) as decimal(38,4)) as quantity,
       cast(sum(v) as decimal(38,12)) as value from l group by org_code, item_id, subinventory
union all
select 2, org_code, item_id, null, sum(q), sum(v) from l group by org_code, item_id
union all
select 1, org_code, null, null, sum(q), sum(v) from l group by org_code
union all
select 4, null, null, null, sum(q), sum(v) from l
"""


def inventory_valuation_flat(movements: DataFrame, orgs: DataFrame, org_items: DataFrame,
                             item_costs: DataFrame, code_lookups: DataFrame, period_id: int) -> DataFrame:
    """Level-3 valuation with 'code - name' org labels and 'number - description' item labels."""
    v = valued_layers(movements, orgs, org_items, item_costs, code_lookups, period_id)
    agg = v.groupBy("org_id", "org_code", "org_name", "item_id", "subinventory").agg(
        F.sum("quantity").cast("decimal(38,4)").alias("quantity"),
        F.max("unit_cost").cast("decimal(38,8)").alias("unit_cost"),
        F.sum("value").cast("decimal(38,12)").alias("value"),
    )
    items = org_items.dropDuplicates(["item_id", "org_id"]).select("item_id", "org_id", "item_number", "description")
    out = agg.join(items, ["item_id", "org_id"], "left")
    sep = F.lit(" - ")
    return out.select(
        F.concat(F.coalesce("org_code", F.lit("")), sep, F.coalesce("org_name", F.lit(""))).alias("org_label"),
        F.concat(F.coalesce("item_number", F.lit("")), sep, F.coalesce("description", F.lit(""))).alias("item_label"),
        "subinventory", "quantity", "unit_cost", "value",
    )


def inventory_valuation_flat_sql(period_id: str) -> str:
    base = inventory_valuation_sql(period_id)
    head, _ = base.split("select 3 as level")
    head = head.replace("select o.org_code, m.item_id", "select o.org_code, o.org_name, m.org_id, m.item_id")
    head = head.replace("cast(m.onhand_quantity as decimal(18,4)) as q,",
                        "cast(m.onhand_quantity as decimal(18,4)) as q, "
                        "cast(coalesce(case when o.is_process then p.c else d.c end, 0) as decimal(19,8)) as uc,")
    return head + """
, g as (select org_code, org_name, org_id, item_id, subinventory, sum(q) as q, max(uc) as uc, sum(v) as v
        from l group by all),
i as (select distinct item_id, org_id, item_number, description from org_items)
select coalesce(g.org_code, '') || ' - ' || coalesce(g.org_name, '') as org_label,
       coalesce(i.item_number, '') || ' - ' || coalesce(i.description, '') as item_label,
       g.subinventory, cast(g.q as decimal(38,4)) as quantity, cast(g.uc as decimal(38,8)) as unit_cost,
       cast(g.v as decimal(38,12)) as value
from g left join i on i.item_id = g.item_id and i.org_id = g.org_id
"""
