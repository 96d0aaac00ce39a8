"""Item cost conversion between process (recipe) and discrete (standard) costing.

* validation of legacy cost feed rows against the item-org master
* import of discrete cost details and process cost components from the feeds
* cost copies between the two costing models
* a merge of incoming components into the current component snapshot
* run summaries and a cross-model comparison

Cost aggregates are computed per item (and class) first and only then joined
to their target orgs, so the copy fan-out is one row per item and target org.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.config import CONVERSION_COST_TYPE_ID, EXCLUDED_ORG_CODES, KNOWN_PROCESS_CLASSES
from stockwise.functions.columns import error_list, is_true, not_deleted
from stockwise.operators.resolve import (DISCRETE_UNIT_COST_SQL, PROCESS_UNIT_COST_SQL, discrete_unit_cost,
                                         period_containing, process_unit_cost)
from stockwise.sources.feeds import cost_feed_parse_sql, parse_cost_feed

ITEM_FLAGS = ("costing_enabled", "in_rollup", "inventory_asset", "process_costing", "recipe_enabled")

# Process class -> discrete cost element when copying process costs to discrete orgs.
PROCESS_TO_DISCRETE_ELEMENT = {"RMW": "Item", "RES_COST": "CON_RES", "MAT_OH": "MAT_OH", "RES_OH": "RES_OH",
                               "YIELD_RES": "YIELD_RES"}

BULK_CATEGORY = "%_Bulk_%"
DISCRETE_CATEGORY = "%Discrete_%"


def item_org_flags(org_items: DataFrame) -> DataFrame:
    """One row per org and item number (lowest item id) with the costing flags."""
    return (org_items.groupBy("org_id", "item_number")
            .agg(F.min_by(F.struct("item_id", *ITEM_FLAGS), "item_id").alias("__i"))
            .select("org_id", "item_number", "__i.*"))


def match_item_org(rows: DataFrame, orgs: DataFrame, org_items: DataFrame) -> DataFrame:
    """Adds org_id, item_id and the costing flags by exact org code and trimmed item number."""
    org_ids = orgs.select(F.col("org_code").alias("__oc"), "org_id")
    out = rows.join(org_ids, F.col("organization_code") == F.col("__oc"), "left").drop("__oc")
    flags = item_org_flags(org_items).withColumnRenamed("org_id", "__io").withColumnRenamed("item_number", "__in")
    return out.join(flags, (F.col("org_id") == F.col("__io")) & (F.trim("item_number") == F.col("__in")),
                    "left").drop("__io", "__in")


def validate_process_costs(rows: DataFrame, orgs: DataFrame, org_items: DataFrame) -> DataFrame:
    """Errors: NO_ITEM_ORG alone, else NOT_PROCESS_COSTED then NOT_RECIPE_ENABLED."""
    out = match_item_org(rows, orgs, org_items)
    errors = F.when(F.col("item_id").isNull(), F.array(F.lit("NO_ITEM_ORG"))).otherwise(error_list(
        (~is_true("process_costing"), "NOT_PROCESS_COSTED"),
        (~is_true("recipe_enabled"), "NOT_RECIPE_ENABLED")))
    return out.withColumn("errors", errors).withColumn(
        "status", F.when(F.size("errors") == 0, F.lit("VALID")).otherwise(F.lit("ERROR")))


def validate_discrete_costs(rows: DataFrame, orgs: DataFrame, org_items: DataFrame) -> DataFrame:
    """Errors: NO_ITEM_ORG alone, else NOT_COSTING_ENABLED, NOT_IN_ROLLUP, NOT_ASSET."""
    out = match_item_org(rows, orgs, org_items)
    errors = F.when(F.col("item_id").isNull(), F.array(F.lit("NO_ITEM_ORG"))).otherwise(error_list(
        (~is_true("costing_enabled"), "NOT_COSTING_ENABLED"),
        (~is_true("in_rollup"), "NOT_IN_ROLLUP"),
        (~is_true("inventory_asset"), "NOT_ASSET")))
    return out.withColumn("errors", errors).withColumn(
        "status", F.when(F.size("errors") == 0, F.lit("VALID")).otherwise(F.lit("ERROR")))


def discrete_feed(feed_lines: DataFrame) -> DataFrame:
    return parse_cost_feed(feed_lines).filter(F.col("model") == "DISCRETE")


def process_feed(feed_lines: DataFrame) -> DataFrame:
    return parse_cost_feed(feed_lines).filter(F.col("model") == "PROCESS")


def _present(c: str):
    return F.col(c).isNotNull()


def discrete_shapes(validated: DataFrame) -> DataFrame:
    """Adds ``details``: the cost-detail (element, cost) structs a row emits by shape."""
    m, p, r, o, y = (_present(c) for c in ("material_cost", "mat_cost_oh_pcnt", "resource_cost", "overhead",
                                           "yield_res_cost"))
    material = m & p & ~r & ~o & ~y
    resource = r & o & ~m & ~p
    yield_only = y & ~m & ~p & ~r & ~o

    def detail(name, cost):
        return F.struct(F.lit(name).alias("cost_element"), cost.cast("decimal(38,8)").alias("item_cost"))

    details = (F.when(material, F.array(
        detail("Item", F.col("material_cost")),
        detail("MAT_OH", F.col("material_cost") * F.col("mat_cost_oh_pcnt") / F.lit(100))))
        .when(resource, F.array(
            detail("CON_RES", F.col("resource_cost")),
            detail("RES_OH", F.col("resource_cost") * F.col("overhead"))))
        .when(yield_only, F.array(detail("YIELD_RES", F.col("yield_res_cost"))))
        .otherwise(F.array().cast("array<struct<cost_element:string,item_cost:decimal(38,8)>>")))
    return validated.withColumn("details", details)


def import_discrete_costs(feed_lines: DataFrame, orgs: DataFrame, org_items: DataFrame) -> dict[str, DataFrame]:
    """Cost-detail rows of valid discrete feed rows, plus rejects and unprocessed rows.

    A row is valid when its numbers parse and its item-org passes validation.
    """
    v = validate_discrete_costs(discrete_feed(feed_lines), orgs, org_items)
    v = v.withColumn("errors", F.when(~F.col("parse_ok"), F.array_union(F.array(F.lit("BAD_NUMBER")),
                                                                        F.col("errors"))).otherwise(F.col("errors")))
    v = v.withColumn("status", F.when(F.size("errors") == 0, F.lit("VALID")).otherwise(F.lit("ERROR")))
    shaped = discrete_shapes(v)
    valid = shaped.filter(F.col("status") == "VALID")
    details = valid.select("file_name", "line_no", "item_id", "org_id",
                           F.lit(CONVERSION_COST_TYPE_ID).cast("int").alias("cost_type_id"),
                           F.inline("details"))
    return {
        "validated": shaped,
        "details": details,
        "rejects": shaped.filter(F.col("status") == "ERROR"),
        "unprocessed": valid.filter(F.size("details") == 0),
    }


def import_process_costs(feed_lines: DataFrame, orgs: DataFrame, org_items: DataFrame, org_periods: DataFrame,
                         as_of: dt.date) -> dict[str, DataFrame]:
    """One RMW component (analysis DIR, level 0) per valid process feed row with a material cost."""
    v = validate_process_costs(process_feed(feed_lines), orgs, org_items)
    valid = v.filter(F.col("status") == "VALID")
    periods = period_containing(org_periods, as_of).withColumnRenamed("org_id", "__po")
    comps = (valid.filter(F.col("material_cost").isNotNull())
             .join(periods, F.col("org_id") == F.col("__po"))
             .select("file_name", "line_no", "item_id", "org_id", "period_id",
                     F.lit("RMW").alias("cost_class"), F.lit("DIR").alias("analysis_code"),
                     F.lit(0).cast("int").alias("cost_level"),
                     F.col("material_cost").cast("decimal(38,8)").alias("cost")))
    return {
        "validated": v,
        "components": comps,
        "rejects": v.filter(F.col("status") == "ERROR"),
        "unprocessed": valid.filter(F.col("material_cost").isNull()),
    }


def conversion_summary(feed_lines: DataFrame, orgs: DataFrame, org_items: DataFrame) -> DataFrame:
    """Per cost-feed file: total, valid, error and unprocessed (valid but nothing emitted) rows."""
    d = import_discrete_costs(feed_lines, orgs, org_items)["validated"].select(
        "file_name", "status", (F.size("details") == 0).alias("empty"))
    p = validate_process_costs(process_feed(feed_lines), orgs, org_items).select(
        "file_name", "status", F.col("material_cost").isNull().alias("empty"))
    rows = d.unionByName(p)
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "VALID").alias("valid"),
        F.count_if(F.col("status") == "ERROR").alias("errors"),
        F.count_if((F.col("status") == "VALID") & F.col("empty")).alias("unprocessed"),
    )


def number_within(df: DataFrame, group: str, order: str, bucket_size: int = 10000) -> DataFrame:
    """Adds ``seq`` = 1, 2, ... within each ``group`` in ``order`` (an integer).

    Rows are numbered inside buckets of ``bucket_size`` order values and offset
    by the row counts of earlier buckets, so a very large group is spread over
    many tasks instead of one window partition.
    """
    b = df.withColumn("__bucket", F.floor(F.col(order) / bucket_size))
    counts = b.groupBy(group, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(
        Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    inner = Window.partitionBy(group, "__bucket").orderBy(order)
    out = b.join(offsets.select(group, "__bucket", "__offset"), [group, "__bucket"])
    return out.withColumn("seq", (F.row_number().over(inner) + F.col("__offset")).cast("int")) \
        .drop("__bucket", "__offset")


def conversion_error_list(validated: DataFrame) -> DataFrame:
    """Numbered error list per file: org, item and message of each rejected row."""
    errors = (validated.filter(F.col("status") == "ERROR")
              .select("file_name", "line_no", "organization_code", "item_number",
                      F.array_join("errors", "; ").alias("message")))
    return number_within(errors, "file_name", "line_no")


def upsert_cost_components(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming components into the current snapshot on
    (item, org, period, class, level); incoming wins. Duplicates on either
    side collapse to their highest cost. ``action``: insert, update or keep.
    """
    key = ["item_id", "org_id", "period_id", "cost_class", "cost_level"]
    cur = current.groupBy(*key).agg(F.max("cost").alias("cur_cost"))
    inc = incoming.groupBy(*key).agg(F.max("cost").alias("inc_cost"))
    merged = cur.join(inc, key, "full_outer")
    action = (F.when(F.col("cur_cost").isNull() & F.col("inc_cost").isNotNull(), F.lit("insert"))
              .when(F.col("inc_cost").isNotNull(), F.lit("update")).otherwise(F.lit("keep")))
    return merged.select(*key, F.coalesce("inc_cost", "cur_cost").cast("decimal(38,8)").alias("cost"),
                         action.alias("action"))


def current_components(item_costs: DataFrame) -> DataFrame:
    """Undeleted process cost components as a snapshot (item, org, period, class, level, cost)."""
    return (item_costs.filter((F.col("cost_source") == "PROCESS_COMPONENT") & not_deleted())
            .select("item_id", "org_id", "period_id", "cost_class", F.col("cost_level").cast("int"),
                    F.col("item_cost").alias("cost")))


def _items_in_category(org_items: DataFrame, pattern: str) -> DataFrame:
    return org_items.filter(F.col("process_category").like(pattern)).select("item_id").distinct()


def copy_process_to_discrete(item_costs: DataFrame, orgs: DataFrame, org_items: DataFrame,
                             org_periods: DataFrame, as_of: dt.date,
                             excluded_orgs: tuple[str, ...] = EXCLUDED_ORG_CODES) -> DataFrame:
    """Bulk items' current process costs (max level 0 + min level 1 over all
    process orgs, per class) as discrete cost elements of every eligible
    discrete org holding the item."""
    proc_orgs = orgs.filter(F.col("is_process")).select("org_id")
    periods = period_containing(org_periods, as_of)
    comps = (item_costs.filter((F.col("cost_source") == "PROCESS_COMPONENT") & not_deleted())
             .join(proc_orgs, "org_id", "left_semi")
             .join(periods, ["org_id", "period_id"], "left_semi")
             .join(_items_in_category(org_items, BULK_CATEGORY), "item_id", "left_semi"))
    per_class = comps.groupBy("item_id", "cost_class").agg(
        (F.coalesce(F.max(F.when(F.col("cost_level") == 0, F.col("item_cost"))), F.lit(0))
         + F.coalesce(F.min(F.when(F.col("cost_level") == 1, F.col("item_cost"))), F.lit(0))).alias("item_cost"))
    mapping = F.create_map(*[x for kv in PROCESS_TO_DISCRETE_ELEMENT.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    per_elem = per_class.withColumn("cost_element", mapping[F.col("cost_class")]).filter(
        F.col("cost_element").isNotNull())
    targets = (org_items.filter(is_true("costing_enabled") & is_true("in_rollup") & is_true("inventory_asset"))
               .select("item_id", "org_id").distinct()
               .join((orgs.filter(~F.col("is_process") & ~F.col("org_code").isin(*excluded_orgs))
                           .select("org_id")), "org_id", "left_semi"))
    return per_elem.join(targets, "item_id").select(
        "item_id", "org_id", "cost_element", F.col("item_cost").cast("decimal(38,8)").alias("item_cost"))


def copy_discrete_total_to_process(item_costs: DataFrame, orgs: DataFrame, org_items: DataFrame,
                                   org_periods: DataFrame, as_of: dt.date) -> DataFrame:
    """Positive conversion-type total of discrete items as FG_MTL in process orgs
    that have an FG_MTL component or no component at all in the current period."""
    totals = (item_costs.filter((F.col("cost_source") == "ITEM_TOTAL")
                                & (F.col("cost_type_id") == CONVERSION_COST_TYPE_ID) & (F.col("item_cost") > 0))
              .join(_items_in_category(org_items, DISCRETE_CATEGORY), "item_id", "left_semi")
              .groupBy("item_id").agg(F.max("item_cost").alias("cost")))
    periods = period_containing(org_periods, as_of)
    targets = (org_items.filter(is_true("process_costing")).select("item_id", "org_id").distinct()
               .join(orgs.filter(F.col("is_process")).select("org_id"), "org_id", "left_semi")
               .join(periods, "org_id"))
    comps = (item_costs.filter((F.col("cost_source") == "PROCESS_COMPONENT") & not_deleted())
             .groupBy("item_id", "org_id", "period_id").agg(
                 F.count(F.lit(1)).alias("n_comp"),
                 F.count_if(F.col("cost_class") == "FG_MTL").alias("n_fg"),
                 F.count_if((F.col("cost_class") == "FG_MTL") & (F.col("cost_level") == 0)).alias("n_fg0")))
    out = (totals.join(targets, "item_id").join(comps, ["item_id", "org_id", "period_id"], "left")
           .filter(F.col("n_comp").isNull() | (F.col("n_fg") > 0)))
    return out.select("item_id", "org_id", "period_id", F.lit("FG_MTL").alias("cost_class"),
                      F.lit(0).cast("int").alias("cost_level"), F.col("cost").cast("decimal(38,8)").alias("cost"),
                      F.when(F.coalesce("n_fg0", F.lit(0)) > 0, F.lit("update")).otherwise(F.lit("insert"))
                      .alias("action"))


def discrete_element_class(element: str = "cost_element", resource: str = "resource_code"):
    """Process class of a discrete cost element and resource code."""
    e, r = F.col(element), F.col(resource)
    return (F.when((e == "Resource") & (r.isNull() | (r == "CON_RES")), F.lit("RES_COST"))
            .when((e == "Material") & (r.isNull() | (r == "Item")), F.lit("RMW"))
            .when((e == "Material Overhead") & r.isNull(), F.lit("MAT_OH"))
            .when((e == "Overhead") & (r.isNull() | (r == "RES_OH")), F.lit("RES_OH"))
            .otherwise(r))


def copy_discrete_elements_to_process(item_costs: DataFrame, orgs: DataFrame, org_items: DataFrame,
                                      org_periods: DataFrame, as_of: dt.date, org_id: int | None = None,
                                      item_id: int | None = None) -> DataFrame:
    """Discrete items' frozen elements (max level 1 + min level 2 over all
    source orgs, per element and resource) as process classes of every process
    org where the item is process-costed. Unknown classes are unprocessed."""
    details = (item_costs.filter((F.col("cost_source") == "FROZEN_DETAIL") & (F.col("item_cost") != 0))
               .join(_items_in_category(org_items, DISCRETE_CATEGORY), "item_id", "left_semi"))
    if item_id is not None:
        details = details.filter(F.col("item_id") == item_id)
    per_elem = details.groupBy("item_id", "cost_element", "resource_code").agg(
        (F.coalesce(F.max(F.when(F.col("cost_level") == 1, F.col("item_cost"))), F.lit(0))
         + F.coalesce(F.min(F.when(F.col("cost_level") == 2, F.col("item_cost"))), F.lit(0))).alias("c"))
    per_class = (per_elem.withColumn("cost_class", discrete_element_class())
                 .groupBy("item_id", "cost_class").agg(F.sum("c").alias("cost")))
    targets = (org_items.filter(is_true("process_costing")).select("item_id", "org_id").distinct()
               .join(orgs.filter(F.col("is_process")).select("org_id"), "org_id", "left_semi"))
    if org_id is not None:
        targets = targets.filter(F.col("org_id") == org_id)
    periods = period_containing(org_periods, as_of)
    out = per_class.join(targets, "item_id").join(periods, "org_id", "left")
    status = F.when(F.col("cost_class").isin(*KNOWN_PROCESS_CLASSES), F.lit("processed")).otherwise(
        F.lit("unprocessed"))
    return out.select("item_id", "org_id", "period_id", "cost_class",
                      F.col("cost").cast("decimal(38,8)").alias("cost"), status.alias("status"))


def item_cost_model_gap(item_costs: DataFrame, orgs: DataFrame, period_id: int) -> DataFrame:
    """Highest frozen discrete cost against highest process cost per item."""
    proc_flag = orgs.select("org_id", "is_process")
    d = (discrete_unit_cost(item_costs).join(proc_flag, "org_id").filter(~F.col("is_process"))
         .groupBy("item_id").agg(F.max("unit_cost").alias("discrete_cost")))
    p = (process_unit_cost(item_costs).filter(F.col("period_id") == period_id)
         .join(proc_flag, "org_id").filter(F.col("is_process"))
         .groupBy("item_id").agg(F.max("unit_cost").alias("process_cost")))
    return d.join(p, "item_id").select(
        "item_id", F.col("discrete_cost").cast("decimal(38,8)"), F.col("process_cost").cast("decimal(38,8)"),
        (F.col("discrete_cost").cast("decimal(30,8)") - F.col("process_cost").cast("decimal(30,8)"))
        .cast("decimal(38,8)").alias("gap"))


# ---------------------------------------------------------------------------
# Cross-check SQL (DuckDB)

_ITEM_FLAGS_SQL = """(select * from (select *, row_number() over (partition by org_id, item_number order by item_id) as rn
   from (select distinct item_id, org_id, item_number, costing_enabled, in_rollup, inventory_asset,
                process_costing, recipe_enabled from org_items)) where rn = 1)"""


def _validated_sql(model: str) -> str:
    if model == "DISCRETE":
        checks = ("list_filter([case when not coalesce(i.costing_enabled, false) then 'NOT_COSTING_ENABLED' end, "
                  "case when not coalesce(i.in_rollup, false) then 'NOT_IN_ROLLUP' end, "
                  "case when not coalesce(i.inventory_asset, false) then 'NOT_ASSET' end], lambda x: x is not null)")
    else:
        checks = ("list_filter([case when not coalesce(i.process_costing, false) then 'NOT_PROCESS_COSTED' end, "
                  "case when not coalesce(i.recipe_enabled, false) then 'NOT_RECIPE_ENABLED' end], lambda x: x is not null)")
    return f"""
select p.*, o.org_id, i.item_id,
       case when i.item_id is null then ['NO_ITEM_ORG'] else {checks} end as errors
from ({cost_feed_parse_sql()}) p
left join orgs o on o.org_code = p.organization_code
left join {_ITEM_FLAGS_SQL} i on i.org_id = o.org_id and i.item_number = trim(p.item_number)
where p.model = '{model}'
"""


def cost_validation_sql(model: str) -> str:
    return f"""
select file_name, line_no, case when len(errors) = 0 then 'VALID' else 'ERROR' end as status, errors
from ({_validated_sql(model)})
"""


def _discrete_shaped_sql() -> str:
    m, p, r, o, y = ("material_cost is not null", "mat_cost_oh_pcnt is not null", "resource_cost is not null",
                     "overhead is not null", "yield_res_cost is not null")
    nm, np_, nr, no, ny = (x.replace("is not null", "is null") for x in (m, p, r, o, y))
    return f"""
select *, parse_ok and len(errors) = 0 as valid,
  case when {m} and {p} and {nr} and {no} and {ny}
         then [{{'e': 'Item', 'c': cast(material_cost as decimal(38,8))}},
               {{'e': 'MAT_OH', 'c': cast(cast(material_cost as decimal(38,8)) * cast(mat_cost_oh_pcnt as decimal(38,8)) * 0.01 as decimal(38,8))}}]
       when {r} and {o} and {nm} and {np_}
         then [{{'e': 'CON_RES', 'c': cast(resource_cost as decimal(38,8))}},
               {{'e': 'RES_OH', 'c': cast(cast(resource_cost as decimal(38,8)) * cast(overhead as decimal(38,8)) as decimal(38,8))}}]
       when {y} and {nm} and {np_} and {nr} and {no} then [{{'e': 'YIELD_RES', 'c': cast(yield_res_cost as decimal(38,8))}}]
       else [] end as details
from ({_validated_sql('DISCRETE')})
"""


def discrete_cost_import_sql() -> str:
    return f"""
select file_name, line_no, item_id, org_id, 3 as cost_type_id, d.e as cost_element, d.c as item_cost
from (select *, unnest(details) as d from ({_discrete_shaped_sql()}) where valid)
"""


def _period_sql(as_of: dt.date) -> str:
    d = f"date '{as_of.isoformat()}'"
    return (f"(select distinct org_id, period_id from org_periods where not is_adjustment "
            f"and start_date <= {d} and end_date >= {d})")


def process_cost_import_sql(as_of: dt.date) -> str:
    return f"""
select v.file_name, v.line_no, v.item_id, v.org_id, p.period_id, 'RMW' as cost_class, 'DIR' as analysis_code,
       0 as cost_level, cast(v.material_cost as decimal(38,8)) as cost
from ({_validated_sql('PROCESS')}) v join {_period_sql(as_of)} p on p.org_id = v.org_id
where len(v.errors) = 0 and v.material_cost is not null
"""


def conversion_summary_sql() -> str:
    return f"""
with r as (select file_name, valid, len(details) = 0 as empty from ({_discrete_shaped_sql()})
           union all
           select file_name, len(errors) = 0, material_cost is null from ({_validated_sql('PROCESS')}))
select file_name, count(*) as total, count(*) filter (where valid) as valid,
       count(*) filter (where not valid) as errors, count(*) filter (where valid and empty) as unprocessed
from r group by file_name
"""


def cost_component_upsert_sql(as_of: dt.date) -> str:
    return f"""
with cur as (select item_id, org_id, period_id, cost_class, cost_level, max(item_cost) as c from item_costs
             where cost_source = 'PROCESS_COMPONENT' and not coalesce(deleted, false) group by all),
inc as (select item_id, org_id, period_id, cost_class, cost_level, max(cost) as c
        from ({process_cost_import_sql(as_of)}) group by all)
select coalesce(i.item_id, c.item_id) as item_id, coalesce(i.org_id, c.org_id) as org_id,
       coalesce(i.period_id, c.period_id) as period_id, coalesce(i.cost_class, c.cost_class) as cost_class,
       coalesce(i.cost_level, c.cost_level) as cost_level, cast(coalesce(i.c, c.c) as decimal(38,8)) as cost,
       case when c.c is null then 'insert' when i.c is not null then 'update' else 'keep' end as action
from cur c full outer join inc i on i.item_id = c.item_id and i.org_id = c.org_id and i.period_id = c.period_id
     and i.cost_class = c.cost_class and i.cost_level = c.cost_level
"""


def process_to_discrete_cost_copy_sql(as_of: dt.date) -> str:
    return f"""
with c as (select k.item_id, k.cost_class,
                  coalesce(max(case when k.cost_level = 0 then k.item_cost end), 0)
                  + coalesce(min(case when k.cost_level = 1 then k.item_cost end), 0) as cost
           from item_costs k join orgs o on o.org_id = k.org_id and o.is_process
           join {_period_sql(as_of)} p on p.org_id = k.org_id and p.period_id = k.period_id
           where k.cost_source = 'PROCESS_COMPONENT' and not coalesce(k.deleted, false)
             and k.item_id in (select item_id from org_items where process_category like '%\\_Bulk\\_%' escape '\\')
           group by k.item_id, k.cost_class),
e as (select item_id, case cost_class when 'RMW' then 'Item' when 'RES_COST' then 'CON_RES'
                      when 'MAT_OH' then 'MAT_OH' when 'RES_OH' then 'RES_OH' when 'YIELD_RES' then 'YIELD_RES' end
             as cost_element, cost from c),
t as (select distinct i.item_id, i.org_id from org_items i join orgs o on o.org_id = i.org_id
      where not o.is_process and o.org_code not in ('LEG', 'ZZZ') and i.costing_enabled and i.in_rollup
        and i.inventory_asset)
select e.item_id, t.org_id, e.cost_element, cast(e.cost as decimal(38,8)) as item_cost
from e join t on t.item_id = e.item_id where e.cost_element is not null
"""


def discrete_total_to_process_copy_sql(as_of: dt.date) -> str:
    return f"""
with tot as (select item_id, max(item_cost) as cost from item_costs
             where cost_source = 'ITEM_TOTAL' and cost_type_id = 3 and item_cost > 0
               and item_id in (select item_id from org_items where process_category like '%Discrete\\_%' escape '\\')
             group by item_id),
t as (select distinct i.item_id, i.org_id, p.period_id from org_items i
      join orgs o on o.org_id = i.org_id and o.is_process
      join {_period_sql(as_of)} p on p.org_id = i.org_id
      where i.process_costing),
c as (select item_id, org_id, period_id, count(*) as n,
             count(*) filter (where cost_class = 'FG_MTL') as nfg,
             count(*) filter (where cost_class = 'FG_MTL' and cost_level = 0) as nfg0
      from item_costs where cost_source = 'PROCESS_COMPONENT' and not coalesce(deleted, false) group by all)
select tot.item_id, t.org_id, t.period_id, 'FG_MTL' as cost_class, 0 as cost_level,
       cast(tot.cost as decimal(38,8)) as cost, case when coalesce(c.nfg0, 0) > 0 then 'update' else 'insert' end as action
from tot join t on t.item_id = tot.item_id
left join c on c.item_id = t.item_id and c.org_id = t.org_id and c.period_id = t.period_id
where c.n is null or c.nfg > 0
"""


def discrete_elements_to_process_copy_sql(as_of: dt.date) -> str:
    return f"""
with e as (select item_id, cost_element, resource_code,
                  coalesce(max(case when cost_level = 1 then item_cost end), 0)
                  + coalesce(min(case when cost_level = 2 then item_cost end), 0) as c
           from item_costs where cost_source = 'FROZEN_DETAIL' and item_cost <> 0
             and item_id in (select item_id from org_items where process_category like '%Discrete\\_%' escape '\\')
           group by all),
k as (select item_id, case
        when cost_element = 'Resource' and (resource_code is null or resource_code = 'CON_RES') then 'RES_COST'
        when cost_element = 'Material' and (resource_code is null or resource_code = 'Item') then 'RMW'
        when cost_element = 'Material Overhead' and resource_code is null then 'MAT_OH'
        when cost_element = 'Overhead' and (resource_code is null or resource_code = 'RES_OH') then 'RES_OH'
        else resource_code end as cost_class, c from e),
s as (select item_id, cost_class, sum(c) as cost from k group by all),
t as (select distinct i.item_id, i.org_id from org_items i join orgs o on o.org_id = i.org_id and o.is_process
      where i.process_costing)
select s.item_id, t.org_id, p.period_id, s.cost_class, cast(s.cost as decimal(38,8)) as cost,
       case when s.cost_class in ('RMW', 'MAT_OH', 'RES_COST', 'RES_OH', 'YIELD_RES', 'FG_MTL', 'PKG_MTL')
            then 'processed' else 'unprocessed' end as status
from s join t on t.item_id = s.item_id left join {_period_sql(as_of)} p on p.org_id = t.org_id
"""


def item_cost_model_gap_sql(period_sql: str) -> str:
    return f"""
with d as (select u.item_id, max(u.unit_cost) as c from ({DISCRETE_UNIT_COST_SQL}) u
           join orgs o on o.org_id = u.org_id and not o.is_process group by u.item_id),
p as (select u.item_id, max(u.unit_cost) as c from ({PROCESS_UNIT_COST_SQL}) u
      join orgs o on o.org_id = u.org_id and o.is_process where u.period_id = {period_sql} group by u.item_id)
select d.item_id, cast(d.c as decimal(38,8)) as discrete_cost, cast(p.c as decimal(38,8)) as process_cost,
       cast(d.c - p.c as decimal(38,8)) as gap
from d join p on p.item_id = d.item_id
"""
