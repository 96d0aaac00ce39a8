"""The lasting cost table: all cost files of both costing models, merged by load date.

A file's load date is in its name. Each key keeps the days that brought it a cost, so a
run merges any number of days in one pass, and files that come late take the place of
their date instead of overwriting what came after them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators import costing
from stockwise.operators.resolve import with_period
from stockwise.sources.lasting import LastingTables

KEY = ["model", "item_id", "org_id", "period_id", "component"]
COSTS = ("model string, item_id bigint, org_id bigint, period_id bigint, component string, "
         "days array<struct<day:date, cost:decimal(38,8)>>")
FILES = "file_name string"


def load_date(file_name) -> F.Column:
    """Date in the name of a cost file such as ``inbound/cm/cm_20250131_1.csv``; null if there is no valid one."""
    return F.try_to_timestamp(F.regexp_extract(file_name, r"^inbound/(cm|opm)/\1_(\d{8})_[^/]*\.csv$", 2),
                              F.lit("yyyyMMdd")).cast("date")


def day_costs(feed_lines: DataFrame, orgs: DataFrame, org_items: DataFrame, org_periods: DataFrame) -> dict[str, DataFrame]:
    """Costs that the files bring per key and load date, their rejected rows and the rows of no cost shape."""
    discrete = costing.import_discrete_costs(feed_lines, orgs, org_items)
    process = costing.validate_process_costs(costing.process_feed(feed_lines), orgs, org_items)
    day = load_date(F.col("file_name")).alias("day")
    valid = process.filter("status = 'VALID'")
    in_period = with_period(valid.select("*", day).filter("material_cost is not null"), org_periods, "day")
    costs = discrete["details"].select(
        F.lit("DISCRETE").alias("model"), "item_id", "org_id", F.lit(None).cast("bigint").alias("period_id"),
        F.col("cost_element").alias("component"), day, F.col("item_cost").alias("cost"))
    costs = costs.unionByName(in_period.filter("period_id is not null").select(
        F.lit("PROCESS").alias("model"), "item_id", "org_id", "period_id", F.lit("RMW").alias("component"), "day",
        F.col("material_cost").cast("decimal(38,8)").alias("cost")))
    row = ["file_name", "line_no", "organization_code", "item_number"]
    return {
        "costs": costs.groupBy(*KEY, "day").agg(F.max("cost").alias("cost")),
        "rejects": discrete["rejects"].select(*row, "errors").unionByName(
            process.filter("status = 'ERROR'").select(*row, "errors")),
        "unprocessed": discrete["unprocessed"].select(*row).unionByName(
            valid.filter("material_cost is null").select(*row)),
    }


def merged_costs(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """The cost table with further costs per key and day; of one day's costs for a key the highest counts."""
    known = current.select(*KEY, F.inline("days"))
    return (known.unionByName(incoming).groupBy(*KEY, "day").agg(F.max("cost").alias("cost"))
            .groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("day", "cost"))).alias("days")))


def cost_history(costs: DataFrame) -> DataFrame:
    """Final cost of each key with its first and last load date and the number of days that changed it."""
    last, cost = F.element_at("days", -1), F.col("days.cost")
    before = F.slice(cost, 1, F.size(cost) - 1)
    changed = F.zip_with(F.slice(cost, 2, F.size(cost)), before, lambda new, old: (new != old).cast("int"))
    changes = F.aggregate(changed, F.lit(1), lambda n, one: n + one)
    return costs.select(*KEY, last["cost"].alias("cost"), F.element_at("days", 1)["day"].alias("first_loaded"),
                        last["day"].alias("last_loaded"), changes.alias("changes"))


def load_costs(spark: SparkSession, root: str, feed_lines: DataFrame, orgs: DataFrame, org_items: DataFrame,
               org_periods: DataFrame) -> DataFrame:
    """Load the cost files that the lasting tables in ``root`` don't know yet; returns the final costs.

    One version brings the costs, the rejected and unprocessed rows and the names of the
    files, so a file counts as loaded exactly when its costs do. A run without new files
    writes nothing. Files without a valid date in their name are left out.
    """
    store = LastingTables(spark, root)
    part = f"{store.version + 1:012d}"
    names = feed_lines.select("file_name").distinct().filter(load_date(F.col("file_name")).isNotNull())
    new = names.join(store.read("files", FILES), "file_name", "left_anti")
    if not new.isEmpty():
        found = day_costs(feed_lines.join(new, "file_name", "left_semi"), orgs, org_items, org_periods)
        store.commit({
            "costs": {"all": merged_costs(store.read("costs", COSTS), found["costs"])},
            "rejects": {part: found["rejects"]}, "unprocessed": {part: found["unprocessed"]}, "files": {part: new},
        })
    return cost_history(store.read("costs", COSTS))
