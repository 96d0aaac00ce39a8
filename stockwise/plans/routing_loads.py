"""The lasting operation table: all routing files, applied in the order of their load dates.

A file's load date is in its name. On each day operations and resources are created
first, then usage updates are applied to what is in the table. Creations and updates
are kept with their place in that order, so one pass over any number of days gives the
same routings as a loop over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.operators import routing
from stockwise.sources import feeds
from stockwise.sources.lasting import LastingTables

PLACE = "struct<day:date, file_name:string, line_no:int>"
RESOURCES = (f"oprn_no string, resources string, org_code string, is_primary boolean, usage decimal(18,8), "
             f"place {PLACE}")
UPDATES = f"item_number string, resources string, new_value decimal(18,8), place {PLACE}"
FILES = "file_name string"


def load_date(file_name) -> F.Column:
    """Date in the name of a routing file; null if there is no valid one."""
    pattern = r"^inbound/(oprn_create|oprn_update)/\1_(\d{8})_[^/]*\.csv$"
    return F.try_to_timestamp(F.regexp_extract(file_name, pattern, 2), F.lit("yyyyMMdd")).cast("date")


def place() -> F.Column:
    """A row's place in the order of loading."""
    return F.struct(load_date(F.col("file_name")).alias("day"), "file_name", F.col("line_no").cast("int").alias("line_no"))


def created_resources(known: DataFrame, created: DataFrame) -> DataFrame:
    """Resources that valid create rows (``oprn_no``, ``resources``, ``org_code``, ``usage``, ``place``) add.

    The first row of a new operation sets its org and its primary resource. A resource
    that the operation has already stays as it is.
    """
    first = created.groupBy("oprn_no", "resources").agg(
        F.min_by(F.struct("org_code", "usage"), "place").alias("row"), F.min("place").alias("place"))
    of_operation = Window.partitionBy("oprn_no")  # as many rows as the operation has resources
    first = first.withColumn("opening", F.min_by(F.struct("place", "row.org_code"), "place").over(of_operation))
    before = known.groupBy("oprn_no").agg(F.first("org_code").alias("known_org"))
    return (first.join(known.select("oprn_no", "resources"), ["oprn_no", "resources"], "left_anti")
            .join(before, "oprn_no", "left")
            .select("oprn_no", "resources", F.coalesce("known_org", "opening.org_code").alias("org_code"),
                    (F.col("known_org").isNull() & (F.col("place") == F.col("opening.place"))).alias("is_primary"),
                    F.col("row.usage").alias("usage"), "place"))


def routings(resources: DataFrame, updates: DataFrame) -> DataFrame:
    """Each resource with the last update that names it and an item number within its operation number.

    An update doesn't reach resources that were created on later days.
    """
    updates = updates.select(F.col("item_number").alias("fragment"), "resources", "new_value",
                             F.col("place").alias("updated_at"))
    keys = routing.with_contained_keys(
        resources.select("oprn_no", "resources", F.col("place.day").alias("created")), "oprn_no", updates.select("fragment"))
    last = (keys.join(updates, ["fragment", "resources"]).filter(F.col("updated_at.day") >= F.col("created"))
            .groupBy("oprn_no", "resources").agg(F.max_by("new_value", "updated_at").alias("new_value"),
                                                 F.max("updated_at.day").alias("updated")))
    return resources.join(last, ["oprn_no", "resources"], "left").select(
        "oprn_no", "resources", "org_code", "is_primary", F.coalesce("new_value", "usage").alias("usage"),
        F.col("place.day").alias("created"), "updated")


def load_routings(spark: SparkSession, root: str, feed_lines: DataFrame, orgs: DataFrame,
                  org_items: DataFrame) -> DataFrame:
    """Load the routing files that the lasting tables in ``root`` don't know yet; returns the final routings.

    Every row of the files is kept as processed, with its errors. A run without new files
    writes nothing. Files without a valid date in their name are left out.
    """
    store = LastingTables(spark, root)
    part = f"{store.version + 1:012d}"
    names = feed_lines.select("file_name").distinct().filter(load_date(F.col("file_name")).isNotNull())
    new = names.join(store.read("files", FILES), "file_name", "left_anti")
    if not new.isEmpty():
        parsed = feeds.parse_operation_feeds(feed_lines.join(new, "file_name", "left_semi"))
        found = routing.create_operations(parsed, orgs, org_items)
        created = found["resources"].join(orgs.select("org_id", "org_code"), "org_id").select(
            "oprn_no", "resources", "org_code", F.col("resource_usage").cast("decimal(18,8)").alias("usage"),
            place().alias("place"))
        updates = parsed.filter((F.col("feed") == "UPDATE") & F.col("new_value").isNotNull()
                                & F.col("resources").isNotNull() & F.col("item_number").isNotNull()).select(
            F.trim("item_number").alias("item_number"), "resources",
            F.col("new_value").cast("decimal(18,8)").alias("new_value"), place().alias("place"))
        store.commit({
            "resources": {part: created_resources(store.read("resources", RESOURCES), created)},
            "updates": {part: updates}, "rows": {part: found["rows"]}, "files": {part: new},
        })
    return routings(store.read("resources", RESOURCES), store.read("updates", UPDATES))
