"""Legacy movements posted day by day into lasting interface, archive and error tables.

A movement belongs to the day on which it was staged. A run takes all days that have
not been posted yet, in one pass, and publishes them in one version. The archive names
the folders of the interface table's latest days, so it is kept and dropped by whole
days without copying a row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.config import ARCHIVE_RETENTION_DAYS
from stockwise.operators.inventory import run_inventory_interface
from stockwise.sources.lasting import LastingTables

DAYS = "day date, received bigint, posted bigint, rejected bigint, legs bigint"


def staged_day() -> F.Column:
    return F.to_date(F.coalesce("creation_date", "transaction_date"))


def post_days(spark: SparkSession, root: str, stage: DataFrame, dims: dict[str, DataFrame],
              keep_days: int = ARCHIVE_RETENTION_DAYS) -> DataFrame:
    """Post the movements of all days that the lasting tables in ``root`` don't have yet.

    Every movement runs once, whatever its status. Days that were posted are left alone,
    so running them again changes nothing. Returns the control totals of each day.
    """
    store = LastingTables(spark, root)
    done = store.read("days", DAYS).select("day")
    new = stage.withColumn("day", staged_day()).join(F.broadcast(done), "day", "left_anti").withColumn("status_flag", F.lit("NEW"))
    if not new.isEmpty():
        run = run_inventory_interface(new, dims["code_lookups"], dims["orgs"], dims["org_items"],
                                      dims["txn_types"], dims["item_costs"], dims["org_periods"],
                                      request_id=store.version + 1, keep=("day",))
        interface = store.written("interface", run["postings"], "day")
        errors = store.written("errors", run["rejects"], "day")
        legs = run["postings"].groupBy("day").agg(F.count(F.lit(1)).alias("legs"))
        totals = (run["validated"].groupBy("day").agg(
            F.count(F.lit(1)).alias("received"), F.count_if(F.col("status") == "VALID").alias("posted"),
            F.count_if(F.col("status") == "ERROR").alias("rejected")).join(legs, "day", "left").fillna(0, ["legs"]))
        archive = dict.fromkeys(store.parts("archive")) | interface
        last = max([*archive, *errors, *store.parts("errors")])
        oldest = (dt.date.fromisoformat(last) - dt.timedelta(keep_days)).isoformat()
        kept = {day: folder if day >= oldest else None for day, folder in archive.items()
                if folder is not None or day < oldest}
        store.commit({"interface": interface, "errors": errors, "archive": kept,
                      "days": {f"{store.version + 1:012d}": totals}})
    return control_totals(store.read("days", DAYS), keep_days)


def control_totals(days: DataFrame, keep_days: int = ARCHIVE_RETENTION_DAYS) -> DataFrame:
    """Totals of every calendar day, with the archive's rows and all rejected movements after its run."""
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    counts = ["received", "posted", "rejected", "legs"]
    every = calendar.join(days, "day", "left").fillna(0, counts)
    by_day = Window.orderBy("day")  # one row for each day
    total = lambda c, since: F.sum(c).over(by_day.rowsBetween(since, 0))
    return every.select("day", *counts, total("legs", -keep_days).alias("archived"),
                        total("rejected", Window.unboundedPreceding).alias("rejected_so_far"))
