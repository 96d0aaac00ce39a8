"""Loading the named input tables of one data folder.

Every table is one Parquet dataset ``<base>/<name>.parquet``. Tables are read
lazily; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "orgs", "org_periods", "code_lookups", "txn_types", "org_items", "item_costs",
    "movement_stage", "movements", "cost_lines", "feed_lines", "receipt_feed", "po_shipments",
    "dock_receipts", "receipt_import_errors", "item_categories",
)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


@dataclass
class Tables:
    """Lazy accessor: ``Tables(spark, base).movements`` reads the table."""

    spark: SparkSession
    base: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
