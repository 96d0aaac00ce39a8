"""Extracts, formatted exports and the movement archive.

Writers never overwrite: every run writes to a new path, and a job that must
"replace" a table writes a new version and switches a pointer to it last.
Ordered exports are range-partitioned by the sort key and written in
parallel; the part files, taken in name order, form the ordered file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from stockwise.config import ARCHIVE_RETENTION_DAYS

# Columns of the rejected-movement extract, status and message first.
STAGING_ERROR_COLUMNS = (
    "status_flag", "error_description", "source_header_id", "item_segment1", "transaction_quantity",
    "transaction_uom", "transaction_date", "reason_code", "transaction_code", "as400_source_warehouse",
)

# Columns of the interface extract in file order.
INTERFACE_ERROR_COLUMNS = (
    "error_explanation", "error_code", "transaction_interface_id", "source_code", "source_line_id",
    "source_header_id", "process_flag", "transaction_mode", "item_segment1", "organization_id",
    "transaction_quantity", "primary_quantity", "transaction_uom", "transaction_date", "subinventory_code",
    "transaction_type_id", "transaction_reference", "vendor_lot_number", "transfer_subinventory",
    "transfer_organization", "shipment_number", "lot_number", "batch_complete", "batch_size",
    "batch_completion_date", "producing_org",
    *[f"dsp_segment{i}" for i in range(1, 9)], *[f"dst_segment{i}" for i in range(1, 9)],
    "legacy_reason_code", "legacy_txn_type_code", "legacy_warehouse_snd", "legacy_warehouse_rcv",
    "legacy_pallet_num",
)

# Interface columns that have another name in the file.
INTERFACE_FILE_NAMES = {
    "org_id": "organization_id", "subinventory": "subinventory_code", "type_id": "transaction_type_id",
    "transfer_org": "transfer_organization", "legacy_reason": "legacy_reason_code",
    "legacy_type": "legacy_txn_type_code", "sending_warehouse": "legacy_warehouse_snd",
    "receiving_warehouse": "legacy_warehouse_rcv", "pallet": "legacy_pallet_num",
}


def as_text(df: DataFrame, col: str) -> Column:
    """Column as text: timestamps yyyy-MM-dd HH:mm:ss, decimals plain, NULL empty."""
    t = df.schema[col].dataType
    c = F.col(col)
    if isinstance(t, (TimestampType, TimestampNTZType)):
        s = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    elif isinstance(t, DateType):
        s = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(t, StringType):
        s = c
    else:
        s = c.cast("string")
    return F.coalesce(s, F.lit("")).alias(col)


def write_ordered_csv(df: DataFrame, path: str, order_by: list[str], columns: list[str],
                      quote_all: bool = False) -> str:
    """Write ``columns`` of ``df`` as one logical CSV ordered by ``order_by``.

    The header is the first row of a global sort, and part files carry no
    header of their own, so the parts concatenated in name order are a single
    ordered CSV with exactly one header line. The sort is range-partitioned,
    so the write stays parallel.
    """
    spark = df.sparkSession
    text_cols = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in columns]
    body = df.select(F.lit(1).alias("__part"), *[F.col(k).alias(f"__k{i}") for i, k in enumerate(order_by)],
                     *text_cols)
    header = spark.createDataFrame([tuple(columns)], ", ".join(f"`{c}` string" for c in columns)).select(
        F.lit(0).alias("__part"), *[F.lit(None).cast(df.schema[k].dataType).alias(f"__k{i}")
                                    for i, k in enumerate(order_by)], *columns)
    ordered = header.unionByName(body).orderBy("__part", *[f"__k{i}" for i in range(len(order_by))])
    (ordered.select(*columns).write.mode("errorifexists").option("header", False)
     .option("quoteAll", quote_all).option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def write_csv(df: DataFrame, path: str, quote_all: bool = False) -> str:
    """Write CSV parts with a header line; fails rather than overwrite."""
    (df.write.mode("errorifexists").option("header", True).option("quoteAll", quote_all)
     .option("emptyValue", "").option("nullValue", "").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def staging_error_extract(stage: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Rejected staged movements as text, status and message first, untrimmed.

    By default every stage column is exported; ``columns`` picks a layout.
    """
    rows = stage.filter(F.upper(F.trim("status_flag")) == "ERROR")
    if columns is None:
        first = ["status_flag", "error_description"]
        columns = tuple(first + [c for c in rows.columns if c not in first])
    return rows.select(*[as_text(rows, c) for c in columns])


STAGING_ERROR_EXTRACT_SQL = """
select coalesce(status_flag, '') as status_flag, coalesce(error_description, '') as error_description,
       cast(source_header_id as varchar) as source_header_id, coalesce(item_segment1, '') as item_segment1,
       coalesce(cast(transaction_quantity as varchar), '') as transaction_quantity,
       coalesce(transaction_uom, '') as transaction_uom,
       coalesce(strftime(transaction_date, '%Y-%m-%d %H:%M:%S'), '') as transaction_date,
       coalesce(reason_code, '') as reason_code, coalesce(transaction_code, '') as transaction_code,
       coalesce(as400_source_warehouse, '') as as400_source_warehouse
from movement_stage where upper(trim(status_flag)) = 'ERROR'
"""


def interface_error_extract(interface: DataFrame, after_request_id: int,
                            request_col: str = "request_id") -> DataFrame:
    """Interface rows of requests after the cut-off in the file's 47 columns, as text.

    There is deliberately no error predicate: the extract lists everything a
    request put into the interface so it can be reconciled line by line.
    Columns that only the importing system fills (error, interface id, primary
    quantity) are empty unless ``interface`` has them.
    """
    rows = interface.filter(F.col(request_col) > after_request_id).withColumnsRenamed(INTERFACE_FILE_NAMES)
    if "account_segments" in rows.columns:
        # the disposition and the distribution account are the same
        rows = rows.withColumns({f"{kind}_segment{i}": F.get("account_segments", F.lit(i - 1))
                                 for kind in ("dsp", "dst") for i in range(1, 9)})
    return rows.select(*[as_text(rows, c) if c in rows.columns else F.lit("").alias(c)
                         for c in INTERFACE_ERROR_COLUMNS])


def format_money(c: Column, decimals: int, symbol: str = "") -> Column:
    """Thousands separators and fixed decimals, half away from zero; -$1,234.50."""
    r = F.round(c.cast("decimal(38,10)"), decimals)
    body = F.format_number(F.abs(r), decimals)
    sign = F.when(r < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(c.isNull(), F.lit("")).otherwise(F.concat(sign, F.lit(symbol), body))


def format_day(c: Column) -> Column:
    """DD-Mon-YY, for example 05-Mar-25."""
    return F.coalesce(F.date_format(c, "dd-MMM-yy"), F.lit(""))


def export_report(df: DataFrame, formats: dict[str, tuple], order_by: list[str | Column]) -> DataFrame:
    """Format columns (``{"col": ("money", 2, "$") | ("number", 4) | ("day",) | ("text",) | ("raw",)}``)
    and order the rows. Columns not named are passed through as text; raw ones keep their type."""
    cols = []
    for name in df.columns:
        spec = formats.get(name, ("text",))
        c = F.col(name)
        if spec[0] == "money":
            cols.append(format_money(c, spec[1], spec[2] if len(spec) > 2 else "$").alias(name))
        elif spec[0] == "number":
            cols.append(format_money(c, spec[1]).alias(name))
        elif spec[0] == "day":
            cols.append(format_day(c).alias(name))
        elif spec[0] == "raw":
            cols.append(c)
        else:
            cols.append(as_text(df, name))
    keys = [F.col(k).asc_nulls_last() if isinstance(k, str) else k for k in order_by]
    return df.orderBy(*keys).select(*cols)


def movement_export(movements: DataFrame, keep_keys: bool = False) -> DataFrame:
    """Movements as a formatted report: id, day, quantity and quantity as money,
    ordered by time then id. ``keep_keys`` keeps the typed sort keys
    (``txn_ts``, ``txn_key``) for an ordered write."""
    base = movements.select("txn_id", "txn_ts", F.col("txn_id").alias("txn_key"),
                            F.col("txn_ts").alias("txn_date"), "quantity", F.col("quantity").alias("quantity_money"))
    formats = {"txn_date": ("day",), "quantity": ("number", 4), "quantity_money": ("money", 2, "$"),
               "txn_ts": ("raw",), "txn_key": ("raw",)}
    out = export_report(base, formats, ["txn_ts", "txn_id"])
    if keep_keys:
        return out.select("txn_ts", "txn_key", "txn_id", "txn_date", "quantity", "quantity_money")
    return out.select("txn_id", "txn_date", "quantity", "quantity_money")


REPORT_EXPORT_SQL = """
select cast(txn_id as varchar) as txn_id, coalesce(strftime(txn_ts, '%d-%b-%y'), '') as txn_date,
       case when quantity is null then '' else
         (case when round(quantity, 4) < 0 then '-' else '' end) || format('{:,.4f}', abs(round(quantity, 4))) end
         as quantity,
       case when quantity is null then '' else
         (case when round(quantity, 2) < 0 then '-' else '' end) || '$' || format('{:,.2f}', abs(round(quantity, 2)))
         end as quantity_money
from movements
"""


def archive_with_retention(archive: DataFrame, run: DataFrame, as_of: dt.date,
                           days: int = ARCHIVE_RETENTION_DAYS, date_col: str = "archived_date") -> DataFrame:
    """Archive rows at most ``days`` calendar days old, plus the current run."""
    kept = archive.filter(F.datediff(F.lit(as_of).cast("date"), F.col(date_col)) <= days)
    return kept.unionByName(run.withColumn(date_col, F.lit(as_of).cast("date")), allowMissingColumns=True)


def write_archive(df: DataFrame, path: str, date_col: str = "archived_date") -> str:
    """Write an archive version partitioned by archive date to a new path."""
    df.write.mode("errorifexists").partitionBy(date_col).parquet(path)
    return path


def stage_archive_retention(stage: DataFrame, as_of: dt.date, days: int = ARCHIVE_RETENTION_DAYS) -> DataFrame:
    """Archive of staged movements, dated by last update, kept to ``days`` days,
    plus the pending rows of the current run dated ``as_of``."""
    archive = stage.select("source_header_id", F.to_date("last_update_date").alias("archived_date"), "status_flag")
    run = stage.filter(F.upper(F.trim("status_flag")) == "NEW").select("source_header_id", "status_flag")
    return archive_with_retention(archive, run, as_of, days).select("source_header_id", "archived_date",
                                                                    "status_flag")


def archive_retention_sql(as_of: dt.date, days: int = ARCHIVE_RETENTION_DAYS) -> str:
    d = f"date '{as_of.isoformat()}'"
    return f"""
select source_header_id, cast(last_update_date as date) as archived_date, status_flag from movement_stage
where date_diff('day', cast(last_update_date as date), {d}) <= {days}
union all
select source_header_id, {d}, status_flag from movement_stage where upper(trim(status_flag)) = 'NEW'
"""
