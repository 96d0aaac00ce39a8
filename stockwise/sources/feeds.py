"""Legacy CSV feeds: cost files, on-hand balances and routing operations.

Feeds arrive as raw lines (``file_name``, ``line_no``, ``line_text``). A file's
first line is its header; later copies of the header and blank lines are not
data. Fields are split JVM-side (``stockwise.functions.csv``) into a declared
all-string schema and typed with explicit, failure-tolerant casts, so a bad
value becomes a row error instead of a failed job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stockwise.functions.csv import PLAIN_NUMBER, clean_fields, plain_cast, plain_ok, raw_fields

# Feed kinds by folder, with their declared field names in file order.
COST_DISCRETE_FIELDS = ("as400_number", "item_status", "item_number", "organization_code", "ora_category",
                        "material_cost", "mat_cost_oh_pcnt", "resource_cost", "overhead", "yield_res_cost")
COST_PROCESS_FIELDS = ("as400_number", "item_status", "item_number", "organization_code", "ora_category",
                       "material_cost", "mat_cost_oh_pcnt", "resource_cost", "res_cost_oh")
ONHAND_FIELDS = (
    "transaction_uom", "transaction_date", "source_code", "source_line_id", "source_header_id", "process_flag",
    "transaction_mode", "lock_flag", "last_update_date", "last_updated_by", "creation_date", "created_by",
    "item_segment1", "subinventory_code", "organization_id", "transaction_quantity", "primary_quantity",
    "transaction_type_id", "dst_segment1", "dst_segment2", "dst_segment3", "dst_segment4", "dst_segment5",
    "dst_segment6", "dst_segment7", "dst_segment8", "transaction_interface_id", "attribute1",
)
OPRN_CREATE_FIELDS = ("oprn_no", "oprn_desc", "item_number", "effective_start_date", "organization_code",
                      "activity", "resources", "process_qty", "resource_usage")
OPRN_UPDATE_FIELDS = ("item_number", "resources", "new_value")

FEED_KINDS = {
    "cm": COST_DISCRETE_FIELDS,
    "opm": COST_PROCESS_FIELDS,
    "onhand": ONHAND_FIELDS,
    "oprn_create": OPRN_CREATE_FIELDS,
    "oprn_update": OPRN_UPDATE_FIELDS,
}

# Fields each feed kind declares numeric; a non-empty value there must be a
# plain dot-decimal number.
NUMERIC_FIELDS = {
    "cm": ("as400_number", "material_cost", "mat_cost_oh_pcnt", "resource_cost", "overhead", "yield_res_cost"),
    "opm": ("as400_number", "material_cost", "mat_cost_oh_pcnt", "resource_cost", "res_cost_oh"),
    "onhand": ("source_line_id", "source_header_id", "process_flag", "transaction_mode", "lock_flag",
               "last_updated_by", "created_by", "organization_id", "transaction_quantity", "primary_quantity",
               "transaction_type_id", "transaction_interface_id"),
    "oprn_create": ("process_qty", "resource_usage"),
    "oprn_update": ("new_value",),
}

COST_NUMERIC = ("material_cost", "mat_cost_oh_pcnt", "resource_cost", "overhead", "yield_res_cost", "res_cost_oh")


def all_string_schema(fields: tuple[str, ...]) -> StructType:
    return StructType([StructField(f, StringType()) for f in fields])


def kind_of(file_name: Column) -> Column:
    """Feed kind from the folder: inbound/<kind>/..."""
    return F.regexp_extract(file_name, r"^inbound/([^/]+)/", 1)


def header_lines(feed_lines: DataFrame) -> DataFrame:
    """(file_name, header_text): the first line of each file."""
    return feed_lines.filter(F.col("line_no") == 1).select(
        "file_name", F.trim("line_text").alias("header_text")).dropDuplicates(["file_name"])


def data_lines(feed_lines: DataFrame, prefix: str | None = None, headers: DataFrame | None = None) -> DataFrame:
    """Data lines of the feed files (headers, repeated headers and blanks removed).

    Adds ``header_text``. Copies of the same (file, line) collapse to one line.
    ``headers`` supplies file headers seen earlier (incremental loads);
    by default they are taken from the lines themselves.
    """
    lines = feed_lines
    if prefix is not None:
        lines = lines.filter(F.col("file_name").startswith(prefix))
    lines = lines.dropDuplicates(["file_name", "line_no"])
    if headers is None:
        headers = header_lines(lines)
    headers = headers.select(F.col("file_name").alias("__hf"), "header_text")
    out = lines.join(headers, F.col("file_name") == F.col("__hf"), "left").drop("__hf")
    return out.filter((F.col("line_no") != 1) & (F.trim("line_text") != "")
                      & ~F.trim("line_text").eqNullSafe(F.col("header_text")))


def split_to_schema(lines: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Cleaned string fields of the declared all-string schema (missing trailing fields are NULL)."""
    arr = clean_fields(F.col("line_text"))
    schema = all_string_schema(fields)
    return lines.withColumn("__f", arr).select(
        "*", *[F.get(F.col("__f"), i).cast(schema[i].dataType).alias(f) for i, f in enumerate(fields)]
    ).drop("__f")


# ---------------------------------------------------------------------------
# Cost feeds


def parse_cost_feed(feed_lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Typed cost staging rows of discrete (cm) and process (opm) cost files."""
    cm = split_to_schema(data_lines(feed_lines, "inbound/cm/", headers), COST_DISCRETE_FIELDS) \
        .withColumn("model", F.lit("DISCRETE")).withColumn("res_cost_oh", F.lit(None).cast("string"))
    opm = split_to_schema(data_lines(feed_lines, "inbound/opm/", headers), COST_PROCESS_FIELDS) \
        .withColumn("model", F.lit("PROCESS")).withColumn("overhead", F.lit(None).cast("string")) \
        .withColumn("yield_res_cost", F.lit(None).cast("string"))
    rows = cm.unionByName(opm)
    ok = plain_ok(F.col("as400_number"))
    for c in COST_NUMERIC:
        ok = ok & plain_ok(F.col(c))
    return rows.select(
        "file_name", "line_no", "model",
        plain_cast(F.col("as400_number"), "bigint").alias("as400_number"),
        "item_status", "item_number", "organization_code", "ora_category",
        *[plain_cast(F.col(c), "decimal(18,8)").alias(c) for c in COST_NUMERIC],
        ok.alias("parse_ok"), F.lit("NEW").alias("status"), F.lit("AS400").alias("source"),
    )


def read_cost_feed(spark: SparkSession, path: str, model: str) -> DataFrame:
    """Read cost CSV files directly with the declared all-string schema.

    ``model`` is DISCRETE (10 columns) or PROCESS (9 columns). Returns one row
    per data line with ``file_name`` from the file metadata.
    """
    fields = COST_DISCRETE_FIELDS if model == "DISCRETE" else COST_PROCESS_FIELDS
    df = (spark.read.schema(all_string_schema(fields)).option("header", True).option("quote", '"')
          .option("escape", '"').option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
          .option("mode", "PERMISSIVE").csv(path))
    return df.select(F.col("_metadata.file_path").alias("file_name"), *fields)


def append_to_table(df: DataFrame, path: str) -> str:
    df.write.mode("append").parquet(path)
    return path



# ---------------------------------------------------------------------------
# On-hand balances

_MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")


def _month_number(mon: Column) -> Column:
    m = F.upper(mon)
    expr = F.lit(None).cast("string")
    for i, name in enumerate(_MONTHS, start=1):
        expr = F.when(m == name, F.lit(f"{i:02d}")).otherwise(expr)
    return expr


def parse_legacy_timestamp(c: Column) -> Column:
    """DD-MON-YYYY with an optional HH24:MI:SS; month in any case; else NULL."""
    pat = r"^(\d{1,2})-([A-Za-z]{3})-(\d{4})(?:\s+(\d{1,2}):(\d{2}):(\d{2}))?$"
    t = F.trim(c)
    d, mon, y = F.regexp_extract(t, pat, 1), F.regexp_extract(t, pat, 2), F.regexp_extract(t, pat, 3)
    hh, mi, ss = F.regexp_extract(t, pat, 4), F.regexp_extract(t, pat, 5), F.regexp_extract(t, pat, 6)
    text = F.concat(y, F.lit("-"), _month_number(mon), F.lit("-"), F.lpad(d, 2, "0"), F.lit(" "),
                    F.when(hh == "", F.lit("00:00:00")).otherwise(F.concat(F.lpad(hh, 2, "0"), F.lit(":"), mi,
                                                                           F.lit(":"), ss)))
    return F.when(t.rlike(pat), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


ONHAND_ID_FIELDS = ("source_line_id", "source_header_id", "process_flag", "transaction_mode", "lock_flag",
                    "last_updated_by", "created_by", "organization_id", "transaction_type_id",
                    "transaction_interface_id")
ONHAND_DATE_FIELDS = ("transaction_date", "last_update_date", "creation_date")
ONHAND_QUANTITY_FIELDS = ("transaction_quantity", "primary_quantity")


def onhand_to_interface(feed_lines: DataFrame) -> DataFrame:
    """All 28 on-hand fields typed for the movement interface, unvalidated,
    plus the dotted account of the eight distribution segments."""
    rows = split_to_schema(data_lines(feed_lines, "inbound/onhand/"), ONHAND_FIELDS)
    cols = []
    for f in ONHAND_FIELDS:
        if f in ONHAND_ID_FIELDS:
            cols.append(F.col(f).try_cast("bigint").alias(f))
        elif f in ONHAND_DATE_FIELDS:
            cols.append(parse_legacy_timestamp(F.col(f)).alias(f))
        elif f in ONHAND_QUANTITY_FIELDS:
            cols.append(F.col(f).try_cast("decimal(18,4)").alias(f))
        else:
            cols.append(F.col(f))
    account = F.concat_ws(".", *[F.coalesce(F.col(f"dst_segment{i}"), F.lit("")) for i in range(1, 9)])
    return rows.select("file_name", "line_no", *cols, account.alias("account"))


def parse_onhand_feed(feed_lines: DataFrame) -> DataFrame:
    """On-hand balance lines typed for the movement interface (unvalidated)."""
    rows = split_to_schema(data_lines(feed_lines, "inbound/onhand/"), ONHAND_FIELDS)
    account = F.concat_ws(".", *[F.coalesce(F.col(f"dst_segment{i}"), F.lit("")) for i in range(1, 9)])
    return rows.select(
        "file_name", "line_no", "transaction_uom",
        parse_legacy_timestamp(F.col("transaction_date")).alias("transaction_date"),
        F.col("source_header_id").try_cast("bigint").alias("source_header_id"),
        "item_segment1", "subinventory_code",
        F.col("organization_id").try_cast("bigint").alias("organization_id"),
        F.col("transaction_quantity").try_cast("decimal(18,4)").alias("transaction_quantity"),
        F.col("primary_quantity").try_cast("decimal(18,4)").alias("primary_quantity"),
        F.col("transaction_type_id").try_cast("bigint").alias("transaction_type_id"),
        account.alias("account"),
        F.col("transaction_interface_id").try_cast("bigint").alias("transaction_interface_id"),
        "attribute1",
    )


# ---------------------------------------------------------------------------
# Routing operations

OPERATION_DEFAULTS = {"version": 1, "status": 700, "factor": 1, "analysis_code": "DIR", "resource_count": 1,
                      "scale_type": 1, "offset": 0}


def parse_feed_date(c: Column) -> Column:
    """yyyy-MM-dd, or DD-MON-YY with years 00-49 in 20xx and 50-99 in 19xx; else NULL."""
    t = F.trim(c)
    iso = r"^\d{4}-\d{2}-\d{2}$"
    legacy = r"^(\d{1,2})-([A-Za-z]{3})-(\d{2})$"
    yy = F.regexp_extract(t, legacy, 3).try_cast("int")
    year = F.when(yy < 50, yy + 2000).otherwise(yy + 1900)
    text = F.concat(year.cast("string"), F.lit("-"), _month_number(F.regexp_extract(t, legacy, 2)), F.lit("-"),
                    F.lpad(F.regexp_extract(t, legacy, 1), 2, "0"))
    return (F.when(t.rlike(iso), F.try_to_date(t, "yyyy-MM-dd"))
            .when(t.rlike(legacy), F.try_to_date(text, "yyyy-MM-dd")))


def parse_operation_feeds(feed_lines: DataFrame) -> DataFrame:
    """Create and update operation files in one staging frame, defaults applied."""
    create = split_to_schema(data_lines(feed_lines, "inbound/oprn_create/"), OPRN_CREATE_FIELDS).select(
        "file_name", "line_no", F.lit("CREATE").alias("feed"), "oprn_no", "oprn_desc", "item_number",
        parse_feed_date(F.col("effective_start_date")).alias("effective_start_date"), "organization_code",
        "activity", "resources",
        F.col("process_qty").try_cast("decimal(18,4)").alias("process_qty"),
        F.col("resource_usage").try_cast("decimal(18,8)").alias("resource_usage"),
        F.lit(None).cast("decimal(18,8)").alias("new_value"),
        F.lit(OPERATION_DEFAULTS["version"]).cast("int").alias("version"),
        F.lit(OPERATION_DEFAULTS["status"]).cast("int").alias("status"),
        F.lit(None).cast("string").alias("target_column"),
    )
    update = split_to_schema(data_lines(feed_lines, "inbound/oprn_update/"), OPRN_UPDATE_FIELDS).select(
        "file_name", "line_no", F.lit("UPDATE").alias("feed"), F.lit(None).cast("string").alias("oprn_no"),
        F.lit(None).cast("string").alias("oprn_desc"), "item_number",
        F.lit(None).cast("date").alias("effective_start_date"), F.lit(None).cast("string").alias("organization_code"),
        F.lit(None).cast("string").alias("activity"), "resources",
        F.lit(None).cast("decimal(18,4)").alias("process_qty"), F.lit(None).cast("decimal(18,8)").alias("resource_usage"),
        F.col("new_value").try_cast("decimal(18,8)").alias("new_value"),
        F.lit(None).cast("int").alias("version"), F.lit(None).cast("int").alias("status"),
        F.lit("RESOURCE_USAGE").alias("target_column"),
    )
    return create.unionByName(update)


# ---------------------------------------------------------------------------
# Load reconciliation


def reconcile_load(feed_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-file counts, rejected lines with reason) for every feed file.

    A data row is rejected when it has more fields than its file's header, or
    a field its feed kind declares numeric is non-empty and not a plain number.
    """
    lines = feed_lines.dropDuplicates(["file_name", "line_no"])
    headers = lines.filter(F.col("line_no") == 1).select(
        F.col("file_name").alias("__hf"), F.trim("line_text").alias("header_text"),
        F.size(raw_fields(F.col("line_text"))).alias("header_fields"))
    df = lines.join(headers, F.col("file_name") == F.col("__hf"), "left").drop("__hf")
    is_data = ((F.col("line_no") != 1) & (F.trim("line_text") != "")
               & ~F.trim("line_text").eqNullSafe(F.col("header_text")))
    df = df.withColumn("is_data", is_data).withColumn("kind", kind_of(F.col("file_name")))
    fields = clean_fields(F.col("line_text"))
    too_many = F.size(raw_fields(F.col("line_text"))) > F.col("header_fields")
    bad_number = F.lit(False)
    for kind, names in FEED_KINDS.items():
        numeric_idx = [names.index(n) for n in NUMERIC_FIELDS[kind]]
        cond = F.lit(False)
        for i in numeric_idx:
            v = F.get(fields, i)
            cond = cond | (v.isNotNull() & ~v.rlike(PLAIN_NUMBER))
        bad_number = F.when(F.col("kind") == kind, cond).otherwise(bad_number)
    reason = F.when(too_many, F.lit("TOO_MANY_FIELDS")).when(bad_number, F.lit("BAD_NUMBER"))
    df = df.withColumn("reason", F.when(F.col("is_data"), reason))
    counts = df.groupBy("file_name").agg(
        F.count_if("is_data").alias("selected"),
        F.count_if(F.col("is_data") & F.col("reason").isNull()).alias("loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    rejects = df.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line_text", "reason")
    return counts, rejects


# ---------------------------------------------------------------------------
# Cross-check SQL (DuckDB): the same parsing rules written as plain SQL.

def feed_fields_sql(prefix: str, fields: tuple[str, ...]) -> str:
    """SQL yielding file_name, line_no and cleaned string fields of a feed's data lines."""
    split = ("list_transform(regexp_extract_all(',' || line_text, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
             "lambda f: nullif(trim(replace(case when trim(f) like '\"%\"' and length(trim(f)) >= 2 "
             "then substr(trim(f), 2, length(trim(f)) - 2) else trim(f) end, '\"\"', '\"')), ''))")
    cols = ", ".join(f"__f[{i + 1}] as {f}" for i, f in enumerate(fields))
    return f"""
select file_name, line_no, {cols} from (
  select l.file_name, l.line_no, {split} as __f
  from (select distinct * from feed_lines where starts_with(file_name, '{prefix}')) l
  left join (select distinct file_name, trim(line_text) as ht from feed_lines
             where starts_with(file_name, '{prefix}') and line_no = 1) h on h.file_name = l.file_name
  where l.line_no <> 1 and trim(l.line_text) <> '' and trim(l.line_text) is distinct from h.ht)
"""


def plain_sql(v: str) -> str:
    return f"regexp_full_match({v}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')"


def plain_cast_sql(v: str, type_: str) -> str:
    if type_ == "bigint":
        return f"case when {plain_sql(v)} then cast(trunc(cast({v} as decimal(38,8))) as bigint) end"
    return f"case when {plain_sql(v)} then cast({v} as {type_}) end"


def cost_feed_parse_sql() -> str:
    cm = feed_fields_sql("inbound/cm/", COST_DISCRETE_FIELDS)
    opm = feed_fields_sql("inbound/opm/", COST_PROCESS_FIELDS)
    ok = " and ".join(f"({c} is null or {plain_sql(c)})" for c in ("as400_number",) + COST_NUMERIC)
    nums = ", ".join(f"{plain_cast_sql(c, 'decimal(18,8)')} as {c}" for c in COST_NUMERIC)
    return f"""
with r as (
  select *, 'DISCRETE' as model, null::varchar as res_cost_oh from ({cm})
  union all by name
  select *, 'PROCESS' as model, null::varchar as overhead, null::varchar as yield_res_cost from ({opm}))
select file_name, line_no, model, {plain_cast_sql('as400_number', 'bigint')} as as400_number,
       item_status, item_number, organization_code, ora_category, {nums},
       {ok} as parse_ok, 'NEW' as status, 'AS400' as source
from r
"""


def operation_feed_parse_sql() -> str:
    create = feed_fields_sql("inbound/oprn_create/", OPRN_CREATE_FIELDS)
    update = feed_fields_sql("inbound/oprn_update/", OPRN_UPDATE_FIELDS)
    d = "effective_start_date"
    legacy = f"regexp_full_match({d}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{2}}')"
    yy = f"cast(split_part({d}, '-', 3) as integer)"
    legacy_date = (f"try_strptime(split_part({d}, '-', 1) || '-' || upper(split_part({d}, '-', 2)) || '-' || "
                   f"cast(case when {yy} < 50 then 2000 + {yy} else 1900 + {yy} end as varchar), '%d-%b-%Y')")
    return f"""
select file_name, line_no, 'CREATE' as feed, oprn_no, oprn_desc, item_number,
       case when regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') then cast(try_strptime({d}, '%Y-%m-%d') as date)
            when {legacy} then cast({legacy_date} as date) end as effective_start_date,
       organization_code, activity, resources,
       try_cast(process_qty as decimal(18,4)) as process_qty, try_cast(resource_usage as decimal(18,8)) as resource_usage,
       null::decimal(18,8) as new_value, 1 as version, 700 as status, null::varchar as target_column
from ({create})
union all
select file_name, line_no, 'UPDATE', null, null, item_number, null, null, null, resources, null, null,
       try_cast(new_value as decimal(18,8)), null, null, 'RESOURCE_USAGE'
from ({update})
"""


def onhand_feed_load_sql() -> str:
    rows = feed_fields_sql("inbound/onhand/", ONHAND_FIELDS)
    t = "trim(transaction_date)"
    ts = (f"case when regexp_full_match({t}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') "
          f"then try_strptime(upper({t}), '%d-%b-%Y') "
          f"when regexp_full_match({t}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}\\s+[0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}') "
          f"then try_strptime(upper(regexp_replace({t}, '\\s+', ' ')), '%d-%b-%Y %H:%M:%S') end")
    acct = " || '.' || ".join(f"coalesce(dst_segment{i}, '')" for i in range(1, 9))
    return f"""
select file_name, line_no, transaction_uom, {ts} as transaction_date,
       try_cast(source_header_id as bigint) as source_header_id, item_segment1, subinventory_code,
       try_cast(organization_id as bigint) as organization_id,
       try_cast(transaction_quantity as decimal(18,4)) as transaction_quantity,
       try_cast(primary_quantity as decimal(18,4)) as primary_quantity,
       try_cast(transaction_type_id as bigint) as transaction_type_id, {acct} as account,
       try_cast(transaction_interface_id as bigint) as transaction_interface_id, attribute1
from ({rows})
"""


def feed_load_reconcile_sql() -> str:
    split_raw = "regexp_extract_all(',' || line_text, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1)"
    clean = ("list_transform(" + split_raw + ", lambda f: nullif(trim(replace(case when trim(f) like '\"%\"' and "
             "length(trim(f)) >= 2 then substr(trim(f), 2, length(trim(f)) - 2) else trim(f) end, '\"\"', '\"')), ''))")
    bad_parts = []
    for kind, names in FEED_KINDS.items():
        conds = " or ".join(f"(__f[{names.index(n) + 1}] is not null and not {plain_sql(f'__f[{names.index(n) + 1}]')})"
                            for n in NUMERIC_FIELDS[kind])
        bad_parts.append(f"when kind = '{kind}' then ({conds})")
    bad = "case " + " ".join(bad_parts) + " else false end"
    return f"""
with l as (select distinct * from feed_lines),
h as (select file_name, trim(line_text) as ht, len({split_raw}) as hn from l where line_no = 1),
d as (select l.file_name, l.line_no, regexp_extract(l.file_name, '^inbound/([^/]+)/', 1) as kind,
             len({split_raw}) as n, {clean} as __f, h.hn,
             l.line_no <> 1 and trim(l.line_text) <> '' and trim(l.line_text) is distinct from h.ht as is_data
      from l left join h on h.file_name = l.file_name),
r as (select *, is_data and (n > hn or coalesce({bad}, false)) as rej from d)
select file_name, count(*) filter (where is_data) as selected,
       count(*) filter (where is_data and not rej) as loaded, count(*) filter (where rej) as rejected
from r group by file_name
"""
