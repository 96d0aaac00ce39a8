"""Accounting sources: per-movement account, class, form and supplier flags.

Each source is a left join of the movement fact against a lookup that was
first reduced to one row per key (count of matches plus the single value), so
the join never multiplies movement rows and "several matches" resolves to the
default value, as the accounting rules require.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.config import MASTER_ORG_ID


def _subinv_accounts(code_lookups: DataFrame) -> DataFrame:
    """SUBINV_ACCOUNT rows reduced to (subinventory, org code) -> account id."""
    rows = code_lookups.filter(F.col("lookup_type") == "SUBINV_ACCOUNT")
    return rows.groupBy(F.col("code").alias("sa_sub"), F.col("meaning").alias("sa_org")).agg(
        F.when(F.count(F.lit(1)) == 1, F.first("tag").try_cast("bigint")).alias("sa_account"))


def subinventory_account(movements: DataFrame, orgs: DataFrame, code_lookups: DataFrame) -> DataFrame:
    """Material account of the movement's org and subinventory, else 0."""
    m = movements.select("txn_id", "org_id", "subinventory").join(
        orgs.select(F.col("org_id").alias("o_id"), "org_code"), F.col("org_id") == F.col("o_id"), "left")
    out = m.join(_subinv_accounts(code_lookups),
                 (F.col("sa_sub") == F.col("subinventory")) & (F.col("sa_org") == F.col("org_code")), "left")
    return out.select("txn_id", F.coalesce("sa_account", F.lit(0)).cast("bigint").alias("material_account_id"))


SUBINVENTORY_ACCOUNT_SQL = """
with l as (select code, meaning, count(*) as n, min(tag) as tag from code_lookups
           where lookup_type = 'SUBINV_ACCOUNT' group by code, meaning)
select m.txn_id, coalesce(case when l.n = 1 then try_cast(l.tag as bigint) end, 0) as material_account_id
from movements m left join orgs o on o.org_id = m.org_id
left join l on l.code = m.subinventory and l.meaning = o.org_code
"""


def absorption_account(movements: DataFrame, code_lookups: DataFrame) -> DataFrame:
    """Material account of RAW MTL in the producing org, else 0."""
    m = movements.select("txn_id", F.trim("producing_org").alias("p_org"))
    dim = _subinv_accounts(code_lookups).filter(F.col("sa_sub") == "RAW MTL")
    out = m.join(dim, F.col("sa_org") == F.col("p_org"), "left")
    return out.select("txn_id", F.coalesce("sa_account", F.lit(0)).cast("bigint").alias("material_account_id"))


ABSORPTION_ACCOUNT_SQL = """
with l as (select meaning, count(*) as n, min(tag) as tag from code_lookups
           where lookup_type = 'SUBINV_ACCOUNT' and code = 'RAW MTL' group by meaning)
select m.txn_id, coalesce(case when l.n = 1 then try_cast(l.tag as bigint) end, 0) as material_account_id
from movements m left join l on l.meaning = trim(m.producing_org)
"""


def revaluation_account(movements: DataFrame, cost_lines: DataFrame) -> DataFrame:
    """The single distinct account over a movement's INV lines, else '0'."""
    lines = (cost_lines.filter(F.col("line_type") == "INV")
             .groupBy(F.col("txn_id").alias("l_txn"))
             .agg(F.count_distinct("account").alias("n"), F.max("account").alias("acct")))
    txns = movements.select("txn_id").distinct()
    out = txns.join(lines, F.col("txn_id") == F.col("l_txn"), "left")
    return out.select("txn_id", F.when(F.col("n") == 1, F.col("acct")).otherwise(F.lit("0")).alias("account"))


REVALUATION_ACCOUNT_SQL = """
with l as (select txn_id, count(distinct account) as n, max(account) as a
           from cost_lines where line_type = 'INV' group by txn_id)
select t.txn_id, case when l.n = 1 then l.a else '0' end as account
from (select distinct txn_id from movements) t left join l on l.txn_id = t.txn_id
"""


def accounting_class_lookup(movements: DataFrame, txn_types: DataFrame) -> DataFrame:
    """Accounting class of the movement's type, and its producing org when the type exists."""
    t = (txn_types.select(F.col("type_id").alias("t_id"), F.col("accounting_class").alias("t_class"))
              .dropDuplicates(["t_id"]))
    out = movements.select("txn_id", "type_id", "producing_org").join(t, F.col("type_id") == F.col("t_id"), "left")
    return out.select("txn_id", F.col("t_class").alias("accounting_class"),
                      F.when(F.col("t_id").isNotNull(), F.col("producing_org")).alias("producing_org"))


ACCOUNTING_CLASS_LOOKUP_SQL = """
select m.txn_id, t.accounting_class, case when t.type_id is not null then m.producing_org end as producing_org
from movements m left join txn_types t on t.type_id = m.type_id
"""


def master_items(org_items: DataFrame, master_org_id: int = MASTER_ORG_ID) -> DataFrame:
    return org_items.filter(F.col("org_id") == master_org_id).dropDuplicates(["item_id", "org_id"])


def item_form_lookup(movements: DataFrame, org_items: DataFrame, master_org_id: int = MASTER_ORG_ID) -> DataFrame:
    """Product form of the movement's item in the master org."""
    forms = master_items(org_items, master_org_id).select(F.col("item_id").alias("f_item"), "product_form")
    out = movements.select("txn_id", "item_id").join(forms, F.col("item_id") == F.col("f_item"), "left")
    return out.select("txn_id", "product_form")


ITEM_FORM_LOOKUP_SQL = """
with f as (select distinct item_id, product_form from org_items where org_id = 122)
select m.txn_id, f.product_form from movements m left join f on f.item_id = m.item_id
"""


def listed_supplier_flag(movements: DataFrame, po_shipments: DataFrame, code_lookups: DataFrame,
                         as_of: dt.date) -> DataFrame:
    """Y when the PO's supplier is listed on the movement's day, N if not, NULL without a PO."""
    vendors = po_shipments.groupBy(F.col("po_header_id").alias("v_po")).agg(F.max("vendor_id").alias("vendor_id"))
    default_end = F.date_add(F.lit(as_of).cast("date"), 1)
    listed = (code_lookups.filter(F.col("lookup_type") == "LISTED_SUPPLIER")
              .groupBy(F.col("code").alias("ls_code"))
              .agg(F.max(F.coalesce("end_date", default_end)).alias("ls_end")))
    m = movements.select("txn_id", "po_header_id", "txn_ts").join(
        vendors, F.col("po_header_id") == F.col("v_po"), "left")
    m = m.join(listed, F.col("ls_code") == F.col("vendor_id").cast("string"), "left")
    flag = (F.when(F.col("po_header_id").isNull() | F.col("v_po").isNull(), F.lit(None).cast("string"))
            .when(F.col("ls_end") >= F.to_date("txn_ts"), F.lit("Y")).otherwise(F.lit("N")))
    return m.select("txn_id", flag.alias("listed_supplier"))


def listed_supplier_flag_sql(as_of: dt.date) -> str:
    return f"""
with v as (select po_header_id, max(vendor_id) as vendor_id from po_shipments group by po_header_id),
l as (select code, max(coalesce(end_date, date '{as_of.isoformat()}' + interval 1 day)) as e
      from code_lookups where lookup_type = 'LISTED_SUPPLIER' group by code)
select m.txn_id,
       case when m.po_header_id is null or v.po_header_id is null then null
            when l.e >= cast(m.txn_ts as date) then 'Y' else 'N' end as listed_supplier
from movements m left join v on v.po_header_id = m.po_header_id
left join l on l.code = cast(v.vendor_id as varchar)
"""
