"""Feed parsing against Python's csv module on real and hand-built lines."""

import csv
import decimal
import re

from stockwise.sources import feeds

PLAIN = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def brute_parse(lines):
    """Expected cost staging rows by a line-at-a-time Python parser."""
    by_file = {}
    for f, n, t in lines:
        by_file.setdefault(f, {})[n] = t
    out = {}
    for f, rows in by_file.items():
        if f.startswith("inbound/cm/"):
            fields = feeds.COST_DISCRETE_FIELDS
        elif f.startswith("inbound/opm/"):
            fields = feeds.COST_PROCESS_FIELDS
        else:
            continue
        header = rows.get(1)
        for n, text in rows.items():
            if n == 1 or text.strip() == "" or (header is not None and text.strip() == header.strip()):
                continue
            vals = next(csv.reader([text], skipinitialspace=False))
            vals = [v.strip() or None for v in vals] + [None] * len(fields)
            rec = dict(zip(fields, vals[:len(fields)]))
            ok = all(rec.get(c) is None or PLAIN.match(rec[c]) for c in ("as400_number",) + feeds.COST_NUMERIC
                     if c in rec)
            out[(f, n)] = (rec["item_number"], rec["organization_code"], rec["ora_category"],
                           None if rec["material_cost"] is None or not PLAIN.match(rec["material_cost"])
                           else round(float(decimal.Decimal(rec["material_cost"])), 6), bool(ok))
    return out


def spark_parse(spark, df):
    got = feeds.parse_cost_feed(df).collect()
    return {(r.file_name, r.line_no): (r.item_number, r.organization_code, r.ora_category,
                                       None if r.material_cost is None else round(float(r.material_cost), 6),
                                       r.parse_ok) for r in got}


def test_real_lines(spark, sf_small):
    df = spark.read.parquet(f"{sf_small}/feed_lines.parquet")
    lines = [(r.file_name, r.line_no, r.line_text) for r in df.collect()]
    assert spark_parse(spark, df) == brute_parse(lines)


def test_odd_lines(spark):
    # made-up feed lines: quoted commas, doubled quotes, padding, short rows, junk numbers
    header = "AS400_NUMBER,ITEM_STATUS,ITEM_NUMBER,ORGANIZATION_CODE,ORA_CATEGORY,MATERIAL_COST," \
             "MAT_COST_OH_PCNT,RESOURCE_COST,OVERHEAD,YIELD_RES_COST"
    lines = [("inbound/cm/a.csv", 1, header),
             ("inbound/cm/a.csv", 2, '1,Active," IT1 ",001,"Cat, ""old"" one",1.5,2'),
             ("inbound/cm/a.csv", 3, ""),
             ("inbound/cm/a.csv", 4, header),
             ("inbound/cm/a.csv", 5, "2,,IT2,001,Cat,N/A,,,,"),
             ("inbound/cm/a.csv", 6, "x3,,IT3,001"),
             ("inbound/cm/a.csv", 7, ",,,,,,,,,.5")]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line_text string")
    got = spark_parse(spark, df)
    assert got == brute_parse(lines)
    assert got[("inbound/cm/a.csv", 2)][:3] == ("IT1", "001", 'Cat, "old" one')
    assert set(got) == {("inbound/cm/a.csv", n) for n in (2, 5, 6, 7)}


def test_reconcile_counts_add_up(spark, sf_small):
    counts, rejects = feeds.reconcile_load(spark.read.parquet(f"{sf_small}/feed_lines.parquet"))
    rows = counts.collect()
    assert all(r.selected == r.loaded + r.rejected for r in rows)
    assert rejects.count() == sum(r.rejected for r in rows)


def test_onhand_interface_keeps_every_field(spark, sf_small):
    out = feeds.onhand_to_interface(spark.read.parquet(f"{sf_small}/feed_lines.parquet"))
    assert set(feeds.ONHAND_FIELDS) <= set(out.columns) and "account" in out.columns
    row = out.filter("source_header_id is not null").first()
    assert row is not None and row.account.count(".") == 7
