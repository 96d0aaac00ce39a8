"""Purchase receipt interface: legacy receiving feed to receiving transactions.

The feed holds three record levels joined on ``event_id``: EVENT, HEADER and
LINE. Every operator here is a function from one feed snapshot to a set of
decisions (new statuses, errors, interface rows); a run composes them and
applies the decisions to produce the next snapshot.

Grains are kept explicit: per-event facts are aggregated once per
``event_id`` and joined back, per-line-key facts once per line key, and PO
facts once per PO header, line, shipment or distribution, so no step fans
rows out.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.config import ATTEMPT_RESET_THRESHOLD, DEFAULT_RESET_SINCE, MAX_ATTEMPTS
from stockwise.functions.columns import error_list
from stockwise.operators.resolve import with_period, with_posting_cost
from stockwise.session import checkpointed

RECORD_COLS = ("event_id", "record_level", "record_id")
PENDING = ("U", "E")


def level(df: DataFrame, name: str) -> DataFrame:
    return df.filter(F.col("record_level") == name)


def norm_type(c: str = "txn_type") -> Column:
    return F.upper(F.trim(F.col(c)))


# ---------------------------------------------------------------------------
# Orphans


def find_orphans(feed: DataFrame) -> DataFrame:
    """Records lacking their event, header or lines, among records not already E."""
    presence = feed.groupBy("event_id").agg(
        F.bool_or(F.col("record_level") == "EVENT").alias("has_event"),
        F.bool_or(F.col("record_level") == "HEADER").alias("has_header"),
        F.bool_or(F.col("record_level") == "LINE").alias("has_line"))
    rec = feed.filter(~F.col("status").eqNullSafe("E")).join(presence, "event_id")
    is_event = F.col("record_level") == "EVENT"
    reasons = error_list(
        (is_event & ~F.col("has_header"), "NO_HEADER"),
        (is_event & ~F.col("has_line"), "NO_LINES"),
        (F.col("record_level").isin("HEADER", "LINE") & ~F.col("has_event"), "NO_EVENT"))
    out = rec.select(*RECORD_COLS, "attempts", F.explode(reasons).alias("reason"))
    return out.select(*RECORD_COLS, "reason", F.lit("E").alias("new_status"),
                      F.when(F.col("record_level") == "EVENT", F.lit(1)).otherwise(F.col("attempts"))
                      .cast("int").alias("attempts"))


RECEIPT_ORPHANS_SQL = """
with p as (select event_id, bool_or(record_level = 'EVENT') as he, bool_or(record_level = 'HEADER') as hh,
                  bool_or(record_level = 'LINE') as hl from receipt_feed group by event_id),
r as (select f.*, p.he, p.hh, p.hl from receipt_feed f join p using (event_id) where f.status is distinct from 'E')
select event_id, record_level, record_id, 'NO_HEADER' as reason, 'E' as new_status, 1 as attempts
from r where record_level = 'EVENT' and not hh
union all
select event_id, record_level, record_id, 'NO_LINES', 'E', 1 from r where record_level = 'EVENT' and not hl
union all
select event_id, record_level, record_id, 'NO_EVENT', 'E', attempts from r
where record_level in ('HEADER', 'LINE') and not he
"""


# ---------------------------------------------------------------------------
# Duplicate receipts


def line_keys(feed: DataFrame, header_statuses: tuple[str, ...]) -> DataFrame:
    """(event_id, header status, line key parts) of lines whose event has a header in the statuses."""
    headers = level(feed, "HEADER").filter(F.col("status").isin(*header_statuses)).select(
        "event_id", F.col("status").alias("holder_status"), "receipt_num")
    lines = level(feed, "LINE").select("event_id", "document_num", "document_line_num",
                                       "document_shipment_line_num")
    keys = lines.join(headers, "event_id")
    return keys.filter(F.col("receipt_num").isNotNull() & F.col("document_num").isNotNull()
                       & F.col("document_line_num").isNotNull() & F.col("document_shipment_line_num").isNotNull())


KEY = ["receipt_num", "document_num", "document_line_num", "document_shipment_line_num"]


def ignore_events(feed: DataFrame, losers: DataFrame) -> DataFrame:
    """Every record of the losing events, marked G (ignored)."""
    return feed.join(losers.select("event_id").distinct(), "event_id", "left_semi").select(
        *RECORD_COLS, F.lit("G").alias("new_status"))


def dedupe_new_receipts(feed: DataFrame) -> DataFrame:
    """Events that repeat a line key among new (U) receipts and are not the highest event."""
    keys = line_keys(feed, ("U",)).select("event_id", *KEY).distinct()
    per_key = keys.groupBy(*KEY).agg(F.max("event_id").alias("winner"),
                                     F.count_distinct("event_id").alias("holders"))
    losers = keys.join(per_key, KEY).filter((F.col("holders") > 1) & (F.col("event_id") != F.col("winner")))
    return ignore_events(feed, losers)


NEW_RECEIPT_DEDUPE_SQL = """
with k as (select distinct l.event_id, h.receipt_num, l.document_num, l.document_line_num,
                  l.document_shipment_line_num
           from receipt_feed l join receipt_feed h on h.event_id = l.event_id and h.record_level = 'HEADER'
                and h.status = 'U'
           where l.record_level = 'LINE' and h.receipt_num is not null and l.document_num is not null
             and l.document_line_num is not null and l.document_shipment_line_num is not null),
w as (select receipt_num, document_num, document_line_num, document_shipment_line_num, max(event_id) as mx,
             count(distinct event_id) as n from k group by all),
lo as (select distinct k.event_id from k join w using (receipt_num, document_num, document_line_num,
       document_shipment_line_num) where w.n > 1 and k.event_id <> w.mx)
select event_id, record_level, record_id, 'G' as new_status from receipt_feed where event_id in (select event_id from lo)
"""


def dedupe_against_history(feed: DataFrame) -> DataFrame:
    """Pending copies of keys already imported, or of keys a higher pending event holds."""
    keys = line_keys(feed, ("U", "E", "I")).select("event_id", "holder_status", *KEY).distinct()
    pending = F.col("holder_status").isin(*PENDING)
    per_key = keys.groupBy(*KEY).agg(
        F.count_distinct("event_id").alias("holders"),
        F.bool_or(F.col("holder_status") == "I").alias("imported"),
        F.bool_or(pending).alias("has_pending"),
        F.max("event_id").alias("highest"))
    cand = keys.join(per_key, KEY).filter((F.col("holders") > 1) & F.col("has_pending") & pending)
    losers = cand.filter(F.col("imported") | (F.col("event_id") != F.col("highest")))
    return ignore_events(feed, losers)


RECEIPT_HISTORY_DEDUPE_SQL = """
with k as (select distinct l.event_id, h.status as hs, h.receipt_num, l.document_num, l.document_line_num,
                  l.document_shipment_line_num
           from receipt_feed l join receipt_feed h on h.event_id = l.event_id and h.record_level = 'HEADER'
                and h.status in ('U', 'E', 'I')
           where l.record_level = 'LINE' and h.receipt_num is not null and l.document_num is not null
             and l.document_line_num is not null and l.document_shipment_line_num is not null),
w as (select receipt_num, document_num, document_line_num, document_shipment_line_num,
             count(distinct event_id) as n, bool_or(hs = 'I') as imp, bool_or(hs in ('U', 'E')) as pend,
             max(event_id) as mx from k group by all),
lo as (select distinct k.event_id from k join w using (receipt_num, document_num, document_line_num,
       document_shipment_line_num)
       where w.n > 1 and w.pend and k.hs in ('U', 'E') and (w.imp or k.event_id <> w.mx))
select event_id, record_level, record_id, 'G' as new_status from receipt_feed where event_id in (select event_id from lo)
"""


# ---------------------------------------------------------------------------
# Selection


def select_receipts(feed: DataFrame, mode: str = "U", max_attempts: int = MAX_ATTEMPTS,
                    event_id: int | None = None) -> DataFrame:
    """Events for this run: new ones (mode U) or retryable ones (mode B)."""
    ev = level(feed, "EVENT").select("event_id", F.col("status").alias("status"), "attempts")
    hd = level(feed, "HEADER").select("event_id", F.col("status").alias("h_status"))
    pairs = ev.join(hd, "event_id")
    if mode == "U":
        sel = pairs.filter((F.col("status") == "U") & (F.col("h_status") == "U"))
    else:
        below = F.coalesce(F.col("attempts"), F.lit(0)) < max_attempts
        if event_id is not None:
            sel = pairs.filter((F.col("event_id") == event_id) & F.col("status").isin(*PENDING) & below)
        else:
            sel = pairs.filter((F.col("status") == F.col("h_status")) & F.col("status").isin(*PENDING) & below)
    return sel.groupBy("event_id").agg(F.min("status").alias("status"),
                                       F.max("attempts").cast("int").alias("attempts"))


RECEIPT_SELECTION_SQL = """
select e.event_id, min(e.status) as status, max(e.attempts) as attempts
from receipt_feed e join receipt_feed h on h.event_id = e.event_id and h.record_level = 'HEADER'
where e.record_level = 'EVENT' and e.status = 'U' and h.status = 'U'
group by e.event_id
"""


# ---------------------------------------------------------------------------
# Header validation

HEADER_CHECKS = ("NO_RECORD_ID", "NO_EXPECTED_DATE", "NO_CREATION_DATE", "UNKNOWN_VENDOR", "NO_VENDOR_SITE",
                 "BAD_CURRENCY")


def validate_receipt_headers(feed: DataFrame, code_lookups: DataFrame, orgs: DataFrame) -> DataFrame:
    """Status V or R, shipped date and the ordered list of failed checks per header."""
    sites = code_lookups.filter(F.col("lookup_type") == "VENDOR_SITE")
    vendors = sites.select(F.col("code").alias("__v")).distinct().withColumn("__vendor_ok", F.lit(True))
    ous = orgs.select(F.col("operating_unit_id").cast("string").alias("tag")).distinct()
    site_ok = (sites.join(ous, "tag", "left_semi")
               .select(F.col("code").alias("__sv"), F.upper("meaning").alias("__ss")).distinct()
               .withColumn("__site_ok", F.lit(True)))
    currencies = (code_lookups.filter((F.col("lookup_type") == "CURRENCY") & F.col("enabled"))
                  .select(F.col("code").alias("__c")).distinct().withColumn("__cur_ok", F.lit(True)))
    h = level(feed, "HEADER")
    h = (h.join(vendors, F.col("legacy_vendor_num") == F.col("__v"), "left")
         .join(site_ok, (F.col("legacy_vendor_num") == F.col("__sv"))
               & (F.upper("legacy_site_code") == F.col("__ss")), "left")
         .join(currencies, F.col("currency_code") == F.col("__c"), "left"))
    errors = error_list(
        (F.col("record_id").isNull(), "NO_RECORD_ID"),
        (F.col("expected_date").isNull(), "NO_EXPECTED_DATE"),
        (F.col("creation_date").isNull(), "NO_CREATION_DATE"),
        (F.col("__vendor_ok").isNull(), "UNKNOWN_VENDOR"),
        (F.col("__site_ok").isNull(), "NO_VENDOR_SITE"),
        (F.col("__cur_ok").isNull(), "BAD_CURRENCY"))
    out = h.withColumn("errors", errors)
    out = out.withColumn("verdict", F.when(F.size("errors") == 0, F.lit("V")).otherwise(F.lit("R")))
    out = out.withColumn("shipped_date", F.date_sub("expected_date", 1))
    return out.drop(*[c for c in out.columns if c.startswith("__")])


RECEIPT_HEADER_VALIDATION_SQL = """
with v as (select distinct code from code_lookups where lookup_type = 'VENDOR_SITE'),
s as (select distinct code, upper(meaning) as m from code_lookups where lookup_type = 'VENDOR_SITE'
      and tag in (select cast(operating_unit_id as varchar) from orgs)),
c as (select distinct code from code_lookups where lookup_type = 'CURRENCY' and enabled),
h as (select h.event_id, h.record_id, h.expected_date,
             list_filter([case when h.record_id is null then 'NO_RECORD_ID' end,
                          case when h.expected_date is null then 'NO_EXPECTED_DATE' end,
                          case when h.creation_date is null then 'NO_CREATION_DATE' end,
                          case when v.code is null then 'UNKNOWN_VENDOR' end,
                          case when s.code is null then 'NO_VENDOR_SITE' end,
                          case when c.code is null then 'BAD_CURRENCY' end], lambda x: x is not null) as errors
      from receipt_feed h left join v on v.code = h.legacy_vendor_num
      left join s on s.code = h.legacy_vendor_num and s.m = upper(h.legacy_site_code)
      left join c on c.code = h.currency_code
      where h.record_level = 'HEADER')
select event_id, record_id, case when len(errors) = 0 then 'V' else 'R' end as status,
       cast(expected_date - interval 1 day as date) as shipped_date, errors
from h
"""


# ---------------------------------------------------------------------------
# PO enrichment and matching


def enrich_lines_from_po(lines: DataFrame, po_shipments: DataFrame) -> DataFrame:
    """Item, category and destination from the PO shipment when exactly one
    distinct (item, category, destination) matches; corrections keep NULL destination."""
    attrs = po_shipments.groupBy(
        F.col("po_num").alias("__pn"), F.col("line_num").alias("__ln"), F.col("shipment_num").alias("__sn"),
        F.col("release_num").alias("__rn")).agg(
        F.collect_set(F.struct("item_id", "category", "destination_type")).alias("__opts"))
    out = lines.join(attrs, (F.col("document_num") == F.col("__pn")) & (F.col("document_line_num") == F.col("__ln"))
                     & (F.col("document_shipment_line_num") == F.col("__sn")) & (F.col("release_num") == F.col("__rn")),
                     "left")
    one = F.coalesce(F.size("__opts"), F.lit(0)) == 1
    pick = F.get(F.col("__opts"), 0)
    is_corr = norm_type().eqNullSafe("CORRECT")
    out = (out.withColumn("po_item_id", F.when(one, pick["item_id"]))
           .withColumn("po_category", F.when(one, pick["category"]))
           .withColumn("po_destination_type", F.when(one & ~is_corr, pick["destination_type"]))
           .withColumn("enriched", one))
    return out.drop("__pn", "__ln", "__sn", "__rn", "__opts")


RECEIPT_LINE_PO_ENRICH_SQL = """
with a as (select po_num, line_num, shipment_num, release_num,
                  count(distinct (item_id, category, destination_type)) as n,
                  min(item_id) as item_id, min(category) as category, min(destination_type) as dt
           from po_shipments group by all),
l as (select * from receipt_feed where record_level = 'LINE')
select l.event_id, l.record_id, case when a.n = 1 then a.item_id end as item_id,
       case when a.n = 1 then a.category end as category,
       case when a.n = 1 and upper(trim(l.txn_type)) is distinct from 'CORRECT' then a.dt end as destination_type,
       coalesce(a.n = 1, false) as enriched
from l left join a on a.po_num = l.document_num and a.line_num = l.document_line_num
     and a.shipment_num = l.document_shipment_line_num and a.release_num = l.release_num
"""


def match_po_shipment(lines: DataFrame, po_shipments: DataFrame) -> DataFrame:
    """Approved PO header, line, release, shipment and distribution of each line.

    Each step needs exactly one match; ``failed_step`` names the first that
    has none or several, and the ids from that step on are NULL.
    """
    po = po_shipments
    rel = F.coalesce(F.col("release_num"), F.lit(0))
    l = lines.withColumn("__rel", rel).withColumn(
        "__type", F.when(F.col("__rel") != 0, F.lit("BLANKET")).otherwise(F.lit("STANDARD")))
    hdr = (po.filter(F.col("approved")).groupBy(F.col("po_num").alias("__h_num"), F.col("po_type").alias("__h_type"))
           .agg(F.count_distinct("po_header_id").alias("__h_n"), F.min("po_header_id").alias("__h_id")))
    ln = (po.groupBy(F.col("po_header_id").alias("__l_h"), F.col("line_num").alias("__l_num"))
          .agg(F.count_distinct("po_line_id").alias("__l_n"), F.min("po_line_id").alias("__l_id")))
    rl = (po.filter(F.col("release_approved")).groupBy(F.col("po_line_id").alias("__r_l"),
                                                       F.col("release_num").alias("__r_num"))
          .agg(F.lit(1).alias("__r_n")))
    sh = (po.groupBy(F.col("po_line_id").alias("__s_l"), F.col("release_num").alias("__s_rel"),
                     F.col("shipment_num").alias("__s_num"))
          .agg(F.count_distinct("line_location_id").alias("__s_n"), F.min("line_location_id").alias("__s_id")))
    di = (po.groupBy(F.col("line_location_id").alias("__d_s"))
          .agg(F.count_distinct("distribution_id").alias("__d_n"),
               F.min_by(F.struct("distribution_id", "ship_to_org_id",
                                 (F.col("quantity") - F.col("quantity_received")).alias("remaining_qty")),
                        "distribution_id").alias("__d")))
    x = l.join(hdr, (F.col("document_num") == F.col("__h_num")) & (F.col("__type") == F.col("__h_type")), "left")
    h_ok = F.col("__h_n") == 1
    x = x.withColumn("po_header_id", F.when(h_ok, F.col("__h_id")))
    x = x.join(ln, (F.col("po_header_id") == F.col("__l_h")) & (F.col("document_line_num") == F.col("__l_num")), "left")
    l_ok = h_ok & (F.col("__l_n") == 1)
    x = x.withColumn("po_line_id", F.when(l_ok, F.col("__l_id")))
    x = x.join(rl, (F.col("po_line_id") == F.col("__r_l")) & (F.col("__rel") == F.col("__r_num")), "left")
    r_ok = l_ok & ((F.col("__type") == "STANDARD") | F.col("__r_n").isNotNull())
    x = x.join(sh, (F.col("po_line_id") == F.col("__s_l")) & (F.col("__rel") == F.col("__s_rel"))
               & (F.col("document_shipment_line_num") == F.col("__s_num")) & r_ok, "left")
    s_ok = r_ok & (F.col("__s_n") == 1)
    x = x.withColumn("line_location_id", F.when(s_ok, F.col("__s_id")))
    x = x.join(di, F.col("line_location_id") == F.col("__d_s"), "left")
    d_ok = s_ok & (F.col("__d_n") == 1)
    failed = (F.when(~F.coalesce(h_ok, F.lit(False)), F.lit("HEADER"))
              .when(~F.coalesce(l_ok, F.lit(False)), F.lit("LINE"))
              .when(~F.coalesce(r_ok, F.lit(False)), F.lit("RELEASE"))
              .when(~F.coalesce(s_ok, F.lit(False)), F.lit("SHIPMENT"))
              .when(~F.coalesce(d_ok, F.lit(False)), F.lit("DISTRIBUTION")))
    x = (x.withColumn("failed_step", failed)
         .withColumn("distribution_id", F.when(d_ok, F.col("__d.distribution_id")))
         .withColumn("ship_to_org_id", F.when(d_ok, F.col("__d.ship_to_org_id")))
         .withColumn("remaining_qty", F.when(d_ok, F.col("__d.remaining_qty")).cast("decimal(19,4)")))
    return x.drop(*[c for c in x.columns if c.startswith("__")])


PO_SHIPMENT_MATCH_SQL = """
with l as (select *, coalesce(release_num, 0) as rel,
                  case when coalesce(release_num, 0) <> 0 then 'BLANKET' else 'STANDARD' end as typ
           from receipt_feed where record_level = 'LINE'),
h as (select po_num, po_type, count(distinct po_header_id) as n, min(po_header_id) as id
      from po_shipments where approved group by all),
ln as (select po_header_id, line_num, count(distinct po_line_id) as n, min(po_line_id) as id
       from po_shipments group by all),
rl as (select distinct po_line_id, release_num from po_shipments where release_approved),
sh as (select po_line_id, release_num, shipment_num, count(distinct line_location_id) as n,
              min(line_location_id) as id from po_shipments group by all),
di as (select line_location_id, count(distinct distribution_id) as n, min(distribution_id) as id
       from po_shipments group by all),
x as (select l.event_id, l.record_id, l.typ,
             case when h.n = 1 then h.id end as hid,
             case when h.n = 1 and ln.n = 1 then ln.id end as lid,
             (h.n = 1 and ln.n = 1 and (l.typ = 'STANDARD' or rl.po_line_id is not null)) as rok,
             sh.n as sn, sh.id as sid
      from l left join h on h.po_num = l.document_num and h.po_type = l.typ
      left join ln on ln.po_header_id = h.id and h.n = 1 and ln.line_num = l.document_line_num
      left join rl on rl.po_line_id = ln.id and ln.n = 1 and h.n = 1 and rl.release_num = l.rel
      left join sh on sh.po_line_id = ln.id and ln.n = 1 and h.n = 1 and sh.release_num = l.rel
                   and sh.shipment_num = l.document_shipment_line_num),
y as (select x.*, case when coalesce(rok, false) and sn = 1 then sid end as llid from x),
z as (select y.*, di.n as dn, di.id as did from y left join di on di.line_location_id = y.llid)
select z.event_id, z.record_id, z.hid as po_header_id, z.lid as po_line_id, z.llid as line_location_id,
       case when z.dn = 1 then z.did end as distribution_id,
       case when z.dn = 1 then p.ship_to_org_id end as ship_to_org_id,
       cast(case when z.dn = 1 then p.quantity - p.quantity_received end as decimal(19,4)) as remaining_qty,
       case when z.hid is null then 'HEADER' when z.lid is null then 'LINE' when not z.rok then 'RELEASE'
            when z.llid is null then 'SHIPMENT' when coalesce(z.dn, 0) <> 1 then 'DISTRIBUTION' end as failed_step
from z left join po_shipments p on p.distribution_id = z.did and z.dn = 1
"""


def shipment_availability(po_shipments: DataFrame) -> DataFrame:
    """Per PO shipment, net delivered and corrected quantity to expense or inventory."""
    return (po_shipments.select("line_location_id", F.inline("receipts"))
            .filter(F.col("txn_type").isin("DELIVER", "CORRECT")
                    & F.col("destination_type").isin("EXPENSE", "INVENTORY"))
            .groupBy(F.col("line_location_id").alias("__ll")).agg(F.sum("quantity").alias("available")))


def with_correction_check(matched: DataFrame, po_shipments: DataFrame) -> DataFrame:
    """Adds ``available`` and ``ok`` to lines already matched to their shipment."""
    out = matched.join(shipment_availability(po_shipments), F.col("line_location_id") == F.col("__ll"),
                       "left").drop("__ll")
    return out.withColumn("ok", F.coalesce(F.col("available") >= F.abs(F.col("quantity")), F.lit(False)))


def check_corrections(lines: DataFrame, po_shipments: DataFrame) -> DataFrame:
    """Corrections need enough delivered quantity on their matched shipment."""
    corr = lines.filter(norm_type() == "CORRECT")
    return with_correction_check(match_po_shipment(corr, po_shipments), po_shipments)


def correction_balance_check_sql() -> str:
    return f"""
with m as ({PO_SHIPMENT_MATCH_SQL}),
c as (select l.event_id, l.record_id, l.quantity from receipt_feed l
      where l.record_level = 'LINE' and upper(trim(l.txn_type)) = 'CORRECT'),
a as (select line_location_id, sum(r.quantity) as available
      from (select line_location_id, unnest(receipts) as r from po_shipments)
      where r.txn_type in ('DELIVER', 'CORRECT') and r.destination_type in ('EXPENSE', 'INVENTORY')
      group by line_location_id)
select c.event_id, c.record_id, a.available, coalesce(a.available >= abs(c.quantity), false) as ok
from c join m on m.event_id = c.event_id and m.record_id is not distinct from c.record_id
left join a on a.line_location_id = m.line_location_id
"""


# ---------------------------------------------------------------------------
# Whole-event rejection and interface rows


def quick_line_verdicts(feed: DataFrame, code_lookups: DataFrame) -> DataFrame:
    """Quick line screen used before (or instead of) full line validation: a
    line is rejected without a non-zero quantity, a document number, or an
    enabled unit of measure."""
    uoms = (code_lookups.filter((F.col("lookup_type") == "UOM") & F.col("enabled"))
            .select(F.col("code").alias("__u")).distinct().withColumn("__u_ok", F.lit(True)))
    lines = level(feed, "LINE").join(uoms, F.col("uom") == F.col("__u"), "left")
    bad = (F.col("quantity").isNull() | (F.col("quantity") == 0) | F.col("document_num").isNull()
           | F.col("__u_ok").isNull())
    return lines.withColumn("verdict", F.when(bad, F.lit("R")).otherwise(F.lit("V"))).drop("__u", "__u_ok")


def reject_whole_events(feed: DataFrame, lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Events with a rejected line or header: every record to E (VALIDATION), header attempts + 1.

    ``lines`` are the feed's line records with their ``verdict``. Each gives one
    row, also where records repeat or have no record id.
    """
    judged = lines.select("event_id", "verdict")
    if headers is not None:
        judged = judged.unionByName(headers.select("event_id", "verdict"))
    bad_events = judged.filter(F.col("verdict") == "R").select("event_id").distinct()
    attempts = F.when(F.col("record_level") == "HEADER", F.coalesce(F.col("attempts"), F.lit(0)) + 1).otherwise(
        F.col("attempts")).cast("int").alias("attempts")
    others = feed.filter(~F.col("record_level").eqNullSafe("LINE")).select(
        *RECORD_COLS, attempts, F.lit(False).alias("sibling_error"))
    records = others.unionByName(lines.select(
        "event_id", F.lit("LINE").alias("record_level"), "record_id",
        (F.col("attempts") if "attempts" in lines.columns else F.lit(None)).cast("int").alias("attempts"),
        F.coalesce(F.col("verdict") == "V", F.lit(False)).alias("sibling_error")))
    return records.join(bad_events, "event_id", "left_semi").select(
        *RECORD_COLS, F.lit("E").alias("new_status"), F.lit("VALIDATION").alias("error_type"), "attempts",
        "sibling_error")


WHOLE_EVENT_REJECTION_SQL = """
with u as (select distinct code from code_lookups where lookup_type = 'UOM' and enabled),
l as (select f.*, f.record_level = 'LINE' and (f.quantity is null or f.quantity = 0 or f.document_num is null
                                                or u.code is null) as bad
      from receipt_feed f left join u on u.code = f.uom),
b as (select distinct event_id from l where bad)
select f.event_id, f.record_level, f.record_id, 'E' as new_status, 'VALIDATION' as error_type,
       cast(case when f.record_level = 'HEADER' then coalesce(f.attempts, 0) + 1 else f.attempts end as integer)
         as attempts,
       coalesce(f.record_level = 'LINE' and not f.bad, false) as sibling_error
from l f
where f.event_id in (select event_id from b)
"""


def build_receipt_interface(header_ok: DataFrame, open_lines: DataFrame) -> DataFrame:
    """Interface rows: valid headers with a non-correction open line, and their open lines.

    ``header_ok`` holds (event_id, record_id) of valid headers; ``open_lines``
    the open LINE records. Deliveries go out as receipts; every emitted record
    becomes P (published).
    """
    lines = open_lines.join(header_ok.select("event_id").distinct(), "event_id", "left_semi")
    t = norm_type()
    lines = lines.withColumn("__t", F.when(t == "DELIVER", F.lit("RECEIVE")).otherwise(t))
    with_receipt = lines.filter(~t.eqNullSafe("CORRECT")).select("event_id").distinct()
    headers = header_ok.join(with_receipt, "event_id", "left_semi")
    h_rows = headers.select("event_id", F.lit("HEADER").alias("level"), "record_id",
                            F.lit(None).cast("string").alias("txn_type"),
                            F.lit(None).cast("decimal(18,4)").alias("quantity"), F.lit("P").alias("new_status"))
    l_rows = lines.select("event_id", F.lit("LINE").alias("level"), "record_id", F.col("__t").alias("txn_type"),
                          F.col("quantity").cast("decimal(18,4)").alias("quantity"), F.lit("P").alias("new_status"))
    return h_rows.unionByName(l_rows)


def verdicts_from_statuses(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Verdicts read from the current statuses: a header is valid when it and
    its event are still U, a line is open when it is still U."""
    ev = level(feed, "EVENT").filter(F.col("status") == "U").select("event_id").distinct()
    headers = level(feed, "HEADER").filter(F.col("status") == "U").join(ev, "event_id", "left_semi")
    lines = level(feed, "LINE").filter(F.col("status") == "U")
    return headers.select("event_id", "record_id"), lines


RECEIPT_INTERFACE_ROWS_SQL = """
with h as (select h.event_id, h.record_id from receipt_feed h
           where h.record_level = 'HEADER' and h.status = 'U'
             and exists (select 1 from receipt_feed e where e.event_id = h.event_id and e.record_level = 'EVENT'
                         and e.status = 'U')),
l as (select l.* from receipt_feed l where l.record_level = 'LINE' and l.status = 'U'
      and l.event_id in (select event_id from h))
select h.event_id, 'HEADER' as level, h.record_id, null::varchar as txn_type, null::decimal(18,4) as quantity,
       'P' as new_status
from h where h.event_id in (select event_id from l where upper(trim(txn_type)) is distinct from 'CORRECT')
union all
select event_id, 'LINE', record_id,
       case when upper(trim(txn_type)) = 'DELIVER' then 'RECEIVE' else upper(trim(txn_type)) end,
       cast(quantity as decimal(18,4)), 'P'
from l
"""


# ---------------------------------------------------------------------------
# Correction allocation


QUANTITY = "decimal(28,4)"
POSTINGS = "event_id bigint, record_id bigint, target_txn_id bigint, target_type string, amount decimal(38,4)"


def allocate(corrections: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Spread corrections (``distribution_id``, ``txn_id``, ``need`` > 0) over
    deliveries (``distribution_id``, ``txn_id``, ``parent_txn_id``, ``cap`` > 0).

    ``need`` and ``cap`` are decimals. The id of a correction may be a struct.
    Corrections consume cumulative need in ``txn_id`` order; deliveries offer
    cumulative capacity newest ``txn_id`` first. A correction takes from a
    delivery the overlap of their intervals on that shared axis. The overlap
    is found by one sweep over the interval start points (a window per
    distribution), so the work is linear in corrections plus deliveries,
    never their product. Each take is emitted, negative, on the delivery and
    again on its parent receipt. Need beyond all capacity stays unallocated.
    """
    dist = Window.partitionBy("distribution_id")
    c = (corrections.withColumn("end", F.sum("need").over(dist.orderBy("txn_id")
                                                          .rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("start", F.col("end") - F.col("need")))
    d = (deliveries.withColumn("end", F.sum("cap").over(dist.orderBy(F.col("txn_id").desc())
                                                        .rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("start", F.col("end") - F.col("cap")))
    totals_c = corrections.groupBy("distribution_id").agg(F.sum("need").alias("need_total"))
    totals_d = deliveries.groupBy("distribution_id").agg(F.sum("cap").alias("cap_total"))
    c_id = corrections.schema["txn_id"].dataType
    points = (c.select("distribution_id", "start", F.lit(0).alias("kind"), F.col("txn_id").alias("c_id"),
                       F.lit(None).cast("bigint").alias("d_id"), F.lit(None).cast("bigint").alias("parent"))
              .unionByName(d.select("distribution_id", "start", F.lit(1).alias("kind"), F.lit(None).cast(c_id).alias("c_id"),
                                    F.col("txn_id").alias("d_id"), F.col("parent_txn_id").alias("parent"))))
    points = points.join(totals_c, "distribution_id").join(totals_d, "distribution_id")
    order = dist.orderBy("start", "kind")
    sweep = order.rowsBetween(Window.unboundedPreceding, 0)
    seg = (points.withColumn("cur_c", F.last("c_id", ignorenulls=True).over(sweep))
           .withColumn("cur_d", F.last(F.when(F.col("d_id").isNotNull(), F.struct("d_id", "parent")),
                                       ignorenulls=True).over(sweep))
           .withColumn("next", F.lead("start").over(order)))
    limit = F.least(F.col("need_total"), F.col("cap_total"))
    seg = seg.withColumn("len", F.least(F.coalesce(F.col("next"), limit), limit) - F.col("start"))
    seg = seg.filter((F.col("len") > 0) & F.col("cur_c").isNotNull() & F.col("cur_d").isNotNull())
    take = seg.groupBy("distribution_id", "cur_c", "cur_d").agg(F.sum("len").alias("take"))
    targets = F.array(F.struct(F.col("cur_d.d_id").alias("target_txn_id"), F.lit("DELIVER").alias("target_type")),
                      F.struct(F.col("cur_d.parent").alias("target_txn_id"), F.lit("RECEIVE").alias("target_type")))
    return (take.select(F.col("cur_c").alias("correction_txn_id"), (-F.col("take")).alias("amount"), F.inline(targets))
            .filter(F.col("target_txn_id").isNotNull())
            .select("correction_txn_id", "target_txn_id", "target_type", "amount"))


def receipt_entries(po_shipments: DataFrame) -> DataFrame:
    """Receiving transactions of each distribution, with exact quantities."""
    entries = po_shipments.select("distribution_id", F.inline("receipts"))
    return entries.withColumn("quantity", F.col("quantity").cast(QUANTITY))


def delivery_history(po_shipments: DataFrame) -> DataFrame:
    return receipt_entries(po_shipments).filter((F.col("txn_type") == "DELIVER") & (F.col("quantity") > 0)).select(
        "distribution_id", "txn_id", "parent_txn_id", F.col("quantity").alias("cap"))


def allocate_corrections(po_shipments: DataFrame, legacy_receipt_num: str | None = None) -> DataFrame:
    """Allocate the negative CORRECT entries of each distribution's history
    over its deliveries (positive corrections are rejected, not returned).
    ``legacy_receipt_num`` limits the corrections to one legacy receipt."""
    corr = receipt_entries(po_shipments).filter((F.col("txn_type") == "CORRECT") & (F.col("quantity") < 0))
    if legacy_receipt_num is not None:
        corr = corr.filter(F.col("legacy_receipt_num") == legacy_receipt_num)
    corr = corr.select("distribution_id", "txn_id", F.abs("quantity").alias("need"))
    return allocate(corr, delivery_history(po_shipments)).withColumn("amount", F.col("amount").cast("double"))


def remaining_deliveries(po_shipments: DataFrame, posted: DataFrame | None = None) -> DataFrame:
    """Deliveries with what earlier corrections left of them: those in the receiving
    history and those ``posted`` by earlier runs (``target_txn_id``, ``target_type``, ``amount``)."""
    taken = allocate_corrections(po_shipments).select("target_txn_id", "target_type",
                                                      F.col("amount").cast(QUANTITY).alias("amount"))
    if posted is not None:
        taken = taken.unionByName(posted.select("target_txn_id", "target_type", F.col("amount").cast(QUANTITY)))
    taken = (taken.filter(F.col("target_type") == "DELIVER").groupBy(F.col("target_txn_id").alias("txn_id"))
             .agg(F.sum("amount").alias("taken")))
    left = F.col("cap") + F.coalesce("taken", F.lit(0))
    return (delivery_history(po_shipments).join(taken, "txn_id", "left").withColumn("cap", left.cast(QUANTITY))
            .filter(F.col("cap") > 0).drop("taken"))


def post_corrections(lines: DataFrame, po_shipments: DataFrame, posted: DataFrame | None = None) -> DataFrame:
    """Post correction lines (``event_id``, ``record_id``, ``distribution_id``, ``quantity`` < 0)
    against what is left of their deliveries, newest first, in the order of events and records.

    One row per correction and delivery and one for the delivery's receipt. What finds
    no delivery gives a row SHORT without target. A correction that is ``posted``
    already isn't posted again.
    """
    corrections = lines.select("distribution_id", F.struct("event_id", "record_id").alias("txn_id"),
                               F.abs(F.col("quantity").cast(QUANTITY)).alias("need")).filter(F.col("need") > 0)
    if posted is not None:
        done = posted.select(F.struct("event_id", "record_id").alias("txn_id")).distinct()
        corrections = corrections.join(done, "txn_id", "left_anti")
    corrections = checkpointed(corrections)
    if corrections.isEmpty():
        return lines.sparkSession.createDataFrame([], POSTINGS)
    # only the shipments that are corrected; a few of all deliveries
    corrected = po_shipments.join(corrections.select("distribution_id").distinct(), "distribution_id", "left_semi")
    takes = checkpointed(allocate(corrections, checkpointed(remaining_deliveries(corrected, posted))))
    found = (takes.filter(F.col("target_type") == "DELIVER").groupBy(F.col("correction_txn_id").alias("txn_id"))
             .agg(F.sum("amount").alias("found")))
    missing = F.col("need") + F.coalesce("found", F.lit(0))
    short = (corrections.groupBy("txn_id").agg(F.sum("need").alias("need")).join(found, "txn_id", "left")
             .filter(missing > 0)
             .select(F.col("txn_id").alias("correction_txn_id"), F.lit(None).cast("bigint").alias("target_txn_id"),
                     F.lit("SHORT").alias("target_type"), (-missing).alias("amount")))
    return takes.unionByName(short).select("correction_txn_id.*", "target_txn_id", "target_type",
                                           F.col("amount").cast("decimal(38,4)").alias("amount"))


CORRECTION_ALLOCATION_SQL = """
with r as (select distribution_id, unnest(receipts, recursive := true) from po_shipments),
c as (select distribution_id, txn_id, -quantity as need,
             sum(-quantity) over (partition by distribution_id order by txn_id) as ce
      from r where txn_type = 'CORRECT' and quantity < 0),
d as (select distribution_id, txn_id, parent_txn_id, quantity as cap,
             sum(quantity) over (partition by distribution_id order by txn_id desc) as de
      from r where txn_type = 'DELIVER' and quantity > 0),
t as (select c.txn_id as cid, d.txn_id as did, d.parent_txn_id as pid,
             least(c.ce, d.de) - greatest(c.ce - c.need, d.de - d.cap) as take
      from c join d on d.distribution_id = c.distribution_id)
select cid as correction_txn_id, did as target_txn_id, 'DELIVER' as target_type, -take as amount from t where take > 1e-12
union all
select cid, pid, 'RECEIVE', -take from t where take > 1e-12 and pid is not null
"""


# ---------------------------------------------------------------------------
# Attempt reset and audit


def reset_attempts(feed: DataFrame, since: dt.datetime, threshold: int = ATTEMPT_RESET_THRESHOLD) -> DataFrame:
    """Unfinished events created since the cut-off with ``threshold`` or more
    attempts, and their headers, back to 1 attempt."""
    ev = level(feed, "EVENT").filter(~F.col("status").isin("I", "G", "P") & (F.col("created_ts") >= F.lit(since))
                                     & (F.col("attempts") >= threshold))
    ids = ev.select("event_id").distinct()
    hdr = level(feed, "HEADER").join(ids, "event_id", "left_semi")
    return ev.unionByName(hdr).select(*RECORD_COLS, F.lit(1).cast("int").alias("attempts"))


def attempt_reset_sql(since: dt.datetime, threshold: int = ATTEMPT_RESET_THRESHOLD) -> str:
    return f"""
with e as (select * from receipt_feed where record_level = 'EVENT' and status not in ('I', 'G', 'P')
           and created_ts >= timestamp '{since.isoformat(sep=' ')}' and attempts >= {threshold})
select event_id, record_level, record_id, 1 as attempts from e
union all
select event_id, record_level, record_id, 1 from receipt_feed
where record_level = 'HEADER' and event_id in (select event_id from e)
"""


def receipt_audit(header_verdicts: DataFrame, line_verdicts: DataFrame, phase: str = "VALIDATION") -> DataFrame:
    """Passed and failed counts per record level; each record counted once."""
    h = header_verdicts.select(F.lit("HEADER").alias("record_level"), F.col("verdict"))
    l = line_verdicts.select(F.lit("LINE").alias("record_level"), F.col("verdict"))
    return h.unionByName(l).groupBy("record_level").agg(
        F.count_if(F.col("verdict") == "V").alias("passed"),
        F.count_if(F.col("verdict") != "V").alias("failed")).select(
        F.lit(phase).alias("phase"), "record_level", "passed", "failed")


def receipt_audit_sql() -> str:
    return f"""
with h as (select status as v from ({RECEIPT_HEADER_VALIDATION_SQL})),
u as (select distinct code from code_lookups where lookup_type = 'UOM' and enabled),
l as (select case when f.quantity is null or f.quantity = 0 or f.document_num is null or u.code is null
                  then 'R' else 'V' end as v
      from receipt_feed f left join u on u.code = f.uom where f.record_level = 'LINE')
select 'VALIDATION' as phase, 'HEADER' as record_level, count(*) filter (where v = 'V') as passed,
       count(*) filter (where v <> 'V') as failed from h
union all
select 'VALIDATION', 'LINE', count(*) filter (where v = 'V'), count(*) filter (where v <> 'V') from l
"""


# ---------------------------------------------------------------------------
# Line validation and the end-to-end run

LINE_CHECKS = ("NO_RECORD_ID", "NO_TXN_TYPE", "PERIOD_NOT_OPEN", "ITEM_NOT_ACTIVE", "NO_CATEGORY", "BAD_UOM",
               "BAD_QUANTITY", "NO_PO_MATCH", "ITEM_NOT_IN_ORG", "NO_ITEM_COST", "CORRECTION_EXCEEDS_RECEIPTS",
               "POSITIVE_CORRECTION", "HEADER_REJECTED")


def validate_receipt_lines(lines: DataFrame, header_verdicts: DataFrame, po_shipments: DataFrame,
                           code_lookups: DataFrame, orgs: DataFrame, org_items: DataFrame,
                           org_periods: DataFrame, item_costs: DataFrame,
                           item_categories: DataFrame | None = None, master_org_id: int = 122) -> DataFrame:
    """Line verdicts (V/R) with every failed check and the posting fields.

    Derives item (PO first, else the master item of the legacy number),
    destination (EXPENSE without item, else INVENTORY in the catalog group's
    subinventory, default RAW MTL), and matches the PO shipment. Checks use
    the ids just derived. A line that names no item needs a purchasing category,
    which must be valid on its day if ``item_categories`` are given. A rejected
    header rejects its lines.
    """
    x = enrich_lines_from_po(lines, po_shipments)
    x = match_po_shipment(x, po_shipments)
    tx = norm_type()
    x = x.withColumn("txn_type_norm", tx)
    master = (org_items.filter(F.col("org_id") == master_org_id)
              .groupBy(F.col("item_number").alias("__mn"))
              .agg(F.min_by(F.struct("item_id", "enabled", "active_from", "active_to"), "item_id").alias("__m")))
    x = x.join(master, F.trim("legacy_item_num") == F.col("__mn"), "left")
    item_named = F.col("legacy_item_num").isNotNull()
    day = F.col("txn_date").cast("timestamp")
    active = (F.col("__m.enabled") & (F.col("__m.active_from") <= day)
              & (F.col("__m.active_to").isNull() | (F.col("__m.active_to") > day)))
    x = x.withColumn("item_id", F.coalesce("po_item_id", F.col("__m.item_id")))
    # units disabled by flag or by an end date on or before the transaction are ignored;
    # one row per code and per name, carrying the latest end date (NULL = open)
    uom_rows = code_lookups.filter((F.col("lookup_type") == "UOM") & F.col("enabled"))
    far = F.lit("9999-12-31").cast("date")
    by_code = uom_rows.groupBy(F.col("code").alias("__uc")).agg(F.max(F.coalesce("end_date", far)).alias("__uc_end"))
    by_name = uom_rows.groupBy(F.upper("meaning").alias("__un")).agg(
        F.max(F.coalesce("end_date", far)).alias("__un_end"))
    x = (x.join(by_code, F.col("uom") == F.col("__uc"), "left")
         .join(by_name, F.upper("uom") == F.col("__un"), "left")
         .withColumn("__uc_ok", F.coalesce(F.col("__uc_end") > F.col("txn_date"), F.lit(False)))
         .withColumn("__un_ok", F.coalesce(F.col("__un_end") > F.col("txn_date"), F.lit(False))))
    # purchasing period of the ship-to org
    x = with_period(x, org_periods, "txn_date", org_col="ship_to_org_id", prefix="__pp_")
    open_flags = (org_periods.filter(~F.col("is_adjustment")).dropDuplicates(["org_id", "period_id"])
                  .select(F.col("org_id").alias("__po_org"), F.col("period_id").alias("__po_pid"),
                          F.col("purchasing_open").alias("__p_open")))
    x = x.join(open_flags, (F.col("ship_to_org_id") == F.col("__po_org"))
               & (F.col("__pp_period_id") == F.col("__po_pid")), "left")
    in_org = (org_items.select(F.col("item_id").alias("__ii"), F.col("org_id").alias("__io"),
                               F.col("inventory_item").alias("__inv_item"), "catalog_group")
              .dropDuplicates(["__ii", "__io"]))
    x = x.join(in_org, (F.col("item_id") == F.col("__ii")) & (F.col("ship_to_org_id") == F.col("__io")), "left")
    subinv = (code_lookups.filter(F.col("lookup_type") == "CATALOG_SUBINV")
              .groupBy(F.upper("code").alias("__cg")).agg(F.min("description").alias("__cg_sub")))
    x = x.join(subinv, F.upper("catalog_group") == F.col("__cg"), "left")
    x = with_posting_cost(x, orgs, org_periods, item_costs, "txn_date", org_col="ship_to_org_id",
                          out_col="__item_cost")
    x = with_correction_check(x, po_shipments).withColumnRenamed("ok", "__corr_ok")
    hv = header_verdicts.groupBy(F.col("event_id").alias("__he")).agg(
        F.bool_or(F.col("verdict") == "R").alias("__h_bad"))
    x = x.join(hv, F.col("event_id") == F.col("__he"), "left")
    category_ok = F.col("po_category").isNotNull()
    if item_categories is not None:
        valid = item_categories.filter("enabled").select(
            F.col("category").alias("po_category"), F.coalesce("active_from", F.lit("0001-01-01").cast("date")).alias("__from"),
            F.least(F.coalesce("active_to", far), F.coalesce("disable_date", far)).alias("__to"))
        spans = valid.groupBy("po_category").agg(F.collect_list(F.struct("__from", "__to")).alias("__spans"))
        x = x.join(spans, "po_category", "left")
        txn_day = F.to_date("txn_date")
        category_ok = F.coalesce(F.exists("__spans", lambda v: (v["__from"] <= txn_day) & (txn_day <= v["__to"])), F.lit(False))
    receiving_type = tx.isin("RECEIVE", "DELIVER")
    has_item = F.col("item_id").isNotNull()
    errors = error_list(
        (F.col("record_id").isNull(), "NO_RECORD_ID"),
        (F.col("txn_type").isNull(), "NO_TXN_TYPE"),
        (~F.coalesce(F.col("__p_open"), F.lit(False)), "PERIOD_NOT_OPEN"),
        (item_named & ~F.coalesce(active, F.lit(False)), "ITEM_NOT_ACTIVE"),
        (~item_named & ~category_ok, "NO_CATEGORY"),
        (~F.col("__uc_ok") & ~F.col("__un_ok"), "BAD_UOM"),
        (receiving_type & ~F.coalesce(F.col("quantity") > 0, F.lit(False)), "BAD_QUANTITY"),
        (F.col("failed_step").isNotNull(), "NO_PO_MATCH"),
        (has_item & F.col("ship_to_org_id").isNotNull() & F.col("__ii").isNull(), "ITEM_NOT_IN_ORG"),
        (has_item & F.coalesce(F.col("__inv_item"), F.lit(False))
         & (F.col("__item_cost").isNull() | (F.col("__item_cost") == 0)), "NO_ITEM_COST"),
        ((tx == "CORRECT") & (F.col("quantity") < 0) & ~F.coalesce(F.col("__corr_ok"), F.lit(False)),
         "CORRECTION_EXCEEDS_RECEIPTS"),
        ((tx == "CORRECT") & (F.col("quantity") > 0), "POSITIVE_CORRECTION"),
        (F.coalesce(F.col("__h_bad"), F.lit(False)), "HEADER_REJECTED"))
    destination = F.when(tx == "CORRECT", F.col("po_destination_type")).when(
        has_item, F.lit("INVENTORY")).otherwise(F.lit("EXPENSE"))
    x = (x.withColumn("errors", errors)
         .withColumn("verdict", F.when(F.size("errors") == 0, F.lit("V")).otherwise(F.lit("R")))
         .withColumn("destination_type", destination)
         .withColumn("subinventory", F.when(destination == "INVENTORY", F.coalesce(F.col("__cg_sub"),
                                                                                   F.lit("RAW MTL"))))
         .withColumn("unit_cost", F.col("__item_cost")))
    return x.drop(*[c for c in x.columns if c.startswith("__")])


def apply_statuses(feed: DataFrame, decisions: DataFrame) -> DataFrame:
    """New status (and attempts, when given) per record; later decisions in the
    frame's ``priority`` order win. Keys are matched null-safely."""
    d = decisions
    if "attempts" not in d.columns:
        d = d.withColumn("attempts", F.lit(None).cast("int"))
    if "priority" not in d.columns:
        d = d.withColumn("priority", F.lit(0))
    best = d.groupBy("event_id", "record_level", "record_id").agg(
        F.max_by(F.struct(F.col("new_status").alias("__s"), F.col("attempts").alias("__a")), "priority")
        .alias("__d"))
    out = feed.join(best, (feed["event_id"] == best["event_id"]) & (feed["record_level"] == best["record_level"])
                    & feed["record_id"].eqNullSafe(best["record_id"]), "left")
    out = out.select(feed["*"], F.col("__d.__s").alias("__s"), F.col("__d.__a").alias("__a"))
    return (out.withColumn("status", F.coalesce("__s", "status"))
            .withColumn("attempts", F.coalesce("__a", "attempts")).drop("__s", "__a"))


def run_receipt_interface(feed: DataFrame, po_shipments: DataFrame, code_lookups: DataFrame, orgs: DataFrame,
                          org_items: DataFrame, org_periods: DataFrame, item_costs: DataFrame, mode: str = "U",
                          max_attempts: int = MAX_ATTEMPTS, event_id: int | None = None,
                          dedupe: bool = True, history: DataFrame | None = None,
                          item_categories: DataFrame | None = None, import_errors: DataFrame | None = None,
                          posted: DataFrame | None = None, reset_since: dt.datetime = DEFAULT_RESET_SINCE,
                          verdicts: tuple[DataFrame, DataFrame] | None = None
                          ) -> dict[str, DataFrame]:
    """One receiving run from a feed snapshot to the next.

    Mode U first marks orphans, then both modes ignore duplicate receipts,
    select events, validate headers and lines, reject whole events with any
    rejected line, publish valid events as interface rows (status P) and
    post their corrections against what is left of the deliveries.

    With ``import_errors``, what the receiving processor rejected, the run also
    settles what it published: records become imported or go into error, as does a
    correction that finds too little delivered, and exhausted attempt counters start
    again. ``posted`` holds the corrections of earlier runs.

    ``history`` optionally holds records settled earlier and kept elsewhere
    (incremental runs): they take part in duplicate screening only. ``verdicts`` are
    the ``headers`` and ``lines`` of an earlier run that judged the same records by the
    same masters; they hold for this run too.
    """
    decisions = []
    if mode == "U":
        orph = find_orphans(feed).select(*RECORD_COLS, "new_status", "attempts").dropDuplicates(list(RECORD_COLS))
        decisions.append(orph.withColumn("priority", F.lit(1)))
    if dedupe:
        known = feed
        if history is not None:
            cols = ["event_id", "record_level", "record_id", "status", *KEY]
            past = history.filter(F.col("record_level").isin("HEADER", "LINE")).select(*cols)
            known = feed.select(*cols).unionByName(past.join(feed.select("event_id").distinct(), "event_id",
                                                             "left_anti"))
        dups = (dedupe_new_receipts(feed).unionByName(dedupe_against_history(known))
                .join(feed.select("event_id").distinct(), "event_id", "left_semi").distinct())
        decisions.append(dups.withColumn("attempts", F.lit(None).cast("int")).withColumn("priority", F.lit(2)))
    if decisions:
        all_decisions = decisions[0] if len(decisions) == 1 else decisions[0].unionByName(decisions[1])
        screened = checkpointed(apply_statuses(feed, all_decisions))
    else:
        screened = feed
    selected = select_receipts(screened, mode, max_attempts, event_id).select("event_id")
    run = screened.join(selected, "event_id", "left_semi")
    if verdicts is None:
        headers = checkpointed(validate_receipt_headers(run, code_lookups, orgs))
        lines = checkpointed(validate_receipt_lines(level(run, "LINE"), headers, po_shipments, code_lookups, orgs,
                                                   org_items, org_periods, item_costs, item_categories))
    else:
        headers, lines = (checkpointed(v.join(selected, "event_id", "left_semi")) for v in verdicts)
    rejected = reject_whole_events(run, lines, headers)
    bad_events = rejected.select("event_id").distinct()
    ok_headers = headers.filter(F.col("verdict") == "V").join(bad_events, "event_id", "left_anti")
    ok_lines = lines.filter(F.col("verdict") == "V").join(bad_events, "event_id", "left_anti")
    interface = build_receipt_interface(ok_headers.select("event_id", "record_id"), ok_lines)
    # ids derived from natural keys: a rerun of the same snapshot gives the same ids
    interface = (interface.withColumn("interface_id", F.xxhash64("event_id", "level", "record_id"))
                 .withColumn("header_interface_id", F.xxhash64("event_id", F.lit("HEADER"))))
    published = interface.select("event_id").distinct()
    # the header counts as published even if only corrections go out, without a header row
    with_lines = run.filter(F.col("record_level") != "LINE").join(published, "event_id", "left_semi").select(
        *RECORD_COLS, F.lit("P").alias("new_status"))
    # a rejected event counts the attempt on the event as well as on its header
    rejected_attempts = F.when(F.col("record_level") == "EVENT", F.coalesce(F.col("attempts"), F.lit(0)) + 1) \
        .otherwise(F.col("attempts")).cast("int")
    sent_lines = interface.filter(F.col("level") == "LINE").select(
        "event_id", F.col("level").alias("record_level"), "record_id", "new_status")
    run_decisions = (rejected.select(*RECORD_COLS, "new_status", rejected_attempts.alias("attempts"))
                     .withColumn("priority", F.lit(3))
                     .unionByName(sent_lines.unionByName(with_lines)
                                  .withColumn("attempts", F.lit(None).cast("int")).withColumn("priority", F.lit(4))))
    next_state = apply_statuses(screened, run_decisions)
    corrections = (ok_lines.filter((F.col("txn_type_norm") == "CORRECT") & (F.col("quantity") < 0))
                   .join(published, "event_id", "left_semi"))
    postings = checkpointed(post_corrections(corrections, po_shipments, posted))
    audit = receipt_audit(headers, lines)
    if import_errors is not None:
        next_state = checkpointed(next_state)
        settled = settle_receipts(next_state, import_errors, postings, reset_since)
        audit = audit.unionByName(import_audit(next_state, settled))
        next_state = settled
    return {"next_state": next_state, "interface": interface, "postings": postings, "audit": audit,
            "headers": headers, "lines": lines, "rejected": rejected, "selected": selected}


def settle_receipts(state: DataFrame, import_errors: DataFrame, postings: DataFrame | None = None,
                    reset_since: dt.datetime = DEFAULT_RESET_SINCE) -> DataFrame:
    """Apply the receiving processor's errors, and those of corrections that found too little
    delivered, to the published records; then let exhausted attempt counters start again."""
    cols = [*RECORD_COLS, "message"]
    errors = import_errors.select(*cols)
    if postings is not None:
        errors = errors.unionByName(postings.filter(F.col("target_type") == "SHORT").select(
            "event_id", F.lit("LINE").alias("record_level"), "record_id",
            F.lit("Correction exceeds what is left of its deliveries").alias("message")))
    settled = checkpointed(apply_import_results(state, errors))
    resets = reset_attempts(settled, reset_since).withColumn("new_status", F.lit(None).cast("string"))
    return apply_statuses(settled, resets)


def apply_import_results(state: DataFrame, import_errors: DataFrame) -> DataFrame:
    """Settle published (P) events from the receiving processor's errors.

    ``import_errors`` holds (event_id, record_level, record_id, message).
    A header error puts the event and header in E and leaves its published
    lines L (not imported); a line error puts that line, its header and event
    in E. Lines without error of events without header error become I. Events
    with any error gain one attempt (once per run); error-free events become I.
    """
    errs = import_errors.select("event_id", "record_level", "record_id").distinct()
    per_event = errs.groupBy("event_id").agg(F.bool_or(F.col("record_level") == "HEADER").alias("__h_err"),
                                             F.lit(True).alias("__any_err"))
    line_err = errs.filter(F.col("record_level") == "LINE").select(
        F.col("event_id").alias("__le_ev"), F.col("record_id").alias("__le_id"), F.lit(True).alias("__line_err"))
    s = state.join(per_event, "event_id", "left").join(
        line_err, (F.col("event_id") == F.col("__le_ev")) & (F.col("record_id") == F.col("__le_id"))
        & (F.col("record_level") == "LINE"), "left").drop("__le_ev")
    published = F.col("status") == "P"
    any_err = F.coalesce("__any_err", F.lit(False))
    h_err = F.coalesce("__h_err", F.lit(False))
    is_line = F.col("record_level") == "LINE"
    new_status = (F.when(~published, F.col("status"))
                  .when(~any_err, F.lit("I"))
                  .when(is_line & F.coalesce("__line_err", F.lit(False)), F.lit("E"))
                  .when(is_line & h_err, F.lit("L"))
                  .when(is_line, F.lit("I"))
                  .otherwise(F.lit("E")))
    attempts = F.when(published & any_err & F.col("record_level").isin("EVENT", "HEADER"),
                      F.coalesce(F.col("attempts"), F.lit(0)) + 1).otherwise(F.col("attempts"))
    return (s.withColumn("attempts", attempts.cast("int")).withColumn("status", new_status)
            .drop("__h_err", "__any_err", "__le_id", "__line_err"))


def import_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """Import-phase counts: published headers and lines that were imported or failed."""
    pub = before.filter(F.col("status") == "P").select(*RECORD_COLS)
    res = after.join(pub, ["event_id", "record_level"], "left_semi").filter(F.col("record_level") != "EVENT")
    return res.groupBy("record_level").agg(
        F.count_if(F.col("status") == "I").alias("passed"),
        F.count_if(F.col("status") != "I").alias("failed")).select(
        F.lit("IMPORT").alias("phase"), "record_level", "passed", "failed")


def run_retry_cycles(feed: DataFrame, po_shipments: DataFrame, code_lookups: DataFrame, orgs: DataFrame,
                     org_items: DataFrame, org_periods: DataFrame, item_costs: DataFrame, import_errors: DataFrame,
                     item_categories: DataFrame | None = None, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Repeat retry runs (mode B), each with its settlement, until no event is selectable.

    Each failed cycle raises attempts, so at most ``max_attempts`` + 1 cycles run. Only the
    events that a cycle can select go into the next one. Returns the final status and
    attempts of every event.
    """
    def outcome(state: DataFrame) -> DataFrame:
        return level(state, "EVENT").groupBy("event_id").agg(
            F.max("status").alias("status"), F.max("attempts").alias("attempts"))

    final, state, posted, verdicts = [], feed, None, None
    for cycle in range(max_attempts + 1):
        # duplicates are screened once, against all events; later cycles only retry what is left
        res = run_receipt_interface(state, po_shipments, code_lookups, orgs, org_items, org_periods, item_costs,
                                    mode="B", max_attempts=max_attempts, dedupe=cycle == 0, posted=posted,
                                    item_categories=item_categories, import_errors=import_errors, verdicts=verdicts)
        state = checkpointed(res["next_state"])
        posted = res["postings"] if posted is None else posted.unionByName(res["postings"])
        if cycle == 1:  # the first settlement may add events; from then on the same ones are retried
            verdicts = res["headers"], res["lines"]
        retried = select_receipts(state, "B", max_attempts).select("event_id")
        final.append(outcome(state.join(retried, "event_id", "left_anti")))
        state = state.join(retried, "event_id", "left_semi")
        if state.isEmpty():
            break
    else:
        final.append(outcome(state))
    return reduce(DataFrame.unionByName, final)
