"""Receiving rules on small hand-built rows (all values made up for the tests)."""

import random

from pyspark.sql import functions as F

from stockwise.operators import receiving

PO_SCHEMA = ("distribution_id bigint, receipts array<struct<txn_id:bigint, parent_txn_id:bigint, txn_type:string, "
             "txn_ts:timestamp, destination_type:string, quantity:double, legacy_receipt_num:string>>")


def brute_allocation(receipts):
    """Reference allocation by explicit interval overlap of every pair."""
    corr = sorted([r for r in receipts if r[2] == "CORRECT" and r[5] < 0], key=lambda r: r[0])
    dels = sorted([r for r in receipts if r[2] == "DELIVER" and r[5] > 0], key=lambda r: -r[0])
    out, need_end = {}, 0.0
    for c in corr:
        start, need_end = need_end, need_end + abs(c[5])
        cap_end = 0.0
        for d in dels:
            c0, cap_end = cap_end, cap_end + d[5]
            take = min(need_end, cap_end) - max(start, c0)
            if take > 1e-9:
                out[(c[0], d[0], "DELIVER")] = -take
                if d[1] is not None:
                    out[(c[0], d[1], "RECEIVE")] = -take
    return out


def test_worked_example(spark):
    rows = [(1, [(10, None, "RECEIVE", None, "RECEIVING", 15.0, "R1"),
                 (2, 10, "DELIVER", None, "INVENTORY", 10.0, "R1"),
                 (4, 10, "DELIVER", None, "INVENTORY", 5.0, "R1"),
                 (7, None, "CORRECT", None, "INVENTORY", -12.0, "R1"),
                 (8, None, "CORRECT", None, "INVENTORY", 3.0, "R1")])]
    got = {(r[0], r[1], r[2]): r[3] for r in receiving.allocate_corrections(
        spark.createDataFrame(rows, PO_SCHEMA)).collect()}
    # need 12 over deliveries 4 (5) and 2 (10), newest first; both share receipt 10
    assert got == {(7, 4, "DELIVER"): -5.0, (7, 2, "DELIVER"): -7.0, (7, 10, "RECEIVE"): got[(7, 10, "RECEIVE")]}
    assert sorted(r[3] for r in receiving.allocate_corrections(spark.createDataFrame(rows, PO_SCHEMA))
                  .filter("target_type = 'RECEIVE'").collect()) == [-7.0, -5.0]
    assert all(k[0] != 8 for k in got)


def test_sweep_matches_pairwise(spark):
    rnd = random.Random(7)
    rows, expected = [], {}
    tid = 100
    for dist in range(40):
        receipts = []
        for _ in range(rnd.randint(0, 6)):
            tid += 1
            receipts.append((tid, rnd.choice([None, tid - 1]), "DELIVER", None, "INVENTORY",
                             float(rnd.randint(0, 20)), "R"))
        for _ in range(rnd.randint(0, 4)):
            tid += 1
            receipts.append((tid, None, "CORRECT", None, "INVENTORY", float(rnd.randint(-25, 5)), "R"))
        rnd.shuffle(receipts)
        rows.append((dist, receipts))
        expected.update(brute_allocation(receipts))
    got = receiving.allocate_corrections(spark.createDataFrame(rows, PO_SCHEMA)).groupBy(
        "correction_txn_id", "target_txn_id", "target_type").agg(F.sum("amount").alias("a")).collect()
    got = {(r[0], r[1], r[2]): r[3] for r in got}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-6


FEED_SCHEMA = ("event_id bigint, record_level string, record_id bigint, status string, attempts int, "
               "created_ts timestamp, quantity int")


def test_import_results(spark):
    feed = spark.createDataFrame([
        (1, "EVENT", None, "P", 0, None, None), (1, "HEADER", 11, "P", 0, None, None),
        (1, "LINE", 111, "P", None, None, 5), (1, "LINE", 112, "P", None, None, 5),
        (2, "EVENT", None, "P", 1, None, None), (2, "HEADER", 21, "P", 1, None, None),
        (2, "LINE", 211, "P", None, None, 5),
        (3, "EVENT", None, "P", None, None, None), (3, "HEADER", 31, "P", None, None, None),
        (3, "LINE", 311, "P", None, None, 1),
        (4, "EVENT", None, "E", 2, None, None),
    ], FEED_SCHEMA)
    errors = spark.createDataFrame([(1, "LINE", 112, "x"), (2, "HEADER", 21, "y"), (2, "HEADER", 21, "z")],
                                   "event_id bigint, record_level string, record_id bigint, message string")
    out = {(r.event_id, r.record_level, r.record_id): (r.status, r.attempts)
           for r in receiving.apply_import_results(feed, errors).collect()}
    assert out[(1, "LINE", 112)][0] == "E" and out[(1, "LINE", 111)][0] == "I"
    assert out[(1, "HEADER", 11)] == ("E", 1) and out[(1, "EVENT", None)] == ("E", 1)
    assert out[(2, "HEADER", 21)] == ("E", 2)          # one attempt per run, not per error row
    assert out[(2, "LINE", 211)][0] == "L"
    assert out[(3, "EVENT", None)][0] == "I" and out[(3, "LINE", 311)][0] == "I"
    assert out[(4, "EVENT", None)] == ("E", 2)


def test_run_keeps_every_record(spark, sf_small):
    from stockwise.plans import jobs
    res = jobs._receipt_run(spark, sf_small, "U")
    feed = jobs.whole_receipt_feed(jobs.Tables(spark, sf_small))
    assert res["next_state"].count() == feed.count()
    statuses = {r[0] for r in res["next_state"].select("status").distinct().collect()}
    assert statuses <= {"U", "E", "I", "G", "P", "L", "V", "R"}


def test_each_record_of_a_rejected_event_gives_one_row(spark):
    from stockwise.operators import receiving

    # made up for the test: a repeated valid line, a valid line without id, and a line without quantity
    feed = spark.createDataFrame(
        [(1, "EVENT", None, 2, None), (1, "HEADER", 10, None, None), (1, "LINE", 11, None, 5.0),
         (1, "LINE", 11, None, 5.0), (1, "LINE", None, None, 3.0), (1, "LINE", 12, None, None),
         (2, "EVENT", None, 0, None), (2, "LINE", 21, None, 1.0)],
        "event_id long, record_level string, record_id long, attempts int, quantity double")
    lines = feed.where("record_level = 'LINE'").selectExpr("*", "if(quantity is null, 'R', 'V') as verdict")
    rows = receiving.reject_whole_events(feed, lines).collect()
    assert len(rows) == 6 and {r.event_id for r in rows} == {1}
    assert sum(r.sibling_error for r in rows) == 3
    assert [r.attempts for r in rows if r.record_level == "HEADER"] == [1]
