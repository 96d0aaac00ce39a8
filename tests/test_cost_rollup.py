"""Material cost roll-up: hand-worked batches made up for the test, and a plain computation over whole tables."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D

import pytest

from stockwise.plans import cost_rollup
from stockwise.sources.tables import Tables
from tests.rows import table

TYPES = [dict(type_id=1, type_name="issue", reason_code="WI", txn_code="D", accounting_class="WIP ISSUE"),
         dict(type_id=2, type_name="completion", reason_code="WC", txn_code="A", accounting_class="WIP COMP")]


def rolled(spark, base, moves, purchases):
    rows = [dict(txn_id=n, type_id=t, batch_id=b, item_id=i, quantity=D(q)) for n, (t, b, i, q) in enumerate(moves)]
    day = dt.datetime(2026, 1, 5)
    bought = [dict(distribution_id=n, item_id=i, unit_price=D(p), rate=r,
                   receipts=received and [
                       dict(txn_id=k, parent_txn_id=None, txn_type=kind, txn_ts=day, destination_type=None, quantity=q,
                            legacy_receipt_num=None) for k, (kind, q) in enumerate(received)])
              for n, (i, p, r, received) in enumerate(purchases)]
    out = cost_rollup.material_cost_rollup(
        table(spark, base, "movements", rows), table(spark, base, "txn_types", TYPES),
        table(spark, base, "po_shipments", bought)).collect()
    assert len({r.item_id for r in out}) == len(out)
    return {r.item_id: (r.source, pytest.approx(r.unit_cost)) for r in out}


def test_costs_pass_through_levels_and_circles(spark, sf_small):
    moves = [(1, "a", 10, -4), (1, "a", 11, -1), (2, "a", 20, 5), (2, "a", 21, 15),  # two outputs share by quantity
             (1, "b", 20, -10), (2, "b", 30, 2), (2, "b", 30, -1),  # a negative completion doesn't count
             (1, "c", 10, -10), (1, "c", 40, -5), (2, "c", 40, 10),  # item 40 needs half of itself
             (1, "d", 12, -7), (1, None, 10, -100)]  # neither has an output
    purchases = [(10, 2, None, [("DELIVER", 30.0), ("RECEIVE", 99.0), ("DELIVER", -5.0)]), (10, 3, None, [("DELIVER", 10.0)]),
                 (10, 9, None, None), (12, 5, None, [("DELIVER", 1.0)])]
    # item 10 costs (30 * 2 + 10 * 3) / 40 = 2.25, so batch a costs 9, or 0.45 a unit
    assert rolled(spark, sf_small, moves, purchases) == {
        10: ("BOUGHT", 2.25), 11: ("NONE", 0.0), 20: ("MADE", 0.45), 21: ("MADE", 0.45), 30: ("MADE", 2.25),
        40: ("MADE", 4.5)}
    assert rolled(spark, sf_small, [], purchases) == {}


def test_whole_tables_match_a_plain_computation(spark, sf_small):
    t = Tables(spark, sf_small)
    kinds = {r.type_id: r.accounting_class for r in t.txn_types.collect()}
    used, made = defaultdict(float), defaultdict(float)
    for r in t.movements.where("batch_id is not null").collect():
        if kinds.get(r.type_id) == "WIP ISSUE":
            used[r.batch_id, r.item_id] += abs(float(r.quantity))
        elif kinds.get(r.type_id) == "WIP COMP" and r.quantity > 0:
            made[r.batch_id, r.item_id] += float(r.quantity)
    output, total = defaultdict(float), defaultdict(float)
    for (batch, item), q in made.items():
        output[batch] += q
        total[item] += q
    spent, quantity = defaultdict(float), defaultdict(float)
    for r in t.po_shipments.collect():
        for x in r.receipts or []:
            if x.txn_type == "DELIVER" and (x.quantity or 0) > 0:
                spent[r.item_id] += float(x.quantity) * float(r.unit_price) * float(1 if r.rate is None else r.rate)
                quantity[r.item_id] += float(x.quantity)
    items = {i for b, i in used if b in output} | set(total)
    cost = {i: 0.0 if i in total or not quantity[i] else spent[i] / quantity[i] for i in items}
    for _ in range(100):
        batch_cost, new = defaultdict(float), dict.fromkeys(total, 0.0)
        for (batch, item), q in used.items():
            if batch in output:
                batch_cost[batch] += q * cost[item]
        for (batch, item), q in made.items():
            new[item] += batch_cost[batch] * q / output[batch] / total[item]
        settled = all(abs(new[i] - cost[i]) <= 1e-9 * abs(new[i]) for i in new)
        cost |= new
        if settled:
            break
    got = {r.item_id: r.unit_cost for r in
           cost_rollup.material_cost_rollup(t.movements, t.txn_types, t.po_shipments).collect()}
    assert got == pytest.approx(cost, rel=1e-7)
