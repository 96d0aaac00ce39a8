"""Results do not depend on how the inputs are partitioned."""

import pytest

from stockwise.operators import receiving, resolve
from stockwise.plans import reports, valuation
from stockwise.sources.tables import Tables


def spread(t, n):
    return {name: getattr(t, name).repartition(n) for name in
            ("movements", "orgs", "org_items", "item_costs", "code_lookups", "cost_lines", "txn_types",
             "po_shipments", "org_periods")}


@pytest.mark.parametrize("n", [1, 7])
def test_partitioning_invariance(spark, sf_small, n):
    t = Tables(spark, sf_small)
    a, b = spread(t, 1), spread(t, n)

    def results(d):
        return [
            sorted(valuation.inventory_valuation(d["movements"], d["orgs"], d["org_items"], d["item_costs"],
                                                 d["code_lookups"], 30).collect()),
            sorted(reports.absorption_detail(d["movements"], d["cost_lines"], d["txn_types"], d["item_costs"],
                                             d["orgs"]).collect()),
            sorted(resolve.posting_unit_cost(d["movements"], d["orgs"], d["org_periods"], d["item_costs"]).collect()),
            sorted(receiving.allocate_corrections(d["po_shipments"]).collect()),
        ]
    assert results(a) == results(b)
