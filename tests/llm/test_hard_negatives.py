"""Hard negatives against a search of all pairs, with odd vectors among them."""

import random
from math import floor, isfinite

import pytest
from pyspark.sql import functions as F

from stockwise.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def vectors(n, seed=1, size=6):
    chosen = random.Random(seed)
    return [(i, [chosen.randrange(-64, 65) / 64 for _ in range(size)], chosen.randrange(3), "x") for i in range(n)]


ODD = [
    (1001, None, 1, "x"), (1002, [1.0] * 6, None, "x"), (1003, [float("nan")] + [1.0] * 5, 1, "x"),
    (1004, [float("inf")] + [1.0] * 5, 1, "x"), (1005, [None] + [1.0] * 5, 1, "x"), (None, [1.0] * 6, 1, "x"),
    (1006, [], 1, "x"), (1007, [], 2, "x"), (1008, [1.0, 1.0], 1, "x"), (1010, [0.5, 1.0], 1, "x"),
    (1011, [0.5, 0.5], 2, "x"), (20, [9.0] * 6, 9, "y"),
    *[(2000 + i, [0.5] * 6, i % 2, "copy") for i in range(40)],
]


def plain(rows, positives, negatives, low, high):
    kept = {}
    for i, v, label, _ in rows:
        if None not in (i, v, label) and all(x is not None and isfinite(x) for x in v):
            kept[i] = min(kept.get(i, (label, v)), (label, v))
    whole = {i: (label, [floor(256 * x) for x in v]) for i, (label, v) in kept.items()}
    out = []
    for a, (label, v) in whole.items():
        if a % 10:
            continue
        others = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in whole.items()
                        if i != a and len(w) == len(v))
        for ps, p, _ in [x for x in others if x[2] == label][:positives]:
            fits = [(n, ns) for ns, n, other in others if other != label and low * -ps <= -100 * ns <= high * -ps]
            out += [(a, p, rank, n, -ps, -ns) for rank, (n, ns) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(8_192, 65_536), (7, 40)])
def test_equals_a_search_of_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", blocks[1])
    rows = vectors(300) + ODD
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, 4, 6)
    assert sorted(map(tuple, found.collect())) == plain(rows, 4, 6, 30, 90)


def test_large_components_stay_exact(spark):
    rows = [(i, [float(1 << 22), float(i)], i % 2, "x") for i in range(30)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, 2, 3, (0, 100))
    assert sorted(map(tuple, found.collect())) == plain(rows, 2, 3, 0, 100)


def test_no_rows_or_no_anchors_give_an_empty_table(spark):
    for rows in ([], vectors(5)):
        frame = spark.createDataFrame(rows, SCHEMA)
        assert hard_negatives.hard_negatives(frame, F.lit(False)).count() == 0
