"""Hard negatives for contrastive training: rows of another label that score a little below a positive.

A row's score is its inner product with the anchor, each vector component first
turned into a whole number, so that scores are exact. The positives of an anchor are
its best rows of the same label. Around each positive lies a window of scores, and the
best rows of other labels inside it are the negatives.

The windows of an anchor overlap. Their upper limits cut the scores into slots that
don't: a row belongs to the slot of the lowest limit that it doesn't exceed. For each
slot the best rows are enough, found within each block of rows and merged by Spark.
All slots from a positive's own downwards then hold its answer.

Anchors and rows are dealt into blocks of bounded size, and each pair of blocks is one
group, so no task holds all anchors or all rows, whatever the labels.

Rows without id, label or vector, or with a missing or infinite component, take no
part. Of rows with the same id, the first by label and vector counts. Vectors of
different lengths have no inner product and never meet. Ties go by the smaller id. An
anchor without positives gives no rows, nor does an empty table. Other columns are not
read.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.llm.storage import saved

#: Vectors of a block, at most about; what a task holds depends on these alone.
ANCHORS_PER_BLOCK, ROWS_PER_BLOCK = 8_192, 65_536

FOUND = "anchor_id long, slot int, row_id long, score long"


def usable(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """``row_id``, ``label``, ``vector``, its ``dimensions`` and ``anchor`` of the rows that take part."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above all
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
            .groupBy(F.col("vec_id").cast("long").alias("row_id"))
            .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"),
                                F.size("embedding").alias("dimensions"), is_anchor.alias("anchor"))).alias("r"))
            .select("row_id", "r.*"))


def whole_numbers(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Vectors of equal length as a matrix of ``floor(scale * x)``."""
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in vectors.chunks])
    return np.floor(scale * flat.astype(np.float64)).reshape(len(vectors), len(flat) // len(vectors))


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Exact scores of all rows, for one anchor after the other."""
    largest = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * anchors.shape[1]
    if largest >= 1 << 53:  # floating point would round
        anchors, rows = anchors.astype(np.int64), rows.astype(np.int64)
    for begin in range(0, len(anchors), 64):
        yield from (anchors[begin:begin + 64] @ rows.T).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores, ties by the smaller id."""
    places = np.arange(len(scores))
    if len(scores) > most:
        places = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
    return places[np.lexsort((ids[places], -scores[places]))[:most]]


def slots_of(scores: np.ndarray, limits: list[int]) -> np.ndarray:
    """The last of the descending limits that each score doesn't exceed; -1 above all of them."""
    return np.searchsorted(-np.array(limits), -scores, "right") - 1


def best_in_slots(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], most: int, same_label: bool,
                  scale: int) -> DataFrame:
    """The best rows of each anchor and slot, with their ``place`` from 1.

    ``anchors`` have ``limits``, the descending upper limits of their slots, and
    ``least``, below which no score counts. ``blocks``: the number of blocks of both.
    """

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros((4, 0), np.int64)]
        if anchors.num_rows and rows.num_rows:
            ids, labels = rows["row_id"].to_numpy(), rows["label"].to_numpy()
            products = inner_products(whole_numbers(anchors["vector"], scale), whole_numbers(rows["vector"], scale))
            for anchor, scores in zip(anchors.drop(["vector"]).to_pylist(), products):
                fits = np.flatnonzero(((labels == anchor["label"]) == same_label) & (ids != anchor["row_id"])
                                      & (scores <= anchor["limits"][0]) & (scores >= anchor["least"]))
                slots = slots_of(scores[fits], anchor["limits"])
                for slot in np.unique(slots):
                    in_slot = fits[slots == slot]
                    chosen = in_slot[best(scores[in_slot], ids[in_slot], most)]
                    found.append(np.stack(np.broadcast_arrays(anchor["row_id"], slot, ids[chosen], scores[chosen])))
        anchor_id, slot, row_id, score = np.concatenate(found, axis=1)
        return pa.table({"anchor_id": anchor_id, "slot": slot.astype(np.int32), "row_id": row_id, "score": score})

    def dealt(side: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        return side.withColumn(own, F.pmod(F.xxhash64("row_id"), F.lit(n_own)).cast("int")).withColumn(other, every)

    cell = ["dimensions", "anchor_block", "row_block"]
    left = dealt(anchors, "anchor_block", blocks[0], "row_block", blocks[1]).groupBy(*cell)
    rows = rows.toDF(*rows.columns)  # anchors are rows too: gives the columns identities of their own
    right = dealt(rows, "row_block", blocks[1], "anchor_block", blocks[0]).groupBy(*cell)
    return first_of(left.cogroup(right).applyInArrow(search, FOUND), most, "anchor_id", "slot")


def first_of(found: DataFrame, most: int, *key: str) -> DataFrame:
    """The best rows of each key with their ``place``; Spark cuts each task's share before the shuffle."""
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "row_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """The best ``negatives`` of each anchor and positive, with their ``rank`` from 1.

    ``rows`` have ``vec_id``, ``embedding`` and ``label``. ``window``: the lowest and the
    highest score of a negative, in percent of the positive's; empty if that is below zero.
    """
    low, high = window
    rows = saved(usable(rows, is_anchor), "hard-negative-rows")
    anchors = rows.where("anchor")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    anchor_blocks = max(1, ceil(n_anchors / ANCHORS_PER_BLOCK))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = anchor_blocks, max(1, ceil(n_rows / ROWS_PER_BLOCK), tasks // anchor_blocks)

    whole = anchors.withColumns({"limits": F.array(F.lit((1 << 63) - 1)), "least": F.lit(-1 << 63)})
    pairs = saved(best_in_slots(whole, rows, blocks, positives, True, scale).select(
        "anchor_id", (F.col("place") - 1).alias("first_slot"), F.col("row_id").alias("positive_id"),
        F.col("score").alias("positive_score")), "hard-negative-positives")

    share = lambda percent: F.col("positive_score").cast("decimal(20,0)") * percent / 100
    limits = pairs.groupBy(F.col("anchor_id").alias("row_id")).agg(
        F.sort_array(F.collect_list(F.floor(share(high)).cast("long")), asc=False).alias("limits"),
        F.min(F.floor(share(low)).cast("long")).alias("least"))
    in_slots = best_in_slots(anchors.join(limits, "row_id"), rows, blocks, negatives, False, scale).drop("place")
    below = in_slots.join(pairs, "anchor_id").where("slot >= first_slot")
    return first_of(below, negatives, "anchor_id", "positive_id").where(
        F.col("score") >= share(low)).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("row_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
