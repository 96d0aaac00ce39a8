"""Actual material cost of every item, rolled up from purchase prices through all production levels.

Batches are reduced to recipes first. All batches whose only output is one item count
as a single recipe of that item, so what the roll-up repeats grows with the items and
not with their movements. A batch with several outputs stays a recipe of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.plans.reports import WIP_COMP, WIP_ISSUE, typed_movements
from stockwise.session import checkpointed

#: Levels that one job computes before the costs are written and compared.
LEVELS_PER_JOB = 5


def purchase_prices(po_shipments: DataFrame) -> DataFrame:
    """``item_id`` and its ``price``: the average over all deliveries, weighted by their positive quantities."""
    taken = F.transform(F.filter("receipts", lambda r: (r["txn_type"] == "DELIVER") & (r["quantity"] > 0)),
                        lambda r: r["quantity"].cast("double"))
    delivered = po_shipments.select(
        "item_id", F.aggregate(taken, F.lit(0.0), lambda n, x: n + x).alias("quantity"),
        (F.col("unit_price").cast("double") * F.coalesce(F.col("rate").cast("double"), F.lit(1.0))).alias("price"))
    return (delivered.filter(F.col("item_id").isNotNull() & (F.col("quantity") > 0)).groupBy("item_id")
            .agg((F.sum(F.col("quantity") * F.col("price")) / F.sum("quantity")).alias("price")))


def recipes(movements: DataFrame, txn_types: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What each recipe takes and gives.

    ``inputs``: ``recipe``, ``item_id`` and ``quantity``. ``outputs``: ``recipe``, ``item_id`` and ``weight``,
    the part of the recipe's cost that falls on one unit of the item.
    """
    used, made = F.col("accounting_class") == WIP_ISSUE, F.col("accounting_class") == WIP_COMP
    quantity = F.col("quantity").cast("double")
    sums = checkpointed(
        typed_movements(movements.filter("batch_id is not null and item_id is not null"), txn_types)
        .filter(used | (made & (F.col("quantity") > 0))).groupBy("batch_id", "item_id")
        .agg(F.sum(F.when(used, F.abs(quantity))).alias("used"), F.sum(F.when(made, quantity)).alias("made")))
    batches = (sums.filter("made is not null").groupBy("batch_id")
               .agg(F.sum("made").alias("batch_output"), F.min("item_id").alias("first_item"), F.count("*").alias("n"))
               .withColumn("recipe", F.when(F.col("n") == 1, F.concat(F.lit("item "), "first_item"))
                           .otherwise(F.concat(F.lit("batch "), "batch_id"))))
    of_recipe = sums.join(batches.select("batch_id", "recipe", "batch_output", "n"), "batch_id")
    inputs = of_recipe.filter("used is not null").groupBy("recipe", "item_id").agg(F.sum("used").alias("quantity"))
    total = sums.filter("made is not null").groupBy("item_id").agg(F.sum("made").alias("item_output"))
    share = F.when(F.col("n") == 1, 1.0).otherwise(F.col("made") / F.col("batch_output"))
    outputs = (of_recipe.filter("made is not null").select("recipe", "item_id", share.alias("share")).distinct()
               .join(total, "item_id").select("recipe", "item_id", (F.col("share") / F.col("item_output")).alias("weight")))
    return checkpointed(inputs), checkpointed(outputs)


def material_cost_rollup(movements: DataFrame, txn_types: DataFrame, po_shipments: DataFrame,
                         tolerance: float = 1e-9, most_levels: int = 100) -> DataFrame:
    """``item_id``, ``source`` (MADE, BOUGHT or NONE) and ``unit_cost`` of each item that batches make or use.

    A bought item costs its average purchase price, 0 without any. A made item costs what its
    batches consumed, by its share of their output. As items may need each other in circles,
    made items start at 0 and are computed anew until no cost changes by more than
    ``tolerance`` of itself, at most ``most_levels`` times. Batches without output don't count.
    """
    inputs, outputs = recipes(movements, txn_types)
    made = outputs.select("item_id").distinct()
    bought = checkpointed(inputs.select("item_id").distinct().join(made, "item_id", "left_anti")
                          .join(purchase_prices(po_shipments), "item_id", "left"))
    paid = (inputs.join(bought, "item_id").groupBy("recipe")
            .agg(F.sum(F.col("quantity") * F.coalesce("price", F.lit(0.0))).alias("paid")))
    outputs = checkpointed(outputs.join(paid, "recipe", "left").withColumn("paid", F.coalesce("paid", F.lit(0.0))))
    inner = checkpointed(inputs.join(made, "item_id", "left_semi"))

    costs = made.withColumn("cost", F.lit(0.0))
    for level in range(0, most_levels, LEVELS_PER_JOB):
        before = costs
        for _ in range(min(LEVELS_PER_JOB, most_levels - level)):
            consumed = (inner.join(costs, "item_id").groupBy("recipe")
                        .agg(F.sum(F.col("quantity") * F.col("cost")).alias("consumed")))
            cost = F.col("weight") * (F.col("paid") + F.coalesce("consumed", F.lit(0.0)))
            costs = outputs.join(consumed, "recipe", "left").groupBy("item_id").agg(F.sum(cost).alias("cost"))
        costs = checkpointed(costs)
        # costs only rise from 0, so the change over several levels bounds that of the last one
        moved = F.abs(F.col("cost") - F.col("old")) > tolerance * F.abs("cost")
        if costs.join(before.withColumnRenamed("cost", "old"), "item_id").filter(moved).isEmpty():
            break
    source = F.when(F.col("price").isNull(), "NONE").otherwise("BOUGHT")
    return costs.select("item_id", F.lit("MADE").alias("source"), F.col("cost").alias("unit_cost")).unionAll(
        bought.select("item_id", source, F.coalesce("price", F.lit(0.0))))
