"""Mix overlapping sources to target weights by minimum-cost flow.

A document may belong to several sources. Documents with the same set of sources
form a pattern; only the patterns' sizes reach the driver. A flow network routes
the words of each pattern to the quotas of its sources, where a second and third
pass over the same documents cost ever more, so documents repeat only where a
source can't fill its quota otherwise. A seeded hash then picks the documents
that get the last, partial pass.

A missing text has no words. A missing source is a source of its own, last in
order. Documents without words get the passes of their pattern and add nothing.
Repeated rows are separate documents.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.llm.flow import Network
from stockwise.llm.storage import saved

BUCKETS = 4096
MOST_PASSES = 3


def n_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def code_point_order(source: str | None):
    return source is None, source or ""


def cyclic_weights(sources: list, cycle: tuple = (1, 2, 3)) -> dict:
    """Weights that repeat ``cycle`` over the sources in code point order, a missing one last."""
    return {s: cycle[i % len(cycle)] for i, s in enumerate(sorted(sources, key=code_point_order))}


def capped_targets(sizes: dict, weights: dict, total: int, most: int = MOST_PASSES) -> dict:
    """Share ``total`` by weight; what exceeds ``most`` times a source's size goes to the others."""
    targets, open_sources, left = {}, set(sizes), float(total)
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * unit > most * sizes[s]}
        if not full:
            return targets | {s: weights[s] * unit for s in open_sources}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_sources -= full
    return targets


def route(patterns: dict, quotas: dict, most: int = MOST_PASSES) -> dict:
    """Words to take from each pattern: ``patterns`` maps a tuple of sources to its size.

    Pass number k over a pattern costs k * k for each word.
    """
    net, arcs = Network(), {}
    for pattern, size in patterns.items():
        arcs[pattern] = [net.add("all", ("pattern", pattern), size, k * k) for k in range(1, most + 1)]
        for source in pattern:
            net.add(("pattern", pattern), ("source", source), most * size)
    for source, quota in quotas.items():
        net.add(("source", source), "mix", round(quota))
    net.solve("all", "mix")
    return {pattern: sum(map(net.flow, of)) for pattern, of in arcs.items()}


@dataclass(frozen=True)
class Mix:
    """Documents with their passes, and the size and target of each source."""

    documents: DataFrame
    sources: DataFrame


def last_pass_limits(sizes: DataFrame, left: DataFrame) -> DataFrame:
    """Per pattern, the bucket and order value up to which documents get the last pass.

    Bucket totals find the one bucket in which the words run out; only that
    bucket's documents are put in order.
    """
    bucket = F.pmod("mix_order", F.lit(BUCKETS))
    totals = sizes.groupBy("mix_pattern", bucket.alias("bucket")).agg(F.sum("mix_size").alias("size"))
    until = F.sum("size").over(Window.partitionBy("mix_pattern").orderBy("bucket"))
    cut = (totals.withColumn("until", until).join(F.broadcast(left), "mix_pattern").where("until > left_over")
           .groupBy("mix_pattern").agg(F.min_by(F.struct("bucket", (F.col("left_over") - F.col("until")
                                                                    + F.col("size")).alias("room")), "bucket")
                                       .alias("cut")).select("mix_pattern", "cut.*"))
    filled = F.sum("mix_size").over(Window.partitionBy("mix_pattern").orderBy("mix_order"))
    inside = (sizes.withColumn("bucket", bucket).join(cut, ["mix_pattern", "bucket"])
              .withColumn("middle", filled - F.col("mix_size") / 2))
    return inside.groupBy("mix_pattern", "bucket").agg(
        F.max(F.when(F.col("middle") <= F.col("room"), F.col("mix_order"))).alias("last_order"))


def mix_sources(documents: DataFrame, sources: Column, weights: dict | None = None, seed: int = 17,
                most: int = MOST_PASSES) -> Mix:
    """Add ``mix_size`` and ``mix_passes`` (how often the mix takes the document) to every document.

    ``sources`` is an array column of the sources each document belongs to;
    ``weights`` maps sources to weights and defaults to ``cyclic_weights``. The
    distinct patterns, as many as a source catalogue has, are held on the driver
    and therefore broadcast.
    """
    spark = documents.sparkSession
    members = F.array_sort(F.array_distinct(sources))
    keyed = documents.withColumns({
        "mix_pattern": F.to_json(members),
        "mix_size": n_words(F.col("text")),
        "mix_order": F.xxhash64(F.lit(seed), "doc_id", "text"),
    })
    sizes = saved(keyed.select("mix_pattern", "mix_size", "mix_order"), "mix-sizes")
    found = {r.mix_pattern: r.size for r in
             sizes.groupBy("mix_pattern").agg(F.sum("mix_size").alias("size")).collect()}
    patterns = {tuple(json.loads(p)): size for p, size in found.items()}
    of_source: dict = {}
    for pattern, size in patterns.items():
        for source in pattern:
            of_source[source] = of_source.get(source, 0) + size
    targets = capped_targets(of_source, weights or cyclic_weights(list(of_source)), sum(found.values()), most)
    taken = route(patterns, targets, most)
    plan = [(p, *(divmod(taken[tuple(json.loads(p))], size) if size else (1, 0))) for p, size in found.items()]
    left = spark.createDataFrame(plan, "mix_pattern string, full_passes long, left_over long")
    limits = [tuple(r) for r in last_pass_limits(sizes, left).collect()]
    limits = spark.createDataFrame(limits, "mix_pattern string, cut_bucket long, last_order long")
    bucket = F.pmod("mix_order", F.lit(BUCKETS))
    again = (bucket < F.col("cut_bucket")) | ((bucket == F.col("cut_bucket"))
                                              & (F.col("mix_order") <= F.col("last_order")))
    mixed = (keyed.join(F.broadcast(left.join(limits, "mix_pattern", "left")), "mix_pattern")
             .withColumn("mix_passes", F.col("full_passes") + F.coalesce(again, F.lit(False)).cast("long"))
             .select(*[keyed[c] for c in documents.columns], "mix_size", "mix_passes"))
    sources_table = spark.createDataFrame([(s, n, float(targets[s])) for s, n in of_source.items()],
                                          "source string, source_size long, target double")
    return Mix(mixed, sources_table)
