"""Move documents to new shards of equal row counts while moving the fewest bytes.

The old shards' documents are grouped into blocks of similar size. A
minimum-cost flow assigns rows of each block to shards: staying is free, leaving
costs the block's mean bytes a row, and every shard takes its exact share of
rows. So crowded shards give away their smallest documents. Only block totals,
a number that does not grow with the corpus, reach the driver.

A missing text has no bytes. Repeated rows are separate rows. Rows that differ
in nothing but their other columns are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.llm.flow import Network
from stockwise.llm.storage import saved
from stockwise.session import new_run_dir

ROW_BYTES = 8
SPREAD = 256


def document_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text plus its length field."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def solve_transfers(blocks: list[tuple[int, int, int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """Assign rows to shards: (old shard, size class, new shard, rows), moving the fewest bytes.

    ``blocks``: (old shard, size class, rows, bytes). Row counts of the new
    shards differ by one at most.
    """
    net, total = Network(), sum(b[2] for b in blocks)
    stay, leave, arrive = {}, {}, {}
    for old, size_class, rows, size in blocks:
        block = ("block", old, size_class)
        net.add("all", block, rows)
        if old < shards:
            stay[old, size_class] = net.add(block, old, rows)
        leave[old, size_class] = net.add(block, "moving", rows, size / rows)
    for new in range(shards):
        arrive[new] = net.add("moving", new, total)
        net.add(new, "end", total // shards)
        net.add(new, "one more", 1)
    net.add("one more", "end", total % shards)
    net.solve("all", "end")
    moves = [(old, c, old, net.flow(a)) for (old, c), a in stay.items()]
    room = [[new, net.flow(a)] for new, a in arrive.items() if net.flow(a)]
    for (old, c), a in leave.items():
        rows = net.flow(a)
        while rows:
            part = min(rows, room[-1][1])
            moves.append((old, c, room[-1][0], part))
            rows -= part
            room[-1][1] -= part
            if not room[-1][1]:
                room.pop()
    return [m for m in moves if m[3]]


def reshard(documents: DataFrame, old_shard: Column, size: Column, shards: int) -> DataFrame:
    """Give every document its new ``shard``, its ``slot`` there (gapless from 0) and its ``old_shard``.

    Keeps the columns of ``documents``; columns of these three names are replaced.
    ``old_shard`` numbers the present shards from 0; a missing number counts as 0.
    ``size`` is the document's positive number of bytes.
    """
    spark = documents.sparkSession
    own = [c for c in documents.columns if c not in ("shard", "slot", "old_shard")]
    keyed = documents.select(
        *own, F.coalesce(old_shard.cast("int"), F.lit(0)).alias("old_shard"),
        F.floor(F.log2(size) * 2).cast("int").alias("size_class"), size.alias("row_bytes"),
        F.xxhash64(*own).alias("row_order"),
    ).withColumn("part", F.pmod("row_order", F.lit(SPREAD)).cast("int"))
    block, part = ["old_shard", "size_class"], ["old_shard", "size_class", "part"]
    counts = saved(keyed.groupBy(*part).agg(F.count("*").alias("rows"), F.sum("row_bytes").alias("size")), "shard-blocks")
    totals = counts.groupBy(*block).agg(F.sum("rows"), F.sum("size")).orderBy(*block).collect()
    filled, taken, cuts = [0] * shards, {}, []
    for old, size_class, new, rows in solve_transfers([tuple(r) for r in totals], shards):
        first = taken.get((old, size_class), 0)
        taken[old, size_class] = first + rows
        cuts.append((old, size_class, first, first + rows, new, filled[new] - first))
        filled[new] += rows
    cuts = spark.createDataFrame(cuts, "from_shard int, from_class int, first_row long, end_row long, "
                                       "shard int, shift long")
    before = counts.select(*part, (F.sum("rows").over(Window.partitionBy(*block).orderBy("part"))
                                   - F.col("rows")).alias("rows_before"))
    place = F.row_number().over(Window.partitionBy(*part).orderBy("row_order")) - 1
    numbered = (keyed.withColumn("place", place).join(before, part)
                .withColumn("place", F.col("place") + F.col("rows_before")))
    return (numbered.join(F.broadcast(cuts), F.expr(
        "old_shard = from_shard and size_class = from_class and place >= first_row and place < end_row"))
        .select(*own, "shard", (F.col("place") + F.col("shift")).alias("slot"), "old_shard"))


def rewrite_affected(sharded: DataFrame) -> tuple[str, list[int]]:
    """Write the shards that gained or lost rows to a new folder; returns it and their numbers.

    Files of other shards stay as they are. Each shard is a sub-folder ``shard=<number>``.
    Rows lie by old shard and place already, and such a stretch goes to one new shard or
    two, so each task writes few files and the texts are not dealt out again.
    """
    moved = sharded.where("shard != old_shard")
    affected = sorted({n for r in moved.select("shard", "old_shard").distinct().collect() for n in r})
    path = new_run_dir(sharded.sparkSession, "shards")
    (sharded.where(F.col("shard").isin(affected)).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
    return path, affected


def rewritten(documents: DataFrame, old_shard: Column, size: Column, shards: int) -> DataFrame:
    """All documents in their new shards, with ``shard``, ``slot`` and ``old_shard``.

    Shards that gain or lose rows are written and read back from their new files;
    the rows of the others are read from where they lie.
    """
    sharded = reshard(documents, old_shard, size, shards)
    path, affected = rewrite_affected(sharded)
    files = documents.sparkSession.read.schema(sharded.schema).parquet(path).select(sharded.columns)
    if len(affected) == shards:
        return files
    return files.unionAll(sharded.where(~F.col("old_shard").isin(affected)))
