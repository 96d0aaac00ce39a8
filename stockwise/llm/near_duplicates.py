"""Groups of near-duplicate texts: ProbMinHash signatures, banding, exact verification.

ProbMinHash lets every shingle (run of five words) send points of a Poisson
process to random registers; each register keeps the shingle that reached it first.
A shingle's rate is its weight. Wording that is common in the corpus weighs less than rare
wording, down to ``LEAST_WEIGHT``; how often a text repeats a shingle doesn't matter. So two
signatures agree in a register with a probability equal to the probability Jaccard
similarity of the weighted shingles, and texts meet by what is their own rather than
by boilerplate. Once no shingle can arrive before what the registers hold, the
processes stop.

Texts that agree in a band of registers are candidates, and are linked if the exact
Jaccard similarity of their shingle sets is high enough. Linked texts form classes.
A first pass compares each text with two texts of each of its bands, which joins most
of a large group at little cost. The texts of bands that then still hold several
classes are joined exactly: similar sets share one of their rarest shingles (prefix
filter), so no link between them is missed.

Equal texts are in one class without comparison. A missing text is alone in its
class. A text of fewer than five words is one shingle; one without words equals
only the same text.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from stockwise.llm.storage import saved
from stockwise.llm.words import WordHashes, folded_words, mixed, shingle_hashes

SHINGLE = 5
ROWS = 5
BANDS = 32
#: Weight of the most common shingles. At a Jaccard similarity of 0.8, the weighted one is then at least 0.75.
LEAST_WEIGHT = 0.75
STEP = np.uint64(0x9E3779B97F4A7C15)
SLOTS = 1 << 18
PLACED = ("text_id", "root", "size", "place", "key")


def distinct_shingles(text: bytes | None, hashes: WordHashes) -> np.ndarray:
    return np.unique(shingle_hashes(hashes.of(folded_words(text)), SHINGLE))


def shingle_weights(documents: DataFrame) -> np.ndarray:
    """Weight of the shingles in each of a fixed number of slots, by their occurrences in all documents.

    Shingles of slots with at most twice the average load weigh 1, others less, in inverse proportion.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, load = WordHashes(), np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch.text:
                np.add.at(load, (distinct_shingles(text, hashes) & np.uint64(SLOTS - 1)).astype(np.int64), 1)
        slots = np.flatnonzero(load)
        yield pd.DataFrame({"slot": slots, "n": load[slots]})

    texts = documents.where("text is not null").select(F.col("text").cast("binary").alias("text"))
    counts = texts.mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    load = np.ones(SLOTS)
    load[counts.slot.to_numpy(np.int64)] = counts.n
    return np.clip(2 * load.mean() / load, LEAST_WEIGHT, 1).astype(np.float32)


def prob_min_hash(shingles: np.ndarray, weight: np.ndarray, owner: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """Signatures of several texts at once: the shingle that reached each register first.

    ``weight`` and ``owner`` are the rate and the text of each shingle. All processes advance by one arrival
    a turn, and leave once their next arrival comes too late for every register of the text.
    """
    first = np.full(texts * registers, np.inf)
    held = np.zeros(texts * registers, np.uint64)
    time, state, turn = np.zeros(len(shingles)), shingles.copy(), 0
    while len(shingles):
        turn += 1
        random = mixed(state + np.uint64(turn * int(STEP) % 2**64))
        time = time - np.log(((random >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / weight
        slot = owner * registers + (mixed(random) % np.uint64(registers)).astype(np.int64)
        sooner = np.flatnonzero(time < first[slot])
        order = sooner[np.argsort(-time[sooner], kind="stable")]  # the earliest arrival is written last
        first[slot[order]], held[slot[order]] = time[order], shingles[order]
        open_still = time < first.reshape(texts, registers).max(1)[owner]
        shingles, weight, owner, time, state = (a[open_still] for a in (shingles, weight, owner, time, state))
    return held.reshape(texts, registers)


def portions(batch: pd.DataFrame, most_bytes: int = 4 << 20) -> Iterator[pd.DataFrame]:
    """Cut a batch into runs of rows with about ``most_bytes`` of text each."""
    run = np.cumsum(batch.text.map(len)) // most_bytes
    return (part for _, part in batch.groupby(run, sort=False))


def signed_texts(documents: DataFrame) -> DataFrame:
    """``text_id``, the band keys and one byte of each register, once for each distinct text with words."""
    registers, weights = ROWS * BANDS, shingle_weights(documents)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, scale = WordHashes(), np.arange(1, ROWS + 1, dtype=np.uint64) * STEP
        for batch in batches:
            for part in portions(batch):
                sets = [distinct_shingles(t, hashes) for t in part.text]
                sizes = np.array([len(s) for s in sets])
                shingles = np.concatenate(sets)
                weight = weights[(shingles & np.uint64(SLOTS - 1)).astype(np.int64)]
                held = prob_min_hash(shingles, weight, np.repeat(np.arange(len(sets)), sizes), len(sets), registers)
                keys = mixed(held.reshape(-1, BANDS, ROWS) + scale).sum(2, dtype=np.uint64)
                keys = mixed(keys + np.arange(BANDS, dtype=np.uint64) * STEP).view(np.int64)
                out = pd.DataFrame({"text_id": part.text_id.to_numpy(), "bands": list(keys),
                                    "sketch": [row.tobytes() for row in held.astype(np.uint8)]})
                yield out[sizes > 0]

    texts = documents.where("text is not null").select(F.xxhash64("text").alias("text_id"),
                                                       F.col("text").cast("binary").alias("text"))
    signed = texts.mapInPandas(sign, "text_id long, bands array<long>, sketch binary")
    return saved(signed.dropDuplicates(["text_id"]), "signatures")


def estimated_similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal registers, less the share that agrees by chance in one byte."""
    if not len(a):
        return pd.Series([], dtype=float)
    left, right = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (a, b))
    return pd.Series(((left == right).mean(1) - 1 / 256) / (1 - 1 / 256))


def shingle_set(text: pd.Series) -> pd.Series:
    hashes = WordHashes()
    return pd.Series([np.unique(distinct_shingles(t, hashes).astype(np.uint32)).view(np.int32) for t in text])


def shared_bands(signed: DataFrame) -> DataFrame:
    """``band`` and ``text_id`` of the bands in which several texts agree."""
    members = signed.select("text_id", F.explode("bands").alias("band"))
    several = members.groupBy("band").count().where("count > 1").select("band")
    return saved(members.join(several, "band", "left_semi"), "bands")


def sets_of(documents: DataFrame, signed: DataFrame, members: DataFrame) -> DataFrame:
    """``text_id``, ``sketch`` and shingle ``set`` of each text that shares a band."""
    wanted = signed.select("text_id", "sketch").join(members.select("text_id").distinct(), "text_id", "left_semi")
    texts = (documents.where("text is not null").select(F.xxhash64("text").alias("text_id"), "text")
             .join(wanted, "text_id").select("text_id", "sketch", F.col("text").cast("binary").alias("text")))
    sets = texts.select("text_id", "sketch", pandas_udf(shingle_set, "array<int>")("text").alias("set"))
    return saved(sets.dropDuplicates(["text_id"]), "shingles")


def first_candidates(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of each text with two texts of each of its bands.

    One comes first in an order of the band's own. The other comes first in an order that all bands share,
    so the many bands of a large group mostly name the same text, and its pairs stay few.
    """
    orders = [F.xxhash64("text_id", "band"), F.xxhash64("text_id")]
    ends = members.groupBy("band").agg(F.array(*[F.min_by("text_id", o) for o in orders]).alias("ends"))
    pairs = members.join(ends, "band").select("text_id", F.explode("ends").alias("end")).where("text_id != end")
    return pairs.select(F.least("text_id", "end").alias("a"), F.greatest("text_id", "end").alias("b")).distinct()


def likely(sets: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Pairs whose signatures look similar. What this drops is left to the exact join."""
    estimate = pandas_udf(estimated_similarity, "double")
    a, b = (sets.select(F.col("text_id").alias(k), F.col("sketch").alias(f"sketch_{k}")) for k in "ab")
    return (pairs.join(a, "a").join(b, "b").where(estimate("sketch_a", "sketch_b") >= similarity - 0.1)
            .drop("sketch_a", "sketch_b"))


def verified(sets: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Those pairs whose shingle sets have at least the given Jaccard similarity."""
    a, b = (sets.select(F.col("text_id").alias(k), F.col("set").alias(f"set_{k}")) for k in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return saved(pairs.join(a, "a").join(b, "b")
                 .where(shared >= similarity * (F.size("set_a") + F.size("set_b") - shared) - 1e-9)
                 .drop("set_a", "set_b"), "verified")


def undecided(sets: DataFrame, members: DataFrame, classes: DataFrame) -> DataFrame:
    """``text_id``, its class ``root`` and shingle ``set`` of the texts in bands that hold several classes."""
    rooted = (members.join(classes, "text_id", "left")
              .select("band", "text_id", F.coalesce("root", "text_id").alias("root")))
    mixed_bands = rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    texts = rooted.join(mixed_bands, "band", "left_semi").select("text_id", "root").distinct()
    return saved(texts.join(sets.select("text_id", "set"), "text_id"), "undecided")


def rarest_shingles(texts: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of each text: as many as a similar text cannot all lack.

    ``text_id``, ``root``, ``size`` of the set, ``place`` of the ``shingle`` from 0, and whether it is a
    ``key`` also for larger sets. Shingles are ordered by the occurrences in their slot of a fixed
    number of slots. Any order that is the same for all texts gives the same links; this one gives few pairs.
    """
    slot = F.pmod("shingle", F.lit(SLOTS))
    counts = texts.select(F.explode("set").alias("shingle")).groupBy(slot.alias("slot")).count().collect()
    load = np.zeros(SLOTS, np.int64)
    for r in counts:
        load[r["slot"]] = r["count"]

    @pandas_udf("array<int>")
    def rarest(sets: pd.Series) -> pd.Series:
        return pd.Series([s[np.lexsort((s, load[s & (SLOTS - 1)]))[:len(s) - ceil(similarity * len(s) - 1e-9) + 1]]
                          for s in sets])

    keys = F.col("size") - F.ceil(2 * similarity / (1 + similarity) * F.col("size") - 1e-9) + 1
    return saved(texts.select("text_id", "root", F.size("set").alias("size"), F.posexplode(rarest("set")).alias(
        "place", "shingle")).withColumn("key", F.col("place") < keys), "rarest-shingles")


def exact_candidates(texts: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a, b) of texts of different classes that can be similar, by their rarest shingles.

    In a pair, the smaller set must share one of its keys, the sizes must be close enough, and what
    follows the first shared shingle must suffice. Of each shingle, the class with most texts is
    compared with the others only, so a large class costs no more than its members.
    """
    rare = rarest_shingles(texts, similarity)
    shared = (rare.groupBy("shingle", "root").agg(F.count("*").alias("n"), F.max("key").alias("key"))
              .groupBy("shingle").agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.max("key").alias("key"),
                                      F.count("*").alias("roots")).where("key and roots > 1"))
    rare = saved(rare.join(shared.select("shingle", "largest"), "shingle"), "shared-shingles")
    x = rare.where("root != largest").select("shingle", *[F.col(c).alias(f"{c}_x") for c in PLACED])
    y = rare.select("shingle", *[F.col(c).alias(f"{c}_y") for c in PLACED])
    enough = similarity / (1 + similarity) * (F.col("size_x") + F.col("size_y")) - 1e-6
    pairs = x.join(y, "shingle").where(
        (F.col("root_x") != F.col("root_y"))
        & F.expr("(size_x <= size_y and key_x) or (size_y <= size_x and key_y)")
        & (F.least("size_x", "size_y") >= similarity * F.greatest("size_x", "size_y") - 1e-6)
        & (F.least(F.expr("size_x - place_x"), F.expr("size_y - place_y")) >= enough))
    swap = F.col("text_id_x") > F.col("text_id_y")
    ends = [F.when(swap, F.col(f"{c}_{q}")).otherwise(F.col(f"{c}_{p}")).alias(name)
            for c, p, q, name in (("text_id", "x", "y", "a"), ("text_id", "y", "x", "b"),
                                  ("root", "x", "y", "root_a"), ("root", "y", "x", "root_b"))]
    return pairs.select(*ends).distinct()


def connected(links: DataFrame) -> DataFrame:
    """Smallest member (``root``) of the connected component of each linked ``text_id``.

    Alternates two steps until every node hangs on a root: hang the larger neighbours
    of every node, then all its smaller ones, on the smallest node around it.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        both = edges.unionAll(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        edges = saved(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                      .distinct(), "links")
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        edges = saved(edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
                      .where("a != b").distinct(), "links")
        # a node that hangs on two others, or hangs on one and holds one, is not settled
        ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("hangs")),
                                              F.struct(F.col("b").alias("node"), F.lit(0).alias("hangs")))).alias("e"))
        if ends.groupBy("e.node").agg(F.sum("e.hangs").alias("hangs"), F.count("*").alias("n")).where(
                "hangs > 0 and n > 1").isEmpty():
            return edges.select(F.col("a").alias("text_id"), F.col("b").alias("root"))


def text_classes(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``text_id`` and ``root`` of every text that is linked to a different text."""
    signed = signed_texts(documents)
    members = shared_bands(signed)
    sets = sets_of(documents, signed, members)
    classes = connected(verified(sets, likely(sets, first_candidates(members), similarity), similarity))
    texts = undecided(sets, members, classes)
    links = verified(texts, exact_candidates(texts, similarity), similarity)
    joined = connected(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    moved = classes.join(joined.select(F.col("text_id").alias("root"), F.col("root").alias("new_root")),
                         "root", "left").select("text_id", F.coalesce("new_root", "root").alias("root"))
    return saved(moved.unionAll(joined), "classes")


def near_duplicate_classes(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row for each document: ``doc_id``, ``text_id`` and its ``class_id``, the lowest document id of its class."""
    keyed = documents.select("doc_id", F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_id"))
    rooted = (keyed.join(text_classes(documents, similarity), "text_id", "left")
              .withColumn("root", F.coalesce("root", "text_id")))
    first = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return (rooted.join(first, "root", "left")
            .select("doc_id", "text_id", F.coalesce("class_id", "doc_id").alias("class_id")))


def first_of_each_class(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One document of each class, with its columns; documents without a text all stay."""
    classes = text_classes(documents, similarity)
    keyed = documents.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_id"))
    first = (keyed.join(classes, "text_id", "left").groupBy(F.coalesce("root", "text_id"))
             .agg(F.min(F.struct("doc_id", "text_id")).alias("f")).select("f.*"))
    rows = documents.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_id"),
                                                      F.struct(*documents.columns).alias("row"))
    first = first.withColumnsRenamed({"doc_id": "first_id", "text_id": "first_text"})
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_id") == F.col("first_text"))
    kept = rows.join(first, same, "left_semi").dropDuplicates(["doc_id", "text_id"]).select("row.*")
    return kept.unionAll(documents.where("text is null"))
