"""Find benchmark passages in training texts with a positional inverted index.

The index holds postings (term, document, position, neighbouring words) of the
corpus for the terms that searches start from: the rarest term of every window
of an item's words, by the corpus frequencies. A posting list shifted by the
term's offset in the item gives the places where a copy could start; the rest of
the window is then compared around that place, outwards from the rare term. Every
occurrence of a window holds its rarest term, so all are found.

Only DataFrame functions are used. Missing and empty texts have no words, match
nothing and are kept in the results. Rows with the same ``doc_id`` and text get the same findings.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.llm.storage import saved

#: Terms that one broadcast holds; more terms take another pass over the texts for each such block.
TERMS_PER_PASS = 1_000_000


def words_of(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    folded = F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.array_remove(F.split(folded, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def text_key(text: Column) -> Column:
    return F.xxhash64(text).alias("text_key")


def occurrences(documents: DataFrame, terms: DataFrame, *carried: Column) -> DataFrame:
    """Every occurrence (``term``, ``pos``) of the given terms, with columns computed at that place.

    ``terms`` has one column, ``term``, without repeats. It is broadcast in blocks of bounded size.
    """
    places = (documents.select("doc_id", text_key(F.col("text")), words_of(F.col("text")).alias("words"))
              .select("doc_id", "text_key", "words", F.posexplode_outer("words").alias("pos", "term")))
    blocks = ceil(terms.count() / TERMS_PER_PASS) or 1
    return reduce(DataFrame.unionAll, (
        places.join(F.broadcast(terms.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == k)), "term")
        .select("term", "doc_id", "text_key", "pos", *carried) for k in range(blocks)))


def left_of(words: Column, pos: Column, reach: int) -> Column:
    """Up to ``reach`` words before a position, the nearest first."""
    n = F.least(pos, F.lit(reach))
    return F.reverse(F.slice(words, pos - n + 1, n))


def right_of(words: Column, pos: Column, reach: int) -> Column:
    return F.slice(words, pos + 2, F.lit(reach))


def anchors(documents: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """The rarest term of every window of each item, with the item's words on either side.

    ``item_id``, ``term``, ``offset`` in the item, ``item_left``, ``item_right`` and
    ``needed``: the window, or the whole item where that is shorter.
    """
    worded = saved(items.select("item_id", text_key(F.col("text")), words_of(F.col("text")).alias("words"))
                   .where(F.size("words") > 0).distinct(), "benchmark-words")
    terms = worded.select(F.explode("words").alias("term")).distinct()
    counts = occurrences(documents, terms).groupBy("term").count()
    placed = worded.select("item_id", "text_key", F.posexplode("words").alias("offset", "term"))
    ranked = (placed.join(counts, "term", "left").groupBy("item_id", "text_key")
              .agg(F.array_sort(F.collect_list(F.struct("offset", F.coalesce("count", F.lit(0)).alias("n"))))
                   .alias("rarity")))
    needed = F.least(F.size("words"), F.lit(window))
    rarest = F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.size("words") - F.col("needed") + 1),
        lambda start: F.array_min(F.transform(F.slice("rarity", start, F.col("needed")),
                                              lambda x: F.struct(x["n"], x["offset"])))["offset"]))
    ranked = ranked.withColumnsRenamed({"item_id": "ranked_id", "text_key": "ranked_key"})
    same_item = F.col("item_id").eqNullSafe(F.col("ranked_id")) & (F.col("text_key") == F.col("ranked_key"))
    found = (worded.join(ranked, same_item)
             .withColumn("needed", needed).withColumn("offset", F.explode(rarest)))
    return saved(found.select(
        "item_id", F.col("words")[F.col("offset")].alias("term"), "offset", "needed",
        left_of(F.col("words"), F.col("offset"), window - 1).alias("item_left"),
        right_of(F.col("words"), F.col("offset"), window - 1).alias("item_right")), "benchmark-anchors")


def build_index(documents: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """Stored postings of the given terms, each with up to ``reach`` words on either side."""
    return saved(occurrences(documents, terms,
                             left_of(F.col("words"), F.col("pos"), reach).alias("left"),
                             right_of(F.col("words"), F.col("pos"), reach).alias("right")), "postings")


def equal_run(a: Column, b: Column) -> Column:
    """Number of equal elements at the start of two arrays."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True)
    return F.when(differs > 0, differs - 1).otherwise(F.size(a)).cast("int")


def phrase_matches(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Stretches of documents that hold windows of items, word for word.

    ``doc_id``, ``text_key``, ``item_id``, ``first_pos`` and ``last_pos``. Every
    word of a stretch belongs to an occurrence of a window of that item.
    """
    starts = anchors(documents, items, window)
    index = build_index(documents, starts.select("term").distinct(), window - 1)
    run = (index.join(starts, "term")
           .withColumn("before", equal_run(F.col("left"), F.col("item_left")))
           .withColumn("after", equal_run(F.col("right"), F.col("item_right")))
           .where("before + after + 1 >= needed"))
    return run.select("doc_id", "text_key", "item_id", (F.col("pos") - F.col("before")).alias("first_pos"),
                      (F.col("pos") + F.col("after")).alias("last_pos")).distinct()


def proximity_matches(documents: DataFrame, items: DataFrame, within: int = 20) -> DataFrame:
    """Documents in which an item's two rarest terms stand at most ``within`` words apart.

    ``doc_id``, ``text_key``, ``item_id``, ``first_pos`` and ``last_pos``, one row for each such pair of places.
    """
    worded = items.select("item_id", F.explode(F.array_distinct(words_of(F.col("text")))).alias("term")).distinct()
    counts = occurrences(documents, worded.select("term").distinct()).groupBy("term").count()
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy("count", "term"))
    rare = saved(worded.join(counts, "term").withColumn("rank", rank).where("rank <= 2"), "rare-terms")
    index = build_index(documents, rare.select("term").distinct(), 0).drop("left", "right")
    lists = index.join(rare, "term").withColumn("cell", F.floor(F.col("pos") / within))
    near = F.explode(F.array(*[F.col("cell") + k for k in (-1, 0, 1)]))
    a = lists.where("rank = 1").withColumn("cell", near).withColumnRenamed("pos", "a")
    b = lists.where("rank = 2").withColumnRenamed("pos", "b").select(
        F.col("doc_id").alias("other_id"), "text_key", "item_id", "cell", "b")
    pairs = a.join(b, ["text_key", "item_id", "cell"]).where(
        F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.abs(F.col("a") - F.col("b")) <= within))
    return pairs.select("doc_id", "text_key", "item_id", F.least("a", "b").alias("first_pos"),
                        F.greatest("a", "b").alias("last_pos")).distinct()


def contamination(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Words covered by matches and the items matched, for each document that has any.

    ``doc_id``, ``text_key``, ``n_hit``, ``items`` (sorted as strings).
    """
    key = ["doc_id", "text_key"]
    order = Window.partitionBy(*key).orderBy("first_pos", "last_pos").rowsBetween(Window.unboundedPreceding, -1)
    spans = matches.select(*key, "first_pos", "last_pos").distinct()
    seen = F.coalesce(F.max("last_pos").over(order), F.lit(-1))
    covered = (spans.withColumn("n", F.greatest(
        F.lit(0), F.col("last_pos") - F.greatest(F.col("first_pos") - 1, seen)))
        .groupBy(*key).agg(F.sum("n").cast("long").alias("n_hit")))
    items = (matches.select(*key, F.col("item_id").cast("string").alias("item")).distinct()
             .groupBy(*key).agg(F.array_sort(F.collect_set("item")).alias("items"))
             .withColumnsRenamed({"doc_id": "item_doc", "text_key": "item_key"}))
    same = (F.col("text_key") == F.col("item_key")) & F.col("doc_id").eqNullSafe(F.col("item_doc"))
    return covered.join(items, same).drop("item_doc", "item_key")


def without_contaminated(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Documents that hold no window of any item."""
    hit = (phrase_matches(documents, items, window)
           .select(F.col("doc_id").alias("hit_doc_id"), F.col("text_key").alias("hit_text_key")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("hit_doc_id")) & (F.xxhash64("text") == F.col("hit_text_key"))
    return documents.join(hit, same, "left_anti")
