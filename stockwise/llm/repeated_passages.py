"""Passages that repeat across documents, by a sparse suffix array.

A suffix is a text from one of its words on. Only suffixes that start at minimisers are
kept: positions whose run of a few words has the smallest hash within a sliding window.
The choice depends on the words alone, so two copies of a passage keep the same
positions. Sorted by their words, suffixes that start alike lie next to each other;
each is compared with its neighbours, and the match is extended to the right and left.

Where more suffixes start with the same run than a suffix has neighbours, the longest
match could lie far away in that order. There, every passage around the run is hashed and
counted instead. Either way finds every repeated passage. Overlapping ones are joined.

Equal texts are read once and count as repeated as a whole.
Missing and short texts have no passages. Words are runs of digits and letters,
in lower case; positions count them from 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from stockwise.llm.near_duplicates import portions
from stockwise.llm.storage import saved
from stockwise.llm.words import WordHashes, folded_words, shingle_hashes

RUN = 8
WINDOW = 32
#: Following suffixes that each suffix is compared with.
NEIGHBOURS = 7


def least_of_each(values: np.ndarray, window: int) -> np.ndarray:
    """Smallest value of each full window, by doubling: minima of ever wider windows."""
    least, width = values, 1
    while width < window:
        step = min(width, window - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return least


def minimisers(runs: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Positions that hold the smallest hash (the first of equals) of some window of runs."""
    if len(runs) <= window:
        return np.array([runs.argmin()]) if len(runs) else np.zeros(0, np.int64)
    least = least_of_each(runs, window)
    covering = np.concatenate([np.repeat(least[:1], window - 1), least, np.repeat(least[-1:], window - 1)])
    most, width = covering, 1
    while width < window:  # a position counts if the minimum of any window over it is its own hash
        step = min(width, window - width)
        most, width = np.maximum(most[:-step], most[step:]), width + step
    return np.flatnonzero(most[:len(runs)] == runs)


def chosen_runs(texts: pd.Series) -> pd.DataFrame:
    """Word count, and the hashes of the minimisers."""
    hashes, rows = WordHashes(), []
    for t in texts:
        words = hashes.of(folded_words(t))
        runs = shingle_hashes(words, RUN) if len(words) >= RUN else words[:0]
        at = minimisers(runs)
        rows.append((len(words), np.unique(runs[at], return_counts=True)))
    return pd.DataFrame([(n, keys.view(np.int64), times) for n, (keys, times) in rows],
                        columns=["n_words", "keys", "times"])


def suffixes(text_id: int, words: np.ndarray, runs: np.ndarray, keys: np.ndarray, length: int) -> pd.DataFrame:
    """The text's suffixes at minimisers with the given runs: words from there on, and words before, nearest first."""
    at = minimisers(runs)
    at = at[np.isin(runs[at].view(np.int64), keys)]
    left = length - RUN
    padded = np.zeros(left + len(words) + length, ">u4")  # 0 stands for no word
    padded[left:left + len(words)] = np.maximum(words.astype(np.uint32), 1)
    after = padded[at[:, None] + left + np.arange(length)]
    before = padded[at[:, None] + left - 1 - np.arange(left)]
    return pd.DataFrame({"text_id": text_id, "first_word": at, "hash": runs[at].view(np.int64),
                         "after": [x.tobytes() for x in after], "before": [x.tobytes() for x in before]})


def passages(text_id: int, words: np.ndarray, runs: np.ndarray, keys: np.ndarray, length: int) -> pd.DataFrame:
    """First word and hash of each passage of ``length`` words whose smallest run is among ``keys``."""
    at = np.flatnonzero(np.isin(least_of_each(runs, length - RUN + 1).view(np.int64), keys))
    return pd.DataFrame({"text_id": text_id, "first_word": at, "hash": shingle_hashes(words, length)[at].view(np.int64),
                         "after": None, "before": None})


def places_with(length: int):
    """Suffixes at runs that few places share (``few``), and passages around runs that ``many`` share."""

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for part in portions(batch):
                found = []
                for text_id, text, few, many in zip(part.text_id, part.text, part.few, part.many, strict=True):
                    words = hashes.of(folded_words(text))
                    runs = shingle_hashes(words, RUN)
                    found += [find(text_id, words, runs, keys, length)
                              for find, keys in ((suffixes, few), (passages, many)) if len(keys)]
                yield pd.concat(found)

    return places


def common_start(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal words at the start of each pair of rows."""
    differ = (a != b) | (a == 0)
    return np.where(differ.any(1), differ.argmax(1), a.shape[1])


def neighbour_matches(length: int):
    """Compare sorted suffixes with those that follow, and extend the matches to both sides."""

    def matches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = pd.concat([last, batch], ignore_index=True)
            last = rows.tail(NEIGHBOURS)
            after, before = (np.frombuffer(b"".join(rows[c]), ">u4").reshape(len(rows), -1) for c in ("after", "before"))
            run, text_id, at = (rows[c].to_numpy() for c in ("hash", "text_id", "first_word"))
            for step in range(1, NEIGHBOURS + 1):
                i = np.flatnonzero(run[:-step] == run[step:])
                right, left = common_start(after[i], after[i + step]), common_start(before[i], before[i + step])
                long = left + right >= length
                for k in (i[long], i[long] + step):
                    yield pd.DataFrame({"text_id": text_id[k], "first_word": at[k] - left[long],
                                        "end_word": at[k] + right[long]})

    return matches


def merged(spans: DataFrame, *key: str) -> DataFrame:
    """Join overlapping and touching spans of each key."""
    order = Window.partitionBy(*key).orderBy("first_word", "end_word")
    reach = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn("new", F.when(F.col("first_word") <= reach, 0).otherwise(1))
    return (starts.withColumn("span", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*key, "span").agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"))
            .drop("span"))


def repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """Stretches of at least ``length`` words that also stand elsewhere in the corpus.

    ``doc_id``, ``text_id``, ``first_word`` and ``end_word`` (after the last word), one row for each
    stretch; documents without any have no row. ``length`` is at least 39 (a window of runs).
    """
    if length < RUN + WINDOW - 1:
        raise ValueError(f"length must be at least {RUN + WINDOW - 1} words")
    texts = documents.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    choose = pandas_udf(chosen_runs, "n_words long, keys array<long>, times array<long>")
    chosen = saved(texts.select("doc_id", "text_id", choose(F.col("text").cast("binary")).alias("s"))
                   .select("doc_id", "text_id", "s.*").where(F.col("n_words") >= length), "passage-keys")
    copies = chosen.groupBy("text_id").agg(F.count("*").alias("n"), F.first("n_words").alias("n_words"))
    once = chosen.dropDuplicates(["text_id"]).select("text_id", F.explode(F.arrays_zip("keys", "times")).alias("s"))
    keys = saved(once.select("text_id", F.col("s.keys").alias("key"), "s.times"), "passage-places")
    shared = saved(keys.groupBy("key").agg(F.sum("times").alias("n")).where("n > 1"), "shared-runs")
    near = F.col("n") <= NEIGHBOURS + 1
    wanted = keys.join(shared, "key").groupBy("text_id").agg(F.collect_list(F.when(near, F.col("key"))).alias("few"),
                                                             F.collect_list(F.when(~near, F.col("key"))).alias("many"))
    sources = (texts.join(wanted, "text_id").dropDuplicates(["text_id"])
               .select("text_id", F.col("text").cast("binary").alias("text"), "few", "many"))
    places = saved(sources.mapInPandas(
        places_with(length), "text_id long, first_word long, hash long, after binary, before binary"), "passages")
    ordered = places.where("after is not null").repartition("hash").sortWithinPartitions("hash", "after", "before")
    matched = ordered.mapInPandas(neighbour_matches(length), "text_id long, first_word long, end_word long")
    hashed = places.where("after is null").select("text_id", "first_word", "hash")
    several = saved(hashed.groupBy("hash").count().where("count > 1").select("hash"), "repeated-hashes")
    spans = matched.unionAll(hashed.join(several, "hash", "left_semi")
                             .select("text_id", "first_word", (F.col("first_word") + length).alias("end_word")))
    whole = copies.where("n > 1").select("text_id", F.lit(0).cast("long").alias("first_word"),
                                         F.col("n_words").alias("end_word"))
    return chosen.select("doc_id", "text_id").join(merged(spans.unionAll(whole), "text_id"), "text_id")
