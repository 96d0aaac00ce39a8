"""Toxicity as a graded severity, by cumulative-link ordinal regression.

One weight per word serves every threshold between neighbouring grades:
``P(grade <= k) = sigmoid(cut_k - x . w)``, so the grades stay ordered and the
rare severe grade learns from the milder ones. The score of a document is its
expected grade.

The model is fitted on the driver from a bounded sample of labelled documents;
scoring covers every document and its whole text. A missing or empty text has
no words and is judged by the cuts alone. Without labels of both kinds nothing is toxic.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from stockwise.llm.words import folded_words


@dataclass(frozen=True)
class SeverityModel:
    """Words (by crc32) with their weights, and the cuts between the grades."""

    features: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray

    def at_least(self, counts: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 up or a higher one, for rows of word counts."""
        return 1 / (1 + np.exp(self.cuts - (np.log1p(counts) @ self.weights)[:, None]))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_cumulative_link(x: np.ndarray, grades: np.ndarray, ridge: float = 1e-3,
                        steps: int = 600, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Weights and increasing cuts that minimise the mean log loss plus a ridge term."""
    levels = int(grades.max()) + 1
    spread = x.std(0) + 1e-9
    x = x / spread
    shares = np.cumsum(np.bincount(grades, minlength=levels))[:-1] / len(grades)
    start = np.log(np.clip(shares, 1e-3, 1 - 1e-3) / (1 - np.clip(shares, 1e-3, 1 - 1e-3)))
    # the first cut, then the logarithms of the gaps between cuts
    theta = np.concatenate([np.zeros(x.shape[1]), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    n_words = x.shape[1]
    for step in range(1, steps + 1):
        gaps = np.exp(theta[n_words + 1:])
        cuts = theta[n_words] + np.concatenate([[0.0], np.cumsum(gaps)])
        eta = x @ theta[:n_words]
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        upper, lower = sigmoid(edges[grades + 1] - eta), sigmoid(edges[grades] - eta)
        chance = np.maximum(upper - lower, 1e-12)
        by_eta = 1 - upper - lower
        by_cut = np.bincount(grades, -upper * (1 - upper) / chance, levels)[:-1]
        by_cut += np.bincount(grades, lower * (1 - lower) / chance, levels)[1:]
        slope = np.concatenate([
            x.T @ by_eta / len(x) + ridge * theta[:n_words],
            [by_cut.sum() / len(x)],
            gaps * np.cumsum(by_cut[::-1])[::-1][1:] / len(x),
        ])
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    cuts = theta[n_words] + np.concatenate([[0.0], np.cumsum(np.exp(theta[n_words + 1:]))])
    return theta[:n_words] / spread, cuts


def word_bag(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words of a text by crc32, and how often each occurs."""
    ids = np.fromiter(map(zlib.crc32, folded_words(text)), np.uint32)
    words, counts = np.unique(ids, return_counts=True)
    return words, counts.astype(np.uint32)


def word_bags(text: pd.Series) -> pd.DataFrame:
    """The bags of several texts as packed numbers, which take little memory on the driver."""
    return pd.DataFrame([[a.tobytes() for a in word_bag(t)] for t in text], columns=["words", "counts"])


def indicative_words(bags: list, toxic: np.ndarray, most: int, least_z: float) -> np.ndarray:
    """Words whose share of documents differs most between toxic and other documents."""
    n = np.array([(~toxic).sum(), toxic.sum()])
    words, where = np.unique(np.concatenate([b[0] for b in bags]), return_inverse=True)
    label = np.repeat(toxic, [len(b[0]) for b in bags])
    found = np.stack([np.bincount(where[label == k], minlength=len(words)) for k in (False, True)])
    share = found.sum(0) / n.sum()
    z = np.abs(found[1] / n[1] - found[0] / n[0]) / np.sqrt(share * (1 - share) * (1 / n).sum() + 1e-12)
    z[found.sum(0) < 5] = 0
    best = np.argsort(-z, kind="stable")[:most]
    return np.sort(words[best[z[best] >= least_z]])


def counts_of(bag: tuple, features: np.ndarray) -> np.ndarray:
    """Counts of the given words (sorted) in one bag."""
    row = np.zeros(len(features))
    at = np.minimum(np.searchsorted(features, bag[0]), max(len(features) - 1, 0))
    if len(features) and len(bag[0]):
        same = features[at] == bag[0]
        row[at[same]] = np.asarray(bag[1])[same]
    return row


def severity_grades(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grade 0 for clean documents; toxic ones are mild (1) or severe (2).

    Labels only say whether a document is toxic. Severe are those with more
    than the median number of the words that mark toxic documents.
    """
    marks = np.maximum(np.log1p(counts[toxic]).mean(0) - np.log1p(counts[~toxic]).mean(0), 0) > 0
    amount = counts[:, marks].sum(1)
    return np.where(toxic, 1 + (amount > np.median(amount[toxic])), 0)


def fit_severity(documents: DataFrame, labels: DataFrame, sample: int = 20_000,
                 most_words: int = 256, least_z: float = 6.0) -> SeverityModel:
    """Fit the model on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels``: ``doc_id`` and ``toxic`` (0 or 1; missing values are left out, and
    of several labels of a document the highest counts).
    """
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(chosen, "doc_id")
            .select("doc_id", "toxic",
                    pandas_udf(word_bags, "words binary, counts binary")("text").alias("bag"))
            .select("doc_id", "toxic", "bag.*").limit(sample).collect())
    toxic = np.array([r.toxic > 0 for r in rows], bool)
    if not toxic.any() or toxic.all():
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.array([40.0]))
    rows.sort(key=lambda r: r.doc_id)
    toxic = np.array([r.toxic > 0 for r in rows], bool)
    bags = [(np.frombuffer(r.words, np.uint32), np.frombuffer(r.counts, np.uint32)) for r in rows]
    features = indicative_words(bags, toxic, most_words, least_z)
    if not len(features):
        return SeverityModel(features, np.zeros(0), np.array([40.0]))
    counts = np.stack([counts_of(b, features) for b in bags])
    weights, cuts = fit_cumulative_link(np.log1p(counts), severity_grades(counts, toxic))
    return SeverityModel(features, weights, cuts)


def severity(text: Column, model: SeverityModel) -> Column:
    """Struct of ``expected_severity`` (0 to the highest grade) and ``toxic_probability`` for each text."""

    class Positions(dict):
        """Column of each word among the features, or None; remembered."""

        def __missing__(self, word: bytes):
            if len(self) > 500_000:
                self.clear()
            self[word] = at = where.get(zlib.crc32(word))
            return at

    where = {int(f): i for i, f in enumerate(model.features)}

    @pandas_udf("expected_severity double, toxic_probability double")
    def score(texts: pd.Series) -> pd.DataFrame:
        at = Positions()
        counts = np.zeros((len(texts), len(model.features)))
        for i, t in enumerate(texts):
            hits = [k for k in map(at.__getitem__, folded_words(t)) if k is not None]
            if hits:
                counts[i] = np.bincount(hits, minlength=len(model.features))
        chances = model.at_least(counts)
        return pd.DataFrame({"expected_severity": chances.sum(1), "toxic_probability": chances[:, 0]})

    return score(text.cast("binary"))


def rejected(text: Column, model: SeverityModel, least_probability: float = 0.5) -> Column:
    """True where the text is more likely toxic, of any grade, than not."""
    return severity(text, model)["toxic_probability"] >= least_probability
