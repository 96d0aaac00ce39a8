"""Quality rules: document statistics judged by gradient-boosted trees.

The trees are fitted on a bounded sample of labelled documents and flattened
into arrays of nodes, so that a whole batch walks down a tree with a few array
operations. Chosen statistics may only lower the quality as they grow (repeats,
symbols), whatever the sample says.

Missing and empty texts have no words and all statistics 0. Documents that fail
the fixed rules are rejected whatever the trees say. Without labels of both
kinds the fixed rules alone decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from stockwise.llm.words import WHITE_SPACE, WordHashes, shingle_hashes

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines"]

COUNTS_TYPE = ", ".join(f"{c} long" for c in COUNTS)

#: Statistics of a document, and whether quality may only fall (-1) as they grow.
STATISTICS = {"log_words": 0, "word_length": 0, "symbol_share": -1, "dup_line_share": -1, "repeat_share": -1,
              "capital_share": -1, "words_per_line": 0}


def repeated_words(words: list[bytes], hashes: WordHashes, length: int = 5) -> int:
    """Words inside runs of ``length`` words that occur twice or more in the text."""
    if len(words) <= length:
        return 0
    runs = shingle_hashes(hashes.of(words), length)
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(words) + 1, np.int32)
    at = np.flatnonzero(np.isin(runs, twice))
    np.add.at(edges, at, 1)
    np.add.at(edges, at + length, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def counts_of(text: bytes | None, hashes: WordHashes) -> tuple:
    """The ``COUNTS`` of one text."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    continued = len(text) - len(text.translate(None, bytes(range(0x80, 0xC0))))  # bytes within a character
    return (len(words), sum(map(len, words)) - continued, len(text) - len(text.translate(None, b"#*$%&|<>")),
            len(lines) - len(set(lines)), repeated_words(words, hashes),
            len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")), len(lines))


def text_counts(texts: pd.Series) -> pd.DataFrame:
    hashes = WordHashes()
    return pd.DataFrame([counts_of(t, hashes) for t in texts], columns=COUNTS)


def statistics(counts: pd.DataFrame) -> np.ndarray:
    """The ``STATISTICS`` of each row of ``COUNTS``."""
    words, chars = np.maximum(counts.n_words, 1), np.maximum(counts.word_chars, 1)
    lines = np.maximum(counts.n_lines, 1)
    return np.column_stack([
        np.log1p(counts.n_words), counts.word_chars / words, counts.n_symbols / chars, counts.n_dup_lines / lines,
        counts.n_repeat_words / words, counts.n_capitals / chars, counts.n_words / lines]).astype(float)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in flat arrays: row ``t``, node ``i`` has the children 2i+1 and 2i+2."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray  # of the leaves
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of good quality for each row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, cut, value in zip(self.feature, self.cut, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += value[node - len(feature)]
        return total


def best_split(codes: np.ndarray, slope: np.ndarray, curve: np.ndarray, signs: np.ndarray, bins: int,
               low: float, high: float, ridge: float) -> tuple[int, int] | None:
    """Feature and bin of the best split whose sides keep the feature's direction and the bounds."""
    best, found = 1e-6, None
    worth = lambda g, h, v: -(g * v + 0.5 * (h + ridge) * v * v)
    for j in range(codes.shape[1]):
        g = np.cumsum(np.bincount(codes[:, j], slope, bins))
        h = np.cumsum(np.bincount(codes[:, j], curve, bins))
        left = np.clip(-g / (h + ridge), low, high)
        right = np.clip(-(g[-1] - g) / (h[-1] - h + ridge), low, high)
        whole = np.clip(-g[-1] / (h[-1] + ridge), low, high)
        gain = worth(g, h, left) + worth(g[-1] - g, h[-1] - h, right) - worth(g[-1], h[-1], whole)
        allowed = (h > 1) & (h[-1] - h > 1) & (signs[j] * (right - left) >= 0)
        gain = np.where(allowed, gain, 0)
        if gain.max() > best:
            best, found = gain.max(), (j, int(gain.argmax()))
    return found


def fit_forest(x: np.ndarray, good: np.ndarray, signs: np.ndarray, trees: int = 60, depth: int = 3,
               rate: float = 0.15, bins: int = 64, ridge: float = 1.0) -> Forest:
    """Boost trees on the log loss; ``signs`` gives each feature's allowed direction (0: any)."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in x.T]
    codes = np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, x.T, strict=True)])
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    features, cuts = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    values, total = np.zeros((trees, inner + 1)), np.full(len(x), base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = chance - good, chance * (1 - chance)
        level = [(0, np.arange(len(x)), -np.inf, np.inf)]
        for node, rows, low, high in level:  # grows while it is walked
            if node >= inner:
                weight = np.clip(-slope[rows].sum() / (curve[rows].sum() + ridge), low, high)
                values[t, node - inner] = rate * weight
                total[rows] += rate * weight
                continue
            split = best_split(codes[rows], slope[rows], curve[rows], signs, bins, low, high, ridge)
            if split is None:  # all rows go left
                level += [(2 * node + 1, rows, low, high), (2 * node + 2, rows[:0], low, high)]
                continue
            j, code = split
            features[t, node], cuts[t, node] = j, edges[j][code]
            right = codes[rows, j] > code
            sides = [rows[~right], rows[right]]
            ends = [(low, high), (low, high)]
            if signs[j]:
                middle = np.mean([np.clip(-slope[s].sum() / (curve[s].sum() + ridge), low, high) for s in sides])
                ends = [(low, middle), (middle, high)][::int(signs[j])]
            level += [(2 * node + 1 + k, sides[k], *ends[k]) for k in (0, 1)]
    return Forest(features, cuts, values, base)


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = 20_000) -> Forest | None:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their id; None without both labels.

    ``labels``: ``doc_id`` and ``quality`` (1 good, 0 bad; of several labels of a document the lowest counts).
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(chosen, "doc_id")
            .select("doc_id", "quality", pandas_udf(text_counts, COUNTS_TYPE)("text").alias("c")).select("doc_id", "quality", "c.*")
            .limit(sample).toPandas().sort_values(["doc_id", *COUNTS]))
    good = (rows.quality > 0).to_numpy()
    if not len(rows) or good.all() or not good.any():
        return None
    return fit_forest(statistics(rows), good, np.array(list(STATISTICS.values())))


def quality(text: Column, forest: Forest | None, least_words: int = 10, most_repeats: float = 0.2,
            least_good: float = 0.5) -> Column:
    """Struct of the ``COUNTS``, ``base_failed``, ``good_probability`` and ``kept`` for each text."""

    @pandas_udf(f"{COUNTS_TYPE}, base_failed boolean, good_probability double, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        hashes = WordHashes()
        out = pd.DataFrame([counts_of(t, hashes) for t in texts], columns=COUNTS)
        failed = (out.n_words < least_words) | (out.n_repeat_words > most_repeats * out.n_words)
        chance = 1 / (1 + np.exp(-forest.score(statistics(out)))) if forest else np.ones(len(out))
        return out.assign(base_failed=failed, good_probability=chance, kept=~failed & (chance >= least_good))

    return judge(text.cast("binary"))
