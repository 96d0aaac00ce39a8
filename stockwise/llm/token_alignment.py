"""Which tokens of two tokenizers cover the same bytes, and how often each pair of token ids does so.

The first tokenizer is a byte-level BPE (``tokenizers``), the second a piece BPE
(``sentencepiece``) that puts a space before the text; the first gets that space
too. Token-byte incidence is kept in compressed sparse rows. The row-by-row
product of the first tokenizer's matrix with the other's transpose has an entry
for each pair of tokens with bytes in common: a link. Where tokens of both end at
the same byte, a group ends; the product of the group incidences links all tokens
of a group, and only its size is worked out, as it may grow with the square of a
group.

Both tokenizers end a token before a single space between two other characters,
so a text splits there into parts that are aligned once and remembered. The
links of a document are then one more product: documents by parts times parts by
links.

A missing or empty text has no tokens, nor has one that either tokenizer changes,
so that its tokens don't give the same bytes again. Repeated documents each count.
An empty table gives an empty table. Other columns than ``doc_id`` and the text
are not read.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_END = re.compile(r"(?<=\S) (?=\S)")

#: Pairs of ids that are sent to every worker: 24 bytes each, so 24 MB at most.
FREQUENT_PAIRS = 1 << 20

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_group_links long, groups string, "
           "pairs array<long>, times array<int>")


class Sparse(NamedTuple):
    """A matrix in compressed sparse rows: row i has an entry in ``columns[starts[i]:starts[i + 1]]``.

    A column named several times in a row has that value.
    """

    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, sizes: Iterable[int], columns: np.ndarray) -> Sparse:
        return cls(np.concatenate(([0], np.cumsum(np.fromiter(sizes, np.int64)))), columns)

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """For each row, the sum of the values of its columns."""
        until = np.concatenate(([0], np.cumsum(values[self.columns])))
        return until[self.starts[1:]] - until[self.starts[:-1]]


def product(left: Sparse, right: Sparse, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of the product: each entry of a left row adds the right row that it names.

    ``width`` is the number of columns of ``right``. Entries come by row, then by column.
    """
    sizes = np.diff(right.starts)[left.columns]
    before = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum()) + np.repeat(right.starts[left.columns] - before, sizes)
    of_entry = np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts))
    keys, values = np.unique(np.repeat(of_entry, sizes) * width + right.columns[places], return_counts=True)
    return keys // width, keys % width, values


def byte_level_bytes(token: str) -> bytes:
    """Bytes of a token as byte-level vocabularies write them: bytes that don't print stand as U+0100 and up."""
    return bytes(map(_byte_of().__getitem__, token))


@cache
def _byte_of() -> dict[str, int]:
    printing = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printing]
    return {chr(b): b for b in printing} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns texts part by part and remembers about ``most`` parts: the frequent ones come early."""

    def __init__(self, byte_level: str, pieces: str, most: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark fills the cores already
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b, self.most = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces), most
        self.a.encode_special_tokens = True  # their names in a text are plain text
        special = {i: t.content.encode() for i, t in self.a.get_added_tokens_decoder().items()}
        names = {i: t for t, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.bytes_a = [special[i] if i in special else byte_level_bytes(names.get(i, ""))
                        for i in range(self.a.get_vocab_size())]
        piece = self.b.id_to_piece
        self.bytes_b = [bytes([int(piece(i)[3:-1], 16)]) if self.b.is_byte(i)
                        else piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.lengths = [np.fromiter(map(len, x), np.int64) for x in (self.bytes_a, self.bytes_b)]
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((5, 0), np.int64)  # tokens of both, groups, links within groups, 1 if changed
        self.links = Sparse(np.zeros(1, np.int64), np.zeros(0, np.int64))

    def forget(self, parts: list[str]) -> None:
        """Forget the parts that were learned last."""
        for part in parts:
            del self.known[part]
        size = len(self.known)
        del self.groups[size:]
        self.counts = self.counts[:, :size].copy()
        starts = self.links.starts[:size + 1].copy()
        self.links = Sparse(starts, self.links.columns[:starts[-1]].copy())

    def learn(self, parts: list[str]) -> None:
        """Align parts that are not known yet, all in one go."""
        wanted = [b" " + p.encode() for p in parts]
        ids_a = [e.ids for e in self.a.encode_batch_fast([" " + p for p in parts], add_special_tokens=False)]
        ids_b = self.b.encode(parts, num_threads=1)
        same = [b"".join(map(self.bytes_a.__getitem__, a)) == w == b"".join(map(self.bytes_b.__getitem__, b))
                for a, b, w in zip(ids_a, ids_b, wanted, strict=True)]
        for i, kept in enumerate(same):
            if not kept:
                ids_a[i] = ids_b[i] = []
        of_part = [[len(x) for x in ids] for ids in (ids_a, ids_b)]
        a, b = (np.fromiter((i for x in ids for i in x), np.int64) for ids in (ids_a, ids_b))
        by_byte_a = Sparse.of(self.lengths[0][a], np.arange(self.lengths[0][a].sum()))
        of_byte = np.repeat(np.arange(len(b)), self.lengths[1][b])
        first, second, _ = product(by_byte_a, Sparse(np.arange(len(of_byte) + 1), of_byte), max(1, len(b)))

        end_a, end_b = by_byte_a.starts[1:], np.cumsum(self.lengths[1][b])
        cuts = np.intersect1d(end_a, end_b)
        until_a, until_b = (np.searchsorted(ends, cuts, "right") for ends in (end_a, end_b))
        size_a, size_b = np.diff(until_a, prepend=0), np.diff(until_b, prepend=0)
        part_until_a = np.cumsum(of_part[0])
        group_until = np.searchsorted(until_a, part_until_a, "right")  # groups up to the end of each part
        in_part = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[group_until], prepend=0)
        link_until = np.searchsorted(first, part_until_a)

        size = len(self.groups)
        self.known.update(zip(parts, range(size, size + len(parts))))
        self.groups += self.group_texts(a, b, until_a, until_b, size_a, group_until)
        self.counts = np.hstack((self.counts, np.array([
            *of_part, in_part(np.ones_like(cuts)), in_part(size_a * size_b), np.logical_not(same)], np.int64)))
        self.links = Sparse(np.concatenate((self.links.starts, self.links.starts[-1] + link_until)),
                            np.concatenate((self.links.columns, a[first] * len(self.bytes_b) + b[second])))

    @staticmethod
    def group_texts(a, b, until_a, until_b, size_a, group_until) -> list[str]:
        """For each part its groups, as ``a1,a2|b1;a3|b2,b3``."""
        out = np.empty(len(a) + len(b), object)
        place_a = np.arange(len(a)) + np.repeat(np.concatenate(([0], until_b[:-1])), size_a)
        place_b = np.arange(len(b)) + np.repeat(until_a, np.diff(until_b, prepend=0))
        out[place_a], out[place_b] = a.astype(str), b.astype(str)
        marks = np.full(len(out), ",", object)
        marks[place_a[until_a - 1]], marks[place_b[until_b - 1]] = "|", ";"
        ends = np.concatenate(([0], until_a + until_b))[group_until].tolist()
        both = (out + marks).tolist()
        return ["".join(both[i:j])[:-1] for i, j in zip([0, *ends[:-1]], ends)]

    def align(self, texts: list[str]) -> pa.Table:
        """A row of results for each text, without its id."""
        split = [PART_END.split(t) if t else [] for t in texts]
        if new := list(set().union(*split).difference(self.known)):
            self.learn(new)
        parts = np.fromiter((self.known[p] for x in split for p in x), np.int64)
        documents = Sparse.of(map(len, split), parts)
        *counts, changed = (documents.row_sums(c) for c in self.counts)
        same = changed == 0
        width = len(self.bytes_a) * len(self.bytes_b)
        rows, pairs, times = product(documents, self.links, width)
        kept = same[rows]
        rows, pairs, times = rows[kept], pairs[kept], times[kept]
        offsets = pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32())
        pairs = pairs // len(self.bytes_b) << 32 | pairs % len(self.bytes_b)
        groups = [";".join([self.groups[self.known[p]] for p in x]) if s else "" for x, s in zip(split, same)]
        if len(self.known) > self.most:
            self.forget(new)
        return pa.table([
            *(pa.array(c * same) for c in counts),
            pa.array(groups),
            pa.ListArray.from_arrays(offsets, pa.array(pairs)),
            pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32())),
        ], ["n_a", "n_b", "n_groups", "n_group_links", "groups", "pairs", "times"])


@cache
def aligner_of(byte_level: str, pieces: str) -> Aligner:
    """One aligner for each Python worker, which serves many tasks."""
    return Aligner(byte_level, pieces)


def runs_of(texts: list[str], most: int = 1_500_000) -> Iterator[slice]:
    """Slices of about ``most`` characters, so that memory doesn't depend on the length of texts."""
    begin = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total > most:
            yield slice(begin, i + 1)
            begin, total = i + 1, 0
    yield slice(begin, len(texts))


def alignments(documents: DataFrame, byte_level: str, pieces: str, text: str = "text") -> DataFrame:
    """Tokens, groups and links of each document under the tokenizers in the two files.

    ``groups``: token ids of both, as ``a1,a2|b1;a3|b2,b3``. ``pairs``: different pairs of
    linked ids (the first's id times 2^32, plus the second's); ``times``: the links of each.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(byte_level, pieces)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for run in runs_of(texts):
                found = aligner.align(texts[run])
                yield from found.add_column(0, "doc_id", batch.column("doc_id")[run]).to_batches()

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(text, F.lit("")).alias("text"))
    return rows.mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each pair of ids, the ``documents`` that hold it linked, and whether no pair of its first id has more."""
    counted = (aligned.select(F.explode("pairs").alias("pair"))
               .groupBy("pair").agg(F.count(F.lit(1)).alias("documents")))
    first_id = Window.partitionBy(F.shiftright("pair", 32))  # as many rows as the other has ids, at most
    return counted.withColumn("best", F.col("documents") == F.max("documents").over(first_id))


def with_link_scores(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_best``, the links whose pair has the highest count of its first id, and ``count_sum`` over all links.

    ``aligned`` needs a unique ``doc_id``. Every worker gets the most frequent pairs; the
    others are joined by a shuffle, in which no key is frequent any more.
    """
    tier = F.floor(F.log2("documents"))
    sizes = dict(counts.groupBy(tier).count().collect())  # 64 rows at most
    least = next((t for t in sorted(sizes) if sum(n for s, n in sizes.items() if s >= t) <= FREQUENT_PAIRS), 64)
    links = aligned.select("doc_id", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("n"))))
    here = F.broadcast(counts.where(tier >= least))
    scores = [F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
              F.sum(F.col("n") * F.col("documents")).alias("count_sum")]
    frequent = links.join(here, "pair").groupBy("doc_id").agg(*scores)
    rare = links.join(here, "pair", "left_anti").join(counts.where(tier < least), "pair").groupBy("doc_id").agg(*scores)
    total = (frequent.unionByName(rare).groupBy("doc_id")
             .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return aligned.join(total, "doc_id", "left").fillna(0, ["n_best", "count_sum"])
