"""Token ids of documents in length-delimited binary records, with a separate offset index.

A record is: payload length (8 bytes), its masked checksum (4), the payload, its
masked checksum (4) and a line feed; numbers are little-endian. The payload is a
flag byte (1: the document has an id; 2: ids take 4 bytes, else 2), the document
id (8 bytes) and the token ids. The checksum is CRC-32, rotated and shifted by a
constant so that checksums stored in data don't weaken those over them.

Files follow each other in ascending document id, a missing id first. Spark's
writer commits them, so a lost executor leaves no half-written file, and every
file system that Spark knows will do. A missing text is an empty one and has
only the end id. Repeated rows are separate records.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import cache
from math import ceil
from typing import BinaryIO

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.llm.storage import saved
from stockwise.session import new_run_dir

LENGTH, CHECKSUM, DOCUMENT = "<Q", "<I", "<Bq"
BYTES_PER_FILE = 64 << 20


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    """The payload as a record, without the closing line feed."""
    length = struct.pack(LENGTH, len(payload))
    return b"".join((length, struct.pack(CHECKSUM, masked_checksum(length)),
                     payload, struct.pack(CHECKSUM, masked_checksum(payload))))


def payload_at(data: bytes, offset: int) -> tuple[bytes, int]:
    """The payload of the record at ``offset`` and the offset of the next one; ValueError if damaged."""
    begin = offset + 12
    if data[offset + 8:begin] != struct.pack(CHECKSUM, masked_checksum(data[offset:offset + 8])):
        raise ValueError(f"damaged record length at {offset}")
    end = begin + struct.unpack_from(LENGTH, data, offset)[0]
    payload = data[begin:end]
    if data[end:end + 4] != struct.pack(CHECKSUM, masked_checksum(payload)):
        raise ValueError(f"damaged record at {offset}")
    return payload, end + 5


def document_of(payload: bytes) -> tuple[int | None, np.ndarray]:
    """Document id and token ids of a payload."""
    flags, doc_id = struct.unpack_from(DOCUMENT, payload)
    ids = np.frombuffer(payload, "<u4" if flags & 2 else "<u2", offset=struct.calcsize(DOCUMENT))
    return doc_id if flags & 1 else None, ids


def read_record(file: BinaryIO, offset: int, length: int) -> tuple[int | None, np.ndarray]:
    """Read one document by its entry in the offset index, for shuffled reads in training."""
    file.seek(offset)
    return document_of(payload_at(file.read(length), 0)[0])


class Encoder:
    """Ids of texts, encoded word by word and remembered.

    The tokenizer must treat words between white space independently of each
    other and drop the white space itself. If it also lower-cases words and parts
    letters from punctuation, as a trial shows, words of ASCII letters go straight
    to its model, without normalisation.
    """

    #: Letters, then punctuation but the apostrophe, which may begin a contraction. No letters
    #: follow punctuation, so this leaves out special tokens, which look like <pad> or [PAD].
    PLAIN = re.compile(rb"([A-Za-z]*)([!-&(-/:-@\[-`{-~]*)")
    TRIAL = [b"Sphinx", b"of", b"BLACK", b"quartz,", b"judge", b"my", b"vow...", b"|", b"a_%", b"\"("]

    def __init__(self, path: str, most: int = 300_000):
        from tokenizers import Tokenizer

        self.known: dict[bytes, bytes] = {}
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.wide = self.tokenizer.get_vocab_size() > 1 << 16
        self.kind = "<u4" if self.wide else "<u2"
        self.model, self.marks = self.tokenizer.model, {b"": b""}
        self.direct = {w: self.plain(w) for w in self.TRIAL} == self.normalised(self.TRIAL)

    def modelled(self, part: bytes) -> bytes:
        ids = [token.id for token in self.model.tokenize(part.decode())]
        return struct.pack(f"<{len(ids)}{'I' if self.wide else 'H'}", *ids)

    def plain(self, word: bytes) -> bytes | None:
        """Ids of a word of ASCII letters with punctuation after it; None for other words."""
        if not (parts := self.PLAIN.fullmatch(word)):
            return None
        letters, marks = parts.groups()
        if marks not in self.marks:
            self.marks[marks] = self.modelled(marks)
        letters = letters.lower()
        return (self.known.get(letters) or self.modelled(letters)) + self.marks[marks]

    def encoded(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of each word."""
        found = {w: self.plain(w) for w in words} if self.direct else dict.fromkeys(words)
        return found | self.normalised([w for w, ids in found.items() if ids is None])

    def normalised(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of each word by the whole tokenizer. One call for all of them costs far less than one for each."""
        texts = [w.decode() for w in words]
        found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        ends = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 1]
        until = np.cumsum([len(t) + 1 for t in texts])  # the place after each word and its space
        bounds = [0, *np.searchsorted(ends, until, "left").tolist()]
        ids = np.array(found.ids, self.kind)
        return {w: ids[bounds[i]:bounds[i + 1]].tobytes() for i, w in enumerate(words)}

    def ids(self, texts: list[bytes]) -> Iterator[bytes]:
        """Little-endian ids of each text. Frequent words come early and are kept; the rest is encoded anew."""
        for begin in range(0, len(texts), 100):
            split = [t.split() for t in texts[begin:begin + 100]]
            new = self.encoded(list(set().union(*split).difference(self.known)))
            self.known.update(new)
            yield from [b"".join(map(self.known.__getitem__, words)) for words in split]
            if len(self.known) > self.most:
                for word in new:
                    del self.known[word]


@cache
def encoder_of(path: str) -> Encoder:
    """One encoder for each Python worker, which serves many tasks."""
    return Encoder(path)


def write_records(documents: DataFrame, tokenizer_path: str, end_id: int) -> str:
    """Encode every document and write the records to a new shared folder, whose path it returns."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(tokenizer_path)
        end = np.array([end_id], encoder.kind).tobytes()
        for batch in batches:
            known = batch.doc_id.notna()
            yield pd.DataFrame({"record": [
                framed(struct.pack(DOCUMENT, has_id + 2 * encoder.wide, doc_id) + ids + end)
                for has_id, doc_id, ids in zip(known, batch.doc_id.fillna(0).astype("int64"),
                                               encoder.ids(list(batch.text)), strict=True)]})

    spark = documents.sparkSession
    path = new_run_dir(spark, "token-records")
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(size / BYTES_PER_FILE))
    (rows.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(encode, "record binary").select(F.col("record").cast("string")).write.text(path))
    return path


def offset_index(spark: SparkSession, path: str) -> DataFrame:
    """Read all records back and write their index: a table apart from the records.

    ``file_no``, ``file``, ``offset``, ``length``, ``doc_id``, ``start_in_file`` (ids
    before it in the file), ``n_tokens`` and ``ids_crc32`` (of the ids as 4-byte numbers).
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, data in zip(batch.path, batch.content, strict=True):
                rows, offset, start = [], 0, 0
                while offset < len(data):
                    payload, after = payload_at(data, offset)
                    doc_id, ids = document_of(payload)
                    rows.append((offset, after - offset, doc_id, start, len(ids),
                                 zlib.crc32(ids.astype("<u4").tobytes())))
                    offset, start = after, start + len(ids)
                out = pd.DataFrame(rows, columns=["offset", "length", "doc_id", "start_in_file", "n_tokens",
                                                  "ids_crc32"])
                out["doc_id"] = out.doc_id.astype("Int64")
                yield out.assign(file=file, file_no=int(re.search(r"part-(\d+)", file)[1]))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return saved(files.select("path", "content").mapInPandas(
        scan, "file_no int, file string, offset long, length long, doc_id long, start_in_file long, "
              "n_tokens long, ids_crc32 long"), "token-index")


def with_global_start(index: DataFrame) -> DataFrame:
    """Add ``start``: the number of ids in all records before this one."""
    files = index.groupBy("file_no").agg(F.sum("n_tokens").alias("n"))  # one row for each file
    before = files.select("file_no", (F.sum("n").over(Window.orderBy("file_no")) - F.col("n")).alias("ids_before"))
    return index.join(before, "file_no").withColumn("start", F.col("ids_before") + F.col("start_in_file"))
