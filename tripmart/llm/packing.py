"""Packing tokenized documents into training sequences of one length.

Each task packs its own documents online, in bounded space: it keeps a fixed
number of open sequences and puts the end of each document into the fullest
one it fits into. Where none has room, the fullest is topped up with the start
of the document and leaves. What is still open at the end of a task is merged,
and the last rest is cut at powers of two, which need no padding.
"""

from __future__ import annotations

import functools
import json
import os
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm import tables

#: Tokens in a sequence.
LENGTH = 2048
#: Sequences that a task keeps open.
OPEN = 64
#: Pieces that leave a task together.
EMITTED = 1000
#: How byte-level tokenizers split text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@functools.lru_cache(maxsize=2)
def byte_tokenizer(definition: str) -> tiktoken.Encoding:
    """The byte-level tokenizer that a tokenizers JSON file defines, in tiktoken, which gives the same ids faster."""
    parts = json.loads(definition)
    vocabulary, merges = parts["model"]["vocab"], [pair if isinstance(pair, list) else pair.split(" ")
                                                   for pair in parts["model"]["merges"]]
    splitter = parts["pre_tokenizer"] or {}
    if (splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or not splitter.get("use_regex", True)
            or parts["normalizer"] or any(vocabulary["".join(pair)] != 256 + rank for rank, pair in enumerate(merges))):
        raise ValueError("not a byte-level tokenizer whose ids follow its merges")
    # Printable Latin-1 characters stand for their own byte, the characters from 256 on for the other bytes in order.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(byte): byte for byte in printable}
    byte_of |= {chr(256 + n): byte for n, byte in enumerate(b for b in range(256) if b not in printable)}
    special = {token["content"]: token["id"] for token in parts["added_tokens"]}
    ranks = {bytes(byte_of[char] for char in token): number for token, number in vocabulary.items() if token not in special}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@functools.lru_cache(maxsize=2)
def text_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Ids of a text; a text with more white space in a row than tiktoken can split goes to the tokenizers library."""
    fast, plain = byte_tokenizer(definition), Tokenizer.from_str(definition)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(plain.encode(text, add_special_tokens=False).ids, np.uint32)
    return encode


class Piece(NamedTuple):
    """Consecutive ids of a document."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class Packer:
    """Open sequences of one task; full ones are handed out as lists of pieces."""

    def __init__(self, length: int, most_open: int):
        self.length, self.most_open = length, most_open
        self.open: list[tuple[int, int, list[Piece]]] = []  # room left, number, pieces; ascending
        self.opened = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece.ids) >= self.length:
            whole, piece = piece.cut(self.length)
            yield [whole]
        while len(piece.ids):
            at = bisect_left(self.open, (len(piece.ids),))
            if at < len(self.open):
                room, number, pieces = self.open.pop(at)
            elif len(self.open) < self.most_open:
                room, number, pieces = self.length, self.opened, []
                self.opened += 1
            else:
                room, _, pieces = self.open.pop(0)
                start, piece = piece.cut(room)
                yield [*pieces, start]
                continue
            pieces.append(piece)
            if room > len(piece.ids):
                insort(self.open, (room - len(piece.ids), number, pieces))
            else:
                yield pieces
            return

    def close(self) -> Iterator[list[Piece]]:
        """Merge what is open into full sequences, and the rest into ones as long as powers of two."""
        pieces = [piece for _, _, pieces in self.open for piece in pieces]
        rest = sum(len(piece.ids) for piece in pieces)
        while rest:
            length = room = self.length if rest >= self.length else 1 << rest.bit_length() - 1
            sequence = []
            while room:
                piece = pieces.pop(0)
                if len(piece.ids) > room:
                    piece, later = piece.cut(room)
                    pieces.insert(0, later)
                sequence.append(piece)
                room -= len(piece.ids)
            rest -= length
            yield sequence


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = LENGTH,
                   most_open: int = OPEN) -> DataFrame:
    """Pieces of all documents: ``doc_id``, ``start`` (ids of the document before it), ``length``, ``ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    ``end_id`` closes each document. A NULL or empty text is that id alone. A
    NULL ``doc_id`` stays NULL, and rows that repeat a ``doc_id`` are all
    packed. An empty table gives no pieces. Other columns are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    byte_tokenizer(definition)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(definition)
        packer, sequence_id = Packer(length, most_open), TaskContext.get().partitionId() << 33

        def sequences() -> Iterator[list[Piece]]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                    yield from packer.add(Piece(doc_id, 0, ids, len(ids)))
            yield from packer.close()

        rows = []
        for pieces in sequences():
            offset = 0
            for piece in pieces:
                rows.append((piece.doc_id, piece.start, len(piece.ids), piece.ids.tobytes(), piece.doc_tokens, sequence_id, offset))
                offset += len(piece.ids)
            sequence_id += 1
            if len(rows) >= EMITTED:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECES)


def batch_of(rows: list[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(values, pa.binary() if name == "ids" else pa.int64()) for name, values in zip(names, zip(*rows))], names)


def sequences(pieces: DataFrame, pad_id: int, length: int = LENGTH) -> DataFrame:
    """Training sequences of the pieces: ``sequence_id``, ``n_tokens`` without padding, and the padded ``ids``.

    A sequence is padded to ``length`` unless its own length is a power of two.
    """
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b""), lambda ids, piece: F.concat(ids, piece.ids))
    size = F.when(F.col("n_tokens").bitwiseAND(F.col("n_tokens") - 1) == 0, F.col("n_tokens")).otherwise(length)
    return (pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))
            .withColumn("ids", F.rpad("ids", (4 * size).cast("int"), F.lit(pad_id.to_bytes(4, "little")))))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 2,048 tokens; returns where each piece went and its checksum."""
    pieces = pack_documents(tables.read(spark, source_dir, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
