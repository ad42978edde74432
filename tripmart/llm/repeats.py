"""Removing long byte strings that occur earlier in a corpus.

Suffixes are compared on their first ``LENGTH`` bytes only, by a radix sort
with the most significant digit first. Its first digit is a string of
``GRAM`` bytes that a window's own content picks (the one with the smallest
hash in it), so neighbouring windows share a digit and travel as one block.
Windows alone with their digit are settled at once; the others go on to the
next digits, the block's and then the window's whole content. Windows that are
still together at the end are equal, and all but the first are removed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import tables
from tripmart.llm.batches import portions

#: Bytes that a repeated string has at least.
LENGTH = 100
#: Bytes of the first digit.
GRAM = 40
#: Bytes of text hashed at a time.
PORTION = 1_000_000

BASE = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(17).integers(1, 1 << 62, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@functools.lru_cache(maxsize=4)
def powers(base: int, count: int) -> np.ndarray:
    found, known = np.ones(count, np.uint64), 1
    while known < count:
        more = min(known, count - known)
        found[known:known + more] = found[:more] * np.uint64(pow(base, known, 1 << 64))
        known += more
    return found


class Hashes:
    """Hash of any stretch of some bytes in constant time."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(20, int(len(data) + 1).bit_length())
        down = powers(pow(BASE, -1, 1 << 64), size)
        self.up = powers(BASE, size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(LETTERS[data] * down[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * self.up[:len(self.sums)][starts]
        found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))

    def rolling(self, size: int) -> np.ndarray:
        return self(slice(0, len(self.sums) - size), slice(size, len(self.sums)))


def sliding(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """Least or greatest of the first digits in each window, by doubling."""
    size, span = LENGTH - GRAM + 1, 1
    while 2 * span <= size:
        values, span = pick(values[:-span], values[span:]), 2 * span
    return pick(values[:len(values) - size + span], values[size - span:])


class Blocks:
    """The blocks of consecutive windows of some texts that share their first digit."""

    def __init__(self, texts: list[str | None]):
        coded = [(text or "").encode() for text in texts]
        self.data = np.frombuffer(b"".join(coded), np.uint8)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        self.offsets = np.cumsum(sizes) - sizes
        none = np.empty(0, np.int64)
        self.first, self.last, self.text, self.gram = none, none, none, np.empty(0, np.uint64)
        if len(self.data) < LENGTH:
            return
        self.hashes = Hashes(self.data)
        self.grams = self.hashes.rolling(GRAM)
        least = self.least = sliding(self.grams, np.minimum)
        owner = np.repeat(np.arange(len(coded)), sizes)
        opens = np.ones(len(least), bool)
        opens[1:] = (least[1:] != least[:-1]) | (owner[1:len(least)] != owner[:len(least) - 1])
        first = np.flatnonzero(opens)
        last = np.append(first[1:], len(least)) - 1
        last = np.minimum(last, (self.offsets + sizes - LENGTH)[owner[first]])
        whole = last >= first
        self.first, self.last, self.text = first[whole], last[whole], owner[first[whole]]
        self.gram = least[self.first]

    def repeated(self) -> np.ndarray:
        """First digits that stand twice in one window or two neighbouring ones, so that equal windows may lie in one block."""
        if not len(self.data) or not len(self.first):
            return np.empty(0, np.uint64)
        edge = np.zeros(LENGTH - GRAM, np.uint64)
        picked = np.flatnonzero(self.grams == sliding(np.concatenate([edge, self.least, edge]), np.maximum))
        near = (np.diff(picked) <= LENGTH - GRAM + 1) & (self.grams[picked[1:]] == self.grams[picked[:-1]])
        return self.grams[picked[1:][near]]

    def starts(self) -> np.ndarray:
        return self.first - self.offsets[self.text]


def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, at = batch["doc_id"].to_numpy(), 0
        for part in portions(batch["text"], PORTION):
            blocks = Blocks(part.to_pylist())
            twice = blocks.repeated()
            nowhere = np.full(len(twice), -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([blocks.gram, twice]).view(np.int64)),
                 pa.array(np.concatenate([ids[at + blocks.text], nowhere])),
                 pa.array(np.concatenate([blocks.starts(), nowhere]))], ["gram", "doc_id", "start"])
            at += len(part)


OPEN_SCHEMA = "gram long, doc_id long, start long, windows long, content binary"


def open_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks that share their digit with others; a repeat within the task needs no content, only removal."""
    seen: set[tuple[int, int]] = set()
    for batch in batches:
        ids, at = batch["doc_id"].to_numpy(), 0
        for part in portions(batch["text"], PORTION):
            blocks = Blocks(part.to_pylist())
            settled = np.zeros(len(blocks.data) + 1, bool)
            alone = batch["alone"].slice(at, len(part))
            counts = np.array([len(row) if row.is_valid else 0 for row in alone], np.int64)
            settled[alone.flatten().to_numpy() + np.repeat(blocks.offsets, counts)] = True
            chosen = np.flatnonzero(~settled[blocks.first])
            if len(chosen):
                first, last = blocks.first[chosen], blocks.last[chosen]
                content = blocks.hashes(first, last + LENGTH)
                raw, contents = blocks.data.tobytes(), []
                for key, start, end in zip(zip(blocks.gram[chosen].tolist(), content.tolist()), first.tolist(), (last + LENGTH).tolist()):
                    contents.append(None if key in seen else raw[start:end])
                    seen.add(key)
                yield pa.RecordBatch.from_arrays([
                    pa.array(blocks.gram[chosen].view(np.int64)), pa.array(ids[at + blocks.text[chosen]]),
                    pa.array(blocks.starts()[chosen]), pa.array(last - first + 1), pa.array(contents, pa.binary())],
                    ["gram", "doc_id", "start", "windows", "content"])
            at += len(part)
            if len(seen) > 1_000_000:
                seen = set()


def repeated_windows(rows: pa.Table) -> pa.RecordBatch:
    """Spans of windows that stand earlier in ``rows``, which hold whole groups in text order."""
    windows = rows["windows"].to_numpy()
    missing = rows["content"].is_null().to_numpy()
    ids, starts = rows["doc_id"].to_numpy(), rows["start"].to_numpy()
    found = [(ids[missing], starts[missing], starts[missing] + windows[missing] + LENGTH - 1)]
    held = np.flatnonzero(~missing)
    if len(held):
        data = np.frombuffer(b"".join(rows["content"].take(pa.array(held)).to_pylist()), np.uint8)
        sizes = windows[held]
        row = np.repeat(np.arange(len(held)), sizes)
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = place + (np.cumsum(sizes + LENGTH - 1) - sizes - LENGTH + 1)[row]
        key = Hashes(data)(at, at + LENGTH) ^ rows["gram"].to_numpy()[held][row].view(np.uint64)
        again = np.ones(len(key), bool)
        again[np.unique(key, return_index=True)[1]] = False
        edges = np.diff(np.concatenate([[0], again, [0]]).astype(np.int8))
        begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        borders = np.flatnonzero(again[1:] & again[:-1] & (row[1:] != row[:-1])) + 1
        begin, end = np.sort(np.append(begin, borders)), np.sort(np.append(end, borders))
        base = starts[held][row[begin]]
        found.append((ids[held][row[begin]], base + place[begin], base + place[end - 1] + LENGTH))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)], ["doc_id", "first", "end"])


def removed_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply ``repeated_windows`` to rows sorted by digit, a few whole groups at a time."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        gram = batch["gram"].to_numpy()
        border = int(np.searchsorted(gram, gram[-1], "left"))
        if border or (waiting and waiting[-1]["gram"][-1].as_py() != gram[0]):
            yield repeated_windows(pa.Table.from_batches([*waiting, batch.slice(0, border)]))
            waiting = []
        waiting.append(batch.slice(border))
    if waiting:
        yield repeated_windows(pa.Table.from_batches(waiting))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each document's ``spans`` of bytes that occur earlier, and its ``kept`` bytes.

    Earlier means in a document with a smaller ``doc_id``, or further up in the
    same one. One row per document with ``doc_id``, ``n_bytes``, ``spans``
    (merged, from byte ``first`` up to ``end``) and ``kept``. NULL text has no
    bytes. ``doc_id`` must be unique; rows without one are left out.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    alone = (texts.mapInArrow(grams, "gram long, doc_id long, start long")
             .groupBy("gram").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min("start").alias("start"))
             .where("n = 1").groupBy("doc_id").agg(F.collect_list("start").alias("alone")))
    spans = (texts.join(alone, "doc_id", "left").select("doc_id", "text", "alone").sortWithinPartitions("doc_id")
             .mapInArrow(open_blocks, OPEN_SCHEMA).repartition("gram").sortWithinPartitions("gram", "doc_id", "start")
             .mapInArrow(removed_windows, "doc_id long, first long, end long")
             .groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("found")))

    @F.arrow_udf("struct<n_bytes: long, spans: array<struct<first: long, end: long>>, kept: binary>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out, at = [], 0
        for part in portions(texts):
            for text, spans in zip(part.to_pylist(), found.slice(at, len(part)).to_pylist()):
                data, merged, kept, end = (text or "").encode(), [], [], 0
                for span in sorted(spans or [], key=lambda span: span["first"]):
                    if merged and span["first"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                    else:
                        merged.append(span)
                for span in merged:
                    kept.append(data[end:span["first"]])
                    end = span["end"]
                out.append({"n_bytes": len(data), "spans": merged, "kept": b"".join([*kept, data[end:]])})
            at += len(part)
        span = pa.struct([("first", pa.int64()), ("end", pa.int64())])
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("spans", pa.list_(span)), ("kept", pa.binary())]))

    return texts.join(spans, "doc_id", "left").select("doc_id", cut("text", "found").alias("cut")).select("doc_id", "cut.*")


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document occurs earlier in the corpus, and a digest of what is left."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["first"])
    return without_repeats(tables.read(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
