"""Finding benchmark passages in training documents with an FM-index.

A window is ``WINDOW`` consecutive words of a benchmark item, or the whole of a
shorter item. Each batch of documents that a task reads is one index shard:
its word sequence is stored as a Burrows-Wheeler transform with wavelet-matrix
ranks and sampled suffix positions. All windows are searched backwards at once,
their occurrences located, and overlapping ones merged into removal spans.

Words and word pairs that no window has can't lie inside an occurrence, so only
the stretches between them are indexed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import tables

WINDOW = 13
#: A document is contaminated when at least one in so many of its words is hit.
HIT_SHARE = 20
#: Every so many-th text position keeps its place in the index.
SAMPLING = 8
#: Benchmarks are broadcast; beyond this size they are searched for in parts.
PART_BYTES = 16_000_000

#: A-Z become lower case; other ASCII characters but digits and letters become blanks.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                   for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class Windows:
    """The distinct windows of some benchmark items, as rows of word numbers from 1."""

    def __init__(self, items: list[tuple], width: int):
        self.numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set] = {}
        for item, text in items:
            ids = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words_of(text)]
            for start in range(max(1, len(ids) - width + 1) if ids else 0):
                found.setdefault(tuple(ids[start:start + width]), set()).add(item)
        self.rows = sorted(found, key=len)
        self.items = [sorted(found[row], key=str) for row in self.rows]
        self.lengths = np.array([len(row) for row in self.rows], np.int64)
        self.base = len(self.numbers) + 1
        self.pairs = np.unique(np.array([a * self.base + b for row in self.rows for a, b in zip(row, row[1:])], np.int64))
        self.alone = np.unique(np.array([row[0] for row in self.rows if len(row) == 1], np.int64))

    def number(self, words: list[bytes]) -> np.ndarray:
        find = self.numbers.get
        return np.fromiter((find(word, 0) for word in words), np.int64, len(words))

    def stretches(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end positions of the stretches of ``ids`` in which windows can occur."""
        linked = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        linked = linked[member(ids[linked] * self.base + ids[linked + 1], self.pairs)]
        inside = member(ids, self.alone)
        inside[linked] = inside[linked + 1] = True
        joined = np.zeros(len(ids) + 1, bool)
        joined[linked + 1] = True
        starts = np.flatnonzero(inside & ~joined[:-1])
        ends = np.flatnonzero(inside & ~joined[1:]) + 1
        long = ends - starts >= self.lengths[0]
        return starts[long], ends[long]


def member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


class FMIndex:
    """Backward search over a sequence of small numbers; 0 ends it and separates its parts."""

    def __init__(self, sequence: np.ndarray, sampling: int = SAMPLING):
        sequence = np.append(sequence, 0)
        order, n, step = np.unique(sequence, return_inverse=True)[1], len(sequence), 1
        while order.max() < n - 1:
            order = np.unique(order * (n + 1) + np.append(order[step:] + 1, np.zeros(min(step, n), np.int64)),
                              return_inverse=True)[1]
            step *= 2
        suffixes = np.argsort(order, kind="stable")
        self.suffixes, self.length = suffixes, n
        last = sequence[suffixes - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(sequence))])
        self.levels, symbols = [], last
        for bit in reversed(range(max(1, int(sequence.max()).bit_length()))):
            ones = symbols >> bit & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), n - int(ones.sum())))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])
        self.sampled = (suffixes % sampling == 0) | (last == 0)  # no step passes a separator

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before each row."""
        first = np.zeros_like(rows)
        for bit, ones, zeros in self.levels:
            one = symbols >> bit & 1 == 1
            first = np.where(one, zeros + ones[first], first - ones[first])
            rows = np.where(one, zeros + ones[rows], rows - ones[rows])
        return rows - first

    def step_back(self, rows: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that start one place earlier."""
        symbols, at = np.zeros_like(rows), rows
        for _, ones, zeros in self.levels:
            one = ones[at + 1] - ones[at]
            symbols = symbols * 2 + one
            at = np.where(one == 1, zeros + ones[at], at - ones[at])
        return self.before[symbols] + self.rank(symbols, rows)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of equally long patterns."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.length, np.int64)
        for symbols in patterns.T[::-1]:
            known = symbols < len(self.before) - 1
            symbols = np.where(known, symbols, 0)
            low, high = (self.before[symbols] + self.rank(symbols, rows) for rows in (low, high))
            high = np.where(known, high, low)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows, by steps back to the next sampled one."""
        steps, open_rows, rows = np.zeros_like(rows), np.arange(len(rows)), rows.copy()
        while len(open_rows := open_rows[~self.sampled[rows[open_rows]]]):
            rows[open_rows] = self.step_back(rows[open_rows])
            steps[open_rows] += 1
        return self.suffixes[rows] + steps


def occurrences(windows: Windows, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions in ``ids`` and numbers of all windows that occur there."""
    starts, ends = windows.stretches(ids)
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    sizes = ends - starts + 1
    offsets = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum()) - np.repeat(offsets - starts, sizes)
    sequence = ids[np.minimum(places, len(ids) - 1)]
    sequence[offsets + sizes - 1] = 0
    index = FMIndex(sequence)
    found_at, found = [], []
    for length in np.unique(windows.lengths):
        first, end = np.searchsorted(windows.lengths, [length, length + 1])
        low, high = index.search(np.array(windows.rows[first:end], np.int64))
        counts = high - low
        rows = np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)
        found_at.append(places[index.locate(rows)])
        found.append(np.repeat(np.arange(first, end), counts))
    return np.concatenate(found_at), np.concatenate(found)


def marked_spans(docs: pa.RecordBatch, windows: Iterable[Windows]) -> pa.RecordBatch:
    """Words, merged spans and items of each document of a batch."""
    texts = [words_of(text) for text in docs["text"].to_pylist()]
    counts = np.array([len(words) for words in texts], np.int64)
    firsts = np.cumsum(counts + 1) - counts - 1
    hits = np.zeros(int((counts + 1).sum()) + 1, np.int64)
    items: list[set] = [set() for _ in texts]
    for part in windows:
        if not part.rows:
            continue
        ids = np.zeros(len(hits) - 1, np.int64)
        for first, words in zip(firsts, texts):
            ids[first:first + len(words)] = part.number(words)
        at, found = occurrences(part, ids)
        np.add.at(hits, at, 1)
        np.add.at(hits, at + part.lengths[found], -1)
        owners = np.searchsorted(firsts, at, "right") - 1
        for doc, window in set(zip(owners.tolist(), found.tolist())):
            items[doc].update(part.items[window])
    edges = np.diff(np.concatenate([[0], np.cumsum(hits) > 0, [0]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    owners = np.searchsorted(firsts, starts, "right") - 1
    spans: list[list] = [[] for _ in texts]
    for doc, start, end in zip(owners, starts - firsts[owners], ends - firsts[owners]):
        spans[doc].append({"first": int(start), "end": int(end)})
    return pa.RecordBatch.from_arrays(
        [docs["doc_id"], pa.array(counts), pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
         pa.array([sorted(map(str, found)) for found in items], pa.list_(pa.string()))],
        ["doc_id", "n_words", "spans", "items"])


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """Spans of words in ``docs`` that lie inside an occurrence of a benchmark window.

    One row per input row: ``doc_id``, ``n_words``, ``spans`` (merged, from
    word ``first`` up to ``end``) and ``items`` (benchmark ``item_id`` as
    sorted strings). NULL and empty texts have no words; items without words or
    without an id are not searched for. A large benchmark is searched for in
    parts of ``part_bytes``, each in memory alone.
    """
    context = docs.sparkSession.sparkContext
    parts, rows, size = [], [], 0
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    for item, text in items.toLocalIterator():
        rows.append((item, text))
        size += len(text)
        if size >= part_bytes:
            parts.append(context.broadcast(rows))
            rows, size = [], 0
    parts.append(context.broadcast(rows))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [Windows(parts[0].value, width)] if len(parts) == 1 else None
        for batch in batches:
            yield marked_spans(batch, kept or (Windows(part.value, width) for part in parts))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {id_type}, n_words long, spans array<struct<first: long, end: long>>, items array<string>")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``benchmark_spans`` with the words hit counted and each document judged."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["first"])
    return (benchmark_spans(docs, benchmark).withColumn("n_hit", hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words"))))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark words, items and verdict of every document."""
    found = contamination(tables.read(spark, source_dir, "documents"), tables.read(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans")
