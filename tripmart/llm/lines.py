"""Removing lines that many documents share, with an index that can be undone.

The index keeps an exact table of how many documents hold each line, so
documents can be added and taken out again. Lines held often enough to be
removed also stand in cuckoo filters, one per shard of the table. A document's
lines are first looked up in the filters; only those that may be frequent are
then checked against the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from tripmart.llm import tables
from tripmart.llm.batches import portions

#: Lines in at least so many documents are removed.
MIN_DOCUMENTS = 10
#: Frequent lines in one filter, about.
SHARD_LINES = 500_000
#: Filters up to this size in all are sent to every task; to larger ones the lines are sent.
BROADCAST_BYTES = 64_000_000
#: Copies of each filter that lines are sent to.
SALTS = 8

WHITE = " \t\n\x0b\x0c\r"
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def line_key(line: str) -> bytes | None:
    """Digest of a line without outer white space and ASCII case; None for a blank line."""
    line = line.strip(WHITE).encode().translate(LOWER)
    return hashlib.blake2b(line, digest_size=16).digest() if line else None


class CuckooFilter:
    """Set of digests in buckets of four 16-bit fingerprints; keys can be deleted again."""

    SLOTS = 4

    def __init__(self, capacity: int = 0, table: np.ndarray | None = None):
        buckets = 1 << max(4, int(capacity / self.SLOTS / 0.8).bit_length())
        self.table = np.zeros((buckets, self.SLOTS), np.uint16) if table is None else table

    @classmethod
    def from_bytes(cls, content: bytes | bytearray) -> CuckooFilter:
        """A filter over ``content`` itself, which must be a ``bytearray`` for keys to be added or deleted."""
        return cls(table=np.frombuffer(content, np.uint16).reshape(-1, cls.SLOTS))

    def places(self, digests: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
        prints = (words[:, 1] % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        first = (words[:, 0] % np.uint64(len(self.table))).astype(np.int64)
        return prints, first, self.other(first, prints)

    def other(self, bucket, prints):
        return bucket ^ (prints.astype(np.int64) * 0x5BD1E995 % len(self.table))

    def contains(self, digests: list[bytes]) -> np.ndarray:
        prints, first, second = self.places(digests)
        return ((self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])).any(axis=1)

    def insert(self, digests: list[bytes]) -> bool:
        """Add keys; False when the filter is too full and must be built anew, larger."""
        random = np.random.default_rng(5)
        for fingerprint, *buckets in zip(*self.places(digests)):
            for _ in range(500):
                free = [(b, s) for b in buckets for s in range(self.SLOTS) if not self.table[b, s]]
                if free:
                    self.table[free[0]] = fingerprint
                    break
                bucket, slot = buckets[0], random.integers(self.SLOTS)
                fingerprint, self.table[bucket, slot] = self.table[bucket, slot], fingerprint
                buckets = [self.other(bucket, fingerprint)]
            else:
                return False
        return True

    def delete(self, digests: list[bytes]) -> None:
        """Take out keys that were inserted before."""
        for fingerprint, *buckets in zip(*self.places(digests)):
            held = [(b, s) for b in buckets for s in range(self.SLOTS) if self.table[b, s] == fingerprint]
            if held:
                self.table[held[0]] = 0


def filled(digests: list[bytes]) -> CuckooFilter:
    capacity = len(digests)
    while not (built := CuckooFilter(capacity)).insert(digests):
        capacity *= 2
    return built


def keys_of(text: str | None) -> list[bytes]:
    return list({line_key(line) for line in (text or "").split("\n")} - {None})


@F.arrow_udf(ArrayType(BinaryType()))
def distinct_keys(texts: pa.Array) -> pa.Array:
    return pa.array((keys_of(text) for part in portions(texts) for text in part.to_pylist()), pa.list_(pa.binary()))


def shard_of(key: str, shards: int) -> Column:
    """A key's shard, from its fifth to eighth byte; ``shard_numbers`` is the same in numpy."""
    return F.pmod(F.conv(F.hex(F.substring(key, 5, 4)), 16, 10).cast("long"), F.lit(shards)).cast("int")


def shard_numbers(keys: list[bytes], shards: int) -> np.ndarray:
    return np.frombuffer(b"".join(keys), ">u4").reshape(-1, 4)[:, 1] % shards


def document_counts(docs: DataFrame) -> DataFrame:
    """``key`` of every line and the number of ``documents`` (rows) that hold it."""
    return (docs.select(F.explode(distinct_keys("text")).alias("key"))
            .groupBy("key").agg(F.count("*").alias("documents")))


class LineIndex:
    """Reference counts and filters in a folder; each change writes a new version beside the old one."""

    def __init__(self, spark: SparkSession, path: str, min_documents: int = MIN_DOCUMENTS, shard_lines: int = SHARD_LINES,
                 broadcast_bytes: int = BROADCAST_BYTES):
        self.spark, self.path, self.min_documents = spark, path, min_documents
        self.shard_lines, self.broadcast_bytes = shard_lines, broadcast_bytes
        self.version, self.shards = 0, 1

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}_{self.version}")

    def add(self, docs: DataFrame) -> LineIndex:
        return self._change(document_counts(docs))

    def remove(self, docs: DataFrame) -> LineIndex:
        """Undo ``add`` for documents that were added before, with the text they had then."""
        return self._change(document_counts(docs).withColumn("documents", -F.col("documents")))

    def _change(self, change: DataFrame) -> LineIndex:
        frequent = F.col("documents") >= self.min_documents
        change = change.withColumn("before", F.lit(0).cast("long"))
        if self.version:
            old = self.table("counts").select("key", "documents", F.col("documents").alias("before"))
            change = (old.unionByName(change).groupBy("key")
                      .agg(F.sum("documents").alias("documents"), F.sum("before").alias("before")))
        target = f"{self.path}/counts_{self.version + 1}"
        change.where("documents > 0 OR before > 0").write.parquet(target)
        changed = self.spark.read.parquet(target)
        keys = changed.where(frequent | (F.col("before") >= self.min_documents)).select(
            "key", frequent.alias("now"), (F.col("before") >= self.min_documents).alias("earlier"))
        shards = 1 + keys.count() // self.shard_lines
        old_filters = self.table("filters") if self.version and shards == self.shards else None
        self._write_filters(keys, shards, old_filters)
        self.version, self.shards = self.version + 1, shards
        return self

    def _write_filters(self, keys: DataFrame, shards: int, old: DataFrame | None) -> None:
        """Insert and delete what changed; shards that are new or overfull are built from the table."""
        keys = keys.select(shard_of("key", shards).alias("shard"), "key", "now", "earlier")
        empty = self.spark.createDataFrame([], "shard int, filter binary")

        def update(rows: pa.Table, filters: pa.Table) -> pa.Table:
            content = filters["filter"][0].as_py() if filters.num_rows else None
            digests, now, earlier = (rows[name].to_pylist() for name in ("key", "now", "earlier"))
            number = (rows if rows.num_rows else filters)["shard"][0].as_py()
            built = None
            if content:
                built = CuckooFilter.from_bytes(bytearray(content))
                built.delete([key for key, a, b in zip(digests, now, earlier) if b and not a])
                if not built.insert([key for key, a, b in zip(digests, now, earlier) if a and not b]):
                    built = None
            built = built or filled([key for key, a in zip(digests, now) if a])
            return pa.table({"shard": pa.array([number], pa.int32()), "filter": pa.array([built.table.tobytes()], pa.binary())})

        (keys.groupBy("shard").cogroup((old if old is not None else empty).groupBy("shard"))
         .applyInArrow(update, "shard int, filter binary").write.parquet(f"{self.path}/filters_{self.version + 1}"))

    def possible_keys(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``key`` of lines that the filters hold."""
        size, shards = self.table("filters").agg(F.sum(F.octet_length("filter"))).first()[0] or 0, self.shards
        if size > self.broadcast_bytes:
            return self._sent_to_filters(docs)
        filters = self.spark.sparkContext.broadcast({row.shard: row.filter for row in self.table("filters").collect()})

        @F.arrow_udf("array<binary>")
        def look_up(texts: pa.Array) -> pa.Array:
            out = []
            for part in portions(texts):
                keys = [keys_of(text) for text in part.to_pylist()]
                flat = [key for row in keys for key in row]
                at, found = shard_numbers(flat, shards), np.zeros(len(flat), bool)
                for number in np.unique(at).tolist():
                    if number in filters.value:
                        rows = np.flatnonzero(at == number)
                        held = CuckooFilter.from_bytes(filters.value[number])
                        found[rows] = held.contains([flat[i] for i in rows])
                marks = iter(found.tolist())
                out.extend([key for key in row if next(marks)] for row in keys)
            return pa.array(out, pa.list_(pa.binary()))

        return docs.select("doc_id", F.explode(look_up("text")).alias("key"))

    def _sent_to_filters(self, docs: DataFrame) -> DataFrame:
        """``possible_keys`` for filters too large to broadcast: keys travel to their shard's filter.

        A filter stands before its keys in the sorted stream, so a task holds
        one at a time. Copies of each filter share the keys of very common lines.
        A shard without frequent lines has no filter; what its keys meet then
        is settled by the table, as any false match is.
        """
        doc_type = docs.schema["doc_id"].dataType
        keys = (docs.select("doc_id", F.explode(distinct_keys("text")).alias("key"))
                .select(shard_of("key", self.shards).alias("shard"), F.pmod(F.hash("doc_id"), F.lit(SALTS)).alias("salt"),
                        F.lit(None).cast("binary").alias("filter"), "doc_id", "key"))
        filters = self.table("filters").select(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), "filter",
            F.lit(None).cast(doc_type).alias("doc_id"), F.lit(None).cast("binary").alias("key"))

        def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current = None
            for batch in batches:
                starts = np.flatnonzero(batch["filter"].is_valid().to_numpy(zero_copy_only=False)).tolist()
                for start, end in zip([0, *starts], [*starts, batch.num_rows]):
                    rows = batch.slice(start, end - start)
                    if rows.num_rows and rows["filter"][0].is_valid:
                        current, rows = CuckooFilter.from_bytes(rows["filter"][0].as_py()), rows.slice(1)
                    if rows.num_rows and current:
                        yield rows.select(["doc_id", "key"]).filter(pa.array(current.contains(rows["key"].to_pylist())))

        return (keys.unionByName(filters).repartition("shard", "salt")
                .sortWithinPartitions("shard", "salt", F.col("filter").isNull())
                .mapInArrow(held, f"doc_id {doc_type.simpleString()}, key binary"))

    def kept(self, docs: DataFrame, with_counts: bool = True) -> DataFrame:
        """``docs`` without frequent lines: new ``text``, and ``n_lines`` and ``n_dropped`` added.

        Blank lines always stay. NULL text counts as one empty line and becomes
        empty. Rows without a ``doc_id`` keep all their lines. Columns named
        like the counts are replaced; without counts only ``text`` changes.
        """
        frequent = self.table("counts").where(F.col("documents") >= self.min_documents).select("key")
        dropped = (self.possible_keys(docs).join(frequent, "key", "left_semi")
                   .groupBy("doc_id").agg(F.collect_set("key").alias("__dropped")))

        @F.arrow_udf("struct<text: string, n_lines: long, n_dropped: long>")
        def drop(texts: pa.Array, keys: pa.Array) -> pa.Array:
            out, at = [], 0
            for part in portions(texts):
                left, sizes, dropped = [], [], []
                for text, gone in zip(part.to_pylist(), keys.slice(at, len(part)).to_pylist()):
                    lines = (text or "").split("\n")
                    gone = set(gone or ())
                    stay = [line for line in lines if line_key(line) not in gone] if gone else lines
                    left.append("\n".join(stay))
                    sizes.append(len(lines))
                    dropped.append(len(lines) - len(stay))
                at += len(part)
                out.append(pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(sizes, pa.int64()),
                                                       pa.array(dropped, pa.int64())], ["text", "n_lines", "n_dropped"]))
            return pa.concat_arrays(out)

        return (docs.join(dropped, "doc_id", "left").withColumn("__kept", drop("text", "__dropped"))
                .withColumns({name: F.col(f"__kept.{name}") for name in ("text", "n_lines", "n_dropped")[:3 if with_counts else 1]})
                .drop("__kept", "__dropped"))


def frequent_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and frequent lines of every document, and a digest of what is kept."""
    docs = tables.read(spark, source_dir, "documents").select("doc_id", "text")
    index = LineIndex(spark, tables.new_folder(spark, "lines")).add(docs)
    return index.kept(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
