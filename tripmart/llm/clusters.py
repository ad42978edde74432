"""Exact k-means over vectors of whole numbers, with heaps of bounds.

A vector's gap is how much farther the second-nearest centroid is than its
own. Moving centroids use up gaps; as all vectors of a cluster lose the same
amount in a round, the loss is added up once for the cluster, and the vectors
wait in a heap ordered by gap plus the loss at the time they were measured.
Only vectors at the top whose gap is used up are popped and compared with all
centroids again; the others provably keep their cluster.

Tasks hold vectors in chunks, each with its own heaps. Between rounds the
chunks are written to the shared folder, so a lost executor repeats one round's
task at most. Only sums per cluster reach the driver.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import tables

#: Gaps this close to used up are measured again, so that rounding never decides.
SLACK = 1e-6
#: Components below this size have exact distances in double precision.
LARGEST = 1 << 22
#: ``heap`` lists the chunk's vectors, cluster by cluster in heap order, with their ``keys``; ``sizes`` has the
#: number in each cluster and last of those in none yet. Each task ends with a row that holds only ``moved``:
#: sums and counts that its clusters gained.
STATE = "vec_ids array<long>, vectors binary, heap binary, keys binary, sizes binary, moved array<long>"


def whole_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows with exactly ``dimensions`` components, all of them finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return (vectors.where((F.size("embedding") == dimensions) & finite)
            .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")))


def to_integers(embeddings: np.ndarray, scale: int) -> np.ndarray:
    """The integers below ``scale`` times each component."""
    scaled = np.floor(embeddings * scale)
    if scaled.size and np.abs(scaled).max() >= LARGEST:
        raise ValueError(f"components must stay below {LARGEST} after scaling for exact distances")
    return scaled


def state_row(vec_ids: pa.Array, vectors: np.ndarray, heaps: list[list[tuple[float, int]]]) -> pa.RecordBatch:
    entries = np.array([entry for heap in heaps for entry in heap], np.float64).reshape(-1, 2)
    small = np.abs(vectors).max(initial=0) < 1 << 15
    parts = [vectors.astype("<i2" if small else "<i4"), entries[:, 1].astype("<i4"), entries[:, 0],
             np.array([len(heap) for heap in heaps], "<i4")]
    lists = pa.ListArray.from_arrays(pa.array([0, len(vec_ids)], pa.int32()), vec_ids)
    return pa.RecordBatch.from_arrays([lists, *[pa.array([part.tobytes()], pa.binary()) for part in parts],
                                       pa.array([None], pa.list_(pa.int64()))],
                                      ["vec_ids", "vectors", "heap", "keys", "sizes", "moved"])


def read_state(batch: pa.RecordBatch, row: int, dimensions: int) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, vectors, heap order, keys and heap sizes of one chunk."""
    vec_ids = batch["vec_ids"][row].values
    vectors, heap, keys, sizes = (batch[name][row].as_buffer() for name in ("vectors", "heap", "keys", "sizes"))
    width = len(vectors) // (len(vec_ids) * dimensions)
    return (vec_ids, np.frombuffer(vectors, f"<i{width}").reshape(-1, dimensions).astype(np.float64),
            np.frombuffer(heap, "<i4"), np.frombuffer(keys), np.frombuffer(sizes, "<i4"))


def new_chunks(clusters: int, dimensions: int, scale: int) -> Callable:
    """Make a chunk of each batch, with all vectors in the heap of those without a cluster."""
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = to_integers(batch["embedding"].flatten().to_numpy().reshape(-1, dimensions), scale)
                waiting = [(0.0, number) for number in range(batch.num_rows)]
                yield state_row(batch["vec_id"].cast(pa.int64()), vectors, [[]] * clusters + [waiting])
    return chunks


def reassign(centroids: np.ndarray, lost: np.ndarray) -> Callable:
    """Bring every chunk up to date with the centroids; ``lost`` has what each cluster's gaps have lost so far."""
    clusters, dimensions = centroids.shape
    norms = (centroids ** 2).sum(1)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moved = np.zeros((clusters + 1, dimensions + 1), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                vec_ids, vectors, order, keys, sizes = read_state(batch, row, dimensions)
                ends = np.cumsum(sizes)
                heaps = [list(zip(keys[end - size:end].tolist(), order[end - size:end].tolist())) for end, size in zip(ends, sizes)]
                popped, old = [], []
                for cluster, heap in enumerate(heaps):
                    while heap and heap[0][0] <= lost[cluster] + SLACK:
                        popped.append(heapq.heappop(heap)[1])
                        old.append(cluster)
                if popped:
                    found = vectors[popped]
                    squares = (found ** 2).sum(1)[:, None] - 2 * found @ centroids.T + norms
                    new = squares.argmin(1)
                    nearest = np.sqrt(np.partition(np.c_[squares, np.full(len(found), np.inf)], 1)[:, :2])
                    gained = np.c_[found, np.ones(len(found))].astype(np.int64)
                    np.add.at(moved, new, gained)
                    np.subtract.at(moved, old, gained)
                    for gap, cluster, number in zip((nearest[:, 1] - nearest[:, 0] + lost[new]).tolist(), new.tolist(), popped):
                        heapq.heappush(heaps[cluster], (gap, number))
                yield state_row(vec_ids, vectors, heaps)
        yield pa.RecordBatch.from_pylist([{"moved": moved.ravel().tolist()}], pa.schema(
            [("vec_ids", pa.list_(pa.int64())), *[(name, pa.binary()) for name in ("vectors", "heap", "keys", "sizes")],
             ("moved", pa.list_(pa.int64()))]))
    return chunks


def distances(centroids: np.ndarray) -> Callable:
    """Every vector's cluster and squared distance."""
    clusters, dimensions = centroids.shape

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                vec_ids, vectors, order, _, sizes = read_state(batch, row, dimensions)
                cluster = np.empty(len(order), np.int32)
                cluster[order] = np.repeat(np.arange(clusters + 1), sizes)
                squares = ((vectors - centroids[cluster]) ** 2).sum(1).astype(np.int64)
                yield pa.RecordBatch.from_arrays([vec_ids, pa.array(cluster), pa.array(squares)], ["vec_id", "cluster", "distance"])
    return rows


def cluster_vectors(vectors: DataFrame, starts: np.ndarray, rounds: int, scale: int) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` (``vec_id``, ``embedding``), whose components become whole numbers after scaling.

    Each round assigns all vectors to their nearest centroid (the first of
    equally near ones) and moves each centroid that has vectors to their mean,
    rounded down; last, they are assigned once more. Returns ``vec_id``,
    ``cluster`` and squared ``distance`` of every row, repeated ones too, and the centroids.
    """
    spark, folder = vectors.sparkSession, tables.new_folder(vectors.sparkSession, "clusters")
    centroids = starts.astype(np.float64)
    clusters, dimensions = centroids.shape
    state = vectors.mapInArrow(new_chunks(clusters, dimensions, scale), STATE)
    totals, lost = np.zeros((clusters, dimensions + 1), np.int64), np.append(np.zeros(clusters), np.inf)
    for number in range(rounds + 1):
        state.mapInArrow(reassign(centroids, lost), STATE).write.parquet(f"{folder}/{number}")
        written = spark.read.parquet(f"{folder}/{number}")
        state = written.where("moved IS NULL")
        if number == rounds:
            break
        sums = written.select(F.posexplode("moved")).groupBy("pos").agg(F.sum("col")).where(F.col("pos") < totals.size)
        for place, gained in sums.collect():
            totals.flat[place] += gained
        count = totals[:, -1:]
        moved = np.where(count > 0, totals[:, :-1] // np.maximum(count, 1), centroids)
        drift = np.sqrt(((moved - centroids) ** 2).sum(1))
        others = [np.delete(drift, cluster).max(initial=0) for cluster in range(clusters)]
        lost[:-1] += drift + others
        centroids = moved
    return state.mapInArrow(distances(centroids), "vec_id long, cluster int, distance long"), centroids


def first_by_hash(vectors: DataFrame, count: int, seed: int, scale: int) -> np.ndarray:
    """The ``count`` vectors with the smallest SHA-256 of seed and id, in that order, as whole numbers."""
    digest: Column = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(digest.asc_nulls_last(), "embedding").limit(count).collect()
    return to_integers(np.array([row.embedding for row in rows]), scale)


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster all embeddings around 40 centroids, with the inertia of each cluster and of all.

    Rows whose embedding lacks a component or has another length are left out; without any row left, the result is empty.
    """
    vectors = whole_vectors(tables.read(spark, source_dir, "embeddings"), 64)
    starts = first_by_hash(vectors, 40, seed=2, scale=256)
    columns = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(starts):
        return spark.createDataFrame([], f"vec_id long, distance long, {columns}").select(
            "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    members, centroids = cluster_vectors(vectors, starts, rounds=5, scale=256)
    inertia = {row.cluster: row.inertia for row in members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(str(int(x)) for x in centroid).encode()).hexdigest() for centroid in centroids]
    about = spark.createDataFrame([(cluster, value, sum(inertia.values()), digests[cluster]) for cluster, value in inertia.items()], columns)
    return members.join(about, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
