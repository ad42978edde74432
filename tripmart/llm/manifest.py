"""A Merkle manifest of a table: one root digest, and a proof for every row.

Rows are the leaves of one tree per group (a document source, say), and the
tops of these trees are the leaves of a last tree, whose top is the root. A
digest is the SHA-256 of the digests of up to ``FAN`` consecutive children,
joined as lower-case hex text.

Nodes are worked through in the order of their labels, children before
parents. Spark's shuffle sort is the outer priority queue: it brings blocks of
``FAN ** depth`` consecutive nodes, in order, to the tasks, and each round
hands the block tops to the next. Inside a block a small heap delivers digests
to parents. The way back runs through the same labels in reverse and delivers
to every node the part of its proof that lies above it.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm import tables

#: Children of a node.
FAN = 3
#: Levels that one block of nodes spans.
DEPTH = 7
LEVEL = "struct<before:string,after:string>"


def levels_of(size: int, depth: int) -> int:
    """Levels above the nodes of a block, in a tree of ``size`` nodes."""
    return next((level for level in range(depth) if FAN ** level >= size), depth)


def rise(digests: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The top of a block, and the digests that each node above the leaves was sent.

    A node's label is the last leaf below it, then its level.
    """
    last, queue, received = len(digests) - 1, [], {}

    def send(level: int, place: int, digest: str) -> None:
        parent = place // FAN
        heapq.heappush(queue, (min((parent + 1) * FAN ** (level + 1) - 1, last), level + 1, parent, place, digest))

    top = digests[0]
    for leaf, digest in enumerate(digests):
        if levels:
            send(0, leaf, digest)
        while queue and queue[0][0] <= leaf:
            label, run = queue[0][:3], []
            while queue and queue[0][:3] == label:
                run.append(heapq.heappop(queue)[-1])
            _, level, place = label
            received[level, place] = run
            top = sha256("".join(run).encode()).hexdigest()
            if level < levels:
                send(level, place, top)
    return top, received


def fall(count: int, levels: int, received: dict[tuple[int, int], list[str]], above: tuple) -> list[tuple]:
    """Proof of each of ``count`` leaves: (before, after) on every level, ending with ``above``."""
    proofs, queue = [above] * count, [(1 - count, -levels, 0, above)]
    while queue:
        _, level, place, proof = heapq.heappop(queue)
        if not level:
            proofs[place] = proof
            continue
        run = received[-level, place]
        for number, child in enumerate(range(place * FAN, place * FAN + len(run))):
            label = min((child + 1) * FAN ** (-level - 1) - 1, count - 1)
            siblings = ("".join(run[:number]), "".join(run[number + 1:]))
            heapq.heappush(queue, (-label, level + 1, child, (siblings, *proof)))
    return proofs


def blocks(batches: Iterator[pa.RecordBatch], first: Callable[[pa.RecordBatch], np.ndarray]) -> Iterator[pa.Table]:
    """Cut rows that come in order into blocks, each beginning at a row marked by ``first``."""
    held = []
    for batch in batches:
        at = 0
        for border in np.flatnonzero(first(batch)):
            held.append(batch.slice(at, border - at))
            if any(part.num_rows for part in held):
                yield pa.Table.from_batches(held)
            held, at = [], border
        held.append(batch.slice(at))
    if any(part.num_rows for part in held):
        yield pa.Table.from_batches(held)


def number_nodes(nodes: DataFrame, folder: str) -> DataFrame:
    """Give the nodes of each tree their ``place`` by ``order`` and digest, and the tree's ``size``.

    Rows are sorted by range over all tasks; only counts per tree and task meet.
    """
    order = ["tree", "order", "digest"]
    (nodes.repartitionByRange(*order).sortWithinPartitions(*order).drop("order")
     .withColumn("at", F.monotonically_increasing_id()).write.parquet(folder))
    ordered = nodes.sparkSession.read.parquet(folder).withColumn("task", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    ranges = (ordered.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .select("tree", "task", (F.sum("n").over(tree.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"),
                      F.sum("n").over(tree).alias("size")))
    return (ordered.join(ranges, ["tree", "task"])
            .select("tree", (F.col("at") + F.col("shift")).alias("place"), "size", "digest", "row"))


def block_tops(nodes: DataFrame, depth: int) -> DataFrame:
    """The top of every block, as the nodes of the next round."""
    width = FAN ** depth

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, lambda batch: batch["place"].to_numpy() % width == 0):
            size = block["size"][0].as_py()
            top, _ = rise(block["digest"].to_pylist(), levels_of(size, depth))
            yield pa.RecordBatch.from_pylist([{"tree": block["tree"][0].as_py(), "place": block["place"][0].as_py() // width,
                                               "size": -(-size // width), "digest": top}])

    return (nodes.select("tree", "place", "size", "digest")
            .repartition("tree", F.floor(F.col("place") / width)).sortWithinPartitions("tree", "place")
            .mapInArrow(tops, "tree string, place long, size long, digest string")
            .withColumn("row", F.lit(None).cast("string")))


def deliver_proofs(nodes: DataFrame, above: DataFrame, depth: int) -> DataFrame:
    """Every node with its ``proof``, from the ``proof`` of its block's top in ``above``.

    ``above`` (tree, place, proof, top) sends one message to each block; ``top`` is handed on as it is.
    """
    width, row_type = FAN ** depth, nodes.schema["row"].dataType.simpleString()

    def proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, lambda batch: batch["digest"].is_null().to_numpy(zero_copy_only=False)):
            message, leaves = block.slice(0, 1).to_pylist()[0], block.slice(1)
            levels = levels_of(leaves["size"][0].as_py(), depth)
            _, received = rise(leaves["digest"].to_pylist(), levels)
            above = tuple((level["before"], level["after"]) for level in message["proof"])
            found = fall(len(leaves), levels, received, above)
            parts = [[level[side] for proof in found for level in proof] for side in (0, 1)]
            each = pa.StructArray.from_arrays([pa.array(part, pa.string()) for part in parts], ["before", "after"])
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            columns = [leaves[name].combine_chunks() for name in ("tree", "place", "digest", "row")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.ListArray.from_arrays(ends, each), pa.array([message["top"]] * len(leaves), pa.string())],
                ["tree", "place", "digest", "row", "proof", "top"])

    block = F.floor(F.col("place") / width)
    messages = above.select("tree", (F.col("place") * width).alias("place"), "proof", "top")
    return (nodes.unionByName(messages, allowMissingColumns=True)
            .repartition("tree", block).sortWithinPartitions("tree", block, F.col("digest").isNotNull(), "place")
            .mapInArrow(proofs, f"tree string, place long, digest string, row {row_type}, proof array<{LEVEL}>, top string"))


def climb(nodes: DataFrame, folder: str, depth: int) -> list[DataFrame]:
    """The rounds of a forest's nodes, from the given ones to a single top for each tree."""
    rounds = [nodes]
    while (rounds[-1].agg(F.max("size")).first()[0] or 0) > 1:
        path = f"{folder}/{len(rounds)}"
        block_tops(rounds[-1], depth).write.parquet(path)
        rounds.append(nodes.sparkSession.read.parquet(path))
    return rounds


def descend(rounds: list[DataFrame], above: DataFrame, depth: int) -> DataFrame:
    """The nodes that a forest began with and their proofs, from the proofs of its trees' tops."""
    for nodes in reversed(rounds[:-1] or rounds):
        above = deliver_proofs(nodes, above, depth)
    return above


def with_proofs(rows: DataFrame, leaf: str, group: str, order: str, depth: int = DEPTH) -> DataFrame:
    """All rows with ``subroot`` (the top of their group's tree), ``root`` and ``proof``.

    ``leaf`` names the column of leaf digests, which are never NULL. The leaves
    of a group stand in the order of the column ``order``, NULL first, and of
    their digests where that ties. Groups stand in the order of their bytes,
    NULL first. ``proof`` holds the digests before and after the node's own,
    level by level from the leaf to the root. Other columns are handed on, but
    for those with the names of the new ones. An empty table gives no rows.
    """
    folder = tables.new_folder(rows.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("digest"),
                         F.struct(*rows.columns).alias("row"))
    groups = climb(number_nodes(leaves, f"{folder}/leaves"), f"{folder}/groups", depth)
    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest",
                                 F.struct(F.col("tree").alias("name")).alias("row"))
    trunk = climb(number_nodes(subroots, f"{folder}/subroots"), f"{folder}/trunk", depth)
    root = trunk[-1].select("digest").first()
    start = trunk[-1].select("tree", "place", F.array().cast(f"array<{LEVEL}>").alias("proof"),
                             F.lit(None).cast("string").alias("top"))
    above = descend(trunk, start, depth).select(F.col("row.name").alias("tree"), F.lit(0).cast("long").alias("place"),
                                                "proof", F.col("digest").alias("top"))
    kept = [F.col("row")[name].alias(name) for name in rows.columns if name not in ("subroot", "root", "proof")]
    return descend(groups, above, depth).select(*kept, F.col("top").alias("subroot"),
                                                F.lit(root and root[0]).cast("string").alias("root"), "proof")


def digest_of(*values: Column) -> Column:
    """SHA-256 of a row's values: ``-`` for NULL, else the length in bytes, a colon and the text."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level.before, digest, level.after), 256))


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level.before, level.after)), ""), 256)


def verified_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prove every document of a manifest, about half of them after their line breaks were lost.

    A document is verified where the digest of the text at hand still leads to the root.
    """
    docs = tables.read(spark, source_dir, "documents")
    rest = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    text = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", digest_of(*rest, F.col("text")).alias("leaf"),
                         digest_of(*rest, text).alias("found"))
    proved = with_proofs(leaves, "leaf", "source", "doc_id")
    return (proved.select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("proof")).alias("proof_sha256"),
                          folded(F.col("found"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
