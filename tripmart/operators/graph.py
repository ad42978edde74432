"""Graph algorithms over edge DataFrames, run as iterative Spark jobs.

Both algorithms keep their state (ranks, links) as DataFrames, which each
iteration joins and groups. The state is used twice per iteration, so its plan
would double every round; instead each iteration's state is checkpointed to
the shared checkpoint folder and read back as a leaf. That keeps planning
time constant, cuts lineage, and means a lost executor costs at most one
iteration. Only one or two numbers per iteration reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.sources.catalog import ensure_checkpoint_dir


def _keep(df: DataFrame) -> DataFrame:
    """Write the iteration's state to the checkpoint folder and read it back."""
    return df.checkpoint(eager=True)


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                      max_iter: int = 500) -> DataFrame:
    """PageRank of a weighted directed graph given as (src, dst, weight) rows.

    rank(v) = (1-d)/N + d * (sum over u->v of rank(u) * w(u,v) / out(u)
              + rank mass of nodes without out-edges / N),
    started from 1/N and iterated until the total absolute change is below
    ``tol``. Returns (node, rank); ranks sum to 1.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    trans = e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    trans = trans.checkpoint(eager=True)
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    nodes = (nodes.join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("has_out")), "node", "left")
             .select("node", F.col("has_out").isNull().alias("dangling")))
    state = nodes.select("node", "dangling", F.lit(0.0).alias("rank")).checkpoint(eager=True)
    n = state.count()
    if n == 0:
        return state.select("node", "rank")
    state = state.select("node", "dangling", F.lit(1.0 / n).alias("rank"))
    dangling_mass = state.where("dangling").count() / n
    for i in range(1, max_iter + 1):
        msgs = trans.join(state.select(F.col("node").alias("src"), "rank"), "src").select(
            F.col("dst").alias("node"), (F.col("p") * F.col("rank")).alias("c"),
            F.lit(None).cast("double").alias("old"), F.lit(None).cast("boolean").alias("dangling"))
        own = state.select("node", F.lit(0.0).alias("c"), F.col("rank").alias("old"), "dangling")
        summed = msgs.unionByName(own).groupBy("node").agg(
            F.sum("c").alias("c"), F.max("old").alias("old"), F.max("dangling").alias("dangling"))
        new_rank = F.lit((1 - damping) / n) + F.lit(damping) * (F.col("c") + F.lit(dangling_mass / n))
        new = _keep(summed.select("node", "dangling", new_rank.alias("rank"),
                                  F.abs(new_rank - F.col("old")).alias("delta")))
        stats = new.agg(F.sum("delta").alias("delta"),
                        F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dm")).first()
        state = new.select("node", "dangling", "rank")
        dangling_mass = stats["dm"] or 0.0
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iter} rounds")
    return state.select("node", "rank")


def connected_components(nodes: DataFrame, edges: DataFrame, max_iter: int = 1000) -> DataFrame:
    """Label each node with the smallest node of its connected component.

    ``nodes`` has a column ``node``; ``edges`` has ``a`` and ``b`` (undirected).
    Each round first hands a node's larger neighbours over to its smallest
    one, then the smaller neighbours too. Neither step parts a component or
    adds links, and links that become equal merge, so a group in which most
    nodes are linked shrinks to about one link per node in the first round.
    Rounds end when every node is linked to the smallest of its component only.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    links = (edges.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
             .select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct())
    links = _keep(links)
    for i in range(1, max_iter + 1):
        lowest = links.groupBy("high").agg(F.min("low").alias("lowest"))
        larger = _keep(links.join(lowest.withColumnRenamed("high", "low"), "low", "left")
                       .select(F.coalesce("lowest", "low").alias("low"), "high", F.col("lowest").isNotNull().alias("moved"))
                       .groupBy("low", "high").agg(F.max("moved").alias("moved")))
        lowest = larger.groupBy("high").agg(F.min("low").alias("lowest"))
        smaller = (larger.join(lowest, "high").where("low != lowest")
                   .select(F.col("lowest").alias("low"), F.col("low").alias("high"), F.lit(True).alias("moved")))
        kept = lowest.select(F.col("lowest").alias("low"), "high", F.lit(False).alias("moved"))
        new = _keep(smaller.union(kept).groupBy("low", "high").agg(F.max("moved").alias("moved")))
        links = new.select("low", "high")
        if larger.where("moved").isEmpty() and new.where("moved").isEmpty():
            break
    else:
        raise RuntimeError(f"components still change after {max_iter} rounds")
    return (nodes.select("node").distinct().join(links.withColumnRenamed("high", "node"), "node", "left")
            .select("node", F.coalesce("low", "node").alias("label")))
