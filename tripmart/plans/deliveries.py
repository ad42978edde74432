"""Compare a re-delivered monthly file with the rows loaded before, so that changes are seen before a month is replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_deliveries(loaded: DataFrame, redelivered: DataFrame, differences_path: str) -> DataFrame:
    """Rows in both deliveries, only in the loaded one (removed) and only in the new one (added), per ``source_month``.

    Rows are the same if all other columns agree, NULL with NULL; copies
    count. Differing rows are written to ``differences_path`` with ``change``
    and their number of ``copies``. Returns a row for each loaded month.
    """
    columns = [name for name in loaded.columns if name != "source_month"]
    both = (loaded.withColumn("_side", F.lit(1)).unionByName(redelivered.withColumn("_side", F.lit(-1))))
    (both.groupBy("source_month", *columns).agg(F.sum("_side").alias("_more")).where("_more <> 0")
     .select("*", F.when(F.col("_more") > 0, "removed").otherwise("added").alias("change"), F.abs("_more").alias("copies")).drop("_more")
     .write.mode("overwrite").parquet(differences_path))
    changes = loaded.sparkSession.read.parquet(differences_path).groupBy("source_month").agg(
        *[F.sum(F.when(F.col("change") == change, F.col("copies")).otherwise(0)).alias(f"{change}_rows") for change in ("removed", "added")])
    counts = both.groupBy("source_month").agg(F.count_if(F.col("_side") == 1).alias("loaded_rows"),
                                              F.count_if(F.col("_side") == -1).alias("redelivered_rows")).where("loaded_rows > 0")
    removed, added = (F.coalesce(f"{change}_rows", F.lit(0)) for change in ("removed", "added"))
    return counts.join(changes, "source_month", "left").select(
        "source_month", "loaded_rows", "redelivered_rows", (F.col("loaded_rows") - removed).alias("same_rows"),
        removed.alias("removed_rows"), added.alias("added_rows"))
