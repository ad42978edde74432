"""Idempotent micro-batch sinks for streaming aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (all keys ever seen) in RocksDB, off the JVM heap.

    Only applies when the session names no state store provider itself.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, ROCKSDB)


def batch_upserts(path: str):
    """foreachBatch writer: the batch's changed rows go to ``path/batch_id=N``.

    Overwriting the batch's own folder makes a replayed batch harmless.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def latest_per_key(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The current value of every key: its row from the latest batch."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    updates = spark.read.schema(full).parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (updates.withColumn("__rn", F.row_number().over(w)).where("__rn = 1")
            .drop("__rn", "batch_id"))
