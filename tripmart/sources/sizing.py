"""How many bytes files hold."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession


def input_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Total bytes under ``paths`` from the file system's metadata (no data read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += fs.getContentSummary(path).getLength()
    return total
