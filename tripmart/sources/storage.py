"""File-system steps that Spark's readers and writers don't offer.

All work through Hadoop's file systems, so they reach the same stores as Spark.
Only names and sizes pass through the driver, never the content of data files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def locate(spark: SparkSession, path: str):
    """A path and its file system, as Hadoop objects."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    found, fs = locate(spark, path)
    return fs.exists(found)


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the data files directly in a folder; none if there is no folder."""
    found, fs = locate(spark, folder)
    if not fs.exists(found):
        return []
    return sorted(status.getPath().toString() for status in fs.listStatus(found)
                  if status.isFile() and status.getPath().getName()[0] not in "._")


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Give a file a new place, in one step, in the stead of a file that is already there."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    (old, _), (new, fs) = locate(spark, source), locate(spark, target)
    fs.mkdirs(new.getParent())
    rename = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
    options = gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(old, new, options)


def write_single_file(df: DataFrame, target: str, **options: str) -> None:
    """Write all rows as one file at ``target``; it appears there when it is whole.

    One task writes the file. ``options`` are the writer's; Parquet is written unless they name a ``format``.
    """
    spark = df.sparkSession
    parent, _, name = target.rpartition("/")
    staging = f"{parent}/_unfinished_{name}_{uuid.uuid4().hex}"
    df.coalesce(1).write.format(options.pop("format", "parquet")).options(**options).save(staging)
    move_file(spark, data_files(spark, staging)[0], target)
    folder, fs = locate(spark, staging)
    fs.delete(folder, True)
