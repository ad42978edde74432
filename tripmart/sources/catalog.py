"""Where written tables live, and how models are materialised.

Tables are written under the folder the cluster names in
``spark.checkpoint.dir`` (shared by all executors), so a lost executor never
loses a materialised table, and lineage is cut at every written table. Only
when the session names no such folder (a local run) is one created.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="tripmart-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{base}/rdd")
    return base


class Warehouse:
    """A catalog database whose tables are stored under one root folder.

    ``save(df, name, "table")`` rewrites the table in full and returns a frame
    reading it back; ``save(df, name, "view")`` registers a temporary view.
    """

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_db'")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def save(self, df: DataFrame, name: str, kind: str = "table", partition_by: list[str] | None = None) -> DataFrame:
        if kind == "view":
            df.createOrReplaceTempView(name)
            return self.spark.table(name)
        if kind != "table":
            raise ValueError(f"unknown materialisation {kind!r}")
        self._forget(name, "VIEW")
        writer = df.write.mode("overwrite").format("parquet").option("path", self.path(name))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(name))
        return self.table(name)

    def publish(self, name: str, path: str, columns: list[str]) -> None:
        """Let readers of ``name`` see the Parquet data at ``path``, as it is whenever they read."""
        self._forget(name, "TABLE")
        selected = ", ".join(f"`{column}`" for column in columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS SELECT {selected} FROM parquet.`{path}`")

    def _forget(self, name: str, kind: str) -> None:
        """Take a name out of the catalog if it stands for a TABLE or VIEW; table files stay."""
        if self.exists(name):
            is_view = self.spark.catalog.getTable(f"{self.database}.{name}").tableType == "VIEW"
            if is_view == (kind == "VIEW"):
                self.spark.sql(f"DROP {kind} {self.qualified(name)}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")


def warehouse_for(spark: SparkSession, source_dir: str, purpose: str = "build") -> Warehouse:
    """A warehouse dedicated to one source folder and purpose.

    Builds from different source folders never overwrite each other's tables.
    """
    digest = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:10]
    label = re.sub(r"[^a-z0-9_]", "_", purpose.lower())
    root = f"{shared_dir(spark)}/tripmart/{label}_{digest}"
    return Warehouse(spark, root, f"tripmart_{label}_{digest}")


def scratch_dir(spark: SparkSession, source_dir: str, purpose: str) -> str:
    """A folder under the shared folder for files a job writes (lakes, sinks)."""
    digest = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:10]
    label = re.sub(r"[^a-z0-9_]", "_", purpose.lower())
    return f"{shared_dir(spark)}/tripmart/{label}_{digest}"
