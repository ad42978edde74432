"""The lake: landed monthly files and the raw tables loaded from them.

Landing copies each monthly file into the lake under a name made of its
service and month. Raw tables are Parquet datasets partitioned by
``source_month`` (the month of the file a row came in, not its pickup month);
loading a month replaces that month's partition as a whole, so loads are
idempotent and a re-run or resumed backfill never duplicates rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import schemas
from tripmart.sources import freshness
from tripmart.sources.conform import case_index, conform
from tripmart.sources.storage import data_files, write_single_file

ZONE_OBJECT = "taxi_zone_lookup.csv"
LANDED_NAME = "{prefix}_{month}.parquet"


def landed_name(service: str, month: str) -> str:
    """Object name of a landed monthly file, e.g. ``yellow_taxi_2019-01.parquet``."""
    return LANDED_NAME.format(prefix=schemas.SERVICES[service].landed_prefix, month=month)


def landed_path(lake_root: str, service: str, month: str) -> str:
    year = month.split("-")[0]
    return f"{lake_root.rstrip('/')}/{service}/{year}/{landed_name(service, month)}"


def land(spark: SparkSession, files: Iterable[tuple[str, str, str]], lake_root: str,
         zone_csv: str | None = None, parallel: int = 8) -> DataFrame:
    """Land monthly Parquet files (service, month, path) and the zone CSV.

    Each becomes one object with all rows of its source, in the source's own
    schema (files of different months may differ), and takes the place of an
    earlier landing only when it is whole. Files are copied by Spark tasks, as
    independent jobs, up to ``parallel`` at a time. Returns one row per landed
    object: object_name, service, month, row_count.
    """
    files = sorted(set(files))
    paths = [landed_path(lake_root, service, month) for service, month, _ in files]
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(lambda source, target: write_single_file(spark.read.parquet(source), target),
                      [path for _, _, path in files], paths))
    objects = [(landed_name(service, month), service, month) for service, month, _ in files]
    rows = spark.createDataFrame([], "object_name string, row_count long")
    if paths:
        rows = (spark.read.parquet(*paths).groupBy(F.col("_metadata.file_name").alias("object_name"))
                .agg(F.count("*").alias("row_count")))
    if zone_csv is not None:
        target = f"{lake_root.rstrip('/')}/zones/{ZONE_OBJECT}"
        whole = spark.read.text(zone_csv, wholetext=True)
        write_single_file(whole.select(F.regexp_replace("value", r"\n\z", "")), target, format="text")
        objects.append((ZONE_OBJECT, "zones", None))
        rows = rows.unionByName(spark.read.option("header", True).csv(target)
                                .agg(F.lit(ZONE_OBJECT).alias("object_name"), F.count("*").alias("row_count")))
    landed = spark.createDataFrame(objects, "object_name string, service string, month string")
    return (landed.join(rows, "object_name", "left")
            .select("object_name", "service", "month", F.coalesce("row_count", F.lit(0)).alias("row_count")))


@dataclass(frozen=True)
class RawTable:
    """A raw trip table: Parquet under ``path``, partitioned by source_month."""

    path: str
    schema: T.StructType

    def read(self, spark: SparkSession) -> DataFrame:
        """The table's rows (empty when nothing has been loaded yet)."""
        try:
            return spark.read.schema(self.schema).parquet(self.path).select(*self.schema.names)
        except Exception as exc:  # a table with no partition yet has no folder
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return spark.createDataFrame([], self.schema)
            raise

    def ledger(self, month: str) -> str:
        """Where the table notes which files a month was filled from."""
        return f"{self.path}/_loaded/{month}"


def conform_month(spark: SparkSession, path: str, month: str, schema: T.StructType) -> DataFrame:
    """One monthly file bound by name to the raw schema, tagged with its month."""
    df = spark.read.parquet(path)
    case_index(df)
    body = T.StructType([f for f in schema.fields if f.name != "source_month"])
    return conform(df, body).withColumn("source_month", F.lit(month))


def overwrite_partitions(data: DataFrame, path: str, column: str, values: Iterable[str]) -> None:
    """Replace the partitions ``values`` of the table at ``path`` by the rows of ``data``.

    Dynamic partition overwrite: Spark stages the new files and swaps each
    partition's folder at job commit, so a failed run leaves the table as it
    was. It leaves partitions alone that ``data`` has no rows for: those among
    ``values`` still hold their old files, and get an empty one instead.
    """
    spark, folders = data.sparkSession, {f"{path}/{column}={value}" for value in values}
    before = {folder: data_files(spark, folder) for folder in folders}
    data.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    for folder in sorted(folder for folder in folders if before[folder] and data_files(spark, folder) == before[folder]):
        data.drop(column).where(F.lit(False)).write.mode("overwrite").parquet(folder)


def replace_months(table: RawTable, data: DataFrame, months: Iterable[str], origins: dict[str, str] | None = None) -> None:
    """Make ``data`` all that the table holds of these ``months``, also where it has no rows.

    ``origins`` tells which files a month comes from, as ``load_months`` notes them; else a later load replaces the month.
    """
    months = sorted(set(months))
    overwrite_partitions(data.select(*table.schema.names), table.path, "source_month", months)
    for month in months:
        freshness.store(data.sparkSession, table.ledger(month), (origins or {}).get(month, "unknown"))


def load_months(spark: SparkSession, table: RawTable, files: Iterable[tuple[str, str]]) -> DataFrame:
    """Bring the raw table up to date with monthly files (month, path); a month may have several.

    A ledger beside the table notes the files (path, size and time) that each
    month was filled from. Months filled from these same files are skipped;
    others are replaced as a whole, all in one job, so that a corrected file,
    even an empty one, takes the place of the earlier. A stop before the ledger
    is written makes the next run load those months again, with the same result.
    """
    by_month: dict[str, list[str]] = defaultdict(list)
    for month, path in files:
        by_month[month].append(path)
    origins = {month: freshness.fingerprint(spark, paths) for month, paths in by_month.items()}
    changed = [month for month in sorted(by_month) if freshness.stored(spark, table.ledger(month)) != origins[month]]
    with ThreadPoolExecutor(max_workers=8) as pool:  # each file's schema is read from its footer
        parts = list(pool.map(lambda file: conform_month(spark, file[1], file[0], table.schema),
                              [(month, path) for month in changed for path in sorted(by_month[month])]))
    if parts:
        replace_months(table, reduce(DataFrame.unionByName, parts), changed, origins)
    return table.read(spark)


def load_month(spark: SparkSession, table: RawTable, path: str, month: str) -> DataFrame:
    """Load one monthly file by column name, ignoring case; a file already loaded adds nothing.

    Returns the table after the load.
    """
    return load_months(spark, table, [(month, path)])


def backfill(spark: SparkSession, table: RawTable, files: Iterable[tuple[str, str]],
             start: str, end: str) -> DataFrame:
    """Load every (month, path) with ``start <= month <= end`` that the table doesn't hold yet.

    Running it again, or after a stop, gives the same table. Months outside
    the range keep what the table held.
    """
    return load_months(spark, table, [(month, path) for month, path in files if start <= month <= end])
