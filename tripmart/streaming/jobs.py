"""Streaming jobs: file ingest, revenue mart, hourly pickups, trip dedupe.

Each function starts a stream over a source folder, runs it until the data
present is processed (``availableNow``), and returns the result table. Call
it again after more data arrives and it resumes from its checkpoint.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmart import schemas
from tripmart.operators import drop_null_keys
from tripmart.operators.timelines import merge_spells, spells
from tripmart.plans import core, staging
from tripmart.plans.options import DEFAULT, Options
from tripmart.sources.lake import RawTable, conform_month, overwrite_partitions, replace_months
from tripmart.sources.storage import exists
from tripmart.streaming.sinks import batch_upserts, latest_per_key, use_rocksdb_state

MONTH_IN_NAME = re.compile(r"([0-9]{4}-[0-9]{2})\.parquet$")
FILES_PER_TRIGGER = 1
# Columns of Spark's binaryFile source; only ``path`` is read, never the bytes.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def _row_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def ingest_files(spark: SparkSession, landing: str, table: RawTable, checkpoint: str,
                 files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Append each monthly file arriving in ``landing`` to the raw table, once.

    The stream tracks which files it has seen (in its checkpoint); only file
    names reach the driver. Each micro-batch conforms its files by name to
    the declared schema and replaces their months' partitions, so a batch
    replayed after a crash rewrites the same months instead of adding rows.
    """
    arrivals = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
                .option("pathGlobFilter", "*.parquet")
                .option("maxFilesPerTrigger", files_per_trigger).load(landing).select("path"))

    def load(batch: DataFrame, batch_id: int) -> None:
        paths = sorted(r.path for r in batch.collect())
        parts, months = [], []
        for p in paths:
            m = MONTH_IN_NAME.search(p)
            if not m:
                raise ValueError(f"no month in landed file name {p}")
            months.append(m.group(1))
            parts.append(conform_month(spark, p, m.group(1), table.schema))
        if parts:
            data = parts[0]
            for part in parts[1:]:
                data = data.unionByName(part)
            replace_months(table, data, months)

    (arrivals.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return table.read(spark)


def _keep_months_current(spark: SparkSession, folder: str, service: schemas.Service, model: Callable[[DataFrame], DataFrame],
                         month_of: str, sink: str, checkpoint: str, files_per_trigger: int) -> StreamingQuery:
    """Stream a service's trips and rebuild ``model`` for the pickup months that new rows touch.

    All rows of a trip key share their pickup time, so a month's rows are all
    that its trips can depend on, however far apart they arrive: they are
    stored by pickup month, and no state grows with the stream. A replayed
    batch overwrites its own rows. ``month_of`` names the model's time column.
    """
    rows_path = f"{sink}/rows/{service.name}"
    stored_schema = T.StructType([*service.raw.fields, T.StructField("pickup_month", T.StringType()), T.StructField("batch_id", T.LongType())])

    def month(column: str) -> Column:
        return F.substring(F.col(column).cast("string"), 1, 7)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = drop_null_keys(batch, *service.key).withColumns({"pickup_month": month(service.pickup), "batch_id": F.lit(batch_id)})
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("pickup_month", "batch_id")
         .parquet(rows_path))
        stored = spark.read.schema(stored_schema).parquet(rows_path)
        touched = sorted(row[0] for row in stored.where(F.col("batch_id") == batch_id).select("pickup_month").distinct().collect())
        if touched:
            raw = stored.where(F.col("pickup_month").isin(touched)).select(*service.raw.names)
            overwrite_partitions(model(raw).withColumn("pickup_month", month(month_of)), f"{sink}/model/{service.name}", "pickup_month", touched)

    return (_row_stream(spark, folder, service.raw, files_per_trigger).writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{checkpoint}/{service.name}").trigger(availableNow=True).start())


def monthly_revenue_stream(spark: SparkSession, green_folder: str, yellow_folder: str, zones: DataFrame,
                           sink: str, checkpoint: str, opts: Options = DEFAULT,
                           files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Keep the monthly revenue mart current as green and yellow trips stream in.

    Only the months that new rows touch are rebuilt, by the batch models, so
    the final mart equals a batch build. No row is dropped for arriving late.
    """
    def revenue(service: schemas.Service) -> Callable[[DataFrame], DataFrame]:
        def model(raw: DataFrame) -> DataFrame:
            green, yellow = (raw if service is s else spark.createDataFrame([], s.raw) for s in (schemas.GREEN, schemas.YELLOW))
            return core.monthly_revenue(core.fact_trips(staging.stg_green(green, opts), staging.stg_yellow(yellow, opts), core.dim_zones(zones), opts))
        return model

    services = ((schemas.GREEN, green_folder), (schemas.YELLOW, yellow_folder))
    for query in [_keep_months_current(spark, folder, service, revenue(service), "revenue_month", sink, checkpoint, files_per_trigger)
                  for service, folder in services]:
        query.awaitTermination()
    empty = revenue(schemas.GREEN)(spark.createDataFrame([], schemas.GREEN_RAW))
    return reduce(DataFrame.unionByName, [_model_table(spark, f"{sink}/model/{service.name}", empty.schema) for service, _ in services])


def staged_fhv_stream(spark: SparkSession, fhv_folder: str, sink: str, checkpoint: str,
                      files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Stage FHV trips from a stream: the same rows as batch staging of all that has arrived."""
    _keep_months_current(spark, fhv_folder, schemas.FHV, staging.stg_fhv, "pickup_datetime", sink, checkpoint, files_per_trigger).awaitTermination()
    return _model_table(spark, f"{sink}/model/fhv", staging.stg_fhv(spark.createDataFrame([], schemas.FHV_RAW)).schema)


def _model_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The model's rows; none before the first month is written."""
    return spark.read.schema(schema).parquet(path).select(*schema.names) if exists(spark, path) else spark.createDataFrame([], schema)


def base_spells_stream(spark: SparkSession, fhv_folder: str, sink: str, checkpoint: str,
                       files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Spells of activity of each FHV base, with less than a day between one pickup and the next.

    Monthly files must arrive in order. A row is in time if its pickup lies in
    its file's month or the one before; others go to ``{sink}/out_of_time`` and
    touch no spell. Each batch joins its pickups to the spells that are still
    open. A spell that ended a day before any pickup still to come is closed:
    it is written once and not read again, so open spells are all the state.
    Returns dispatching_base_num, spell_start, spell_end, trips.
    """
    base, month = "dispatching_base_num", F.to_date(F.concat("source_month", F.lit("-01")))
    kept = schemas.struct(f"{base} string, spell_start timestamp_ntz, spell_end timestamp_ntz, n bigint, closed string, batch_id bigint")

    def batch_path(batch_id: int) -> str:
        return f"{sink}/spells/batch_id={batch_id}"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col(base).isNotNull())
        in_time = F.trunc(F.col("pickup_datetime").cast("date"), "MM").between(F.add_months(month, -1), month)
        rows.where(~in_time).write.mode("overwrite").parquet(f"{sink}/out_of_time/batch_id={batch_id}")
        parts = spells(rows.where(in_time), [base], "pickup_datetime", "24 HOURS")
        if exists(spark, batch_path(batch_id - 1)):
            before = spark.read.schema(kept).parquet(batch_path(batch_id - 1)).where("closed = 'no'")
            parts = parts.unionByName(before.select(*parts.columns))
        newest = batch.agg(F.max(month)).first()[0]
        settled = F.col("spell_end") + F.expr("INTERVAL 1 DAY") <= F.add_months(F.lit(newest).cast("date"), -1).cast("timestamp_ntz")
        (merge_spells(parts, [base], "24 HOURS").withColumn("closed", F.when(settled, "yes").otherwise("no"))
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("closed").parquet(batch_path(batch_id)))

    (_row_stream(spark, fhv_folder, schemas.FHV_RAW, files_per_trigger).writeStream.foreachBatch(write)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    found = spark.read.schema(kept).parquet(f"{sink}/spells")
    last = found.agg(F.max("batch_id")).first()[0]
    return found.where((F.col("closed") == "yes") | (F.col("batch_id") == last)).select(
        base, "spell_start", "spell_end", F.col("n").alias("trips"))


def zone_hourly_pickups_stream(spark: SparkSession, hvfhv_folder: str, sink: str, checkpoint: str,
                               files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Pickups per zone in tumbling one-hour event-time windows.

    No watermark: late rows and clock errors still count in their own
    windows; the state holds one counter per (zone, hour) seen.
    """
    trips = _row_stream(spark, hvfhv_folder, schemas.HVFHV_RAW, files_per_trigger)
    counts = (trips.groupBy("PULocationID", F.window("pickup_datetime", "1 hour"))
              .agg(F.count(F.lit(1)).alias("pickups"))
              .select("PULocationID", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "pickups"))
    (counts.writeStream.outputMode("update").foreachBatch(batch_upserts(sink))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    return latest_per_key(spark, sink, counts.schema, ["PULocationID", "window_start"])


def dedupe_fhv_stream(spark: SparkSession, fhv_folder: str, sink: str, checkpoint: str,
                      files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Pass on one row per (dispatching base, pickup time) over the whole stream.

    The first row of each key is appended to a Parquet sink; the file sink's
    log and the checkpoint make the output exactly-once across restarts.
    """
    use_rocksdb_state(spark)
    base, pickup = schemas.FHV.key
    trips = _row_stream(spark, fhv_folder, schemas.FHV_RAW, files_per_trigger)
    unique = trips.where(F.col(base).isNotNull()).dropDuplicates([base, pickup])
    (unique.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
     .outputMode("append").trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(schemas.FHV_RAW).parquet(sink).select(*schemas.FHV_RAW.names)
