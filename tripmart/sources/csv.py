"""Monthly trip CSV files: typed conversion to Parquet and bad-line reports.

Reading rules (shared by conversion and the bad-line report): line 1 of a file
is a header and skipped whatever its case; empty lines give no row; fields bind
by position to the service's source columns; quotes and surrounding spaces are
not part of a value and a trailing carriage return belongs to the line end;
an empty field is NULL; integers may carry a zero fraction ('1.0'); a field
that still does not parse is NULL while the line's other fields are kept.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import schemas
from tripmart.functions.text import clean_field, is_unreadable, parse_field
from tripmart.sources.sizing import input_bytes

CSV_SERVICES = {"green": schemas.GREEN_SOURCE, "yellow": schemas.YELLOW_SOURCE}
FILES_PER_MONTH = 32
# Sizing of output files when the count is left to the data.
FILE_TARGET_BYTES = 256 * 1024 * 1024
GZIP_EXPANSION = 4   # text bytes per gzip byte, roughly, for trip CSV files
# Output layout of converted months: one folder per service, year and month.
PARQUET_LAYOUT = "{root}/pq/{service}/{year}/{month}"
# Service and month folders in a raw CSV path: .../{service}/{YYYY}/{MM}/file
PATH_PATTERN = r"([^/]+)/([0-9]{4})/([0-9]{2})/[^/]*$"

# Unified column order of converted trips (green's source order, renamed times).
UNIFIED = schemas.struct(
    "VendorID bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID bigint, PULocationID bigint, DOLocationID bigint, "
    "passenger_count bigint, trip_distance double, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
    "total_amount double, payment_type bigint, trip_type bigint, congestion_surcharge double"
)


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def read_month_csv(spark: SparkSession, folder: str, service: str) -> DataFrame:
    """Typed rows of one month's CSV files (columns named as in the source)."""
    schema = CSV_SERVICES[service]
    text = (spark.read.schema(_text_schema(schema))
            .option("header", True).option("mode", "PERMISSIVE").option("enforceSchema", True)
            .csv(folder))
    return text.select(*[parse_field(clean_field(F.col(f.name)), f.dataType).alias(f.name) for f in schema.fields])


def month_folder(raw_root: str, service: str, month: str) -> str:
    year, mm = month.split("-")
    return f"{raw_root.rstrip('/')}/{service}/{year}/{mm}"


def parquet_folder(lake_root: str, service: str, month: str) -> str:
    year, mm = month.split("-")
    return PARQUET_LAYOUT.format(root=lake_root.rstrip("/"), service=service, year=year, month=mm)


def files_for(spark: SparkSession, folder: str, target_bytes: int = FILE_TARGET_BYTES) -> int:
    """Output files for a folder of gzip CSV: about one per ``target_bytes`` of input."""
    return max(1, -(-input_bytes(spark, [folder]) * GZIP_EXPANSION // target_bytes))


def csv_to_parquet(spark: SparkSession, raw_root: str, lake_root: str, months: Iterable[tuple[str, str]],
                   num_files: int | None = FILES_PER_MONTH, parallel: int = 8) -> list[str]:
    """Convert each (service, 'YYYY-MM') month folder to typed Parquet.

    Each month is its own distributed job (read, type, round-robin into
    ``num_files`` partitions, overwrite the month folder), and up to
    ``parallel`` months run at once so small months share the cluster.
    Gzip files cannot be split, so the repartition also spreads a month's
    rows over ``num_files`` tasks for the write. ``num_files=None`` sizes
    each month from its bytes (see ``files_for``) for months too large for a
    fixed count. Returns the written folders.
    """
    jobs = sorted(set(months))

    def convert(job: tuple[str, str]) -> str:
        service, month = job
        out = parquet_folder(lake_root, service, month)
        folder = month_folder(raw_root, service, month)
        df = read_month_csv(spark, folder, service)
        n = num_files if num_files else files_for(spark, folder)
        df.repartition(n).write.mode("overwrite").parquet(out)
        return out

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return list(pool.map(convert, jobs))


def read_lake(spark: SparkSession, lake_root: str, service: str) -> DataFrame:
    """Glob scan over every year and month folder of one service's converted Parquet.

    Columns keep their source names; ``source_month`` comes from the folder
    names. The declared schema is handed to the reader, so no file footer
    decides the types.
    """
    schema = CSV_SERVICES[service]
    df = spark.read.schema(schema).parquet(f"{lake_root.rstrip('/')}/pq/{service}/*/*")
    path = F.col("_metadata.file_path")
    month = F.concat(F.regexp_extract(path, r"/([0-9]{4})/([0-9]{2})/[^/]*$", 1), F.lit("-"),
                     F.regexp_extract(path, r"/([0-9]{4})/([0-9]{2})/[^/]*$", 2))
    return df.withColumn("source_month", month)


def read_converted(spark: SparkSession, lake_root: str, service: str) -> DataFrame:
    """Converted months of one service in the unified layout, with service and month."""
    df = read_lake(spark, lake_root, service)
    renamed = {c: c[5:] for c in df.columns if c[:5] in ("lpep_", "tpep_")}
    df = df.withColumnsRenamed(renamed)
    cols = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in UNIFIED.fields]
    return df.select(F.lit(service).alias("service"), "source_month", *cols)


def _unreadable_at(field, position, schema: T.StructType):
    """True when the cleaned field at 0-based ``position`` does not parse as its column."""
    kinds = F.array(*[F.lit(_kind(f.dataType)) for f in schema.fields])
    kind = F.get(kinds, position)
    c = clean_field(field)
    return (c.isNotNull()
            & (((kind == "long") & is_unreadable(c, T.LongType()))
               | ((kind == "double") & is_unreadable(c, T.DoubleType()))
               | ((kind == "timestamp") & is_unreadable(c, T.TimestampNTZType()))))


def _kind(data_type: T.DataType) -> str:
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        return "long"
    if isinstance(data_type, T.DoubleType):
        return "double"
    if isinstance(data_type, T.TimestampNTZType):
        return "timestamp"
    return "string"


def bad_lines(lines: DataFrame) -> DataFrame:
    """Data lines the typed conversion cannot read in full.

    ``lines`` has file_path, line_number, line. Reports field-count
    mismatches, else the leftmost column whose non-empty field does not parse.
    Lines are split on commas (trip files quote no commas); one lambda over
    the field array checks every field, so the plan stays small whatever the
    column count.
    """
    parts = []
    service = F.regexp_extract("file_path", PATH_PATTERN, 1)
    body = F.regexp_replace("line", r"\r$", "")
    data = lines.where((F.col("line_number") > 1) & (F.trim(body) != ""))
    for name, schema in CSV_SERVICES.items():
        names = F.array(*[F.lit(f.name) for f in schema.fields])
        svc = data.where(service == name).select("file_path", "line_number", F.split(body, ",", -1).alias("f"))
        bad_positions = F.filter(
            F.transform("f", lambda x, i: F.when(_unreadable_at(x, i, schema), i)), lambda p: p.isNotNull())
        first_bad = F.get(names, F.array_min(bad_positions))
        n = len(schema.fields)
        parts.append(svc.select(
            "file_path", "line_number",
            F.when(F.size("f") != n, "field_count").when(first_bad.isNotNull(), "bad_value").alias("reason"),
            F.when(F.size("f") == n, first_bad).alias("first_bad_column"),
        ).where(F.col("reason").isNotNull()))
    return parts[0].unionByName(parts[1])


# Reference SQL (DuckDB dialect) over the trip_csv_lines table, stating what
# the typed reading and the bad-line report return.
def _sql_field(i: int) -> str:
    raw = f"list_extract(fields, {i + 1})"
    return f"nullif(regexp_extract({raw}, '^\\s*\"?\\s*(.*?)\\s*\"?\\s*$', 1), '')"


def _sql_parse(c: str, data_type: T.DataType) -> str:
    if isinstance(data_type, T.LongType):
        return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.0+)?') THEN TRY_CAST(split_part({c}, '.', 1) AS BIGINT) END"
    if isinstance(data_type, T.DoubleType):
        pattern = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
        return f"CASE WHEN regexp_full_match({c}, '{pattern}') THEN TRY_CAST({c} AS DOUBLE) END"
    if isinstance(data_type, T.TimestampNTZType):
        pattern = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
        return f"CASE WHEN regexp_full_match({c}, '{pattern}') THEN TRY_CAST({c} AS TIMESTAMP) END"
    return c


_SQL_LINES = """
SELECT file_path, line_number,
       regexp_extract(file_path, '([^/]+)/([0-9]{4})/([0-9]{2})/[^/]*$', 1) AS service,
       regexp_extract(file_path, '([^/]+)/([0-9]{4})/([0-9]{2})/[^/]*$', 2) || '-' ||
       regexp_extract(file_path, '([^/]+)/([0-9]{4})/([0-9]{2})/[^/]*$', 3) AS source_month,
       string_split(regexp_replace(line, '\\r$', ''), ',') AS fields
FROM trip_csv_lines
WHERE line_number > 1 AND trim(regexp_replace(line, '\\r$', '')) <> ''"""


def _typed_sql(service: str) -> str:
    schema = CSV_SERVICES[service]
    parsed = {f.name: _sql_parse(_sql_field(i), f.dataType) for i, f in enumerate(schema.fields)}
    cols = []
    for f in UNIFIED.fields:
        source = {"pickup_datetime": f"{'lpep' if service == 'green' else 'tpep'}_pickup_datetime",
                  "dropoff_datetime": f"{'lpep' if service == 'green' else 'tpep'}_dropoff_datetime"}.get(f.name, f.name)
        sql_type = {"bigint": "BIGINT", "double": "DOUBLE", "string": "VARCHAR",
                    "timestamp_ntz": "TIMESTAMP"}[f.dataType.simpleString()]
        expr = parsed.get(source, "NULL")
        cols.append(f"CAST({expr} AS {sql_type}) AS {f.name}")
    return (f"SELECT service, source_month, {', '.join(cols)} FROM ({_SQL_LINES}) l "
            f"WHERE service = '{service}'")


def _bad_sql(service: str) -> str:
    schema = CSV_SERVICES[service]
    n = len(schema.fields)
    checks = " ".join(
        f"WHEN {_sql_field(i)} IS NOT NULL AND {_sql_parse(_sql_field(i), f.dataType)} IS NULL THEN '{f.name}'"
        for i, f in enumerate(schema.fields) if not isinstance(f.dataType, T.StringType))
    first_bad = f"CASE {checks} END"
    return f"""
SELECT file_path, line_number,
       CASE WHEN len(fields) <> {n} THEN 'field_count' ELSE 'bad_value' END AS reason,
       CASE WHEN len(fields) = {n} THEN {first_bad} END AS first_bad_column
FROM ({_SQL_LINES}) l
WHERE service = '{service}' AND (len(fields) <> {n} OR {first_bad} IS NOT NULL)"""


TYPED_CSV_LINES_SQL = " UNION ALL ".join(_typed_sql(s) for s in CSV_SERVICES)
CSV_BAD_LINES_SQL = " UNION ALL ".join(_bad_sql(s) for s in CSV_SERVICES)
GREEN_CSV_LINES_SQL = "SELECT " + ", ".join(
    f"{f.name.replace('lpep_', '')} AS {f.name}" for f in schemas.GREEN_SOURCE.fields
) + f" FROM ({_typed_sql('green')}) g"
GREEN_LAKE_SQL = "SELECT " + ", ".join(
    f"{f.name.replace('lpep_', '')} AS {f.name}" for f in schemas.GREEN_SOURCE.fields
) + f", source_month FROM ({_typed_sql('green')}) g"
