"""Monthly FHV CSV files, some with quoted fields, loaded into the raw FHV table.

A comma inside quotes belongs to its value, and two quotes there stand for
one. Lines that can't be read in full are set aside with the reason, so no
value is lost without a trace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import schemas
from tripmart.functions.text import parse_field
from tripmart.sources.catalog import scratch_dir
from tripmart.sources.csv import PATH_PATTERN
from tripmart.sources.lake import RawTable, replace_months
from tripmart.sources.tables import read_table

# A comma, then a field: runs without commas and quotes, and quoted parts.
FIELD = r',((?:[^",]++|"[^"]*+")*+)'


def split_fields(body: Column) -> Column:
    """The values of a CSV line; empty ones are NULL."""
    whole = F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(FIELD), 1)
    quoted = F.transform(whole, lambda f: F.when(f.rlike('^".*"$'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')))
                         .otherwise(f))
    return F.transform(quoted, lambda f: F.when(f != "", f))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Each data line of the files (``file_path``, ``line_number``, ``line``) with its FHV columns and, if it is bad, a ``reason``.

    The reason is ``open_quote``, ``field_count``, or the first column that doesn't parse.
    """
    body = F.regexp_replace("line", "\r$", "")
    data = (lines.where((F.col("line_number") > 1) & (body != ""))
            .select("file_path", "line_number", body.alias("body"), split_fields(body).alias("fields")))
    columns, unreadable = [], []
    for place, field in enumerate(schemas.FHV_SOURCE.fields):
        text = F.get("fields", F.lit(place))
        if not isinstance(field.dataType, T.StringType):
            text = F.nullif(F.trim(text), F.lit(""))
            unreadable.append(F.when(text.isNotNull() & parse_field(text, field.dataType).isNull(), F.lit(field.name)))
        columns.append(parse_field(text, field.dataType).alias(field.name))
    month = F.concat_ws("-", F.regexp_extract("file_path", PATH_PATTERN, 2), F.regexp_extract("file_path", PATH_PATTERN, 3))
    quotes = F.length("body") - F.length(F.replace("body", F.lit('"'), F.lit("")))
    reason = (F.when(quotes % 2 == 1, "open_quote").when(F.size("fields") != len(columns), "field_count")
              .otherwise(F.coalesce(*unreadable)))
    return data.select("file_path", "line_number", *columns, month.alias("source_month"), reason.alias("reason"))


def load_fhv_csv(lines: DataFrame, table: RawTable, bad_lines_path: str) -> DataFrame:
    """Load the files' good lines into the raw FHV table, and write the bad ones to a table of their own.

    The files' months are replaced as a whole, in both tables, so loading the
    same files again adds no rows. ``lines`` must hold all files of a month.
    Returns the raw table.
    """
    parsed = parse_lines(lines)
    months = [row[0] for row in parsed.select("source_month").distinct().collect()]
    replace_months(table, parsed.where("reason IS NULL"), months)
    bad = RawTable(bad_lines_path, schemas.struct("file_path string, line_number bigint, reason string, source_month string"))
    replace_months(bad, parsed.where("reason IS NOT NULL"), months)
    return table.read(lines.sparkSession)


def fhv_csv_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all monthly FHV CSV files of a source folder."""
    folder = scratch_dir(spark, source_dir, "fhv_csv")
    return load_fhv_csv(read_table(spark, source_dir, schemas.TABLES["fhv_csv_lines"]), RawTable(f"{folder}/fhv_trips", schemas.FHV_RAW),
                        f"{folder}/bad_lines")


# Reference SQL (DuckDB dialect): quoted parts are hidden behind a mark before lines are split on commas.
_VALUE = ("nullif(CASE WHEN regexp_full_match({0}, '\".*\"', 's') THEN replace(substr({0}, 2, length({0}) - 2), '\"\"', '\"') ELSE {0} END, '')")
_FIELDS = [_VALUE.format(f"replace(f[{place + 1}], chr(1), ',')") for place in range(len(schemas.FHV_SOURCE.fields))]
FHV_CSV_LOAD_SQL = f"""
WITH body AS (SELECT file_path, regexp_replace(line, '\\r$', '') AS b FROM fhv_csv_lines WHERE line_number > 1),
parts AS (SELECT file_path, string_split(b, '"') AS p FROM body WHERE b <> ''),
split AS (SELECT file_path, string_split(array_to_string(list_transform(p, lambda x, i: CASE WHEN i % 2 = 0 THEN replace(x, ',', chr(1)) ELSE x END), '"'), ',') AS f
          FROM parts WHERE len(p) % 2 = 1),
texts AS (SELECT regexp_extract(file_path, '/([0-9]{{4}})/[0-9]{{2}}/[^/]*$', 1) || '-' || regexp_extract(file_path, '/([0-9]{{2}})/[^/]*$', 1) AS source_month,
            {", ".join(f"{value if isinstance(field.dataType, T.StringType) else f'nullif(trim({value}), \'\')'} AS {field.name}"
                       for value, field in zip(_FIELDS, schemas.FHV_SOURCE.fields))}
          FROM split WHERE len(f) = {len(_FIELDS)}),
typed AS (SELECT *, CASE WHEN regexp_full_match(PULocationID, '[+-]?[0-9]+(\\.0+)?') THEN CAST(split_part(PULocationID, '.', 1) AS BIGINT) END AS pu,
            CASE WHEN regexp_full_match(DOLocationID, '[+-]?[0-9]+(\\.0+)?') THEN CAST(split_part(DOLocationID, '.', 1) AS BIGINT) END AS d,
            try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS started, try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS ended FROM texts)
SELECT dispatching_base_num, started AS pickup_datetime, ended AS dropoff_datetime, pu AS PULocationID, d AS DOLocationID, sr_flag,
       affiliated_base_number, source_month
FROM typed WHERE (pu IS NULL) = (PULocationID IS NULL) AND (d IS NULL) = (DOLocationID IS NULL)
  AND (started IS NULL) = (pickup_datetime IS NULL) AND (ended IS NULL) = (dropoff_datetime IS NULL)"""
