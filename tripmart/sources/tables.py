"""Read the raw source tables of a source folder (one Parquet dataset each).

Trip tables are bound by name to their declared schemas, so a table written
with other integer widths or column case still reads with the same types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart import schemas
from tripmart.sources.conform import conform


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``{source_dir}/{name}.parquet`` with the schema in its footer."""
    return spark.read.parquet(table_path(source_dir, name))


def read_raw(spark: SparkSession, source_dir: str, service: str) -> DataFrame:
    """A raw trip table (green, yellow, fhv, hvfhv) in its declared schema."""
    svc = schemas.SERVICES[service]
    return conform(read_table(spark, source_dir, schemas.TABLES[service]), svc.raw)


def read_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone lookup (LocationID, Borough, Zone, service_zone)."""
    return conform(read_table(spark, source_dir, schemas.TABLES["zones"]), schemas.ZONES)
