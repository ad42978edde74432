"""The monthly cycle: land delivered files, load them, build the models from the loaded tables, reconcile."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions import month_start
from tripmart.plans.build import build_models
from tripmart.plans.options import DEFAULT, Options
from tripmart.sources import files as trip_files
from tripmart.sources.catalog import Warehouse
from tripmart.sources.lake import ZONE_OBJECT, RawTable, land, landed_path, load_months

SERVICES = (schemas.GREEN, schemas.YELLOW, schemas.FHV)


def raw_table(warehouse: Warehouse, service: schemas.Service) -> RawTable:
    """The raw table that the cycle fills for a service."""
    return RawTable(warehouse.path(f"raw/{service.name}_trips"), service.raw)


def run_cycle(spark: SparkSession, files: Iterable[tuple[str, str, str]], zone_csv: str, lake_root: str,
              warehouse: Warehouse, opts: Options = DEFAULT) -> DataFrame:
    """Take monthly files (service, month, path) of green, yellow and FHV trips from delivery to the marts.

    Each file lands as one object and is loaded from there: months already
    filled from the same object are skipped, a re-delivered one is replaced.
    The models read only the loaded tables and the landed zone lookup. Returns
    the reconciliation of ``reconcile``; raises after writing when the
    error-severity check fails.
    """
    files = sorted(set(files))
    land(spark, files, lake_root, zone_csv)
    raw = {service.name: load_months(spark, raw_table(warehouse, service),
                                     [(month, landed_path(lake_root, name, month)) for name, month, _ in files if name == service.name])
           for service in SERVICES}
    zones = trip_files.read_zone_lookup(spark, f"{lake_root.rstrip('/')}/zones/{ZONE_OBJECT}")
    built = build_models(raw["green"], raw["yellow"], raw["fhv"], zones, warehouse, opts)
    return reconcile(raw, {name: made.relation for name, made in built.items()})


def reconcile(raw: dict[str, DataFrame], models: dict[str, DataFrame]) -> DataFrame:
    """Trips per service and pickup month as loaded, staged and kept in the facts.

    Columns: service, trip_month, loaded_rows, staged_trips, fact_trips. Each
    input is counted where it lies; only the counts are brought together.
    """
    steps = ("loaded_rows", "staged_trips", "fact_trips")

    def counts(df: DataFrame, service: str, pickup: str, step: str) -> DataFrame:
        return df.groupBy(F.lit(service).alias("service"), month_start(pickup).alias("trip_month")).agg(
            *[(F.count(F.lit(1)) if name == step else F.lit(0).cast("long")).alias(name) for name in steps])

    parts = []
    for service in SERVICES:
        fact = (models["fact_fhv_trips"] if service is schemas.FHV
                else models["fact_trips"].where(F.col("service_type") == service.label))
        parts += [counts(raw[service.name], service.name, service.pickup, "loaded_rows"),
                  counts(models[f"stg_{service.name}_trips"], service.name, "pickup_datetime", "staged_trips"),
                  counts(fact, service.name, "pickup_datetime", "fact_trips")]
    return reduce(DataFrame.unionByName, parts).groupBy("service", "trip_month").agg(*[F.sum(step).alias(step) for step in steps])
