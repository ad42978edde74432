"""Build the warehouse models from a folder of raw source tables.

Each ``build_*`` function takes a session and the folder holding the raw
tables (``green_trips.parquet``, ``yellow_trips.parquet``, ``fhv_trips.parquet``,
``hvfhv_trips.parquet``, ``taxi_zones.parquet``) and returns the model as a
DataFrame. Facts and marts are written as tables (rebuilt in full) and read
back, so later models start from the stored fact instead of recomputing it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.operators.quality import enforce
from tripmart.plans import core, quality, staging
from tripmart.plans.options import DEFAULT, Options
from tripmart.sources import freshness
from tripmart.sources.catalog import Warehouse, warehouse_for
from tripmart.sources.tables import read_raw, read_zones, table_path

# Raw tables each stored model is built from.
INPUTS = {
    "fact_trips": ("green", "yellow", "zones"),
    "fact_fhv_trips": ("fhv", "zones"),
    "monthly_revenue": ("green", "yellow", "zones"),
}


def _inputs_fingerprint(spark: SparkSession, source_dir: str, name: str, opts: Options) -> str:
    paths = [table_path(source_dir, schemas.TABLES[t]) for t in INPUTS[name]]
    return freshness.fingerprint(spark, paths) + repr(opts)


def _mark_built(spark: SparkSession, wh: Warehouse, name: str, inputs: str) -> None:
    """Note which ``inputs`` a model was built from: their fingerprint from before they were read."""
    freshness.store(spark, wh.path(f"_fingerprints/{name}"), inputs)


def _is_fresh(spark: SparkSession, wh: Warehouse, source_dir: str, name: str, opts: Options) -> bool:
    saved = freshness.stored(spark, wh.path(f"_fingerprints/{name}"))
    return (saved is not None and wh.exists(name)
            and saved == _inputs_fingerprint(spark, source_dir, name, opts))


def stg_green_trips(spark: SparkSession, source_dir: str, opts: Options = DEFAULT) -> DataFrame:
    return staging.stg_green(read_raw(spark, source_dir, "green"), opts)


def stg_yellow_trips(spark: SparkSession, source_dir: str, opts: Options = DEFAULT) -> DataFrame:
    return staging.stg_yellow(read_raw(spark, source_dir, "yellow"), opts)


def stg_fhv_trips(spark: SparkSession, source_dir: str, opts: Options = DEFAULT) -> DataFrame:
    return staging.stg_fhv(read_raw(spark, source_dir, "fhv"), opts)


def dim_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.dim_zones(read_zones(spark, source_dir))


def fact_trips_frame(spark: SparkSession, source_dir: str, opts: Options = DEFAULT) -> DataFrame:
    """The trip fact as a lazy plan (not written)."""
    return core.fact_trips(stg_green_trips(spark, source_dir, opts), stg_yellow_trips(spark, source_dir, opts),
                           dim_zones(spark, source_dir), opts)


def fact_trips(spark: SparkSession, source_dir: str, opts: Options = DEFAULT,
               warehouse: Warehouse | None = None) -> DataFrame:
    """Write the trip fact as a table, rebuilt in full, and read it back."""
    wh = warehouse or warehouse_for(spark, source_dir)
    inputs = _inputs_fingerprint(spark, source_dir, "fact_trips", opts)
    out = wh.save(fact_trips_frame(spark, source_dir, opts), "fact_trips")
    _mark_built(spark, wh, "fact_trips", inputs)
    return out


def fact_fhv_trips(spark: SparkSession, source_dir: str, opts: Options = DEFAULT,
                   warehouse: Warehouse | None = None) -> DataFrame:
    """Write the FHV trip fact as a table, rebuilt in full, and read it back."""
    wh = warehouse or warehouse_for(spark, source_dir)
    inputs = _inputs_fingerprint(spark, source_dir, "fact_fhv_trips", opts)
    fact = core.fact_fhv_trips(stg_fhv_trips(spark, source_dir, opts), dim_zones(spark, source_dir), opts)
    out = wh.save(fact, "fact_fhv_trips")
    _mark_built(spark, wh, "fact_fhv_trips", inputs)
    return out


def monthly_revenue(spark: SparkSession, source_dir: str, opts: Options = DEFAULT,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Write the trip fact, then the revenue mart from the stored fact."""
    wh = warehouse or warehouse_for(spark, source_dir)
    inputs = _inputs_fingerprint(spark, source_dir, "monthly_revenue", opts)
    fact = fact_trips(spark, source_dir, opts, wh)
    out = wh.save(core.monthly_revenue(fact), "monthly_revenue")
    _mark_built(spark, wh, "monthly_revenue", inputs)
    return out


def current(spark: SparkSession, source_dir: str, name: str, opts: Options = DEFAULT) -> DataFrame:
    """The stored model ``name``, rebuilt only if its inputs changed since it was written.

    Reports read the warehouse this way: the fact and mart are built once
    and queried many times, and a change to any input file triggers a full
    rebuild on the next read.
    """
    wh = warehouse_for(spark, source_dir)
    if _is_fresh(spark, wh, source_dir, name, opts):
        return wh.table(name)
    builders = {"fact_trips": fact_trips, "fact_fhv_trips": fact_fhv_trips, "monthly_revenue": monthly_revenue}
    return builders[name](spark, source_dir, opts, wh)


class Built(NamedTuple):
    """A relation of a full build, with the rows counted while it was written."""

    name: str
    kind: str
    row_count: int
    relation: DataFrame


def build_models(green: DataFrame, yellow: DataFrame, fhv: DataFrame, zones: DataFrame, warehouse: Warehouse,
                 opts: Options = DEFAULT) -> dict[str, Built]:
    """Build every relation from raw trips and the zone lookup, then run the declared checks.

    Each staging model is computed once: its rows are stored, and the view of
    its name, the facts and the checks read them. Rows are counted by the
    writes themselves. Raises after writing when the error-severity check fails.
    """
    built: dict[str, Built] = {}

    def save(name: str, kind: str, df: DataFrame) -> DataFrame:
        counted = Observation()
        stored = warehouse.save(df.observe(counted, F.count(F.lit(1)).alias("rows")), f"{name}_rows" if kind == "view" else name)
        relation = warehouse.save(stored, name, "view") if kind == "view" else stored
        built[name] = Built(name, kind, counted.get["rows"], relation)
        return relation

    seed = save("zone_lookup", "seed", zones)
    dims = save("dim_zones", "view", core.dim_zones(seed))
    staged_green = save("stg_green_trips", "view", staging.stg_green(green, opts))
    staged_yellow = save("stg_yellow_trips", "view", staging.stg_yellow(yellow, opts))
    staged_fhv = save("stg_fhv_trips", "view", staging.stg_fhv(fhv, opts))
    fact = save("fact_trips", "table", core.fact_trips(staged_green, staged_yellow, dims, opts))
    save("fact_fhv_trips", "table", core.fact_fhv_trips(staged_fhv, dims, opts))
    revenue = save("monthly_revenue", "table", core.monthly_revenue(fact))
    enforce(quality.quality_report(staged_green, dims, revenue), warehouse.spark)
    return built
