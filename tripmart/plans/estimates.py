"""Cheap estimates over the raw tables: distinct keys and random samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import schemas

# Binary logarithm of the sketch's buckets: 2^14 of them keep the error under 1%;
# a group of few keys is counted exactly.
DISTINCT_LOG_BUCKETS = 14
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def approx_distinct_trip_keys(raws: dict[str, DataFrame], log_buckets: int = DISTINCT_LOG_BUCKETS) -> DataFrame:
    """Per service and file month: rows and a HyperLogLog estimate of distinct keys.

    The sketch is merged across map tasks, so no key set is ever gathered.
    """
    parts = []
    for name, raw in raws.items():
        vendor, pickup = schemas.SERVICES[name].key
        key = F.when(F.col(vendor).isNotNull(), F.xxhash64(vendor, pickup))
        parts.append(raw.groupBy("source_month").agg(
            F.count(F.lit(1)).alias("rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg(key, log_buckets)).cast("double").alias("approx_distinct_keys"),
        ).select(F.lit(name).alias("service"), "source_month", "rows", "approx_distinct_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sample_rows(df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (Bernoulli).

    ``df`` must be read from Parquet files. A row's place (file and row number)
    and the seed decide, so the same files give the same sample however Spark
    splits them. Nothing is shuffled or counted.
    """
    place = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"), F.lit(seed))
    return df.where(F.pmod(place, F.lit(1 << 40)) < F.lit(int(fraction * (1 << 40))))
