"""Joins and groupings along time: as-of matches, rows under way, spells of activity.

Each cuts time into slices (hours, days or minutes) that tasks work on alone,
and hands what is carried over from one slice to the next as a single small
row, so a key that holds a large share of all rows is spread over many tasks.
Times are wall-clock values (``timestamp_ntz``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_start(at: Column) -> Column:
    return at.cast("date").cast("timestamp_ntz")


def hour_start(at: Column) -> Column:
    return day_start(at) + F.make_dt_interval(F.lit(0), F.hour(at))


def latest_events(rows: DataFrame, events: DataFrame, key: str, at: str, within: str = "10 MINUTES") -> DataFrame:
    """For each of ``rows``, the last of ``events`` at or before its time, and how many lie shortly before.

    Both have the columns ``key`` and ``at``; other columns of ``events`` are
    ignored. Adds ``last_event`` (NULL if there is none, however far back) and
    ``recent_events`` (those at most ``within`` earlier, both ends included;
    at most an hour). A row without key or time gets NULL and 0.

    Events and rows meet in slices of one key and hour. Events also go to the
    next hour while they are recent there, and each hour gets one row with the
    last event before it.
    """
    recent = F.expr(f"INTERVAL {within}")
    counted = events.where(F.col(key).isNotNull() & F.col(at).isNotNull()).groupBy(key, at).agg(F.count(F.lit(1)).alias("events"))
    counted = counted.select(F.col(key).alias("key"), F.col(at).alias("at"), "events")
    placed = rows.select(F.col(key).cast(counted.schema["key"].dataType).alias("key"), F.col(at).alias("at"), F.struct("*").alias("row"))
    whole = placed.where("key IS NOT NULL AND at IS NOT NULL").withColumn("slice", hour_start(F.col("at")))

    hours = (counted.groupBy("key", hour_start(F.col("at")).alias("slice")).agg(F.max("at").alias("last"), F.lit(False).alias("wanted"))
             .unionByName(whole.groupBy("key", "slice").agg(F.lit(None).cast("timestamp_ntz").alias("last"), F.lit(True).alias("wanted")))
             .groupBy("key", "slice").agg(F.max("last").alias("last"), F.max("wanted").alias("wanted")))
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (hours.withColumn("last", F.max("last").over(earlier)).where("wanted AND last IS NOT NULL")
               .select("key", "slice", F.col("slice").alias("at"), "last", F.lit(0).cast("long").alias("events")))
    slices = F.array_distinct(F.array(hour_start(F.col("at")), hour_start(F.col("at") + recent)))
    timeline = (counted.select("key", F.explode(slices).alias("slice"), "at", F.col("at").alias("last"), "events")
                .unionByName(carried).unionByName(whole, allowMissingColumns=True))
    upto = "OVER (PARTITION BY key, slice ORDER BY at RANGE BETWEEN {} PRECEDING AND CURRENT ROW)"
    found = timeline.select("row", F.expr(f"max(last) {upto.format('UNBOUNDED')}").alias("last_event"),
                            F.expr(f"coalesce(sum(events) {upto.format(f'INTERVAL {within}')}, 0)").alias("recent_events"))
    alone = placed.where("key IS NULL OR at IS NULL").select(
        "row", F.lit(None).cast("timestamp_ntz").alias("last_event"), F.lit(0).cast("long").alias("recent_events"))
    return found.where("row IS NOT NULL").unionByName(alone).select("row.*", "last_event", "recent_events")


def busiest_moments(spans: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """For each key and date, the largest number of rows under way at once and the first moment with it.

    A row is under way from ``start`` up to but not including ``end``; rows
    without either, or whose end isn't later, never are. Returns key,
    ``date``, ``peak`` and ``peak_at`` for each date on which a row is under way.

    Starts and ends are summed up per moment before they are shuffled. A date
    begins with what the dates before it left under way.
    """
    real = spans.where(F.col(end) > F.col(start))
    steps = (real.select(F.col(key).alias("key"), F.explode(F.array(
        F.struct(F.col(start).alias("at"), F.lit(1).alias("step")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("step")))).alias("s"))
        .groupBy("key", F.col("s.at").alias("at")).agg(F.sum("s.step").alias("step"))
        .withColumn("date", F.col("at").cast("date")))
    dates = Window.partitionBy("key").orderBy("date")
    days = (steps.groupBy("key", "date").agg(F.sum("step").alias("step"))
            .select("key", "date", (F.sum("step").over(dates) - F.col("step")).alias("before"), F.sum("step").over(dates).alias("after"),
                    F.lead("date").over(dates).alias("next")))
    carried = days.select("key", "date", F.col("date").cast("timestamp_ntz").alias("at"), F.col("before").alias("step"))
    # The running sum takes rows of equal time together, so what is carried over needn't be added to a step at midnight.
    running = F.sum("step").over(Window.partitionBy("key", "date").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    busiest = (steps.select("key", "date", "at", "step").unionByName(carried).select("key", "date", F.struct((-running).alias("less"), "at").alias("moment"))
               .groupBy("key", "date").agg(F.min("moment").alias("moment"))
               .select("key", "date", (-F.col("moment.less")).alias("peak"), F.col("moment.at").alias("peak_at")))
    # Dates on which no row starts or ends, but some are under way all day.
    quiet = (days.where("after > 0 AND next > date_add(date, 1)")
             .select("key", F.explode(F.expr("sequence(date_add(date, 1), date_sub(next, 1))")).alias("date"), F.col("after").alias("peak"))
             .withColumn("peak_at", F.col("date").cast("timestamp_ntz")))
    return busiest.where("peak > 0").unionByName(quiet).withColumnRenamed("key", key)


def merge_spells(parts: DataFrame, keys: Sequence[str], apart: str) -> DataFrame:
    """Join parts of spells (keys, ``spell_start``, ``spell_end``, ``n``) that lie less than ``apart`` from each other."""
    order = Window.partitionBy(*keys).orderBy("spell_start", "spell_end")
    before = F.max("spell_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("spell_start") >= before + F.expr(f"INTERVAL {apart}"), F.lit(True))
    return (parts.withColumn("new", new).withColumn("spell", F.count_if("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "spell").agg(F.min("spell_start").alias("spell_start"), F.max("spell_end").alias("spell_end"), F.sum("n").alias("n"))
            .drop("spell"))


def spells(events: DataFrame, keys: Sequence[str], at: str, apart: str) -> DataFrame:
    """Runs of events of the same keys, each less than ``apart`` (over a minute) after the one before.

    Returns keys, ``spell_start``, ``spell_end`` and ``n``, the number of
    events. Events of a minute belong together and are counted before they are
    shuffled, so a key's task gets one row a minute at most.
    """
    minute = (F.col(at).cast("date").alias("_date"), (F.hour(at) * 60 + F.minute(at)).alias("_minute"))
    parts = (events.where(F.col(at).isNotNull()).groupBy(*keys, *minute)
             .agg(F.min(at).alias("spell_start"), F.max(at).alias("spell_end"), F.count(F.lit(1)).alias("n")))
    return merge_spells(parts.drop("_date", "_minute"), keys, apart)
