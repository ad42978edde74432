"""Traffic analyses over the raw trips of all services.

Trips that a later file delivers again, equal in every column but
``source_month``, count once where a function says so (``sent_once``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions import month_start
from tripmart.operators import known_zones
from tripmart.operators.timelines import busiest_moments, latest_events, spells

TOP_SPEED = 100.0   # miles per hour
USUAL_WEEKS = 8


def sent_once(trips: DataFrame) -> DataFrame:
    """Trips without the copies that other monthly files hold of them."""
    return trips.drop("source_month").distinct()


def _pickups(raws: dict[str, DataFrame], *columns: str) -> DataFrame:
    """Service, pickup and drop-off time, and further columns of all given services."""
    return reduce(DataFrame.unionByName, [
        trips.select(F.lit(name).alias("service"), F.col(schemas.SERVICES[name].pickup).alias("pickup"),
                     F.col(schemas.SERVICES[name].dropoff).alias("dropoff"), *columns) for name, trips in raws.items()])


def taxis_at_hand(requests: DataFrame, green: DataFrame, yellow: DataFrame) -> DataFrame:
    """For each high-volume request, when a taxi last became free in the zone, and how many in the ten minutes before."""
    free = [sent_once(trips).select(F.col("DOLocationID").alias("PULocationID"), F.col(service.dropoff).alias("request_datetime"))
            for trips, service in ((green, schemas.GREEN), (yellow, schemas.YELLOW))]
    rows = requests.select("hvfhs_license_num", "request_datetime", "PULocationID")
    return latest_events(rows, free[0].unionByName(free[1]), "PULocationID", "request_datetime").withColumnsRenamed(
        {"last_event": "last_taxi_free", "recent_events": "taxis_at_hand"})


def peak_trips_under_way(raws: dict[str, DataFrame]) -> DataFrame:
    """The largest number of trips under way at once, per service and date, and when it was first reached."""
    return busiest_moments(_pickups(raws), "service", "pickup", "dropoff").select(
        "service", F.col("date").alias("trip_date"), F.col("peak").alias("peak_trips"), "peak_at")


def pooling_savings(trips: DataFrame) -> DataFrame:
    """Rides between two zones, and how many could be saved by pairing those at most ten minutes apart.

    In a run of trips that each start at most ten minutes after the one before,
    pairing neighbours leaves out one trip at most, which no other pairing can better.
    """
    zones = ["PULocationID", "DOLocationID"]
    runs = spells(sent_once(trips), zones, "pickup_datetime", "'10:00.000001' MINUTE TO SECOND")
    return runs.groupBy(*zones).agg(F.sum("n").alias("trips"), F.sum(F.expr("n div 2")).alias("saved_trips"))


def zone_travel_times(trips: DataFrame) -> DataFrame:
    """Exact median travel time between zones by hour of pickup; equal times are counted together before the shuffle."""
    return (trips.where(F.col("trip_time").isNotNull())
            .groupBy("PULocationID", "DOLocationID", F.hour("pickup_datetime").alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trips"), F.median("trip_time").alias("median_trip_time")))


def trip_speed_outliers(raws: dict[str, DataFrame], top_speed: float = TOP_SPEED) -> DataFrame:
    """Trips per service and file month, and those with no, negative or impossibly short duration."""
    trips = reduce(DataFrame.unionByName, [
        _pickups({name: raw.withColumn("miles", F.col("trip_miles" if name == "hvfhv" else "trip_distance"))}, "source_month", "miles")
        for name, raw in raws.items()])
    seconds = (F.col("dropoff") - F.col("pickup")).cast("interval second").cast("decimal(20,6)").cast("double")
    return (trips.withColumn("seconds", seconds).groupBy("service", "source_month").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(F.col("seconds") == 0).alias("zero_duration"),
        F.count_if(F.col("seconds") < 0).alias("negative_duration"),
        F.count_if((F.col("seconds") > 0) & (F.col("miles") * 3600 > top_speed * F.col("seconds"))).alias("too_fast")))


def suspect_days(raws: dict[str, DataFrame]) -> DataFrame:
    """Pickups per service and date of its calendar, against the median of the same weekday in the eight weeks before.

    The calendar runs from the first day of the earliest file month to the last day of the latest.
    """
    months = reduce(DataFrame.unionByName, [raw.select(F.lit(name).alias("service"), F.to_date(F.concat("source_month", F.lit("-01"))).alias("month"))
                                            for name, raw in raws.items()])
    calendar = (months.groupBy("service").agg(F.min("month").alias("first"), F.last_day(F.max("month")).alias("last")).where("first IS NOT NULL")
                .select("service", F.explode(F.sequence("first", "last")).alias("trip_date")))
    counts = _pickups(raws).groupBy("service", F.col("pickup").cast("date").alias("trip_date")).agg(F.count(F.lit(1)).alias("trips"))
    days = calendar.join(counts, ["service", "trip_date"], "left").withColumn("trips", F.coalesce("trips", F.lit(0)))
    weeks = Window.partitionBy("service", F.weekday("trip_date")).orderBy("trip_date").rowsBetween(-USUAL_WEEKS, -1)
    earlier = F.array_sort(F.collect_list("trips").over(weeks))
    usual = F.when(F.size(earlier) == USUAL_WEEKS, (earlier[USUAL_WEEKS // 2 - 1] + earlier[USUAL_WEEKS // 2]) / 2)
    return (days.withColumn("usual_trips", usual)
            .withColumn("suspect", F.coalesce(F.col("trips") * 2 < F.col("usual_trips"), F.lit(False))))


def zone_service_share(raws: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Pickups of each service per zone and month, and the share of for-hire vehicles; copies count once."""
    services = list(raws)
    trips = reduce(DataFrame.unionByName, [
        _pickups({name: sent_once(raw)}, "PULocationID").groupBy("PULocationID", month_start("pickup").alias("trip_month"), "service")
        .agg(F.count(F.lit(1)).alias("n")) for name, raw in raws.items()])
    counts = trips.groupBy(F.col("PULocationID").cast("long").alias("LocationID"), "trip_month").agg(
        *[F.coalesce(F.sum(F.when(F.col("service") == name, F.col("n"))), F.lit(0)).alias(name) for name in services])
    return counts.join(zones, "LocationID").select(
        "LocationID", "Borough", "Zone", "trip_month", *services,
        ((F.col("fhv") + F.col("hvfhv")) / reduce(lambda a, b: a + b, map(F.col, services))).alias("for_hire_share"))


def hvfhv_monthly_zone_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Fares, tips and driver pay of high-volume trips per pickup zone name and month, between known zones; copies count once."""
    known = known_zones(zones, "Borough").select("LocationID", "Zone")
    return (sent_once(trips)
            .join(known.withColumnsRenamed({"LocationID": "PULocationID", "Zone": "revenue_zone"}), "PULocationID")
            .join(known.select(F.col("LocationID").alias("DOLocationID")), "DOLocationID", "left_semi")
            .groupBy("revenue_zone", month_start("pickup_datetime").alias("revenue_month"))
            .agg(F.sum("base_passenger_fare").alias("revenue_monthly_fare"), F.sum("tips").alias("revenue_monthly_tips"),
                 F.sum("driver_pay").alias("revenue_monthly_driver_pay"), F.count(F.lit(1)).alias("total_monthly_trips")))


# Reference SQL (DuckDB dialect) of the analyses over the raw tables.

_TIMES = {"green": "lpep_{}_datetime", "yellow": "tpep_{}_datetime", "fhv": "{}_datetime", "hvfhv": "{}_datetime"}
_ALL_TIMES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS service, {column.format('pickup')} AS p, {column.format('dropoff')} AS d, source_month FROM {name}_trips"
    for name, column in _TIMES.items())

TAXIS_AT_HAND_SQL = """
WITH free AS (SELECT DOLocationID AS zone, t FROM (
    SELECT DOLocationID, lpep_dropoff_datetime AS t FROM (SELECT DISTINCT * EXCLUDE (source_month) FROM green_trips) g
    UNION ALL SELECT DOLocationID, tpep_dropoff_datetime FROM (SELECT DISTINCT * EXCLUDE (source_month) FROM yellow_trips) y) u)
SELECT hvfhs_license_num, request_datetime, PULocationID,
       (SELECT max(t) FROM free WHERE zone = PULocationID AND t <= request_datetime) AS last_taxi_free,
       (SELECT count(*) FROM free WHERE zone = PULocationID AND t <= request_datetime
          AND t >= request_datetime - INTERVAL 10 MINUTE) AS taxis_at_hand
FROM hvfhv_trips"""

PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH trips AS (SELECT * FROM ({_ALL_TIMES_SQL}) a WHERE d > p),
moments AS (SELECT DISTINCT service, p AS m FROM trips
            UNION SELECT service, unnest(generate_series(date_trunc('day', p) + INTERVAL 1 DAY, d - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) FROM trips),
counts AS (SELECT m.service, m.m, count(*) AS n FROM moments m JOIN trips t ON t.service = m.service AND t.p <= m.m AND m.m < t.d GROUP BY ALL)
SELECT service, CAST(m AS DATE) AS trip_date, max(n) AS peak_trips, CAST(arg_max(m, (n, -epoch_us(m))) AS TIMESTAMP) AS peak_at
FROM counts GROUP BY 1, 2"""

POOLING_SAVINGS_SQL = """
WITH trips AS (SELECT DISTINCT * EXCLUDE (source_month) FROM hvfhv_trips),
gaps AS (SELECT *, coalesce(pickup_datetime - lag(pickup_datetime) OVER w > INTERVAL 10 MINUTE, TRUE) AS new FROM trips
         WINDOW w AS (PARTITION BY PULocationID, DOLocationID ORDER BY pickup_datetime)),
runs AS (SELECT PULocationID, DOLocationID, sum(new::INT) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY pickup_datetime, new DESC
                                                            ROWS UNBOUNDED PRECEDING) AS run FROM gaps)
SELECT PULocationID, DOLocationID, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS saved_trips
FROM (SELECT PULocationID, DOLocationID, run, count(*) AS n FROM runs GROUP BY ALL) r GROUP BY 1, 2"""

ZONE_TRAVEL_TIMES_SQL = """
SELECT PULocationID, DOLocationID, hour(pickup_datetime) AS pickup_hour, count(*) AS trips, median(trip_time) AS median_trip_time
FROM hvfhv_trips WHERE trip_time IS NOT NULL GROUP BY ALL"""

TRIP_SPEED_OUTLIERS_SQL = f"""
WITH trips AS ({" UNION ALL ".join(
    f"SELECT '{name}' AS service, source_month, {_TIMES[name].format('dropoff')} - {_TIMES[name].format('pickup')} AS took, {miles} AS miles FROM {name}_trips"
    for name, miles in (("green", "trip_distance"), ("yellow", "trip_distance"), ("hvfhv", "trip_miles")))})
SELECT service, source_month, count(*) AS trips, count(*) FILTER (took = INTERVAL 0 SECOND) AS zero_duration,
       count(*) FILTER (took < INTERVAL 0 SECOND) AS negative_duration,
       count(*) FILTER (took > INTERVAL 0 SECOND AND miles / epoch(took) * 3600 > 100) AS too_fast
FROM trips GROUP BY ALL"""

SUSPECT_DAYS_SQL = f"""
WITH trips AS ({_ALL_TIMES_SQL}),
calendar AS (SELECT service, CAST(unnest(generate_series(CAST(min(source_month) || '-01' AS DATE),
                 last_day(CAST(max(source_month) || '-01' AS DATE)), INTERVAL 1 DAY)) AS DATE) AS trip_date FROM trips GROUP BY service),
days AS (SELECT c.service, c.trip_date, count(t.p) AS trips FROM calendar c
         LEFT JOIN trips t ON t.service = c.service AND CAST(t.p AS DATE) = c.trip_date GROUP BY ALL),
usual AS (SELECT a.service, a.trip_date, CASE WHEN count(*) = 8 THEN median(b.trips) END AS usual_trips FROM days a
          JOIN days b ON a.service = b.service AND date_diff('day', b.trip_date, a.trip_date) IN (7, 14, 21, 28, 35, 42, 49, 56) GROUP BY ALL)
SELECT service, trip_date, trips, usual_trips, coalesce(trips < usual_trips / 2, FALSE) AS suspect
FROM days LEFT JOIN usual USING (service, trip_date)"""

ZONE_SERVICE_SHARE_SQL = f"""
WITH trips AS ({" UNION ALL ".join(
    f"SELECT '{name}' AS service, PULocationID, date_trunc('month', {column.format('pickup')}) AS trip_month "
    f"FROM (SELECT DISTINCT * EXCLUDE (source_month) FROM {name}_trips) {name[0]}" for name, column in _TIMES.items())})
SELECT LocationID, Borough, Zone, CAST(trip_month AS TIMESTAMP) AS trip_month,
       {", ".join(f"count(*) FILTER (service = '{name}') AS {name}" for name in _TIMES)},
       count(*) FILTER (service IN ('fhv', 'hvfhv')) / count(*) AS for_hire_share
FROM trips JOIN taxi_zones ON LocationID = PULocationID GROUP BY ALL"""

HVFHV_MONTHLY_ZONE_REVENUE_SQL = """
SELECT p.Zone AS revenue_zone, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
       sum(base_passenger_fare) AS revenue_monthly_fare, sum(tips) AS revenue_monthly_tips,
       sum(driver_pay) AS revenue_monthly_driver_pay, count(*) AS total_monthly_trips
FROM (SELECT DISTINCT * EXCLUDE (source_month) FROM hvfhv_trips) t
JOIN taxi_zones p ON p.LocationID = PULocationID AND p.Borough <> 'Unknown'
JOIN taxi_zones d ON d.LocationID = DOLocationID AND d.Borough <> 'Unknown'
GROUP BY 1, 2"""
