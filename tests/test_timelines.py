"""Time joins at the borders of their slices, against plain Python."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from tripmart.operators.timelines import busiest_moments, latest_events, merge_spells, spells

MIDNIGHT = dt.datetime(2019, 12, 31)


def at(minutes):
    return MIDNIGHT + dt.timedelta(minutes=minutes)


def test_latest_events_over_hours_with_ties_and_a_hot_key(spark):
    draw = random.Random(1)
    events = [(draw.choice([1, 1, 1, 2]), at(draw.choice([draw.randrange(4000), 50, 60, 120]))) for _ in range(300)] + [(None, at(3)), (1, None)]
    rows = [(n, draw.choice([1, 1, 2, 3]), at(draw.choice([draw.randrange(9000), 0, 59, 60, 130]))) for n in range(300)] + [(300, None, at(3)), (301, 1, None)]
    found = latest_events(spark.createDataFrame(rows, "n int, zone int, t timestamp_ntz"),
                          spark.createDataFrame(events, "zone int, t timestamp_ntz"), "zone", "t").collect()
    assert len(found) == len(rows)
    for row in found:
        before = [t for zone, t in events if None not in (row.zone, row.t, t) and zone == row.zone and t <= row.t]
        assert row.last_event == max(before, default=None), row
        assert row.recent_events == sum(row.t - t <= dt.timedelta(minutes=10) for t in before), row


def test_busiest_moments_carry_over_midnight_and_quiet_days(spark):
    day = 24 * 60
    spans = [("a", at(10), at(20)), ("a", at(15), at(3 * day + 5)), ("a", at(day), at(day + 1)), ("a", at(5), at(5)), ("a", at(9), at(2)),
             ("a", at(7), None), ("b", at(day - 1), at(day))]
    found = busiest_moments(spark.createDataFrame(spans, "k string, s timestamp_ntz, e timestamp_ntz"), "k", "s", "e").collect()
    assert {(row.k, row.date.isoformat(), row.peak, row.peak_at) for row in found} == {
        ("a", "2019-12-31", 2, at(15)), ("a", "2020-01-01", 2, at(day)), ("a", "2020-01-02", 1, at(2 * day)),
        ("a", "2020-01-03", 1, at(3 * day)), ("b", "2019-12-31", 1, at(day - 1))}


def test_spells_break_at_the_gap_and_merge_again(spark):
    times = [0, 0, 59, 119, 120, 180, 240, 301]
    events = spark.createDataFrame([("a", at(t)) for t in times] + [("b", at(5)), ("a", None)], "k string, t timestamp_ntz")
    want = {("a", at(0), at(59), 3), ("a", at(119), at(120), 2), ("a", at(180), at(180), 1), ("a", at(240), at(240), 1),
            ("a", at(301), at(301), 1), ("b", at(5), at(5), 1)}
    assert set(map(tuple, spells(events, ["k"], "t", "60 MINUTES").collect())) == want
    halves = [spells(events.where(F.minute("t") % 2 == n), ["k"], "t", "60 MINUTES") for n in (0, 1)]
    assert set(map(tuple, merge_spells(halves[0].unionByName(halves[1]), ["k"], "60 MINUTES").collect())) == want


def test_busiest_moments_group_starts_and_ends_once(spark):
    """Grouping all moments again only to add what is carried over midnight would hold them in memory twice."""
    trips = spark.sql("SELECT 'a' AS service, TIMESTAMP_NTZ'2021-01-01 23:00:00' AS p, TIMESTAMP_NTZ'2021-01-02 01:00:00' AS d "
                      "UNION ALL SELECT 'a', TIMESTAMP_NTZ'2021-01-02 00:00:00', TIMESTAMP_NTZ'2021-01-02 00:30:00'")
    found = busiest_moments(trips, "service", "p", "d")
    assert {(str(row.date), row.peak, str(row.peak_at)) for row in found.collect()} == {
        ("2021-01-01", 1, "2021-01-01 23:00:00"), ("2021-01-02", 2, "2021-01-02 00:00:00")}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[key#\d+, date#\d+, at#\d+", plan)
