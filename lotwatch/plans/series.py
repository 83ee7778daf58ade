"""Questions about what a car park reports a little later: arrivals, and gaps that readings bridge.

A series is the readings of one car park and lot type. It is worked on day by day, each day with the
first readings of the next one, so a car park that holds much of the history never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwatch.functions import columns as C
from lotwatch.operators.latest import SERIES_KEY
from lotwatch.plans.staging import staging_from_tables, with_staging

MINUTE = 60_000_000
DAY = 1440 * MINUTE
TRAVEL_MINUTES = 15
WAIT_MINUTES = 10
STEP_MINUTES = 5
GREATEST_AGE_MINUTES = 30


def with_next_readings(staged: DataFrame, minutes: int) -> DataFrame:
    """Readings with free lots by ``day``, and again, as not ``own``, where the day before looks ahead."""
    at = F.unix_micros("event_time")
    day = F.floor(at / DAY)
    days = F.array_distinct(F.array(day, F.floor((at - minutes * MINUTE) / DAY)))
    return (
        staged.where("AvailableLots is not null").withColumn("at", at)
        .select("*", F.explode(days).alias("day")).withColumn("own", F.col("day") == day)
    )


def free_on_arrival_chance(
    staged: DataFrame, travel_minutes: int = TRAVEL_MINUTES, wait_minutes: int = WAIT_MINUTES
) -> DataFrame:
    """How often a free lot at departure is followed by one on arrival, by local hour.

    The arrival is the first reading after the travel time, at most ``wait_minutes`` later; departures
    without one don't count.
    """
    latest = travel_minutes + wait_minutes
    ahead = Window.partitionBy(*SERIES_KEY, "day").orderBy("at").rangeBetween(travel_minutes * MINUTE, latest * MINUTE)
    seen = with_next_readings(staged, latest).withColumn("arrival_lots", F.first("AvailableLots").over(ahead))
    return (
        seen.where("own and AvailableLots >= 1 and arrival_lots is not null")
        .groupBy(*SERIES_KEY, "hour_of_day")
        .agg(F.count(F.lit(1)).alias("departures"), F.count_if(F.col("arrival_lots") >= 1).alias("still_free"))
        .withColumn("chance", F.col("still_free") / F.col("departures"))
    )


def area_lots_timeline(
    staged: DataFrame, step_minutes: int = STEP_MINUTES, greatest_age_minutes: int = GREATEST_AGE_MINUTES
) -> DataFrame:
    """Free lots of each area and lot type at every step of the history.

    Each series counts with its newest reading, unless that is older than ``greatest_age_minutes``.
    """
    step, age = step_minutes * MINUTE, greatest_age_minutes * MINUTE
    by_time = Window.partitionBy(*SERIES_KEY, "day").orderBy("at")
    readings = with_next_readings(staged, greatest_age_minutes).withColumn("next", F.lead("at").over(by_time))
    end = staged.where("AvailableLots is not null").agg(F.max(F.unix_micros("event_time"))).scalar()
    last = F.least(F.col("at") + age, F.coalesce(F.col("next") - 1, F.col("at") + age), end)
    first_step, last_step = F.ceil(F.col("at") / step), F.floor(last / step)
    steps = F.when(first_step <= last_step, F.sequence(first_step, last_step))
    return (
        readings.where("own").select(C.default_area("Area").alias("Area"), "lot_type_description", "AvailableLots",
                                     F.explode(steps).alias("step"))
        .groupBy(F.timestamp_micros(F.col("step") * step).alias("at_time"), "Area", "lot_type_description")
        .agg(F.sum("AvailableLots").alias("free_lots"), F.count(F.lit(1)).alias("series_count"))
    )


def free_on_arrival_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return free_on_arrival_chance(staging_from_tables(spark, tables_dir))


def area_lots_timeline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_lots_timeline(staging_from_tables(spark, tables_dir))


# Reference DuckDB SQL: look-ups per reading instead of windows.
FREE_ON_ARRIVAL_SQL = with_staging("""
, readings AS (SELECT *, coalesce(LotType, '<none>') AS lt FROM staging WHERE AvailableLots IS NOT NULL)
SELECT d.CarParkID, d.LotType, d.hour_of_day, count(*) AS departures,
       count(*) FILTER (WHERE a.AvailableLots >= 1) AS still_free,
       count(*) FILTER (WHERE a.AvailableLots >= 1) / count(*) AS chance
FROM (SELECT *, event_time + INTERVAL 15 MINUTE AS due FROM readings WHERE AvailableLots >= 1) d
ASOF JOIN readings a ON a.CarParkID = d.CarParkID AND a.lt = d.lt AND a.event_time >= d.due
WHERE a.event_time <= d.event_time + INTERVAL 25 MINUTE
GROUP BY ALL""")

AREA_LOTS_TIMELINE_SQL = with_staging("""
, readings AS (SELECT *, coalesce(LotType, '<none>') AS lt FROM staging WHERE AvailableLots IS NOT NULL),
instants AS (SELECT unnest(generate_series(
    date_trunc('hour', min(event_time)), max(event_time), INTERVAL 5 MINUTE)) AS at_time FROM readings),
asked AS (SELECT * FROM instants, (SELECT DISTINCT CarParkID, lt FROM readings))
SELECT q.at_time, coalesce(r.Area, 'Not Specified') AS Area, r.lot_type_description,
       sum(r.AvailableLots)::BIGINT AS free_lots, count(*) AS series_count
FROM asked q ASOF JOIN readings r ON r.CarParkID = q.CarParkID AND r.lt = q.lt AND q.at_time >= r.event_time
WHERE r.event_time >= q.at_time - INTERVAL 30 MINUTE
GROUP BY ALL""")
