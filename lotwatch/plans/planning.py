"""Answers for planners and drivers: how full car parks are, and where else to park."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwatch.functions import columns as C
from lotwatch.plans.reports import site_hour_profile
from lotwatch.plans.staging import staging_from_tables, with_staging
from lotwatch.sources.tables import read_table

EARTH_RADIUS_KM = 6371.0


def hourly_occupancy_rate(staged: DataFrame, inventory: DataFrame) -> DataFrame:
    """Share of the lots in use per car park, local date and hour.

    Each lot type read in an hour counts with its number of lots, however often it reports. Readings
    without a count, and those of lot types that the inventory lacks or gives no lots, are left out.
    More free lots than there are count as all free.
    """
    hour = ["CarParkID", "event_date", "hour_of_day"]
    lots = inventory.where("total_lots > 0").select("CarParkID", "LotType", "total_lots").distinct()
    per_type = (
        staged.where(F.col("AvailableLots").isNotNull())
        .join(lots, ["CarParkID", "LotType"])
        .groupBy(*hour, "LotType", "total_lots")
        .agg(F.avg(F.least("AvailableLots", "total_lots")).alias("free"), F.count("*").alias("readings"))
    )
    return (
        per_type.groupBy(*hour)
        .agg(
            F.sum("total_lots").alias("total_lots"),
            F.sum(F.col("total_lots") - F.col("free")).alias("lots_in_use"),
            F.sum("readings").alias("data_points"),
        )
        .select(
            *hour, "total_lots", "lots_in_use",
            (F.col("lots_in_use") / F.col("total_lots")).alias("occupancy_rate"), "data_points",
        )
    )


def carpark_places(staged: DataFrame) -> DataFrame:
    """Each car park's newest finite coordinates; at the same time, those of the lowest lot type."""
    finite = F.lit(True)
    for name in ("Latitude", "Longitude"):
        finite = finite & (F.abs(name) < float("inf"))
    newest_first = F.struct(
        (-F.unix_micros("event_time")).alias("age"), F.col("LotType").isNull().alias("no type"),
        "LotType", "Latitude", "Longitude",
    )
    return (
        staged.where(finite).groupBy("CarParkID").agg(F.min(newest_first).alias("place"))
        .select("CarParkID", "place.Latitude", "place.Longitude")
    )


def _distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    half_lat, half_lon = F.radians(lat_b - lat_a) / 2, F.radians(lon_b - lon_a) / 2
    chord = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(
        F.sin(half_lon), 2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


def _cube(radius_km: float) -> list[Column]:
    """The cube of this edge that a place lies in; points within the radius are in touching cubes."""
    lat, lon = F.radians("Latitude"), F.radians("Longitude")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    # A slightly longer edge keeps rounding from moving a point two cubes away.
    return [F.floor(axis * EARTH_RADIUS_KM / (radius_km * 1.001)) for axis in axes]


def nearby_carparks(staged: DataFrame, asking: DataFrame, radius_km: float) -> DataFrame:
    """The other car parks within the radius of each ``CarParkID`` in ``asking``, with the distance.

    Car parks are compared only with those in touching cubes of space.
    """
    places = carpark_places(staged).select("*", *[c.alias(n) for c, n in zip(_cube(radius_km), "xyz", strict=True)])
    others = places.select(
        F.col("CarParkID").alias("alternative_id"), F.col("Latitude").alias("lat"),
        F.col("Longitude").alias("lon"), "x", "y", "z",
    )
    around = places.join(asking, "CarParkID", "left_semi")
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    distance = _distance_km(F.col("Latitude"), F.col("Longitude"), F.col("lat"), F.col("lon"))
    return (
        around.join(others, ["x", "y", "z"])
        .where(F.col("CarParkID") != F.col("alternative_id"))
        .select("CarParkID", "alternative_id", distance.alias("distance_km"))
        .where(F.col("distance_km") <= radius_km)
    )


def nearby_alternatives(
    requests: DataFrame, staged: DataFrame, radius_km: float = 5.0, k: int = 3, min_lots: float = 1.0
) -> DataFrame:
    """The nearest other car parks likely to have free lots at each request's hour.

    Neighbours are sought once per car park and hour asked about; repeated questions look up the same
    answer. Requests without a time, or about car parks without a place, get no row.
    """
    asked = requests.select("request_id", "CarParkID", C.local_hour("target_time").alias("hour_of_day"))
    questions = asked.where("hour_of_day is not null").select("CarParkID", "hour_of_day").distinct()
    near = nearby_carparks(staged, questions, radius_km)
    free = site_hour_profile(staged).where(F.col("avg_available_lots") >= min_lots).select(
        F.col("CarParkID").alias("alternative_id"), "hour_of_day",
        F.col("avg_available_lots").alias("expected_available_lots"),
    )
    nearest = Window.partitionBy("CarParkID", "hour_of_day").orderBy("distance_km", "alternative_id")
    answers = (
        questions.join(near, "CarParkID").join(free, ["alternative_id", "hour_of_day"])
        .withColumn("choice", F.row_number().over(nearest).cast("long"))
        .where(F.col("choice") <= k)
    )
    return asked.join(answers, ["CarParkID", "hour_of_day"]).select(
        "request_id", "choice", "alternative_id", "distance_km", "expected_available_lots"
    )


def hourly_occupancy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_occupancy_rate(
        staging_from_tables(spark, tables_dir), read_table(spark, tables_dir, "lot_inventory")
    )


def nearby_alternatives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearby_alternatives(
        read_table(spark, tables_dir, "forecast_requests"), staging_from_tables(spark, tables_dir)
    )


# Reference DuckDB SQL; the second compares all pairs of car parks.
HOURLY_OCCUPANCY_SQL = with_staging("""
, hours AS (
  SELECT s.CarParkID, s.event_date, s.hour_of_day, i.LotType, any_value(i.total_lots) AS lots,
         avg(least(s.AvailableLots, i.total_lots)) AS free, count(*) AS readings
  FROM staging s JOIN lot_inventory i ON s.CarParkID = i.CarParkID AND s.LotType = i.LotType
  WHERE i.total_lots > 0 AND s.AvailableLots IS NOT NULL
  GROUP BY ALL)
SELECT CarParkID, event_date, hour_of_day, CAST(sum(lots) AS BIGINT) AS total_lots,
       sum(lots - free) AS lots_in_use, sum(lots - free) / sum(lots) AS occupancy_rate,
       CAST(sum(readings) AS BIGINT) AS data_points
FROM hours GROUP BY CarParkID, event_date, hour_of_day""")

NEARBY_ALTERNATIVES_SQL = with_staging("""
, places AS (
  SELECT CarParkID, radians(Latitude) AS lat, radians(Longitude) AS lon
  FROM staging WHERE isfinite(Latitude) AND isfinite(Longitude)
  QUALIFY row_number() OVER (PARTITION BY CarParkID ORDER BY event_time DESC, LotType NULLS LAST) = 1
), profile AS (
  SELECT CarParkID, hour_of_day, avg(AvailableLots) AS lots FROM staging GROUP BY ALL
), candidates AS (
  SELECT r.request_id, b.CarParkID AS alternative_id, p.lots AS expected_available_lots,
         2 * 6371 * asin(sqrt(sin((b.lat - a.lat) / 2) ** 2
                              + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2)) AS distance_km
  FROM forecast_requests r JOIN places a ON r.CarParkID = a.CarParkID
  JOIN places b ON b.CarParkID <> a.CarParkID
  JOIN profile p ON p.CarParkID = b.CarParkID
    AND p.hour_of_day = hour(timezone('UTC', r.target_time) + INTERVAL 8 HOUR)
  WHERE p.lots >= 1)
SELECT request_id, row_number() OVER (
         PARTITION BY request_id ORDER BY distance_km, alternative_id) AS choice,
       alternative_id, distance_km, expected_available_lots
FROM candidates WHERE distance_km <= 5 QUALIFY choice <= 3""")
