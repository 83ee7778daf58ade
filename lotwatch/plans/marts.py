"""Dimension and fact tables built from staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions import columns as C
from lotwatch.operators.latest import latest_per_key
from lotwatch.plans.staging import staging_from_tables, with_staging

DIMENSION_COLUMNS = [
    "carpark_lot_key",
    "CarParkID",
    "Area",
    "Development",
    "Location",
    "Latitude",
    "Longitude",
    "LotType",
    "lot_type_description",
    "Agency",
]

FACT_COLUMNS = [
    "event_id",
    "CarParkID",
    "event_time",
    "event_date",
    "hour_of_day",
    "day_of_week",
    "AvailableLots",
    "LotType",
    "lot_type_description",
    "time_category",
    "ingestion_time",
    "processing_time",
]

LATEST_COLUMNS = [
    "CarParkID",
    "LotType",
    "lot_type_description",
    "Area",
    "Development",
    "event_time",
    "event_date",
    "hour_of_day",
    "time_category",
    "AvailableLots",
]


def latest_availability(staged: DataFrame) -> DataFrame:
    """Newest staging row per (CarParkID, LotType), however old; NULL LotType is one group."""
    cols = LATEST_COLUMNS + ["Latitude", "Longitude", "Location", "Agency"]
    return latest_per_key(staged.select(*cols))


def site_dimension(staged: DataFrame) -> DataFrame:
    """Latest attributes per car park and lot type, with a surrogate key."""
    latest = latest_per_key(
        staged.select(
            "CarParkID", "LotType", "event_time", "Area", "Development", "Location",
            "Latitude", "Longitude", "lot_type_description", "Agency",
        )
    )
    return latest.select(
        C.carpark_lot_key("CarParkID", "LotType").alias("carpark_lot_key"),
        *DIMENSION_COLUMNS[1:],
    )


def availability_fact(staged: DataFrame) -> DataFrame:
    """Twelve-column projection of staging, one row per observation."""
    return staged.select(*FACT_COLUMNS)


def dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return site_dimension(staging_from_tables(spark, tables_dir))


def fact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return availability_fact(staging_from_tables(spark, tables_dir))


def latest_availability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_availability(staging_from_tables(spark, tables_dir)).select(*LATEST_COLUMNS)


def one_row_per_site(dimension: DataFrame) -> DataFrame:
    """One dimension row per car park: the lowest LotType in text order, NULL last."""
    picked = dimension.groupBy("CarParkID").agg(
        F.min(F.struct(F.col("LotType").isNull().alias("_null_last"), "LotType",
                       "Area", "Development")).alias("_pick")
    )
    return picked.select(
        "CarParkID",
        F.col("_pick.LotType").alias("LotType"),
        F.col("_pick.Area").alias("Area"),
        F.col("_pick.Development").alias("Development"),
    )


# Reference DuckDB SQL of the marts, built on the reference staging statement.
LATEST_ROWS_CTE = """, latest AS (
  SELECT *, row_number() OVER (PARTITION BY CarParkID, LotType ORDER BY event_time DESC) AS rn
  FROM staging)"""

DIMENSION_SQL = with_staging(LATEST_ROWS_CTE + """
SELECT md5(concat_ws('-', coalesce(CarParkID, '_dbt_utils_surrogate_key_null_'),
                          coalesce(LotType, '_dbt_utils_surrogate_key_null_'))) AS carpark_lot_key,
       CarParkID, Area, Development, Location, Latitude, Longitude, LotType,
       lot_type_description, Agency
FROM latest WHERE rn = 1""")

FACT_SQL = with_staging("""
SELECT event_id, CarParkID, event_time, event_date, hour_of_day, day_of_week, AvailableLots,
       LotType, lot_type_description, time_category, ingestion_time, processing_time
FROM staging""")

LATEST_AVAILABILITY_SQL = with_staging(LATEST_ROWS_CTE + """
SELECT CarParkID, LotType, lot_type_description, Area, Development, event_time, event_date,
       hour_of_day, time_category, AvailableLots
FROM latest WHERE rn = 1""")
