"""The staging model: raw observations cleaned, deduplicated and enriched.

Staging drops rows without a car park, keeps one row per (car park, poll time, lot type),
clamps negative free-lot counts to 0, and adds keys and the local calendar fields. Every other
model reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions import columns as C
from lotwatch.operators.latest import dedupe_observations
from lotwatch.sources.tables import read_raw

STAGING_COLUMNS = [
    "event_id",
    "CarParkID",
    "Area",
    "Development",
    "Location",
    "Latitude",
    "Longitude",
    "AvailableLots",
    "LotType",
    "lot_type_description",
    "Agency",
    "event_time",
    "event_date",
    "hour_of_day",
    "day_of_week",
    "ingestion_time",
    "processing_time",
    "time_category",
]


def drop_missing_id(raw: DataFrame) -> DataFrame:
    """Rows without a car park cannot be attributed; an empty ID is kept."""
    return raw.filter(F.col("CarParkID").isNotNull())


def enrich(deduped: DataFrame) -> DataFrame:
    """Row-level enrichment of deduplicated raw rows (also used by the streaming form)."""
    local = C.local_time("timestamp")
    hour = F.hour(local).cast("bigint")
    return deduped.select(
        C.event_key("CarParkID", "timestamp", "LotType").alias("event_id"),
        "CarParkID",
        "Area",
        "Development",
        "Location",
        "Latitude",
        "Longitude",
        C.clamp_lots("AvailableLots").alias("AvailableLots"),
        "LotType",
        C.lot_type_description("LotType").alias("lot_type_description"),
        "Agency",
        F.col("timestamp").alias("event_time"),
        F.to_date(local).alias("event_date"),
        hour.alias("hour_of_day"),
        F.dayofweek(local).cast("bigint").alias("day_of_week"),
        "ingestion_time",
        "processing_time",
        C.time_category(hour).alias("time_category"),
    )


def staging(raw: DataFrame) -> DataFrame:
    """Clean, deduplicate and enrich raw observations (one row per observation key)."""
    return enrich(dedupe_observations(drop_missing_id(raw)))


def test_run_limit(staged: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` staging rows with the smallest event_id: a small, repeatable test run."""
    return staged.orderBy("event_id").limit(n)


def staging_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging(read_raw(spark, tables_dir))


def staging_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging observations built from the raw table in ``tables_dir``."""
    return staging_from_tables(spark, tables_dir)


def staging_test_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return test_run_limit(staging_from_tables(spark, tables_dir))


# Reference statement of the staging model in DuckDB SQL over a table named carpark_raw;
# the tests compare the DataFrame plan with it.
STAGING_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY CarParkID, "timestamp", LotType
    ORDER BY ingestion_time DESC NULLS LAST, processing_time DESC NULLS LAST,
             AvailableLots DESC NULLS LAST, Area DESC NULLS LAST, Development DESC NULLS LAST,
             Location DESC NULLS LAST, Latitude DESC NULLS LAST, Longitude DESC NULLS LAST,
             Agency DESC NULLS LAST) AS rn
  FROM carpark_raw
  WHERE CarParkID IS NOT NULL
), kept AS (
  SELECT *, timezone('UTC', "timestamp") + INTERVAL 8 HOUR AS local_ts,
         strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S.%f') AS ts_text
  FROM ranked WHERE rn = 1
)
SELECT
  md5(concat_ws('-',
      coalesce(CarParkID, '_dbt_utils_surrogate_key_null_'),
      coalesce(CASE WHEN ts_text LIKE '%.000000' THEN left(ts_text, 19)
                    ELSE regexp_replace(ts_text, '000$', '') END || '+00',
               '_dbt_utils_surrogate_key_null_'),
      coalesce(LotType, '_dbt_utils_surrogate_key_null_'))) AS event_id,
  CarParkID, Area, Development, Location, Latitude, Longitude,
  CASE WHEN AvailableLots < 0 THEN 0 ELSE AvailableLots END AS AvailableLots,
  LotType,
  CASE LotType WHEN 'C' THEN 'Car' WHEN 'H' THEN 'Heavy Vehicle'
       WHEN 'M' THEN 'Motorcycle' WHEN 'Y' THEN 'Motorcycle' ELSE 'Unknown' END
    AS lot_type_description,
  Agency,
  "timestamp" AS event_time,
  CAST(local_ts AS DATE) AS event_date,
  CAST(hour(local_ts) AS BIGINT) AS hour_of_day,
  CAST(dayofweek(local_ts) + 1 AS BIGINT) AS day_of_week,
  ingestion_time,
  processing_time,
  CASE WHEN hour(local_ts) BETWEEN 7 AND 9 THEN 'Morning Peak'
       WHEN hour(local_ts) BETWEEN 17 AND 19 THEN 'Evening Peak'
       WHEN hour(local_ts) BETWEEN 6 AND 22 THEN 'Daytime'
       ELSE 'Nighttime' END AS time_category
FROM kept
"""


def with_staging(body: str) -> str:
    """A DuckDB statement whose ``staging`` relation is the reference staging model."""
    return f"WITH staging AS ({STAGING_SQL}) {body}"


STAGING_TEST_RUN_SQL = with_staging("SELECT * FROM staging ORDER BY event_id LIMIT 100")
