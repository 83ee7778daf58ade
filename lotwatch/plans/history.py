"""What changed over time: versions of a car park's attributes, and when it ran full."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions import columns as C
from lotwatch.operators.latest import SERIES_KEY
from lotwatch.operators.runs import consecutive_runs
from lotwatch.plans.refresh import materialize
from lotwatch.plans.staging import staging_from_tables, with_staging
from lotwatch.session import new_run_folder

ATTRIBUTES = ["Area", "Development", "Location", "Latitude", "Longitude", "Agency"]


def dimension_history(staged: DataFrame) -> DataFrame:
    """Every version of a series' attributes, valid from its first reading to the next version's.

    Attributes that return after a change start a new version. The current versions are the rows of
    the dimension and share its key.
    """
    runs = consecutive_runs(staged, SERIES_KEY, "event_time", F.struct(*ATTRIBUTES))
    return runs.select(
        C.carpark_lot_key().alias("carpark_lot_key"), "CarParkID",
        *[F.col(f"state.{name}").alias(name) for name in ATTRIBUTES[:-1]],
        "LotType", C.lot_type_description().alias("lot_type_description"),
        F.col("state.Agency").alias("Agency"),
        F.col("since").alias("valid_from"), F.col("until").alias("valid_to"),
        F.col("until").isNull().alias("is_current"),
    )


def full_periods(staged: DataFrame) -> DataFrame:
    """Periods without free lots per series; readings without a count neither end nor lengthen one.

    A period ends with the next reading that has free lots. Where none has come yet, its end and
    length are NULL.
    """
    counted = staged.where(F.col("AvailableLots").isNotNull())
    full = F.struct((F.col("AvailableLots") == 0).alias("full"))
    return consecutive_runs(counted, SERIES_KEY, "event_time", full).where("state.full").select(
        *SERIES_KEY, F.col("since").alias("full_from"), F.col("until").alias("full_until"),
        C.seconds_between("until", "since").alias("full_seconds"), F.col("rows").alias("readings"),
    )


def dimension_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history as a table in a new folder under the shared root, and read it."""
    history = dimension_history(staging_from_tables(spark, tables_dir))
    return materialize(history, "dimension_history", path=new_run_folder(spark, "dimension-history"))


def full_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_periods(staging_from_tables(spark, tables_dir))


# Reference DuckDB SQL, with one window per series.
DIMENSION_HISTORY_SQL = with_staging("""
, marked AS (
  SELECT *, {a: Area, b: Development, c: Location, d: Latitude, e: Longitude, f: Agency} AS attributes
  FROM staging
), changes AS (
  SELECT *, lag(attributes) OVER series AS former, row_number() OVER series AS place
  FROM marked WINDOW series AS (PARTITION BY CarParkID, LotType ORDER BY event_time)
), versions AS (
  SELECT *, lead(event_time) OVER (PARTITION BY CarParkID, LotType ORDER BY event_time) AS valid_to
  FROM changes WHERE place = 1 OR attributes IS DISTINCT FROM former
)
SELECT md5(concat_ws('-', coalesce(CarParkID, '_dbt_utils_surrogate_key_null_'),
                          coalesce(LotType, '_dbt_utils_surrogate_key_null_'))) AS carpark_lot_key,
       CarParkID, Area, Development, Location, Latitude, Longitude, LotType, lot_type_description,
       Agency, event_time AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM versions""")

FULL_PERIODS_SQL = with_staging("""
, counted AS (
  SELECT CarParkID, LotType, event_time, AvailableLots = 0 AS is_full,
         count(*) FILTER (AvailableLots > 0) OVER (
           PARTITION BY CarParkID, LotType ORDER BY event_time) AS free_before,
         lead(event_time) OVER (PARTITION BY CarParkID, LotType ORDER BY event_time) AS next_time
  FROM staging WHERE AvailableLots IS NOT NULL
)
SELECT CarParkID, LotType, min(event_time) AS full_from,
       arg_max({t: next_time}, event_time).t AS full_until,
       (epoch_us(full_until) - epoch_us(min(event_time))) / 1e6 AS full_seconds,
       count(*) AS readings
FROM counted WHERE is_full GROUP BY CarParkID, LotType, free_before""")
