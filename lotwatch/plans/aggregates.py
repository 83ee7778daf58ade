"""Headline figures for every selection that the dashboard's four filters can make."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions import columns as C
from lotwatch.plans.refresh import materialize
from lotwatch.plans.staging import staging_from_tables, with_staging
from lotwatch.session import new_run_folder

FILTERS = ["Agency", "Area", "lot_type_description", "CarParkID"]


def dashboard_aggregates(staged: DataFrame) -> DataFrame:
    """One row per selection that has readings; an open filter is NULL.

    The history is first summed up by all four filters at once. Only these few rows are combined into
    the other selections. NULL is no value to select: readings without an agency count where it is open.
    """
    lots = F.col("AvailableLots")
    sums = staged.groupBy("Agency", C.default_area("Area").alias("Area"), "lot_type_description", "CarParkID").agg(
        F.max("event_time").alias("last_update"), F.count(F.lit(1)).alias("data_points"),
        F.sum(lots).alias("lots"), F.count(lots).alias("with_lots"),
    )
    selected = sums.cube(*FILTERS).agg(
        F.max("last_update").alias("last_update"), F.count_distinct("CarParkID").alias("num_carparks"),
        F.sum("data_points").alias("data_points"), F.try_divide(F.sum("lots"), F.sum("with_lots")).alias("avg_available_lots"),
        *[F.grouping(name).alias(f"{name} open") for name in FILTERS],
    )
    for name in FILTERS:
        selected = selected.where(F.col(name).isNotNull() | (F.col(f"{name} open") == 1))
    return selected.select(*FILTERS, "last_update", "num_carparks", "data_points", "avg_available_lots")


def dashboard_aggregates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the figures as a table that the dashboard reads instead of the history."""
    figures = dashboard_aggregates(staging_from_tables(spark, tables_dir))
    return materialize(figures, "dashboard_aggregates", path=new_run_folder(spark, "dashboard-aggregates"))


DASHBOARD_AGGREGATES_SQL = with_staging("""
, readings AS (SELECT * REPLACE (coalesce(Area, 'Not Specified') AS Area) FROM staging),
open AS (SELECT a, r, l, c FROM (VALUES (true), (false)) x(a), (VALUES (true), (false)) y(r),
                                (VALUES (true), (false)) z(l), (VALUES (true), (false)) w(c))
SELECT CASE WHEN NOT a THEN Agency END AS Agency, CASE WHEN NOT r THEN Area END AS Area,
       CASE WHEN NOT l THEN lot_type_description END AS lot_type_description,
       CASE WHEN NOT c THEN CarParkID END AS CarParkID,
       max(event_time) AS last_update, count(DISTINCT readings.CarParkID) AS num_carparks,
       count(*) AS data_points, avg(AvailableLots) AS avg_available_lots
FROM readings, open WHERE a OR Agency IS NOT NULL
GROUP BY a, r, l, c, 1, 2, 3, 4""")
