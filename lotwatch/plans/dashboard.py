"""Dashboard queries: headline figures, charts, the map layer and lookups.

Every average here is over observations, never an average of averages, and the optional
selection of agency, area, lot type and car park is applied first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions import columns as C
from lotwatch.plans.marts import availability_fact, latest_availability
from lotwatch.plans.reports import SITE_HOUR_PROFILE_CTE, site_hour_profile, with_default_area
from lotwatch.plans.staging import STAGING_COLUMNS, staging_from_tables, with_staging
from lotwatch.sources.tables import read_table

# The selection the dashboard opens with.
DEFAULT_SELECTION = {
    "agency": ["CPA"],
    "area": ["Northgate", "Not Specified"],
    "lot_type": ["Car", "Motorcycle"],
}

HOURS = list(range(24))


def dashboard_filter(
    staged: DataFrame,
    agency: Sequence[str] | None = None,
    area: Sequence[str] | None = None,
    lot_type: Sequence[str] | None = None,
    carpark: Sequence[str] | None = None,
) -> DataFrame:
    """Staging rows (Area defaulted) matching every given selection; NULL matches nothing."""
    df = with_default_area(staged)
    for column, values in (
        ("Agency", agency),
        ("Area", area),
        ("lot_type_description", lot_type),
        ("CarParkID", carpark),
    ):
        if values is not None:
            df = df.filter(F.col(column).isin(list(values)))
    return df.select(*STAGING_COLUMNS)


def kpi_cards(staged: DataFrame) -> DataFrame:
    """One row: last update, distinct car parks, data points and mean free lots."""
    return staged.agg(
        F.max("event_time").alias("last_update"),
        F.count_distinct("CarParkID").alias("num_carparks"),
        F.count(F.lit(1)).alias("data_points"),
        F.avg("AvailableLots").alias("avg_available_lots"),
    )


def availability_map(staged: DataFrame) -> DataFrame:
    """Coordinates and current free lots per car park and lot type, where located."""
    latest = latest_availability(staged)
    return latest.filter(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()).select(
        "CarParkID",
        "Development",
        "Latitude",
        "Longitude",
        "LotType",
        "lot_type_description",
        F.col("AvailableLots").alias("current_available_lots"),
        "event_time",
    )


def _mean_and_count(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.avg("AvailableLots").alias("avg_available_lots"),
        F.count(F.lit(1)).alias("data_points"),
    )


def availability_by_area(staged: DataFrame) -> DataFrame:
    return _mean_and_count(with_default_area(staged), "Area")


def daily_cycle(staged: DataFrame) -> DataFrame:
    return _mean_and_count(staged, "hour_of_day")


def availability_by_category(staged: DataFrame) -> DataFrame:
    return _mean_and_count(staged, "time_category")


def area_hour_heatmap(staged: DataFrame) -> DataFrame:
    """Areas as rows and local hours h00-h23 as columns, mean free lots in the cells."""
    pivoted = (
        with_default_area(staged)
        .groupBy("Area")
        .pivot("hour_of_day", HOURS)
        .agg(F.avg("AvailableLots"))
    )
    return pivoted.select(
        "Area", *[F.col(str(h)).cast("double").alias(f"h{h:02d}") for h in HOURS]
    )


def most_crowded(staged: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` car-park names with the lowest mean free lots; ties break by name."""
    return (
        _mean_and_count(staged.filter(F.col("Development").isNotNull()), "Development")
        .filter(F.col("avg_available_lots").isNotNull())
        .orderBy("avg_available_lots", "Development")
        .limit(n)
    )


def expected_availability(requests: DataFrame, fact: DataFrame) -> DataFrame:
    """Answer each request with the historical profile of its car park at that local hour."""
    profile = site_hour_profile(fact).select(
        F.col("CarParkID").alias("_cp"),
        F.col("hour_of_day").alias("_hour"),
        F.col("avg_available_lots").alias("expected_available_lots"),
        "std_dev_available_lots",
        "data_points",
    )
    asked = requests.select(
        "request_id", "CarParkID", "target_time",
        C.local_hour("target_time").alias("hour_of_day"),
    )
    joined = asked.join(
        profile,
        (asked["CarParkID"] == profile["_cp"]) & (asked["hour_of_day"] == profile["_hour"]),
        "left",
    )
    return joined.select(
        "request_id", "CarParkID", "target_time", "hour_of_day",
        "expected_available_lots", "std_dev_available_lots", "data_points",
    )


def current_vs_typical(staged: DataFrame) -> DataFrame:
    """Each current reading next to its car park's historical mean at the same local hour."""
    latest = latest_availability(staged).select(
        "CarParkID", "LotType", "event_time", "hour_of_day", "AvailableLots"
    )
    profile = site_hour_profile(availability_fact(staged)).select(
        F.col("CarParkID").alias("_cp"),
        F.col("hour_of_day").alias("_hour"),
        F.col("avg_available_lots").alias("typical_available_lots"),
        "std_dev_available_lots",
        "data_points",
    )
    joined = latest.join(
        profile,
        (latest["CarParkID"] == profile["_cp"]) & (latest["hour_of_day"] == profile["_hour"]),
        "left",
    )
    deviation = F.col("AvailableLots") - F.col("typical_available_lots")
    std = F.col("std_dev_available_lots")
    return joined.select(
        "CarParkID", "LotType", "event_time", "hour_of_day", "AvailableLots",
        "typical_available_lots", "std_dev_available_lots", "data_points",
        deviation.alias("deviation"),
        F.when(std.isNotNull() & (std != 0), deviation / std).alias("z_score"),
    )


def dashboard_selection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard_filter(staging_from_tables(spark, tables_dir), **DEFAULT_SELECTION)


def kpi_cards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_cards(staging_from_tables(spark, tables_dir))


def filtered_kpi_cards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = staging_from_tables(spark, tables_dir)
    return kpi_cards(dashboard_filter(staged, **DEFAULT_SELECTION))


def availability_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return availability_map(staging_from_tables(spark, tables_dir))


def availability_by_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return availability_by_area(staging_from_tables(spark, tables_dir))


def daily_cycle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_cycle(staging_from_tables(spark, tables_dir))


def availability_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return availability_by_category(staging_from_tables(spark, tables_dir))


def area_hour_heatmap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_hour_heatmap(staging_from_tables(spark, tables_dir))


def most_crowded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_crowded(staging_from_tables(spark, tables_dir))


def expected_availability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = availability_fact(staging_from_tables(spark, tables_dir))
    return expected_availability(read_table(spark, tables_dir, "forecast_requests"), fact)


def current_vs_typical_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_vs_typical(staging_from_tables(spark, tables_dir))



# Reference DuckDB SQL of the dashboard queries, built on the reference staging statement.
_SELECTION_CTE = """, selected AS (
  SELECT * REPLACE (coalesce(Area, 'Not Specified') AS Area) FROM staging
  WHERE Agency IN ('CPA') AND coalesce(Area, 'Not Specified') IN ('Northgate', 'Not Specified')
    AND lot_type_description IN ('Car', 'Motorcycle'))"""

_KPI_SELECT = """SELECT max(event_time) AS last_update, count(DISTINCT CarParkID) AS num_carparks,
       count(*) AS data_points, avg(AvailableLots) AS avg_available_lots FROM {source}"""

_LATEST_CTE = """, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY CarParkID, LotType ORDER BY event_time DESC) AS rn
    FROM staging) WHERE rn = 1)"""

DASHBOARD_SELECTION_SQL = with_staging(_SELECTION_CTE + " SELECT * FROM selected")

KPI_CARDS_SQL = with_staging(_KPI_SELECT.format(source="staging"))

FILTERED_KPI_CARDS_SQL = with_staging(_SELECTION_CTE + " " + _KPI_SELECT.format(source="selected"))

AVAILABILITY_MAP_SQL = with_staging(_LATEST_CTE + """
SELECT CarParkID, Development, Latitude, Longitude, LotType, lot_type_description,
       AvailableLots AS current_available_lots, event_time
FROM latest WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL""")

AVAILABILITY_BY_AREA_SQL = with_staging("""
SELECT coalesce(Area, 'Not Specified') AS Area, avg(AvailableLots) AS avg_available_lots,
       count(*) AS data_points
FROM staging GROUP BY 1""")

DAILY_CYCLE_SQL = with_staging("""
SELECT hour_of_day, avg(AvailableLots) AS avg_available_lots, count(*) AS data_points
FROM staging GROUP BY 1""")

AVAILABILITY_BY_CATEGORY_SQL = with_staging("""
SELECT time_category, avg(AvailableLots) AS avg_available_lots, count(*) AS data_points
FROM staging GROUP BY 1""")

AREA_HOUR_HEATMAP_SQL = with_staging(
    "SELECT coalesce(Area, 'Not Specified') AS Area, "
    + ", ".join(
        f"avg(AvailableLots) FILTER (WHERE hour_of_day = {h}) AS h{h:02d}" for h in HOURS
    )
    + " FROM staging GROUP BY 1"
)

MOST_CROWDED_SQL = with_staging("""
SELECT Development, avg(AvailableLots) AS avg_available_lots, count(*) AS data_points
FROM staging WHERE Development IS NOT NULL
GROUP BY Development HAVING avg(AvailableLots) IS NOT NULL
ORDER BY avg_available_lots, Development LIMIT 10""")

EXPECTED_AVAILABILITY_SQL = with_staging(SITE_HOUR_PROFILE_CTE + """
, asked AS (
  SELECT request_id, CarParkID, target_time,
         CAST(hour(timezone('UTC', target_time) + INTERVAL 8 HOUR) AS BIGINT) AS hour_of_day
  FROM forecast_requests)
SELECT a.request_id, a.CarParkID, a.target_time, a.hour_of_day,
       p.avg_available_lots AS expected_available_lots, p.std_dev_available_lots, p.data_points
FROM asked a LEFT JOIN profile p ON a.CarParkID = p.CarParkID AND a.hour_of_day = p.hour_of_day""")

CURRENT_VS_TYPICAL_SQL = with_staging(SITE_HOUR_PROFILE_CTE + _LATEST_CTE + """
SELECT l.CarParkID, l.LotType, l.event_time, l.hour_of_day, l.AvailableLots,
       p.avg_available_lots AS typical_available_lots, p.std_dev_available_lots, p.data_points,
       l.AvailableLots - p.avg_available_lots AS deviation,
       CASE WHEN p.std_dev_available_lots IS NOT NULL AND p.std_dev_available_lots <> 0
            THEN (l.AvailableLots - p.avg_available_lots) / p.std_dev_available_lots END AS z_score
FROM latest l LEFT JOIN profile p ON l.CarParkID = p.CarParkID AND l.hour_of_day = p.hour_of_day""")
