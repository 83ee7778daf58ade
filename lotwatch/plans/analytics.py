"""Analyses for large histories: sketches, anomalies and a learned forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions import columns as C
from lotwatch.operators.latest import SERIES_KEY
from lotwatch.plans.reports import with_default_area
from lotwatch.plans.staging import staging_from_tables, with_staging
from lotwatch.sources.tables import read_table

QUANTILES = [0.1, 0.5, 0.9]


def approx_carparks_per_area_day(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct reporting car parks per local date and area, estimated by HyperLogLog++.

    The sketch is merged map-side, so its cost does not grow with the number of distinct car
    parks. ``rsd=0.01`` keeps every estimate well within 5%; small counts are exact.
    """
    return (
        with_default_area(staged)
        .groupBy("event_date", "Area")
        .agg(
            F.approx_count_distinct("CarParkID", rsd).alias("approx_carparks"),
            F.count(F.lit(1)).alias("data_points"),
        )
    )


def hourly_availability_quantiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of free lots per series and local hour.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a busy car park's
    groups are summarised map-side; rank error is at most ``n / accuracy``.
    """
    keys = [*SERIES_KEY, "hour_of_day"]
    q = F.percentile_approx("AvailableLots", QUANTILES, accuracy)
    out = staged.groupBy(*keys).agg(
        F.count("AvailableLots").alias("n_values"), q.alias("_q")
    )
    return out.select(
        *keys,
        "n_values",
        *[F.get(F.col("_q"), i).cast("bigint").alias(f"p{int(p * 100)}")
          for i, p in enumerate(QUANTILES)],
    )


def series_hour_profile(staged: DataFrame) -> DataFrame:
    """Mean and sample deviation of non-NULL free lots per series and local hour."""
    return staged.groupBy(*SERIES_KEY, "hour_of_day").agg(
        F.avg("AvailableLots").alias("profile_mean"),
        F.stddev_samp("AvailableLots").alias("profile_std"),
    )


def anomalous_readings(staged: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` deviations from their series' usual value at that hour.

    The profile is one row per series and hour, joined back with NULL lot types matching each
    other. Adaptive execution broadcasts it when measured small, else splits the busy car
    park's partitions of the readings side.
    """
    profile = series_hour_profile(staged).select(
        F.col("CarParkID").alias("_cp"), F.col("LotType").alias("_lt"),
        F.col("hour_of_day").alias("_hour"), "profile_mean", "profile_std",
    )
    readings = staged.filter(F.col("AvailableLots").isNotNull()).select(
        "event_id", "CarParkID", "LotType", "event_time", "hour_of_day", "AvailableLots"
    )
    joined = readings.join(
        profile,
        (readings["CarParkID"] == profile["_cp"])
        & readings["LotType"].eqNullSafe(profile["_lt"])
        & (readings["hour_of_day"] == profile["_hour"]),
        "inner",
    )
    z = (F.col("AvailableLots") - F.col("profile_mean")) / F.col("profile_std")
    return (
        joined.filter(
            F.col("profile_std").isNotNull() & (F.col("profile_std") > 0)
            & (F.abs(F.col("AvailableLots") - F.col("profile_mean"))
               > threshold * F.col("profile_std"))
        )
        .select(
            "event_id", "CarParkID", "LotType", "event_time", "hour_of_day", "AvailableLots",
            "profile_mean", "profile_std", z.alias("z_score"),
        )
    )


FORECAST_COLUMNS = [
    "request_id",
    "CarParkID",
    "LotType",
    "target_time",
    "hour_of_day",
    "day_of_week",
    "forecast_available_lots",
    "forecast_std",
    "basis_points",
]


def fit_forecast_model(staged: DataFrame) -> DataFrame:
    """Learn a seasonal profile per series: weekday-and-hour, hour and overall levels.

    The model is three grouped aggregates over the history, each one row per series and
    season, so fitting is a single distributed pass and the model is small next to the data.
    """
    obs = staged.filter(F.col("AvailableLots").isNotNull()).select(
        *SERIES_KEY, "day_of_week", "hour_of_day", F.col("AvailableLots").cast("double").alias("y")
    )
    week_hour = obs.groupBy(*SERIES_KEY, "day_of_week", "hour_of_day").agg(
        F.avg("y").alias("wh_mean"), F.count(F.lit(1)).alias("wh_n")
    )
    hour = obs.groupBy(*SERIES_KEY, "hour_of_day").agg(
        F.avg("y").alias("h_mean"), F.count(F.lit(1)).alias("h_n"),
        F.stddev_samp("y").alias("h_std"),
    )
    level = obs.groupBy(*SERIES_KEY).agg(
        F.avg("y").alias("s_mean"), F.count(F.lit(1)).alias("s_n"),
        F.stddev_samp("y").alias("s_std"),
    )
    return level, hour, week_hour


def _join_series(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on keys where NULL equals NULL, as readings without a lot type are a series too."""
    other = right.withColumnsRenamed({key: f"{key} of series" for key in keys})
    same = F.lit(True)
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"{key} of series"))
    return left.join(other, same, how).drop(*[f"{key} of series" for key in keys])


def forecast(
    requests: DataFrame, staged: DataFrame, prior_strength: float = 4.0
) -> DataFrame:
    """Forecast free lots for each request at its target instant, one row per lot type.

    The estimate shrinks the weekday-and-hour mean towards the hour mean, and that towards the
    series mean, with weights n / (n + prior_strength): well-sampled seasons speak for
    themselves, sparse ones borrow from coarser levels. Requests for unknown car parks, or with
    no target time, get one row with NULL forecasts.
    """
    level, hour, week_hour = fit_forecast_model(staged)
    asked = requests.select(
        "request_id", "CarParkID", "target_time",
        C.local_hour("target_time").alias("hour_of_day"),
        C.local_day_of_week("target_time").alias("day_of_week"),
    )
    with_series = asked.join(level, "CarParkID", "left")
    with_hour = _join_series(with_series, hour, [*SERIES_KEY, "hour_of_day"])
    joined = _join_series(with_hour, week_hour, [*SERIES_KEY, "day_of_week", "hour_of_day"])
    k = F.lit(prior_strength)
    h_n = F.coalesce(F.col("h_n"), F.lit(0))
    wh_n = F.coalesce(F.col("wh_n"), F.lit(0))
    hour_est = (h_n * F.coalesce(F.col("h_mean"), F.lit(0.0)) + k * F.col("s_mean")) / (h_n + k)
    est = (wh_n * F.coalesce(F.col("wh_mean"), F.lit(0.0)) + k * hour_est) / (wh_n + k)
    known = F.col("target_time").isNotNull() & F.col("s_mean").isNotNull()
    return joined.select(
        "request_id", "CarParkID", "LotType", "target_time", "hour_of_day", "day_of_week",
        F.when(known, est).alias("forecast_available_lots"),
        F.when(known, F.coalesce(F.col("h_std"), F.col("s_std"))).alias("forecast_std"),
        F.when(known, wh_n).cast("bigint").alias("basis_points"),
    )


def forecast_backtest(staged: DataFrame, holdout_days: int = 7) -> DataFrame:
    """Held-out error of the forecast per car park and lot type.

    The last ``holdout_days`` of the history (up to its newest reading) are held out; the model
    is fitted on the readings before, and every held-out reading with a value is forecast at its
    own instant. Per series: held-out readings, mean absolute error of the forecast, and of the
    series' training mean as a baseline.
    """
    newest = staged.select(F.max("event_time")).scalar()
    cutoff = newest - F.make_interval(days=F.lit(holdout_days))
    train = staged.filter(F.col("event_time") < cutoff)
    held = staged.filter((F.col("event_time") >= cutoff) & F.col("AvailableLots").isNotNull())
    requests = held.select(
        F.col("event_id").alias("request_id"), "CarParkID",
        F.col("event_time").alias("target_time"),
    )
    actual = held.select(
        F.col("event_id").alias("request_id"), "LotType",
        F.col("AvailableLots").cast("double").alias("actual"),
    )
    predicted = _join_series(forecast(requests, train), actual, ["request_id", "LotType"], "inner")
    level = train.groupBy(*SERIES_KEY).agg(F.avg("AvailableLots").alias("series_mean"))
    scored = _join_series(predicted, level, [*SERIES_KEY])
    return scored.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("held_out_readings"),
        F.avg(F.abs(F.col("forecast_available_lots") - F.col("actual"))).alias("forecast_mae"),
        F.avg(F.abs(F.col("series_mean") - F.col("actual"))).alias("baseline_mae"),
    )


def approx_carparks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_carparks_per_area_day(staging_from_tables(spark, tables_dir))


def hourly_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_availability_quantiles(staging_from_tables(spark, tables_dir))


def anomalous_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalous_readings(staging_from_tables(spark, tables_dir))


def availability_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast(
        read_table(spark, tables_dir, "forecast_requests"), staging_from_tables(spark, tables_dir)
    )


# Reference DuckDB SQL of the exactly stated analysis.
ANOMALOUS_READINGS_SQL = with_staging("""
, profile AS (
  SELECT CarParkID, LotType, hour_of_day, avg(AvailableLots) AS profile_mean,
         stddev_samp(AvailableLots) AS profile_std
  FROM staging GROUP BY CarParkID, LotType, hour_of_day)
SELECT s.event_id, s.CarParkID, s.LotType, s.event_time, s.hour_of_day, s.AvailableLots,
       p.profile_mean, p.profile_std, (s.AvailableLots - p.profile_mean) / p.profile_std AS z_score
FROM staging s JOIN profile p ON s.CarParkID = p.CarParkID
  AND s.LotType IS NOT DISTINCT FROM p.LotType AND s.hour_of_day = p.hour_of_day
WHERE s.AvailableLots IS NOT NULL AND p.profile_std IS NOT NULL AND p.profile_std > 0
  AND abs(s.AvailableLots - p.profile_mean) > 3 * p.profile_std""")


def forecast_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_backtest(staging_from_tables(spark, tables_dir))
