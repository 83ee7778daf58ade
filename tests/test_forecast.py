"""The seasonal forecast beats a per-series mean on a held-out final week."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lotwatch.operators.latest import SERIES_KEY
from lotwatch.plans.analytics import forecast
from lotwatch.plans.staging import staging_from_tables

CUTOFF = dt.datetime(2025, 3, 24, tzinfo=dt.timezone.utc)


def test_forecast_beats_series_mean_on_held_out_week(spark, data_root):
    staged = staging_from_tables(spark, os.path.join(data_root, "sf0.01"))
    train = staged.filter(F.col("event_time") < F.lit(CUTOFF))
    held = (
        staged.filter((F.col("event_time") >= F.lit(CUTOFF)) & F.col("AvailableLots").isNotNull())
        .select(F.monotonically_increasing_id().alias("request_id"), "CarParkID", "LotType",
                F.col("event_time").alias("target_time"),
                F.col("AvailableLots").alias("actual"))
        .cache()
    )
    requests = held.select("request_id", "CarParkID", "target_time",
                           F.col("target_time").alias("requested_at"))
    predicted = forecast(requests, train).join(
        held.select("request_id", "LotType", "actual"), ["request_id", "LotType"]
    )
    means = train.groupBy(*SERIES_KEY).agg(F.avg("AvailableLots").alias("series_mean"))
    scored = predicted.join(means, SERIES_KEY).filter(
        F.col("forecast_available_lots").isNotNull()
    )
    row = scored.agg(
        F.avg(F.abs(F.col("forecast_available_lots") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("series_mean") - F.col("actual"))).alias("baseline"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert row["n"] > 1000
    assert row["model"] < row["baseline"]


def test_forecast_answers_unknown_and_timeless_requests_with_nulls(spark, data_root):
    staged = staging_from_tables(spark, os.path.join(data_root, "sf0.001"))
    at = dt.datetime(2025, 4, 2, 8, 0, tzinfo=dt.timezone.utc)
    requests = spark.createDataFrame(
        [(1, "no-such-car-park", at, at), (2, None, at, at), (3, "1", None, at)],
        "request_id long, CarParkID string, target_time timestamp, requested_at timestamp",
    )
    rows = forecast(requests, staged).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["request_id"], []).append(r)
    assert sorted(by_id) == [1, 2, 3]
    assert all(r["forecast_available_lots"] is None for r in rows)


def test_backtest_reports_errors_per_series(spark, data_root):
    from lotwatch.plans.analytics import forecast_backtest

    staged = staging_from_tables(spark, os.path.join(data_root, "sf0.01"))
    rows = forecast_backtest(staged).collect()
    assert rows and all(r["held_out_readings"] > 0 for r in rows)
    scored = [r for r in rows if r["forecast_mae"] is not None and r["baseline_mae"] is not None]
    total = sum(r["held_out_readings"] for r in scored)
    model = sum(r["forecast_mae"] * r["held_out_readings"] for r in scored) / total
    baseline = sum(r["baseline_mae"] * r["held_out_readings"] for r in scored) / total
    assert model < baseline
