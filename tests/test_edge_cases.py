"""Edge cases of ranking and gap detection, and the bucketed gap check against brute force."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F
from lotwatch.plans.quality import check_completeness
from lotwatch.plans.staging import staging
from tests.rows import raw_frame, ts


def _readings(car_park, lot_types, lots, count, start="2025-03-03 01:00:00"):
    base = ts(start)
    rows = []
    for lt in lot_types:
        for i in range(count):
            rows.append({"timestamp": base + dt.timedelta(days=i), "CarParkID": car_park,
                         "Area": "A", "Development": f"Site {car_park}",
                         "AvailableLots": lots, "LotType": lt})
    return rows


def test_completeness_limit_is_exclusive(spark):
    base = ts("2025-03-03 00:00:00")
    offsets = [0, 450, 900.000001, 2000]
    rows = [{"timestamp": base + dt.timedelta(seconds=s), "CarParkID": "1",
             "AvailableLots": 1, "LotType": "C"} for s in offsets]
    gaps = check_completeness(staging(raw_frame(spark, rows))).orderBy("gap_start").collect()
    assert [round(g["gap_seconds"], 6) for g in gaps] == [450.000001, 1099.999999]


def test_bucketed_gaps_equal_brute_force(spark, small_dir):
    from lotwatch.plans.staging import staging_from_tables

    staged = staging_from_tables(spark, small_dir)
    w = Window.partitionBy("CarParkID", "LotType").orderBy("event_time")
    brute = (
        staged.select("CarParkID", "LotType", F.lag("event_time").over(w).alias("gap_start"),
                      F.col("event_time").alias("gap_end"))
        .filter(F.col("gap_start").isNotNull())
        .withColumn("gap_seconds",
                    (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / 1e6)
        .filter(F.col("gap_seconds") > 450)
    )
    for bucket in ("minute", "hour", "day"):
        got = check_completeness(staged, bucket=bucket)
        assert got.exceptAll(brute).count() == 0
        assert brute.exceptAll(got).count() == 0
