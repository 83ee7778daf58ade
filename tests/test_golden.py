"""The worked example: copies, corrections, clamps, renames and NULLs through every model."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotwatch.plans.marts import site_dimension
from lotwatch.plans.staging import staging
from tests.rows import golden_raw


@pytest.fixture(scope="module")
def staged(spark):
    return staging(golden_raw(spark)).cache()


def test_staging_rows(staged):
    rows = {
        (r["CarParkID"], r["LotType"], r["event_time"].strftime("%m-%d %H:%M:%S")): r
        for r in staged.collect()
    }
    assert len(rows) == 8
    expect = {
        ("1", "C", "03-28 15:00:00"): (dt.date(2025, 3, 28), 23, "Nighttime", 10),
        ("1", "C", "03-28 23:00:00"): (dt.date(2025, 3, 29), 7, "Morning Peak", 20),
        ("1", "Y", "03-29 01:59:59"): (dt.date(2025, 3, 29), 9, "Morning Peak", 0),
        ("1", "M", "03-29 02:00:00"): (dt.date(2025, 3, 29), 10, "Daytime", 4),
        ("2", "C", "03-29 09:00:00"): (dt.date(2025, 3, 29), 17, "Evening Peak", None),
        ("2", "C", "03-29 09:05:00"): (dt.date(2025, 3, 29), 17, "Evening Peak", 8),
        ("3", None, "03-29 14:59:00"): (dt.date(2025, 3, 29), 22, "Daytime", 6),
        ("4", "C", "03-28 22:00:00"): (dt.date(2025, 3, 29), 6, "Daytime", 5),
    }
    for key, (date, hour, category, lots) in expect.items():
        r = rows[key]
        assert (r["event_date"], r["hour_of_day"], r["time_category"], r["AvailableLots"]) == (
            date, hour, category, lots)
    mean = staged.agg(F.avg("AvailableLots")).first()[0]
    assert mean == pytest.approx(53 / 7)


def test_dimension_keeps_newest_name(staged):
    dim = site_dimension(staged)
    assert dim.count() == 6
    assert dim.filter(F.col("CarParkID") == "2").first()["Development"] == "Beta II"


def test_staging_ignores_order_and_repeats(spark, staged):
    raw = golden_raw(spark)
    again = staging(raw.unionByName(raw).orderBy(F.rand(7)))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, staged.collect()))
