"""Runs of readings: attribute versions and full periods, across midnight and with gaps."""

import pytest

from lotwatch.plans.history import dimension_history, full_periods
from lotwatch.plans.marts import site_dimension
from lotwatch.plans.staging import staging
from lotwatch.sources.tables import read_table
from tests.rows import raw_frame, ts

READINGS = [
    ("2025-03-03 23:00:00", "Alpha", 0),
    ("2025-03-04 00:30:00", "Alpha", None),
    ("2025-03-04 01:00:00", "Alpha", -2),
    ("2025-03-06 01:00:00", "Beta", 0),
    ("2025-03-06 02:00:00", "Beta", 4),
    ("2025-03-07 02:00:00", "Alpha", 0),
]


@pytest.fixture(scope="module")
def staged(spark):
    return staging(raw_frame(spark, [
        {"timestamp": ts(at), "CarParkID": "1", "Development": name, "AvailableLots": lots, "LotType": kind}
        for at, name, lots in READINGS for kind in ("C", None)
    ]))


def test_a_name_that_returns_starts_a_new_version(staged):
    rows = dimension_history(staged).where("LotType is null").orderBy("valid_from").collect()
    assert [(r.Development, r.is_current) for r in rows] == [("Alpha", False), ("Beta", False), ("Alpha", True)]
    assert [r.valid_to for r in rows] == [rows[1].valid_from, rows[2].valid_from, None]


def test_current_versions_are_the_dimension(staged):
    dimension = site_dimension(staged)
    current = dimension_history(staged).where("is_current").select(dimension.columns)
    assert sorted(map(str, current.collect())) == sorted(map(str, dimension.collect()))


def test_full_periods_span_days_and_skip_missing_counts(staged):
    rows = full_periods(staged).where("LotType = 'C'").orderBy("full_from").collect()
    assert [(r.readings, r.full_seconds) for r in rows] == [(3, 51 * 3600.0), (1, None)]


def test_a_large_file_is_read_by_several_tasks(spark, scratch):
    rows = spark.range(0, 4_000_000, 1, 1).selectExpr("rand(1) as value")
    rows.write.option("parquet.block.size", 4 << 20).parquet(f"{scratch}/readings.parquet")
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    try:
        assert read_table(spark, scratch, "readings").rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
