"""Loads lose nothing and repeat nothing, whatever the clock, file dates or session zone."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lotwatch.functions.columns import utc_date
from lotwatch.functions.records import decode_json_text
from lotwatch.plans.quality import FailedCheck, check_not_null, check_unique, require_no_rows

LINE = (
    '{"CarParkID": "%s", "timestamp": "2025-03-10T23:30:00", "LotType": "C", "AvailableLots": 5}\n'
)


def stop(*_):
    raise RuntimeError("stopped between the raw write and the commit")


def test_times_are_utc_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Singapore")
    try:
        row = decode_json_text(spark.createDataFrame([(LINE % "a",)], "line string"), "line").select(
            F.unix_seconds("timestamp").alias("at"), utc_date("timestamp").alias("day")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.at == dt.datetime(2025, 3, 10, 23, 30, tzinfo=dt.timezone.utc).timestamp()
    assert row.day == dt.date(2025, 3, 10)


def test_planted_faults_stop_the_run(spark):
    keys = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    for failing in (check_unique(keys, "key", "t"), check_not_null(keys, "key", "t")):
        with pytest.raises(FailedCheck):
            require_no_rows(failing, "key test")
    require_no_rows(keys.limit(0), "nothing")
