import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotwatch.functions import columns as C
from tests.rows import ts


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1.29 103.85", (1.29, 103.85)),
        ("\t1.29  103.85 ", (1.29, 103.85)),
        (" 1.29\t103.85\t", (1.29, 103.85)),
        ("-1.2e3 +.5", (-1200.0, 0.5)),
        ("", (None, None)),
        ("1.29", (None, None)),
        ("1 2 3", (None, None)),
        ("1.29,103.85", (None, None)),
        ("1.29 x", (None, None)),
        ("1.5d 2", (None, None)),
        ("nan 2", (None, None)),
        ("inf 2", (None, None)),
        ("1e999 2", (None, None)),
        (None, (None, None)),
    ],
)
def test_location_coordinates(spark, text, expected):
    lat, lon = C.location_coordinates("Location")
    row = spark.createDataFrame([(text,)], "Location string").select(lat, lon).first()
    assert tuple(row) == expected


@pytest.mark.parametrize(
    "car_park, lot_type, expected",
    [
        ("1", "C", "6f7233d0e6e75f2e655b69be369a78b8"),
        ("1", None, "9902a3dc3ffe71035ef18229afae9987"),
    ],
)
def test_carpark_lot_key(spark, car_park, lot_type, expected):
    df = spark.createDataFrame([(car_park, lot_type)], "CarParkID string, LotType string")
    assert df.select(C.carpark_lot_key()).first()[0] == expected


def test_event_key_and_timestamp_text(spark):
    df = spark.createDataFrame(
        [("1", ts("2025-03-28 23:00:00"), "C"),
         ("1", ts("2025-03-28 23:00:00.100000"), "C"),
         ("1", ts("2025-03-28 23:00:00.123400"), "C"),
         ("1", ts("2025-03-28 23:00:00.123456"), "C")],
        "CarParkID string, timestamp timestamp, LotType string",
    )
    rows = df.select(C.event_key().alias("k"), C.timestamp_key_text("timestamp").alias("t")).collect()
    assert rows[0]["k"] == "482644567daaeb5369c8715525c48679"
    assert [r["t"] for r in rows] == [
        "2025-03-28 23:00:00+00",
        "2025-03-28 23:00:00.100+00",
        "2025-03-28 23:00:00.123400+00",
        "2025-03-28 23:00:00.123456+00",
    ]


def test_lot_type_description(spark):
    codes = ["C", "H", "M", "Y", "c", "X", "", None]
    df = spark.createDataFrame([(c,) for c in codes], "LotType string")
    got = [r[0] for r in df.select(C.lot_type_description()).collect()]
    assert got == ["Car", "Heavy Vehicle", "Motorcycle", "Motorcycle",
                   "Unknown", "Unknown", "Unknown", "Unknown"]


def test_local_calendar_crosses_midnight(spark):
    df = spark.createDataFrame([(ts("2025-03-29 16:00:00"),)], "timestamp timestamp")
    row = df.select(C.local_date(), C.local_hour(), C.local_day_of_week()).first()
    assert tuple(row) == (dt.date(2025, 3, 30), 0, 1)


def test_time_category(spark):
    hours = [5, 6, 7, 9, 10, 16, 17, 19, 20, 22, 23]
    df = spark.createDataFrame([(h,) for h in hours], "hour_of_day long")
    got = [r[0] for r in df.select(C.time_category()).collect()]
    assert got == ["Nighttime", "Daytime", "Morning Peak", "Morning Peak", "Daytime",
                   "Daytime", "Evening Peak", "Evening Peak", "Daytime", "Daytime", "Nighttime"]


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(-3,), (None,), (0,), (7,)], "AvailableLots long")
    assert [r[0] for r in df.select(C.clamp_lots()).collect()] == [0, None, 0, 7]


def test_json_record_keeps_nulls_and_microseconds(spark):
    df = spark.createDataFrame(
        [("1", None, ts("2025-03-28 23:00:00.000001"))],
        "CarParkID string, Area string, timestamp timestamp",
    )
    text = df.select(C.json_record("CarParkID", "Area", "timestamp")).first()[0]
    assert text == '{"CarParkID":"1","Area":null,"timestamp":"2025-03-28T23:00:00.000001"}'


def test_seconds_between_keeps_microseconds(spark):
    df = spark.createDataFrame(
        [(ts("2025-03-28 23:00:00"), ts("2025-03-28 23:07:30.250001"))],
        "a timestamp, b timestamp",
    )
    assert df.select(C.seconds_between("b", "a")).first()[0] == pytest.approx(450.250001)
    assert df.select(F.lit(1)).count() == 1
