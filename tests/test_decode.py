import pytest
from pyspark.sql import functions as F

from lotwatch.functions.records import decode_json_text, usual_type
from lotwatch.schemas import ENRICHED_FIELDS
from lotwatch.sources.feed import explode_feed, feed_profile, feed_records


def _status(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    return decode_json_text(df, "t").first()["decode_status"]


@pytest.mark.parametrize(
    "text, status",
    [
        ('{"CarParkID": "1", "timestamp": "2025-03-28T23:00:00.5", "AvailableLots": 3}', "ok"),
        ("", "blank"),
        ("   \t", "blank"),
        ("{bad", "malformed"),
        ("[1]", "malformed"),
        ("<html><body>down</body></html>", "malformed"),
        ('{"test": "message", "timestamp": 1743156000.5}', "malformed"),
        ('{"CarParkID": "1", "timestamp": "2025-03-28T23:00:00", "AvailableLots": "12"}',
         "malformed"),
        ('{"CarParkID": 1, "timestamp": "2025-03-28T23:00:00"}', "malformed"),
        ('{"CarParkID": "1", "timestamp": "2025-03-28T23:00:00", "Latitude": "1.3"}',
         "malformed"),
        ('{"CarParkID": "1", "timestamp": "not a time"}', "malformed"),
        ("{}", "missing_required"),
        ('{"CarParkID": null, "timestamp": "2025-03-28T23:00:00"}', "missing_required"),
        ('{"CarParkID": "1"}', "missing_required"),
        ('{"CarParkID": "1", "timestamp": "2025-03-28T23:00:00", "Extra": [1, 2]}', "ok"),
        ('{"carparkid": "1", "timestamp": "2025-03-28T23:00:00"}', "missing_required"),
    ],
)
def test_decode_status(spark, text, status):
    assert _status(spark, text) == status


def test_decoded_values(spark):
    text = ('{"CarParkID": "A1", "Area": "", "AvailableLots": -4, "LotType": "c",'
            ' "timestamp": "2025-03-28T23:00:00.123456", "Latitude": 1, "Longitude": 103.5}')
    row = decode_json_text(spark.createDataFrame([(text,)], "t string"), "t").first()
    assert row["CarParkID"] == "A1" and row["Area"] == "" and row["AvailableLots"] == -4
    assert row["LotType"] == "c" and row["Latitude"] == 1.0 and row["Longitude"] == 103.5
    assert row["timestamp"].isoformat().startswith("2025-03-28T23:00:00.123456")


def _responses(spark, bodies):
    import datetime as dt

    at = dt.datetime(2025, 3, 28, 23, 0, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(i, 0, at, b) for i, b in enumerate(bodies)],
        "poll_id long, skip int, polled_at timestamp, body string",
    )


def test_explode_feed_empty_bodies_give_no_rows(spark):
    df = _responses(spark, ["{}", '{"value": []}', '{"value": [', "not json", '{"value": 3}'])
    assert explode_feed(df).count() == 0
    assert feed_records(df).count() == 0


def test_feed_records_stamp_and_types(spark):
    body = ('{"value": [{"CarParkID": "1", "Location": "1.29 103.85", "AvailableLots": 5,'
            ' "LotType": "C", "timestamp": "2020-01-01T00:00:00", "Unknown": true},'
            ' {"CarParkID": "2", "AvailableLots": "5"}, 7, {"Location": null}]}')
    df = _responses(spark, [body, body])
    recs = feed_records(df).orderBy("poll_id", "CarParkID").collect()
    assert len(recs) == 4
    first = recs[1]
    assert first["CarParkID"] == "1" and first["Latitude"] == 1.29
    assert first["timestamp"].year == 2025
    statuses = sorted(r["record_status"] for r in explode_feed(df).collect())
    assert statuses == ["malformed"] * 4 + ["missing_required"] * 2 + ["ok"] * 2


def test_feed_profile(spark):
    many = ",".join('{"Area": "A%d", "Agency": "X"}' % i for i in range(11))
    bodies = [
        '{"value": [{"Area": "b"}, {"Area": "a", "Agency": "X"}, {"Agency": null}, 5]}',
        '{"value": []}',
        "{}",
        '{"value": [%s]}' % many,
    ]
    rows = {r["poll_id"]: r for r in feed_profile(_responses(spark, bodies)).collect()}
    assert rows[0]["valid_body"] and rows[0]["records"] == 4
    assert rows[0]["distinct_areas"] == 3 and rows[0]["area_list"] == ["Unknown", "a", "b"]
    assert rows[0]["distinct_agencies"] == 2
    assert rows[1]["records"] == 0 and rows[1]["area_list"] == []
    assert not rows[2]["valid_body"] and rows[2]["records"] == 0
    assert rows[3]["distinct_areas"] == 11 and rows[3]["area_list"] is None


def test_one_look_at_the_type_settles_a_usual_record_and_no_other(spark):
    # Made-up records; the last three have a wrong type, an unknown field and a nested one.
    texts = ['{"CarParkID": "1", "AvailableLots": 5, "Latitude": 1.25, "Area": null}', '{"timestamp": "2025-03-10T23:30:00"}',
             '{"CarParkID": 1}', '{"CarParkID": "1", "x: STRING, Area": 2}', '{"CarParkID": {"Area": "a"}}']
    types = spark.createDataFrame([(text,) for text in texts], "t string").select(
        F.schema_of_variant(F.parse_json("t")).rlike(usual_type(ENRICHED_FIELDS)))
    assert [row[0] for row in types.collect()] == [True, True, False, False, False]


def test_times_are_read_alike_in_the_usual_form_and_in_others(spark):
    texts = ["2025-03-10T23:30:00", "2025-03-10T23:30:00.250000", "2025-03-10T23:30:00.25", "2025-02-30T00:00:00",
             "2025-03-10T24:00:00", "2025-03-10 23:30:00", "2025-03-10"]
    rows = spark.createDataFrame([(i, '{"CarParkID": "1", "timestamp": "%s"}' % t) for i, t in enumerate(texts)], "i int, t string")
    found = decode_json_text(rows, "t").orderBy("i").select("decode_status", F.unix_micros("timestamp") % 1_000_000).collect()
    assert [tuple(row) for row in found] == [("ok", 0), ("ok", 250000), ("ok", 250000)] + [("malformed", None)] * 4
