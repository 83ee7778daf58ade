"""Merging late and corrected readings into the published fact table."""

from pyspark.sql import functions as F

from lotwatch.plans import fact_merge
from lotwatch.plans.fact_merge import merge_into_fact, read_fact
from lotwatch.plans.marts import availability_fact
from lotwatch.plans.staging import staging
from tests.rows import raw_frame, ts


def _reading(day, lots, loaded, park="1"):
    return {"timestamp": ts(f"2025-03-{day} 02:00:00"), "CarParkID": park, "LotType": "C",
            "AvailableLots": lots, "ingestion_time": ts(f"2025-03-{loaded} 12:00:00")}


def _files(spark, path):
    table = spark.read.parquet(path)
    return {(r.event_date.day, r.f) for r in
            table.select("event_date", F.col("_metadata.file_path").alias("f")).distinct().collect()}


def test_only_dates_with_changes_are_replaced_and_a_repeat_changes_nothing(spark, scratch, monkeypatch):
    first = [_reading("10", 5, "10"), _reading("11", 6, "11"), _reading("12", 7, "12")]
    second = [_reading("11", 9, "13"), _reading("13", 1, "13", park="2"), _reading("10", 4, "09")]
    old, new = raw_frame(spark, first), raw_frame(spark, second)
    fact, raw = f"{scratch}/fact", old.union(new)
    assert {r.change for r in merge_into_fact(old, old, fact, f"{scratch}/log-1").collect()} == {"insert"}
    before = _files(spark, fact)

    def stop(*_):
        raise RuntimeError("stopped")

    # A stop before the table is written leaves it as it was; the repeated merge has the whole log.
    with monkeypatch.context() as patch:
        patch.setattr(fact_merge, "publish_fact", stop)
        try:
            merge_into_fact(raw, new, fact, f"{scratch}/log-2")
        except RuntimeError:
            pass
    assert _files(spark, fact) == before

    for _ in range(2):
        log = merge_into_fact(raw, new, fact, f"{scratch}/log-2").collect()
        assert {(r.CarParkID, r.event_date.day, r.change, r.old_available_lots, r.new_available_lots) for r in log} == {
            ("1", 11, "update", 6, 9), ("2", 13, "insert", None, 1)}
        after = _files(spark, fact)
        assert {f for f in before if f[0] in (10, 12)} == {f for f in after if f[0] in (10, 12)}
    expected = availability_fact(staging(raw))
    assert sorted(read_fact(spark, fact, expected).collect()) == sorted(expected.collect())
    assert merge_into_fact(raw, new, fact, f"{scratch}/log-3").count() == 0 and _files(spark, fact) == after
