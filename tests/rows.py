"""Small hand-made raw tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lotwatch.schemas import RAW_SCHEMA


def ts(text: str) -> dt.datetime:
    """A UTC instant from ``YYYY-MM-DD HH:MM:SS[.ffffff]``."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def raw_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw rows from dicts; audit times default to the reading time plus two minutes."""
    full = []
    for r in rows:
        t = r["timestamp"]
        full.append(
            (
                t,
                r.get("CarParkID"),
                r.get("Area"),
                r.get("Development"),
                r.get("Location", "1.3 103.8"),
                r.get("Latitude", 1.3),
                r.get("Longitude", 103.8),
                r.get("AvailableLots"),
                r.get("LotType"),
                r.get("Agency", "CPA"),
                r.get("ingestion_time", t + dt.timedelta(minutes=2)),
                r.get("processing_time", t),
            )
        )
    schema = RAW_SCHEMA
    nullable = schema.__class__([f.__class__(f.name, f.dataType, True) for f in schema.fields])
    return spark.createDataFrame(full, nullable)


def golden_raw(spark: SparkSession) -> DataFrame:
    """The worked example of the staging rules: copies, corrections, clamps and NULLs."""
    def row(t, cp, area, dev, lots, lt, ingest_after=2):
        stamp = ts(t)
        return {
            "timestamp": stamp, "CarParkID": cp, "Area": area, "Development": dev,
            "AvailableLots": lots, "LotType": lt,
            "ingestion_time": stamp + dt.timedelta(minutes=ingest_after),
            "processing_time": stamp,
        }

    return raw_frame(spark, [
        row("2025-03-28 15:00:00", "1", "North", "Alpha", 10, "C"),
        row("2025-03-28 23:00:00", "1", "North", "Alpha", 20, "C"),
        row("2025-03-28 23:00:00", "1", "North", "Alpha", 20, "C"),
        row("2025-03-29 01:59:59", "1", "North", "Alpha", -3, "Y"),
        row("2025-03-29 02:00:00", "1", "North", "Alpha", 4, "M"),
        row("2025-03-29 09:00:00", "2", None, "Beta", None, "C"),
        row("2025-03-29 09:05:00", "2", None, "Beta II", 8, "C"),
        row("2025-03-29 14:59:00", "3", "", "Gamma", 6, None),
        row("2025-03-29 14:59:00", None, "North", "Lost", 9, "C"),
        row("2025-03-28 22:00:00", "4", "North", "Delta", 7, "C"),
        row("2025-03-28 22:00:00", "4", "North", "Delta", 5, "C", ingest_after=9),
    ])
