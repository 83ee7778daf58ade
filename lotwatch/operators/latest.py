"""Keeping one row per key: the newest, or the preferred one by an ordering.

Both are aggregations of ``max(struct(order..., payload...))`` rather than ``row_number`` over
a window. An aggregation is combined map-side before the shuffle, so a key that holds a large
share of all rows (a busy car park, a heavily replayed batch) sends one row per map task across
the network instead of all its rows to a single task. Struct comparison is field by field with
NULL lowest, so the maximum is "descending, NULLs last" on each ordering column in turn.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_greatest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str] = ()
) -> DataFrame:
    """One row per ``keys`` (NULL keys group together): the row greatest in ``order``.

    Output columns are ``keys`` then ``order`` then ``payload``. Ties on all of ``order`` fall
    to the greatest ``payload``, which makes the choice deterministic.
    """
    fields = [F.col(c) for c in list(order) + [p for p in payload if p not in order]]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in list(order) + [
        p for p in payload if p not in order]])


# Order in which duplicate raw rows of one observation are preferred: latest load first, then
# the stream clock, then the larger reading, then the remaining columns.
DEDUPE_ORDER = [
    "ingestion_time",
    "processing_time",
    "AvailableLots",
    "Area",
    "Development",
    "Location",
    "Latitude",
    "Longitude",
    "Agency",
]

OBSERVATION_KEY = ["CarParkID", "timestamp", "LotType"]
SERIES_KEY = ["CarParkID", "LotType"]


def dedupe_observations(raw: DataFrame) -> DataFrame:
    """One raw row per (CarParkID, timestamp, LotType); NULL lot types group together."""
    return keep_greatest(raw, OBSERVATION_KEY, DEDUPE_ORDER)


def latest_per_key(
    df: DataFrame, keys: Sequence[str] = SERIES_KEY, time_col: str = "event_time"
) -> DataFrame:
    """Newest row per key by ``time_col``, however old, even when its reading is NULL."""
    payload = [c for c in df.columns if c not in keys and c != time_col]
    out = keep_greatest(df, keys, [time_col], payload)
    return out.select(*df.columns)
