"""Runs of consecutive rows that agree, within long series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_runs(
    df: DataFrame, keys: Sequence[str], time: str, state: Column, bucket: str = "day"
) -> DataFrame:
    """Longest runs of rows of a series, ordered by ``time``, whose ``state`` struct is equal.

    Returns the keys, ``state``, ``since`` (time of the run's first row), ``until`` (time of the
    series' next row after the run, NULL if there is none) and ``rows``. NULL equals NULL in keys and
    state. Times within a series must differ.

    Runs are found inside each (series, time bucket) first. Only their summaries are then put in
    order per series, so a busy series is spread over many tasks where its rows are read and sorted.
    """
    inside = Window.partitionBy(*keys, "bucket").orderBy("since")
    pieces = (
        df.select(*keys, F.col(time).alias("since"), state.alias("state"))
        .withColumn("bucket", F.date_trunc(bucket, "since"))
        .withColumn("starts", ~F.col("state").eqNullSafe(F.lag("state").over(inside)))
        .withColumn("piece", F.sum(F.col("starts").cast("int")).over(inside))
        .groupBy(*keys, "bucket", "piece")
        .agg(F.min("since").alias("since"), F.first("state").alias("state"), F.count("*").alias("rows"))
    )
    series = Window.partitionBy(*keys).orderBy("since")
    before = F.sum("rows").over(series) - F.col("rows")
    return (
        pieces.withColumn("starts", ~F.col("state").eqNullSafe(F.lag("state").over(series)))
        .withColumn("before", before)
        .withColumn("total", F.sum("rows").over(Window.partitionBy(*keys)))
        .where("starts")
        .select(
            *keys, "state", "since", F.lead("since").over(series).alias("until"),
            (F.coalesce(F.lead("before").over(series), "total") - F.col("before")).alias("rows"),
        )
    )
