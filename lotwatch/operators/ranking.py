"""Ranking within groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lowest_k_per_group(
    df: DataFrame, group: str, value: str, k: int = 5, rank_col: str = "value_rank"
) -> DataFrame:
    """Rows ranked ascending by ``value`` within ``group`` (NULL first) with rank <= k.

    Ties share a rank, so more than k rows can return. The filter on the rank lets Spark
    insert a partial per-group limit before the shuffle, so only the best k candidates of
    each map task travel.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).asc_nulls_first())
    return df.withColumn(rank_col, F.rank().over(w)).filter(F.col(rank_col) <= k)
