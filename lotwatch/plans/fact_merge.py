"""Merging newly loaded, late and corrected readings into the published fact table.

The table lies in one folder per local date. A merge reads only the dates that the new rows touch,
compares them with what is published, and replaces just those that differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions import columns as C
from lotwatch.plans.marts import FACT_COLUMNS, availability_fact
from lotwatch.plans.quality import check_not_null, check_unique, require_no_rows
from lotwatch.plans.staging import staging
from lotwatch.sources.tables import read_written

DATE = "event_date"


def publish_fact(fact: DataFrame, fact_path: str) -> None:
    """Replace the given dates of the fact table, and leave all others alone."""
    (
        fact.select(*FACT_COLUMNS)
        .repartitionByRange(DATE, "event_time").sortWithinPartitions(DATE, "event_time", "CarParkID")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DATE).parquet(fact_path)
    )


def read_fact(spark: SparkSession, fact_path: str, like: DataFrame) -> DataFrame:
    """The published fact table with the types of ``like``; no rows before the first merge."""
    return read_written(spark, fact_path, like.select(*FACT_COLUMNS).schema).select(*FACT_COLUMNS)


def changes_between(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks (insert) or has with another value (update)."""
    same = F.lit(True)
    for name in FACT_COLUMNS:
        same = same & F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}"))
    inserted = F.col("old.event_id").isNull()
    return (
        after.alias("new").join(before.alias("old"), F.col("new.event_id") == F.col("old.event_id"), "left")
        .where(inserted | ~same)
        .select(
            *[F.col(f"new.{name}") for name in ("event_id", "CarParkID", "LotType", "event_time", DATE)],
            F.when(inserted, "insert").otherwise("update").alias("change"),
            F.col("old.AvailableLots").alias("old_available_lots"),
            F.col("new.AvailableLots").alias("new_available_lots"),
        )
    )


def merge_into_fact(raw: DataFrame, loaded: DataFrame, fact_path: str, log_path: str) -> DataFrame:
    """Bring the fact table up to date with the raw table after a load, and log what changed.

    ``raw`` is the whole raw table and ``loaded`` the rows that are new in it; only the local dates of
    these are read and compared. Dates without a change keep their files. Keys must be unique and
    present, else the run fails and the table stays as it was.

    ``log_path`` belongs to this one merge. The log is written before the table, so a merge that is
    repeated after a stop finishes the dates left and returns the whole log; repeated once more, it
    changes nothing.
    """
    spark = raw.sparkSession
    span = loaded.where("CarParkID is not null").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
        F.collect_set(C.local_date("timestamp")).alias("dates"),
    ).first()
    day = F.expr("interval 1 day")
    touched = raw.where(
        C.local_date("timestamp").isin(span["dates"])
        & F.col("timestamp").between(F.lit(span["first"]) - day, F.lit(span["last"]) + day)
    )
    fresh = availability_fact(staging(touched)).checkpoint()
    published = read_fact(spark, fact_path, fresh).where(F.col(DATE).isin(span["dates"]))
    changes = changes_between(published, fresh).checkpoint()
    require_no_rows(
        check_unique(fresh, "event_id", "fact").unionByName(check_not_null(fresh, "event_id", "fact")), "fact keys"
    )
    log = read_written(spark, log_path, changes.schema)
    if log.isEmpty():
        changes.write.mode("overwrite").parquet(log_path)
        log = spark.read.parquet(log_path)
    if not changes.isEmpty():
        publish_fact(fresh.join(changes.select(DATE).distinct(), DATE, "left_semi"), fact_path)
    return log
