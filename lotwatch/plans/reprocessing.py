"""Repairing days after a faulty load: replace them from the lake, then bring the fact table up to date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions import columns as C
from lotwatch.plans.fact_merge import DATE, publish_fact, read_fact
from lotwatch.plans.ingest import stamp_load
from lotwatch.plans.marts import FACT_COLUMNS, availability_fact
from lotwatch.plans.quality import check_not_null, check_unique, require_no_rows
from lotwatch.plans.staging import staging
from lotwatch.session import configure
from lotwatch.sources.lake import accepted_records, decode_lines, lake_line_quarantine
from lotwatch.sources.raw_table import read_raw_table, replace_days


def _dates_that_differ(published: DataFrame, fresh: DataFrame) -> DataFrame:
    """Dates with a row that only one side has, or has more often."""
    sides = fresh.select(*FACT_COLUMNS, F.lit(1).alias("side")).union(
        published.select(*FACT_COLUMNS, F.lit(-1).alias("side"))
    )
    return sides.groupBy(*FACT_COLUMNS).agg(F.sum("side").alias("side")).where("side <> 0").select(DATE).distinct()


def _figures(fact: DataFrame) -> DataFrame:
    return fact.groupBy(DATE).agg(F.count("*").alias("rows"), F.avg("AvailableLots").alias("avg_lots"))


def refresh_fact_dates(raw_days: DataFrame, dates: list[dt.date], fact_path: str) -> DataFrame:
    """Rebuild some local dates of the fact table from the raw rows of these dates.

    Dates that stay equal keep their files, and dates without rows any more are emptied. Keys must be
    unique and present, else the run fails and the table stays as it was. Returns rows and mean free
    lots of every date of the table, before and after.
    """
    spark = raw_days.sparkSession
    fresh = availability_fact(staging(raw_days)).where(F.col(DATE).isin(dates)).checkpoint()
    require_no_rows(
        check_unique(fresh, "event_id", "fact").unionByName(check_not_null(fresh, "event_id", "fact")), "fact keys"
    )
    published = read_fact(spark, fact_path, fresh)
    rebuilt = F.coalesce(F.col(DATE).isin(dates), F.lit(False))
    before = _figures(published).checkpoint()
    after = before.where(~rebuilt).unionByName(_figures(fresh))
    changed = _dates_that_differ(published.where(rebuilt), fresh).checkpoint()
    emptied = changed.join(fresh, DATE, "left_anti").collect()
    publish_fact(fresh.join(changed, DATE, "left_semi"), fact_path)
    for row in emptied:
        fresh.drop(DATE).limit(0).write.mode("overwrite").parquet(f"{fact_path}/{DATE}={row[DATE]}")

    none = F.lit(None).cast("double")
    sides = before.select(
        DATE, F.col("rows").alias("rows_before"), F.lit(0).cast("long").alias("rows_after"),
        F.col("avg_lots").alias("avg_lots_before"), none.alias("avg_lots_after"),
    ).unionByName(after.select(
        DATE, F.lit(0).cast("long").alias("rows_before"), F.col("rows").alias("rows_after"),
        none.alias("avg_lots_before"), F.col("avg_lots").alias("avg_lots_after"),
    ))
    return sides.groupBy(DATE).agg(*[F.max(name).alias(name) for name in sides.columns[1:]])


def reprocess_days(
    lines: DataFrame, days: list[dt.date], raw_path: str, fact_path: str, quarantine_path: str, clock: Column
) -> DataFrame:
    """Replace some UTC days of the raw table by what the lake holds for them, and report the effect.

    ``lines`` are the lake's lines with ``file_path`` and ``line_number``; rejected ones go to the
    quarantine with their reason. Only the local dates that these days reach into are rebuilt in the
    fact table. Every step replaces what it wrote before, so a run can be repeated after a stop.
    """
    spark = configure(lines.sparkSession)
    decoded = decode_lines(lines)
    lake_line_quarantine(decoded).write.mode("overwrite").parquet(quarantine_path)
    replace_days(stamp_load(accepted_records(decoded), clock), raw_path, days)

    day = dt.timedelta(days=1)
    dates = sorted({*days, *[d + day for d in days]})
    utc_days = sorted({*dates, *[d - day for d in dates]})
    raw = read_raw_table(spark, raw_path, utc_days).where(C.local_date("timestamp").isin(dates))
    return refresh_fact_dates(raw, dates, fact_path)
