"""Finding observations that another copy of the feed holds but the raw table lacks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.operators.latest import OBSERVATION_KEY
from lotwatch.schemas import RAW_COLUMNS
from lotwatch.sources.lake import RECORD_COLUMNS
from lotwatch.sources.raw_table import append_raw, read_raw_table

ORDER = [name for name in RAW_COLUMNS if name in RECORD_COLUMNS]
PREFERENCE = ["AvailableLots", "Area", "Development", "Location", "Latitude", "Longitude", "Agency"]


def missing_observations(raw: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """One record for each observation key that a source has and the raw table hasn't.

    ``sources`` maps a name to accepted records. Each name becomes a column that tells whether the
    source has the key. Of several records the greatest counts, by free lots first.
    """
    every = reduce(DataFrame.unionByName, [
        records.select(*RECORD_COLUMNS, *[F.lit(name == other).alias(other) for other in sources])
        for name, records in sources.items()
    ])
    held = every.groupBy(*OBSERVATION_KEY).agg(
        F.max(F.struct(*PREFERENCE)).alias("best"), *[F.max(name).alias(name) for name in sources]
    )
    same = reduce(Column.__and__, [held[name].eqNullSafe(raw[name]) for name in OBSERVATION_KEY])
    return held.join(raw, same, "left_anti").select(
        *[F.col(f"best.{name}" if name in PREFERENCE else name).alias(name) for name in ORDER], *sources
    )


def recover_raw(spark, raw_path: str, sources: dict[str, DataFrame], clock: Column) -> DataFrame:
    """Append the missing observations to the raw table, stamped with the load clock, and return them.

    Afterwards the table holds the key of every record, so a second run finds nothing.
    """
    missing = missing_observations(read_raw_table(spark, raw_path), sources).checkpoint()
    append_raw(missing.withColumn("ingestion_time", clock).withColumn("processing_time", clock), raw_path)
    return missing
