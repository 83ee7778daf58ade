"""Archived snapshot files: each one pretty-printed JSON array of enriched records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions.records import MALFORMED, MISSING_REQUIRED, OK, variant_record
from lotwatch.schemas import ENRICHED_FIELDS
from lotwatch.session import configure

RECORD_COLUMNS = [name for name, _ in ENRICHED_FIELDS]


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per archive file: its name and whole text (a file is one saved poll page)."""
    configure(spark)
    files = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    return files.select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
        F.col("value").alias("content"),
    )


def archive_elements(files: DataFrame) -> DataFrame:
    """Elements of every file that is a JSON array, checked and typed, with a status."""
    arr = F.try_variant_get(F.try_parse_json(F.col("content")), "$", "array<variant>")
    exploded = files.select("file_name", F.posexplode(arr).alias("element_index", "_e"))
    well_typed, values = variant_record(F.col("_e"), ENRICHED_FIELDS)
    missing = values["CarParkID"].isNull() | values["timestamp"].isNull()
    status = F.when(~well_typed, MALFORMED).when(missing, MISSING_REQUIRED).otherwise(OK)
    return exploded.select(
        "file_name",
        "element_index",
        *[values[n].alias(n) for n in RECORD_COLUMNS],
        status.alias("decode_status"),
        F.to_json(F.col("_e")).alias("element_text"),
    )


def invalid_archive_files(files: DataFrame) -> DataFrame:
    """Files whose whole text is not a JSON array; they contribute no row."""
    arr = F.try_variant_get(F.try_parse_json(F.col("content")), "$", "array<variant>")
    return files.filter(arr.isNull()).select("file_name", F.lit("not_a_json_array").alias("reason"))


def read_snapshot_archive(spark: SparkSession, path: str) -> DataFrame:
    """Accepted records of an archive folder."""
    elements = archive_elements(read_archive_files(spark, path))
    return elements.filter(F.col("decode_status") == OK).select(*RECORD_COLUMNS)
