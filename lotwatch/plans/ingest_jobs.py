"""Ingestion queries that run straight from stored tables of responses, lines and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.plans.ingest import scheduled_feed_load
from lotwatch.session import configure, new_run_folder
from lotwatch.sources import lake as L
from lotwatch.sources.feed import feed_profile, feed_records
from lotwatch.sources.raw_table import read_raw_table
from lotwatch.sources.tables import read_table
from lotwatch.sources.topic import decode_messages, write_topic
from lotwatch.streaming.messages import (
    arrival_delay_profile,
    late_arrival_flags,
    partition_audit,
    quarantine_rows,
)


def lake_lines_of_json_files(lines: DataFrame) -> DataFrame:
    """Stored lake lines of files whose name ends in ``.json``."""
    return lines.filter(F.col("file_path").endswith(".json")).select(
        "file_path", "line_number", "line"
    )


def feed_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_records(read_table(spark, tables_dir, "feed_responses"))


def feed_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_profile(read_table(spark, tables_dir, "feed_responses"))


def message_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the landed responses' records to files in place of a broker, and return the messages."""
    folder = new_run_folder(spark, "published")
    write_topic(feed_records(read_table(spark, tables_dir, "feed_responses")), sink="parquet", path=folder)
    return spark.read.parquet(folder)


def scheduled_feed_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the scheduled load over the landed responses into a new folder; return the table."""
    configure(spark)
    run = new_run_folder(spark, "scheduled-load")
    raw_path = f"{run}/raw"
    scheduled_feed_load(
        spark,
        read_table(spark, tables_dir, "feed_responses"),
        lake_path=f"{run}/lake",
        raw_path=raw_path,
        quarantine_path=f"{run}/quarantine",
    )
    return read_raw_table(spark, raw_path)


def lake_load_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = lake_lines_of_json_files(read_table(spark, tables_dir, "lake_lines"))
    return L.lake_load_audit(L.decode_lines(lines))


def lake_line_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = lake_lines_of_json_files(read_table(spark, tables_dir, "lake_lines"))
    return L.lake_line_quarantine(L.decode_lines(lines))


def pending_lake_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.pending_files(
        read_table(spark, tables_dir, "lake_lines"), read_table(spark, tables_dir, "processed_files")
    )


def processed_manifest_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    manifest = read_table(spark, tables_dir, "processed_files")
    pending = L.pending_files(read_table(spark, tables_dir, "lake_lines"), manifest)
    return L.refresh_manifest(manifest, pending)


def _decoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_messages(read_table(spark, tables_dir, "carpark_messages"))


def message_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_rows(_decoded_messages(spark, tables_dir))


def message_partition_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partition_audit(_decoded_messages(spark, tables_dir))


def arrival_delay_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrival_delay_profile(late_arrival_flags(_decoded_messages(spark, tables_dir)))


# Reference DuckDB SQL of the manifest queries.
PENDING_LAKE_FILES_SQL = """
SELECT DISTINCT file_path AS path FROM lake_lines
WHERE file_path LIKE '%.json' AND file_path NOT IN (SELECT path FROM processed_files)"""

PROCESSED_MANIFEST_REFRESH_SQL = """
SELECT path FROM processed_files
UNION
SELECT DISTINCT file_path FROM lake_lines WHERE file_path LIKE '%.json'"""


def _decode_sql(source: str, text: str) -> str:
    """Reference DuckDB decoding of JSON text into a ``decode_status`` per row of ``source``."""
    strings = ["CarParkID", "Area", "Development", "Location", "LotType", "Agency"]
    checks = [f"coalesce(json_type(t, '$.{f}') IN ('VARCHAR', 'NULL'), true)" for f in strings]
    checks.append("coalesce(json_type(t, '$.AvailableLots') IN ('BIGINT', 'UBIGINT', 'NULL'), true)")
    checks += [
        f"coalesce(json_type(t, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)"
        for f in ("Latitude", "Longitude")
    ]
    checks.append("coalesce(json_type(t, '$.timestamp') IN ('VARCHAR', 'NULL'), true)")
    checks.append(
        "(json_extract_string(t, '$.timestamp') IS NULL OR "
        "try_strptime(json_extract_string(t, '$.timestamp'), "
        "['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) IS NOT NULL)"
    )
    well_typed = " AND ".join(checks)
    return f"""
WITH src AS (SELECT *, {text} AS t FROM {source}),
decoded AS (
  SELECT *,
    CASE
      WHEN t IS NULL OR regexp_full_match(t, '\\s*') THEN 'blank'
      WHEN NOT json_valid(t) THEN 'malformed'
      WHEN json_type(t) <> 'OBJECT' THEN 'malformed'
      WHEN NOT ({well_typed}) THEN 'malformed'
      WHEN json_extract_string(t, '$.CarParkID') IS NULL
        OR json_extract_string(t, '$.timestamp') IS NULL THEN 'missing_required'
      ELSE 'ok'
    END AS decode_status
  FROM src)"""


_MESSAGES_DECODED = _decode_sql("carpark_messages", "decode(value)")
_LINES_DECODED = _decode_sql("(SELECT * FROM lake_lines WHERE file_path LIKE '%.json')", "line")

MESSAGE_QUARANTINE_SQL = _MESSAGES_DECODED + """
SELECT "partition", "offset", "timestamp", decode_status AS reason, t AS value_text
FROM decoded WHERE decode_status IN ('malformed', 'missing_required')"""

MESSAGE_PARTITION_AUDIT_SQL = _MESSAGES_DECODED + """
SELECT "partition", count(*) AS messages,
       count(*) FILTER (WHERE decode_status = 'blank') AS blank,
       count(*) FILTER (WHERE decode_status = 'malformed') AS malformed,
       count(*) FILTER (WHERE decode_status = 'missing_required') AS missing_required,
       count(*) FILTER (WHERE decode_status = 'ok') AS accepted,
       min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM decoded GROUP BY "partition\""""

LAKE_LINE_QUARANTINE_SQL = _LINES_DECODED + """
SELECT file_path, line_number, decode_status AS reason, line
FROM decoded WHERE decode_status IN ('malformed', 'missing_required')"""

LAKE_LOAD_AUDIT_SQL = _LINES_DECODED + """
SELECT file_path, count(*) AS lines,
       count(*) FILTER (WHERE decode_status = 'blank') AS blank_lines,
       count(*) FILTER (WHERE decode_status IN ('ok', 'missing_required')) AS valid_lines,
       count(*) FILTER (WHERE decode_status = 'malformed') AS malformed_lines,
       count(*) FILTER (WHERE decode_status IN ('ok', 'missing_required')) = 0 AS no_valid_line
FROM decoded GROUP BY file_path"""
