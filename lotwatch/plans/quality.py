"""Data-quality checks and audits. Each check returns the offending rows: empty is a pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwatch.functions import columns as C
from lotwatch.operators.latest import DEDUPE_ORDER, OBSERVATION_KEY, SERIES_KEY
from lotwatch.plans.marts import availability_fact, site_dimension
from lotwatch.plans.reports import hourly_trends, time_category_report, utilization
from lotwatch.plans.staging import staging_from_tables, with_staging
from lotwatch.schemas import LOT_TYPES, RAW_COLUMNS
from lotwatch.session import shared_root
from lotwatch.sources.tables import read_raw, read_table

KEY_TEST_COLUMNS = ["test", "relation", "column_name", "key_value", "failing_rows"]


def check_unique(df: DataFrame, column: str, relation: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their occurrences."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("failing_rows"))
        .filter(F.col("failing_rows") > 1)
        .select(
            F.lit("unique").alias("test"),
            F.lit(relation).alias("relation"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("key_value"),
            "failing_rows",
        )
    )


def check_not_null(df: DataFrame, column: str, relation: str) -> DataFrame:
    """One row when ``column`` has NULLs, with their count."""
    return (
        df.agg(F.count_if(F.col(column).isNull()).alias("failing_rows"))
        .filter(F.col("failing_rows") > 0)
        .select(
            F.lit("not_null").alias("test"),
            F.lit(relation).alias("relation"),
            F.lit(column).alias("column_name"),
            F.lit(None).cast("string").alias("key_value"),
            "failing_rows",
        )
    )


class FailedCheck(Exception):
    """A data-quality check returned rows."""


def require_no_rows(failing: DataFrame, check: str) -> None:
    """Stop the run if a check returns any row, and show the first few."""
    rows = failing.take(5)
    if rows:
        raise FailedCheck(f"{check} failed, for example: {rows}")


def model_key_tests(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Unique and not-NULL tests on the dimension and fact surrogate keys."""
    parts = [
        check_unique(dim, "carpark_lot_key", "dimension"),
        check_not_null(dim, "carpark_lot_key", "dimension"),
        check_unique(fact, "event_id", "fact"),
        check_not_null(fact, "event_id", "fact"),
    ]
    return reduce(DataFrame.unionByName, parts)


def check_accepted_values(fact: DataFrame, values=LOT_TYPES) -> DataFrame:
    """Fact rows whose non-NULL LotType is not exactly one of ``values``."""
    lt = F.col("LotType")
    return fact.filter(lt.isNotNull() & ~lt.isin(list(values))).select(
        "event_id", "CarParkID", "event_time", "LotType"
    )


def check_relationships(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows with no dimension row of the same car park and lot type (NULL matches NULL)."""
    d = dim.select(F.col("CarParkID").alias("_cp"), F.col("LotType").alias("_lt"))
    cond = fact["CarParkID"].eqNullSafe(d["_cp"]) & fact["LotType"].eqNullSafe(d["_lt"])
    return fact.join(d, cond, "left_anti").select("event_id", "CarParkID", "LotType")


def check_capacity(raw: DataFrame, capacity: DataFrame) -> DataFrame:
    """Raw readings that are negative or above the supplied capacity of their lot type."""
    cap = capacity.select(
        F.col("CarParkID").alias("_cp"), F.col("LotType").alias("_lt"), "capacity"
    ).distinct()
    joined = raw.join(
        cap, (raw["CarParkID"] == cap["_cp"]) & (raw["LotType"] == cap["_lt"]), "left"
    )
    lots = F.col("AvailableLots")
    reason = F.when(lots < 0, "negative").when(
        F.col("capacity").isNotNull() & (lots > F.col("capacity")), "above_capacity"
    )
    return (
        joined.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("timestamp", "CarParkID", "LotType", "AvailableLots", "capacity", "reason")
    )


def check_completeness(
    staged: DataFrame, cadence_seconds: float = 300.0, slack: float = 1.5,
    bucket: str = "hour",
) -> DataFrame:
    """Gaps between consecutive readings of a series longer than ``cadence * slack``.

    A series can be very long (a busy car park), so consecutive pairs are found in two
    parts that never hold a whole series in one task: pairs inside each (series, time
    bucket) by a window over that bucket, and pairs across buckets from each bucket's first
    and last reading, paired over the small per-bucket summary.
    """
    limit = cadence_seconds * slack
    series = [F.col(c) for c in SERIES_KEY]
    s = staged.select(*SERIES_KEY, "event_time").withColumn(
        "_bucket", F.date_trunc(bucket, "event_time")
    )
    inside_w = Window.partitionBy(*SERIES_KEY, "_bucket").orderBy("event_time")
    inside = s.select(
        *series,
        F.lag("event_time").over(inside_w).alias("gap_start"),
        F.col("event_time").alias("gap_end"),
    ).filter(F.col("gap_start").isNotNull())
    ends = s.groupBy(*SERIES_KEY, "_bucket").agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last")
    )
    across_w = Window.partitionBy(*SERIES_KEY).orderBy("_bucket")
    across = ends.select(
        *series,
        F.lag("_last").over(across_w).alias("gap_start"),
        F.col("_first").alias("gap_end"),
    ).filter(F.col("gap_start").isNotNull())
    pairs = inside.unionByName(across)
    gap = C.seconds_between("gap_end", "gap_start")
    return (
        pairs.withColumn("gap_seconds", gap)
        .filter(F.col("gap_seconds") > limit)
        .select("CarParkID", "LotType", "gap_start", "gap_end", "gap_seconds")
    )


def check_reconciliation(fact: DataFrame, reports: dict[str, DataFrame]) -> DataFrame:
    """Reports whose total ``data_points`` differ from the fact row count."""
    fact_rows = fact.select(F.count(F.lit(1))).scalar()
    totals = [
        df.agg(F.coalesce(F.sum("data_points"), F.lit(0)).cast("bigint").alias("data_points_total"))
        .select(F.lit(name).alias("report"), "data_points_total")
        for name, df in reports.items()
    ]
    out = reduce(DataFrame.unionByName, totals).withColumn("fact_rows", fact_rows)
    return out.filter(F.col("data_points_total") != F.col("fact_rows"))


def duplicate_observation_audit(raw: DataFrame) -> DataFrame:
    """Repeated observation keys in the raw table and the reading staging keeps for each."""
    whole = F.struct(*[F.col(c) for c in RAW_COLUMNS])
    lots = F.col("AvailableLots")
    return (
        raw.filter(F.col("CarParkID").isNotNull())
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(whole).alias("distinct_rows"),
            (F.count_distinct(lots) + F.max(F.when(lots.isNull(), 1).otherwise(0)))
            .cast("bigint").alias("distinct_lots"),
            F.max(F.struct(*[F.col(c) for c in DEDUPE_ORDER])).alias("_kept"),
            F.max("ingestion_time").alias("latest_ingestion"),
        )
        .filter(F.col("copies") > 1)
        .select(
            *OBSERVATION_KEY, "copies", "distinct_rows", "distinct_lots",
            F.col("_kept.AvailableLots").alias("kept_lots"), "latest_ingestion",
        )
    )


def renamed_carparks(staged: DataFrame) -> DataFrame:
    """Car parks seen under two or more building names, with when each name was seen."""
    names = (
        staged.filter(F.col("Development").isNotNull())
        .groupBy("CarParkID", "Development")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count(F.lit(1)).alias("readings"),
        )
    )
    per_site = Window.partitionBy("CarParkID")
    return (
        names.withColumn("_names", F.count(F.lit(1)).over(per_site))
        .filter(F.col("_names") >= 2)
        .drop("_names")
    )


def daily_raw_quality(raw: DataFrame) -> DataFrame:
    """Per UTC day of the raw table: volume, repeats, missing and negative values, late loads."""
    whole = F.struct(*[F.col(c) for c in RAW_COLUMNS])
    late = F.col("ingestion_time") > F.col("timestamp") + F.expr("INTERVAL 1 HOUR")
    return (
        raw.withColumn("utc_date", C.utc_date("timestamp"))
        .groupBy("utc_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(whole).alias("distinct_rows"),
            F.count_if(F.col("CarParkID").isNull()).alias("null_ids"),
            F.count_if(F.col("AvailableLots").isNull()).alias("null_lots"),
            F.count_if(F.col("AvailableLots") < 0).alias("negative_lots"),
            F.count_if(late).alias("late_rows"),
            F.count_distinct("CarParkID").alias("carparks"),
        )
    )


def stale_series(staged: DataFrame, limit_minutes: int = 30) -> DataFrame:
    """Series whose newest reading lags the feed's newest reading by more than the limit."""
    feed_last = staged.select(F.max("event_time")).scalar()
    last = staged.groupBy(*SERIES_KEY).agg(F.max("event_time").alias("last_seen"))
    limit = F.make_interval(mins=F.lit(limit_minutes))
    return (
        last.withColumn("feed_last", feed_last)
        .filter(F.col("last_seen") < F.col("feed_last") - limit)
        .select(
            "CarParkID", "LotType", "last_seen", "feed_last",
            C.seconds_between("feed_last", "last_seen").alias("lag_seconds"),
        )
    )


def quality_suite(staged: DataFrame, raw: DataFrame, capacity: DataFrame) -> DataFrame:
    """Every check with its number of failing rows and whether it passed."""
    dim = site_dimension(staged)
    fact = availability_fact(staged)
    reports = {
        "hourly_trends": hourly_trends(staged),
        "time_category": time_category_report(staged),
        "utilization": utilization(staged),
    }

    def count_rows(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("failing_rows")).select(
            F.lit(name).alias("check_name"), "failing_rows"
        )

    def null_count(name: str, df: DataFrame, column: str) -> DataFrame:
        return df.agg(F.count_if(F.col(column).isNull()).alias("failing_rows")).select(
            F.lit(name).alias("check_name"), "failing_rows"
        )

    parts = [
        count_rows("unique_carpark_lot_key", check_unique(dim, "carpark_lot_key", "dimension")),
        null_count("not_null_carpark_lot_key", dim, "carpark_lot_key"),
        count_rows("unique_event_id", check_unique(fact, "event_id", "fact")),
        null_count("not_null_event_id", fact, "event_id"),
        count_rows("accepted_lot_type", check_accepted_values(fact)),
        count_rows("fact_has_dimension", check_relationships(fact, dim)),
        count_rows("capacity", check_capacity(raw, capacity)),
        count_rows("completeness", check_completeness(staged)),
        count_rows("reconciliation", check_reconciliation(fact, reports)),
    ]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("failing_rows") == 0)


def model_key_tests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = staging_from_tables(spark, tables_dir)
    return model_key_tests(site_dimension(staged), availability_fact(staged))


def lot_type_value_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_accepted_values(availability_fact(staging_from_tables(spark, tables_dir)))


def relationship_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = staging_from_tables(spark, tables_dir)
    return check_relationships(availability_fact(staged), site_dimension(staged))


def capacity_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_capacity(read_raw(spark, tables_dir), read_table(spark, tables_dir, "lot_capacity"))


def completeness_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_completeness(staging_from_tables(spark, tables_dir))


def report_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = staging_from_tables(spark, tables_dir)
    reports = {
        "hourly_trends": hourly_trends(staged),
        "time_category": time_category_report(staged),
        "utilization": utilization(staged),
    }
    return check_reconciliation(availability_fact(staged), reports)


def quality_suite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All checks over one staging build, checkpointed to the shared folder.

    Nine checks read staging; the checkpoint deduplicates the raw table once and cuts the
    lineage, so a lost executor recomputes from the checkpoint rather than from raw.
    """
    shared_root(spark)
    staged = staging_from_tables(spark, tables_dir).checkpoint()
    return quality_suite(
        staged,
        read_raw(spark, tables_dir),
        read_table(spark, tables_dir, "lot_capacity"),
    )


def duplicate_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_observation_audit(read_raw(spark, tables_dir))


def renamed_carparks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renamed_carparks(staging_from_tables(spark, tables_dir))


def daily_raw_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_raw_quality(read_raw(spark, tables_dir))


def stale_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stale_series(staging_from_tables(spark, tables_dir))


# Reference DuckDB SQL of the checks and audits.
_FACT_DIM_CTE = """, dim AS (
  SELECT md5(concat_ws('-', coalesce(CarParkID, '_dbt_utils_surrogate_key_null_'),
                            coalesce(LotType, '_dbt_utils_surrogate_key_null_'))) AS carpark_lot_key,
         * FROM (
    SELECT *, row_number() OVER (PARTITION BY CarParkID, LotType ORDER BY event_time DESC) AS rn
    FROM staging) WHERE rn = 1
), fact AS (SELECT * FROM staging)"""

MODEL_KEY_TESTS_SQL = with_staging(_FACT_DIM_CTE + """
SELECT 'unique' AS test, 'dimension' AS relation, 'carpark_lot_key' AS column_name,
       carpark_lot_key AS key_value, count(*) AS failing_rows
FROM dim WHERE carpark_lot_key IS NOT NULL GROUP BY carpark_lot_key HAVING count(*) > 1
UNION ALL
SELECT 'not_null', 'dimension', 'carpark_lot_key', NULL, count(*) FROM dim
WHERE carpark_lot_key IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'unique', 'fact', 'event_id', event_id, count(*)
FROM fact WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'not_null', 'fact', 'event_id', NULL, count(*) FROM fact
WHERE event_id IS NULL HAVING count(*) > 0""")

LOT_TYPE_VALUE_CHECK_SQL = with_staging("""
SELECT event_id, CarParkID, event_time, LotType FROM staging
WHERE LotType IS NOT NULL AND LotType NOT IN ('C', 'H', 'M', 'Y')""")

RELATIONSHIP_CHECK_SQL = with_staging(_FACT_DIM_CTE + """
SELECT f.event_id, f.CarParkID, f.LotType FROM fact f
WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.CarParkID IS NOT DISTINCT FROM f.CarParkID
                  AND d.LotType IS NOT DISTINCT FROM f.LotType)""")

CAPACITY_CHECK_SQL = """
WITH cap AS (SELECT DISTINCT CarParkID, LotType, capacity FROM lot_capacity),
joined AS (
  SELECT r."timestamp", r.CarParkID, r.LotType, r.AvailableLots, c.capacity,
         CASE WHEN r.AvailableLots < 0 THEN 'negative'
              WHEN c.capacity IS NOT NULL AND r.AvailableLots > c.capacity THEN 'above_capacity'
         END AS reason
  FROM carpark_raw r LEFT JOIN cap c ON r.CarParkID = c.CarParkID AND r.LotType = c.LotType)
SELECT * FROM joined WHERE reason IS NOT NULL"""

COMPLETENESS_GAPS_SQL = with_staging("""
, pairs AS (
  SELECT CarParkID, LotType,
         lag(event_time) OVER (PARTITION BY CarParkID, LotType ORDER BY event_time) AS gap_start,
         event_time AS gap_end
  FROM staging)
SELECT CarParkID, LotType, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS gap_seconds
FROM pairs
WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 > 450""")

_RECONCILIATION_TOTALS = """
, totals AS (
  SELECT 'hourly_trends' AS report, sum(n) AS data_points_total FROM (
    SELECT count(*) AS n FROM staging
    GROUP BY hour_of_day, coalesce(Area, 'Not Specified'), lot_type_description)
  UNION ALL
  SELECT 'time_category', sum(n) FROM (
    SELECT count(*) AS n FROM staging
    GROUP BY time_category, coalesce(Area, 'Not Specified'), lot_type_description)
  UNION ALL
  SELECT 'utilization', sum(n) FROM (
    SELECT count(*) AS n FROM staging
    GROUP BY CarParkID, coalesce(Area, 'Not Specified'), Development, Latitude, Longitude,
             LotType, lot_type_description, Agency))"""

REPORT_RECONCILIATION_SQL = with_staging(_RECONCILIATION_TOTALS + """
SELECT report, CAST(data_points_total AS BIGINT) AS data_points_total,
       (SELECT count(*) FROM staging) AS fact_rows
FROM totals WHERE data_points_total <> (SELECT count(*) FROM staging)""")

DUPLICATE_AUDIT_SQL = """
WITH r AS (SELECT * FROM carpark_raw WHERE CarParkID IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY CarParkID, "timestamp", LotType
    ORDER BY ingestion_time DESC NULLS LAST, processing_time DESC NULLS LAST,
             AvailableLots DESC NULLS LAST, Area DESC NULLS LAST, Development DESC NULLS LAST,
             Location DESC NULLS LAST, Latitude DESC NULLS LAST, Longitude DESC NULLS LAST,
             Agency DESC NULLS LAST) AS rn
  FROM r),
stats AS (
  SELECT CarParkID, "timestamp", LotType, count(*) AS copies,
         count(DISTINCT AvailableLots) + max(CASE WHEN AvailableLots IS NULL THEN 1 ELSE 0 END)
           AS distinct_lots,
         max(ingestion_time) AS latest_ingestion
  FROM r GROUP BY CarParkID, "timestamp", LotType HAVING count(*) > 1),
whole AS (
  SELECT CarParkID, "timestamp", LotType, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM r) GROUP BY CarParkID, "timestamp", LotType)
SELECT s.CarParkID, s."timestamp", s.LotType, s.copies, w.distinct_rows,
       CAST(s.distinct_lots AS BIGINT) AS distinct_lots, k.AvailableLots AS kept_lots,
       s.latest_ingestion
FROM stats s
JOIN whole w ON w.CarParkID = s.CarParkID AND w."timestamp" = s."timestamp"
  AND w.LotType IS NOT DISTINCT FROM s.LotType
JOIN ranked k ON k.rn = 1 AND k.CarParkID = s.CarParkID AND k."timestamp" = s."timestamp"
  AND k.LotType IS NOT DISTINCT FROM s.LotType"""

RENAMED_CARPARKS_SQL = with_staging("""
, names AS (
  SELECT CarParkID, Development, min(event_time) AS first_seen, max(event_time) AS last_seen,
         count(*) AS readings
  FROM staging WHERE Development IS NOT NULL GROUP BY CarParkID, Development)
SELECT * FROM names
WHERE CarParkID IN (SELECT CarParkID FROM names GROUP BY CarParkID HAVING count(*) >= 2)""")

DAILY_RAW_QUALITY_SQL = """
WITH r AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS utc_date FROM carpark_raw),
d AS (SELECT utc_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM r) GROUP BY utc_date)
SELECT r.utc_date, count(*) AS rows, any_value(d.distinct_rows) AS distinct_rows,
       count(*) FILTER (WHERE CarParkID IS NULL) AS null_ids,
       count(*) FILTER (WHERE AvailableLots IS NULL) AS null_lots,
       count(*) FILTER (WHERE AvailableLots < 0) AS negative_lots,
       count(*) FILTER (WHERE ingestion_time > "timestamp" + INTERVAL 1 HOUR) AS late_rows,
       count(DISTINCT CarParkID) AS carparks
FROM r JOIN d ON r.utc_date = d.utc_date GROUP BY r.utc_date"""

STALE_SERIES_SQL = with_staging("""
, last AS (SELECT CarParkID, LotType, max(event_time) AS last_seen FROM staging
           GROUP BY CarParkID, LotType),
feed AS (SELECT max(event_time) AS feed_last FROM staging)
SELECT l.CarParkID, l.LotType, l.last_seen, f.feed_last,
       (epoch_us(f.feed_last) - epoch_us(l.last_seen)) / 1000000.0 AS lag_seconds
FROM last l, feed f WHERE l.last_seen < f.feed_last - INTERVAL 30 MINUTE""")
