"""Where parking runs short: full car parks without a free lot of the same type nearby."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwatch.operators.latest import SERIES_KEY
from lotwatch.plans.history import full_periods
from lotwatch.plans.planning import carpark_places, nearby_carparks
from lotwatch.plans.staging import staging_from_tables, with_staging
from lotwatch.session import shared_root

RADIUS_KM = 5.0
GREATEST_AGE_SECONDS = 30 * 60
FIRST_CHOICES = 8


def newest_lots(questions: DataFrame, staged: DataFrame, greatest_age: int) -> DataFrame:
    """Free lots that each series last reported by the time ``asked_at``, if not too long before.

    ``questions`` has distinct CarParkID, LotType and ``asked_at``; those without an answer get NULL.
    Readings are put in order within stretches of time as long as the greatest age. Each reading also
    counts in the next stretch, so a busy series is spread over many tasks.
    """
    stretch = F.floor(F.col("at") / F.lit(greatest_age * 1_000_000))
    readings = staged.where("AvailableLots is not null and LotType is not null").select(
        *SERIES_KEY, F.unix_micros("event_time").alias("at"), "AvailableLots", F.lit(None).cast("timestamp").alias("asked_at")
    ).withColumn("stretch", F.explode(F.array(stretch, stretch + 1)))
    asked = questions.select(
        *SERIES_KEY, F.unix_micros("asked_at").alias("at"), F.lit(None).cast("long").alias("AvailableLots"), "asked_at"
    ).withColumn("stretch", stretch)
    # The range takes in readings of the very moment asked about.
    so_far = (
        Window.partitionBy(*SERIES_KEY, "stretch").orderBy("at")
        .rangeBetween(-greatest_age * 1_000_000, Window.currentRow)
    )
    reading = F.when(F.col("asked_at").isNull(), F.struct("at", "AvailableLots"))
    return (
        readings.unionByName(asked).withColumn("newest", F.max(reading).over(so_far))
        .where("asked_at is not null")
        .select(*SERIES_KEY, "asked_at", F.col("newest.AvailableLots").alias("lots"))
    )


def served_periods(full: DataFrame, near: DataFrame, staged: DataFrame, greatest_age: int) -> DataFrame:
    """The periods of ``full`` for which one of the ``near`` car parks had reported a free lot."""
    choices = full.join(near.select(*SERIES_KEY, "alternative_id"), SERIES_KEY)
    questions = choices.select(
        F.col("alternative_id").alias("CarParkID"), "LotType", F.col("full_from").alias("asked_at")
    ).distinct()
    free = newest_lots(questions, staged, greatest_age).where("lots >= 1").select(
        F.col("CarParkID").alias("alternative_id"), "LotType", F.col("asked_at").alias("full_from")
    )
    return (
        choices.join(free, ["alternative_id", "LotType", "full_from"], "left_semi")
        .select(*SERIES_KEY, "full_from").distinct()
    )


def shortage_hotspots(
    staged: DataFrame, radius_km: float = RADIUS_KM, greatest_age: int = GREATEST_AGE_SECONDS
) -> DataFrame:
    """Series that ran full, by how often no car park nearby had a free lot of their type.

    A period is served if, when it began, another car park within the radius had reported a free lot
    of the same type at most ``greatest_age`` seconds before. Lots of no type and car parks without a
    place are left out. Series with more unserved periods come first; ties share a priority.

    The nearest car parks serve most periods. Only what they leave is asked of all the others, as every
    period times every car park nearby would grow with the square of the car parks.
    """
    shared_root(staged.sparkSession)
    full = full_periods(staged).where("LotType is not null").select(*SERIES_KEY, "full_from").checkpoint()
    offers = staged.where("AvailableLots is not null").select(F.col("CarParkID").alias("alternative_id"), "LotType")
    nearest = Window.partitionBy(*SERIES_KEY).orderBy("distance_km", "alternative_id")
    near = (
        nearby_carparks(staged, full, radius_km)
        .join(full.select(*SERIES_KEY).distinct(), "CarParkID")
        .join(offers.distinct(), ["alternative_id", "LotType"])
        .withColumn("choice", F.row_number().over(nearest))
    )
    first = served_periods(full, near.where(F.col("choice") <= FIRST_CHOICES), staged, greatest_age).checkpoint()
    left = full.join(first, [*SERIES_KEY, "full_from"], "left_anti")
    others = served_periods(left, near.where(F.col("choice") > FIRST_CHOICES), staged, greatest_age)
    served = first.unionByName(others).groupBy(*SERIES_KEY).agg(F.count("*").alias("served"))
    placed = carpark_places(staged)
    counts = full.join(placed, "CarParkID", "left_semi").groupBy(*SERIES_KEY).agg(F.count("*").alias("full_periods"))
    unserved = F.col("full_periods") - F.coalesce("served", F.lit(0))
    return (
        counts.join(served, SERIES_KEY, "left")
        .select(*SERIES_KEY, "full_periods", unserved.alias("unserved_periods"))
        .withColumn("unserved_share", F.col("unserved_periods") / F.col("full_periods"))
        .withColumn("priority", F.rank().over(Window.orderBy(F.desc("unserved_periods"))).cast("long"))
    )


def shortage_hotspots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shortage_hotspots(staging_from_tables(spark, tables_dir))


# Reference DuckDB SQL; it compares all pairs of car parks.
SHORTAGE_HOTSPOTS_SQL = with_staging("""
, places AS (
  SELECT CarParkID, radians(Latitude) AS lat, radians(Longitude) AS lon
  FROM staging WHERE isfinite(Latitude) AND isfinite(Longitude)
  QUALIFY row_number() OVER (PARTITION BY CarParkID ORDER BY event_time DESC, LotType NULLS LAST) = 1
), counted AS (
  SELECT CarParkID, LotType, event_time, AvailableLots AS lots,
         lag(AvailableLots) OVER (PARTITION BY CarParkID, LotType ORDER BY event_time) AS before
  FROM staging WHERE AvailableLots IS NOT NULL AND LotType IS NOT NULL
), periods AS (
  SELECT CarParkID, LotType, event_time AS full_from
  FROM counted SEMI JOIN places USING (CarParkID) WHERE lots = 0 AND before IS DISTINCT FROM 0
), choices AS (
  SELECT p.*, b.CarParkID AS other
  FROM periods p JOIN places a ON p.CarParkID = a.CarParkID JOIN places b ON b.CarParkID <> a.CarParkID
  WHERE 2 * 6371 * asin(sqrt(sin((b.lat - a.lat) / 2) ** 2
                             + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2)) <= 5
), served AS (
  SELECT DISTINCT c.CarParkID, c.LotType, c.full_from
  FROM choices c ASOF JOIN counted r
    ON c.other = r.CarParkID AND c.LotType = r.LotType AND c.full_from >= r.event_time
  WHERE r.lots >= 1 AND c.full_from - r.event_time <= INTERVAL 30 MINUTE
), totals AS (
  SELECT p.CarParkID, p.LotType, count(*) AS full_periods, count(*) - count(s.full_from) AS unserved_periods
  FROM periods p LEFT JOIN served s USING (CarParkID, LotType, full_from) GROUP BY ALL
)
SELECT *, unserved_periods / full_periods AS unserved_share,
       rank() OVER (ORDER BY unserved_periods DESC) AS priority FROM totals""")
