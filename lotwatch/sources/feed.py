"""Landed feed responses: each a JSON object whose ``value`` array holds feed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions import columns as C
from lotwatch.functions.records import MALFORMED, MISSING_REQUIRED, OK, checked_record
from lotwatch.schemas import FEED_FIELDS

FEED_RECORD_COLUMNS = [
    "poll_id",
    "skip",
    "CarParkID",
    "Area",
    "Development",
    "Location",
    "AvailableLots",
    "LotType",
    "Agency",
    "timestamp",
    "Latitude",
    "Longitude",
]

PROFILE_AREA_LIST_MAX = 10


def _body_variant(body: str = "body") -> Column:
    return F.try_parse_json(F.col(body))


def _records_array(v: Column) -> Column:
    """The ``value`` array of a response object, NULL for any other body."""
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    return F.when(is_object, F.try_variant_get(v, "$.value", "array<variant>"))


def explode_feed(responses: DataFrame, polled_at: str = "polled_at") -> DataFrame:
    """One row per element of each response's ``value`` array, checked and typed.

    The response's poll time becomes every record's ``timestamp``, replacing any time the
    record carries, and Latitude and Longitude are parsed from Location. ``record_status`` is
    ``ok``, ``malformed`` (not an object, or a field of the wrong JSON type) or
    ``missing_required`` (no CarParkID). Bodies that are not objects with a ``value`` array
    give no rows.
    """
    arr = _records_array(_body_variant())
    exploded = responses.select(
        "*", F.posexplode(arr).alias("record_index", "_element")
    )
    # A generator keeps the checks below later filters and columns, so each record is checked once.
    record = F.struct(checked_record(F.col("_element"), FEED_FIELDS).alias("_record"))
    checked = exploded.select("*", F.inline(F.array(record)))
    status = (
        F.when(~F.col("_record._well_typed"), MALFORMED)
        .when(F.col("_record.CarParkID").isNull(), MISSING_REQUIRED)
        .otherwise(OK)
    )
    typed = checked.select(
        "*",
        *[F.col(f"_record.{name}").alias(name) for name, _ in FEED_FIELDS],
        F.col(polled_at).alias("timestamp"),
        status.alias("record_status"),
        F.to_json(F.col("_element")).alias("record_text"),
    ).drop("_element", "_record")
    lat, lon = C.location_coordinates("Location")
    return typed.withColumn("Latitude", lat).withColumn("Longitude", lon)


def feed_records(responses: DataFrame) -> DataFrame:
    """Enriched feed records: well-typed object elements only, text kept as given."""
    exploded = explode_feed(responses)
    return exploded.filter(F.col("record_status") != MALFORMED).select(*FEED_RECORD_COLUMNS)


def feed_profile(responses: DataFrame) -> DataFrame:
    """Per distinct (poll_id, skip): body validity, record count, distinct areas and agencies.

    Computed inside each row with higher-order functions over the response's own array, so
    profiling needs no shuffle beyond removing re-landed copies.
    """
    distinct = responses.dropDuplicates(["poll_id", "skip"])
    arr = _records_array(_body_variant())
    objects = F.filter(F.col("_arr"), lambda e: F.schema_of_variant(e).startswith("OBJECT"))

    def distinct_texts(field: str) -> Column:
        return F.array_distinct(
            F.transform(
                objects,
                lambda e: F.coalesce(F.try_variant_get(e, f"$.{field}", "string"),
                                     F.lit("Unknown")),
            )
        )

    with_arr = distinct.withColumn("_arr", arr)
    areas = F.coalesce(distinct_texts("Area"), F.array().cast("array<string>"))
    agencies = F.coalesce(distinct_texts("Agency"), F.array().cast("array<string>"))
    return with_arr.select(
        "poll_id",
        "skip",
        "polled_at",
        F.col("_arr").isNotNull().alias("valid_body"),
        F.coalesce(F.size("_arr"), F.lit(0)).cast("bigint").alias("records"),
        F.size(areas).cast("bigint").alias("distinct_areas"),
        F.size(agencies).cast("bigint").alias("distinct_agencies"),
        F.when(F.size(areas) <= PROFILE_AREA_LIST_MAX, F.array_sort(areas)).alias("area_list"),
    )
