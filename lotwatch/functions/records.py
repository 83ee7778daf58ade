"""Decoding JSON text into typed records, with exact JSON type checks.

Text is parsed into Spark's VARIANT type. ``schema_of_variant`` tells the JSON type of each
known field, so a record whose AvailableLots is quoted text, or whose Area is a number, is told
apart from a well-typed one - something a plain ``from_json`` cannot do, since it turns numbers
into text. Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.columns import json_record
from lotwatch.schemas import ENRICHED_FIELDS, FEED_FIELDS, RAW_COLUMNS, RAW_SCHEMA

BLANK_PATTERN = r"^\s*$"

# JSON types accepted for each Spark type of a record field; JSON null (VOID) is always
# accepted and a missing field has no type at all.
_ACCEPTED_JSON_TYPES = {
    "string": r"(STRING|VOID)",
    "timestamp": r"(STRING|VOID)",
    "bigint": r"(BIGINT|INT|SMALLINT|TINYINT|VOID)",
    "double": r"(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\)|VOID)",
}

# Outcomes of decoding one piece of text.
OK = "ok"
BLANK = "blank"
MALFORMED = "malformed"
MISSING_REQUIRED = "missing_required"
WRONG_TYPE = "wrong_type"

REQUIRED_COLUMNS = ["timestamp", "CarParkID", "ingestion_time", "processing_time"]

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# Times written like this need no format to be read, which takes a tenth of the time.
USUAL_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{6})?$"


def is_blank(text: Column) -> Column:
    """Empty, white space only, or NULL."""
    return text.isNull() | text.rlike(BLANK_PATTERN)


def _type_ok(v: Column, name: str, spark_type: str) -> Column:
    json_type = F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))
    return F.coalesce(json_type.rlike(f"^{_ACCEPTED_JSON_TYPES[spark_type]}$"), F.lit(True))


def usual_type(fields) -> str:
    """A pattern of the type of an object whose fields are all known and of an accepted JSON type."""
    typed = "|".join(f"{name}: {_ACCEPTED_JSON_TYPES[spark_type]}" for name, spark_type in fields)
    return f"^OBJECT<(({typed})(, |>))+$"


def _field_value(v: Column, name: str, spark_type: str) -> Column:
    if spark_type == "timestamp":
        text = F.try_variant_get(v, f"$.{name}", "string")
        # The text is a UTC time without a zone; naming the zone keeps the session's out of it.
        utc = F.concat(text, F.lit("Z"))
        return F.when(text.rlike(USUAL_TIMESTAMP), utc.try_cast("timestamp")).otherwise(
            F.try_to_timestamp(utc, F.lit(TIMESTAMP_FORMAT)).cast("timestamp")
        )
    return F.try_variant_get(v, f"$.{name}", spark_type)


def variant_record(v: Column, fields) -> tuple[Column, dict]:
    """Check a parsed JSON value against ``fields`` and extract them.

    Returns ``(well_typed, values)``: ``well_typed`` is true when the value is a JSON object
    and every known field present has the right JSON type (JSON null counts as absent);
    ``values`` maps each field to its typed value, NULL when missing. Unknown fields are
    ignored; names match exactly. ISO text that is not a timestamp is as wrong as a number.
    """
    ok = v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")
    for name, spark_type in fields:
        ok = ok & _type_ok(v, name, spark_type)
    # One look at the whole type settles nearly every record; the others are checked field by field.
    ok = F.when(F.schema_of_variant(v).rlike(usual_type(fields)), True).otherwise(ok)
    values = {}
    for name, spark_type in fields:
        value = _field_value(v, name, spark_type)
        if spark_type == "timestamp":
            text = F.try_variant_get(v, f"$.{name}", "string")
            ok = ok & (text.isNull() | value.isNotNull())
        values[name] = value
    return F.coalesce(ok, F.lit(False)), values


def checked_record(v: Column, fields) -> Column:
    """A struct of ``_well_typed`` and every field, computed from one parsed value.

    Evaluated inside a higher-order function over a one-element array, the parsed value is
    bound once per row, however many checks and fields read it and wherever the optimizer
    moves a filter on the result.
    """
    def build(x: Column) -> Column:
        ok, values = variant_record(x, fields)
        return F.struct(ok.alias("_well_typed"), *[values[n].alias(n) for n, _ in fields])

    return F.transform(F.array(v), build).getItem(0)


def decode_json_text(
    df: DataFrame, text_col: str, fields=ENRICHED_FIELDS, required=("CarParkID", "timestamp")
) -> DataFrame:
    """Decode a text (or UTF-8 binary) column into record fields plus a ``decode_status``.

    ``decode_status`` is ``blank`` for empty or white-space text, ``malformed`` when the text is
    not a JSON object or a known field has the wrong JSON type, ``missing_required`` when a
    required field is missing or NULL, else ``ok``. All input columns are kept.
    """
    text = F.col(text_col).cast("string")
    blank = is_blank(text)
    record = checked_record(F.when(~blank, F.try_parse_json(text)), fields)
    # Producing the decoded record through a generator keeps later filters on it above this
    # point, so decoding runs where the input is already spread over all tasks.
    with_record = df.select(
        "*", F.inline(F.array(F.struct(record.alias("_record"), blank.alias("_blank"))))
    )
    missing = F.lit(False)
    for name in required:
        missing = missing | F.col(f"_record.{name}").isNull()
    status = (
        F.when(F.col("_blank"), BLANK)
        .when(~F.col("_record._well_typed"), MALFORMED)
        .when(missing, MISSING_REQUIRED)
        .otherwise(OK)
    )
    out = with_record.select(
        "*",
        *[F.col(f"_record.{name}").alias(name) for name, _ in fields],
        status.alias("decode_status"),
    )
    return out.drop("_record", "_blank")


def decode_feed_element(element: Column, fields=FEED_FIELDS) -> tuple[Column, dict]:
    """Check one element of a feed response's ``value`` array (a VARIANT)."""
    return variant_record(element, fields)


def conform_raw(df: DataFrame) -> DataFrame:
    """Select the raw table's twelve columns in order with their declared types.

    Missing columns become NULL; unknown ones are dropped.
    """
    present = set(df.columns)
    cols = []
    for field in RAW_SCHEMA.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def split_wrong_types(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into those whose values fit the raw table's types and the rest.

    The rest is returned as ``reason`` and ``text``, the record as JSON, for a quarantine.
    """
    fields = [field for field in RAW_SCHEMA if field.name in records.columns]
    wrong = F.lit(False)
    for field in fields:
        value = F.col(field.name)
        wrong = wrong | (value.isNotNull() & value.try_cast(field.dataType).isNull())
    return records.where(~wrong), records.where(wrong).select(
        F.lit(WRONG_TYPE).alias("reason"), json_record(*[field.name for field in fields]).alias("text")
    )


def enforce_required(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split conformed raw rows into those with all required fields and the rest.

    The rest is returned as ``reason`` and ``text``, the row as JSON, for a quarantine.
    """
    missing = F.lit(False)
    for name in REQUIRED_COLUMNS:
        missing = missing | F.col(name).isNull()
    broken = rows.where(missing).select(
        F.lit(MISSING_REQUIRED).alias("reason"), json_record(*RAW_COLUMNS).alias("text")
    )
    return rows.where(~missing), broken


__all__ = [
    "BLANK",
    "MALFORMED",
    "MISSING_REQUIRED",
    "OK",
    "RAW_COLUMNS",
    "conform_raw",
    "decode_feed_element",
    "decode_json_text",
    "enforce_required",
    "is_blank",
    "split_wrong_types",
    "variant_record",
]
