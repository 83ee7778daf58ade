"""Column expressions of the observation model.

Every function returns a ``Column`` built from ``pyspark.sql.functions``, so the work runs in
the JVM inside whole-stage code generation, never in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwatch.session import LOCAL_OFFSET_HOURS

# Text that stands for a NULL part of a surrogate key.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"

# A finite decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Lot type codes and their descriptions; anything else is Unknown.
LOT_TYPE_DESCRIPTIONS = [
    ("C", "Car"),
    ("H", "Heavy Vehicle"),
    ("M", "Motorcycle"),
    ("Y", "Motorcycle"),
]
UNKNOWN_LOT_TYPE = "Unknown"

# Time categories by local hour, first match wins, bounds inclusive.
TIME_CATEGORIES = [
    (7, 9, "Morning Peak"),
    (17, 19, "Evening Peak"),
    (6, 22, "Daytime"),
]
OTHER_TIME_CATEGORY = "Nighttime"

DEFAULT_AREA = "Not Specified"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def location_coordinates(location="Location") -> tuple[Column, Column]:
    """Latitude and Longitude parsed from ``"<lat> <lon>"``.

    The text splits on white space. Exactly two tokens that are both finite decimal numbers
    give the two doubles; anything else, a NULL location included, makes both NULL.
    """
    tokens = F.regexp_extract_all(_col(location), F.lit(r"(\S+)"), 1)
    first, second = F.get(tokens, 0), F.get(tokens, 1)
    lat, lon = first.try_cast("double"), second.try_cast("double")
    ok = (
        (F.size(tokens) == 2)
        & first.rlike(NUMBER_PATTERN)
        & second.rlike(NUMBER_PATTERN)
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & (F.abs(lat) < float("inf"))
        & (F.abs(lon) < float("inf"))
    )
    return (F.when(ok, lat).cast("double"), F.when(ok, lon).cast("double"))


def key_text(c) -> Column:
    """Text of one surrogate-key part; timestamps print as ``yyyy-MM-dd HH:mm:ss[.ffffff]+00``."""
    return F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_PART))


def timestamp_key_text(c) -> Column:
    full = F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    trimmed = F.when(full.endswith(".000000"), F.substring(full, 1, 19)).otherwise(
        F.regexp_replace(full, r"000$", "")
    )
    return F.coalesce(F.concat(trimmed, F.lit("+00")), F.lit(NULL_KEY_PART))


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts joined by ``-``, NULL parts written as a sentinel."""
    return F.md5(F.concat_ws("-", *parts))


def event_key(car_park="CarParkID", ts="timestamp", lot_type="LotType") -> Column:
    return surrogate_key(key_text(car_park), timestamp_key_text(ts), key_text(lot_type))


def carpark_lot_key(car_park="CarParkID", lot_type="LotType") -> Column:
    return surrogate_key(key_text(car_park), key_text(lot_type))


def clamp_lots(c="AvailableLots") -> Column:
    """Negative free-lot counts become 0; NULL stays NULL (not 0)."""
    c = _col(c)
    return F.when(c < 0, F.lit(0).cast("bigint")).otherwise(c).cast("bigint")


def lot_type_description(c="LotType") -> Column:
    """Case-sensitive description of a lot type code; unknown codes and NULL are Unknown."""
    c = _col(c)
    expr = None
    for code, text in LOT_TYPE_DESCRIPTIONS:
        expr = F.when(c == code, text) if expr is None else expr.when(c == code, text)
    return expr.otherwise(UNKNOWN_LOT_TYPE)


def local_time(c="timestamp") -> Column:
    """The instant shifted to the car parks' fixed local offset (session time zone is UTC)."""
    return _col(c) + F.make_interval(hours=F.lit(LOCAL_OFFSET_HOURS))


def local_date(c="timestamp") -> Column:
    return F.to_date(local_time(c))


def local_hour(c="timestamp") -> Column:
    return F.hour(local_time(c)).cast("bigint")


def local_day_of_week(c="timestamp") -> Column:
    """Day of week at local time, Sunday 1 to Saturday 7."""
    return F.dayofweek(local_time(c)).cast("bigint")


def time_category(hour="hour_of_day") -> Column:
    h = _col(hour)
    expr = None
    for low, high, name in TIME_CATEGORIES:
        cond = h.between(low, high)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(OTHER_TIME_CATEGORY)


def default_area(c="Area") -> Column:
    """NULL Area reads as 'Not Specified'; empty text stays its own area."""
    return F.coalesce(_col(c), F.lit(DEFAULT_AREA))


# Options that keep NULL fields and microseconds when records are written as JSON.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def json_record(*cols: str) -> Column:
    """One JSON object per row with the given columns, NULLs written as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_WRITE_OPTIONS)


def seconds_between(later, earlier) -> Column:
    """Difference of two instants in seconds, microseconds as fraction."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def utc_date(c="timestamp") -> Column:
    return F.to_date(F.to_utc_timestamp(_col(c), F.current_timezone()))
