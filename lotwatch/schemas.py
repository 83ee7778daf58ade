"""Fixed schemas of the observation data. Nothing here is ever inferred."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Fields of one feed record, as the availability feed sends them.
FEED_FIELDS = [
    ("CarParkID", "string"),
    ("Area", "string"),
    ("Development", "string"),
    ("Location", "string"),
    ("AvailableLots", "bigint"),
    ("LotType", "string"),
    ("Agency", "string"),
]

# An enriched record (message value, lake line, archive element): the feed record plus the poll
# time and the coordinates parsed from Location.
ENRICHED_FIELDS = FEED_FIELDS + [
    ("timestamp", "timestamp"),
    ("Latitude", "double"),
    ("Longitude", "double"),
]

RAW_COLUMNS = [
    "timestamp",
    "CarParkID",
    "Area",
    "Development",
    "Location",
    "Latitude",
    "Longitude",
    "AvailableLots",
    "LotType",
    "Agency",
    "ingestion_time",
    "processing_time",
]

# The raw observation table. CarParkID, timestamp and both audit times are required.
RAW_SCHEMA = StructType(
    [
        StructField("timestamp", TimestampType(), False),
        StructField("CarParkID", StringType(), False),
        StructField("Area", StringType()),
        StructField("Development", StringType()),
        StructField("Location", StringType()),
        StructField("Latitude", DoubleType()),
        StructField("Longitude", DoubleType()),
        StructField("AvailableLots", LongType()),
        StructField("LotType", StringType()),
        StructField("Agency", StringType()),
        StructField("ingestion_time", TimestampType(), False),
        StructField("processing_time", TimestampType(), False),
    ]
)

# Nine columns a pass-through stream writes to the lake and to the serving table.
PASS_THROUGH_COLUMNS = [
    ("CarParkID", StringType()),
    ("Area", StringType()),
    ("Development", StringType()),
    ("AvailableLots", IntegerType()),
    ("LotType", StringType()),
    ("Agency", StringType()),
    ("timestamp", TimestampType()),
    ("Latitude", DoubleType()),
    ("Longitude", DoubleType()),
]

LOT_TYPES = ["C", "H", "M", "Y"]
