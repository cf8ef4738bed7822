"""Declared schemas for raw topic records and every decoded stream.

One schema per dataset is used both to write and to read landed data, so a
round trip through JSON never changes types, order or drops an all-null column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

# The seven columns a topic reader delivers for each record.
RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Identity of a delivered record: copies of a fetch share these three values.
RECORD_ID = ("topic", "partition", "offset")

# Records that failed a check, as they came, with the reason.
QUARANTINE_SCHEMA = StructType([RECORD_SCHEMA[c] for c in ("key", "value", "partition", "offset")] + [StructField("reason", StringType())])

VIEW_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("time", DoubleType()),
        StructField("category", StringType()),
        StructField("watchTime", IntegerType()),
        StructField("liked", IntegerType()),
    ]
)

METER_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("time", LongType()),
        StructField("usage", DoubleType()),
        StructField("userId", LongType()),
        StructField("location", StringType()),
    ]
)

_S, _D, _I, _L = StringType(), DoubleType(), IntegerType(), LongType()

# Fields of the weather document's `location` object, in document order.
LOCATION_FIELDS = [
    ("name", _S),
    ("region", _S),
    ("country", _S),
    ("lat", _D),
    ("lon", _D),
    ("tz_id", _S),
    ("localtime_epoch", _L),
    ("localtime", _S),
]

CONDITION_FIELDS = [("text", _S), ("icon", _S), ("code", _I)]

# Fields of the weather document's `current` object, in document order.
CURRENT_FIELDS = [
    ("last_updated_epoch", _L),
    ("last_updated", _S),
    ("temp_c", _D),
    ("temp_f", _D),
    ("is_day", _I),
    ("condition", StructType([StructField(n, t) for n, t in CONDITION_FIELDS])),
    ("wind_mph", _D),
    ("wind_kph", _D),
    ("wind_degree", _D),
    ("wind_dir", _S),
    ("pressure_mb", _D),
    ("pressure_in", _D),
    ("precip_mm", _D),
    ("precip_in", _D),
    ("humidity", _D),
    ("cloud", _D),
    ("feelslike_c", _D),
    ("feelslike_f", _D),
    ("vis_km", _D),
    ("vis_miles", _D),
    ("uv", _D),
    ("gust_mph", _D),
    ("gust_kph", _D),
]


def _as_written(fields) -> StructType:
    """Fields as they are parsed: text as variants, so that a number in the place of text can be told from text."""
    return StructType([
        StructField(n, VariantType() if t == _S else _as_written(CONDITION_FIELDS) if isinstance(t, StructType) else t)
        for n, t in fields
    ])


WEATHER_DOCUMENT_SCHEMA = StructType(
    [StructField("location", _as_written(LOCATION_FIELDS)), StructField("current", _as_written(CURRENT_FIELDS))]
)

# The 15 `current` fields kept by the observation table, in output order.
OBSERVATION_CURRENT = [
    "temp_c",
    "temp_f",
    "is_day",
    "wind_mph",
    "wind_kph",
    "wind_degree",
    "wind_dir",
    "pressure_mb",
    "pressure_in",
    "precip_in",
    "precip_mm",
    "humidity",
    "cloud",
    "feelslike_c",
    "feelslike_f",
]
OBSERVATION_LOCATION = [n for n, _ in LOCATION_FIELDS]
# The 23 flattened observation fields that follow `key`.
OBSERVATION_FIELDS = OBSERVATION_LOCATION + OBSERVATION_CURRENT

_CURRENT_TYPES = dict(CURRENT_FIELDS)
_LOCATION_TYPES = dict(LOCATION_FIELDS)

OBSERVATION_SCHEMA = StructType(
    [StructField("key", _S)]
    + [StructField(n, _LOCATION_TYPES[n]) for n in OBSERVATION_LOCATION]
    + [StructField(n, _CURRENT_TYPES[n]) for n in OBSERVATION_CURRENT]
)

# Every field of the document, condition flattened with a prefix.
FLAT_WEATHER_COLUMNS = (
    ["key"]
    + OBSERVATION_LOCATION
    + [n for n, _ in CURRENT_FIELDS if n != "condition"][:5]
    + ["condition_text", "condition_icon", "condition_code"]
    + [n for n, _ in CURRENT_FIELDS if n != "condition"][5:]
)

# Output of the same-second pairing of readings and observations.
PAIR_COLUMNS = ["meter_key", "time", "usage", "userId", "location", "city_key"] + OBSERVATION_FIELDS
