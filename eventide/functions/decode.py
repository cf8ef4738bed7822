"""Decoders from raw topic records (``key``/``value`` bytes) to typed rows.

No decoder drops a row or raises: bad or missing fields become null and the
record key is always kept. Extra columns (``partition``, ``offset`` and so on)
can be passed through with ``keep``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventide.functions.fields import integer_field, real_field, split_fields
from eventide.schemas import (
    CONDITION_FIELDS,
    CURRENT_FIELDS,
    FLAT_WEATHER_COLUMNS,
    LOCATION_FIELDS,
    OBSERVATION_CURRENT,
    OBSERVATION_LOCATION,
    WEATHER_DOCUMENT_SCHEMA,
)


# Paths of a weather document's text fields.
_TEXT_PATHS = {
    *[f"location.{n}" for n, t in LOCATION_FIELDS if t == StringType()],
    *[f"current.{n}" for n, t in CURRENT_FIELDS if t == StringType()],
    *[f"current.condition.{n}" for n, t in CONDITION_FIELDS if t == StringType()],
}


def utf8(col: Column | str) -> Column:
    """Bytes to UTF-8 text; null stays null and empty stays empty."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def decode_envelope(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Turn record ``key`` and ``value`` bytes into UTF-8 strings."""
    return records.select(utf8("key").alias("key"), utf8("value").alias("value"), *keep)


def _fields(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    # Split once in its own projection; Catalyst keeps a shared, non-cheap
    # expression in a separate projection instead of repeating it per field.
    return records.select(
        utf8("key").alias("key"), split_fields(utf8("value")).alias("_f"), *keep
    )


def decode_views(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode ``time,category,watchTime,liked`` view payloads.

    ``time`` is DOUBLE, ``category`` is kept exactly (no trimming or case
    change), ``watchTime`` and ``liked`` accept only sign and digits.
    """
    f = F.col("_f")
    return _fields(records, keep).select(
        "key",
        real_field(F.get(f, 0)).alias("time"),
        F.get(f, 1).alias("category"),
        integer_field(F.get(f, 2), "int").alias("watchTime"),
        integer_field(F.get(f, 3), "int").alias("liked"),
        *keep,
    )


def decode_meters(records: DataFrame, keep: Sequence[str] = (), raw_usage: bool = False) -> DataFrame:
    """Decode ``time,userId,usage,location`` meter payloads.

    ``time`` and ``userId`` are BIGINT (times beyond 2^31 kept), ``usage`` is
    DOUBLE in decimal or exponent notation and ``location`` is kept exactly.
    With ``raw_usage`` the usage field stays as its raw text, for callers that
    must inspect sentinels before converting.
    """
    f = F.col("_f")
    usage_text = F.get(f, 2)
    return _fields(records, keep).select(
        "key",
        integer_field(F.get(f, 0)).alias("time"),
        (usage_text if raw_usage else real_field(usage_text)).alias("usage"),
        integer_field(F.get(f, 1)).alias("userId"),
        F.get(f, 3).alias("location"),
        *keep,
    )


def weather_document(value: Column) -> Column:
    """Parse a weather document written with single or double quotes.

    Text fields stay variants, which remember the type they were written in;
    :func:`document_field` reads them. A field of the wrong type is null on its own. A value that is null, or is
    not one valid document (for example a printed ``None``), gives a null
    struct, so every field is null, including fields before the fault. The
    validity test uses the same lenient JSON reader as the parse. Text or a
    second document after the first makes the value invalid as well.
    """
    one_document = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    parsed = F.from_json(value, WEATHER_DOCUMENT_SCHEMA, {"allowNonNumericNumbers": "false"})
    return F.when(F.json_object_keys(value).isNotNull() & one_document, parsed)


def document_field(document: str, path: str) -> Column:
    """One field of a parsed weather document. A text field is null where the
    document holds a number, a flag or an object in its place."""
    value = F.col(f"{document}.{path}")
    if path not in _TEXT_PATHS:
        return value
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def decode_weather(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse weather documents and flatten them to ``key`` plus 23 fields."""
    parsed = records.select(
        utf8("key").alias("key"), weather_document(utf8("value")).alias("_d"), *keep
    )
    return parsed.select(
        "key",
        *[document_field("_d", f"location.{n}").alias(n) for n in OBSERVATION_LOCATION],
        *[document_field("_d", f"current.{n}").alias(n) for n in OBSERVATION_CURRENT],
        *keep,
    )


def flatten_weather_document(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse weather documents and flatten every field, condition included."""
    parsed = records.select(
        utf8("key").alias("key"), weather_document(utf8("value")).alias("_d"), *keep
    )
    cols = []
    for name in FLAT_WEATHER_COLUMNS[1:]:
        if name.startswith("condition_"):
            cols.append(document_field("_d", f"current.condition.{name[len('condition_'):]}").alias(name))
        elif name in dict(CURRENT_FIELDS):
            cols.append(document_field("_d", f"current.{name}").alias(name))
        else:
            cols.append(document_field("_d", f"location.{name}").alias(name))
    return parsed.select("key", *cols, *keep)


def flatten_structs(df: DataFrame, *paths: str, keep: Sequence[str] = ("key",)) -> DataFrame:
    """Lift the fields of struct columns to the top level, without prefixes,
    keeping the ``keep`` columns in front."""
    return df.select(*keep, *[F.col(f"{p}.*") for p in paths])
