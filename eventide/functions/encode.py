"""Encoders from typed rows back to keyed topic records.

They are the table-wide inverses of the decoders: decoding an encoded row gives
the row back (delimited text cannot carry a null string, which returns empty).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.schemas import OBSERVATION_CURRENT, OBSERVATION_LOCATION


def delimited_payload(fields: Sequence[Column | str], omit_trailing_nulls: bool = False) -> Column:
    """Comma-join fields as text, writing a null as an empty field.

    ``concat_ws`` skips nulls, which would shift later fields, so every field is
    coalesced to the empty string first. Doubles are written in a notation that
    parses back to the same value. With ``omit_trailing_nulls`` nulls after the
    last set field are left out instead: an absent field decodes to null, so a
    trailing null text field then round-trips as null rather than as empty.
    """
    cols = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.coalesce(c, F.lit("")) for c in cols]
    if omit_trailing_nulls:
        kept = []
        for i, part in enumerate(parts):
            later_set = F.lit(False)
            for c in cols[i:]:
                later_set = later_set | c.isNotNull()
            kept.append(F.when(later_set, part))
        parts = kept
    return F.concat_ws(",", *parts)


def encode_delimited(
    df: DataFrame, key: str, fields: Sequence[str], keep: Sequence[str] = (), omit_trailing_nulls: bool = False
) -> DataFrame:
    """Build binary ``key`` and comma-separated binary ``value`` records."""
    return df.select(
        *keep,
        F.col(key).cast("string").cast("binary").alias("key"),
        delimited_payload(fields, omit_trailing_nulls).cast("binary").alias("value"),
    )


def encode_weather_json(df: DataFrame, key: str = "key") -> DataFrame:
    """Build binary ``key`` and a standard nested JSON ``value`` per row.

    The document holds objects ``location`` and ``current``; null fields are
    left out, which parses back to null.
    """
    doc = F.struct(
        F.struct(*[F.col(n) for n in OBSERVATION_LOCATION]).alias("location"),
        F.struct(*[F.col(n) for n in OBSERVATION_CURRENT]).alias("current"),
    )
    return df.select(
        F.col(key).cast("binary").alias("key"),
        F.to_json(doc).cast("binary").alias("value"),
    )
