"""Checks of meter readings against the meter registry.

Readings are first reduced to one row per meter key (counts and time range
combine map-side), so the registry join works on meters, not readings; the
registry is one row per meter and adaptive execution broadcasts it only when
its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import hour_start


def per_meter(readings: DataFrame) -> DataFrame:
    """Readings, first and last reading time per non-null meter key."""
    return (
        readings.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("readings"), F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    )


def _registered_keys(sites: DataFrame) -> DataFrame:
    return sites.select(F.col("userId").cast("string").alias("_site"), F.col("location").alias("registered_location"))


def unregistered_meters(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Meters that send readings but are absent from the registry."""
    meters = per_meter(readings)
    sites_k = _registered_keys(sites)
    return meters.join(sites_k, meters["key"] == sites_k["_site"], "left_anti")


def normalized_location(col: str) -> F.Column:
    """A location label compared without case and surrounding white space."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def location_mismatches(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Per registered meter and sent label: readings whose location label does
    not match the registered location, ignoring case and surrounding spaces.
    Null labels on either side count as mismatches only when the other side is
    set."""
    labels = (
        readings.filter(F.col("key").isNotNull())
        .groupBy("key", "location")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    sites_k = _registered_keys(sites)
    joined = labels.join(sites_k, labels["key"] == sites_k["_site"], "inner")
    sent, registered = normalized_location("location"), normalized_location("registered_location")
    return joined.filter(~sent.eqNullSafe(registered)).select(
        "key", "registered_location", F.col("location").alias("sent_location"), "readings"
    )


def canonical_locations(sites: DataFrame, city_names: DataFrame) -> DataFrame:
    """Registry rows with a canonical location label.

    Locations are compared ignoring case and surrounding white space. One
    matching a weather city name takes that name's spelling (the smallest if
    several match); any other takes the registry's most common trimmed
    spelling of it, ties going to the greater text (so mixed case wins over
    all capitals). A null location stays null.
    """
    names = (
        city_names.filter(F.col("name").isNotNull())
        .groupBy(normalized_location("name").alias("_norm"))
        .agg(F.min("name").alias("_canonical"))
    )
    keyed = sites.select(
        F.col("userId").cast("string").alias("_site"),
        normalized_location("location").alias("_norm"),
        F.regexp_replace(F.col("location"), r"^\s+|\s+$", "").alias("_trimmed"),
    )
    spellings = (
        keyed.filter(F.col("_norm").isNotNull())
        .groupBy("_norm", "_trimmed")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("_norm")
        .agg(F.max_by("_trimmed", F.struct("_n", "_trimmed")).alias("_common"))
    )
    return (
        keyed.join(names, "_norm", "left")
        .join(spellings, "_norm", "left")
        .select("_site", F.coalesce("_canonical", "_common").alias("location"))
    )


def hourly_usage_by_registered_location(readings: DataFrame, sites: DataFrame, city_names: DataFrame) -> DataFrame:
    """Reading count, total and mean usage per registered location and UTC hour.

    Readings are reduced per meter and hour first (map-side), so the registry
    join works on at most one row per meter and hour; unregistered meters and
    meters without a registered location fall into the null location.
    """
    per_meter_hour = (
        readings.filter(F.col("key").isNotNull() & F.col("time").isNotNull() & F.col("usage").isNotNull())
        .groupBy("key", hour_start(F.col("time")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("usage").alias("u"))
    )
    labels = canonical_locations(sites, city_names)
    joined = per_meter_hour.join(labels, per_meter_hour["key"] == labels["_site"], "left")
    return (
        joined.groupBy("location", "hour_start")
        .agg(F.sum("n").alias("readings"), F.sum("u").alias("total_usage"))
        .withColumn("avg_usage", F.col("total_usage") / F.col("readings"))
    )
