"""Readings with the weather of their own city at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.registry import normalized_location
from eventide.operators.sweep import RANGE, carry_forward, store_in_ranges
from eventide.schemas import RECORD_ID

WEATHER_VALUES = ("temp_f", "feelslike_f", "humidity", "wind_mph")
_READING = (*RECORD_ID, "key", "time", "usage", "location")


def with_latest_weather(readings: DataFrame, observations: DataFrame) -> DataFrame:
    """Give every reading its city's newest observation so far.

    Both sides carry their record id, and observations their ``timestamp``.
    Cities are compared without case and surrounding spaces. Of observations
    taken in the same second the greatest (timestamp, partition, offset)
    counts. Copies of one record count once. Readings without a location, a
    time or an earlier observation keep null weather.

    Readings and observations are swept together in time order, so a city's
    readings may span many tasks, and no reading meets more than one observation.
    """
    taken = F.struct(F.col("localtime_epoch").alias("observed_at"), *WEATHER_VALUES)
    seen = observations.select(
        normalized_location("name").alias("_city"), F.col("localtime_epoch").alias("_at"), F.lit(0).alias("_kind"),
        F.col("timestamp").alias("_sent"), F.col("partition").alias("_part"), F.col("offset").alias("_place"), taken.alias("_seen"),
    ).filter("_city IS NOT NULL AND _at IS NOT NULL")
    asked = readings.select(
        normalized_location("location").alias("_city"), F.col("time").alias("_at"), F.lit(1).alias("_kind"),
        F.col("partition").alias("_part"), F.col("offset").alias("_place"), *_READING)
    placed = F.col("_city").isNotNull() & F.col("_at").isNotNull()
    order = ["_at", "_kind", "_sent", "_part", "_place"]
    stored = store_in_ranges(seen.unionByName(asked.filter(placed), allowMissingColumns=True), "_city", order, "latest-weather")
    swept = carry_forward(stored, "_city", order, "_seen").filter("_kind = 1")
    # Copies of a reading share its range and city, so they go without a shuffle.
    found = swept.select(RANGE, "_city", *_READING, "_seen.*").distinct()
    unplaced = asked.filter(~placed).select(*_READING).distinct()
    return found.unionByName(unplaced, allowMissingColumns=True).select(
        *_READING, "observed_at", (F.col("time") - F.col("observed_at")).alias("age_seconds"), *WEATHER_VALUES)
