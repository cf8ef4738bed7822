"""Meter readings that cannot be right, against each meter's own level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.sweep import ranked, store_in_ranges
from eventide.schemas import RECORD_ID

SPIKE_FACTOR = 10.0


def median_usage(readings: DataFrame) -> DataFrame:
    """The exact median usage of every meter: the middle value, or the mean of
    the two middle ones.

    ``readings`` carry their record id and are each there once, with a key and
    a usage. A large meter is ranked in several ranges, so no task holds it.
    """
    order = ["usage", *RECORD_ID]
    stored = store_in_ranges(readings.select("key", *order), "key", order, "usage-ranks")
    places = ranked(stored, "key", order, "_rank", "_total")
    middle = F.col("_rank").isin(F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1)
    return places.filter(middle).groupBy("key").agg(F.avg("usage").alias("median_usage"))


def implausible_readings(readings: DataFrame, medians: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Readings below zero, or otherwise more than ``factor`` times the median
    of their meter."""
    return readings.join(medians, "key").withColumn("reason", _reason(factor)).filter("reason IS NOT NULL").select(
        *RECORD_ID, "key", "time", "usage", "location", "median_usage", "reason")


def plausible_readings(readings: DataFrame, medians: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """All other readings."""
    return readings.join(medians, "key").filter(_reason(factor).isNull()).select(*readings.columns)


def _reason(factor: float) -> Column:
    return F.when(F.col("usage") < 0, "negative").when(F.col("usage") > factor * F.col("median_usage"), "spike")
