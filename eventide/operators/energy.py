"""Energy readings against weather observations.

Readings and observations are paired on the epoch second: an inner,
many-to-many equi-join where nulls never match. The observation side (one
city, or all polls) is normally far smaller than the readings. Callers that
have counted it pass ``broadcast_observations`` so the readings are joined in
place, with no shuffle for the pairing; otherwise Spark chooses the strategy
and falls back to a sort-merge join whose skewed partitions adaptive
execution splits.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.fields import real_field
from eventide.functions.time import DEFAULT_TIME_PATTERN, day_bounds, epoch_day, format_epoch, hour_start
from eventide.operators.relational import align_time_column, earliest_n, filter_key
from eventide.schemas import METER_SCHEMA, OBSERVATION_FIELDS, PAIR_COLUMNS

READING_ORDER = METER_SCHEMA.fieldNames()[1:2] + ["key"] + METER_SCHEMA.fieldNames()[2:]
OBSERVATION_ORDER = ["localtime_epoch", "key"] + [c for c in OBSERVATION_FIELDS if c != "localtime_epoch"]


def as_readings(meters: DataFrame) -> DataFrame:
    return meters.select(F.col("key").alias("meter_key"), "time", "usage", "userId", "location")


def as_observations(observations: DataFrame) -> DataFrame:
    return observations.select(F.col("key").alias("city_key"), *OBSERVATION_FIELDS)


def pair_same_second(
    readings: DataFrame, observations: DataFrame, match_location: bool = False, broadcast_observations: bool = False
) -> DataFrame:
    """Pair each reading with every observation taken in the same second.

    ``readings`` has ``meter_key`` and ``observations`` has ``city_key``. With
    ``match_location`` the observation's location name must also equal the
    reading's location exactly. Pass ``broadcast_observations`` only when the
    caller has checked that the observations are small.
    """
    if broadcast_observations:
        observations = F.broadcast(observations)
    cond = readings["time"] == observations["localtime_epoch"]
    if match_location:
        cond = cond & (readings["location"] == observations["name"])
    return readings.join(observations, cond, "inner").select(*PAIR_COLUMNS)


def distinct_pairs(readings: DataFrame, observations: DataFrame, broadcast_observations: bool = False) -> DataFrame:
    """Same-second pairs with rows equal in every column kept once.

    A pair row is a reading row next to an observation row, so distinct pairs
    are exactly the pairs of distinct readings and distinct observations. The
    observations are de-duplicated first (small); the readings are first cut
    to those whose second has an observation, then de-duplicated on their five
    narrow columns. This shuffles far fewer bytes than de-duplicating the wide
    joined rows.
    """
    obs = observations.distinct()
    seconds = obs.select(F.col("localtime_epoch").alias("_t")).distinct()
    if broadcast_observations:
        seconds = F.broadcast(seconds)
    matched = readings.join(seconds, readings["time"] == seconds["_t"], "left_semi").distinct()
    return pair_same_second(matched, obs, broadcast_observations=broadcast_observations)


def with_time_label(df: DataFrame, pattern: str = DEFAULT_TIME_PATTERN) -> DataFrame:
    return df.withColumn("time_label", format_epoch(F.col("time"), pattern))


def city_energy_weather(
    meters: DataFrame,
    observations: DataFrame,
    city: str,
    cap: int | None = None,
    dedupe: bool = True,
    pattern: str = DEFAULT_TIME_PATTERN,
    broadcast_observations: bool = False,
) -> DataFrame:
    """Pair readings with one city's observations, drop repeats, label time.

    ``meters`` and ``observations`` are decoded rows (both with ``key``). With
    ``cap``, each input is first cut to its ``cap`` earliest rows under a total
    order, before the city filter; by default nothing is capped.
    """
    if cap is not None:
        meters = earliest_n(meters, READING_ORDER, cap)
        observations = earliest_n(observations, OBSERVATION_ORDER, cap)
        # Both sides now hold at most ``cap`` rows, a proven bound.
        broadcast_observations = True
    obs = as_observations(filter_key(observations, city))
    readings = as_readings(meters)
    if dedupe:
        pairs = distinct_pairs(readings, obs, broadcast_observations)
    else:
        pairs = pair_same_second(readings, obs, broadcast_observations=broadcast_observations)
    return with_time_label(pairs, pattern)


def join_readings_observations(meters: DataFrame, observations: DataFrame, broadcast_observations: bool = False) -> DataFrame:
    """Every reading with every observation of the same second, all cities."""
    return pair_same_second(
        as_readings(meters), as_observations(observations), broadcast_observations=broadcast_observations
    )


def location_aware_pairs(meters: DataFrame, observations: DataFrame, broadcast_observations: bool = False) -> DataFrame:
    """Readings with observations of their own city in the same second."""
    return pair_same_second(
        as_readings(meters), as_observations(observations), match_location=True, broadcast_observations=broadcast_observations
    )


def locations_with_weather(meters: DataFrame, observations: DataFrame, broadcast_observations: bool = False) -> DataFrame:
    """Distinct reading locations with a reading in some observed second."""
    seconds = observations.select(F.col("localtime_epoch").alias("_t")).distinct()
    if broadcast_observations:
        seconds = F.broadcast(seconds)
    return (
        meters.join(seconds, meters["time"] == seconds["_t"], "left_semi")
        .select("location")
        .distinct()
    )


def usage_vs_temperature(pairs: DataFrame) -> DataFrame:
    """One (temp_f, usage) point per pair row, both from the same row."""
    return pairs.select("temp_f", "usage")


def usage_timeline(pairs: DataFrame) -> DataFrame:
    """Time, label and usage per pair row, in time order; nothing aggregated."""
    return pairs.select("time", "time_label", "usage", "meter_key").orderBy(
        F.col("time").asc_nulls_first(),
        F.col("meter_key").asc_nulls_first(),
        F.col("usage").asc_nulls_first(),
    ).select("time", "time_label", "usage")


def on_day(df: DataFrame, day: _dt.date | str, col: str = "time") -> DataFrame:
    """Rows whose epoch second falls on one UTC day (a half-open range, so the
    predicate stays a plain range on the epoch column)."""
    start, end = day_bounds(day)
    return df.filter((F.col(col) >= start) & (F.col(col) < end))


def drop_usage_sentinel(meters_raw_usage: DataFrame, sentinel: str = "Null") -> DataFrame:
    """Drop rows whose raw usage text is exactly ``sentinel``, then convert
    usage to DOUBLE; real nulls and other unreadable text stay as null."""
    return meters_raw_usage.filter(~F.col("usage").eqNullSafe(sentinel)).withColumn(
        "usage", real_field(F.col("usage"))
    )


def clean_meter_series(meters_raw_usage: DataFrame, meter: str, sentinel: str = "Null") -> DataFrame:
    """One meter's readings, ``time`` renamed, sentinels dropped, in time order."""
    rows = align_time_column(filter_key(drop_usage_sentinel(meters_raw_usage, sentinel), meter))
    return rows.select("key", "localtime_epoch", "usage", "userId", "location").orderBy(
        F.col("localtime_epoch").asc_nulls_first()
    )


def _usable(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("time").isNotNull() & F.col("usage").isNotNull())


def hourly_usage_per_location(readings: DataFrame) -> DataFrame:
    """Reading count, total and mean usage per location and UTC hour."""
    return (
        _usable(readings)
        .groupBy("location", hour_start(F.col("time")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("readings"), F.sum("usage").alias("total_usage"))
        .withColumn("avg_usage", F.col("total_usage") / F.col("readings"))
    )


def daily_usage_per_meter(readings: DataFrame) -> DataFrame:
    """Reading count and usage total, minimum and maximum per meter and UTC day."""
    return (
        _usable(readings)
        .groupBy("key", epoch_day(F.col("time")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum("usage").alias("total_usage"),
            F.min("usage").alias("min_usage"),
            F.max("usage").alias("max_usage"),
        )
    )


def approx_usage_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per location: exact reading count and approximate p50, p90 and p99.

    Each quantile is a usage value of the group whose rank is within
    ``n / accuracy`` of the target rank; the sketches merge map-side.
    """
    q = F.percentile_approx("usage", [0.5, 0.9, 0.99], accuracy)
    return (
        readings.filter(F.col("usage").isNotNull())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select(
            "location",
            "readings",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


# Meter readings are expected once per 15-minute slot.
SLOT_SECONDS = 900


def reading_gaps(readings: DataFrame, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Completeness of each meter's reading grid per UTC day.

    A day has ``86400 / slot_seconds`` slots (``slot_seconds`` must divide a
    day). Per (key, day): readings,
    covered slots (slots with at least one reading), missing slots, and extra
    readings (beyond one per covered slot). Readings are first reduced per
    slot, so a meter with a huge share of rows costs one row per slot.
    """
    per_day = 86400 // slot_seconds
    slots = (
        readings.filter(F.col("key").isNotNull() & F.col("time").isNotNull())
        .withColumn("slot", F.floor(F.col("time") / F.lit(slot_seconds)))
        .groupBy("key", "slot")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("day", epoch_day(F.col("slot") * F.lit(slot_seconds)))
    )
    return slots.groupBy("key", "day").agg(
        F.sum("n").alias("readings"),
        F.count(F.lit(1)).alias("covered_slots"),
        (F.lit(per_day) - F.count(F.lit(1))).alias("missing_slots"),
        (F.sum("n") - F.count(F.lit(1))).alias("extra_readings"),
    )
