"""Meter and weather reports and the same-second energy/weather analysis."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import workspace
from eventide.functions.decode import decode_meters, decode_weather
from eventide.functions.time import DEFAULT_TIME_PATTERN, day_bounds, format_epoch, utc_midnight
from eventide.operators import asof, energy, plausibility, series
from eventide.operators.relational import (
    ascending_nulls_first,
    distinct_records,
    distinct_values,
    earliest_n,
    filter_key,
    key_bytes_equal,
    value_at_position,
)
from eventide.plans.inputs import (
    ANALYSIS_CAP,
    ANALYSIS_CITY,
    ANALYSIS_DAY,
    ANALYSIS_METER,
    METER_TOPIC_TABLE,
    PREVIEW_ROWS,
    RUN_DATE,
    SERIES_DAYS,
    WEATHER_TOPIC_TABLE,
    records,
)
from eventide.plans.records import meters, observations
from eventide.plans.sizing import checked_side
from eventide.schemas import OBSERVATION_FIELDS, RECORD_ID
from eventide.streaming import restatement

# Distinct observed seconds are 8-byte values; a few million stay small.
OBSERVED_SECONDS_BROADCAST_ROWS = 4_000_000


def city_observations(spark: SparkSession, tables_dir: str, city: str) -> DataFrame:
    """One city's decoded observations. The exact-key test runs on the raw
    key bytes, so the Parquet scan skips other cities before any parsing."""
    return decode_weather(records(spark, tables_dir, WEATHER_TOPIC_TABLE).filter(key_bytes_equal(city)))


def meter_readings_of(spark: SparkSession, tables_dir: str, meter: str, raw_usage: bool = False) -> DataFrame:
    raw = records(spark, tables_dir, METER_TOPIC_TABLE).filter(key_bytes_equal(meter))
    return decode_meters(raw, raw_usage=raw_usage)


def delivered_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded readings with their record id (topic, partition, offset)."""
    return decode_meters(records(spark, tables_dir, METER_TOPIC_TABLE), keep=RECORD_ID)


def _once(readings: DataFrame, cols: list[str]) -> DataFrame:
    """``cols`` of each delivered record once: copies of a fetch share the
    record id and are dropped; retries at other offsets stay."""
    return distinct_records(readings, cols).select(*cols)


# Simple reports over decoded readings and observations.


def distinct_reading_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reading times of the meter stream, null included."""
    return distinct_values(meters(spark, tables_dir), "time")


def distinct_meter_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct location labels sent by meters, compared exactly."""
    return distinct_values(meters(spark, tables_dir), "location")


def earliest_readings(spark: SparkSession, tables_dir: str, n: int = ANALYSIS_CAP) -> DataFrame:
    """The n earliest readings under a total order (time, then the rest)."""
    return earliest_n(meters(spark, tables_dir), energy.READING_ORDER, n)


def earliest_observations(spark: SparkSession, tables_dir: str, n: int = ANALYSIS_CAP) -> DataFrame:
    """The n earliest observations under a total order (localtime_epoch first)."""
    return earliest_n(observations(spark, tables_dir), energy.OBSERVATION_ORDER, n).select(
        "key", *OBSERVATION_FIELDS
    )


def observation_preview(spark: SparkSession, tables_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The n latest observations: localtime_epoch descending with nulls last,
    then key and the other fields ascending with nulls first."""
    others = [c for c in ["key", *OBSERVATION_FIELDS] if c != "localtime_epoch"]
    order = [F.col("localtime_epoch").desc_nulls_last(), *ascending_nulls_first(others)]
    return observations(spark, tables_dir).orderBy(*order).limit(n)


def filter_meter_key(spark: SparkSession, tables_dir: str, meter: str = ANALYSIS_METER) -> DataFrame:
    """Decoded readings of one meter, by exact key."""
    return filter_key(meter_readings_of(spark, tables_dir, meter), meter)


def filter_weather_city(spark: SparkSession, tables_dir: str, city: str = ANALYSIS_CITY) -> DataFrame:
    """Decoded observations of one city, by exact key."""
    return filter_key(city_observations(spark, tables_dir, city), city)


def sample_meter_readings(spark: SparkSession, tables_dir: str, position: int = 1) -> DataFrame:
    """Every reading of the meter found at ``position`` in (time, key) order.

    The chosen key comes from a top-k of ``position + 1`` rows, so the
    broadcast side of the semi join is one row by construction.
    """
    readings = meters(spark, tables_dir)
    order = ascending_nulls_first(["time", "key"])
    chosen = value_at_position(readings.select("time", "key"), order, position, "key")
    chosen = F.broadcast(chosen.select(F.col("key").alias("_k")))
    return readings.join(chosen, readings["key"] == chosen["_k"], "left_semi")


def format_reading_time(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_TIME_PATTERN) -> DataFrame:
    """Every reading with a UTC time label; the epoch value is kept."""
    return meters(spark, tables_dir).withColumn("time_label", format_epoch(F.col("time"), pattern))


def stamp_run_date(spark: SparkSession, tables_dir: str, as_of: str | None = RUN_DATE) -> DataFrame:
    """Every reading with time replaced by midnight UTC of the run date
    (today's date when ``as_of`` is None)."""
    return meters(spark, tables_dir).select(
        "key", utc_midnight(as_of).alias("time"), "usage", "userId", "location"
    )


def drop_usage_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings without the text sentinel 'Null' as usage, usage as DOUBLE."""
    raw = decode_meters(records(spark, tables_dir, METER_TOPIC_TABLE), raw_usage=True)
    return energy.drop_usage_sentinel(raw)


def clean_meter_series(spark: SparkSession, tables_dir: str, meter: str = ANALYSIS_METER) -> DataFrame:
    """One meter's cleaned readings in time order, time renamed localtime_epoch."""
    return energy.clean_meter_series(meter_readings_of(spark, tables_dir, meter, raw_usage=True), meter)


def hourly_usage_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage per location and UTC hour, each delivered record counted once."""
    readings = delivered_readings(spark, tables_dir).filter(
        F.col("time").isNotNull() & F.col("usage").isNotNull()
    )
    return energy.hourly_usage_per_location(_once(readings, ["location", "time", "usage"]))


def daily_usage_per_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and usage total, min and max per meter and UTC day, each
    delivered record counted once."""
    readings = delivered_readings(spark, tables_dir).filter(
        F.col("time").isNotNull() & F.col("usage").isNotNull()
    )
    return energy.daily_usage_per_meter(_once(readings, ["key", "time", "usage"]))


def approx_usage_quantiles_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate usage median, p90 and p99 per location, each delivered
    record counted once."""
    readings = delivered_readings(spark, tables_dir).filter(F.col("usage").isNotNull())
    return energy.approx_usage_quantiles(_once(readings, ["location", "usage"]))


# Same-second pairing of readings and observations.


def checked_observations(spark: SparkSession, obs: DataFrame, job: str) -> tuple[DataFrame, bool]:
    """Decoded observations stored once, with whether they may be broadcast."""
    return checked_side(spark, obs, job)


def join_readings_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with every observation of the same second, all cities."""
    obs, small = checked_observations(spark, observations(spark, tables_dir), "observations")
    return energy.join_readings_observations(meters(spark, tables_dir), obs, broadcast_observations=small)


def location_aware_energy_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with observations of their own city in the same second."""
    obs, small = checked_observations(spark, observations(spark, tables_dir), "observations")
    return energy.location_aware_pairs(meters(spark, tables_dir), obs, broadcast_observations=small)


def locations_with_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading locations with a reading in a second some city was observed."""
    seconds = observations(spark, tables_dir).select("localtime_epoch").distinct()
    seconds, small = checked_side(spark, seconds, "observed_seconds", max_rows=OBSERVED_SECONDS_BROADCAST_ROWS)
    return energy.locations_with_weather(meters(spark, tables_dir), seconds, broadcast_observations=small)


def city_pairs(spark: SparkSession, tables_dir: str, city: str = ANALYSIS_CITY) -> DataFrame:
    """Distinct same-second pairs of all readings and one city's observations.

    The city's observations are de-duplicated, stored once and counted; they
    are broadcast to the readings when the count is within the bound.
    """
    obs, small = checked_observations(spark, city_observations(spark, tables_dir, city).distinct(), "city_observations")
    return energy.city_energy_weather(meters(spark, tables_dir), obs, city, broadcast_observations=small)


def city_energy_weather(spark: SparkSession, tables_dir: str, city: str = ANALYSIS_CITY) -> DataFrame:
    """Readings paired with one city's same-second observations, repeated
    rows once, time labelled."""
    return city_pairs(spark, tables_dir, city)


def city_energy_weather_capped(
    spark: SparkSession, tables_dir: str, cap: int = ANALYSIS_CAP, city: str = ANALYSIS_CITY
) -> DataFrame:
    """The capped analysis input: each table cut to its ``cap`` earliest rows
    before the city filter, then paired, de-duplicated and labelled."""
    return energy.city_energy_weather(meters(spark, tables_dir), observations(spark, tables_dir), city, cap=cap)


def usage_vs_temperature(spark: SparkSession, tables_dir: str, city: str = ANALYSIS_CITY) -> DataFrame:
    """(temp_f, usage) of every same-second pair of the analysis city."""
    return energy.usage_vs_temperature(city_pairs(spark, tables_dir, city))


def usage_timeline(spark: SparkSession, tables_dir: str, city: str = ANALYSIS_CITY) -> DataFrame:
    """Usage of every pair of the analysis city in time order, labelled."""
    return energy.usage_timeline(city_pairs(spark, tables_dir, city))


def daily_usage_timeline(
    spark: SparkSession, tables_dir: str, day: str = ANALYSIS_DAY, city: str = ANALYSIS_CITY
) -> DataFrame:
    """The usage timeline for one UTC day."""
    return energy.usage_timeline(energy.on_day(city_pairs(spark, tables_dir, city), day))


def readings_on_day(spark: SparkSession, tables_dir: str, day: str = ANALYSIS_DAY, city: str = ANALYSIS_CITY) -> DataFrame:
    """Pairs of the analysis city whose reading falls on one UTC day."""
    return energy.on_day(city_pairs(spark, tables_dir, city), day)


def meter_reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and UTC day: readings, covered and missing 15-minute slots
    and extra readings, each delivered record counted once."""
    readings = delivered_readings(spark, tables_dir).filter(F.col("key").isNotNull() & F.col("time").isNotNull())
    return energy.reading_gaps(_once(readings, ["key", "time"]))


def usage_with_latest_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered reading with the newest earlier observation of its city."""
    weather = decode_weather(records(spark, tables_dir, WEATHER_TOPIC_TABLE), keep=("timestamp", "partition", "offset"))
    return asof.with_latest_weather(delivered_readings(spark, tables_dir), weather)


def implausible_readings(spark: SparkSession, tables_dir: str, factor: float = plausibility.SPIKE_FACTOR) -> DataFrame:
    """Readings that are negative or more than ``factor`` times the usual level
    of their meter. Each delivered reading is judged once."""
    return plausibility.implausible_readings(*readings_with_medians(spark, tables_dir), factor)


def readings_with_medians(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Delivered readings with a key and usage, once each, and the median usage
    of every meter."""
    once = _once(delivered_readings(spark, tables_dir), [*RECORD_ID, "key", "time", "usage", "location"])
    usable = workspace.materialize(once.filter("key IS NOT NULL AND usage IS NOT NULL"), spark, "implausible-readings")
    medians, small = checked_side(spark, plausibility.median_usage(usable), "usage-medians")
    return usable, F.broadcast(medians) if small else medians


def regular_meter_series(spark: SparkSession, tables_dir: str, first: str = SERIES_DAYS[0], end: str = SERIES_DAYS[1]) -> DataFrame:
    """Every meter's usage in even 15-minute slots from the day ``first`` up to
    midnight at the start of ``end``, with gaps filled along straight lines."""
    once = _once(delivered_readings(spark, tables_dir), [*RECORD_ID, "key", "time", "usage"])
    return series.regular_series(once, day_bounds(first)[0], day_bounds(end)[0])


def restate_daily_usage(spark: SparkSession, tables_dir: str, root: str | None = None, through: str | None = None) -> DataFrame:
    """Every published version of each meter's daily usage, after all nights up to
    ``through`` (by default, until every record is seen).

    With the ``root`` of earlier runs only the nights since then are worked
    through.
    """
    root = root or workspace.sub(workspace.run_folder(spark, "restate_daily_usage"), "versions")
    raw = records(spark, tables_dir, METER_TOPIC_TABLE)
    if through is None:
        newest = raw.agg(F.max(F.unix_seconds("timestamp"))).first()[0]
        if newest is None:
            return restatement.read_daily_usage(spark, root)
        through = dt.date(1970, 1, 1) + dt.timedelta(days=newest // 86400 + 1)
    restatement.publish_daily_usage(decode_meters(raw, keep=(*RECORD_ID, "timestamp")), root, through)
    return restatement.read_daily_usage(spark, root)
