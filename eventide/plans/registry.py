"""Meter readings checked against the meter registry table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import registry
from eventide.operators.relational import distinct_records
from eventide.plans.inputs import METER_TOPIC_TABLE, records, table_path
from eventide.plans.records import observations
from eventide.functions.decode import decode_meters
from eventide.schemas import RECORD_ID

SITES_TABLE = "meter_sites"


def sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, SITES_TABLE))


def _readings_once(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Columns of every delivered meter reading, without redelivered copies."""
    decoded = decode_meters(records(spark, tables_dir, METER_TOPIC_TABLE), keep=RECORD_ID)
    return distinct_records(decoded, cols).select(*cols)


def unregistered_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters that send readings but are missing from the registry, with their
    reading count and first and last reading time. Each delivered reading
    counts once."""
    return registry.unregistered_meters(_readings_once(spark, tables_dir, "key", "time"), sites(spark, tables_dir))


def meter_location_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered meters whose sent location label disagrees with the registry
    (ignoring case and surrounding spaces), with the readings per label. Each
    delivered reading counts once."""
    return registry.location_mismatches(_readings_once(spark, tables_dir, "key", "location"), sites(spark, tables_dir))


def usage_per_registered_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly usage per registered location, under canonical city names.

    Each delivered reading counts once and is attributed to the location its
    meter is registered at; registry spellings are matched to the weather
    documents' city names ignoring case and surrounding spaces.
    """
    once = _readings_once(spark, tables_dir, "key", "time", "usage")
    names = observations(spark, tables_dir).select("name")
    return registry.hourly_usage_by_registered_location(once, sites(spark, tables_dir), names)
