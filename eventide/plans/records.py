"""Decoding, encoding, counting and validating raw topic records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from eventide.functions.decode import decode_envelope, decode_meters, decode_views, decode_weather, flatten_weather_document
from eventide.functions.encode import encode_delimited, encode_weather_json
from eventide.functions.time import ntz_to_epoch_seconds
from eventide.operators import delivery, quality
from eventide.operators.relational import non_null_count, row_count_by
from eventide.plans.inputs import METER_TOPIC_TABLE, TOPIC_TABLES, VIEW_TOPIC_TABLE, WEATHER_TOPIC_TABLE, records, table_path
from eventide import workspace
from eventide.schemas import RECORD_ID
from eventide.sources.landed import keep_table, register_table
from eventide.sources.topics import publish_records

QUARANTINE_TABLE = "meter_quarantine"
VALIDATION_TABLE = "meter_validation"
EVENTS_TABLE = "events"
LOST_TABLE = "lost_records"


def views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_views(records(spark, tables_dir, VIEW_TOPIC_TABLE))


def meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_meters(records(spark, tables_dir, METER_TOPIC_TABLE))


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_weather(records(spark, tables_dir, WEATHER_TOPIC_TABLE))


def decode_envelope_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View records with key and value as UTF-8 text, partition and offset kept."""
    return decode_envelope(records(spark, tables_dir, VIEW_TOPIC_TABLE), keep=("partition", "offset"))


def parse_view_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every view record decoded to key, time, category, watchTime, liked."""
    return views(spark, tables_dir)


def parse_meter_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every meter record decoded to key, time, usage, userId, location."""
    return meters(spark, tables_dir)


def parse_weather_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weather record parsed and flattened to key plus 23 fields."""
    return observations(spark, tables_dir)


def flatten_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weather record with all document fields, condition included."""
    return flatten_weather_document(records(spark, tables_dir, WEATHER_TOPIC_TABLE))


def topic_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered per topic over the three topic tables."""
    union = None
    for name in TOPIC_TABLES:
        t = records(spark, tables_dir, name).select("topic")
        union = t if union is None else union.unionByName(t)
    return row_count_by(union, "topic")


def view_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View records that carry a key (events, not distinct viewers)."""
    return non_null_count(records(spark, tables_dir, VIEW_TOPIC_TABLE), "key", "key_count")


def weather_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city query: records and records whose document failed to parse."""
    return quality.weather_parse_failures(observations(spark, tables_dir))


def validate_meter_records(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Valid decoded meter records; the rest go to a quarantine table.

    Invalid records are written with raw key, value and a reason to
    ``quarantine_path`` (a fresh folder under the checkpoint root by default),
    registered as the table ``meter_quarantine``, and the valid and invalid
    counts are kept in the table ``meter_validation``. The counts come from the written quarantine and the
    record count in the Parquet footers, so decoding is not run again for
    them.
    """
    raw = records(spark, tables_dir, METER_TOPIC_TABLE)
    flagged = quality.flag_meter_records(raw)
    path = quarantine_path or workspace.sub(workspace.run_folder(spark, "meter_quarantine"), "quarantine")
    quarantine = quality.quarantined_meter_records(flagged)
    quarantine.write.mode("overwrite").parquet(path)
    invalid = register_table(spark, QUARANTINE_TABLE, path, quarantine.schema, fmt="parquet").count()
    total = raw.count()
    counts = spark.createDataFrame([(total - invalid, invalid)], "valid bigint, invalid bigint")
    keep_table(spark, VALIDATION_TABLE, counts, workspace.sub(workspace.run_folder(spark, "meter_validation"), "counts"))
    return quality.valid_meter_records(flagged)


def stand_in_views(events: DataFrame) -> DataFrame:
    """One stand-in engagement row per shared event.

    key is the user id as text; time is ``ts`` read as UTC epoch seconds;
    category is the event type; watchTime is ``floor(value)`` when it fits an
    INT; liked is the parity of the integer at props key ``k`` (1 odd, 0 even).
    """
    value = F.col("value")
    floor_v = F.when(~F.isnan(value), F.floor(value))
    watch = F.when(floor_v.between(-(2**31), 2**31 - 1), floor_v.cast("int"))
    k = F.get_json_object("props", "$.k").try_cast("bigint")
    # A zone-less timestamp is UTC wall time; a zoned one is already an instant.
    if isinstance(events.schema["ts"].dataType, TimestampNTZType):
        seconds = ntz_to_epoch_seconds(F.col("ts"))
    else:
        seconds = F.unix_micros(F.col("ts")) / F.lit(1_000_000.0)
    return events.select(
        "event_id",
        F.col("user_id").cast("string").alias("key"),
        seconds.alias("time"),
        F.col("event_type").alias("category"),
        watch.alias("watchTime"),
        F.pmod(k, F.lit(2)).cast("int").alias("liked"),
    )


def encode_view_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared events encoded as keyed view records that decode back exactly.

    All four fields are always written, a null as an empty field, so a null
    category decodes to the empty string.
    """
    events = spark.read.parquet(table_path(tables_dir, EVENTS_TABLE))
    return encode_delimited(
        stand_in_views(events),
        "key",
        ["time", "category", "watchTime", "liked"],
        keep=("event_id",),
    )


def encode_weather_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded observations re-encoded as standard nested JSON records."""
    return encode_weather_json(observations(spark, tables_dir))


def encode_meter_records(meters_df: DataFrame) -> DataFrame:
    return encode_delimited(meters_df, "key", ["time", "userId", "usage", "location"])


def publish_meter_records(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """Decoded readings re-encoded as keyed records and published to a
    topic-shaped Parquet folder; returns the published records read back."""
    dest = destination or workspace.sub(workspace.run_folder(spark, "publish_meter_records"), "topic")
    publish_records(encode_meter_records(meters(spark, tables_dir)), dest)
    return spark.read.schema("key binary, value binary").parquet(dest)


def record_lateness_report(spark: SparkSession, tables_dir: str, late_after_s: float = 300.0) -> DataFrame:
    """How late records arrive, per topic and UTC day of their event time.

    Event time is the payload's time (views and readings) or the poll second
    (weather); arrival is the record timestamp. Each delivered record counts
    once. The figures size streaming watermarks and show mis-clocked producers.
    """
    ids = ("topic", "partition", "offset")
    arrival = (F.unix_micros("timestamp") / F.lit(1_000_000.0)).alias("arrival")
    parts = [
        decode_views(records(spark, tables_dir, VIEW_TOPIC_TABLE), keep=(*ids, "timestamp"))
        .select(*ids, F.col("time").alias("event_time"), arrival),
        decode_meters(records(spark, tables_dir, METER_TOPIC_TABLE), keep=(*ids, "timestamp"))
        .select(*ids, F.col("time").cast("double").alias("event_time"), arrival),
        decode_weather(records(spark, tables_dir, WEATHER_TOPIC_TABLE), keep=(*ids, "timestamp"))
        .select(*ids, F.col("localtime_epoch").cast("double").alias("event_time"), arrival),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return quality.lateness_report(union.distinct(), late_after_s)


def topic_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition, the records that were lost or delivered twice. The
    first and last offset of every loss are kept in the table ``lost_records``."""
    union = reduce(DataFrame.union, [records(spark, tables_dir, name).select(*RECORD_ID) for name in TOPIC_TABLES])
    blocks = workspace.materialize(delivery.offset_blocks(union), spark, "delivery-audit")
    path = workspace.sub(workspace.run_folder(spark, "lost_records"), "runs")
    runs = keep_table(spark, LOST_TABLE, delivery.missing_runs(blocks), path)
    return delivery.delivery_audit(blocks, runs)
