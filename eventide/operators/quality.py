"""Data-quality checks on decoded records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.decode import decode_meters, utf8
from eventide.functions.fields import split_fields
from eventide.functions.time import epoch_day
from eventide.schemas import OBSERVATION_FIELDS


def flag_meter_records(records: DataFrame) -> DataFrame:
    """Decode meter records and add ``reason``: null when the record is valid.

    A record is valid when its value has at least four fields, time, userId
    and usage decode to non-null values and the location holds more than
    white space. Otherwise ``reason`` names the first failed check. Raw
    ``raw_key`` and ``raw_value`` bytes are kept for the quarantine.
    """
    decoded = decode_meters(
        records.withColumn("raw_key", F.col("key")).withColumn("raw_value", F.col("value")),
        keep=("partition", "offset", "raw_key", "raw_value"),
    )
    n_fields = F.size(split_fields(utf8("raw_value")))
    reason = (
        F.when(F.col("raw_value").isNull(), "null value")
        .when(n_fields < 4, "fewer than four fields")
        .when(F.col("time").isNull(), "unreadable time")
        .when(F.col("userId").isNull(), "unreadable userId")
        .when(F.col("usage").isNull(), "unreadable usage")
        .when(~F.col("location").rlike(r"\S"), "empty location")
    )
    return decoded.withColumn("reason", reason)


def valid_meter_records(flagged: DataFrame) -> DataFrame:
    return flagged.filter(F.col("reason").isNull()).select(
        "key", "time", "usage", "userId", "location", "partition", "offset"
    )


def quarantined_meter_records(flagged: DataFrame) -> DataFrame:
    return flagged.filter(F.col("reason").isNotNull()).select(
        F.col("raw_key").alias("key"), F.col("raw_value").alias("value"), "partition", "offset", "reason"
    )


def weather_parse_failures(observations: DataFrame) -> DataFrame:
    """Per key: records, and records whose 23 decoded fields are all null."""
    all_null = F.lit(True)
    for c in OBSERVATION_FIELDS:
        all_null = all_null & F.col(c).isNull()
    return observations.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(all_null, 1)).alias("failed"),
    )


def lateness_report(deliveries: DataFrame, late_after_s: float = 300.0, accuracy: int = 10000) -> DataFrame:
    """Arrival lateness per topic and UTC day of the payload's event time.

    ``deliveries`` has ``topic``, ``event_time`` (epoch seconds from the
    payload) and ``arrival`` (epoch seconds of the record timestamp). Lateness
    is arrival minus event time. Per group: records; late records (lateness
    above ``late_after_s``); early records (event time after arrival, a
    mis-clocked producer); approximate median and 99th percentile and the
    maximum lateness. Records without an event time form the group with a null
    day and no lateness figures.
    """
    lateness = F.col("arrival") - F.col("event_time")
    q = F.percentile_approx(lateness, [0.5, 0.99], accuracy)
    return (
        deliveries.withColumn("day", epoch_day(F.col("event_time")))
        .groupBy("topic", "day")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(lateness > late_after_s, 1)).alias("late_records"),
            F.count(F.when(lateness < 0, 1)).alias("early_records"),
            q.alias("_q"),
            F.max(lateness).alias("max_lateness_s"),
        )
        .select(
            "topic",
            "day",
            "records",
            "late_records",
            "early_records",
            F.col("_q")[0].alias("p50_lateness_s"),
            F.col("_q")[1].alias("p99_lateness_s"),
            "max_lateness_s",
        )
    )
