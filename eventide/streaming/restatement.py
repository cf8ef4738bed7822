"""Daily usage that is published every night and corrected as readings arrive late.

A run looks only at the readings created since the last finished one and adds
their sums to the totals published before. It writes a folder of its own, named by
the midnight it reaches. A run that was broken off has no finished folder, so the
next one takes its readings again and replaces what it left. Finished folders
never change.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import day_bounds, epoch_day, in_label_range
from eventide.operators.relational import distinct_records
from eventide.streaming.sinks import finished_versions
from eventide.workspace import sub

RUN = "through"
VERSION_SCHEMA = (
    "key string, day date, version int, run_at timestamp, new_readings bigint, new_usage double, readings bigint, total_usage double")
_DAY = 86400


def publish_daily_usage(readings: DataFrame, root: str, through: _dt.date | str) -> None:
    """Publish every version due up to midnight UTC at the start of ``through``.

    ``readings`` carry their record id and ``timestamp``. Each midnight gives one
    version to every meter and day that gained readings since the midnight before.
    Nights that were missed are caught up in the same pass, with the versions they
    would have had. A midnight that was already reached changes nothing.
    """
    spark = readings.sparkSession
    reached = day_bounds(through)[0]
    since = max(finished_versions(spark, root, RUN), default=None)
    if since is not None and since >= reached:
        return
    fresh = readings.filter(F.col("timestamp") < F.timestamp_seconds(F.lit(reached)))
    if since is not None:
        fresh = fresh.filter(F.col("timestamp") >= F.timestamp_seconds(F.lit(since)))
    usable = distinct_records(fresh.filter(F.col("usage").isNotNull() & in_label_range(F.col("time"))), ["key", "time", "usage", "timestamp"])
    midnight = F.timestamp_seconds((F.floor(F.unix_seconds("timestamp") / _DAY) + 1) * _DAY)
    gained = usable.groupBy("key", epoch_day(F.col("time")).alias("day"), midnight.alias("run_at")).agg(
        F.count(F.lit(1)).alias("new_readings"), F.sum("usage").alias("new_usage"))

    runs = Window.partitionBy("key", "day").orderBy("run_at")
    so_far = runs.rowsBetween(Window.unboundedPreceding, 0)
    added = gained.select(
        "*", F.row_number().over(runs).alias("_nth"), F.sum("new_readings").over(so_far).alias("_readings"),
        F.sum("new_usage").over(so_far).alias("_usage"))
    newest = read_daily_usage(spark, root).groupBy(F.col("key").alias("_key"), F.col("day").alias("_day")).agg(
        F.max(F.struct("version", "readings", "total_usage")).alias("_last"))
    joined = added.join(newest, added["key"].eqNullSafe(newest["_key"]) & (added["day"] == newest["_day"]), "left")

    def after(last: str, more: str):
        return F.coalesce(F.col(f"_last.{last}"), F.lit(0)) + F.col(more)

    joined.select(
        "key", "day", after("version", "_nth").alias("version"), "run_at", "new_readings", "new_usage",
        after("readings", "_readings").alias("readings"), after("total_usage", "_usage").alias("total_usage"),
    ).write.mode("overwrite").parquet(sub(root, f"{RUN}={reached}"))


def read_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """All versions published by finished runs."""
    finished = [sub(root, f"{RUN}={run}") for run in sorted(finished_versions(spark, root, RUN))]
    if not finished:
        return spark.createDataFrame([], VERSION_SCHEMA)
    return spark.read.schema(VERSION_SCHEMA).parquet(*finished)
