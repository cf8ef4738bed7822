"""Hourly counts of a stream whose state stays bounded.

A record is judged by its own clock alone: it is late if its hour had ended a
given time before the record was created, and mis-clocked if it lies that far
ahead. So the same records are dropped whatever the micro-batches. What
the stream remembers are the ids of counted records, which tell copies of a
delivery; those of an hour go once no record can fall into it any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.time import hour_start
from eventide.schemas import RECORD_ID
from eventide.streaming.sinks import BATCH, finished_versions, start_batches
from eventide.workspace import delete, sub

ALLOWED_HOURS = 24
COUNTS, DROPPED, SEEN = "counts", "dropped", "seen"
COUNT_SCHEMA = "category string, hour_start timestamp, views long"


def judge_times(views: DataFrame, allowed_hours: int = ALLOWED_HOURS) -> DataFrame:
    """Add the hour of each view and the reason to drop it, if there is one.
    Views without a time are left out."""
    created = F.unix_micros("timestamp") / F.lit(1_000_000.0)
    begin = F.floor(F.col("time") / 3600) * 3600
    reason = F.when(begin + 3600 <= created - 3600 * allowed_hours, "late").when(F.col("time") > created + 3600 * allowed_hours, "mis-clocked")
    return views.filter("time IS NOT NULL").withColumn("hour_start", hour_start(F.col("time"))).withColumn("reason", reason)


def start_hourly_counts(
    views: DataFrame, root: str, checkpoint: str, allowed_hours: int = ALLOWED_HOURS, processing_time: str | None = None,
) -> StreamingQuery:
    """Count views per category and hour under ``root``.

    ``views`` are decoded records with their id and ``timestamp``, in about the
    order of that timestamp. Every micro-batch adds partial counts, dropped
    records and the ids it counted, each to a folder named by the batch, so a
    batch that runs again replaces its own rows.
    """
    # Batches this run wrote whose ids are still held, with the end of their last hour.
    held: dict[int, float] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = f"{BATCH}={batch_id}"
        judged = judge_times(batch, allowed_hours)
        judged.filter("reason IS NOT NULL").dropDuplicates(list(RECORD_ID)).write.mode("overwrite").parquet(sub(root, DROPPED, part))
        fresh = judged.filter("reason IS NULL").select(*RECORD_ID, "timestamp", "category", "hour_start").distinct()
        if batch_id > 0:
            earlier = spark.read.parquet(sub(root, SEEN)).filter(F.col(BATCH) < batch_id)
            since = fresh.agg(F.min("timestamp")).first()[0]
            if since is not None:
                # Copies of a record share its timestamp, so older ids need no look.
                earlier = earlier.filter(F.col("timestamp") >= F.lit(since))
            earlier = earlier.select(*[F.col(c).alias(f"_{c}") for c in RECORD_ID])
            fresh = fresh.join(earlier, [fresh[c] == earlier[f"_{c}"] for c in RECORD_ID], "left_anti")
        fresh.write.mode("overwrite").parquet(sub(root, SEEN, part))
        counted = spark.read.schema(fresh.schema).parquet(sub(root, SEEN, part))
        counted.groupBy("category", "hour_start").agg(F.count(F.lit(1)).alias("views")).write.mode("overwrite").parquet(sub(root, COUNTS, part))
        last, created = counted.agg(F.max(F.unix_seconds("hour_start")), F.max(F.unix_seconds("timestamp"))).first()
        if last is None:
            return
        held[batch_id] = last + 3600
        for old in [b for b, end in held.items() if b != batch_id and end <= created - 3600 * allowed_hours]:
            held.pop(old)
            delete(spark, sub(root, SEEN, f"{BATCH}={old}"))

    return start_batches(views, write, checkpoint, processing_time=processing_time)


def read_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of all hours so far, those still open included."""
    if not finished_versions(spark, sub(root, COUNTS), BATCH):
        return spark.createDataFrame([], COUNT_SCHEMA)
    parts = spark.read.schema(COUNT_SCHEMA).parquet(sub(root, COUNTS))
    return parts.groupBy("category", "hour_start").agg(F.sum("views").alias("views"))
