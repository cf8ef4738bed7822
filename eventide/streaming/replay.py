"""Read a topic again and publish its good records once each.

The records are first staged, so that a producer's retries are found whatever the
order of delivery: a retry may arrive before the record it repeats. The judged
records are then published as a stream. Every micro-batch writes its own folder, so
one that runs again after a failure replaces its records and adds none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.quality import flag_meter_records
from eventide.schemas import RECORD_SCHEMA
from eventide.sources.topics import KafkaConnection, publish_records
from eventide.streaming.sinks import BATCH, start_batches
from eventide.workspace import sub

RETRY_SECONDS = 300
_ROWS_PER_BATCH = 1 << 33


def without_retries(records: DataFrame, within: int = RETRY_SECONDS) -> DataFrame:
    """Leave out records that repeat the key and value of one created at most
    ``within`` seconds before. Nulls equal each other; records created at the same
    time follow each other by partition and offset. Every record is there once."""
    same = Window.partitionBy("key", "value").orderBy("timestamp", "partition", "offset")
    since = F.unix_micros("timestamp") - F.unix_micros(F.lag("timestamp").over(same))
    return records.withColumn("_since", since).filter(F.col("_since").isNull() | (F.col("_since") > within * 1_000_000)).drop("_since")


def start_publishing(
    records: DataFrame, topic: str, quarantine: str, checkpoint: str, conn: KafkaConnection | None = None,
) -> StreamingQuery:
    """Publish valid meter records with their key and value unchanged, and write
    all others to ``quarantine`` with a reason.

    ``topic`` is a topic-shaped folder, where each record gets its own partition,
    offset and timestamp. With ``conn`` it is a broker's topic, to which a batch
    that runs again is sent again.
    """
    name = topic.rstrip("/").rpartition("/")[2]

    def write(batch: DataFrame, batch_id: int) -> None:
        flagged = flag_meter_records(batch)
        bad = flagged.filter("reason IS NOT NULL").select(F.col("raw_key").alias("key"), F.col("raw_value").alias("value"), "partition", "offset", "reason")
        bad.write.mode("overwrite").parquet(sub(quarantine, f"{BATCH}={batch_id}"))
        good = flagged.filter("reason IS NULL").select(F.col("raw_key").alias("key"), F.col("raw_value").alias("value"))
        if conn is not None:
            publish_records(good, topic, "kafka", conn)
            return
        # The low 33 bits of the id count the rows of one partition.
        nth = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROWS_PER_BATCH - 1))
        sent = good.select(
            "key", "value", F.lit(name).alias("topic"), F.spark_partition_id().alias("partition"),
            (nth + F.lit(batch_id * _ROWS_PER_BATCH)).alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
        sent.select(*RECORD_SCHEMA.fieldNames()).write.mode("overwrite").parquet(sub(topic, f"{BATCH}={batch_id}"))

    return start_batches(records, write, checkpoint)
