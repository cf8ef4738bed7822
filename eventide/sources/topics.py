"""Reading and publishing keyed topic records.

Two transports share one record schema (``key``/``value`` bytes plus topic,
partition, offset, timestamp and timestampType):

* ``kafka``: a broker topic, read with Spark's Kafka source.
* ``files``: a topic-shaped folder (or one file) of Parquet records, read with
  the file stream source. It is what tests and offline runs use.
"""

from __future__ import annotations

import datetime as _dt
import json
import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.schemas import RECORD_SCHEMA

# Login module for SASL/PLAIN authentication with a Kafka broker.
PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"


@dataclass(frozen=True)
class KafkaConnection:
    """Broker address and SASL/PLAIN credentials (passed in, never stored)."""

    bootstrap_servers: str
    username: str | None = None
    password: str | None = None
    security_protocol: str = "SASL_SSL"
    extra: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers}
        if self.username is not None:
            opts.update(
                {
                    "kafka.security.protocol": self.security_protocol,
                    "kafka.sasl.mechanism": "PLAIN",
                    "kafka.ssl.endpoint.identification.algorithm": "https",
                    "kafka.sasl.jaas.config": (
                        f'{PLAIN_LOGIN_MODULE} required username="{self.username}" '
                        f'password="{self.password}";'
                    ),
                }
            )
        opts.update(self.extra)
        return opts


def kafka_read_options(
    topic: str,
    conn: KafkaConnection,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
    starting_time: _dt.datetime | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source subscribing to one topic.

    ``max_offsets_per_trigger`` bounds each micro-batch, so a backlog is
    consumed in batches of a known size instead of one huge first batch.
    ``starting_time`` (with a time zone) takes the place of offsets.
    """
    opts = conn.options()
    opts.update(
        {
            "subscribe": topic,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": str(fail_on_data_loss).lower(),
        }
    )
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if starting_time is not None:
        opts["startingTimestamp"] = str(int(starting_time.timestamp() * 1000))
    return opts


def _stream_path(path: str) -> str:
    """A glob that matches exactly ``path``, a single file or a folder.

    The file stream source rejects a plain file path (it wants a folder as
    partition base), but a glob is listed instead: a matched file is read as
    is and a matched folder is read with all its files. A one-character class
    on the last character makes the path a glob without matching anything
    else.
    """
    path = path.rstrip("/")
    last = path[-1]
    if last in "[]{}*?\\":
        return path
    return f"{path[:-1]}[{last}]"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of a topic-shaped Parquet file or folder."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


_ANY_AGE = "36500d"


def _from_start(records: DataFrame, starting_offsets: str, starting_time: _dt.datetime | None) -> DataFrame:
    """Records of a topic folder from a start position on. The position is a
    fixed one, so a restarted query finds the same records."""
    if starting_time is not None:
        return records.filter(F.col("timestamp") >= F.lit(starting_time))
    if starting_offsets == "earliest":
        return records
    if starting_offsets == "latest":
        raise ValueError("a topic folder has no fixed latest position; start from offsets or a time")
    earlier = F.lit(False)
    for topic, partitions in json.loads(starting_offsets).items():
        for partition, offset in partitions.items():
            if offset == -1:
                raise ValueError("a topic folder has no fixed latest position (-1); name an offset")
            same = (F.col("topic") == topic) & (F.col("partition") == int(partition))
            earlier = earlier | (same & (F.col("offset") < offset))
    return records.filter(~F.coalesce(earlier, F.lit(False)))


def read_topic_stream(
    spark: SparkSession,
    source: str,
    transport: str = "files",
    conn: KafkaConnection | None = None,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    starting_time: _dt.datetime | None = None,
) -> DataFrame:
    """Subscribe to one topic as a stream of raw records.

    ``starting_offsets`` is "earliest" or JSON such as
    ``{"views": {"0": 120}}``; partitions it does not name start at their first
    record. ``starting_time`` starts at that record time instead.

    With ``kafka``, ``source`` is the topic name, and "latest" is allowed too.
    With ``files``, ``source`` is a Parquet folder or file. Unless
    ``fail_on_data_loss`` is set, files that vanish before they are read are
    skipped, the file analogue of tolerating lost offsets.
    """
    if transport == "kafka":
        if conn is None:
            raise ValueError("the kafka transport needs a KafkaConnection")
        reader = spark.readStream.format("kafka").options(
            **kafka_read_options(source, conn, starting_offsets, fail_on_data_loss, max_offsets_per_trigger, starting_time)
        )
        return reader.load().select(*RECORD_SCHEMA.fieldNames())
    if transport != "files":
        raise ValueError(f"unknown transport {transport!r}")
    # Files may keep old dates when they are copied or written late. By default
    # the source skips files a week older than the newest one it has seen.
    reader = spark.readStream.schema(RECORD_SCHEMA).option("maxFileAge", _ANY_AGE)
    reader = reader.option("ignoreMissingFiles", str(not fail_on_data_loss).lower())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _from_start(reader.parquet(_stream_path(source)), starting_offsets, starting_time)


def _as_delivered(records: DataFrame, folder: str) -> DataFrame:
    """Give ``key``/``value`` records the columns a topic reader delivers, with
    offsets after those the folder already holds."""
    try:
        published = records.sparkSession.read.schema(RECORD_SCHEMA).parquet(folder)
        last = published.agg(F.max("offset")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    # The low 33 bits of the id count the rows of one partition.
    nth = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return records.select(
        "key",
        "value",
        F.lit(posixpath.basename(folder.rstrip("/"))).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (nth + F.lit(0 if last is None else last + 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish_records(
    records: DataFrame,
    destination: str,
    transport: str = "files",
    conn: KafkaConnection | None = None,
) -> None:
    """Write ``key``/``value`` records to a Kafka topic or a Parquet folder.

    The files transport appends, so a folder grows like a topic and a file
    stream reading it sees the new files. The topic is named after the folder,
    and every record gets its own partition and offset. One job at a time may
    publish to a folder.
    """
    kv = records.select("key", "value")
    if transport == "kafka":
        if conn is None:
            raise ValueError("the kafka transport needs a KafkaConnection")
        kv.write.format("kafka").options(**conn.options()).option("topic", destination).save()
        return
    if transport != "files":
        raise ValueError(f"unknown transport {transport!r}")
    _as_delivered(kv, destination).write.mode("append").parquet(destination)


def publish_stream(
    records: DataFrame,
    destination: str,
    checkpoint: str,
    transport: str = "files",
    conn: KafkaConnection | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Publish a stream's ``key``/``value`` records as they arrive.

    Delivery is at least once: a batch that failed half-way is published again
    under new offsets. The query stops when the input is used up, unless
    ``processing_time`` sets an interval.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_records(batch, destination, transport, conn)

    writer = records.select("key", "value").writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()
