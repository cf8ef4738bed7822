"""Publishing, start positions, finished snapshots and kept counts."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventide.functions.decode import decode_meters
from eventide.plans import modeling, records, streams
from eventide.schemas import RECORD_ID, RECORD_SCHEMA
from eventide.sources.topics import KafkaConnection, kafka_read_options, publish_records, publish_stream, read_records, read_topic_stream
from eventide.streaming import sinks
from eventide.streaming.ingest import ingest_topic
from tests.conftest import ODD


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _made_up_records(spark, n):
    """Readings made up for the test."""
    value = F.concat(F.col("id").cast("string"), F.lit(",7,1.5,Berlin"))
    return spark.range(0, n, 1, 3).select(F.lit("m").cast("binary").alias("key"), value.cast("binary").alias("value"))


def test_published_records_have_their_own_ids(spark):
    topic = os.path.join(_folder(), "readings")
    for _ in range(2):
        publish_records(_made_up_records(spark, 10), topic)
    published = read_records(spark, topic)
    assert published.count() == 20
    assert published.select(*RECORD_ID).distinct().count() == 20
    assert {r.topic for r in published.select("topic").collect()} == {"readings"}
    assert published.filter("timestamp is null or key is null").count() == 0


def test_published_stream_keeps_every_record(spark):
    folder = _folder()
    source, target = os.path.join(folder, "source"), os.path.join(folder, "target")
    publish_records(_made_up_records(spark, 10), source)
    stream = read_topic_stream(spark, source, max_files_per_trigger=1)
    sinks.await_all(publish_stream(stream, target, os.path.join(folder, "checkpoint")))
    published = read_records(spark, target)
    assert sorted(bytes(r.value) for r in published.collect()) == sorted(bytes(r.value) for r in read_records(spark, source).collect())
    assert published.select(*RECORD_ID).distinct().count() == 10


def _topic_with_offsets(spark):
    """Ten records made up for the test: offsets 0-4 of two partitions, a minute apart."""
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(b"m", f"{o},7,1.5,Berlin".encode(), "t", p, o, start + dt.timedelta(minutes=o), 0) for p in (0, 1) for o in range(5)]
    path = os.path.join(_folder(), "t")
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(path)
    return path, start


def _landed_ids(spark, path, **reading):
    folder = _folder()
    data = os.path.join(folder, "data")
    decoder = lambda df: decode_meters(df, keep=("partition", "offset"))
    sinks.await_all(ingest_topic(spark, path, decoder, data, os.path.join(folder, "checkpoint"), reading=reading, fmt="parquet"))
    return sorted((r.partition, r.offset) for r in spark.read.parquet(data).collect())


def test_streams_start_midway(spark):
    path, start = _topic_with_offsets(spark)
    offsets = json.dumps({"t": {"0": 3, "1": -2}})
    assert _landed_ids(spark, path, starting_offsets=offsets) == [(0, 3), (0, 4)] + [(1, o) for o in range(5)]
    late = start + dt.timedelta(minutes=4)
    assert _landed_ids(spark, path, starting_time=late) == [(0, 4), (1, 4)]
    for moving in ("latest", json.dumps({"t": {"0": -1}})):
        with pytest.raises(ValueError):
            read_topic_stream(spark, path, starting_offsets=moving)
    # Broker address made up for the test.
    assert kafka_read_options("t", KafkaConnection("broker:9092"), starting_time=start)["startingTimestamp"] == "1704067200000"


def test_unfinished_snapshots_are_passed_over(spark):
    root = os.path.join(_folder(), "table")
    assert sinks.read_latest_snapshot(spark, root) is None
    for version, text in enumerate(("whole", "cut off")):
        spark.createDataFrame([(text,)], "v string").write.parquet(os.path.join(root, f"version={version}"))
    os.remove(os.path.join(root, "version=1", "_SUCCESS"))  # as a write that never finished
    assert [r.v for r in sinks.read_latest_snapshot(spark, root).collect()] == ["whole"]


def test_landed_data_is_reused(spark):
    data, run = streams.land_topic(spark, ODD, "meter_records", decode_meters, "reuse")
    files = lambda: sorted(os.path.join(at, f) for at, _, names in os.walk(os.path.dirname(os.path.dirname(run))) for f in names)
    before = files()
    rows = streams.read_landed_json(spark, ODD, landed=data).count()
    assert streams.register_landed_table(spark, ODD, landed=data).count() == rows
    assert streams.drop_landed_table(spark, ODD, landed=data).count() == rows
    assert files() == before


def test_counts_are_kept_in_tables(spark):
    valid = records.validate_meter_records(spark, ODD).count()
    counts = spark.table(records.VALIDATION_TABLE).first()
    assert counts.valid == valid and counts.valid + counts.invalid == read_records(spark, os.path.join(ODD, "meter_records.parquet")).count()
    sample = modeling.sample_meter_features(spark, ODD).count()
    sizes = spark.table(modeling.SAMPLE_SIZES_TABLE).first()
    assert sizes.train_rows + sizes.test_rows == sample
