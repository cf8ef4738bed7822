"""Hourly counts, file compaction and replays over micro-batches and restarts."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.functions.decode import decode_meters, decode_views
from eventide.plans import streams
from eventide.schemas import METER_SCHEMA, RECORD_ID, RECORD_SCHEMA
from eventide.sources.topics import read_records, read_topic_stream
from eventide.streaming import compaction, hourly, replay, sinks
from eventide.streaming.ingest import stop_after_batches
from tests import helpers
from tests.conftest import ODD, SF01

UTC = dt.timezone.utc


def _expected_hours(spark, tables):
    keep = (*RECORD_ID, "timestamp")
    rows = decode_views(read_records(spark, os.path.join(tables, "view_records.parquet")), keep=keep)
    rows = rows.withColumn("created", F.unix_micros("timestamp") / F.lit(1_000_000.0)).collect()
    counts, dropped = Counter(), Counter()
    for r in {tuple(r[c] for c in RECORD_ID): r for r in rows}.values():
        if r["time"] is None:
            continue
        begin = r["time"] // 3600 * 3600
        if begin + 3600 <= r["created"] - 86400:
            dropped["late"] += 1
        elif r["time"] > r["created"] + 86400:
            dropped["mis-clocked"] += 1
        else:
            counts[r["category"], int(begin)] += 1
    return counts, dropped


def _hours(df):
    return {(r["category"], r["seconds"]): r["views"] for r in df.withColumn("seconds", F.unix_seconds("hour_start")).collect()}


@pytest.mark.parametrize("tables", [SF01, ODD])
def test_hourly_views_equal_a_count_by_each_record_s_clock(spark, tables):
    counts, dropped = _expected_hours(spark, tables)
    assert _hours(streams.hourly_views_watermarked(spark, tables)) == counts
    reasons = {r["reason"]: r["count"] for r in spark.table(streams.DROPPED_TABLE).groupBy("reason").count().collect()}
    assert dropped["late"] and reasons == dropped


def test_hourly_views_over_micro_batches_and_a_restart(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topic, root, ckpt = (os.path.join(folder, p) for p in ("topic", "views", "checkpoint"))
    rows = read_records(spark, os.path.join(SF01, "view_records.parquet"))
    days = [dt.datetime(2024, 11, d, tzinfo=UTC) for d in (1, 9, 10, 20)] + [dt.datetime(2100, 1, 1, tzinfo=UTC)]
    # Files written one after the other, in the order of their timestamps.
    for begin, end in zip([dt.datetime(1970, 1, 1, tzinfo=UTC), *days], days):
        part = rows.filter((F.col("timestamp") >= F.lit(begin)) & (F.col("timestamp") < F.lit(end)))
        part.coalesce(1).write.mode("append").parquet(topic)

    def start():
        stream = read_topic_stream(spark, topic, max_files_per_trigger=1)
        return hourly.start_hourly_counts(decode_views(stream, keep=(*RECORD_ID, "timestamp")), root, ckpt)

    stop_after_batches(start(), 2)
    sinks.await_all(start())
    assert _hours(hourly.read_hourly_counts(spark, root)) == _expected_hours(spark, SF01)[0]
    # Ids of hours that have long ended are gone.
    assert len(os.listdir(os.path.join(root, hourly.SEEN))) < len(os.listdir(os.path.join(root, hourly.COUNTS)))


def _with_days(rows):
    first, last = -62135596800, 253402300799
    return [(*r, (dt.date(1970, 1, 1) + dt.timedelta(days=r[1] // 86400)) if r[1] is not None and first <= r[1] <= last else None) for r in rows]


@pytest.mark.parametrize("tables", [SF01, ODD])
def test_compacted_readings_hold_every_landed_row(spark, tables):
    got = streams.compact_landed_readings(spark, tables)
    batch = decode_meters(read_records(spark, os.path.join(tables, "meter_records.parquet"))).collect()
    assert got.columns == [*METER_SCHEMA.fieldNames(), "day"]
    assert helpers.multiset(got.collect()) == helpers.multiset(_with_days(batch))


def test_repeated_and_broken_runs_add_nothing(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landed, root, ckpt = (os.path.join(folder, p) for p in ("landed", "compacted", "checkpoint"))
    run = lambda: sinks.await_all(compaction.start_compaction(spark, landed, METER_SCHEMA, root, ckpt, fan_in=2))
    expected = []
    for n in range(5):
        rows = [(f"k{n}", 86400 * (i % 3), float(i), i, " x") for i in range(30)] + [(None, None, None, None, None)]
        spark.createDataFrame(rows, METER_SCHEMA).repartition(6).write.mode("append").json(landed)
        expected += rows
        if n == 3:
            write_days = compaction._write_days

            def break_off(rows, path):
                write_days(rows, path)
                raise RuntimeError("made up for the test")

            monkeypatch.setattr(compaction, "_write_days", break_off)
            with pytest.raises(Exception):
                run()
            assert compaction.read_compacted(spark, root, METER_SCHEMA).count() == len(expected) - len(rows)
            monkeypatch.setattr(compaction, "_write_days", write_days)
        run()
        run()
        assert helpers.multiset(compaction.read_compacted(spark, root, METER_SCHEMA).collect()) == helpers.multiset(_with_days(expected))
    # 30 landed files became a file a day in each of two parts.
    files = [f for f in compaction.read_compacted(spark, root, METER_SCHEMA).inputFiles()]
    assert len(files) <= 2 * 4


@pytest.mark.parametrize("tables", [SF01, ODD])
def test_replay_publishes_each_valid_reading_once(spark, tables):
    rows = read_records(spark, os.path.join(tables, "meter_records.parquet")).filter(F.col("timestamp") >= F.lit(streams.STAGE_BOUNDARY)).collect()
    once = sorted({tuple(r[c] for c in RECORD_ID): r for r in rows}.values(), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    last, expected, bad = {}, [], 0
    for r in once:
        said = (r["key"] and bytes(r["key"]), r["value"] if r["value"] is None else bytes(r["value"]))
        before, last[said] = last.get(said), r["timestamp"]
        if before is not None and r["timestamp"] - before <= dt.timedelta(minutes=5):
            continue
        decoded = helpers.decode_meter(r["key"], r["value"])
        fields = 0 if r["value"] is None else len(helpers.text(r["value"]).split(","))
        if fields >= 4 and None not in decoded[1:4] and decoded[4].strip(" \t\n\r\x0b\x0c"):
            expected.append(decoded)
        else:
            bad += 1
    assert expected and helpers.multiset(streams.replay_meter_topic(spark, tables).collect()) == helpers.multiset(expected)
    assert spark.table(streams.REPLAY_QUARANTINE_TABLE).count() == bad


def test_publishing_resumes_between_write_and_commit(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, topic, bad, ckpt = (os.path.join(folder, p) for p in ("source", "topic", "bad", "checkpoint"))
    read_records(spark, os.path.join(ODD, "meter_records.parquet")).repartition(3).write.parquet(source)
    start = lambda: replay.start_publishing(read_topic_stream(spark, source, max_files_per_trigger=1), topic, bad, ckpt)
    start_batches = replay.start_batches

    def broken(stream, write, checkpoint):
        def write_and_fail(batch, batch_id):
            write(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("made up for the test")
        return start_batches(stream, write_and_fail, checkpoint)

    monkeypatch.setattr(replay, "start_batches", broken)
    with pytest.raises(Exception):
        start().awaitTermination()
    monkeypatch.setattr(replay, "start_batches", start_batches)
    sinks.await_all(start())
    sent = spark.read.schema(RECORD_SCHEMA).parquet(topic)
    assert sent.count() + spark.read.parquet(bad).count() == read_records(spark, source).count()
    assert sent.select("partition", "offset").distinct().count() == sent.count()


def test_a_retry_may_follow_its_retry(spark):
    at = lambda s: dt.datetime(2024, 11, 20, tzinfo=UTC) + dt.timedelta(seconds=s)
    # Made up: a chain of retries, one second too late, an equal time, and nulls.
    rows = [(b"k", b"v", 0, 0), (b"k", b"v", 1, 300), (b"k", b"v", 2, 600), (b"k", b"v", 3, 901), (b"k", b"v", 4, 901), (None, None, 5, 0), (None, None, 6, 9), (None, b"v", 7, 9)]
    records = spark.createDataFrame([(k, v, "t", 0, o, at(s), 0) for k, v, o, s in rows], RECORD_SCHEMA)
    assert sorted(r["offset"] for r in replay.without_retries(records).collect()) == [0, 3, 5, 7]
