import contextlib
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from eventide.functions.decode import decode_meters, decode_views, decode_weather
from eventide.operators import engagement
from eventide.plans import streams
from eventide.schemas import METER_SCHEMA, OBSERVATION_SCHEMA, RECORD_ID, RECORD_SCHEMA, VIEW_SCHEMA
from eventide.sources.landed import read_json
from eventide.sources.topics import KafkaConnection, kafka_read_options, read_records, read_topic_stream
from eventide.streaming import sinks, state
from eventide.streaming.ingest import ingest, stop_after_batches
from tests import helpers
from tests.conftest import ODD, SF01


def _topic_folder(spark, table, files):
    """A topic folder holding the table as several files in offset order."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "topic")
    read_records(spark, os.path.join(ODD, f"{table}.parquet")).repartitionByRange(files, "partition", "offset").write.parquet(path)
    return folder, path


def test_ingest_restart_lands_every_record_once(spark):
    folder, topic = _topic_folder(spark, "meter_records", 6)
    data, ckpt = os.path.join(folder, "data"), os.path.join(folder, "ckpt")

    def start():
        return ingest(read_topic_stream(spark, topic, max_files_per_trigger=1), decode_meters, data, ckpt)

    first = start()
    stop_after_batches(first, 2)
    landed_after_stop = read_json(spark, data, METER_SCHEMA).count()
    sinks.await_all(start())
    batch = decode_meters(read_records(spark, os.path.join(ODD, "meter_records.parquet")))
    landed = read_json(spark, data, METER_SCHEMA)
    assert 0 < landed_after_stop < batch.count()
    assert helpers.multiset(landed.collect()) == helpers.multiset(batch.collect())
    # A further restart with nothing new adds nothing.
    sinks.await_all(start())
    assert read_json(spark, data, METER_SCHEMA).count() == batch.count()


def test_running_metrics_over_micro_batches_equal_batch(spark):
    folder, topic = _topic_folder(spark, "view_records", 4)
    views = decode_views(read_topic_stream(spark, topic, max_files_per_trigger=1))
    root, ckpt = os.path.join(folder, "snap"), os.path.join(folder, "ckpt")
    sinks.await_all(sinks.start_snapshots(state.running_engagement_metrics(views), root, ckpt))
    got = sinks.read_latest_snapshot(spark, root)
    expected = engagement.engagement_metrics(decode_views(read_records(spark, os.path.join(ODD, "view_records.parquet"))))
    assert helpers.multiset(got.collect()) == helpers.multiset(expected.collect())
    # Four files, one per trigger: four complete versions were written.
    assert spark.read.parquet(root).select("version").distinct().count() == 4


@pytest.mark.parametrize("compact_every", [1, 2, 20])
def test_update_mode_changelog_folds_to_batch(spark, compact_every):
    folder, topic = _topic_folder(spark, "view_records", 5)
    views = decode_views(read_topic_stream(spark, topic, max_files_per_trigger=1))
    root, ckpt = os.path.join(folder, "log"), os.path.join(folder, "ckpt")
    with state.state_store(spark, state.ROCKSDB_PROVIDER):
        q = sinks.start_changelog(
            state.running_engagement_metrics(views, sort=False), root, ckpt, ["key", "category"], compact_every=compact_every)
    sinks.await_all(q)
    kept = sorted(int(n.split("=")[1]) for n in os.listdir(os.path.join(root, "changes")) if n.startswith("batch_id="))
    assert kept == {1: [4], 2: [2, 3, 4], 20: [0, 1, 2, 3, 4]}[compact_every]
    got = sinks.fold_changelog(spark, root, ["key", "category"]).select("key", "category", "avgWatchTime", "TotalViewed", "likes")
    expected = engagement.engagement_metrics(decode_views(read_records(spark, os.path.join(ODD, "view_records.parquet"))))
    assert helpers.multiset(got.collect()) == helpers.multiset(expected.collect())


def test_stream_dedupe_and_counts(spark):
    got = streams.dedupe_replayed_records(spark, ODD)
    union = None
    for t in ("view_records", "meter_records", "weather_records"):
        r = read_records(spark, os.path.join(ODD, f"{t}.parquet"))
        union = r if union is None else union.unionByName(r)
    assert got.count() == union.select("topic", "partition", "offset").distinct().count()
    assert got.groupBy("topic", "partition", "offset").count().filter(F.col("count") > 1).count() == 0
    counts = {r["topic"]: r["row_count"] for r in streams.streaming_topic_counts(spark, ODD).collect()}
    assert counts == {r["topic"]: r["count"] for r in union.groupBy("topic").count().collect()}


def test_latest_weather_merge_across_batches(spark):
    folder, topic = _topic_folder(spark, "weather_records", 5)
    stream = decode_weather(read_topic_stream(spark, topic, max_files_per_trigger=1), keep=("timestamp", "partition", "offset"))
    root, ckpt = os.path.join(folder, "table"), os.path.join(folder, "ckpt")
    sinks.await_all(sinks.start_merge(stream, root, ckpt, streams.merge_newest, keep_versions=2))
    assert len([n for n in os.listdir(root) if n.startswith("version=")]) == 2
    got = {r["key"]: tuple(r) for r in sinks.read_latest_snapshot(spark, root).select(*OBSERVATION_SCHEMA.fieldNames()).collect()}
    rows = decode_weather(read_records(spark, os.path.join(ODD, "weather_records.parquet")), keep=("timestamp", "partition", "offset")).collect()
    best = {}
    for r in rows:
        if r["key"] is None or r["localtime_epoch"] is None:
            continue
        rank = (r["localtime_epoch"], r["timestamp"], r["partition"], r["offset"])
        if r["key"] not in best or rank > best[r["key"]][0]:
            best[r["key"]] = (rank, tuple(r)[:24])
    assert got == {k: v[1] for k, v in best.items()}


def test_landed_table_refresh_counts(spark):
    rows = {r["step"]: r["row_count"] for r in streams.landed_table_refresh(spark, ODD).collect()}
    raw = read_records(spark, os.path.join(ODD, "meter_records.parquet"))
    n1 = raw.filter(F.col("timestamp") < F.lit(streams.STAGE_BOUNDARY)).count()
    assert rows == {"registered": n1, "stale": n1, "refreshed": raw.count()}


def test_register_and_drop_keep_files(spark):
    registered = streams.register_landed_table(spark, SF01)
    assert spark.catalog.tableExists(streams.METER_TABLE)
    n = registered.count()
    dropped = streams.drop_landed_table(spark, SF01)
    assert not spark.catalog.tableExists(streams.METER_TABLE)
    assert dropped.count() == n
    assert dropped.schema == METER_SCHEMA


def test_fan_out_and_previews(spark):
    archive = streams.engagement_fan_out(spark, ODD)
    batch = decode_views(read_records(spark, os.path.join(ODD, "view_records.parquet")))
    assert helpers.multiset(archive.collect()) == helpers.multiset(batch.collect())
    assert archive.schema == VIEW_SCHEMA
    preview = streams.preview_decoded_stream(spark, ODD)
    obs = decode_weather(read_records(spark, os.path.join(ODD, "weather_records.parquet")))
    assert helpers.multiset(preview.collect()) == helpers.multiset(obs.collect())


def test_kafka_options():
    # Credentials made up for the test.
    conn = KafkaConnection("broker:9092", "user", "secret")
    opts = kafka_read_options("meter_readings", conn, starting_offsets="latest")
    assert opts["subscribe"] == "meter_readings"
    assert opts["startingOffsets"] == "latest" and opts["failOnDataLoss"] == "false"
    assert opts["kafka.sasl.mechanism"] == "PLAIN" and opts["kafka.security.protocol"] == "SASL_SSL"
    assert "org.apache.kafka.common.security.plain.PlainLoginModule required" in opts["kafka.sasl.jaas.config"]


def test_running_totals_resume_after_restart(spark):
    folder, topic = _topic_folder(spark, "view_records", 5)
    root, ckpt = os.path.join(folder, "snap"), os.path.join(folder, "ckpt")

    def start():
        views = decode_views(read_topic_stream(spark, topic, max_files_per_trigger=1))
        return sinks.start_snapshots(state.running_engagement_metrics(views), root, ckpt)

    stop_after_batches(start(), 2)
    partial = sinks.read_latest_snapshot(spark, root)
    batch = decode_views(read_records(spark, os.path.join(ODD, "view_records.parquet")))
    assert partial.agg(F.sum("TotalViewed")).first()[0] < batch.count()
    sinks.await_all(start())
    expected = engagement.engagement_metrics(batch)
    assert helpers.multiset(sinks.read_latest_snapshot(spark, root).collect()) == helpers.multiset(expected.collect())


def test_quarantine_and_valid_records_cover_input(spark):
    from eventide.plans.records import QUARANTINE_TABLE, validate_meter_records

    valid = validate_meter_records(spark, ODD)
    quarantined = spark.table(QUARANTINE_TABLE)
    total = read_records(spark, os.path.join(ODD, "meter_records.parquet")).count()
    assert valid.count() + quarantined.count() == total
    assert quarantined.filter(F.col("reason").isNull()).count() == 0
    assert {r[0] for r in quarantined.select("reason").distinct().collect()} <= {
        "null value", "fewer than four fields", "unreadable time", "unreadable userId", "unreadable usage", "empty location"}


def test_partitioned_landing_prunes_by_day(spark):
    import datetime as dt

    from eventide.sources.landed import with_event_day

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    data, ckpt = os.path.join(folder, "data"), os.path.join(folder, "ckpt")
    decode = lambda records: with_event_day(decode_meters(records))
    stream = read_topic_stream(spark, os.path.join(ODD, "meter_records.parquet"))
    sinks.await_all(ingest(stream, decode, data, ckpt, partition_by=("day",)))
    landed = spark.read.schema(StructType(METER_SCHEMA.fields + [StructField("day", DateType())])).json(data)
    batch = with_event_day(decode_meters(read_records(spark, os.path.join(ODD, "meter_records.parquet"))))
    assert helpers.multiset(landed.collect()) == helpers.multiset(batch.collect())
    one_day = landed.filter(F.col("day") == dt.date(2024, 11, 6))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        one_day.explain("formatted")
    assert "PartitionFilters: [isnotnull(day" in buf.getvalue()
    assert one_day.count() == batch.filter(F.col("day") == dt.date(2024, 11, 6)).count()


def test_land_register_append_refresh_small(spark):
    from eventide.functions.encode import encode_delimited
    from eventide.sources.landed import refresh_table, register_table
    from eventide.sources.topics import publish_records

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topic, data, ckpt = (os.path.join(folder, p) for p in ("topic", "data", "ckpt"))

    def readings(start):
        # Readings made up for the test.
        rows = [(str(1000 + i), 100 + i, 0.25 * i, 1000 + i, "Pune") for i in range(start, start + 4)]
        return encode_delimited(spark.createDataFrame(rows, METER_SCHEMA), "key", ["time", "userId", "usage", "location"])

    def land():
        sinks.await_all(ingest(read_topic_stream(spark, topic), decode_meters, data, ckpt))

    publish_records(readings(0), topic)
    land()
    table = "small_readings"
    register_table(spark, table, data, METER_SCHEMA)
    counts = [spark.table(table).count()]
    publish_records(readings(4), topic)
    land()
    counts.append(spark.table(table).count())
    refresh_table(spark, table)
    counts.append(spark.table(table).count())
    assert counts == [4, 4, 8]
    assert sorted(r["time"] for r in spark.table(table).collect()) == list(range(100, 108))


def test_merge_replay_ignores_partial_version(spark):
    # A leftover version from a failed attempt of batch 1 (made up for the test)
    # must not feed the replayed merge of batch 1.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = os.path.join(folder, "table")
    schema = "key string, localtime_epoch bigint, v string"
    spark.createDataFrame([("a", 1, "old")], schema).write.parquet(os.path.join(root, "version=0"))
    spark.createDataFrame([("a", 99, "bogus")], schema).write.parquet(os.path.join(root, "version=1"))
    current = sinks.read_latest_snapshot(spark, root, before=1)
    assert [tuple(r) for r in current.collect()] == [("a", 1, "old")]
    assert [tuple(r) for r in sinks.read_latest_snapshot(spark, root).collect()] == [("a", 99, "bogus")]


def test_parquet_landing_round_trip(spark):
    from eventide.sources.landed import read_landed

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    data, ckpt = os.path.join(folder, "data"), os.path.join(folder, "ckpt")
    stream = read_topic_stream(spark, os.path.join(ODD, "view_records.parquet"))
    sinks.await_all(ingest(stream, decode_views, data, ckpt, fmt="parquet"))
    landed = read_landed(spark, data, VIEW_SCHEMA, "parquet")
    batch = decode_views(read_records(spark, os.path.join(ODD, "view_records.parquet")))
    assert helpers.multiset(landed.collect()) == helpers.multiset(batch.collect())


def test_kafka_rate_limit_option():
    # Broker address made up for the test.
    opts = kafka_read_options("video_views", KafkaConnection("broker:9092"), max_offsets_per_trigger=50000)
    assert opts["maxOffsetsPerTrigger"] == "50000" and "kafka.sasl.jaas.config" not in opts


def test_console_preview_prints_bounded_rows(spark, capfd):
    stream = decode_weather(read_topic_stream(spark, os.path.join(ODD, "weather_records.parquet")))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    q = sinks.show_stream(stream, rows=3, available_now=True, checkpoint=os.path.join(folder, "ckpt"))
    sinks.await_all(q)
    out = capfd.readouterr().out
    assert "-- batch 0" in out
    table_lines = [line for line in out.splitlines() if line.startswith("|")]
    assert len(table_lines) == 1 + 3  # header and three rows


def test_stream_reads_tables_stored_as_folders(spark):
    # The same records stored as folders of part files, as large tables are.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("view_records", "meter_records", "weather_records"):
        read_records(spark, os.path.join(ODD, f"{name}.parquet")).repartition(3).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    data, ckpt = os.path.join(folder, "data"), os.path.join(folder, "ckpt")
    table = os.path.join(folder, "meter_records.parquet")
    sinks.await_all(ingest(read_topic_stream(spark, table), decode_meters, data, ckpt))
    batch = decode_meters(read_records(spark, os.path.join(ODD, "meter_records.parquet")))
    assert helpers.multiset(read_json(spark, data, METER_SCHEMA).collect()) == helpers.multiset(batch.collect())
    counts = {r["topic"]: r["row_count"] for r in streams.streaming_topic_counts(spark, folder).collect()}
    expected = {}
    for name in ("view_records", "meter_records", "weather_records"):
        for r in read_records(spark, os.path.join(ODD, f"{name}.parquet")).groupBy("topic").count().collect():
            expected[r["topic"]] = r["count"]
    assert counts == expected
    metrics = streams.running_engagement_metrics(spark, folder)
    views = decode_views(read_records(spark, os.path.join(ODD, "view_records.parquet")))
    assert helpers.multiset(metrics.collect()) == helpers.multiset(engagement.engagement_metrics(views).collect())


def test_stream_jobs_on_empty_topics(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("view_records", "meter_records", "weather_records"):
        read_records(spark, os.path.join(ODD, f"{name}.parquet")).limit(0).write.parquet(os.path.join(folder, f"{name}.parquet"))
    assert streams.running_engagement_metrics(spark, folder).count() == 0
    assert streams.running_engagement_updates(spark, folder).count() == 0
    assert streams.streaming_liked_ranking(spark, folder).count() == 0
    assert streams.streaming_topic_counts(spark, folder).count() == 0
    latest = streams.latest_weather_per_city(spark, folder)
    assert latest.count() == 0 and latest.columns == OBSERVATION_SCHEMA.fieldNames()


def test_resume_lands_multi_file_tables_once(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    read_records(spark, os.path.join(ODD, "meter_records.parquet")).repartition(16).write.parquet(
        os.path.join(folder, "meter_records.parquet")
    )
    landed = streams.resume_ingest_after_restart(spark, folder)
    batch = decode_meters(read_records(spark, os.path.join(ODD, "meter_records.parquet")))
    assert helpers.multiset(landed.collect()) == helpers.multiset(batch.collect())


def test_resume_fails_when_unread_files_vanish(spark, monkeypatch):
    topics = []
    read = streams.read_topic_stream
    monkeypatch.setattr(streams, "read_topic_stream", lambda spark, topic, **kwargs: (topics.append(topic), read(spark, topic, **kwargs))[1])

    def stop_and_lose(query, batches):
        stop_after_batches(query, batches)
        folder = topics[0].removeprefix("file://")
        for name in os.listdir(folder):
            if name.startswith("part-"):
                os.remove(os.path.join(folder, name))

    monkeypatch.setattr(streams, "stop_after_batches", stop_and_lose)
    with pytest.raises(RuntimeError, match="landed"):
        streams.resume_ingest_after_restart(spark, ODD, restarts=1)


def test_sql_over_landed_tables(spark):
    streams.land_view_stream(spark, ODD)
    streams.land_meter_stream(spark, ODD)
    by_sql = spark.sql(
        f"SELECT category, 1 AS liked, avg(watchTime) AS avgWatchTime, count(*) AS likes "
        f"FROM {streams.VIEW_TABLE} WHERE liked = 1 GROUP BY category"
    )
    batch = decode_views(read_records(spark, os.path.join(ODD, "view_records.parquet")))
    assert helpers.multiset(by_sql.collect()) == helpers.multiset(engagement.liked_category_ranking(batch).collect())
    keyed = spark.sql(f"SELECT count(key) FROM {streams.VIEW_TABLE}").first()[0]
    assert keyed == batch.filter(F.col("key").isNotNull()).count()
    times = spark.sql(f"SELECT DISTINCT time FROM {streams.METER_TABLE}").count()
    assert times == decode_meters(read_records(spark, os.path.join(ODD, "meter_records.parquet"))).select("time").distinct().count()


def test_redelivery_removal_keeps_late_records_and_no_state(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topic, out, ckpt = (os.path.join(folder, p) for p in ("topic", "out", "ckpt"))
    # Offsets made up for the test: the second delivery repeats some and brings older ones late.
    for offsets in ([5, 6, 7, 7], [1, 2, 6, 7, 8], [None, 1], [None, 3]):
        rows = [(b"k", b"v", "t", 0, o, None, 0) for o in offsets]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        sinks.await_all(sinks.start_distinct(read_topic_stream(spark, topic), out, ckpt, RECORD_ID))
    got = [r["offset"] for r in spark.read.parquet(out).collect()]
    assert sorted(got, key=str) == [1, 2, 3, 5, 6, 7, 8, None]
    assert not os.path.exists(os.path.join(ckpt, "state"))


def test_snapshot_retention_keeps_newest_versions(spark):
    folder, topic = _topic_folder(spark, "view_records", 5)
    views = decode_views(read_topic_stream(spark, topic, max_files_per_trigger=1))
    root, ckpt = os.path.join(folder, "snap"), os.path.join(folder, "ckpt")
    # A version left by an earlier run (made up for the test) must survive.
    spark.createDataFrame([("x",)], "key string").write.parquet(os.path.join(root, "version=-1"))
    q = sinks.start_snapshots(state.running_engagement_metrics(views), root, ckpt, keep_versions=2)
    sinks.await_all(q)
    versions = sorted(int(n.split("=")[1]) for n in os.listdir(root) if n.startswith("version="))
    assert versions == [-1, 3, 4]
    expected = engagement.engagement_metrics(decode_views(read_records(spark, os.path.join(ODD, "view_records.parquet"))))
    latest = spark.read.parquet(os.path.join(root, "version=4"))
    assert helpers.multiset(latest.collect()) == helpers.multiset(expected.collect())


def test_fan_out_queries_progress_independently(spark):
    folder, topic = _topic_folder(spark, "view_records", 4)
    data, archive_ckpt = os.path.join(folder, "data"), os.path.join(folder, "archive_ckpt")
    metrics_root, metrics_ckpt = os.path.join(folder, "metrics"), os.path.join(folder, "metrics_ckpt")

    def views():
        return decode_views(read_topic_stream(spark, topic, max_files_per_trigger=1))

    def start_live(v):
        return sinks.start_snapshots(state.running_engagement_metrics(v), metrics_root, metrics_ckpt)

    archive, live = sinks.fan_out(views, lambda v: ingest(v, lambda d: d, data, archive_ckpt), start_live)
    stop_after_batches(live, 1)
    sinks.await_all(archive)
    batch = decode_views(read_records(spark, os.path.join(ODD, "view_records.parquet")))
    # The archive finished although the live view was stopped early.
    assert helpers.multiset(read_json(spark, data, VIEW_SCHEMA).collect()) == helpers.multiset(batch.collect())
    partial = sinks.read_latest_snapshot(spark, metrics_root)
    assert partial.agg(F.sum("TotalViewed")).first()[0] < batch.count()
    # Restarting the live view resumes from its own checkpoint to the full totals.
    sinks.await_all(start_live(views()))
    expected = engagement.engagement_metrics(batch)
    assert helpers.multiset(sinks.read_latest_snapshot(spark, metrics_root).collect()) == helpers.multiset(expected.collect())


def test_late_older_observation_never_replaces_newer(spark):
    import datetime as dt

    cols = ["key", "localtime_epoch", "temp_f", "timestamp", "partition", "offset"]
    ts = dt.datetime(2024, 11, 2, tzinfo=dt.timezone.utc)
    # Observations made up for the test.
    current = spark.createDataFrame([("A B", 200, 70.0, ts, 0, 5)], cols)
    late = spark.createDataFrame([("A B", 100, 50.0, ts + dt.timedelta(hours=2), 0, 9), ("C D", 150, 60.0, ts, 1, 1)], cols)
    merged = {r["key"]: (r["localtime_epoch"], r["temp_f"]) for r in streams.merge_newest(current, late).collect()}
    assert merged == {"A B": (200, 70.0), "C D": (150, 60.0)}
    tie = spark.createDataFrame([("A B", 200, 71.0, ts + dt.timedelta(seconds=1), 0, 6)], cols)
    assert streams.merge_newest(current, tie).first()["temp_f"] == 71.0


def test_current_conditions_resume_after_restart(spark):
    folder, topic = _topic_folder(spark, "weather_records", 5)
    root, ckpt = os.path.join(folder, "table"), os.path.join(folder, "ckpt")

    def start():
        stream = decode_weather(read_topic_stream(spark, topic, max_files_per_trigger=1), keep=("timestamp", "partition", "offset"))
        return sinks.start_merge(stream, root, ckpt, streams.merge_newest)

    stop_after_batches(start(), 2)
    sinks.await_all(start())
    got = {r["key"]: tuple(r) for r in sinks.read_latest_snapshot(spark, root).select(*OBSERVATION_SCHEMA.fieldNames()).collect()}
    rows = decode_weather(read_records(spark, os.path.join(ODD, "weather_records.parquet")), keep=("timestamp", "partition", "offset")).collect()
    best = {}
    for r in rows:
        if r["key"] is None or r["localtime_epoch"] is None:
            continue
        rank = (r["localtime_epoch"], r["timestamp"], r["partition"], r["offset"])
        if r["key"] not in best or rank > best[r["key"]][0]:
            best[r["key"]] = (rank, tuple(r)[:24])
    assert got == {k: v[1] for k, v in best.items()}


def test_redelivery_removal_resumes_after_restart(spark):
    folder, topic = _topic_folder(spark, "meter_records", 4)
    out, ckpt = os.path.join(folder, "out"), os.path.join(folder, "ckpt")
    # Deliver the whole topic twice, as a replaying consumer would.
    read_records(spark, os.path.join(ODD, "meter_records.parquet")).write.mode("append").parquet(topic)

    def start():
        stream = read_topic_stream(spark, topic, max_files_per_trigger=1)
        return sinks.start_distinct(stream, out, ckpt, RECORD_ID)

    stop_after_batches(start(), 2)
    sinks.await_all(start())
    got = spark.read.parquet(out)
    batch = read_records(spark, os.path.join(ODD, "meter_records.parquet"))
    assert got.count() == batch.select("topic", "partition", "offset").distinct().count()
    assert got.groupBy("topic", "partition", "offset").count().filter(F.col("count") > 1).count() == 0
