"""Streaming jobs over the topic tables.

Each job reads a topic table as a stream (the files transport), runs its
queries with an available-now trigger so they stop once the input is consumed,
and returns the landed or emitted result read back in batch. Landed data and
checkpoints live in a fresh run folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import workspace
from eventide.functions.decode import decode_meters, decode_views, decode_weather
from eventide.operators import engagement
from eventide.plans.inputs import METER_TOPIC_TABLE, TOPIC_TABLES, VIEW_TOPIC_TABLE, WEATHER_TOPIC_TABLE, records, table_path
from eventide.schemas import METER_SCHEMA, OBSERVATION_SCHEMA, QUARANTINE_SCHEMA, RECORD_ID, RECORD_SCHEMA, VIEW_SCHEMA
from eventide.sources.landed import drop_table, land_json, read_json, refresh_table, register_table
from eventide.sources.topics import KafkaConnection, kafka_read_options, read_topic_stream
from eventide.streaming import compaction, hourly, replay, sinks, state
from eventide.streaming.ingest import ingest, stop_after_batches

# Catalog names of the landed datasets.
VIEW_TABLE = "view_events"
METER_TABLE = "energy_readings"
WEATHER_TABLE = "weather_observations"
DELIVERED_TABLE = "delivered_records"
DROPPED_TABLE = "dropped_views"
REPLAY_QUARANTINE_TABLE = "replay_quarantine"

# Stage boundary used when landing the meter topic in two drops.
STAGE_BOUNDARY = _dt.datetime(2024, 11, 16, tzinfo=_dt.timezone.utc)

# Files per micro-batch when replaying a topic table: with ~128 MB files a
# batch stays near 128 GB, so state updates and sink commits stay incremental
# and a failed batch redoes a bounded amount of work.
FILES_PER_TRIGGER = 1000

# Complete-mode snapshots kept per run: the newest, and the one before it for
# readers still on it.
SNAPSHOT_VERSIONS = 2


def _topic(
    spark: SparkSession, tables_dir: str, name: str, conn: KafkaConnection | None = None, topic: str | None = None, **kwargs
) -> DataFrame:
    """A topic table as a stream; a file that vanishes unread fails the job.

    With ``conn`` the records come from the broker's ``topic`` instead, which
    has the table's name by default. Other arguments, such as the start
    position, go to :func:`read_topic_stream`.
    """
    kwargs.setdefault("fail_on_data_loss", True)
    if conn is not None:
        return read_topic_stream(spark, topic or name, "kafka", conn, **kwargs)
    kwargs.setdefault("max_files_per_trigger", FILES_PER_TRIGGER)
    return read_topic_stream(spark, table_path(tables_dir, name), **kwargs)


def land_topic(
    spark: SparkSession, tables_dir: str, table: str, decoder, job: str, **source
) -> tuple[str, str]:
    """Land one whole topic; returns (data folder, run folder). ``source`` may
    name a broker and a start position, as in the jobs below."""
    run = workspace.run_folder(spark, job)
    data = workspace.sub(run, "data")
    q = ingest(_topic(spark, tables_dir, table, **source), decoder, data, workspace.sub(run, "checkpoint"))
    sinks.await_all(q)
    return data, run


def land_view_stream(spark: SparkSession, tables_dir: str, **source) -> DataFrame:
    """Decode the view topic as a stream, land it and register it as a table."""
    data, _ = land_topic(spark, tables_dir, VIEW_TOPIC_TABLE, decode_views, "land_view_stream", **source)
    return register_table(spark, VIEW_TABLE, data, VIEW_SCHEMA)


def land_meter_stream(spark: SparkSession, tables_dir: str, **source) -> DataFrame:
    """Decode the meter topic as a stream, land it and register it as a table."""
    data, _ = land_topic(spark, tables_dir, METER_TOPIC_TABLE, decode_meters, "land_meter_stream", **source)
    return register_table(spark, METER_TABLE, data, METER_SCHEMA)


def land_weather_stream(spark: SparkSession, tables_dir: str, **source) -> DataFrame:
    """Parse the weather topic as a stream, preview and land it, register it.

    The live preview and the archive are independent queries with their own
    checkpoints; the archive is registered as a table.
    """
    run = workspace.run_folder(spark, "land_weather_stream")
    data = workspace.sub(run, "data")
    archive = ingest(_topic(spark, tables_dir, WEATHER_TOPIC_TABLE, **source), decode_weather, data, workspace.sub(run, "checkpoint"))
    preview = sinks.start_file_sink(
        decode_weather(_topic(spark, tables_dir, WEATHER_TOPIC_TABLE, **source)),
        workspace.sub(run, "preview"),
        workspace.sub(run, "preview_checkpoint"),
    )
    sinks.await_all(archive, preview)
    return register_table(spark, WEATHER_TABLE, data, OBSERVATION_SCHEMA)


def preview_decoded_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A live preview of decoded observations next to the archive query.

    The preview appends each trigger's new rows to its own folder; its final
    content is returned.
    """
    run = workspace.run_folder(spark, "preview_decoded_stream")
    archive = ingest(
        _topic(spark, tables_dir, WEATHER_TOPIC_TABLE), decode_weather, workspace.sub(run, "data"), workspace.sub(run, "checkpoint")
    )
    preview_path = workspace.sub(run, "preview")
    preview = sinks.start_file_sink(
        decode_weather(_topic(spark, tables_dir, WEATHER_TOPIC_TABLE)), preview_path, workspace.sub(run, "preview_checkpoint")
    )
    sinks.await_all(archive, preview)
    return spark.read.schema(OBSERVATION_SCHEMA).parquet(preview_path)


def read_topic_stream_job(spark: SparkSession, tables_dir: str, **source) -> DataFrame:
    """Subscribe to the meter topic, by default from the earliest record, and
    keep every raw record, returned with the topic reader's schema."""
    run = workspace.run_folder(spark, "read_topic_stream")
    out = workspace.sub(run, "records")
    records = _topic(spark, tables_dir, METER_TOPIC_TABLE, **{"fail_on_data_loss": False, **source})
    q = sinks.start_file_sink(records, out, workspace.sub(run, "checkpoint"))
    sinks.await_all(q)
    return spark.read.schema(RECORD_SCHEMA).parquet(out)


def read_landed_json(spark: SparkSession, tables_dir: str, landed: str | None = None) -> DataFrame:
    """Read landed meter readings with their declared schema. The topic is landed
    first unless ``landed`` names a folder that holds it."""
    data = landed or land_topic(spark, tables_dir, METER_TOPIC_TABLE, decode_meters, "read_landed_json")[0]
    return read_json(spark, data, METER_SCHEMA)


def register_landed_table(spark: SparkSession, tables_dir: str, landed: str | None = None) -> DataFrame:
    """Land the meter topic and name the folder energy_readings (JSON, declared
    schema), or an already ``landed`` folder; registering it twice changes nothing."""
    data = landed or land_topic(spark, tables_dir, METER_TOPIC_TABLE, decode_meters, "register_landed_table")[0]
    register_table(spark, METER_TABLE, data, METER_SCHEMA)
    return register_table(spark, METER_TABLE, data, METER_SCHEMA)


def drop_landed_table(spark: SparkSession, tables_dir: str, landed: str | None = None) -> DataFrame:
    """Register then drop energy_readings (twice, which is safe); the files
    stay and are returned read back by path. ``landed`` is as above."""
    data = landed or land_topic(spark, tables_dir, METER_TOPIC_TABLE, decode_meters, "drop_landed_table")[0]
    register_table(spark, METER_TABLE, data, METER_SCHEMA)
    drop_table(spark, METER_TABLE)
    drop_table(spark, METER_TABLE)
    if spark.catalog.tableExists(METER_TABLE):
        raise RuntimeError(f"table {METER_TABLE} still exists after drop")
    return read_json(spark, data, METER_SCHEMA)


def resume_ingest_after_restart(
    spark: SparkSession, tables_dir: str, files: int = 8, stop_after: int = 2, restarts: int = 2
) -> DataFrame:
    """Stop the meter ingest mid-stream and restart it from its checkpoint.

    The topic is laid out as ``files`` files in offset order, the way it is
    consumed, and the stream takes one per micro-batch. The ingest is stopped
    after ``stop_after`` batches, restarted with the same checkpoint and folder
    ``restarts`` times, and finally run to the end. The landed folder is
    returned: every record exactly once. The job fails if records are missing
    from it, such as those of a file that vanished before it was read, which
    a file stream passes over.
    """
    run = workspace.run_folder(spark, "resume_ingest_after_restart")
    topic, data, ckpt = (workspace.sub(run, p) for p in ("topic", "data", "checkpoint"))
    records(spark, tables_dir, METER_TOPIC_TABLE).repartitionByRange(files, "partition", "offset").write.parquet(topic)

    def start(available_now: bool = True):
        stream = read_topic_stream(spark, topic, max_files_per_trigger=1, fail_on_data_loss=True)
        return ingest(stream, decode_meters, data, ckpt, available_now=available_now)

    expected = spark.read.parquet(topic).count()
    for _ in range(restarts):
        stop_after_batches(start(), stop_after)
    sinks.await_all(start())
    landed = read_json(spark, data, METER_SCHEMA)
    if (found := landed.count()) != expected:
        raise RuntimeError(f"{expected} records were sent and {found} landed")
    return landed


def landed_table_refresh(spark: SparkSession, tables_dir: str, boundary: _dt.datetime = STAGE_BOUNDARY) -> DataFrame:
    """Land the meter topic in two stages into one folder and show that the
    registered table is stale until refreshed.

    Stage one lands records created before ``boundary``, registers the folder
    and counts it; stage two lands the rest with the same checkpoint. The
    table is counted again before and after a refresh.
    """
    run = workspace.run_folder(spark, "landed_table_refresh")
    topic, data, ckpt = (workspace.sub(run, p) for p in ("topic", "data", "checkpoint"))
    name = "energy_readings_staged"
    raw = records(spark, tables_dir, METER_TOPIC_TABLE)
    cut = F.lit(boundary)

    raw.filter(F.col("timestamp") < cut).write.mode("append").parquet(topic)
    sinks.await_all(ingest(read_topic_stream(spark, topic, fail_on_data_loss=True), decode_meters, data, ckpt))
    register_table(spark, name, data, METER_SCHEMA)
    registered = spark.table(name).count()

    raw.filter(~(F.col("timestamp") < cut) | F.col("timestamp").isNull()).write.mode("append").parquet(topic)
    sinks.await_all(ingest(read_topic_stream(spark, topic, fail_on_data_loss=True), decode_meters, data, ckpt))
    stale = spark.table(name).count()
    refresh_table(spark, name)
    refreshed = spark.table(name).count()
    return spark.createDataFrame(
        [("registered", registered), ("stale", stale), ("refreshed", refreshed)], "step string, row_count bigint"
    )


def engagement_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One decoded view stream feeding an archive and a live metrics view.

    The two queries read the topic separately and keep their own checkpoints,
    so either can stop or restart without touching the other. The archive's
    final content is returned; the metrics view's snapshots sit beside it.
    """
    run = workspace.run_folder(spark, "engagement_fan_out")
    data = workspace.sub(run, "data")
    # Totals per viewer outgrow executor memory, so they are kept in RocksDB.
    with state.state_store(spark, state.ROCKSDB_PROVIDER):
        queries = sinks.fan_out(
            lambda: decode_views(_topic(spark, tables_dir, VIEW_TOPIC_TABLE)),
            lambda views: land_json(views, data, workspace.sub(run, "checkpoint")),
            lambda views: sinks.start_snapshots(
                state.running_engagement_metrics(views),
                workspace.sub(run, "metrics"),
                workspace.sub(run, "metrics_checkpoint"),
                keep_versions=SNAPSHOT_VERSIONS,
            ),
        )
        sinks.await_all(*queries)
    return read_json(spark, data, VIEW_SCHEMA)


def _or_empty(spark: SparkSession, df: DataFrame | None, schema) -> DataFrame:
    """The result, or an empty one of the same shape when the stream had no input."""
    return df if df is not None else spark.createDataFrame([], schema)


def _metrics_snapshot(spark: SparkSession, stream: DataFrame, job: str) -> DataFrame:
    run = workspace.run_folder(spark, job)
    root = workspace.sub(run, "snapshots")
    sinks.await_all(sinks.start_snapshots(stream, root, workspace.sub(run, "checkpoint"), keep_versions=SNAPSHOT_VERSIONS))
    return _or_empty(spark, sinks.read_latest_snapshot(spark, root), stream.schema)


def running_engagement_metrics(spark: SparkSession, tables_dir: str, **source) -> DataFrame:
    """Running per-viewer and category totals over the view stream; each
    trigger emits the whole sorted table. The newest one is returned."""
    views = decode_views(_topic(spark, tables_dir, VIEW_TOPIC_TABLE, **source))
    with state.state_store(spark, state.ROCKSDB_PROVIDER):
        snap = _metrics_snapshot(spark, state.running_engagement_metrics(views), "running_engagement_metrics")
    return engagement.sort_metrics(snap)


def running_engagement_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals that emit only changed groups each trigger, with state in
    RocksDB; the last emitted row of every group is returned."""
    run = workspace.run_folder(spark, "running_engagement_updates")
    root = workspace.sub(run, "changes")
    views = decode_views(_topic(spark, tables_dir, VIEW_TOPIC_TABLE))
    metrics = state.running_engagement_metrics(views, sort=False)
    with state.state_store(spark, state.ROCKSDB_PROVIDER):
        q = sinks.start_changelog(metrics, root, workspace.sub(run, "checkpoint"), ["key", "category"])
    sinks.await_all(q)
    folded = _or_empty(spark, sinks.fold_changelog(spark, root, ["key", "category"]), metrics.schema)
    return folded.select("key", "category", "avgWatchTime", "TotalViewed", "likes")


def streaming_liked_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The liked-category ranking kept up to date over the view stream."""
    views = decode_views(_topic(spark, tables_dir, VIEW_TOPIC_TABLE))
    snap = _metrics_snapshot(spark, state.running_liked_ranking(views), "streaming_liked_ranking")
    return engagement.rank_by_likes(snap).select("category", "liked", "avgWatchTime", "likes")


def _all_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    union = None
    for name in TOPIC_TABLES:
        s = _topic(spark, tables_dir, name)
        union = s if union is None else union.unionByName(s)
    return union


def streaming_topic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running record counts per topic over the three streams."""
    counts = state.running_counts(_all_topics(spark, tables_dir).select("topic"), "topic")
    return _metrics_snapshot(spark, counts, "streaming_topic_counts")


def dedupe_replayed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the three streams with redelivered copies removed, written
    to a table; producer retries at other offsets are kept."""
    run = workspace.run_folder(spark, "dedupe_replayed_records")
    out = workspace.sub(run, "records")
    sinks.await_all(sinks.start_distinct(_all_topics(spark, tables_dir), out, workspace.sub(run, "checkpoint"), RECORD_ID))
    return register_table(spark, DELIVERED_TABLE, out, RECORD_SCHEMA, fmt="parquet").select(*RECORD_SCHEMA.fieldNames())


_RECENCY = ("localtime_epoch", "timestamp", "partition", "offset")


def merge_newest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Keep, per city key, the observation with the greatest
    (localtime_epoch, timestamp, partition, offset); idempotent."""
    rows = batch.filter(F.col("key").isNotNull() & F.col("localtime_epoch").isNotNull())
    if current is not None:
        rows = current.unionByName(rows)
    return state.newest_per_key(rows, "key", _RECENCY)


def latest_weather_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A current-conditions table: the newest observation of each city,
    merged from the weather stream one micro-batch at a time."""
    run = workspace.run_folder(spark, "latest_weather_per_city")
    root = workspace.sub(run, "table")
    stream = decode_weather(_topic(spark, tables_dir, WEATHER_TOPIC_TABLE), keep=("timestamp", "partition", "offset"))
    sinks.await_all(
        sinks.start_merge(stream, root, workspace.sub(run, "checkpoint"), merge_newest, keep_versions=SNAPSHOT_VERSIONS)
    )
    table = _or_empty(spark, sinks.read_latest_snapshot(spark, root), stream.schema)
    return table.select(*OBSERVATION_SCHEMA.fieldNames())


def hourly_views_watermarked(spark: SparkSession, tables_dir: str, allowed_hours: int = hourly.ALLOWED_HOURS, **source) -> DataFrame:
    """Views per category and hour of viewing, counted from the stream. Records
    that come more than ``allowed_hours`` after the end of their hour, or whose
    time lies that far ahead, are kept in the table ``dropped_views`` instead."""
    root = workspace.run_folder(spark, "hourly_views_watermarked")
    views = decode_views(_topic(spark, tables_dir, VIEW_TOPIC_TABLE, **source), keep=(*RECORD_ID, "timestamp"))
    sinks.await_all(hourly.start_hourly_counts(views, workspace.sub(root, "views"), workspace.sub(root, "checkpoint"), allowed_hours))
    dropped = workspace.sub(root, "views", hourly.DROPPED)
    register_table(spark, DROPPED_TABLE, dropped, hourly.judge_times(views).schema, fmt="parquet")
    return hourly.read_hourly_counts(spark, workspace.sub(root, "views"))


def compact_landed_readings(spark: SparkSession, tables_dir: str, boundary: _dt.datetime = STAGE_BOUNDARY) -> DataFrame:
    """Land the meter topic in two stages and merge its small files by day after
    each: the second run takes only what the second stage landed."""
    run = workspace.run_folder(spark, "compact_landed_readings")
    topic, data, compacted = (workspace.sub(run, p) for p in ("topic", "data", "compacted"))
    raw = records(spark, tables_dir, METER_TOPIC_TABLE)
    early = F.coalesce(F.col("timestamp") < F.lit(boundary), F.lit(False))
    for stage in (early, ~early):
        raw.filter(stage).write.mode("append").parquet(topic)
        sinks.await_all(ingest(read_topic_stream(spark, topic, fail_on_data_loss=True), decode_meters, data, workspace.sub(run, "checkpoint")))
        sinks.await_all(compaction.start_compaction(spark, data, METER_SCHEMA, compacted, workspace.sub(run, "compaction")))
    return compaction.read_compacted(spark, compacted, METER_SCHEMA)


def replay_meter_topic(
    spark: SparkSession, tables_dir: str, since: _dt.datetime = STAGE_BOUNDARY, destination: str | None = None,
    target: KafkaConnection | None = None, **source,
) -> DataFrame:
    """Publish the meter topic's valid readings from ``since`` on to a new topic,
    without copies and retries, and return them decoded. Other records go to the
    table ``replay_quarantine``. ``target`` names the broker of ``destination``."""
    run = workspace.run_folder(spark, "replay_meter_topic")
    staged, judged, quarantine = (workspace.sub(run, p) for p in ("staged", "judged", "quarantine"))
    topic = destination or workspace.sub(run, "replayed_readings")
    raw = _topic(spark, tables_dir, METER_TOPIC_TABLE, **{"starting_time": since, **source})
    sinks.await_all(sinks.start_distinct(raw, staged, workspace.sub(run, "staging"), RECORD_ID))
    replay.without_retries(spark.read.schema(RECORD_SCHEMA).parquet(staged)).select(*RECORD_SCHEMA.fieldNames()).write.parquet(judged)
    stream = read_topic_stream(spark, judged, max_files_per_trigger=FILES_PER_TRIGGER)
    sinks.await_all(replay.start_publishing(stream, topic, quarantine, workspace.sub(run, "publishing"), target))
    register_table(
        spark, REPLAY_QUARANTINE_TABLE, quarantine, QUARANTINE_SCHEMA, fmt="parquet")
    if target is not None:
        return decode_meters(spark.read.format("kafka").options(**kafka_read_options(topic, target)).load())
    return decode_meters(spark.read.schema(RECORD_SCHEMA).parquet(topic))
