"""Merge the many small files of a landed dataset into few large ones by day.

Every run takes the files landed since the last one and adds them as a part,
whose files hold whole days. Once ``FAN_IN`` parts of a kind are there, they are
merged into one of the next kind, so a day has few files however many runs there
were, and a row is written again only a few times in its life.

A list of the current parts is written last, as a new version. Readers take the
newest finished list, so they see a run whole or not at all, and a run that was
broken off is repeated from the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from eventide.sources.landed import with_event_day
from eventide.streaming.sinks import VERSION, read_latest_snapshot, start_batches
from eventide.workspace import sub

FAN_IN = 8
LISTS = "lists"
_LIST_SCHEMA = "level int, part string"


def _with_day(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("day", DateType())])


def _write_days(rows: DataFrame, path: str) -> None:
    """Write rows by day; large days are split and small ones share a task."""
    rows.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(path)


def _read_parts(spark: SparkSession, root: str, parts: list[str], schema: StructType) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], _with_day(schema))
    frames = [spark.read.schema(_with_day(schema)).parquet(sub(root, part)) for part in parts]
    while len(frames) > 1:
        frames = [frames[i].unionByName(frames[i + 1]) if i + 1 < len(frames) else frames[i] for i in range(0, len(frames), 2)]
    return frames[0]


def start_compaction(
    spark: SparkSession, landed: str, schema: StructType, root: str, checkpoint: str, time_col: str = "time", fan_in: int = FAN_IN,
    fmt: str = "json",
) -> StreamingQuery:
    """Add what has landed since the last run to the compacted dataset ``root``.

    ``day`` is the UTC date of ``time_col``, null if it has none. The checkpoint
    remembers which files were taken.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        before = read_latest_snapshot(spark, sub(root, LISTS), before=batch_id)
        parts = [] if before is None else [(r.level, r.part) for r in before.collect()]
        name = f"part-{batch_id}-0"
        _write_days(with_event_day(batch, time_col), sub(root, name))
        parts.append((0, name))
        level = 0
        while len(full := [p for at, p in parts if at == level]) >= fan_in:
            merged = f"part-{batch_id}-{level + 1}"
            _write_days(_read_parts(spark, root, full, schema), sub(root, merged))
            parts = [(at, p) for at, p in parts if at != level] + [(level + 1, merged)]
            level += 1
        listed = spark.createDataFrame(parts, _LIST_SCHEMA).coalesce(1)
        listed.write.mode("overwrite").parquet(sub(root, LISTS, f"{VERSION}={batch_id}"))

    return start_batches(spark.readStream.schema(schema).format(fmt).load(landed), write, checkpoint)


def read_compacted(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The compacted dataset as of its last finished run."""
    parts = read_latest_snapshot(spark, sub(root, LISTS))
    return _read_parts(spark, root, [] if parts is None else [r.part for r in parts.collect()], schema)
