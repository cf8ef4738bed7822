"""Durable streaming sinks built on ``foreachBatch`` and the file sinks.

Each micro-batch writes to a folder named by its batch id and overwrites it,
so a batch replayed after a failure rewrites the same files instead of adding
rows twice. Readers pick the newest version, or the newest row per group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.workspace import delete, sub

VERSION = "version"
BATCH = "batch_id"
# Parts of a changelog: the changed rows of each batch, and the folded log.
CHANGES = "changes"
BASE = "base"


def _start(writer, checkpoint: str, name: str | None, available_now: bool, processing_time: str | None):
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_batches(
    stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, name: str | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    """Give each micro-batch and its id to ``write``, which may see one again
    after a failure. Without ``processing_time`` the query ends with its input."""
    return _start(stream.writeStream.foreachBatch(write), checkpoint, name, True, processing_time)


def finished_versions(spark: SparkSession, root: str, label: str = VERSION) -> list[int]:
    """Versions (or batches) under ``root`` whose write finished; only those
    hold the ``_SUCCESS`` file that Spark writes last."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(sub(root, f"{label}=*", "_SUCCESS"))
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return [int(f.getPath().getParent().getName().partition("=")[2]) for f in found or []]


def start_snapshots(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    output_mode: str = "complete",
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    keep_versions: int | None = None,
) -> StreamingQuery:
    """Write each trigger's complete result as a new version under ``root``.

    With ``keep_versions`` a long-running query keeps only that many of the
    newest versions it has written itself in this run; older ones it wrote are
    removed once a newer one is complete. Versions from other runs are never
    touched.
    """
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sub(root, f"{VERSION}={batch_id}"))
        if batch_id not in written:
            written.append(batch_id)
        if keep_versions is not None:
            while len(written) > max(1, keep_versions):
                delete(batch.sparkSession, sub(root, f"{VERSION}={written.pop(0)}"))

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write)
    return _start(writer, checkpoint, name, available_now, processing_time)


def read_latest_snapshot(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest finished version written by :func:`start_snapshots` or
    :func:`start_merge`, or the newest one older than ``before``."""
    versions = [v for v in finished_versions(spark, root) if before is None or v < before]
    return spark.read.parquet(sub(root, f"{VERSION}={max(versions)}")) if versions else None


def start_changelog(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    keys: Sequence[str],
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int = 20,
) -> StreamingQuery:
    """Append each trigger's changed rows, tagged with the batch id (update mode).

    Every ``compact_every`` batches the log is folded into a base with one row
    for each group of ``keys``. Readers take the newest base and the changes
    after it. Changes and bases that this run wrote go once two newer bases
    no longer need them.
    """
    changes: list[int] = []
    bases: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(sub(root, CHANGES, f"{BATCH}={batch_id}"))
        changes.append(batch_id)
        if (batch_id + 1) % compact_every:
            return
        earlier = _newest_base(spark, root, batch_id)
        fold_changelog(spark, root, keys, before=batch_id).write.mode("overwrite").parquet(sub(root, BASE, f"{VERSION}={batch_id}"))
        bases.append(batch_id)
        # A replay of this batch folds the earlier base and the changes after
        # it again, so only what that base has replaced is removed.
        while changes and changes[0] <= earlier:
            delete(spark, sub(root, CHANGES, f"{BATCH}={changes.pop(0)}"))
        while bases[0] < earlier:
            delete(spark, sub(root, BASE, f"{VERSION}={bases.pop(0)}"))

    writer = stream.writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, checkpoint, name, available_now, processing_time)


def _newest_base(spark: SparkSession, root: str, before: int | None) -> int:
    """Batch up to which a changelog is folded; -1 if it never was."""
    return max((v for v in finished_versions(spark, sub(root, BASE)) if before is None or v < before), default=-1)


def fold_changelog(spark: SparkSession, root: str, keys: Sequence[str], before: int | None = None) -> DataFrame | None:
    """The last emitted row of every group in a changelog; None if it is empty.
    With ``before`` only a base older than that batch is used."""
    base, log = _newest_base(spark, root, before), sub(root, CHANGES)
    later = [sub(log, f"{BATCH}={b}") for b in finished_versions(spark, log, BATCH) if b > base]
    parts = [spark.read.option("basePath", log).parquet(*later)] if later else []
    if base >= 0:
        parts.append(spark.read.parquet(sub(root, BASE, f"{VERSION}={base}")).withColumn(BATCH, F.lit(base)))
    if not parts:
        return None
    rows = reduce(DataFrame.unionByName, parts)
    # One max_by per column: numbers then aggregate by hash, without a sort.
    return rows.groupBy(*keys).agg(*[F.max_by(c, BATCH).alias(c) for c in rows.columns if c not in (*keys, BATCH)])


def start_distinct(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    ids: Sequence[str],
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append one row for each value of ``ids``, in whatever order copies arrive.

    The written rows serve as the memory, so no ids are held in state. Each
    micro-batch drops its own copies and those that earlier batches wrote. It
    looks them up by their ids alone, within the range of positions (the last
    id column) that the batch has for each value of the other id columns, which
    must have few values, like a topic's partitions. Files are sorted
    by the ids, so readers skip the parts outside those ranges. A replayed batch is compared with the
    same earlier batches and overwrites its own folder. Nulls equal each other.
    """
    groups, position = list(ids[:-1]), ids[-1]

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(list(ids))
        if batch_id > 0:
            spans = batch.groupBy(*groups).agg(F.min(position).alias("low"), F.max(position).alias("high")).collect()
            near = [
                reduce(lambda a, g: a & F.col(g).eqNullSafe(s[g]), groups, F.col(position).between(s["low"], s["high"]) | F.col(position).isNull())
                for s in spans
            ]
            written = batch.sparkSession.read.parquet(root).filter(F.col(BATCH) < batch_id)
            written = written.filter(reduce(lambda a, b: a | b, near, F.lit(False))).select(*[F.col(c).alias(f"_{c}") for c in ids])
            fresh = fresh.join(written, [fresh[c].eqNullSafe(written[f"_{c}"]) for c in ids], "left_anti")
        fresh.sortWithinPartitions(*ids).write.mode("overwrite").parquet(sub(root, f"{BATCH}={batch_id}"))

    writer = stream.writeStream.outputMode("append").foreachBatch(write)
    return _start(writer, checkpoint, name, available_now, processing_time)


def start_merge(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    keep_versions: int | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into a versioned table under ``root``.

    ``merge(current, batch)`` returns the new table; ``current`` is the newest
    version written by an earlier batch (None before the first one). A batch
    replayed after a failure is merged into the same earlier version again and
    overwrites whatever its failed attempt left, so replays are exact. With
    ``keep_versions`` (at least 1) only that many of the newest versions this
    run wrote are kept.
    """

    # The version this run wrote last: later batches read that folder directly
    # instead of listing every version; after a (re)start the first batch looks
    # the newest earlier version up once.
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = written[-1] if written else None
        if last is not None and last < batch_id:
            current = spark.read.parquet(sub(root, f"{VERSION}={last}"))
        else:
            current = read_latest_snapshot(spark, root, before=batch_id)
        merged = merge(current, batch)
        merged.write.mode("overwrite").parquet(sub(root, f"{VERSION}={batch_id}"))
        if batch_id not in written:
            written.append(batch_id)
        if keep_versions is not None:
            while len(written) > max(1, keep_versions):
                delete(spark, sub(root, f"{VERSION}={written.pop(0)}"))

    writer = stream.writeStream.outputMode("append").foreachBatch(write)
    return _start(writer, checkpoint, name, available_now, processing_time)


def start_file_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append rows to a file sink; readers see only committed files."""
    writer = stream.writeStream.format(fmt).outputMode("append").option("path", path)
    return _start(writer, checkpoint, name, available_now, processing_time)


def show_stream(
    stream: DataFrame,
    output_mode: str = "append",
    rows: int = 20,
    name: str | None = None,
    available_now: bool = False,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """A console preview: prints at most ``rows`` rows of each trigger, so
    only those rows reach the driver whatever the batch size. It runs until
    stopped unless ``available_now`` is set."""

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"-- batch {batch_id}")
        batch.limit(rows).show(rows, truncate=False)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(show)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def fan_out(
    make_stream: Callable[[], DataFrame],
    *starters: Callable[[DataFrame], StreamingQuery],
) -> list[StreamingQuery]:
    """Feed one decoded stream to several sinks as independent queries.

    ``make_stream`` builds the stream afresh for each sink, so every query
    reads the source on its own and keeps its own checkpoint and progress:
    stopping or restarting one leaves the others untouched.
    """
    return [start(make_stream()) for start in starters]


def await_all(*queries: StreamingQuery) -> None:
    """Wait for queries to finish and re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err
