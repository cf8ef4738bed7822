"""Stateless decode-and-land ingest, one query per topic.

A topic stream is decoded with the matching decoder and appended to a landed
JSON folder. The file sink commits each micro-batch through its metadata log
and the checkpoint records which input was consumed, so a stopped ingest
restarted with the same checkpoint and folder neither loses nor repeats rows,
and readers of the folder see only committed files.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventide.sources.landed import land_json
from eventide.sources.topics import read_topic_stream

Decoder = Callable[[DataFrame], DataFrame]


def ingest(
    records: DataFrame,
    decoder: Decoder,
    path: str,
    checkpoint: str,
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    partition_by: Sequence[str] = (),
    fmt: str = "json",
) -> StreamingQuery:
    """Decode a record stream and append it to a landed folder (JSON lines
    by default)."""
    return land_json(
        decoder(records),
        path,
        checkpoint,
        query_name=name,
        available_now=available_now,
        processing_time=processing_time,
        partition_by=partition_by,
        fmt=fmt,
    )


def ingest_topic(
    spark: SparkSession,
    source: str,
    decoder: Decoder,
    path: str,
    checkpoint: str,
    reading: Mapping[str, object] | None = None,
    **kwargs,
) -> StreamingQuery:
    """Subscribe to a topic and land its decoded records. ``reading`` holds
    arguments of :func:`read_topic_stream`, such as the transport and the
    start position; the rest go to :func:`ingest`."""
    stream = read_topic_stream(spark, source, **(reading or {}))
    return ingest(stream, decoder, path, checkpoint, **kwargs)


def stop_after_batches(query: StreamingQuery, batches: int, poll_seconds: float = 0.05) -> None:
    """Stop a running query once it has completed ``batches`` micro-batches
    (or ended on its own), leaving later input for a restart."""
    while query.isActive:
        progress = query.lastProgress
        if progress is not None and progress.get("batchId", -1) >= batches - 1:
            break
        time.sleep(poll_seconds)
    query.stop()
