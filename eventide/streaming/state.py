"""Stateful streaming transformations and state-store settings."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import engagement

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# With RocksDB, checkpoint each batch's changes rather than a full copy of the state.
_ROCKSDB_SETTINGS = {"spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}


@contextlib.contextmanager
def state_store(spark: SparkSession, provider: str | None) -> Iterator[None]:
    """Start queries inside this block with another state store provider.

    The provider is recorded in each query's checkpoint when it starts, so the
    session settings are restored afterwards. Use RocksDB for state that does
    not fit in executor memory; it is started with changelog checkpointing, so
    each batch persists only what changed.
    """
    if provider is None:
        yield
        return
    settings = {_PROVIDER_KEY: provider}
    if provider == ROCKSDB_PROVIDER:
        settings.update(_ROCKSDB_SETTINGS)
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def running_engagement_metrics(views: DataFrame, sort: bool = True) -> DataFrame:
    """Per (key, category) totals over every view seen so far.

    Event time plays no part, so late rows update their group like any other
    and state never expires. Sorted results need complete output mode; the
    unsorted form also runs in update mode, emitting changed groups only.
    """
    metrics = engagement.engagement_metrics(views)
    return engagement.sort_metrics(metrics) if sort else metrics


def running_liked_ranking(views: DataFrame) -> DataFrame:
    """The liked-category ranking over every view seen so far (complete mode)."""
    return engagement.liked_category_ranking(views)


def running_counts(stream: DataFrame, col: str, out: str = "row_count") -> DataFrame:
    return stream.groupBy(col).agg(F.count(F.lit(1)).alias(out))


def newest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple for each non-null key."""
    values = [c for c in df.columns if c != key]
    best = F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order])).alias("_b")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_b.{c}").alias(c) for c in values])
