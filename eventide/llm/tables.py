"""Shared input helpers: table reading, word expressions and size checks."""

from __future__ import annotations

import posixpath
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import workspace

# A broadcast side is at most this many bytes as stored Parquet columns.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder, by any path Spark can read."""
    return spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def small_side(spark: SparkSession, df: DataFrame, job: str, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Store ``df`` once; hint a broadcast only if it has at most ``max_rows``
    rows of a few fixed-width columns. Beyond that Spark plans a shuffle join."""
    stored = workspace.materialize(df, spark, job)
    return F.broadcast(stored) if stored.count() <= max_rows else stored
