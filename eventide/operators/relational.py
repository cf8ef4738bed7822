"""Generic relational building blocks: exact-key filters, total-order top-k,
record de-duplication and small counting reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.schemas import RECORD_ID


def key_bytes_equal(value: str, col: str = "key") -> Column:
    """Exact match of a binary record key against text.

    Comparing the raw bytes with the UTF-8 encoding of ``value`` equals
    comparing the decoded text, and it is a plain column predicate that the
    Parquet reader can push down to skip row groups before any decoding.
    """
    return F.col(col) == F.lit(bytearray(value.encode("utf-8")))


def filter_key(df: DataFrame, value: str, col: str = "key") -> DataFrame:
    """Keep rows whose text key equals ``value`` exactly; null never matches."""
    return df.filter(F.col(col) == F.lit(value))


def ascending_nulls_first(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def earliest_n(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows under an ascending, nulls-first total order.

    Plans as a top-k: each task keeps at most ``n`` rows and one task merges
    them, so no full sort or shuffle of the input is needed.
    """
    return df.orderBy(*ascending_nulls_first(order)).limit(n)


def value_at_position(df: DataFrame, order: Sequence[Column], position: int, col: str) -> DataFrame:
    """A one-row frame holding ``col`` of the row at ``position`` (zero-based)
    under ``order``; empty when there are not enough rows."""
    return df.orderBy(*order).limit(position + 1).offset(position).select(col)


def distinct_records(records: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per delivered record: copies share topic, partition and offset.

    Rows sharing the record id are identical, so removing rows equal in the
    id and the carried columns removes exactly the copies. That is a plain
    hash aggregate on grouping keys; ``dropDuplicates`` would need ``first()``
    of string columns, which falls back to sorting every row. Pass ``cols`` to
    carry only the columns a caller needs through the shuffle. Producer
    retries sit at other offsets and are all kept.
    """
    keep = records.columns if cols is None else [*RECORD_ID, *[c for c in cols if c not in RECORD_ID]]
    return records.select(*keep).distinct()


def row_count_by(df: DataFrame, col: str, out: str = "row_count") -> DataFrame:
    """Rows per value of ``col``; a null value is its own group."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(out))


def non_null_count(df: DataFrame, col: str, out: str) -> DataFrame:
    """One row: the number of rows whose ``col`` is set."""
    return df.agg(F.count(col).alias(out))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column, null included as one row."""
    return df.select(col).distinct()


def row_count(df: DataFrame, out: str = "row_count") -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(out))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column kept once."""
    return df.distinct()


def cast_measure(df: DataFrame, col: str, dtype: str = "double") -> DataFrame:
    """Convert one column's type; unreadable values become null, never errors."""
    return df.withColumn(col, F.col(col).try_cast(dtype))


def align_time_column(df: DataFrame, old: str = "time", new: str = "localtime_epoch") -> DataFrame:
    """Rename a reading's time column to match the observation table."""
    return df.withColumnRenamed(old, new)
