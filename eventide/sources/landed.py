"""Landed JSON datasets and the catalog tables that name them.

A landed dataset is a JSON-lines folder written by a file sink. Streams append
to it and commit through the sink's metadata log, so readers see only committed
files. It is always read back with its declared schema: inference would cost an
extra pass, turn INT into BIGINT, reorder columns and drop all-null columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventide.functions.time import epoch_day


def land_json(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    query_name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    partition_by: Sequence[str] = (),
    fmt: str = "json",
) -> StreamingQuery:
    """Append a decoded stream to a JSON folder, checkpointed for restarts.

    ``fmt="parquet"`` lands columnar files instead, which later scans read with
    column pruning and pushed-down filters.

    By default the query processes everything available and stops; pass
    ``processing_time`` (for example ``"30 seconds"``) for a long-running
    ingest, or ``available_now=False`` for Spark's back-to-back micro-batches.
    With ``partition_by`` (for example a ``day`` column from
    :func:`with_event_day`) rows land in one sub-folder per value, so readers
    filtering on it skip the other folders.
    """
    writer = (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def with_event_day(df: DataFrame, epoch_col: str = "time", out: str = "day") -> DataFrame:
    """Add the UTC date of an epoch-second column, for partitioned landing."""
    seconds: Column = F.col(epoch_col)
    return df.withColumn(out, epoch_day(seconds))


def read_json(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Batch scan of a landed folder; pass the declared schema to skip inference."""
    return read_landed(spark, path, schema, "json")


def read_landed(spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "json") -> DataFrame:
    """Batch scan of a landed folder in any file format."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def table_location(spark: SparkSession, name: str) -> str | None:
    """The storage location of a catalog table, or None when it does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    for row in rows:
        if row[0] == "Location":
            return row[1]
    return None


def _same_path(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        p = p.rstrip("/")
        return p[len("file:"):] if p.startswith("file:") else p

    return norm(a) == norm(b)


def register_table(spark: SparkSession, name: str, path: str, schema: StructType, fmt: str = "json") -> DataFrame:
    """Name a landed folder in the catalog with an explicit format and schema.

    Registering a name that already points at the same folder changes nothing.
    A name left over from another folder is re-pointed; only the catalog entry
    changes, the files of both folders stay.
    """
    current = table_location(spark, name)
    if current is not None and not _same_path(current, path):
        drop_table(spark, name)
    if current is None or not _same_path(current, path):
        spark.catalog.createTable(name, path=path, source=fmt, schema=schema)
    return spark.table(name)


def keep_table(spark: SparkSession, name: str, df: DataFrame, path: str) -> DataFrame:
    """Write a result to a new folder and name it in the catalog."""
    df.write.parquet(path)
    return register_table(spark, name, path, df.schema, fmt="parquet")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Full scan of a catalog table."""
    return spark.table(name)


def refresh_table(spark: SparkSession, name: str) -> None:
    """Make files appended since registration visible to the table."""
    spark.catalog.refreshTable(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove a table name if it exists; the files stay. Safe to repeat."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
