"""Shared storage for landed data, stream checkpoints and model files.

Everything a job writes goes under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage on a cluster. Each run
takes its own sub-folder so reruns never mix their files.
"""

from __future__ import annotations

import contextlib
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

PREFIX = "eventide"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster the folder must be set (``spark.checkpoint.dir``) and name
    shared storage; an unset setting is an error. A local-mode session with no
    setting gets a fresh scratch folder of its own, set on the session so
    every job of that session uses it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example hdfs:// or s3a://) before running stream or landing jobs"
            )
        root = tempfile.mkdtemp(prefix="eventide-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return posixpath.join(checkpoint_root(spark), PREFIX, job, uuid.uuid4().hex)


def sub(folder: str, *parts: str) -> str:
    """Join path parts onto a folder."""
    return posixpath.join(folder, *parts)


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder through Hadoop's file system API (any storage scheme)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)


# Tables stored inside the innermost open block of scratch tables.
_stored: ContextVar[list[str] | None] = ContextVar("stored", default=None)


def materialize(df: DataFrame, spark: SparkSession, job: str, name: str = "table") -> DataFrame:
    """Write a DataFrame to a fresh folder under the checkpoint root and read
    it back. Later steps reuse the stored rows instead of recomputing them, the
    lineage is cut, and a lost executor costs a re-read, not a recompute."""
    path = sub(run_folder(spark, job), name)
    if (stored := _stored.get()) is not None:
        stored.append(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Remove the tables that :func:`materialize` stores inside this block.

    The block gets a function that stores its result the same way but keeps
    it; results that are not stored must not be used after the block.
    """
    outer, own = _stored.get(), []
    token = _stored.set(own)

    def keep(df: DataFrame, job: str) -> DataFrame:
        inner = _stored.set(outer)
        try:
            return materialize(df, spark, job)
        finally:
            _stored.reset(inner)

    try:
        yield keep
    finally:
        _stored.reset(token)
        for path in own:
            delete(spark, path)
