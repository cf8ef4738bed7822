"""Size checks before broadcasting a join side.

A side is broadcast only after it has been written once under the checkpoint
root and its rows counted from that table; beyond the bound it is left to
Spark, which plans a shuffle join and splits skewed partitions adaptively.
Writing the side first also means the join reads a small stored table instead
of recomputing it, and the count costs only a metadata read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide import workspace

# Observation rows are about 250 bytes wide; 400k rows keep a broadcast near
# 100 MB, well inside executor memory.
OBSERVATION_BROADCAST_ROWS = 400_000


def checked_side(spark: SparkSession, df: DataFrame, job: str, max_rows: int = OBSERVATION_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Store ``df`` and report whether it is small enough to broadcast."""
    stored = workspace.materialize(df, spark, job)
    return stored, stored.count() <= max_rows
