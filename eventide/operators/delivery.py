"""Which records of a topic were lost or delivered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets summarised in one group; a partition of any length is split into such blocks.
BLOCK_OFFSETS = 1 << 20
_PARTITION = ("topic", "partition")


def offset_blocks(records: DataFrame, block: int = BLOCK_OFFSETS) -> DataFrame:
    """Summarise blocks of offsets: first and last offset, rows, distinct
    offsets, and the runs of offsets missing between them.

    Only the three id columns are read, and they are shuffled once.
    """
    of_block = (*_PARTITION, "_block")
    rows = records.select(*_PARTITION, "offset", F.floor(F.col("offset") / block).alias("_block")).repartition(*of_block)
    previous = F.lag("offset").over(Window.partitionBy(*of_block).orderBy("offset"))
    gap = F.when(F.col("offset") - previous > 1, F.struct((previous + 1).alias("first_missing"), (F.col("offset") - 1).alias("last_missing")))
    return rows.select(*of_block, "offset", gap.alias("_gap"), previous.eqNullSafe(F.col("offset")).alias("_again")).groupBy(*of_block).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~F.col("_again"), 1)).alias("records"), F.collect_list("_gap").alias("gaps"))


def missing_runs(blocks: DataFrame) -> DataFrame:
    """First and last offset of every unbroken run of missing offsets.

    Runs inside blocks are listed there; one that reaches over block
    boundaries, or over whole empty blocks, is found from its neighbours.
    """
    before = F.lag("last_offset").over(Window.partitionBy(*_PARTITION).orderBy("_block"))
    edges = blocks.select(*_PARTITION, (before + 1).alias("first_missing"), (F.col("first_offset") - 1).alias("last_missing"))
    inside = blocks.select(*_PARTITION, F.inline("gaps"))
    return inside.unionByName(edges.filter("first_missing <= last_missing"))


def delivery_audit(blocks: DataFrame, runs: DataFrame) -> DataFrame:
    """Per topic partition: its offsets, records, copies and losses."""
    totals = blocks.groupBy(*_PARTITION).agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        F.sum("records").alias("records"), (F.sum("rows") - F.sum("records")).alias("redelivered"))
    gaps = runs.groupBy(F.col("topic").alias("_t"), F.col("partition").alias("_p")).agg(F.count(F.lit(1)).alias("gaps"))
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")
    return totals.join(gaps, F.col("topic").eqNullSafe(F.col("_t")) & F.col("partition").eqNullSafe(F.col("_p")), "left").select(
        *_PARTITION, "first_offset", "last_offset", "records", "redelivered", missing.alias("missing"),
        F.coalesce("gaps", F.lit(0)).alias("gaps"))
