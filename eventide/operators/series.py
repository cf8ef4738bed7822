"""Even series from irregular readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOT_SECONDS = 900


def regular_series(readings: DataFrame, after: int, until: int, slot: int = SLOT_SECONDS) -> DataFrame:
    """One row per meter and slot, from its first to its last slot with a reading.

    A reading belongs to the slot that ends at or next after its time. Only
    slots that end after ``after`` and no later than ``until`` (epoch seconds)
    count. ``usage`` is the mean of a slot's readings; without any it lies on the
    straight line between the nearest slots that have some. Each reading is there
    once; those without a key, time or usage are left out.

    A meter's readings are averaged per slot before its slots are put in order,
    so a large meter brings no more rows there than the period has slots.
    """
    time = F.col("time")
    inside = (time > after // slot * slot) & (time <= until // slot * slot)
    measured = readings.filter(F.col("key").isNotNull() & F.col("usage").isNotNull() & inside).groupBy(
        "key", (F.ceil(time / slot) * slot).alias("end")).agg(F.count(F.lit(1)).alias("readings"), F.avg("usage").alias("usage"))
    following = Window.partitionBy("key").orderBy("end")
    spans = measured.select(
        "*", F.lead("usage").over(following).alias("next"),
        F.coalesce((F.lead("end").over(following) - F.col("end")) / slot, F.lit(1)).cast("int").alias("steps"))
    slots = spans.withColumn("step", F.explode(F.sequence(F.lit(0), F.col("steps") - 1)))
    line = F.col("usage") + (F.col("next") - F.col("usage")) * F.col("step") / F.col("steps")
    return slots.select(
        "key", F.timestamp_seconds(F.col("end") + F.col("step") * slot).alias("slot_end"),
        F.when(F.col("step") == 0, F.col("readings")).otherwise(0).alias("readings"),
        F.when(F.col("step") == 0, F.col("usage")).otherwise(line).alias("usage"))
