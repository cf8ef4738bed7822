"""Sittings of viewers: views with only short pauses between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide import workspace
from eventide.operators.sweep import RANGE, number_gaps, range_per_task, stitched, store_in_ranges, tasks_for, within_range
from eventide.schemas import RECORD_ID

PAUSE_SECONDS = 1800.0


def viewer_sessions(views: DataFrame, pause: float = PAUSE_SECONDS) -> DataFrame:
    """One row per viewer and session, numbered from 1 in time order.

    A view more than ``pause`` seconds after the viewer's previous one starts a
    session. ``views`` carry their record id; copies of one record count once,
    and views without a key or time are left out.

    Sessions are first built inside ranges of a viewer's views, each range in a
    task of its own. They are then numbered on from the viewer's ranges before,
    which also joins a session that crosses a boundary from its parts.
    """
    order = ["time", *RECORD_ID]
    timed = views.filter("key IS NOT NULL AND time IS NOT NULL").select("key", *order, "category", "watchTime", "liked")
    stored = range_per_task(store_in_ranges(timed, "key", order, "viewer-sessions"))
    here = within_range("key", order)
    once = number_gaps(stored, F.col("time") - F.lag("time").over(here), pause, here, "_part").distinct()
    # A row per category keeps the distinct count exact without sets in memory.
    parts = workspace.materialize(
        once.groupBy(RANGE, "key", "_part", "category").agg(
            F.min("time").alias("_start"), F.max("time").alias("_end"), F.count(F.lit(1)).alias("_views"),
            F.sum("watchTime").alias("_watched"), F.count(F.when(F.col("liked") == 1, 1)).alias("_likes")),
        views.sparkSession, "viewer-session-parts")
    numbered = stitched(parts, _pauses_before(parts, pause), "key").withColumn(
        "session", F.col("_part") + 1 + F.coalesce("_carried", F.lit(0)))
    # Parts are already summed up, so they go straight to the task of their session.
    tasks = tasks_for(parts)
    numbered = numbered.repartition(tasks, "key", "session") if tasks > 1 else numbered
    return numbered.groupBy("key", "session").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"), F.sum("_views").alias("views"),
        F.coalesce(F.sum("_watched"), F.lit(0)).alias("watch_time"), F.sum("_likes").alias("likes"),
        F.count_distinct("category").alias("categories"))


def _pauses_before(parts: DataFrame, pause: float) -> DataFrame:
    """Long pauses of a viewer before each of their ranges, where there are any:
    those inside earlier ranges and those at boundaries."""
    spans = parts.groupBy("key", RANGE).agg(
        F.min("_start").alias("_first"), F.max("_end").alias("_last"), F.max("_part").alias("_inside"))
    by_viewer = Window.partitionBy("key").orderBy(RANGE)
    counted = number_gaps(spans, F.col("_first") - F.lag("_last").over(by_viewer), pause, by_viewer, "_between")
    earlier = F.sum("_inside").over(by_viewer.rowsBetween(Window.unboundedPreceding, -1))
    carried = counted.withColumn("_carried", F.col("_between") + F.coalesce(earlier, F.lit(0))).filter("_carried > 0")
    return carried.select(F.col("key").alias("_key"), F.col(RANGE).alias("_into"), "_carried")
