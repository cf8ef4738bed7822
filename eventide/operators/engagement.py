"""Video engagement metrics over decoded view rows.

Groups are exact: a null key or category is its own group and categories are
compared as sent (case and spaces matter). All aggregates are algebraic, so
Spark combines them map-side before the shuffle; a viewer holding a large
share of all views costs one partial row per task, not a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRIC_KEYS = ("key", "category")


def _likes(liked: Column) -> Column:
    # liked = 1 counts; any other value, or null, counts 0.
    return F.sum(F.when(liked == 1, 1).otherwise(0)).cast("bigint")


def engagement_aggregates() -> list[Column]:
    return [
        F.avg("watchTime").alias("avgWatchTime"),
        F.count(F.lit(1)).alias("TotalViewed"),
        _likes(F.col("liked")).alias("likes"),
    ]


def engagement_metrics(views: DataFrame) -> DataFrame:
    """Per (key, category): mean non-null watch time, view count and likes."""
    return views.groupBy(*METRIC_KEYS).agg(*engagement_aggregates())


def sort_metrics(metrics: DataFrame) -> DataFrame:
    """Order by key, then category, ascending with nulls first."""
    return metrics.orderBy(F.col("key").asc_nulls_first(), F.col("category").asc_nulls_first())


def liked_views(views: DataFrame) -> DataFrame:
    """Views the viewer liked (``liked = 1``); null liked is not kept."""
    return views.filter(F.col("liked") == 1)


def liked_category_aggregates(views: DataFrame) -> DataFrame:
    """Per category over liked views: liked (1), mean watch time and likes."""
    return (
        liked_views(views)
        .groupBy("category")
        .agg(F.avg("watchTime").alias("avgWatchTime"), F.count(F.lit(1)).alias("likes"))
        .select("category", F.lit(1).alias("liked"), "avgWatchTime", "likes")
    )


def rank_by_likes(df: DataFrame) -> DataFrame:
    """Most liked first; ties broken by category ascending, nulls first."""
    return df.orderBy(F.col("likes").desc(), F.col("category").asc_nulls_first())


def liked_category_ranking(views: DataFrame) -> DataFrame:
    """Categories ranked by liked views, with the mean watch time of those."""
    return rank_by_likes(liked_category_aggregates(views))


def approx_distinct_viewers(views: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null viewers per category (HyperLogLog++).

    With ``rsd=0.01`` the sketch has 16k registers: small counts are counted
    almost exactly and large ones are within a few percent. Sketches merge
    map-side, so the shuffle carries one sketch per category and task.
    """
    return views.groupBy("category").agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("approx_viewers")
    )


def approx_watch_time_median(views: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: exact view count and an approximate median watch time.

    ``percentile_approx`` returns a value present in the group whose rank is
    within ``n / accuracy`` of the median rank.
    """
    return (
        views.filter(F.col("watchTime").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.percentile_approx("watchTime", 0.5, accuracy).alias("median_watch"),
        )
    )
