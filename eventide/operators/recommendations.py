"""Categories that viewers may like, judged by viewers with shared likes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide import workspace
from eventide.operators.registry import normalized_location

RECOMMENDED = 3


def _set_of(col: str) -> Column:
    """Stands for the set of distinct values of a group: its size and two sums
    of hashes. They combine map-side, so no set is ever held in memory."""
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), col).cast("decimal(20,0)"))
    return F.struct(F.count(F.lit(1)).alias("n"), total(1).alias("x"), total(2).alias("y"))


def recommend_categories(views: DataFrame, most: int = RECOMMENDED) -> DataFrame:
    """Up to ``most`` categories for each viewer, ranked from 1.

    A category the viewer does not like yet scores, for each one they like, the
    number of viewers who like both. Ties go to the smaller category. Categories
    are compared in lower case without surrounding spaces; views without a key
    or category are left out, and viewers without likes get no row.

    Viewers who like the same categories share one taste, and categories liked by
    the same viewers share one audience. Scores are equal within both, so they
    are worked out between tastes and audiences. A crowd with common likes
    costs as much as one viewer, and so do the many labels only one viewer likes.
    """
    store = lambda df, name: workspace.materialize(df, views.sparkSession, f"recommend-{name}")
    likes = views.filter("liked = 1 AND key IS NOT NULL").select("key", normalized_location("category").alias("category"))
    likes = store(likes.filter("category <> ''").distinct(), "likes")
    tastes = store(likes.groupBy("key").agg(_set_of("category").alias("taste")), "tastes")
    audiences = store(likes.groupBy("category").agg(_set_of("key").alias("audience")), "audiences")
    liked = store(likes.join(tastes, "key").join(audiences, "category").select("taste", "audience").distinct(), "liked")

    viewers = tastes.groupBy("taste").agg(F.count(F.lit(1)).alias("viewers"))
    other = liked.select("taste", F.col("audience").alias("other"))
    both = liked.join(other, "taste").filter("audience <> other").join(viewers, "taste")
    both = both.groupBy("audience", "other").agg(F.sum("viewers").alias("both"))
    sizes = audiences.groupBy("audience").agg(F.count(F.lit(1)).alias("categories"))
    scores = liked.join(sizes, "audience").join(both, "audience").groupBy("taste", "other").agg(
        F.sum(F.col("categories") * F.col("both")).alias("score"))
    scores = scores.withColumnRenamed("other", "audience").join(liked, ["taste", "audience"], "left_anti")

    in_audience = Window.partitionBy("audience").orderBy("category")
    first = audiences.withColumn("place", F.row_number().over(in_audience)).filter(F.col("place") <= most)
    by_score = Window.partitionBy("taste").orderBy(F.desc("score"), "category")
    rank = F.row_number().over(by_score)
    # The best audiences hold the best categories, so the others go before they expand.
    best = scores.join(first.filter("place = 1").drop("place"), "audience").withColumn("rank", rank).filter(F.col("rank") <= most)
    best = best.select("taste", "audience", "score").join(first, "audience").withColumn("rank", rank).filter(F.col("rank") <= most)
    return tastes.join(best, "taste").select("key", "rank", "category", "score")
