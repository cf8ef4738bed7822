"""Groups of meters with a similar course of usage over the day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUPS = 4
# Fits from different starting centres, of which the closest one is kept.
STARTS = 6


def day_profiles(readings: DataFrame) -> DataFrame:
    """Each meter's mean usage in the 24 hours of the day (UTC), relative to its
    mean over all readings; 1 for hours without readings.

    Readings without a key, time or usage are left out, and so are meters whose
    mean usage is not above 0.
    """
    hour = F.pmod(F.floor(F.col("time") / 3600), F.lit(24))
    hourly = [F.avg(F.when(F.col("hour") == h, F.col("usage"))).alias(f"h{h}") for h in range(24)]
    means = readings.filter("key IS NOT NULL AND time IS NOT NULL AND usage IS NOT NULL").select("key", "usage", hour.alias("hour")).groupBy(
        "key").agg(F.avg("usage").alias("mean"), *hourly)
    return means.filter("mean > 0").select(
        "key", F.array(*[F.coalesce(F.col(f"h{h}") / F.col("mean"), F.lit(1.0)) for h in range(24)]).alias("profile"))


def group_profiles(profiles: DataFrame, groups: int = GROUPS, starts: int = STARTS) -> DataFrame:
    """Number each meter's group from 1, so that profiles lie close to the mean
    profile of their group.

    ``profiles`` are read in every pass, so store them first. With fewer
    different profiles than ``groups``, there are fewer groups.
    """
    if profiles.isEmpty():
        return profiles.select("key", F.lit(1).alias("meter_group"), "profile")
    points = profiles.withColumn("features", array_to_vector("profile"))
    # The block solver fails when there are fewer different points than groups.
    fits = [KMeans(k=groups, seed=seed, maxIter=100, tol=1e-6, solver="row").fit(points) for seed in range(starts)]
    closest = min(fits, key=lambda fit: fit.summary.trainingCost)
    return closest.transform(points).select("key", (F.col("prediction") + 1).alias("meter_group"), "profile")
