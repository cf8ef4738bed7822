"""Hourly usage of cities, forecast from their level, the weather and the time of day."""

from __future__ import annotations

import math

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import in_label_range
from eventide.operators.model import assemble_features
from eventide.operators.registry import normalized_location

WEATHER = ("temp_f", "humidity")
_DAILY = ("sin_1", "cos_1", "sin_2", "cos_2")


def city_hours(readings: DataFrame, observations: DataFrame) -> DataFrame:
    """Mean usage of every city and hour with a reading, and the weather then.

    ``hour`` counts hours since the epoch. The weather is the mean over the
    hour's observations, else that of the newest earlier hour, else null. Cities
    are compared without case and surrounding spaces; readings without a city,
    time or usage are left out.
    """
    def hourly(rows: DataFrame, city: str, time: str, *values: str) -> DataFrame:
        hour = F.floor(F.col(time) / 3600).alias("hour")
        return rows.filter(in_label_range(F.col(time))).groupBy(normalized_location(city).alias("city"), hour).agg(
            *[F.avg(v).alias(v) for v in values])

    joined = hourly(readings, "location", "time", "usage").join(
        hourly(observations, "name", "localtime_epoch", *WEATHER), ["city", "hour"], "full")
    so_far = Window.partitionBy("city").orderBy("hour")
    filled = joined.select("city", "hour", "usage", *[F.last(w, ignorenulls=True).over(so_far).alias(w) for w in WEATHER])
    return filled.filter("usage IS NOT NULL AND city <> ''")


def city_levels(hours: DataFrame) -> DataFrame:
    """The median hourly usage of every city, which spikes do not move, and its
    mean weather."""
    return hours.groupBy("city").agg(F.median("usage").alias("level"), *[F.avg(w).alias(w) for w in WEATHER])


def _features(hours: DataFrame, levels: DataFrame) -> DataFrame:
    """Add the city's level and a feature vector. A new city gets the mean level;
    weather that is not known counts as usual weather."""
    angle = F.pmod(F.col("hour"), F.lit(24)) * (2 * math.pi / 24)
    waves: list[Column] = [f(angle * k) for k in (1, 2) for f in (F.sin, F.cos)]
    usual = levels.agg(F.avg("level").alias("_level"), *[F.avg(w).alias(f"_{w}") for w in WEATHER])
    known = hours.join(levels.select("city", "level"), "city", "left").join(F.broadcast(usual), F.lit(True))
    filled = known.select(
        "city", "hour", "usage", F.coalesce("level", "_level").alias("level"),
        *[F.coalesce(w, f"_{w}", F.lit(0.0)).alias(w) for w in WEATHER], *[w.alias(n) for w, n in zip(waves, _DAILY)])
    return assemble_features(filled, [*WEATHER, *_DAILY])


def fit_forecast(hours: DataFrame, levels: DataFrame) -> LinearRegressionModel:
    """Fit how usage departs from its city's level, with Huber loss: hours with
    extreme readings pull the line no further than ordinary ones."""
    departing = _features(hours, levels).withColumn("label", F.col("usage") - F.col("level"))
    return LinearRegression(loss="huber", regParam=0.0, maxIter=200).fit(departing)


def forecast(model: LinearRegressionModel, levels: DataFrame, hours: DataFrame) -> DataFrame:
    """Actual and predicted mean usage per city and hour."""
    scored = model.transform(_features(hours, levels))
    return scored.select(
        "city", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), F.col("usage").alias("actual_usage"),
        (F.col("level") + F.col("prediction")).alias("predicted_usage"))
