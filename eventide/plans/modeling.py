"""Usage-on-temperature models over same-second pairs of one city."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import workspace
from eventide.functions.decode import decode_weather
from eventide.functions.time import day_bounds, utc_midnight
from eventide.operators import day_shapes, energy, forecast, model, plausibility
from eventide.operators.relational import ascending_nulls_first, distinct_records, value_at_position
from eventide.plans.energy import city_pairs, delivered_readings, readings_with_medians
from eventide.plans.inputs import (
    ANALYSIS_CITY, FORECAST_WEEK, RUN_DATE, SAMPLE_TRAIN_SHARE, SPLIT_SEED, TRAIN_SHARE, WEATHER_TOPIC_TABLE, records,
)
from eventide.plans.records import meters, observations
from eventide.plans.sizing import checked_side
from eventide.schemas import PAIR_COLUMNS, RECORD_ID
from eventide.sources.landed import keep_table

SAMPLE_SIZES_TABLE = "sample_meter_sizes"
FORECAST_QUALITY_TABLE = "usage_forecast_quality"

log = logging.getLogger("eventide")


def model_input(spark: SparkSession, tables_dir: str, city: str = ANALYSIS_CITY) -> DataFrame:
    """Pairs of the analysis city with both usage and temp_f set."""
    return model.complete_rows(city_pairs(spark, tables_dir, city))


def assemble_temperature_features(spark: SparkSession, tables_dir: str, city: str = ANALYSIS_CITY) -> DataFrame:
    """One-element temperature feature vectors with usage as the label."""
    rows = model_input(spark, tables_dir, city)
    assembled = model.assemble_features(rows, ["temp_f"])
    return model.features_as_array(assembled.select("features", F.col("usage").alias("label")))


def split_pairs(
    spark: SparkSession, tables_dir: str, share: float = TRAIN_SHARE, seed: int = SPLIT_SEED, city: str = ANALYSIS_CITY
) -> DataFrame:
    """Model input labelled train or test by a seeded hash of the whole row."""
    return model.hash_split(model_input(spark, tables_dir, city), share, seed, cols=PAIR_COLUMNS)


def hash_train_test_split(
    spark: SparkSession, tables_dir: str, share: float = TRAIN_SHARE, seed: int = SPLIT_SEED, city: str = ANALYSIS_CITY
) -> DataFrame:
    """About 70/30 train/test labels, repeatable and partition independent."""
    return split_pairs(spark, tables_dir, share, seed, city).select("meter_key", "time", "usage", "temp_f", "split")


def split_sizes(
    spark: SparkSession, tables_dir: str, share: float = TRAIN_SHARE, seed: int = SPLIT_SEED, city: str = ANALYSIS_CITY
) -> DataFrame:
    """Rows on each side of the train/test split and their total."""
    return model.split_sizes(split_pairs(spark, tables_dir, share, seed, city))


def fitted_line(
    spark: SparkSession, tables_dir: str, save_to: str | None = None, city: str = ANALYSIS_CITY
) -> tuple[model.UsageLine, DataFrame]:
    """Fit the usage line over all model input and keep the model.

    The input is written once under the checkpoint root and reused by the
    fit and the scoring that follows; the model is saved under ``save_to``
    (a fresh folder by default).
    """
    rows = workspace.materialize(model_input(spark, tables_dir, city), spark, "usage_model_input")
    line = model.fit_line(rows)
    path = save_to or workspace.sub(workspace.run_folder(spark, "usage_model"), "model")
    line.model.write().overwrite().save(path)
    log.info("usage model saved at %s: slope=%s intercept=%s rows=%s", path, line.slope, line.intercept, line.rows)
    return line, rows


def fit_usage_model(spark: SparkSession, tables_dir: str, city: str = ANALYSIS_CITY) -> DataFrame:
    """Least-squares slope and intercept of usage on temp_f, and rows used."""
    line, _ = fitted_line(spark, tables_dir, city=city)
    return spark.createDataFrame(
        [(line.slope, line.intercept, line.rows)], "slope double, intercept double, rows bigint"
    )


def predict_usage(spark: SparkSession, tables_dir: str, city: str = ANALYSIS_CITY) -> DataFrame:
    """Each pair scored with the line fitted over all pairs."""
    line, rows = fitted_line(spark, tables_dir, city=city)
    return model.predict(line, rows).select(
        "meter_key", "time", "temp_f", F.col("usage").alias("label"), "prediction"
    )


def evaluate_usage_model(spark: SparkSession, tables_dir: str, city: str = ANALYSIS_CITY) -> DataFrame:
    """R-squared and mean squared error of the fitted line over its rows."""
    return model.regression_metrics(predict_usage(spark, tables_dir, city))


def _held_out(spark: SparkSession, tables_dir: str, city: str, save_to: str | None = None) -> tuple[model.UsageLine, DataFrame]:
    split = model.hash_split(model_input(spark, tables_dir, city), TRAIN_SHARE, SPLIT_SEED, cols=PAIR_COLUMNS)
    split = workspace.materialize(split, spark, "usage_model_split")
    line = model.fit_line(split.filter(F.col("split") == "train"))
    path = save_to or workspace.sub(workspace.run_folder(spark, "usage_regression"), "model")
    line.model.write().overwrite().save(path)
    test = model.predict(line, split.filter(F.col("split") == "test"))
    return line, test.select("temp_f", F.col("usage").alias("label"), "prediction")


def usage_temperature_regression(
    spark: SparkSession, tables_dir: str, city: str = ANALYSIS_CITY, save_to: str | None = None
) -> DataFrame:
    """Fit on a 70/30 split's train side, score the held-out side.

    One row: city, side sizes, the train-side line, held-out r2 and mse. The
    fitted model is kept under ``save_to`` (a fresh folder by default).
    """
    line, test = _held_out(spark, tables_dir, city, save_to)
    metrics = model.regression_metrics(test)
    return metrics.select(
        F.lit(city).alias("city_key"),
        F.lit(line.rows).cast("bigint").alias("train_rows"),
        F.col("rows").alias("test_rows"),
        F.lit(line.slope).alias("slope"),
        F.lit(line.intercept).alias("intercept"),
        "r2",
        "mse",
    )


def actual_vs_predicted(spark: SparkSession, tables_dir: str, city: str = ANALYSIS_CITY) -> DataFrame:
    """Temperature, actual usage and prediction per held-out pair."""
    _, test = _held_out(spark, tables_dir, city)
    return test


def usage_model_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A least-squares line of usage on temperature for every weather city.

    Pairs are formed once for all cities (distinct readings against distinct
    observations), then each city's line comes from aggregated moments.
    """
    obs = energy.as_observations(observations(spark, tables_dir)).filter(F.col("city_key").isNotNull()).distinct()
    obs, small = checked_side(spark, obs, "observations_by_city")
    pairs = energy.distinct_pairs(energy.as_readings(meters(spark, tables_dir)), obs, broadcast_observations=small)
    return model.lines_per_group(model.complete_rows(pairs), "city_key").select(
        "city_key", "rows", "slope", "intercept"
    )


def sample_meter_features(
    spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE, seed: int = SPLIT_SEED, position: int = 1
) -> DataFrame:
    """Readings of the meter at ``position`` in (time, key) order, stamped
    with the run date, split about 80/20 and turned into [stamp, usage]
    feature vectors. The side sizes are kept in the table
    ``sample_meter_sizes``."""
    readings = meters(spark, tables_dir)
    chosen = value_at_position(readings.select("time", "key"), ascending_nulls_first(["time", "key"]), position, "key")
    chosen = F.broadcast(chosen.select(F.col("key").alias("_k")))
    kept = readings.join(chosen, readings["key"] == chosen["_k"], "left_semi").filter(F.col("usage").isNotNull())
    stamped = kept.select(
        F.col("key").alias("meter_key"),
        "usage",
        utc_midnight(run_date).alias("stamp"),
        "time",
        "userId",
        "location",
    )
    split = model.hash_split(stamped, SAMPLE_TRAIN_SHARE, seed, cols=["meter_key", "time", "usage", "userId", "location"])
    split = split.withColumn("_stamp_s", F.unix_seconds("stamp").cast("double"))
    assembled = model.features_as_array(model.assemble_features(split, ["_stamp_s", "usage"]))
    out = workspace.materialize(
        assembled.select("meter_key", "usage", "stamp", "split", "features"), spark, "sample_meter_features"
    )
    keep_table(
        spark, SAMPLE_SIZES_TABLE, model.split_sizes(out), workspace.sub(workspace.run_folder(spark, "sample_meter_sizes"), "sizes")
    )
    return out


def forecast_city_usage(spark: SparkSession, tables_dir: str, week: str = FORECAST_WEEK, save_to: str | None = None) -> DataFrame:
    """Forecast each city's hourly usage for the seven days from ``week`` and
    set it beside what was measured.

    Only readings before the week are learned from; its weather is used. The
    city levels and the model are kept under ``save_to`` (a fresh folder by
    default) for later weeks, and r2 and mse over the week in the table
    ``usage_forecast_quality``. Without earlier readings there is nothing to
    learn, and every forecast is 0.
    """
    first = day_bounds(week)[0] // 3600
    readings = distinct_records(delivered_readings(spark, tables_dir), [*RECORD_ID, "time", "usage", "location"])
    weather = decode_weather(records(spark, tables_dir, WEATHER_TOPIC_TABLE), keep=RECORD_ID)
    weather = distinct_records(weather, [*RECORD_ID, "name", "localtime_epoch", *forecast.WEATHER])
    hours = workspace.materialize(forecast.city_hours(readings, weather), spark, "forecast-hours")
    past, ahead = hours.filter(F.col("hour") < first), hours.filter(F.col("hour").between(first, first + 7 * 24 - 1))

    folder = save_to or workspace.run_folder(spark, "usage_forecast")
    levels_path = workspace.sub(folder, "levels")
    forecast.city_levels(past).write.mode("overwrite").parquet(levels_path)
    levels = spark.read.parquet(levels_path)
    if levels.isEmpty():
        return ahead.select("city", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
                            F.col("usage").alias("actual_usage"), F.lit(0.0).alias("predicted_usage"))
    fitted = forecast.fit_forecast(past, levels)
    fitted.write().overwrite().save(workspace.sub(folder, "model"))
    result = workspace.materialize(forecast.forecast(fitted, levels, ahead), spark, "usage-forecast")
    quality = model.regression_metrics(result, "actual_usage", "predicted_usage")
    keep_table(spark, FORECAST_QUALITY_TABLE, quality, workspace.sub(workspace.run_folder(spark, "usage_forecast_quality"), "quality"))
    return result


def group_meters_by_day_shape(spark: SparkSession, tables_dir: str, groups: int = day_shapes.GROUPS) -> DataFrame:
    """Meters grouped by the hours of the day at which they use most. Implausible
    readings are left out."""
    profiles = day_shapes.day_profiles(plausibility.plausible_readings(*readings_with_medians(spark, tables_dir)))
    return day_shapes.group_profiles(workspace.materialize(profiles, spark, "day-profiles"), groups)
