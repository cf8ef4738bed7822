"""Table locations and the analysis parameters the jobs use by default."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from eventide.sources.topics import read_records

VIEW_TOPIC_TABLE = "view_records"
METER_TOPIC_TABLE = "meter_records"
WEATHER_TOPIC_TABLE = "weather_records"
TOPIC_TABLES = (VIEW_TOPIC_TABLE, METER_TOPIC_TABLE, WEATHER_TOPIC_TABLE)

# Analysis parameters: the weather city and meter studied, the day shown in
# the daily timeline, the run date stamped on sampled rows and the split seed.
ANALYSIS_CITY = "Mirapur Bharatvar"
ANALYSIS_METER = "31000007"
ANALYSIS_DAY = "2024-11-06"
RUN_DATE = "2024-12-01"
# First day (UTC) of the week whose usage is forecast.
FORECAST_WEEK = "2024-11-24"
# First day of the even meter series and the day after its last.
SERIES_DAYS = ("2024-11-01", "2024-12-01")
SPLIT_SEED = 42
TRAIN_SHARE = 0.7
SAMPLE_TRAIN_SHARE = 0.8
ANALYSIS_CAP = 500
PREVIEW_ROWS = 10


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir, f"{name}.parquet")


def records(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Raw records of one topic table, in batch."""
    return read_records(spark, table_path(tables_dir, name))
