"""Values that look like data but are not, and clocks in other units.

All rows are made up for these tests, the corrupted ones included.
"""

import os

import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F
from tests.conftest import SF01

from eventide import workspace
from eventide.functions.decode import decode_meters, decode_weather, flatten_weather_document
from eventide.functions.time import epoch_day, hour_start
from eventide.plans.modeling import usage_temperature_regression
from eventide.schemas import RECORD_SCHEMA
from eventide.sources.topics import read_topic_stream


def _records(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    return df.select(F.lit(b"k").alias("key"), F.col("value").cast("binary").alias("value"))


@pytest.mark.parametrize("usage,expected", [("12f", None), ("12.5d", None), ("0x1p3", None), ("1.5e2", 150.0), (" .5 ", 0.5), ("NaN", None)])
def test_only_decimal_and_exponent_notation_is_a_number(spark, usage, expected):
    assert decode_meters(_records(spark, [f"1,2,{usage},x"])).first()["usage"] == expected


@pytest.mark.parametrize("value", ["{'location': {'name': 'A'}} tail", "{'location': {'name': 'A'}}{'location': {'name': 'B'}}",
                                   "{'current': {'temp_f': 'NaN'}}"])
def test_invalid_weather_documents_give_nulls(spark, value):
    row = decode_weather(_records(spark, [value])).first()
    assert row["name"] is None and row["temp_f"] is None


def test_text_fields_hold_text_alone(spark):
    value = ('{"location": {"name": 123, "region": "12", "country": true, "tz_id": {"a": "b"}, "lat": 1.5, "localtime": "[1]"},'
             ' "current": {"wind_dir": [1], "temp_f": 70, "condition": {"text": 5, "icon": "x", "code": 7}}}')
    row = decode_weather(_records(spark, [value])).first()
    assert [row[c] for c in ("name", "region", "country", "tz_id", "lat", "localtime", "wind_dir", "temp_f")] == [
        None, "12", None, None, 1.5, "[1]", None, 70.0]
    flat = flatten_weather_document(_records(spark, [value])).first()
    assert (flat["condition_text"], flat["condition_icon"], flat["condition_code"]) == (None, "x", 7)


def test_times_in_other_units_have_no_day_or_hour(spark):
    df = spark.createDataFrame([(1730419200,), (1730419200000,), (1730419200000000,), (10**17,)], "t long")
    rows = df.select(epoch_day(F.col("t")).alias("d"), hour_start(F.col("t")).alias("h")).collect()
    assert [r.d is not None for r in rows] == [r.h is not None for r in rows] == [True, False, False, False]


def test_back_dated_files_are_read_after_a_restart(spark):
    run = workspace.run_folder(spark, "back-dated")
    topic, out = run.removeprefix("file://") + "/topic", run + "/out"

    def add(name, age_days):
        row = [(b"k", b"v", "t", 0, age_days, None, 0)]
        before = set(os.listdir(topic)) if os.path.isdir(topic) else set()
        spark.createDataFrame(row, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        for f in set(os.listdir(topic)) - before:
            when = 1_700_000_000 - age_days * 86400
            os.utime(os.path.join(topic, f), (when, when))
        stream = read_topic_stream(spark, topic)
        stream.writeStream.option("checkpointLocation", run + "/ckpt").trigger(availableNow=True).start(out, format="parquet").awaitTermination()

    add("new", 0)
    add("old", 10)
    assert sorted(r.offset for r in spark.read.parquet(out).collect()) == [0, 10]


def test_held_out_regression_keeps_its_model(spark):
    path = workspace.run_folder(spark, "kept-model")
    row = usage_temperature_regression(spark, SF01, save_to=path).first()
    assert LinearRegressionModel.load(path).coefficients[0] == row["slope"]
