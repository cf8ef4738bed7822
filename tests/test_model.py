import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.operators import model
from eventide.plans import modeling
from eventide.plans.energy import city_pairs
from tests.conftest import ODD, SF01


def _ols(x, y):
    a = np.vstack([x, np.ones_like(x)]).T
    slope, intercept = np.linalg.lstsq(a, y, rcond=None)[0]
    return slope, intercept


def test_fit_hand_case(spark):
    df = spark.createDataFrame([(float(t), 2.0 * t + 1) for t in range(1, 6)], "temp_f double, usage double")
    line = model.fit_line(df)
    assert line.slope == pytest.approx(2.0) and line.intercept == pytest.approx(1.0) and line.rows == 5


def test_fit_rejects_constant_feature(spark):
    df = spark.createDataFrame([(3.0, 1.0), (3.0, 2.0)], "temp_f double, usage double")
    with pytest.raises(ValueError):
        model.fit_line(df)


def test_fit_and_metrics_match_closed_form(spark):
    rows = modeling.model_input(spark, SF01).select("temp_f", "usage").collect()
    x = np.array([r[0] for r in rows])
    y = np.array([r[1] for r in rows])
    slope, intercept = _ols(x, y)
    fit = modeling.fit_usage_model(spark, SF01).first()
    assert fit["rows"] == len(rows)
    assert fit["slope"] == pytest.approx(slope, rel=1e-9, abs=1e-12)
    assert fit["intercept"] == pytest.approx(intercept, rel=1e-9, abs=1e-12)
    metrics = modeling.evaluate_usage_model(spark, SF01).first()
    pred = intercept + slope * x
    mse = np.mean((y - pred) ** 2)
    assert metrics["rows"] == len(rows)
    assert metrics["mse"] == pytest.approx(mse, rel=1e-9)
    assert metrics["r2"] == pytest.approx(1 - mse / np.var(y), rel=1e-9)


def test_hash_split_laws(spark):
    df = spark.range(5000).select(F.col("id").cast("double").alias("a"), (F.col("id") % 7).alias("b"))
    one = model.hash_split(df, 0.7, 42).collect()
    other = model.hash_split(df.repartition(13), 0.7, 42).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, other))
    share = sum(r["split"] == "train" for r in one) / len(one)
    assert abs(share - 0.7) < 0.05
    assert {r["split"] for r in one} == {"train", "test"}


def test_split_sizes_and_regression(spark):
    sizes = modeling.split_sizes(spark, SF01).first()
    total = modeling.model_input(spark, SF01).count()
    assert sizes["train_rows"] + sizes["test_rows"] == sizes["total_rows"] == total
    split = modeling.hash_train_test_split(spark, SF01).collect()
    assert len(split) == total
    reg = modeling.usage_temperature_regression(spark, SF01).first()
    assert reg["train_rows"] == sizes["train_rows"] and reg["test_rows"] == sizes["test_rows"]
    train = [r for r in split if r["split"] == "train"]
    slope, intercept = _ols(np.array([r["temp_f"] for r in train]), np.array([r["usage"] for r in train]))
    assert reg["slope"] == pytest.approx(slope, rel=1e-9, abs=1e-12)
    assert reg["intercept"] == pytest.approx(intercept, rel=1e-9, abs=1e-12)
    avp = modeling.actual_vs_predicted(spark, SF01).collect()
    assert len(avp) == reg["test_rows"]
    assert np.mean([(r["label"] - r["prediction"]) ** 2 for r in avp]) == pytest.approx(reg["mse"], rel=1e-9)


def test_features_are_temperature_vectors(spark):
    feats = modeling.assemble_temperature_features(spark, SF01).collect()
    rows = modeling.model_input(spark, SF01).select("temp_f", "usage").collect()
    assert sorted((tuple(f["features"]), f["label"]) for f in feats) == sorted(((r[0],), r[1]) for r in rows)


def test_lines_per_city(spark):
    pairs = city_pairs  # the per-city job forms pairs for every city at once
    got = {r["city_key"]: r for r in modeling.usage_model_per_city(spark, ODD).collect()}
    for city, row in got.items():
        rows = model.complete_rows(pairs(spark, ODD, city)).select("temp_f", "usage").collect()
        assert row["rows"] == len(rows)
        x = np.array([r[0] for r in rows])
        y = np.array([r[1] for r in rows])
        if len(set(x)) < 2:
            assert row["slope"] is None and row["intercept"] is None
        else:
            slope, intercept = _ols(x, y)
            assert row["slope"] == pytest.approx(slope, rel=1e-6, abs=1e-9)
            assert row["intercept"] == pytest.approx(intercept, rel=1e-6, abs=1e-9)


def test_sample_meter_features(spark):
    rows = modeling.sample_meter_features(spark, SF01).collect()
    assert rows
    assert len({r["meter_key"] for r in rows}) == 1
    stamp = rows[0]["stamp"].timestamp()
    assert stamp == 1733011200
    for r in rows:
        assert list(r["features"]) == [stamp, r["usage"]]
        assert r["split"] in ("train", "test")
    share = sum(r["split"] == "train" for r in rows) / len(rows)
    assert abs(share - 0.8) < 0.05


def test_random_split_is_complete_and_disjoint(spark):
    df = spark.range(2000).withColumn("x", F.col("id") * 2)
    train, test = model.random_split(df, 0.8, 42)
    a = {r["id"] for r in train.collect()}
    b = {r["id"] for r in test.collect()}
    assert not (a & b) and len(a | b) == 2000
    assert abs(len(a) / 2000 - 0.8) < 0.05


def test_train_test_split_by_ids_is_repeatable(spark):
    df = spark.range(3000).withColumn("v", F.col("id") % 11)
    train, test = model.train_test_split(df, 0.7, 7, id_cols=["id"])
    again, _ = model.train_test_split(df.repartition(5), 0.7, 7, id_cols=["id"])
    a = {r["id"] for r in train.collect()}
    b = {r["id"] for r in test.collect()}
    assert not (a & b) and len(a | b) == 3000 and abs(len(a) / 3000 - 0.7) < 0.05
    assert {r["id"] for r in again.collect()} == a
    assert train.columns == df.columns
