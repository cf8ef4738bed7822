
from eventide.functions.decode import flatten_structs
from eventide.operators.relational import align_time_column, cast_measure, distinct_rows, row_count
from eventide.session import scale_settings


def test_small_relational_helpers(spark):
    df = spark.createDataFrame([("a", "1.5", 10), ("a", "1.5", 10), ("b", "x", None)], "key string, usage string, time bigint")
    assert row_count(df).first()[0] == 3
    assert distinct_rows(df).count() == 2
    assert [r["usage"] for r in cast_measure(df, "usage").orderBy("key").collect()] == [1.5, 1.5, None]
    assert align_time_column(df).columns == ["key", "usage", "localtime_epoch"]


def test_flatten_structs(spark):
    df = spark.createDataFrame([("k", (1, "x"), (2.0,))], "key string, a struct<p:int,q:string>, b struct<r:double>")
    assert [tuple(r) for r in flatten_structs(df, "a", "b").collect()] == [("k", 1, "x", 2.0)]


def test_scale_settings_grow_with_input():
    small = scale_settings(10 * 1024**2, cores=8)
    large = scale_settings(100 * 1024**4, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(large["spark.sql.shuffle.partitions"]) == 819200
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
