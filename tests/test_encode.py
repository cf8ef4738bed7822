import os

from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.functions.decode import decode_meters, decode_views, decode_weather
from eventide.functions.encode import encode_delimited, encode_weather_json
from eventide.plans.records import encode_view_records, stand_in_views
from eventide.schemas import METER_SCHEMA
from eventide.sources.topics import read_records
from tests import helpers
from tests.conftest import ODD, SF01


def _as_records(kv):
    return kv.selectExpr("key", "value", "'t' AS topic", "0 AS partition", "0L AS offset",
                         "CAST(NULL AS TIMESTAMP) AS timestamp", "0 AS timestampType")


def test_meter_round_trip_on_real_rows(spark):
    decoded = decode_meters(read_records(spark, os.path.join(ODD, "meter_records.parquet")))
    encoded = encode_delimited(decoded, "key", ["time", "userId", "usage", "location"])
    back = decode_meters(_as_records(encoded))
    expected = [(k, t, u, uid, "" if loc is None else loc) for k, t, u, uid, loc in map(tuple, decoded.collect())]
    assert helpers.multiset(back.collect()) == helpers.multiset(expected)


safe_text = st.text(alphabet=st.characters(blacklist_characters=",", blacklist_categories=("Cs",)), min_size=0, max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(
    st.one_of(st.none(), st.text(alphabet="0123456789", min_size=1, max_size=8)),
    st.one_of(st.none(), st.integers(-(2**62), 2**62)),
    st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False)),
    st.one_of(st.none(), st.integers(-(2**62), 2**62)),
    st.one_of(st.none(), safe_text),
), min_size=1, max_size=20))
def test_meter_round_trip_property(spark, rows):
    df = spark.createDataFrame([(k, t, u, uid, loc) for k, t, u, uid, loc in rows], METER_SCHEMA)
    back = decode_meters(_as_records(encode_delimited(df, "key", ["time", "userId", "usage", "location"])))
    expected = [(k, t, u, uid, "" if loc is None else loc) for k, t, u, uid, loc in rows]
    assert helpers.multiset(back.collect()) == helpers.multiset(expected)


def test_weather_round_trip(spark):
    decoded = decode_weather(read_records(spark, os.path.join(ODD, "weather_records.parquet")))
    back = decode_weather(_as_records(encode_weather_json(decoded)))
    assert helpers.multiset(back.collect()) == helpers.multiset(decoded.collect())


def test_view_records_from_events_round_trip(spark):
    events = spark.read.parquet(os.path.join(SF01, "events.parquet"))
    stand_in = {r["event_id"]: tuple(r)[1:] for r in stand_in_views(events).collect()}
    encoded = encode_view_records(spark, SF01).collect()
    assert sorted(r["event_id"] for r in encoded) == sorted(stand_in)
    kv = spark.createDataFrame([(r["key"], r["value"]) for r in encoded], "key binary, value binary")
    decoded = decode_views(_as_records(kv)).collect()
    assert helpers.multiset(decoded) == helpers.multiset(stand_in.values())
    by_id = {r["event_id"]: helpers.decode_view(r["key"], r["value"]) for r in encoded}
    assert all(by_id[i] == stand_in[i] for i in stand_in)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(
    st.one_of(st.none(), st.text(alphabet="0123456789", min_size=1, max_size=8)),
    st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False)),
    st.one_of(st.none(), safe_text),
    st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
    st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
), min_size=1, max_size=20))
def test_view_round_trip_property(spark, rows):
    from eventide.schemas import VIEW_SCHEMA

    df = spark.createDataFrame(rows, VIEW_SCHEMA)
    back = decode_views(_as_records(encode_delimited(df, "key", ["time", "category", "watchTime", "liked"])))
    # A null category can only come back as an empty field.
    expected = [(k, t, "" if c is None else c, w, lk) for k, t, c, w, lk in rows]
    assert helpers.multiset(back.collect()) == helpers.multiset(expected)


def test_view_records_round_trip_on_odd_events(spark):
    events = spark.read.parquet(os.path.join(ODD, "events.parquet"))
    expected, unreachable = [], 0
    for r in stand_in_views(events).collect():
        row = tuple(r)
        # A null category can only come back empty.
        if row[3] is None:
            row = row[:3] + ("",) + row[4:]
            unreachable += 1
        expected.append(row)
    got = [(r["event_id"], *helpers.decode_view(r["key"], r["value"])) for r in encode_view_records(spark, ODD).collect()]
    assert helpers.multiset(got) == helpers.multiset(expected)
    assert unreachable < len(expected)


def test_trailing_nulls_are_omitted_only_when_asked(spark):
    # Rows made up for the test.
    df = spark.createDataFrame([("k", 1.5, None, None, None), ("k", None, None, None, None), ("k", 2.0, None, 3, None)],
                               "key string, time double, category string, watchTime int, liked int")
    fields = ["time", "category", "watchTime", "liked"]
    plain = [bytes(r["value"]).decode() for r in encode_delimited(df, "key", fields).collect()]
    short = [bytes(r["value"]).decode() for r in encode_delimited(df, "key", fields, omit_trailing_nulls=True).collect()]
    assert plain == ["1.5,,,", ",,,", "2.0,,3,"]
    assert short == ["1.5", "", "2.0,,3"]
