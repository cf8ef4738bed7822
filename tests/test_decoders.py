import os

import pytest

from eventide.functions.decode import decode_envelope, decode_meters, decode_views, decode_weather, flatten_weather_document
from eventide.schemas import OBSERVATION_FIELDS, RECORD_SCHEMA
from eventide.sources.topics import read_records
from tests import helpers
from tests.conftest import ODD, SF01


def records_of(spark, rows):
    """Raw records from (key, value) text pairs; other columns are filler."""
    data = [
        (None if k is None else k.encode(), None if v is None else v.encode(), "t", 0, i, None, 0)
        for i, (k, v) in enumerate(rows)
    ]
    return spark.createDataFrame(data, RECORD_SCHEMA)


def test_view_payloads_with_bad_fields(spark):
    # Payloads made up for the test, one per kind of defect.
    rows = [
        ("5000003", "1.5,Dance"),
        ("5000003", "1.5,Dance,abc,1"),
        ("5000003", "1.5,Dance,7,1,extra"),
        ("5000003", "1.5, Dance ,12.5,true"),
        ("5000003", " 2e3 ,Música,NaN, 1 "),
        ("5000003", ""),
        ("5000003", None),
        (None, "3,Pets,4,0"),
        ("5000003", "NaN,Pets,4,yes"),
    ]
    got = decode_views(records_of(spark, rows)).collect()
    assert [tuple(r) for r in got] == [
        ("5000003", 1.5, "Dance", None, None),
        ("5000003", 1.5, "Dance", None, 1),
        ("5000003", 1.5, "Dance", 7, 1),
        ("5000003", 1.5, " Dance ", None, None),
        ("5000003", 2000.0, "Música", None, 1),
        ("5000003", None, None, None, None),
        ("5000003", None, None, None, None),
        (None, 3.0, "Pets", 4, 0),
        ("5000003", None, "Pets", 4, None),
    ]


def test_meter_payloads_with_bad_fields(spark):
    # Payloads made up for the test.
    rows = [
        ("1000", "100,1000,Null,Pune"),
        ("1000", "100,1000,5e-05,Pune"),
        ("1000", "2147483648,1000,0.1,Pune"),
        ("1000", "1730419200.0,1000,0.25\t,Pune "),
        ("1000", "100,1000"),
        ("1000", None),
        ("1000", "100,1000,-0.5,"),
    ]
    got = [tuple(r) for r in decode_meters(records_of(spark, rows)).collect()]
    assert got == [
        ("1000", 100, None, 1000, "Pune"),
        ("1000", 100, 5e-05, 1000, "Pune"),
        ("1000", 2147483648, 0.1, 1000, "Pune"),
        ("1000", None, 0.25, 1000, "Pune "),
        ("1000", 100, None, 1000, None),
        ("1000", None, None, None, None),
        ("1000", 100, -0.5, 1000, ""),
    ]


def test_weather_documents_with_faults(spark):
    # Documents made up for the test.
    rows = [
        ("A B", "{'current': {'temp_f': 70, 'condition': {'code': 1}}}"),
        ("A B", "{'current': {'temp_f': 'hot', 'is_day': 1}}"),
        ("A B", "{'location': {'name': 'X'}, 'current': {'temp_f': 70, 'cloud': None}}"),
        ("A B", "{'error': {'code': 1}}"),
        ("A B", None),
        ("A B", '{"location": {"name": "Port d\'Aurel", "localtime_epoch": 1730455206}, "current": {"is_day": 0}}'),
        ("A B", "{'location': {'name': \"Port d'Aurel\", 'lat': True}}"),
    ]
    got = decode_weather(records_of(spark, rows)).collect()
    idx = {c: i + 1 for i, c in enumerate(OBSERVATION_FIELDS)}
    assert got[0][idx["temp_f"]] == 70.0 and got[0][idx["is_day"]] is None
    assert got[1][idx["temp_f"]] is None and got[1][idx["is_day"]] == 1
    for r in got[2:5] + got[6:]:
        assert r[0] == "A B"
        assert all(v is None for v in r[1:])
    assert got[5][idx["name"]] == "Port d'Aurel" and got[5][idx["localtime_epoch"]] == 1730455206
    assert got[5][idx["is_day"]] == 0


def test_envelope_keeps_nulls_and_empty(spark):
    rows = [("k", ""), (None, None), ("kæ", "Música")]
    got = [tuple(r) for r in decode_envelope(records_of(spark, rows)).collect()]
    assert got == [("k", ""), (None, None), ("kæ", "Música")]


@pytest.mark.parametrize("tables", [SF01, ODD])
def test_decoders_match_brute_force(spark, tables):
    for name, decoder, brute in (
        ("view_records", decode_views, helpers.decode_view),
        ("meter_records", decode_meters, helpers.decode_meter),
        ("weather_records", decode_weather, helpers.decode_weather),
    ):
        raw = read_records(spark, os.path.join(tables, f"{name}.parquet"))
        expected = [brute(r["key"], r["value"]) for r in raw.select("key", "value").collect()]
        got = decoder(raw).collect()
        assert helpers.multiset(got) == helpers.multiset(expected), name


def test_flatten_keeps_every_field(spark):
    raw = read_records(spark, os.path.join(SF01, "weather_records.parquet"))
    flat = flatten_weather_document(raw)
    assert len(flat.columns) == 34
    rows = flat.collect()
    parsed = decode_weather(raw).collect()
    assert len(rows) == len(parsed)
    with_condition = [r for r in rows if r["condition_code"] is not None]
    assert with_condition and all(r["condition_text"] is not None for r in with_condition)
    # The 23 shared fields agree with the narrow decoder.
    shared = ["key", *OBSERVATION_FIELDS]
    assert helpers.multiset([tuple(r[c] for c in shared) for r in rows]) == helpers.multiset(parsed)
