import math

import pytest

from eventide.plans import energy, records, sql, streams
from tests.conftest import ODD, SF01, duck


def _value(v):
    if isinstance(v, float) and not math.isnan(v):
        return round(v, 12)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(_value(v) for v in r))
    return sorted(out, key=repr)


def test_timeline_keeps_statement_order(spark):
    con = duck(SF01)
    expected = [tuple(r) for r in con.sql(sql.USAGE_TIMELINE_SQL).fetchall()]
    got = [tuple(r) for r in energy.usage_timeline(spark, SF01).collect()]
    assert [r[0] for r in got] == [r[0] for r in expected]


STREAM_STATEMENTS = [
    (sql.PARSE_VIEW_PAYLOAD_SQL, streams.land_view_stream),
    (sql.PARSE_METER_PAYLOAD_SQL, streams.land_meter_stream),
    (sql.PARSE_WEATHER_PAYLOAD_SQL, streams.land_weather_stream),
    (sql.PARSE_WEATHER_PAYLOAD_SQL, streams.preview_decoded_stream),
    (sql.PARSE_METER_PAYLOAD_SQL, streams.read_landed_json),
    (sql.PARSE_METER_PAYLOAD_SQL, streams.register_landed_table),
    (sql.PARSE_METER_PAYLOAD_SQL, streams.drop_landed_table),
    (sql.PARSE_METER_PAYLOAD_SQL, streams.resume_ingest_after_restart),
    (sql.PARSE_VIEW_PAYLOAD_SQL, streams.engagement_fan_out),
    (sql.ENGAGEMENT_METRICS_SQL, streams.running_engagement_metrics),
    (sql.ENGAGEMENT_METRICS_SQL, streams.running_engagement_updates),
    (sql.LIKED_CATEGORY_RANKING_SQL, streams.streaming_liked_ranking),
    (sql.TOPIC_ROW_COUNTS_SQL, streams.streaming_topic_counts),
]


@pytest.mark.parametrize("statement,job", STREAM_STATEMENTS, ids=lambda x: getattr(x, "__name__", "sql"))
def test_stream_job_equals_statement(spark, statement, job):
    expected = duck(ODD).sql(statement).fetchall()
    assert _norm(job(spark, ODD).collect()) == _norm(expected)


def test_read_topic_stream_returns_every_record(spark):
    statement = 'SELECT key, value, topic, "partition", "offset", epoch_us("timestamp") AS ts_us FROM meter_records'
    expected = duck(ODD).sql(statement).fetchall()
    got = streams.read_topic_stream_job(spark, ODD).selectExpr("key", "value", "topic", "partition", "offset", "unix_micros(timestamp)").collect()
    assert _norm(got) == _norm(expected)


def test_published_records_decode_back(spark):
    expected = [(k, t, u, uid, "" if loc is None else loc) for k, t, u, uid, loc in duck(ODD).sql(sql.DECODED_METERS).fetchall()]
    published = records.publish_meter_records(spark, ODD)
    from eventide.functions.decode import decode_meters

    back = decode_meters(published.selectExpr("key", "value", "'t' AS topic", "0 AS partition", "0L AS offset"))
    assert _norm(back.collect()) == _norm(expected)
