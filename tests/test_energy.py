import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.functions.time import format_epoch
from eventide.operators import energy
from eventide.plans import energy as jobs
from eventide.plans.records import meters, observations
from eventide.schemas import METER_SCHEMA, OBSERVATION_FIELDS, OBSERVATION_SCHEMA, PAIR_COLUMNS
from tests import helpers
from tests.conftest import ODD, SF01

CITY = "Mirapur Bharatvar"


def _obs_row(key, epoch, temp_f=None, name=None):
    values = {c: None for c in OBSERVATION_FIELDS}
    values.update(localtime_epoch=epoch, temp_f=temp_f, name=name)
    return (key, *[values[c] for c in OBSERVATION_FIELDS])


def test_join_and_locations_hand_case(spark):
    # Readings and observations made up for the test.
    readings = spark.createDataFrame(
        [("1", 100, 0.1, 1, "Pune"), ("2", 100, 0.2, 2, "Fullerton"), ("3", 101, 0.3, 3, "Los Angeles"), ("4", None, 0.4, 4, "Pune")],
        METER_SCHEMA,
    )
    obs = spark.createDataFrame([_obs_row("Pune India", 100, 70.0), _obs_row("Fullerton US", 100, 60.0)], OBSERVATION_SCHEMA)
    assert energy.join_readings_observations(readings, obs).count() == 4
    assert sorted(r[0] for r in energy.locations_with_weather(readings, obs).collect()) == ["Fullerton", "Pune"]


def test_time_label_is_24_hour_utc(spark):
    df = spark.createDataFrame([(1704071109,), (1704114309,), (3880481348,), (None,)], "t bigint")
    got = [r[0] for r in df.select(format_epoch(F.col("t"))).collect()]
    assert got[:2] == ["2024-01-01 01-05-09", "2024-01-01 13-05-09"]
    assert got[2] == dt.datetime.fromtimestamp(3880481348, dt.timezone.utc).strftime("%Y-%m-%d %H-%M-%S")
    assert got[3] is None


def _brute_pairs(spark, tables, city=None, match_location=False):
    m = [tuple(r) for r in meters(spark, tables).collect()]
    o = [tuple(r) for r in observations(spark, tables).collect()]
    if city is not None:
        o = [r for r in o if r[0] == city]
    by_second = defaultdict(list)
    for r in o:
        if r[7] is not None:
            by_second[r[7]].append(r)
    pairs = []
    for r in m:
        if r[1] is None:
            continue
        for w in by_second.get(r[1], []):
            if match_location and (r[4] is None or r[4] != w[1]):
                continue
            pairs.append(r + w)
    return pairs


@pytest.mark.parametrize("tables", [SF01, ODD])
def test_pairs_match_brute_force(spark, tables):
    expected = _brute_pairs(spark, tables)
    assert helpers.multiset(jobs.join_readings_observations(spark, tables).collect()) == helpers.multiset(expected)
    located = _brute_pairs(spark, tables, match_location=True)
    assert helpers.multiset(jobs.location_aware_energy_weather(spark, tables).collect()) == helpers.multiset(located)
    locs = {r[4] for r in expected}
    assert {r[0] for r in jobs.locations_with_weather(spark, tables).collect()} == locs


@pytest.mark.parametrize("tables", [SF01, ODD])
def test_city_pairs_distinct_and_labelled(spark, tables):
    expected = set(_brute_pairs(spark, tables, city=CITY))
    got = jobs.city_energy_weather(spark, tables)
    assert got.columns == PAIR_COLUMNS + ["time_label"]
    rows = got.collect()
    assert len(rows) == len(expected)
    assert {tuple(r)[:-1] for r in rows} == expected
    for r in rows:
        assert r["time_label"] == dt.datetime.fromtimestamp(r["time"], dt.timezone.utc).strftime("%Y-%m-%d %H-%M-%S")


def _nulls_first(v):
    return (v is not None, v)


@pytest.mark.parametrize("tables", [SF01, ODD])
def test_capped_analysis_input(spark, tables):
    m = sorted((tuple(r) for r in meters(spark, tables).collect()),
               key=lambda r: tuple(_nulls_first(v) for v in (r[1], r[0], r[2], r[3], r[4])))[:500]
    o_all = [tuple(r) for r in observations(spark, tables).collect()]
    order = [7, 0] + [i for i in range(1, 24) if i != 7]
    o = sorted(o_all, key=lambda r: tuple(_nulls_first(v) for v in (r[i] for i in order)))[:500]
    o = [r for r in o if r[0] == CITY]
    expected = {r + w for r in m for w in o if r[1] is not None and r[1] == w[7]}
    got = {tuple(r)[:-1] for r in jobs.city_energy_weather_capped(spark, tables).collect()}
    assert got == expected


def test_timeline_order_and_day(spark):
    rows = jobs.usage_timeline(spark, SF01).collect()
    times = [r["time"] for r in rows]
    assert times == sorted(times)
    day = jobs.daily_usage_timeline(spark, SF01, day=dt.datetime.fromtimestamp(times[0], dt.timezone.utc).date().isoformat()).collect()
    start = (times[0] // 86400) * 86400
    assert day and all(start <= r["time"] < start + 86400 for r in day)
    assert len(day) == sum(1 for t in times if start <= t < start + 86400)


def _delivered_once(spark, tables):
    from eventide.functions.decode import decode_meters
    from eventide.sources.topics import read_records

    raw = read_records(spark, os.path.join(tables, "meter_records.parquet"))
    rows = decode_meters(raw, keep=("topic", "partition", "offset")).collect()
    seen = {}
    for r in rows:
        seen[(r["topic"], r["partition"], r["offset"])] = r
    return list(seen.values())


@pytest.mark.parametrize("tables", [SF01, ODD])
def test_hourly_and_daily_usage(spark, tables):
    once = [r for r in _delivered_once(spark, tables) if r["time"] is not None and r["usage"] is not None]
    hourly = defaultdict(list)
    daily = defaultdict(list)
    for r in once:
        hourly[(r["location"], r["time"] // 3600 * 3600)].append(r["usage"])
        daily[(r["key"], dt.date(1970, 1, 1) + dt.timedelta(days=r["time"] // 86400))].append(r["usage"])
    got_h = jobs.hourly_usage_per_location(spark, tables).collect()
    assert len(got_h) == len(hourly)
    for r in got_h:
        # Collected timestamps are naive local times; timestamp() reads them so.
        u = hourly[(r["location"], int(r["hour_start"].timestamp()))]
        assert r["readings"] == len(u)
        assert r["total_usage"] == pytest.approx(sum(u), rel=1e-9, abs=1e-12)
        assert r["avg_usage"] == pytest.approx(sum(u) / len(u), rel=1e-9, abs=1e-12)
    got_d = jobs.daily_usage_per_meter(spark, tables).collect()
    assert len(got_d) == len(daily)
    for r in got_d:
        u = daily[(r["key"], r["day"])]
        assert (r["readings"], r["min_usage"], r["max_usage"]) == (len(u), min(u), max(u))
        assert r["total_usage"] == pytest.approx(sum(u), rel=1e-9, abs=1e-12)


def test_usage_quantiles_ranks(spark):
    once = [r for r in _delivered_once(spark, ODD) if r["usage"] is not None]
    groups = defaultdict(list)
    for r in once:
        groups[r["location"]].append(r["usage"])
    got = {r["location"]: r for r in jobs.approx_usage_quantiles_per_location(spark, ODD).collect()}
    assert got.keys() == groups.keys()
    for loc, values in groups.items():
        values.sort()
        n = len(values)
        assert got[loc]["readings"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[loc][col]
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (loc, col)


def test_sentinel_and_clean_series(spark):
    rows = jobs.clean_meter_series(spark, ODD).collect()
    assert rows and all(r["key"] == "31000007" for r in rows)
    t = [r["localtime_epoch"] for r in rows]
    assert t == sorted(t, key=_nulls_first)
    raw = [helpers.decode_meter(r["key"], r["value"], raw_usage=True)
           for r in spark.read.parquet(os.path.join(ODD, "meter_records.parquet")).collect()]
    kept = [r for r in raw if r[2] != "Null"]
    got = jobs.drop_usage_sentinel(spark, ODD).collect()
    assert helpers.multiset(got) == helpers.multiset([(k, ti, helpers.to_real(u), uid, loc) for k, ti, u, uid, loc in kept])


def test_previews_and_top_k(spark):
    obs = [tuple(r) for r in observations(spark, ODD).collect()]
    rest = [0] + [i for i in range(1, 24) if i != 7]
    ordered = sorted(obs, key=lambda r: tuple(_nulls_first(r[i]) for i in rest))
    ordered = sorted(ordered, key=lambda r: (r[7] is None, -(r[7] or 0)))
    got = [tuple(r) for r in jobs.observation_preview(spark, ODD).collect()]
    assert got == ordered[:10]
    earliest = jobs.earliest_observations(spark, ODD).collect()
    order = [7, 0] + [i for i in range(1, 24) if i != 7]
    exp = sorted(obs, key=lambda r: tuple(_nulls_first(r[i]) for i in order))[:500]
    assert helpers.multiset(earliest) == helpers.multiset(exp)


def test_sample_meter_readings_choice(spark):
    readings = [tuple(r) for r in meters(spark, SF01).collect()]
    ordered = sorted(readings, key=lambda r: (_nulls_first(r[1]), _nulls_first(r[0])))
    key = ordered[1][0]
    got = jobs.sample_meter_readings(spark, SF01).collect()
    assert helpers.multiset(got) == helpers.multiset([r for r in readings if key is not None and r[0] == key])


def test_stamp_and_weather_filters(spark):
    stamped = jobs.stamp_run_date(spark, ODD).select("time").distinct().collect()
    assert len(stamped) == 1
    assert stamped[0][0].timestamp() == 1733011200
    city = jobs.filter_weather_city(spark, ODD).collect()
    assert city and all(r["key"] == CITY for r in city)
    assert len(city) == sum(1 for r in observations(spark, ODD).collect() if r["key"] == CITY)


def test_weather_parse_failures(spark):
    from eventide.plans.records import weather_parse_failures

    expected = defaultdict(lambda: [0, 0])
    for r in observations(spark, ODD).collect():
        expected[r[0]][0] += 1
        expected[r[0]][1] += all(v is None for v in tuple(r)[1:])
    got = {r["key"]: [r["records"], r["failed"]] for r in weather_parse_failures(spark, ODD).collect()}
    assert got == dict(expected)
    assert sum(v[1] for v in got.values()) > 0


def test_pairs_without_broadcast_use_shuffle_join(spark):
    import contextlib
    import io

    obs = jobs.city_observations(spark, SF01, CITY)
    broadcast = energy.city_energy_weather(meters(spark, SF01), obs, CITY, broadcast_observations=True)
    expected = helpers.multiset(broadcast.collect())
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = energy.city_energy_weather(meters(spark, SF01), obs, CITY, broadcast_observations=False)
        assert helpers.multiset(shuffled.collect()) == expected
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            shuffled.explain("formatted")
        assert "SortMergeJoin" in buf.getvalue() and "BroadcastHashJoin" not in buf.getvalue()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("city", ["Port d'Aurel Aurelie", "Québreux Aurelie", "No Such City"])
def test_other_cities(spark, city):
    expected = set(_brute_pairs(spark, ODD, city=city))
    got = {tuple(r)[:-1] for r in jobs.city_energy_weather(spark, ODD, city=city).collect()}
    assert got == expected


@pytest.mark.parametrize("tables", [SF01, ODD])
def test_meter_reading_gaps(spark, tables):
    once = [r for r in _delivered_once(spark, tables) if r["key"] is not None and r["time"] is not None]
    slots = defaultdict(lambda: defaultdict(int))
    for r in once:
        slot = r["time"] // 900
        day = dt.date(1970, 1, 1) + dt.timedelta(days=(slot * 900) // 86400)
        slots[(r["key"], day)][slot] += 1
    got = {(r["key"], r["day"]): tuple(r)[2:] for r in jobs.meter_reading_gaps(spark, tables).collect()}
    expected = {k: (sum(v.values()), len(v), 96 - len(v), sum(v.values()) - len(v)) for k, v in slots.items()}
    assert got == expected


def test_stamp_today_is_utc_midnight(spark):
    stamped = jobs.stamp_run_date(spark, SF01, as_of=None).select("time").distinct().collect()
    assert len(stamped) == 1
    seconds = stamped[0][0].timestamp()
    today = dt.datetime.now(dt.timezone.utc).replace(hour=0, minute=0, second=0, microsecond=0).timestamp()
    assert seconds % 86400 == 0 and abs(seconds - today) <= 86400


def test_sentinel_is_exact_text(spark):
    from eventide.functions.decode import decode_meters
    from eventide.schemas import RECORD_SCHEMA

    # Payloads made up for the test: only the exact text 'Null' is a sentinel.
    payloads = ["1,7,Null,A", "2,7,null,A", "3,7, Null,A", "4,7,,A", "5,7", "6,7,0.5,A", None]
    raw = spark.createDataFrame(
        [(b"7", None if p is None else p.encode(), "t", 0, i, None, 0) for i, p in enumerate(payloads)], RECORD_SCHEMA
    )
    got = sorted((tuple(r) for r in energy.drop_usage_sentinel(decode_meters(raw, raw_usage=True)).collect()), key=repr)
    assert got == sorted([
        ("7", 2, None, 7, "A"), ("7", 3, None, 7, "A"), ("7", 4, None, 7, "A"),
        ("7", 5, None, 7, None), ("7", 6, 0.5, 7, "A"), ("7", None, None, None, None),
    ], key=repr)
