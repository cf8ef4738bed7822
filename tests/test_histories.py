"""Passes over histories in time order against brute force.

Rows are made up for the tests. A key with most rows spans several ranges, as
on a cluster.
"""

import os
from collections import defaultdict
from itertools import groupby
from statistics import median

import pytest

from eventide.functions.decode import decode_meters, decode_weather
from eventide.operators import delivery
from eventide.plans import energy, records
from eventide.schemas import RECORD_ID, RECORD_SCHEMA
from eventide.sources.topics import read_records
from tests.conftest import ODD, SF01


@pytest.fixture
def many_ranges(spark):
    """Ranges as small as on a large cluster."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def _once(rows):
    return list({tuple(r[c] for c in RECORD_ID): r for r in rows}.values())


def _decoded(spark, tables, table, decoder, keep=RECORD_ID):
    return _once(decoder(read_records(spark, os.path.join(tables, f"{table}.parquet")), keep=keep).collect())


def _city(text):
    return None if text is None else text.strip(" \t\n\r\x0b\x0c").lower()


@pytest.mark.parametrize("tables", [SF01, ODD])
def test_latest_weather_equals_a_search_per_reading(spark, tables, many_ranges):
    seen = defaultdict(list)
    keep = ("topic", "timestamp", "partition", "offset")
    for w in _decoded(spark, tables, "weather_records", decode_weather, keep):
        if w["name"] is not None and w["localtime_epoch"] is not None:
            seen[_city(w["name"])].append((w["localtime_epoch"], w["timestamp"], w["partition"], w["offset"], w))
    for found in seen.values():
        found.sort(key=lambda x: x[:4])
    expected = set()
    for r in _decoded(spark, tables, "meter_records", decode_meters):
        before = [w for w in seen.get(_city(r["location"]), []) if r["time"] is not None and w[0] <= r["time"]]
        w = before[-1][4] if before else None
        weather = [None] * 6 if w is None else [w["localtime_epoch"], r["time"] - w["localtime_epoch"], w["temp_f"], w["feelslike_f"], w["humidity"], w["wind_mph"]]
        expected.add((r["topic"], r["partition"], r["offset"], r["key"], r["time"], r["usage"], r["location"], *weather))
    rows = energy.usage_with_latest_weather(spark, tables).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def _write(spark, folder, table, rows):
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(os.path.join(folder, f"{table}.parquet"))


@pytest.mark.parametrize("tables", [SF01, ODD])
def test_implausible_readings_against_statistics(spark, tables, many_ranges):
    usages, rows = defaultdict(list), _decoded(spark, tables, "meter_records", decode_meters)
    for r in rows:
        if r["key"] is not None and r["usage"] is not None:
            usages[r["key"]].append(r["usage"])
    middle = {k: median(v) for k, v in usages.items()}
    expected = set()
    for r in rows:
        if r["key"] is None or r["usage"] is None:
            continue
        reason = "negative" if r["usage"] < 0 else "spike" if r["usage"] > 10 * middle[r["key"]] else None
        if reason:
            expected.add((*[r[c] for c in RECORD_ID], r["key"], r["time"], r["usage"], r["location"], middle[r["key"]], reason))
    found = energy.implausible_readings(spark, tables).collect()
    assert expected and len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_losses_that_span_blocks(spark):
    # Blocks of four offsets: a loss inside one, one over two whole blocks, copies, and a partition of one record.
    offsets = {("t", 0): [5, 6, 6, 9, 11], ("t", 1): [0, 1, 2, 3, 16, 17, 17, 17, 23, 24], ("T", 0): [7], (None, 0): [1, 3]}
    rows = [(t, p, o) for (t, p), places in offsets.items() for o in places]
    blocks = delivery.offset_blocks(spark.createDataFrame(rows, "topic string, partition int, offset long"), block=4)
    runs = delivery.missing_runs(blocks)
    expected_runs, expected = set(), set()
    for (t, p), places in offsets.items():
        lost = [o for o in range(min(places), max(places)) if o not in places]
        found = [[x for _, x in g] for _, g in groupby(enumerate(lost), lambda x: x[1] - x[0])]
        expected_runs |= {(t, p, g[0], g[-1]) for g in found}
        n = len(set(places))
        expected.add((t, p, min(places), max(places), n, len(places) - n, len(lost), len(found)))
    assert {tuple(r) for r in runs.collect()} == expected_runs
    assert {tuple(r) for r in delivery.delivery_audit(blocks, runs).collect()} == expected


def test_delivery_audit_covers_every_partition(spark):
    rows = records.topic_delivery_audit(spark, ODD).collect()
    assert rows and all(r["records"] + r["missing"] == r["last_offset"] - r["first_offset"] + 1 for r in rows)
    assert spark.table(records.LOST_TABLE).count() == sum(r["gaps"] for r in rows)
