import os
from collections import Counter, defaultdict

import pytest

from eventide.functions.decode import decode_meters
from eventide.plans import registry
from eventide.schemas import RECORD_ID
from eventide.sources.topics import read_records
from tests.conftest import ODD, SF01


def _norm(s):
    return None if s is None else s.strip(" \t\n\r\x0b\x0c").lower()


@pytest.mark.parametrize("tables", [SF01, ODD])
def test_registry_checks_match_brute_force(spark, tables):
    decoded = decode_meters(read_records(spark, os.path.join(tables, "meter_records.parquet")), keep=RECORD_ID).collect()
    readings = {tuple(r[c] for c in RECORD_ID): (r["key"], r["time"], r["location"]) for r in decoded}.values()
    sites = {str(r["userId"]): r["location"] for r in spark.read.parquet(os.path.join(tables, "meter_sites.parquet")).collect()}
    per_key = defaultdict(list)
    for k, t, _ in readings:
        if k is not None:
            per_key[k].append(t)
    expected_unreg = {
        k: (len(ts), min((t for t in ts if t is not None), default=None), max((t for t in ts if t is not None), default=None))
        for k, ts in per_key.items() if k not in sites
    }
    got = {r["key"]: (r["readings"], r["first_time"], r["last_time"]) for r in registry.unregistered_meters(spark, tables).collect()}
    assert got == expected_unreg
    labels = Counter((k, loc) for k, _, loc in readings if k is not None and k in sites)
    expected_mis = {
        (k, sites[k], loc, n) for (k, loc), n in labels.items() if _norm(loc) != _norm(sites[k])
    }
    got_mis = {tuple(r) for r in registry.meter_location_mismatches(spark, tables).collect()}
    assert got_mis == expected_mis


@pytest.mark.parametrize("tables", [SF01, ODD])
def test_usage_per_registered_location(spark, tables):
    import datetime as dt

    from eventide.plans.records import observations

    rows = decode_meters(read_records(spark, os.path.join(tables, "meter_records.parquet")), keep=("topic", "partition", "offset")).collect()
    once = {(r["topic"], r["partition"], r["offset"]): r for r in rows}.values()
    names = {}
    for r in observations(spark, tables).collect():
        if r["name"] is not None:
            k = _norm(r["name"])
            names[k] = min(names.get(k, r["name"]), r["name"])
    registry_rows = spark.read.parquet(os.path.join(tables, "meter_sites.parquet")).collect()
    spellings = defaultdict(Counter)
    for r in registry_rows:
        if r["location"] is not None:
            spellings[_norm(r["location"])][r["location"].strip(" \t\n\r\x0b\x0c")] += 1
    common = {k: max(c.items(), key=lambda kv: (kv[1], kv[0].encode()))[0] for k, c in spellings.items()}
    sites = {}
    for r in registry_rows:
        loc = r["location"]
        sites[str(r["userId"])] = None if loc is None else names.get(_norm(loc), common[_norm(loc)])
    groups = defaultdict(list)
    for r in once:
        if r["key"] is None or r["time"] is None or r["usage"] is None:
            continue
        groups[(sites.get(r["key"]), r["time"] // 3600 * 3600)].append(r["usage"])
    got = registry.usage_per_registered_location(spark, tables).collect()
    assert len(got) == len(groups)
    for r in got:
        u = groups[(r["location"], int(r["hour_start"].timestamp()))]
        assert r["readings"] == len(u)
        assert r["total_usage"] == pytest.approx(sum(u), rel=1e-9, abs=1e-12)
