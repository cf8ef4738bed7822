import datetime as dt
import os
from collections import defaultdict

import pytest

from eventide.plans.records import record_lateness_report
from tests import helpers
from tests.conftest import ODD, SF01


def _deliveries(spark, tables):
    out = {}
    for name, decode, pos in (
        ("view_records", helpers.decode_view, 1),
        ("meter_records", helpers.decode_meter, 1),
        ("weather_records", helpers.decode_weather, 7),
    ):
        for r in spark.read.parquet(os.path.join(tables, f"{name}.parquet")).collect():
            event = decode(r["key"], r["value"])[pos]
            arrival = r["timestamp"].timestamp()
            out[(r["topic"], r["partition"], r["offset"])] = (r["topic"], None if event is None else float(event), arrival)
    return list(out.values())


@pytest.mark.parametrize("tables", [SF01, ODD])
def test_lateness_report_matches_brute_force(spark, tables):
    groups = defaultdict(list)
    for topic, event, arrival in _deliveries(spark, tables):
        day = None if event is None else dt.date(1970, 1, 1) + dt.timedelta(days=int(event // 86400))
        groups[(topic, day)].append(None if event is None else arrival - event)
    got = {(r["topic"], r["day"]): r for r in record_lateness_report(spark, tables).collect()}
    assert got.keys() == groups.keys()
    for k, lat in groups.items():
        r = got[k]
        known = sorted(x for x in lat if x is not None)
        assert r["records"] == len(lat)
        assert r["late_records"] == sum(x > 300 for x in known)
        assert r["early_records"] == sum(x < 0 for x in known)
        if known:
            assert r["max_lateness_s"] == pytest.approx(known[-1], abs=1e-5)
            n = len(known)
            for q, col in ((0.5, "p50_lateness_s"), (0.99, "p99_lateness_s")):
                below = sum(x < r[col] - 1e-5 for x in known)
                upto = sum(x <= r[col] + 1e-5 for x in known)
                assert below - 0.01 * n - 1 <= q * n <= upto + 0.01 * n + 1
        else:
            assert r["max_lateness_s"] is None
