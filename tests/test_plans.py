import contextlib
import io

import pytest

from eventide.plans import energy
from tests.conftest import SF001


def plan_text(df, mode="formatted"):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_top_k_plans_without_full_sort(spark):
    text = plan_text(energy.earliest_readings(spark, SF001))
    assert "TakeOrderedAndProject" in text


def test_key_filter_reaches_the_scan(spark):
    text = plan_text(energy.filter_meter_key(spark, SF001))
    assert "PushedFilters: [IsNotNull(key), EqualTo(key" in text
    text = plan_text(energy.city_energy_weather(spark, SF001))
    assert "EqualTo(key" in text


def test_checked_pairing_broadcasts_small_observations(spark):
    df = energy.city_energy_weather(spark, SF001)
    df.count()
    text = plan_text(df)
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text
