import contextlib

import pytest

from eventide.plans import energy, records
from tests import helpers
from tests.conftest import ODD


@contextlib.contextmanager
def session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("job", [
    energy.format_reading_time, energy.hourly_usage_per_location, energy.daily_usage_per_meter,
    energy.stamp_run_date, energy.city_energy_weather, records.encode_view_records, records.record_lateness_report,
], ids=lambda j: j.__name__)
def test_results_do_not_depend_on_session_zone(spark, job):
    with session_zone(spark, "UTC"):
        utc = helpers.multiset(job(spark, ODD).collect())
    with session_zone(spark, "America/Los_Angeles"):
        other = helpers.multiset(job(spark, ODD).collect())
    assert utc == other
