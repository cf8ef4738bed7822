import os
import tempfile

from eventide.__main__ import main
from eventide.jobs import catalog
from tests.conftest import SF001


def test_job_parameters_are_typed():
    from eventide.__main__ import job_params

    jobs = catalog()
    assert job_params(jobs["city_energy_weather"], ["city=Port d'Aurel Aurelie"]) == {"city": "Port d'Aurel Aurelie"}
    assert job_params(jobs["earliest_readings"], ["n=20"]) == {"n": 20}
    assert job_params(jobs["record_lateness_report"], ["late_after_s=60"]) == {"late_after_s": 60.0}
    import pytest

    with pytest.raises(ValueError):
        job_params(jobs["earliest_readings"], ["bogus=1"])


def test_run_job_with_parameter(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "first")
    assert main(["earliest_readings", SF001, "--param", "n=7", "--output", out]) == 0
    assert spark.read.parquet(out).count() == 7


def test_unknown_job_is_a_usage_error():
    import pytest

    with pytest.raises(SystemExit) as exit_info:
        main(["no_such_job", SF001])
    assert exit_info.value.code == 2
