"""The job catalog: every job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventide.plans import energy, engagement, modeling, records, registry, streams

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (records, engagement, energy, modeling, streams, registry)

# Public job functions take (spark, tables_dir) and return a DataFrame; helpers
# with other shapes are left out by name.
_NOT_JOBS = {
    "views", "meters", "observations", "city_observations", "meter_readings_of", "delivered_readings",
    "city_pairs", "model_input", "split_pairs", "fitted_line", "land_topic", "sites", "stand_in_views",
    "encode_meter_records", "merge_newest", "checked_observations",
}


def catalog() -> dict[str, Job]:
    """Job name to job function, across all plan modules."""
    jobs: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or name in _NOT_JOBS or not callable(fn):
                continue
            if getattr(fn, "__module__", None) != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is None or code.co_varnames[:2] != ("spark", "tables_dir"):
                continue
            jobs[name.removesuffix("_job")] = fn
    return jobs
