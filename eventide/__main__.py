"""Run one job from the command line.

    spark-submit --py-files eventide.zip -m eventide JOB TABLES_DIR [--output PATH] [--format parquet]
        [--param NAME=VALUE ...]
    python -m eventide --list

Without ``--output`` the first rows are shown. Stream and landing jobs write
under ``spark.checkpoint.dir``, which must name shared storage.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from eventide import session, workspace
from eventide.jobs import catalog


def job_params(job, pairs: list[str]) -> dict[str, object]:
    """Keyword arguments from NAME=VALUE pairs, typed like each parameter's
    default (int, float or text). Stream jobs also take the arguments of their
    topic reader, as text."""
    taken = inspect.signature(job).parameters
    named = {n: p for n, p in taken.items() if p.kind is not p.VAR_KEYWORD}
    params: dict[str, object] = {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep or (name not in named and len(named) == len(taken)) or name in ("spark", "tables_dir"):
            raise ValueError(f"unknown parameter {pair!r}; {job.__name__} takes {list(taken)[2:]}")
        default = named[name].default if name in named else None
        if isinstance(default, bool):
            params[name] = value.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            params[name] = int(value)
        elif isinstance(default, float):
            params[name] = float(value)
        else:
            params[name] = value
    return params


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventide", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the record tables")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument(
        "--param", action="append", default=[], metavar="NAME=VALUE",
        help="a job parameter such as city=... or day=2024-11-06 (repeatable)",
    )
    args = parser.parse_args(argv)
    jobs = catalog()
    if args.list:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"give a job ({', '.join(sorted(jobs))}) and a tables folder")
    job = jobs[args.job]
    try:
        params = job_params(job, args.param)
    except ValueError as exc:
        parser.error(str(exc))
    spark = SparkSession.builder.appName(f"eventide-{args.job}").getOrCreate()
    session.fit_to_input(spark, args.tables_dir)
    with workspace.scratch_tables(spark):
        result = job(spark, args.tables_dir, **params)
        if args.output:
            result.write.mode("overwrite").format(args.format).save(args.output)
        else:
            result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
