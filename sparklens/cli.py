"""Run one job from the command line and write its result as Parquet.

    spark-submit sparklens/cli.py JOB --data DIR --out DIR [--param name=value ...]
    python -m sparklens JOB --data DIR --out DIR

JOB is the name of a job function in one of the plan modules (for example
``customer_spend`` or ``similar_movies``); ``--param`` passes keyword
parameters, parsed as JSON when possible (``--param movie_id=50``,
``--param "ids=[1,2]"``).  ``--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sparklens.plans import access_logs, books, heroes, movies, orders, people, recommender_trial, regression, weather

PLAN_MODULES = (people, orders, weather, books, movies, heroes, access_logs, regression, recommender_trial)


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Public functions of the plan modules whose first parameters are (spark, data_dir)."""
    jobs = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write its result; returns the exit code."""
    parser = argparse.ArgumentParser(prog="sparklens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="folder to write the result to (must not exist)")
    parser.add_argument("--param", action="append", default=[], help="name=value")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; --list shows the jobs")
    if not args.data or not args.out:
        parser.error("--data and --out are required")
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"sparklens-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data, **{k: _value(v) for k, v in params.items()})
    result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
