"""Run one job from the command line.

    python -m airfield_analytics report /data/airfields --show 5
    python -m airfield_analytics country_query /data/airfields --arg ref=VE --out /out/ve
    python -m airfield_analytics --list

``--out`` writes the result as Parquet to a folder that must not exist yet;
without it, ``--show`` rows are printed. ``--arg name=value`` passes job
parameters (``ref``, ``k``, ``is_code``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from airfield_analytics import jobs
from airfield_analytics.session import build_session


def _jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    }


def _convert(fn, name: str, value: str):
    default = inspect.signature(fn).parameters[name].default
    if isinstance(default, bool):
        return value.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(value)
    if isinstance(default, float):
        return float(value)
    return value


def main(argv: list[str] | None = None) -> int:
    available = _jobs()
    parser = argparse.ArgumentParser(prog="airfield_analytics", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder with one Parquet file per table")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--arg", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.list:
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    fn = available[args.job]
    params = {}
    for item in args.arg:
        name, _, value = item.partition("=")
        if name not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} has no parameter {name!r}")
        params[name] = _convert(fn, name, value)

    existing = SparkSession.getActiveSession()
    spark = existing or build_session(args.master, app_name=f"airfield-{args.job}")
    result = fn(spark, args.data_dir, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
