"""Run one job from the command line: ``python -m paddock JOB LANDING_DIR [--show N]``.

JOB is any job of :mod:`paddock.plans.jobs` or ``load_all``; LANDING_DIR holds the landed tables
as ``<table>.parquet``. Under ``spark-submit paddock/__main__.py JOB LANDING_DIR`` the submitted
settings (master, ``spark.checkpoint.dir``, ...) are used; run plainly, a local session is started.
Use ``--list`` to see the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark import SparkConf
from pyspark.sql import SparkSession

from paddock.plans import jobs
from paddock.plans.load_all import load_all
from paddock.workspace import local_session


def available() -> dict:
    found = {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "landing_dir"]
    }
    found["load_all"] = load_all
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m paddock", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("landing_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints only the count)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.job:
        for name, fn in table.items():
            print(f"{name:28s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return
    if args.job not in table or not args.landing_dir:
        parser.error(f"unknown job {args.job!r} or missing LANDING_DIR (see --list)")
    spark = SparkSession.getActiveSession()
    if spark is None:
        submitted = SparkConf().contains("spark.master")
        spark = SparkSession.builder.getOrCreate() if submitted else local_session()
    df = table[args.job](spark, args.landing_dir)
    if args.show:
        df.show(args.show, truncate=False)
    else:
        print(df.count())


if __name__ == "__main__":
    main()
