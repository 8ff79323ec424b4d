"""Run one job from the command line: ``python -m trialworks JOB FOLDER [--out PATH] [--show N]``.

JOB is the name of a job function in ``trialworks.plans`` (for example
``build_ab_test_results`` or ``segment_lift_by_tier``); FOLDER holds the input
tables.  With ``--out`` the result is written as Parquet, otherwise its first
rows are shown.  ``--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from trialworks.plans import analysis, corrections, experiment, incremental, loans, quality, records, reporting, sampling

MODULES = (experiment, analysis, quality, loans, corrections, sampling, incremental, records, reporting)


def available_jobs() -> dict:
    """Every public function of the plan modules that takes (spark, folder)."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m trialworks", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip()
            print(f"{name:40s} {doc.splitlines()[0] if doc else ''}")
        return
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; use --list")
    spark = SparkSession.builder.appName(f"trialworks-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
