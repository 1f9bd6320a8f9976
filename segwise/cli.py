"""Run a job by name: ``python -m segwise <job> <data_dir> [--output PATH] [--show N]``.

Jobs are the public ``(spark, data_dir)`` functions of the ``segwise.plans``
modules, and two that take the path of CSV files instead of a folder of tables:
``segment_report_of_files`` (``--segment``, ``--actions``) and
``scores_of_files`` (``--as-of``).  With ``--output`` the result is published as a new Parquet version
below that folder; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from segwise.plans import clusters, exports, files, jobs, next_purchases, outcomes, rfm, streams
from segwise.session import build_session
from segwise.sources.files import publish

MODULES = [rfm, exports, clusters, jobs, next_purchases, outcomes, streams]


def available_jobs() -> dict:
    """Public functions of the plan modules taking ``(spark, data_dir)`` and returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters) == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame",):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    jobs_by_name = available_jobs()
    file_jobs = {"segment_report_of_files": ["segment", "actions"], "scores_of_files": ["as_of"]}
    parser = argparse.ArgumentParser(prog="segwise", description="Run a segmentation job on Spark.")
    parser.add_argument("job", nargs="?", help="job name; omit to list jobs")
    parser.add_argument("data_dir", nargs="?", help="folder with one Parquet file per table, or the path of CSV files")
    parser.add_argument("--output", help="publish the result as Parquet below this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--segment", default="", help="report only this segment (segment_report_of_files)")
    parser.add_argument("--actions", help="table of recommended actions (segment_report_of_files)")
    parser.add_argument("--as-of", help="day up to which recency counts, today by default (scores_of_files)")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    if not args.job:
        print("\n".join(sorted([*jobs_by_name, *file_jobs])))
        return 0
    if args.job not in [*jobs_by_name, *file_jobs] or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir")
    spark = build_session(args.master, app_name=f"segwise-{args.job}")
    if args.job in file_jobs:
        options = {name: getattr(args, name) for name in file_jobs[args.job]}
        result = getattr(files, args.job)(spark, args.data_dir, **options)
    else:
        result = jobs_by_name[args.job](spark, args.data_dir)
    if args.output:
        print(publish(result, args.output))
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
