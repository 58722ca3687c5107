"""Run one job from the command line.

    python -m laborlens JOB DATA_DIR [--out PATH] [--show N]

JOB is any function of ``laborlens.jobs`` (``python -m laborlens --list``
prints them).  The result is written as Parquet to ``--out`` when given,
otherwise its first rows are printed.  Session settings come from the usual
Spark configuration (``spark-submit --conf`` or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from laborlens import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m laborlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"laborlens-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
        print(f"wrote {args.job} to {args.out}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
