"""Run one job from the command line.

    python -m aerolake list
    python -m aerolake daily_country_metrics /data/lake --show 20
    python -m aerolake quality_report /data/lake --out /data/reports/quality

``--out`` writes the result as Parquet into a new folder (an existing folder
is refused, never replaced); otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from aerolake import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_")
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="aerolake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the raw Parquet tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result to this new Parquet folder")
    args = parser.parse_args(argv)

    if args.job == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; try 'list'")
    if not args.data_dir:
        parser.error("data_dir is required")

    spark = SparkSession.builder.appName(f"aerolake-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
