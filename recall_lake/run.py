"""Run one job over a folder of lake tables and store its result.

    spark-submit recall_lake/run.py recalls_by_hazard s3a://lake/tables s3a://lake/out/recalls_by_hazard

The output path must not exist yet; results are never written over existing
data.  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from recall_lake.plans import jobs

ALIASES = {"conform_records": "conform_records_job"}


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        names.append(next((k for k, v in ALIASES.items() if v == name), name))
    return sorted(names)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a recall_lake job over a folder of lake tables.")
    parser.add_argument("job", nargs="?", help="job name, e.g. recalls_by_hazard")
    parser.add_argument("tables", nargs="?", help="folder holding the lake's Parquet tables")
    parser.add_argument("output", nargs="?", help="new path for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = (getattr(jobs, ALIASES.get(name, name)).__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("job, tables and output are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    session = spark or SparkSession.builder.appName(f"recall_lake {args.job}").getOrCreate()
    result = getattr(jobs, ALIASES.get(args.job, args.job))(session, args.tables)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
