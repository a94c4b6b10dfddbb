"""Command line: ``python -m eventide list`` and ``python -m eventide run JOB TABLES_DIR [--out PATH]``.

Jobs are the batch jobs of ``eventide.plans`` (named without their ``_job``
suffix) and the streaming jobs of ``eventide.streaming``. Results are
written as Parquet (or JSON lines) to ``--out``, or a few rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from eventide.plans import analytics, behaviour, compaction, ingest, monitoring, rollup_jobs, sales, storage, topics
from eventide.streaming import pipelines
from eventide.streaming import rollups as stream_rollups


def available_jobs() -> dict:
    jobs = {}
    for module in (analytics, behaviour, compaction, ingest, monitoring, rollup_jobs, sales, storage, topics):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                jobs[name[: -len("_job")]] = fn
    for module in (pipelines, stream_rollups):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("stream_") and fn.__module__ == module.__name__:
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m eventide")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result to this new folder instead of showing it")
    run.add_argument("--format", choices=("parquet", "json"), default="parquet")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return
    spark = SparkSession.builder.appName(f"eventide-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.format(args.format).save(args.out)
    else:
        result.show(20, truncate=60)


if __name__ == "__main__":
    main()
