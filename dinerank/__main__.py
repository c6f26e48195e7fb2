"""Command line: run one job over a tables folder and write its result as Parquet.

    spark-submit --py-files dinerank.zip dinerank/__main__.py recommend_returning_users /data/tables /data/out/recs
    python -m dinerank returning_users /data/tables /tmp/returning --master local[8]

The job name is any job function of ``dinerank.plans`` or ``dinerank.streaming``;
``--list`` names them all.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from dinerank.plans import jobs, pipeline, preference, production
from dinerank.session import build_session
from dinerank.streaming import live_counts, review_ingest

JOB_MODULES = (pipeline, production, preference, jobs, review_ingest, live_counts)


def job_names() -> list[str]:
    """Names of every job: functions taking ``(spark, tables_dir)`` in the job modules."""
    names = set()
    for module in JOB_MODULES:
        for name, value in vars(module).items():
            if name.startswith("_") or not callable(value) or getattr(value, "__module__", "") != module.__name__:
                continue
            params = list(inspect.signature(value).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                names.add(name)
    return sorted(names)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["--list"]:
        print("\n".join(job_names()))
        return
    parser = argparse.ArgumentParser(prog="dinerank", description=__doc__.splitlines()[0],
                                     epilog="Use --list alone to print the job names.")
    parser.add_argument("job", help="job name, e.g. recommend_returning_users")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("output", help="folder to write the result to (must not exist)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    job = find_job(args.job)
    spark = build_session(args.master, app_name=f"dinerank {args.job}")
    job(spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
