"""Run one job from the command line.

    spark-submit --py-files tessera.zip tessera/__main__.py top_state_tv_buyers /data/current
    python -m tessera films_per_category /data/current --output /lake/reports/films

Without ``--output`` the first rows are printed; with it the result is
written as Parquet to a new folder (an existing folder is an error).
"""

from __future__ import annotations

import argparse
import sys

from tessera.config import build_session
from tessera.plans.ingest import jobs as ingest
from tessera.plans.learning import jobs as learning
from tessera.plans.rentals import jobs as rentals
from tessera.plans.retail import jobs as retail

JOB_MODULES = [retail, rentals, ingest, learning]


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and getattr(job, "__module__", "") == module.__name__:
            return job
    return None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. top_state_tv_buyers")
    parser.add_argument("data", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}")
    spark = build_session(args.master)
    result = job(spark, args.data)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
