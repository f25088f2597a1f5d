"""Command-line runner: build one job from the input tables and write it as Parquet.

    spark-submit --py-files bureaucraft.zip bureaucraft/__main__.py JOB BASE_DIR OUTPUT_PATH
    python -m bureaucraft JOB BASE_DIR OUTPUT_PATH        # local session

JOB is a job name such as ``modelling_dataset`` or ``bad_rate_report``; ``--list`` prints them.
"""

from __future__ import annotations

import argparse
import importlib
import sys
from collections.abc import Callable

JOB_MODULES = (
    "bureaucraft.plans.contracts", "bureaucraft.plans.labels", "bureaucraft.plans.datasets",
    "bureaucraft.plans.reports", "bureaucraft.plans.application_profile", "bureaucraft.plans.customer_features",
    "bureaucraft.plans.enquiry_features", "bureaucraft.plans.history_features", "bureaucraft.plans.profiles",
    "bureaucraft.plans.ingest", "bureaucraft.plans.modelling", "bureaucraft.plans.text_clusters", "bureaucraft.plans.timelines",
    "bureaucraft.plans.stability", "bureaucraft.plans.scoring", "bureaucraft.plans.staged_build",
    "bureaucraft.plans.validation", "bureaucraft.plans.reconciliation",
    "bureaucraft.streaming.jobs", "bureaucraft.streaming.daily_refresh",
)


def available_jobs() -> dict[str, Callable]:
    """Every ``build_<name>(spark, base_dir)`` function of the job modules, by name."""
    jobs = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for attr in dir(module):
            if attr.startswith("build_") and callable(getattr(module, attr)):
                jobs[attr[len("build_"):]] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bureaucraft", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?", help="folder holding {table}.parquet inputs")
    parser.add_argument("output", nargs="?", help="Parquet path to write")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.base_dir and args.output):
        parser.error("JOB, BASE_DIR and OUTPUT are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; use --list")
    from bureaucraft.session import build_session

    spark = build_session(args.master, app_name=f"bureaucraft-{args.job}")
    jobs[args.job](spark, args.base_dir).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
