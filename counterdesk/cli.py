"""Run one job by name and write its result as Parquet.

    spark-submit --py-files counterdesk.zip counterdesk/cli.py JOB DATA_DIR OUT_DIR
    python -m counterdesk.cli JOB DATA_DIR OUT_DIR

``JOB`` is any public job function of ``counterdesk.plans`` or
``counterdesk.streaming`` taking (spark, data_dir); ``OUT_DIR`` must not
exist yet.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

JOB_MODULES = [
    "counterdesk.plans.catalog_jobs",
    "counterdesk.plans.search_jobs",
    "counterdesk.plans.order_jobs",
    "counterdesk.plans.intent_jobs",
    "counterdesk.plans.dialog_jobs",
    "counterdesk.plans.report_jobs",
    "counterdesk.streaming.turns",
    "counterdesk.streaming.commands",
    "counterdesk.streaming.dialog",
]


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function called ``name`` in the job modules."""
    for module in JOB_MODULES:
        fn = getattr(importlib.import_module(module), name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"counterdesk-{args.job}").getOrCreate()
    find_job(args.job)(spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
