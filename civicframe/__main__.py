"""Run one analysis and write its result: ``python -m civicframe JOB DATA_DIR OUT [--format csv]``.

``JOB`` is an analysis name such as ``tree_health_share``; ``DATA_DIR`` holds
the landed tables; the result is written to the new folder ``OUT``. With
``--list`` the available analyses are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from civicframe.plans import companies, dashboards, history, neighbourhoods, overview, places, snap, trees
from civicframe.sources import ingest
from civicframe.sources.sinks import export_table
from civicframe.streaming import jobs as streams

MODULES = [companies, snap, history, trees, places, neighbourhoods, dashboards, overview, ingest, streams]


def available_jobs() -> dict:
    """Analysis name -> ``job(spark, data_dir)`` for every analysis in the package."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="civicframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--list", action="store_true", help="print the analysis names and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.data_dir and args.out):
        parser.error("JOB, DATA_DIR and OUT are required")
    if args.job not in jobs:
        parser.error(f"unknown analysis {args.job!r}; use --list")
    spark = SparkSession.builder.appName(f"civicframe-{args.job}").getOrCreate()
    export_table(jobs[args.job](spark, args.data_dir), args.out, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
