"""Run one job from the command line.

    python -m contrail list
    python -m contrail climb_summary /data/tables --output /data/out/climbs
    python -m contrail flight_track /data/tables --prefix QXA1 --show 50

``BASE_DIR`` holds the input tables as ``<name>.parquet``. Without
``--output`` the first ``--show`` rows are printed; with it the whole result
is written as a new Parquet folder.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import SparkSession

from contrail.plans import (
    accounts,
    airspace,
    altitude,
    basics,
    estimates,
    fleet,
    flights,
    movements,
    people,
    quotes,
    sales,
    tables,
    taxi,
    tracks,
    validation,
)

MODULES = [
    accounts, airspace, altitude, basics, estimates, fleet, flights, movements, people, quotes, sales, tables, taxi, tracks, validation,
]


def jobs() -> dict:
    """Every ``<name>_job(spark, base_dir, ...)`` function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m contrail", description="Run one contrail job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as a new Parquet folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--prefix", help="callsign prefix for flight_track")
    args = parser.parse_args(argv)

    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.base_dir:
        parser.error(f"unknown job {args.job!r} or missing base_dir; see 'list'")

    spark = SparkSession.builder.appName(f"contrail-{args.job}").getOrCreate()
    if args.job == "flight_track":
        if not args.prefix:
            parser.error("flight_track needs --prefix")
        reported = flights.flight_track(flights.states_table(spark, args.base_dir), args.prefix)
        result, figures = reported.rows, reported.figures
    else:
        result, figures = available[args.job](spark, args.base_dir), None
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    if figures is not None and args.output:
        # figures are complete only when every row was consumed, as by the write
        print(json.dumps(figures(), default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
