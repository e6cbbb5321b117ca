"""Run one job from the command line.

    python -m aeroledger JOB FOLDER [--out PATH] [--rows N]

FOLDER holds the raw Parquet tables. With ``--out`` the result is written as
Parquet (replacing earlier output); otherwise its first rows are printed.
``python -m aeroledger --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from aeroledger.plans import csv_jobs, ontime_jobs, star_jobs, stream_jobs
from aeroledger.session import build_session

# Building blocks and short aliases of the job modules, not listed as jobs.
_HELPERS = {
    "warehouse_for",
    "staging",
    "flights",
    "commercial",
    "sales",
    "economics",
    "refresh",
    "publish_views",
    "star_flights",
    "star_quarantine",
    "airports",
    "aircraft",
    "fleet_seats",
    "customers",
    "bookings",
    "hand_over",
}


def jobs() -> dict:
    """Every public ``(spark, folder)`` job of the job modules, by name."""
    out = {}
    for module in (ontime_jobs, star_jobs, stream_jobs, csv_jobs):
        for name, fn in vars(module).items():
            if name.startswith("_") or name in _HELPERS or not callable(fn) or inspect.isclass(fn):
                continue
            if getattr(fn, "__module__", "") == module.__name__:
                out.setdefault(name, fn)
    out["refresh_flight_analytics"] = ontime_jobs.refresh
    out["publish_dashboard_views"] = ontime_jobs.publish_views
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="aeroledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job or missing folder: {args.job}")
    spark = build_session()
    df = registry[args.job](spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
