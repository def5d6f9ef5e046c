"""Run one ticket job from the command line.

    python -m ticketlens tickets_by_season /data/tickets --show 20
    spark-submit --py-files ticketlens.zip ticketlens/__main__.py top_codes_by_hour_bin /data/tickets \
        --out /reports/flagship

``FOLDER`` holds the stored tables (``parking_tickets.parquet``,
``fine_schedule.parquet``, ``ticket_file_lines.parquet``). With ``--out`` the
result is written as Parquet; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ticketlens.plans import jobs


def available_jobs() -> dict:
    """Every public job of ``ticketlens.plans.jobs`` by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="ticketlens", description="Run one ticket job.")
    parser.add_argument("job", choices=sorted(registry), help="job to run")
    parser.add_argument("folder", help="folder holding the stored tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ticketlens-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
