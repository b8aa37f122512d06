"""Run one named job from the command line.

    python -m geoenrich JOB FOLDER [--output DIR] [--show N]
    spark-submit --master yarn --py-files geoenrich.zip geoenrich/__main__.py enrich_end_to_end /data/tables

JOB is one of the names listed by ``python -m geoenrich --list``; FOLDER holds the stored input
tables. The job's own outputs (tables, CSV, reports) go under --output, or the session's default.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from geoenrich.plans import customer_base, enrichment, insight, loading, queries
from geoenrich.session import OUTPUT_DIR_CONF, build_session
from geoenrich.streaming import geocode_stream


def jobs() -> dict:
    """Every named job, by name."""
    found = {}
    for module in (queries, customer_base, insight, loading, enrichment, geocode_stream):
        for name in dir(module):
            fn = getattr(module, name)
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
                if name not in ("geocoded", "estimates", "with_profile", "load_folder", "write_manifest", "run_enrichment",
                                "start_geocode_stream", "geocoded_so_far", "link_contacts", "means_by_evidence"):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m geoenrich", description="Run a named enrichment job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--output", help="folder for written tables, CSV and reports")
    parser.add_argument("--show", type=int, default=20, help="result rows to print")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder")
    spark = build_session()
    if args.output:
        spark.conf.set(OUTPUT_DIR_CONF, args.output)
    result = available[args.job](spark, args.folder)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
