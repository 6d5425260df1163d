"""Command line: run one job over a folder of input tables.

    python -m refinery list
    python -m refinery run movie_silver /data/tables --show 20
    python -m refinery run tracker_daily_steps /data/tables --output /data/out/daily
"""

from __future__ import annotations

import argparse
import sys

from refinery.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="refinery")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and show or save its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    run.add_argument("--show", type=int, default=0, help="print the first N rows")
    run.add_argument("--output", help="write the result as Parquet to this folder")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0

    from refinery.session import build_session

    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=80)
    if not args.output and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
