"""Run one job by name: ``python -m tablewright JOB TABLES_DIR [options]``.

Shows the first rows of the result, or writes it as Parquet with ``--write``.
``--list`` prints every job with the first line of its description.
"""

from __future__ import annotations

import argparse
import sys

from tablewright.jobs import JOBS

def main(argv: list[str] | None = None) -> int:
    """Parse the command line, then list, show or write a job's result."""
    parser = argparse.ArgumentParser(prog="python -m tablewright", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name, for example holders_balance_above")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--write", metavar="OUT", help="write the result as Parquet to OUT")
    parser.add_argument("--show", type=int, default=20, metavar="N", help="rows to show")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR (see --list)")
    from tablewright.session import build_session
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
        print(f"wrote {args.job} to {args.write}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
