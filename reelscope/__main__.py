"""Command line: list the jobs, or run one over a data folder.

    python -m reelscope list
    python -m reelscope run top_channels /data/media [--show 20] [--out /path/result.parquet]
"""

from __future__ import annotations

import argparse
import sys

from reelscope.config import build_session
from reelscope.jobs import describe, jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print when no --out is given")
    run.add_argument("--out", help="write the result as Parquet to this path instead of printing")
    run.add_argument("--master", help="Spark master, e.g. local[8]; defaults to the environment's")
    args = parser.parse_args(argv)

    catalogue = jobs()
    if args.command == "list":
        for name in catalogue:
            print(f"{name:40s} {describe(name)}")
        return 0
    if args.job not in catalogue:
        print(f"unknown job {args.job!r}; see 'python -m reelscope list'", file=sys.stderr)
        return 2
    spark = build_session(master=args.master)
    result = catalogue[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
