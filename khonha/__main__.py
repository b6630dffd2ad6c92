"""Run one job over a folder of input tables: ``python -m khonha JOB FOLDER``."""

from __future__ import annotations

import argparse
import inspect

from khonha import jobs
from khonha.session import build_session


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main() -> None:
    parser = argparse.ArgumentParser(prog="khonha")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--master", default=None)
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args()
    if args.list or not args.job:
        for name in sorted(available()):
            print(name)
        return
    spark = build_session(master=args.master)
    available()[args.job](spark, args.folder).show(args.rows, truncate=80)


if __name__ == "__main__":
    main()
