"""Command line: run one job over a folder of tables.

    python -m partsflow JOB ROOT [--out FOLDER] [--format parquet|csv|json] [--show N] [--cores N]

Without ``--out`` the first rows are printed; with it the whole result is
written to FOLDER.  ``python -m partsflow --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from partsflow.plans import (analytics, collaboration, commands, jobs, replay, requests, spend, stock, streams,
                             supply, upkeep, workforce)
from partsflow.session import local_session

MODULES = [spend, analytics, stock, requests, collaboration, jobs, workforce, upkeep, commands, streams, replay, supply]


def available_jobs() -> dict:
    """Every public job function ``(spark, root, ...)`` of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            if fn.__module__ == module.__name__ and not name.startswith(("_", "write_")) \
                    and list(sig.parameters)[:2] == ["spark", "root"] \
                    and sig.return_annotation in ("DataFrame", "'DataFrame'"):
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="partsflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--cores", type=int, default=8)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return
    if args.job not in table or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; see --list")
    spark = local_session(cores=args.cores)
    try:
        df = table[args.job](spark, args.root)
        if args.out:
            writer = df.write.mode("errorifexists")
            if args.format == "csv":
                writer.option("header", "true").csv(args.out)
            elif args.format == "json":
                writer.option("ignoreNullFields", "false").json(args.out)
            else:
                writer.parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
