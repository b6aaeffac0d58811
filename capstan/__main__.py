"""Run one named job over a folder of input tables and write its result as parquet.

    python -m capstan <job> <tables folder> <output folder> [--master local[8]]
    python -m capstan --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from capstan.plans import from_tables
from capstan.session import build_session


def jobs() -> dict:
    """Public job functions of ``capstan.plans.from_tables`` taking (spark, tables)."""
    found = {}
    for name, fn in inspect.getmembers(from_tables, inspect.isfunction):
        if fn.__module__ != from_tables.__name__ or name.startswith("_") or not fn.__doc__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="capstan", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=8)
    parser.add_argument("--work-dir", help="folder on shared storage for a job's steps; run "
                        "again with the same folder, the job goes on where it stopped")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.tables and args.output) or args.job not in available:
        parser.error("give a job name (see --list), a tables folder and an output folder")
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    job, options = available[args.job], {}
    if args.work_dir:
        if "work_dir" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} keeps no steps, so it takes no --work-dir")
        options["work_dir"] = args.work_dir
    job(spark, args.tables, **options).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
