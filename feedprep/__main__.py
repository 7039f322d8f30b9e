"""Run one feed or report over a folder of raw tables.

    python -m feedprep weekly_sales --root /data/raw --out /data/out/weekly_sales
    python -m feedprep --list

The result is written as Parquet to ``--out`` (or shown when omitted).
"""

from __future__ import annotations

import argparse
import importlib

from feedprep.session import build_session

MODULES = ("sales", "paid_media", "events", "earned_media", "pricing", "audits", "orders", "publish")


def jobs() -> dict:
    found = {}
    for name in MODULES:
        mod = importlib.import_module(f"feedprep.plans.{name}")
        for attr in dir(mod):
            if attr.endswith("_job"):
                found[attr[: -len("_job")]] = getattr(mod, attr)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedprep", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="feed or report name")
    parser.add_argument("--root", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="Parquet folder for the result")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing --root")
    spark = build_session(args.master)
    result = available[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
