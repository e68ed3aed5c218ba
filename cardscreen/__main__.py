"""Command line: run one job over a folder of raw tables and write its result.

    python -m cardscreen <job> <tables-folder> <output-path> [--master local[8]]

``<job>`` is any function of ``cardscreen.plans.jobs`` taking (spark, folder),
for example ``sequential_scoring``, ``card_profile_refresh`` or
``verdict_reason_counts``; the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from cardscreen.plans import jobs
from cardscreen.session import build_session


def available_jobs() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cardscreen", description="Run a card screening job.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("tables", help="folder holding <table>.parquet files")
    parser.add_argument("output", help="where to write the result as Parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    getattr(jobs, args.job)(spark, args.tables).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
