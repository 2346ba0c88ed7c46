"""Run one job from the command line: ``python -m cabflow JOB DATA_DIR [--rows N]``.

The exit code is 1 if a data check has status ``error``.
"""

from __future__ import annotations

import argparse
import sys

from cabflow.ml import duration_model, tip_model
from cabflow.plans import demand, lake, messages, models, reports
from cabflow.session import build_session
from cabflow.streaming import jobs as streams
from cabflow.streaming import live, windows

JOB_MODULES = [models, reports, demand, lake, messages, streams, live, windows, tip_model, duration_model]


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    return None


def job_names() -> list[str]:
    names = []
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                returns = getattr(fn, "__annotations__", {}).get("return")
                if code and code.co_varnames[:2] == ("spark", "data_dir") and returns == "DataFrame":
                    names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cabflow", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    fn = find_job(args.job)
    if fn is None or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")
    spark = build_session(master=args.master)
    df = fn(spark, args.data_dir)
    df.show(args.rows, truncate=False)
    failed = args.job == "check_suite" and df.filter("status = 'error'").count() > 0
    spark.stop()
    return int(failed)


if __name__ == "__main__":
    sys.exit(main())
