"""Command line: list the jobs, or run one over a folder of tables.

    python -m sluice list
    python -m sluice run sensor_window_report /data/plant --out /data/out/report
    python -m sluice run word_count_batch /data/plant --show 20
"""

from __future__ import annotations

import argparse
import importlib
import inspect

PLAN_MODULES = ["lateness", "readings", "text", "marks", "steps", "changes", "udx"]


def jobs() -> dict:
    found = {}
    for name in PLAN_MODULES:
        mod = importlib.import_module(f"sluice.plans.{name}")
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or fname.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "root"] and \
                    str(sig.return_annotation) == "DataFrame":
                found[fname] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="sluice")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("root", help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result as parquet here")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args()
    found = jobs()
    if args.cmd == "list":
        for name, fn in sorted(found.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    from sluice.session import build_session
    spark = build_session()
    df = found[args.job](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
