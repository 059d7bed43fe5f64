"""Command line: run one job over a warehouse folder.

    python -m pos_ledger list
    python -m pos_ledger run daily_liquidity_by_state --root /data/warehouse --show 20
    python -m pos_ledger run daily_load --root /data/warehouse --output /data/out/fact
"""

from __future__ import annotations

import argparse
import inspect

from pos_ledger import jobs


def available_jobs() -> dict:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out[name.removesuffix("_job")] = fn
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="pos_ledger")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding <table>.parquet")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return

    from pos_ledger.session import build_session

    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.root)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
