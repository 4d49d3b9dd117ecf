"""Command line: run one job over a table folder and write or show its result.

    python -m shopsight list
    python -m shopsight run category_top10 /data/shop --out /data/results/top10
    python -m shopsight run page_pair_conversion_all /data/shop --show 20
"""

from __future__ import annotations

import argparse
import inspect

from shopsight.plans import ads, offline, reports, shoppers, warehouse
from shopsight.streaming import jobs

MODULES = (offline, reports, ads, shoppers, warehouse, jobs)


def available_jobs() -> dict:
    """Every public function of (spark, tables_dir) in the job modules whose other
    parameters all have defaults, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if ([p.name for p in params[:2]] == ["spark", "tables_dir"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shopsight")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from shopsight.session import build_session

    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
