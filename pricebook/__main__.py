"""Run one report or job from the command line, for example under spark-submit.

    spark-submit --py-files pricebook.zip pricebook/__main__.py portfolio_performance /data/tables \
        --out /data/out/performance
    python -m pricebook ticker_stats /data/tables --master "local[*]" --show 20

The name is any public ``(spark, tables_dir)`` function of the plan modules.
With ``--root`` a job (first_load, daily_refresh, publish_marts, publish_accepted) works on the warehouse kept
in that folder; otherwise it starts a new one. With ``--out`` the result is written as Parquet; otherwise a sample is shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pricebook.plans import analytics, audits, checks, jobs, landings, loads, streams, universe
from pricebook.session import build_session

PLAN_MODULES = [analytics, audits, checks, universe, loads, landings, streams, jobs]


def plan_functions() -> dict[str, object]:
    """Public plan functions whose parameters start with (spark, tables_dir)."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    functions = plan_functions()
    parser = argparse.ArgumentParser(prog="pricebook", description=__doc__.splitlines()[0])
    parser.add_argument("name", choices=sorted(functions), metavar="name", help="report or job to run")
    parser.add_argument("tables_dir", help="folder holding the stored tables (<name>.parquet)")
    parser.add_argument("--out", help="write the result as Parquet to this new folder (an existing one is an error)")
    parser.add_argument("--root", help="folder of the lasting warehouse that the job works on")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    args = parser.parse_args(argv)
    function = functions[args.name]
    if args.root and "root" not in inspect.signature(function).parameters:
        parser.error(f"{args.name} keeps no warehouse, so it takes no --root")

    spark = build_session(args.master)
    result = function(spark, args.tables_dir, **({"root": args.root} if args.root else {}))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
