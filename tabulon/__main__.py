"""Run one report from the command line.

    python -m tabulon list
    python -m tabulon run temperature_deviations --tables /data/raw [--output /data/out] [--show 20]

Under ``spark-submit`` the session takes the cluster's settings.  With
``--output`` the report is written as parquet under that folder (reports that
write several tables put them all there); otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

from tabulon.sources.sinks import write_table

REPORT_MODULES = ("text", "students", "travel", "sports", "sensors", "feeds", "ingest", "estimates", "network",
                  "models", "from_feeds", "trips", "anomalies", "incidents")


def reports() -> dict:
    """Every ``*_job`` function of the report modules, by report name."""
    found = {}
    for name in REPORT_MODULES:
        module = importlib.import_module(f"tabulon.plans.{name}")
        for fn_name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn_name.endswith("_job") and fn.__module__ == module.__name__:
                found[fn_name[: -len("_job")]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tabulon", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report")
    run.add_argument("--tables", required=True, help="folder with one <name>.parquet per raw table")
    run.add_argument("--output", help="folder to write the result to (must not exist yet)")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    found = reports()
    if args.command == "list":
        for name in sorted(found):
            doc = (inspect.getdoc(found[name]) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.report not in found:
        parser.error(f"unknown report {args.report!r}; see 'python -m tabulon list'")
    job = found[args.report]
    spark = SparkSession.builder.appName(f"tabulon-{args.report}").getOrCreate()
    if args.output and "output_dir" in inspect.signature(job).parameters:
        job(spark, args.tables, output_dir=args.output)
        return 0
    result = job(spark, args.tables)
    if args.output:
        write_table(result, f"{args.output.rstrip('/')}/{args.report}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
