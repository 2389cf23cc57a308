"""Run one query over a folder of sales tables from the command line.

    python -m salescope QUERY DATA_DIR [OUTPUT_DIR]

Without OUTPUT_DIR the first rows are printed; with it the result is written as Parquet
(replacing earlier output). ``python -m salescope --list`` shows the queries.

    python -m salescope analyze_csv SALES_CSV OUTPUT_DIR [--date-format d-M-yyyy] [--column amount=Paid]

writes the retention, cross-sell and projection tables of any sales CSV.
"""

from __future__ import annotations

import argparse
import inspect

from salescope.plans import approx, cross_sell, csv_export, invoicing, jobs, pos, projections, reports, retention, uploads

MODULES = [uploads, retention, cross_sell, projections, invoicing, pos, reports, approx, csv_export]


def available() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m salescope", description="Run a salescope query.")
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    parser.add_argument("--date-format", action="append", default=[], help="analyze_csv: how dates are written; may be repeated")
    parser.add_argument("--column", action="append", default=[], metavar="ROLE=NAME", help="analyze_csv: the column of date, customer, amount or product")
    args = parser.parse_args()
    queries = available()
    if args.list or not args.query:
        for name, fn in sorted(queries.items()):
            print(f"{name:40s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return
    from_csv = args.query == "analyze_csv"
    if not args.data_dir or not (args.output_dir if from_csv else args.query in queries):
        parser.error("give a query from --list and a data folder, or analyze_csv, a CSV and an output folder")
    if any("=" not in c for c in args.column):
        parser.error("--column takes ROLE=NAME")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"salescope {args.query}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    if from_csv:
        columns = dict(c.split("=", 1) for c in args.column)
        for name, table in jobs.analyze_csv(spark, args.data_dir, args.output_dir, args.date_format, **columns).items():
            print(name)
            table.show(20, truncate=False)
        return
    result = queries[args.query](spark, args.data_dir)
    if args.output_dir:
        result.write.mode("overwrite").parquet(args.output_dir)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
