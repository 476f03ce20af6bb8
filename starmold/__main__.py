"""Command line: run the refresh, a load, or one query, e.g. with spark-submit.

    python -m starmold refresh --tables <folder> --warehouse <folder>
    python -m starmold load-xlsx --landing <folder> --warehouse <folder>
    python -m starmold query <name> --tables <folder> --out <folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from starmold.plans import analytics, approx, dashboard, history, incremental, processed, quality, sales_model, workbooks
from starmold.plans.publish import Warehouse
from starmold.sources.tables import read_table
from starmold.sources.xlsx import land_workbooks

MODULES = (sales_model, dashboard, quality, workbooks, incremental, approx, analytics, processed, history)


def _query(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and fn.__code__.co_varnames[:2] == ("spark", "tables_dir"):
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starmold")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load current workbooks, then rebuild and publish the model")
    refresh.add_argument("--tables", required=True, help="folder with workbook_files and sheet_cells")
    refresh.add_argument("--warehouse", required=True)
    xlsx = sub.add_parser("load-xlsx", help="decode .xlsx drops, then refresh from them")
    xlsx.add_argument("--landing", required=True)
    xlsx.add_argument("--warehouse", required=True)
    query = sub.add_parser("query", help="run one query and write its result as Parquet")
    query.add_argument("name")
    query.add_argument("--tables", required=True)
    query.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"starmold-{args.command}").getOrCreate()
    if args.command == "refresh":
        files = read_table(spark, args.tables, "workbook_files")
        cells = read_table(spark, args.tables, "sheet_cells")
        _, audit = workbooks.full_refresh_into(spark, files, cells, Warehouse(args.warehouse))
        audit.to_frame(spark).show(truncate=False)
    elif args.command == "load-xlsx":
        warehouse = Warehouse(args.warehouse)
        files, cells = land_workbooks(spark, args.landing, warehouse.path("raw", "_decoded"))
        _, audit = workbooks.full_refresh_into(spark, files, cells, warehouse)
        audit.to_frame(spark).show(truncate=False)
    else:
        _query(args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
