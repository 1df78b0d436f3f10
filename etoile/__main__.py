"""Command line: run a warehouse job or show a named report.

    python -m etoile refresh --sources DIR --warehouse DIR [--max-null-rate 0.2]
    python -m etoile quality-check --sources DIR --warehouse DIR [--max-null-rate 0.2]
    python -m etoile load-dimensions --sources DIR --warehouse DIR
    python -m etoile fact-load --sources DIR --warehouse DIR
    python -m etoile report NAME --sources DIR [--show 20]

Jobs also read a live database: --jdbc-url URL in place of --sources, with the
user name in --jdbc-user and the password in the environment variable JDBC_PASSWORD.
"""

from __future__ import annotations

import argparse
import os
import sys

from etoile.plans import school, warehouse
from etoile.plans.warehouse import SchoolWarehouse
from etoile.session import build_session
from etoile.sinks.store import TableStore
from etoile.sources.database import stage_database
from etoile.sources.tables import Sources

JOBS = {
    "refresh": lambda wh, store, a: warehouse.refresh_warehouse(wh, store, a.max_null_rate),
    "quality-check": lambda wh, store, a: warehouse.run_quality_check(wh, store, a.max_null_rate),
    "load-dimensions": lambda wh, store, a: warehouse.load_dimensions(wh, store),
    "fact-load": lambda wh, store, a: warehouse.run_fact_load(wh, store),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="etoile", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=[*JOBS, "report"])
    parser.add_argument("name", nargs="?", help="report name (for the report command)")
    parser.add_argument("--sources", help="folder holding <table>.parquet extracts")
    parser.add_argument("--jdbc-url", help="database holding the source tables, for jobs")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--warehouse", help="folder of the published tables")
    parser.add_argument("--max-null-rate", type=float, default=0.20)
    parser.add_argument("--show", type=int, default=20, help="rows of a report to print")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    if not args.sources and (args.command == "report" or not args.jdbc_url):
        parser.error("--sources is required" if args.command == "report" else "--sources or --jdbc-url is required")

    spark = build_session(args.master)
    if args.command == "report":
        report = getattr(school, args.name or "", None)
        if report is None or not callable(report):
            parser.error(f"unknown report {args.name!r}")
        report(spark, args.sources).show(args.show, truncate=False)
        return 0
    if not args.warehouse:
        parser.error("--warehouse is required for jobs")
    store = TableStore(spark, args.warehouse)
    if args.sources:
        sources = Sources(spark, args.sources)
    else:
        login = {"user": args.jdbc_user, "password": os.environ.get("JDBC_PASSWORD")}
        tables = ["note", "etudiant", "classe", "matiere", "professeur"]
        sources = stage_database(spark, args.jdbc_url, store, tables, properties={k: v for k, v in login.items() if v})
    JOBS[args.command](SchoolWarehouse(sources), store, args).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
