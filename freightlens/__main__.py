"""Command line: print the operations report, or run one source's scheduled load.

    python -m freightlens report EXTRACTS
    python -m freightlens load SOURCE EXTRACTS WAREHOUSE
"""

from __future__ import annotations

import argparse

from freightlens.plans import loads
from freightlens.plans.report import operations_report_job
from freightlens.session import build_session
from freightlens.sources.tables import read_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="freightlens", description="Analytics over logistics extracts.")
    commands = parser.add_subparsers(dest="command", required=True)
    report = commands.add_parser("report", help="print the operations report")
    load = commands.add_parser("load", help="load what is new in one source into a lasting warehouse folder")
    load.add_argument("source", choices=sorted(loads.SOURCES))
    for command in (report, load):
        command.add_argument("extracts", help="folder with the extracts as Parquet tables")
        command.add_argument("--master", default="local[*]", help="where Spark runs")
    load.add_argument("warehouse", help="folder with the facts, quarantines, gates and cursors")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "report":
        for row in operations_report_job(spark, args.extracts).collect():
            print(f"{row.metric}\t{row.value}")
    else:
        extract = read_table(spark, args.extracts, args.source)
        dimensions = loads.load_dimensions(spark, args.extracts)[args.source]
        done = loads.configured_incremental_load(spark, args.source, extract, args.warehouse, dimensions)
        print(f"{args.source}\trows in fact {done['fact'].count()}\tcursor {done['cursor']}")


if __name__ == "__main__":
    main()
