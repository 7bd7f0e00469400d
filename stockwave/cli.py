"""Command line: run a job or write any report.

    python -m stockwave report current_amounts --tables /data/tables --out /out/current
    python -m stockwave inventory-job --amounts A --positions P --out DIR
    python -m stockwave cascade-job --avro-dir DIR --out /out/top
    python -m stockwave csv-to-avro --root /landing/social
    python -m stockwave cascade-from-csv --root /landing/social --quarantine Q --out /out/top
    python -m stockwave ingest-readings --landing-root L --table T --quarantine Q
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from stockwave.plans import cascade_reports, inventory_reports, jobs, landing_reports
from stockwave.session import build_session
from stockwave.sources.avro import AVRO_FORMAT

_REPORT_MODULES = (inventory_reports, cascade_reports, landing_reports)


def available_reports() -> dict:
    """Report name -> function(spark, tables_folder) over every plans module."""
    found = {}
    for module in _REPORT_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and name.islower()
                    and getattr(fn, "__module__", "") == module.__name__):
                found[name] = fn
    return found


def _write(df, path: str, fmt: str) -> None:
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(header=True, quote='"', escape='"').csv(path)
    elif fmt == "avro":
        writer.format(AVRO_FORMAT).save(path)
    else:
        writer.format(fmt).save(path)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="stockwave", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("report", help="write one report over a folder of Parquet tables")
    r.add_argument("name", choices=sorted(available_reports()))
    r.add_argument("--tables", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--format", default="parquet", choices=["parquet", "csv", "avro", "noop"])

    i = sub.add_parser("inventory-job", help="typed CSV in, sorted CSV reports out")
    i.add_argument("--amounts", required=True)
    i.add_argument("--positions", required=True)
    i.add_argument("--out", required=True)
    i.add_argument("--single-file", action="store_true")

    c = sub.add_parser("cascade-job", help="folder of Avro tables in, top spreaders out")
    c.add_argument("--avro-dir", required=True)
    c.add_argument("--out", required=True)
    c.add_argument("--depth", type=int, default=3)
    c.add_argument("--spreader-depth", type=int, default=2)
    c.add_argument("--top", type=int, default=40)

    a = sub.add_parser("csv-to-avro", help="convert the landed social CSV tables to Avro")
    a.add_argument("--root", required=True)

    f = sub.add_parser("cascade-from-csv", help="landed social CSV to the spreader report")
    f.add_argument("--root", required=True)
    f.add_argument("--quarantine", required=True)
    f.add_argument("--out", required=True)

    m = sub.add_parser("message-catalogue", help="delivered social CSV to typed tables and a list of messages")
    m.add_argument("--root", required=True)
    m.add_argument("--tables-dir", required=True)
    m.add_argument("--quarantine", required=True)
    m.add_argument("--out", required=True)
    for command in (f, m):
        command.add_argument("--deliveries", action="store_true", help="the root holds one folder for each delivery")

    g = sub.add_parser("ingest-readings", help="load landed reading files, quarantine bad lines")
    g.add_argument("--landing-root", required=True)
    g.add_argument("--table", required=True)
    g.add_argument("--quarantine", required=True)
    return p


def main(argv: Sequence[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session(master=args.master)
    if args.command == "report":
        _write(available_reports()[args.name](spark, args.tables), args.out, args.format)
    elif args.command == "inventory-job":
        jobs.inventory_report_job(spark, args.amounts, args.positions, args.out, args.single_file)
    elif args.command == "cascade-job":
        top = jobs.cascade_report_job(spark, args.avro_dir, args.depth, args.spreader_depth,
                                      args.top)
        _write(top, args.out, "csv")
    elif args.command == "csv-to-avro":
        jobs.csv_to_avro_job(spark, args.root)
    elif args.command == "cascade-from-csv":
        folders = jobs.delivery_folders(spark, args.root) if args.deliveries else args.root
        _write(jobs.cascade_from_csv_job(spark, folders, args.quarantine), args.out, "csv")
    elif args.command == "message-catalogue":
        folders = jobs.delivery_folders(spark, args.root) if args.deliveries else args.root
        _write(jobs.message_catalogue_job(spark, folders, args.tables_dir, args.quarantine), args.out, "parquet")
    elif args.command == "ingest-readings":
        jobs.landing_ingest_job(spark, args.landing_root, args.table, args.quarantine)
