"""Command line for scheduled runs: ``spark-submit --py-files starloom.zip -m starloom <command> ...``.

Commands:
  load       load new lake files into the warehouse (batch)
  stream     load new lake files with a file stream that stops when caught up
  backfill   build the whole star from every lake file into an empty warehouse
  calendar   add missing days of a range to the calendar dimension
  check      print every integrity check's violations for a warehouse
  publish    register the warehouse tables in a catalog database
  merge      write tables spread over many loads' folders to one folder each
  restore    make an earlier version of the warehouse the current one (undo loads)
  unused     list folders that hold replaced tables and the rows of stopped loads

The session comes from spark-submit; its ``spark.checkpoint.dir`` must name a
shared folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession

from .plans import star, warehouse
from .plans.model import STAR_TABLES
from .sources import catalog
from .sources.versions import restore, table_folders, unused_folders, version
from .streaming import lake_stream


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="starloom")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("load", "stream", "backfill"):
        c = sub.add_parser(name)
        c.add_argument("--lake", required=True)
        c.add_argument("--warehouse", required=True)
        c.add_argument("--process", default=None)
        c.add_argument("--key-mode", choices=("hash", "uuid"), default="hash")
        c.add_argument("--partition-facts", action="store_true",
                       help="write facts partitioned by the month of their date key")
        if name == "stream":
            c.add_argument("--state", required=True)
            c.add_argument("--max-files-per-trigger", type=int, default=None)
    c = sub.add_parser("calendar")
    c.add_argument("--warehouse", required=True)
    c.add_argument("--start", required=True, type=dt.date.fromisoformat)
    c.add_argument("--end", required=True, type=dt.date.fromisoformat)
    c = sub.add_parser("check")
    c.add_argument("--warehouse", required=True)
    c = sub.add_parser("publish")
    c.add_argument("--warehouse", required=True)
    c.add_argument("--database", required=True)
    for name in ("merge", "restore", "unused"):
        c = sub.add_parser(name)
        c.add_argument("--warehouse", required=True)
        if name == "restore":
            c.add_argument("--version", required=True, type=int)
    return p


def run(spark: SparkSession, args: argparse.Namespace) -> object:
    if args.command == "load":
        return warehouse.load_warehouse(spark, args.lake, args.warehouse,
                                        args.process or warehouse.MAIN_PROCESS, args.key_mode,
                                        partition_facts=args.partition_facts)
    if args.command == "backfill":
        return warehouse.backfill_warehouse(spark, args.lake, args.warehouse,
                                            args.process or warehouse.MAIN_PROCESS, args.key_mode,
                                            args.partition_facts)
    if args.command == "stream":
        return lake_stream.stream_load(spark, args.lake, args.warehouse, args.state,
                                       args.process or lake_stream.STREAM_PROCESS, args.key_mode,
                                       args.max_files_per_trigger, args.partition_facts)
    if args.command == "calendar":
        return {"dim_time": warehouse.extend_calendar(spark, args.warehouse, args.start, args.end).count()}
    if args.command == "merge":
        return warehouse.merge_folders(spark, args.warehouse)
    if args.command == "restore":
        restore(spark, args.warehouse, args.version)
        return {"version": version(spark, args.warehouse)}
    if args.command == "unused":
        return unused_folders(spark, args.warehouse)
    tables = {name: warehouse.read_stored(spark, args.warehouse, name) for name in STAR_TABLES}
    if args.command == "check":
        facts = {n: tables[n] for n in ("fact_job_post", "fact_job_applicant")}
        keys = {"id_dim_time": tables["dim_time"], "id_dim_company": tables["dim_company"],
                "id_dim_job_info": tables["dim_job_info"],
                "id_dim_job_post_status": tables["dim_job_post_status"],
                "id_dim_applicant": tables["dim_applicant"]}
        results = {
            "not_null": star.check_not_null(tables).where("nulls > 0"),
            "primary_key": star.check_primary_key(tables),
            "unique_grain": star.check_unique_grain(("fact_job_post", tables["fact_job_post"]),
                                                    ("fact_job_applicant", tables["fact_job_applicant"])),
            "foreign_key": star.check_foreign_key(facts, keys),
            "column_bounds": star.check_column_bounds(tables),
        }
        return {name: df.count() for name, df in results.items()}
    warehouse.merge_folders(spark, args.warehouse, STAR_TABLES)
    locations = {name: table_folders(spark, args.warehouse, name)[0] for name in STAR_TABLES}
    return [r.asDict() for r in catalog.publish_star(spark, locations, args.database).collect()]


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"starloom-{args.command}").getOrCreate()
    print(json.dumps(run(spark, args), default=str))


if __name__ == "__main__":
    main()
