"""Command-line interface for the route-to-market warehouse."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from routemart import jobs
from routemart.incremental.month_rebuild import Month, rebuild_months
from routemart.incremental.staging import load_deliveries, summarize_loads
from routemart.models.build import PUBLISHED
from routemart.plans import Warehouse
from routemart.session import create_session
from routemart.sources.catalog import (
    DIM_DATE,
    SALES_DATA,
    SKU_MASTER,
    USER_CHANGELOG,
    VISIT_PLAN_APPEND,
)
from routemart.sources.store import TableStore
from routemart.streaming import products, sales, visits

# Stream name -> (start function, streaming sources, static tables).
STREAMS = {
    "latest_sales_lines": (sales.maintain_latest_lines, [SALES_DATA], []),
    "weekly_vendor_sales": (
        sales.maintain_weekly_vendor_sales,
        [SALES_DATA],
        [DIM_DATE],
    ),
    "overdue_orders": (sales.monitor_overdue_orders, [SALES_DATA], []),
    "valid_visit_plans": (
        visits.maintain_valid_plans,
        [VISIT_PLAN_APPEND],
        [USER_CHANGELOG],
    ),
    "visit_order_match": (
        visits.match_visits_with_orders,
        [VISIT_PLAN_APPEND, SALES_DATA],
        [DIM_DATE],
    ),
    "product_changes": (products.publish_product_changes, [SKU_MASTER], []),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("routemart").setLevel(logging.INFO)
    args.handler(args)


def _get_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or create_session(args.master)


def _list_jobs(_args: argparse.Namespace) -> None:
    width = max(map(len, jobs.__all__)) + 2
    for name in jobs.__all__:
        print(f"{name:{width}}{inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")


def _build(args: argparse.Namespace) -> None:
    counts = jobs.warehouse_build(
        _get_session(args),
        args.source,
        args.target,
        args.run_date,
        args.models,
        args.force,
    )
    counts.show(len(PUBLISHED), truncate=False)


def _rebuild(args: argparse.Namespace) -> None:
    warehouse = Warehouse(_get_session(args), args.source, args.target, args.run_date)
    summary = rebuild_months(warehouse, args.first, args.last or args.first).filter(
        "is_rebuilt = 1"
    )
    summary.groupBy("model").sum("row_count").show(truncate=False)


def _parse_month(text: str) -> Month:
    year, month = text.split("-")
    return int(year), int(month)


def _run(args: argparse.Namespace) -> None:
    job = getattr(jobs, args.job)
    options = {"target_dir": args.target, "run_date": args.run_date}
    if args.cutoff:
        if "cutoff" not in inspect.signature(job).parameters:
            raise SystemExit(f"{args.job} takes no cutoff")
        options["cutoff"] = args.cutoff
    result = job(_get_session(args), args.source, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _load(args: argparse.Namespace) -> None:
    store = TableStore(_get_session(args), args.target)
    load_deliveries(store, args.deliveries, args.dates, args.multi_line)
    summarize_loads(store).orderBy(
        "export_date", "outcome", ascending=[False, True]
    ).show()


def _stream(args: argparse.Namespace) -> None:
    spark = _get_session(args)
    start_query, stream_sources, static_sources = STREAMS[args.name]
    streams = [
        source.stream(spark, f"{args.landing}/{source.name}")
        for source in stream_sources
    ]
    tables = [table.read(spark, args.source) for table in static_sources]
    start_query(
        *streams, *tables, TableStore(spark, args.target), args.every
    ).awaitTermination()


def _list_unused_folders(args: argparse.Namespace) -> None:
    for folder in TableStore(_get_session(args), args.target).unused_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="routemart", description=__doc__)
    parser.add_argument(
        "--master", help="such as 'local[8]'; leave out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    source_opts = {"required": True, "help": "folder of the raw tables"}
    target_opts = {"help": "folder of the stored tables"}
    date_opts = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    commands.add_parser("list", help="list the batch jobs").set_defaults(
        handler=_list_jobs
    )

    build = commands.add_parser(
        "build", help="build the warehouse, or finish a stopped build"
    )
    build.add_argument("--source", **source_opts)
    build.add_argument("--target", required=True, **target_opts)
    build.add_argument(
        "--run-date", default=date.today(), help="today if left out", **date_opts
    )
    build.add_argument(
        "--models", nargs="+", help="only these tables and what they need"
    )
    build.add_argument(
        "--force", action="store_true", help="rebuild tables that are up to date"
    )
    build.set_defaults(handler=_build)

    rebuild = commands.add_parser(
        "rebuild", help="rebuild some fiscal months of the daily tables"
    )
    rebuild.add_argument(
        "first", type=_parse_month, metavar="YYYY-MM", help="the first fiscal month"
    )
    rebuild.add_argument(
        "last", type=_parse_month, metavar="YYYY-MM", nargs="?", help="the last one"
    )
    rebuild.add_argument("--source", **source_opts)
    rebuild.add_argument("--target", required=True, **target_opts)
    rebuild.add_argument(
        "--run-date", default=date.today(), help="today if left out", **date_opts
    )
    rebuild.set_defaults(handler=_rebuild)

    run = commands.add_parser("run", help="run one batch job")
    run.add_argument(
        "job", choices=jobs.__all__, metavar="job", help="one of those listed"
    )
    run.add_argument("--source", **source_opts)
    run.add_argument("--target", **target_opts)
    run.add_argument(
        "--run-date", default=date.today(), help="today if left out", **date_opts
    )
    run.add_argument(
        "--cutoff", help="last export already loaded, or to learn from", **date_opts
    )
    run.add_argument(
        "--output", help="new folder for the result; without it a sample is printed"
    )
    run.set_defaults(handler=_run)

    load = commands.add_parser("load", help="load sales export files into staging")
    load.add_argument(
        "--deliveries", required=True, help="folder of export_date=... folders"
    )
    load.add_argument("--target", required=True, **target_opts)
    load.add_argument("--dates", nargs="+", help="only these exports", **date_opts)
    load.add_argument(
        "--multi-line", action="store_true", help="fields hold raw line breaks"
    )
    load.set_defaults(handler=_load)

    stream = commands.add_parser(
        "stream", help="keep a table current from arriving exports"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing", required=True, help="folder with a subfolder per export log"
    )
    stream.add_argument("--source", **source_opts)
    stream.add_argument("--target", required=True, **target_opts)
    stream.add_argument(
        "--every", help="such as '10 minutes'; without it, catch up and stop"
    )
    stream.set_defaults(handler=_stream)

    unused = commands.add_parser(
        "unused", help="list folders that no current table reads"
    )
    unused.add_argument("--target", required=True, **target_opts)
    unused.set_defaults(handler=_list_unused_folders)
    return parser
