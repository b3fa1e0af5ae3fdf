"""Load, stream into and query a bookstore warehouse."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starmart import jobs
from starmart.model.period import Period
from starmart.plans import warehouse_loads
from starmart.plans.dimensions import MASTERS
from starmart.plans.loader import Loader
from starmart.plans.view import SourceView
from starmart.quality import audits
from starmart.reports.marts import CONFORMED_DIMENSIONS
from starmart.reports.measures import GRAINS, WHOLE_PERIOD
from starmart.session import build_session
from starmart.sources import staging
from starmart.sources.database import Database, extract_snapshot
from starmart.sources.tables import FILE_FORMATS, Sources
from starmart.sql_views import create_views
from starmart.storage.scratch import get_application_folder, materialize
from starmart.storage.warehouse import Warehouse
from starmart.streaming import alerts, loads, summaries
from starmart.streaming.feeds import read_source_stream

CHANGE_STREAMS = {f"{master.source}_changes": master for master in MASTERS}

# The source table that feeds each stream.
STREAM_FEEDS = {
    "order_lines": "order_line",
    "daily_sales": "order_line",
    "life_cycle": "order_history",
    "hourly_status_counts": "order_history",
    "overdue_orders": "order_history",
    **dict.fromkeys(CHANGE_STREAMS, "source_change"),
}


def extract(spark: SparkSession, args: Namespace) -> None:
    """Copy the source tables from a database into a new folder, and print its path."""
    lines = args.options_file.read_text().splitlines() if args.options_file else []
    options = dict(line.split("=", 1) for line in lines if line.strip())
    database = Database(args.url, options, args.connections, args.append_only)
    print(extract_snapshot(spark, database, args.extracts))


def stage(spark: SparkSession, args: Namespace) -> None:
    """Check the sources' schemas and write one Parquet copy without exact duplicates."""
    _output_result(
        staging.stage_sources(_load_sources(spark, args), args.staging), args
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Create, load, refresh or finish loading a warehouse."""
    warehouse = Warehouse.create(spark, args.warehouse)
    calendar = Period(*args.calendar) if args.calendar else None
    if args.database:
        warehouse.register_database(args.database)
    Loader(_load_sources(spark, args), warehouse, args.with_changes).resume(calendar)
    _output_result(warehouse_loads.compute_control_totals(warehouse), args)


def recluster(spark: SparkSession, args: Namespace) -> None:
    """Merge a warehouse's small files and sort them by business key."""
    warehouse_loads.recluster(Warehouse.open(spark, args.warehouse))


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders that no table uses any more, for a clean-up while no job is running."""
    for folder in Warehouse.open(spark, args.warehouse).superseded_folders():
        print(folder)


def audit(spark: SparkSession, args: Namespace) -> int:
    """List the stored keys that break a constraint, and exit with status 1 if there are any."""
    offending = materialize(
        audits.find_key_violations(Warehouse.open(spark, args.warehouse))
    )
    _output_result(offending, args)
    return 0 if offending.isEmpty() else 1


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a report, check, model or other job by name."""
    job, location = jobs.JOBS[args.job], args.location
    given = {
        "period": args.period and Period(*args.period),
        "calendar": args.calendar and Period(*args.calendar),
        "grain": args.grain,
        "dimensions": args.dimensions,
        "warehouse_dir": args.warehouse,
    }
    options = {name: value for name, value in given.items() if value}
    if args.calendar and jobs.accepts_parameter(job, "location"):
        if Warehouse(spark, location).exists():
            raise SystemExit(
                "a stored warehouse has its own calendar; extend it with a load"
            )
        location = SourceView(
            Sources.from_files(spark, location), options.pop("calendar")
        )
    for name in options:
        if not jobs.accepts_parameter(job, name):
            raise SystemExit(f"{args.job} takes no {name.removesuffix('_dir')}")
    _output_result(job(spark, location, **options), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query over a warehouse's tables, rejected rows and stream results."""
    create_views(Warehouse.open(spark, args.warehouse))
    _output_result(spark.sql(args.query), args)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Merge the Parquet files that arrive in a folder into a loaded warehouse."""
    sources = _load_sources(spark, args)
    warehouse = Warehouse.open(spark, args.warehouse)
    feed = read_source_stream(
        spark, args.feed, STREAM_FEEDS[args.job], args.files_per_batch
    )
    interval = args.interval
    match args.job:
        case "order_lines":
            query = loads.stream_order_lines(feed, sources, warehouse, interval)
        case "life_cycle":
            query = loads.stream_life_cycle(feed, sources, warehouse, interval)
        case "daily_sales":
            orders = sources["cust_order"]
            query = summaries.stream_daily_sales(
                feed, orders, warehouse, warehouse, interval
            )
        case "hourly_status_counts":
            calendar = warehouse.calendar
            query = summaries.stream_hourly_status_counts(
                feed, warehouse, calendar, interval
            )
        case "overdue_orders":
            query = alerts.stream_overdue_orders(feed, warehouse, interval=interval)
        case _:
            master = CHANGE_STREAMS[args.job]
            query = loads.stream_master_changes(
                feed, master, sources, warehouse, interval
            )
    query.awaitTermination()


def list_jobs() -> None:
    """List the jobs that can be run by name."""
    for group, members in jobs.JOB_GROUPS.items():
        print(f"{group}:")
        for name, job in members.items():
            print(f"  {name:<31}{jobs.get_job_summary(job)}")


def build_parser() -> ArgumentParser:
    """The parser for all commands. Each sets ``command`` to the function that carries it out."""
    parser = ArgumentParser(prog="starmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("jobs", help=list_jobs.__doc__).set_defaults(command=list_jobs)

    reads = ArgumentParser(add_help=False)
    reads.add_argument(
        "sources", help="folder of source extracts, or a catalog database"
    )
    reads.add_argument(
        "--format", choices=(*FILE_FORMATS, "catalog"), default="parquet"
    )
    stored = ArgumentParser(add_help=False)
    stored.add_argument("warehouse", help="folder of the warehouse")
    shows = ArgumentParser(add_help=False)
    shows.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    shows.add_argument(
        "--show", type=int, default=40, help="rows to print without --output"
    )
    days = {"nargs": 2, "type": date.fromisoformat, "metavar": ("FIRST", "LAST")}

    def add(command: Callable, *shared: ArgumentParser) -> Callable:
        text = command.__doc__
        added = commands.add_parser(
            command.__name__, help=text, description=text, parents=shared
        )
        added.set_defaults(command=command)
        return added.add_argument

    argument = add(extract)
    argument("url", help="JDBC URL of the order database")
    argument("extracts", help="folder below which the snapshot is written")
    argument(
        "--options-file",
        type=Path,
        help="JDBC options such as the user, as key=value lines",
    )
    argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="most to open at once",
    )
    argument(
        "--append-only", action="store_true", help="skip the check for updates in place"
    )
    argument = add(stage, reads, shows)
    argument("staging", help="new folder for the staged tables")
    argument = add(load, reads, stored, shows)
    argument("--calendar", **days, help="days that the date dimension must cover")
    argument(
        "--with-changes",
        action="store_true",
        help="apply the edits in source_change too",
    )
    argument(
        "--database", help="name for the warehouse's database in the Spark catalog"
    )
    add(recluster, stored)
    add(superseded, stored)
    add(audit, stored, shows)
    argument = add(run, shows)
    argument(
        "job",
        choices=jobs.JOBS,
        metavar="job",
        help="a name listed by the jobs command",
    )
    argument(
        "location", help="folder of source extracts or, for a report, of a warehouse"
    )
    argument("--period", **days, help="restrict a report to these days")
    argument(
        "--calendar", **days, help="the days that count as valid, for a job on extracts"
    )
    argument(
        "--grain",
        choices=(*GRAINS, WHOLE_PERIOD),
        help="the unit of time of a sales report",
    )
    argument(
        "--dimensions",
        nargs="+",
        choices=CONFORMED_DIMENSIONS,
        help="what to drill across by",
    )
    argument(
        "--warehouse", help="the warehouse to load or examine, instead of a trial one"
    )
    argument = add(sql, stored, shows)
    argument("query")
    argument = add(stream, reads, stored)
    argument("job", choices=STREAM_FEEDS)
    argument("feed", help="folder in which the files arrive")
    argument(
        "--interval",
        help="keep running, with a batch every interval such as '5 minutes'",
    )
    argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Carry out one command, then delete the scratch data that it made."""
    args = build_parser().parse_args(argv)
    if args.command is list_jobs:
        list_jobs()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"starmart {args.command.__name__}")
    scratch = get_application_folder(spark)
    try:
        return args.command(spark, args) or 0
    finally:
        scratch.discard()


def _load_sources(spark: SparkSession, args: Namespace) -> Sources:
    if args.format == "catalog":
        return Sources.from_catalog(spark, args.sources)
    return Sources.from_files(spark, args.sources, args.format)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
