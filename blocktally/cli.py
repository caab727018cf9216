"""Run reports, batch jobs and streams from a shell or a scheduler."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from inspect import signature
from pathlib import Path

from pyspark.sql import SparkSession

from blocktally.catalogue import discover_queries
from blocktally.functions.times import as_utc
from blocktally.jobs import feed, incremental, labelling, publishing, registry
from blocktally.plans.audits.sources import count_check
from blocktally.plans.reports.custom import SqlReport
from blocktally.session import create_session
from blocktally.sinks import Outbox
from blocktally.sources import Catalog, Connection, Database, Folder, Source
from blocktally.sources.schemas import SCHEMAS
from blocktally.streaming.alerts import ThresholdAlertStream
from blocktally.streaming.closed_days import DailyCountsStream, DailyReportsStream
from blocktally.streaming.feed import FeedStream
from blocktally.streaming.late_rows import LateRowsStream
from blocktally.streaming.live_share import LiveOrgShareStream
from blocktally.streaming.profits import ProfitMatchStream
from blocktally.streaming.registry import RegistryStream
from blocktally.workspace import small_tasks

# Each streaming job, the tables it streams, and the static tables it is set up with.
STREAMS = {
    "daily-counts": (DailyCountsStream, ["deliveries"], []),
    "daily-reports": (DailyReportsStream, ["deliveries"], ["builders", "aliases"]),
    "late-rows": (LateRowsStream, ["deliveries"], []),
    "live-share": (LiveOrgShareStream, ["deliveries"], ["builders", "aliases"]),
    "alerts": (ThresholdAlertStream, ["deliveries"], ["builders"]),
    "feed": (FeedStream, ["delivery_feed"], []),
    "registry": (RegistryStream, ["builder_changes"], []),
    "profits": (ProfitMatchStream, ["deliveries", "block_profits"], []),
}


def daily(source: Source, args: Namespace) -> None:
    """Publish the reports for the 24 hours up to a moment, replacing earlier runs by hand."""
    outbox = Outbox(source.spark, args.output)
    _print_published(
        publishing.publish_reports(source, outbox, args.as_of, _load_reports(args))
    )


def due(source: Source, args: Namespace) -> None:
    """Publish whatever is missing for the latest day that has ended; safe to run on a timer."""
    outbox = Outbox(source.spark, args.output)
    _print_published(
        publishing.publish_due_reports(source, outbox, args.as_of, _load_reports(args))
    )


def backfill(source: Source, args: Namespace) -> None:
    """Publish both reports for a range of past days."""
    outbox = Outbox(source.spark, args.output)
    publishing.backfill(source, outbox, args.first_day, args.last_day, args.latest_only)


def sql_report(source: Source, args: Namespace) -> None:
    """Publish the result of a Spark SQL query as a report of its own."""
    outbox = Outbox(source.spark, args.output)
    report = SqlReport(args.name, args.title, args.file.read_text(), args.whole_history)
    _print_published(publishing.publish_reports(source, outbox, args.as_of, [report]))


def check(source: Source, args: Namespace) -> None:
    """Count a table twice to prove that it can be read, whatever its columns."""
    count_check(source, args.table).show()


def label(source: Source, args: Namespace) -> None:
    """Write every delivery with its organisation."""
    tables = source.tables("deliveries", "builders", "aliases")
    labelling.publish_labelled_deliveries(*tables, args.output)


def ingest_feed(source: Source, args: Namespace) -> None:
    """Store the feed's new valid notices and quarantine its bad lines."""
    feed.FeedStore(source.spark, args.output).ingest(source.table("delivery_feed"))


def merge_feed(source: Source, args: Namespace) -> None:
    """Write the deliveries with the feed's additions and corrections applied."""
    feed.merge_feed(*source.tables("deliveries", "delivery_feed"), args.output)


def merge_registry(source: Source, args: Namespace) -> None:
    """Write the registry with its edits applied, and quarantine invalid edits."""
    store = registry.RegistryStore(source.spark, args.output)
    store.merge(*source.tables("builders", "builder_changes"))


def load(source: Source, args: Namespace) -> None:
    """Copy the deliveries that arrived since the last load to a table partitioned by date."""
    job = incremental.DeliveryLoad(source.spark, args.output)
    job.run(source.table("deliveries"), args.arrived_before)


def refresh_counts(source: Source, args: Namespace) -> None:
    """Merge the deliveries that arrived since the last refresh into the stored daily counts."""
    job = incremental.DailyCountsRefresh(source.spark, args.output)
    job.run(source.table("deliveries"), args.arrived_before)


def stream(source: Folder, args: Namespace) -> None:
    """Start or resume a streaming job over a folder of tables."""
    job_class, streamed, static = STREAMS[args.job]
    job = job_class(source.spark, args.output, *source.tables(*static))
    every = timedelta(seconds=args.every) if args.every else None
    options = (
        {"maxFilesPerTrigger": str(args.files_per_batch)}
        if args.files_per_batch
        else {}
    )
    streams = [source.stream(table, **options) for table in streamed]
    with small_tasks(*streams):
        job.start(*streams, every=every).awaitTermination()


def query(source: Folder, args: Namespace) -> None:
    """Show or save the result of a ready-made query over a folder of tables."""
    options = {"as_of": args.as_of} if args.as_of else {}
    result = discover_queries()[args.name](source.spark, source.path, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)


def utc_time(text: str) -> datetime:
    """An ISO 8601 time, which is UTC unless it has an offset."""
    return as_utc(datetime.fromisoformat(text))


def build_parser() -> ArgumentParser:
    """The parser of the whole command line. Each command's help is its function's docstring."""
    parser = ArgumentParser(prog="blocktally", description=__doc__)
    origin = parser.add_mutually_exclusive_group()
    origin.add_argument("--folder", help="read <table>.parquet from this folder")
    origin.add_argument(
        "--catalog", metavar="SCHEMA", help="read tables of this catalog schema"
    )
    origin.add_argument(
        "--database", type=Path, metavar="JSON", help="use this JDBC connection"
    )
    parser.add_argument(
        "--aliases", type=Path, metavar="JSON", help="use these alias pairs"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the ready-made queries.")

    def add(run: Callable, writes: bool = True) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        if writes:
            command.add_argument(
                "--output", required=True, help="the outbox or table to write"
            )
        return command

    moment = {"type": utc_time, "metavar": "TIME"}
    for run in (daily, due):
        command = add(run)
        command.add_argument(
            "--as-of", **moment, help="UTC unless it has an offset; default now"
        )
        command.add_argument(
            "--reports", type=Path, metavar="JSON", help="SQL reports to add"
        )
    for run in (load, refresh_counts):
        add(run).add_argument(
            "--arrived-before", **moment, help="default: all that has arrived"
        )
    for run in (label, ingest_feed, merge_feed, merge_registry):
        add(run)

    command = add(backfill)
    command.add_argument("--first-day", type=date.fromisoformat)
    command.add_argument("--last-day", type=date.fromisoformat)
    command.add_argument("--latest-only", action="store_true")

    command = add(sql_report)
    command.add_argument("file", type=Path, help="a file with the query")
    command.add_argument(
        "--name", required=True, help="the report's name in the outbox"
    )
    command.add_argument("--title", required=True, help="the first line of its message")
    command.add_argument(
        "--whole-history", action="store_true", help="not just the window's rows"
    )
    command.add_argument(
        "--as-of", **moment, help="UTC unless it has an offset; default now"
    )

    add(check, writes=False).add_argument("--table", default="block_profits")

    command = add(stream)
    command.add_argument("job", choices=STREAMS)
    command.add_argument(
        "--every", type=float, metavar="SECONDS", help="default: catch up, stop"
    )
    command.add_argument(
        "--files-per-batch", type=int, metavar="N", help="default: all new files"
    )

    command = add(query, writes=False)
    command.add_argument("name", choices=discover_queries(), metavar="NAME")
    command.add_argument(
        "--as-of", **moment, help="for the queries that look at one day"
    )
    command.add_argument(
        "--save", metavar="PATH", help="write all rows to a new Parquet table"
    )
    command.add_argument("--show", type=int, default=25, metavar="ROWS")
    return parser


def open_source(spark: SparkSession, args: Namespace) -> Source:
    """The source that the command line names."""
    if args.folder:
        source = Folder(spark, args.folder)
    elif args.catalog:
        source = Catalog(spark, {table: f"{args.catalog}.{table}" for table in SCHEMAS})
    else:
        source = Database(spark, Connection(**json.loads(args.database.read_text())))
    return (
        source.with_aliases(json.loads(args.aliases.read_text()))
        if args.aliases
        else source
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. A failure is raised, and so ends the process with a non-zero status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:30}{function.__doc__}")
    elif args.run in (stream, query) and not args.folder:
        parser.error(f"{args.command} needs --folder")
    elif not (args.folder or args.catalog or args.database):
        parser.error(f"{args.command} needs --folder, --catalog or --database")
    elif args.run is query and args.as_of and not _accepts_as_of(args.name):
        parser.error(f"{args.name} covers all days and takes no --as-of")
    else:
        args.run(open_source(spark or create_session(), args), args)


def _load_reports(args: Namespace) -> list[publishing.Report]:
    added = json.loads(args.reports.read_text()) if args.reports else []
    return [*publishing.REPORTS, *(SqlReport(**fields) for fields in added)]


def _print_published(published: list[str]) -> None:
    print(f"Published: {', '.join(published) or 'nothing'}")


def _accepts_as_of(name: str) -> bool:
    return "as_of" in signature(discover_queries()[name]).parameters
