"""Command-line interface with one subcommand per job."""

import argparse
import importlib
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shopgauge.days import Days, parse_run_date
from shopgauge.layouts import report_layouts
from shopgauge.plans.metrics import compute_run_metrics
from shopgauge.plans.publish import Publisher
from shopgauge.plans.result_loader import load_results
from shopgauge.plans.screening import ALERT_FINDINGS, AlertTable, screen_reports
from shopgauge.plans.tree_search import search_tree
from shopgauge.rules import STANDARD, Rules
from shopgauge.session import build_session
from shopgauge.sinks.database import ReportDatabase
from shopgauge.sinks.reports import ReportFolder, ReportStore
from shopgauge.sinks.result_files import write_results
from shopgauge.sinks.warehouse import load_warehouse
from shopgauge.sources.result_files import NULL_TEXT
from shopgauge.sources.schemas import SCHEMAS, SchemaMismatch
from shopgauge.sources.tables import Tables
from shopgauge.streaming.jobs import read_feed_tables
from shopgauge.streaming.live_jobs import LIVE_JOBS
from shopgauge.streaming.scans import read_parcels

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]


def _run_publish(spark: SparkSession, arguments: Arguments) -> None:
    """Compute, log and store the three reports of one run date."""
    _create_publisher(spark, arguments).publish_daily(arguments.run_date)


def _run_metrics(spark: SparkSession, arguments: Arguments) -> None:
    """Log every metric of one run date and print that date's log, without storing a report."""
    log_df = _create_publisher(spark, arguments).log_metrics(arguments.run_date)
    _print_rows(log_df.orderBy("run_seq", "metric", "dimension"))


def _run_backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Rebuild the reports of a range of run dates in one job."""
    _create_publisher(spark, arguments).backfill(
        Days(arguments.first, arguments.last).dates()
    )


def _run_catch_up(spark: SparkSession, arguments: Arguments) -> None:
    """Publish the report rows that are still missing for a range of run dates."""
    _create_publisher(spark, arguments).catch_up(
        Days(arguments.first, arguments.last).dates()
    )


def _run_screen(spark: SparkSession, arguments: Arguments) -> None:
    """Store and print report values that are anomalous compared with their recent history."""
    alerts = AlertTable(spark, f"{arguments.target}/alerts")
    findings_df = screen_reports(
        _create_store(spark, arguments), report_layouts(arguments.rules), alerts
    )
    _print_rows(
        findings_df.where(findings_df.finding.isin(*ALERT_FINDINGS)).orderBy(
            "stat_date", "report", "metric"
        )
    )


def _run_load_results(spark: SparkSession, arguments: Arguments) -> None:
    """Store reports from tab-separated result files."""
    layouts = [
        layout
        for layout in report_layouts(arguments.rules)
        if layout.name in arguments.reports
    ]
    aliases = arguments.aliases and json.loads(arguments.aliases.read_text())
    store = _create_store(spark, arguments)
    log_dir = f"{arguments.target}/logs"
    load_results(arguments.folder, store, layouts, arguments.rules, aliases, log_dir)


def _run_export_results(spark: SparkSession, arguments: Arguments) -> None:
    """Write every metric of one run date as a tab-separated result file."""
    rules = arguments.rules
    layouts = report_layouts(arguments.rules)
    run_date = parse_run_date(arguments.run_date, rules.zone)
    metrics = compute_run_metrics(
        _load_tables(spark, arguments), [run_date], layouts, rules
    )
    write_results(metrics, arguments.folder, layouts)


def _run_load_warehouse(spark: SparkSession, arguments: Arguments) -> None:
    """Copy the sources into named, day-partitioned tables."""
    load_warehouse(_load_tables(spark, arguments), arguments.into, arguments.location)


def _run_search(spark: SparkSession, arguments: Arguments) -> None:
    """List the files in a directory tree that have a line matching a regular expression."""
    _print_rows(search_tree(spark, arguments.root, arguments.pattern))


def _run_query(spark: SparkSession, arguments: Arguments) -> None:
    """Run one of the analyses in shopgauge.queries, and print or store its result."""
    result_df = arguments.query(spark, arguments.source)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        print(*result_df.columns, sep="\t")
        _print_rows(result_df)


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Update a table incrementally from Parquet files arriving in the feed directories."""
    feeds = read_feed_tables(spark, arguments.feeds, arguments.max_batch_bytes)
    build_job = LIVE_JOBS[arguments.job]
    job = build_job(
        feeds, _load_tables(spark, arguments), arguments.target, arguments.rules
    )
    if arguments.every:
        job.start(arguments.every).awaitTermination()
    else:
        job.catch_up()


def _load_tables(spark: SparkSession, arguments: Arguments) -> Tables:
    if arguments.source:
        return Tables.from_folder(spark, arguments.source)
    return Tables.from_catalog(spark, arguments.namespace, dict(arguments.table))


def _create_store(spark: SparkSession, arguments: Arguments) -> ReportStore:
    if arguments.database is None:
        return ReportFolder(spark, arguments.target)
    options = json.loads(arguments.database.read_text())
    url = options.pop("url")
    table_names = options.pop("tables", {})
    return ReportDatabase(spark, url, options, table_names)


def _create_publisher(spark: SparkSession, arguments: Arguments) -> Publisher:
    tables = _load_tables(spark, arguments)
    log_dir = f"{arguments.target}/logs"
    if arguments.parcels:
        tables = tables.with_parcels(read_parcels(spark, arguments.parcels))
    return Publisher(tables, _create_store(spark, arguments), log_dir, arguments.rules)


def _print_rows(df: DataFrame) -> None:
    for row in df.toLocalIterator(prefetchPartitions=True):
        print(*(NULL_TEXT if value is None else value for value in row), sep="\t")


def _argument_type(parse: Callable[[str], object]) -> Callable[[str], object]:
    def parse_argument(text: str) -> object:
        try:
            return parse(text)
        except ValueError as exc:
            raise argparse.ArgumentTypeError(str(exc)) from None

    return parse_argument


def _parse_table_mapping(text: str) -> tuple[str, str]:
    name, _, full_name = text.partition("=")
    if name not in SCHEMAS or not full_name:
        raise ValueError(
            f"expected NAME=FULL_NAME with NAME among {', '.join(SCHEMAS)}"
        )
    return name, full_name


def _resolve_query(text: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, name = text.partition(".")
    try:
        return getattr(importlib.import_module(f"shopgauge.queries.{module}"), name)
    except (ModuleNotFoundError, AttributeError):
        raise ValueError(f"there is no query {text!r}") from None


def _add_source_args(command: argparse.ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", metavar="FOLDER", help="holds each table as NAME.parquet"
    )
    source_group.add_argument("--namespace", help="holds each table in the catalog")
    command.add_argument(
        "--table",
        action="append",
        default=[],
        type=_argument_type(_parse_table_mapping),
        metavar="NAME=FULL_NAME",
        help="a catalog table that has another name or namespace",
    )


def _add_target_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--target", required=True, metavar="FOLDER", help="for reports and logs"
    )
    command.add_argument(
        "--database",
        type=Path,
        metavar="FILE",
        help="JSON with a JDBC url and options; reports go there instead of to the target",
    )
    _add_zone_arg(command)


def _add_publish_args(command: argparse.ArgumentParser) -> None:
    _add_source_args(command)
    _add_target_args(command)
    command.add_argument(
        "--parcels",
        metavar="FOLDER",
        help="of the parcel-scans stream, to read instead of scans",
    )


def _add_zone_arg(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--zone",
        dest="rules",
        metavar="ZONE",
        default=STANDARD,
        type=_argument_type(lambda zone: Rules(zone=zone)),
        help=f"time zone of the marketplace's days (default: {STANDARD.zone})",
    )


def _add_run_date_arg(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "run_date", nargs="?", type=_argument_type(parse_run_date), help="or today"
    )


def _add_date_range_args(command: argparse.ArgumentParser) -> None:
    for bound in ("first", "last"):
        command.add_argument(
            bound, type=_argument_type(parse_run_date), help=f"the {bound} run date"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shopgauge", description="Service-quality reports."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *option_builders: Callable
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_options in option_builders:
            add_options(command)
        return command

    add_command("publish", _run_publish, _add_publish_args, _add_run_date_arg)
    add_command("metrics", _run_metrics, _add_publish_args, _add_run_date_arg)
    add_command("backfill", _run_backfill, _add_publish_args, _add_date_range_args)
    add_command("catch-up", _run_catch_up, _add_publish_args, _add_date_range_args)
    add_command("screen", _run_screen, _add_target_args)

    loader = add_command("load-results", _run_load_results, _add_target_args)
    loader.add_argument(
        "folder", help="holds a run_date=YYYY-MM-DD folder of files per run date"
    )
    reports = [layout.name for layout in report_layouts()]
    loader.add_argument("--reports", nargs="+", choices=reports, default=reports)
    loader.add_argument(
        "--aliases", type=Path, metavar="FILE", help="JSON of other metric names"
    )

    export = add_command(
        "export-results", _run_export_results, _add_source_args, _add_zone_arg
    )
    export.add_argument("folder", help="gets a run_date=YYYY-MM-DD folder")
    _add_run_date_arg(export)

    warehouse = add_command("load-warehouse", _run_load_warehouse, _add_source_args)
    warehouse.add_argument("into", metavar="NAMESPACE")
    warehouse.add_argument(
        "--location", metavar="FOLDER", help="for a new namespace's files"
    )

    search = add_command("search", _run_search)
    search.add_argument("pattern", help="a Java regular expression")
    search.add_argument("root")

    query = add_command("query", _run_query)
    query.add_argument(
        "query", type=_argument_type(_resolve_query), metavar="MODULE.NAME"
    )
    query.add_argument("--source", required=True, metavar="FOLDER")
    query.add_argument("--output", metavar="FOLDER", help="a new folder for the result")

    stream = add_command("stream", _stream, _add_source_args, _add_zone_arg)
    stream.add_argument("job", choices=LIVE_JOBS)
    stream.add_argument(
        "--feeds", required=True, metavar="FOLDER", help="has a folder per table"
    )
    stream.add_argument(
        "--target", required=True, metavar="FOLDER", help="the job's own folder"
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
    )
    stream.add_argument("--max-batch-bytes", type=int, metavar="N")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if "first" in arguments and arguments.first > arguments.last:
        parser.error(f"{arguments.first} is after {arguments.last}")
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        arguments.run(build_session(), arguments)
    except (AnalysisException, FileNotFoundError, SchemaMismatch) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
