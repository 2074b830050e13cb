"""Run the warehouse jobs and the named queries from a shell or a scheduler."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse import catalog
from tallyhouse.jobs.full_run import run_warehouse, table_summary
from tallyhouse.jobs.gold_refresh import refresh_gold
from tallyhouse.jobs.inbox import ingest_inbox, get_quarantined_files
from tallyhouse.jobs.ingest import FeedLoader, ingest
from tallyhouse.jobs.nightly import get_nightly_history, run_nightly
from tallyhouse.jobs.rollback import roll_back_loads
from tallyhouse.jobs.run_log import require_success
from tallyhouse.jobs.silver_loads import summarize_loads, refresh_silver
from tallyhouse.plans.reports import REPORTS
from tallyhouse.quality.reconciliation import pending_rows_backlog
from tallyhouse.schemas import FEED_COLUMNS
from tallyhouse.session import build_session
from tallyhouse.sources import landing
from tallyhouse.sources.published import publish
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.alerts import UnpaidOrders
from tallyhouse.streaming.batches import await_queries
from tallyhouse.streaming.reports import LiveReport
from tallyhouse.streaming.upserts import CurrentReviews, CustomerHistory

_LIVE_TABLES = {
    **{report.name: partial(LiveReport, report=report) for report in REPORTS},
    **{table.name: table for table in (CustomerHistory, CurrentReviews, UnpaidOrders)},
}

Command = Callable[[SparkSession, argparse.Namespace], Sequence[DataFrame]]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its results, and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        for result_df in options.command(build_session(), options):
            result_df.show(options.rows, truncate=False)
    except (RuntimeError, OSError, AnalysisException, argparse.ArgumentError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Process new landing files through the bronze, silver and gold layers."""
    summary_df = run_warehouse(
        spark,
        options.landing,
        options.warehouse,
        reset=options.reset,
        strict=options.strict,
        as_of=options.as_of,
        dialect=_build_csv_dialect(options),
    )
    return [summary_df]


def _nightly(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Like run, but continue after failed loads and record row counts and control totals."""
    warehouse = Warehouse.open(spark, options.warehouse)
    settings = {
        "strict": options.strict,
        "as_of": options.as_of,
        "dialect": _build_csv_dialect(options),
    }
    require_success(run_nightly(warehouse, options.landing, **settings))
    return [get_nightly_history(warehouse)]


def _check(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """List landing files and the malformed records a load would skip, without loading them."""
    counts_df = landing.check_files(spark, options.landing, _build_csv_dialect(options))
    files_df = landing.list_files(spark, options.landing).join(
        counts_df, "file_path", "left"
    )
    malformed_df = landing.malformed_records(
        spark, options.landing, _build_csv_dialect(options)
    )
    return [
        files_df.fillna(0).orderBy("file_path"),
        *_output_results(malformed_df, options.output),
    ]


def _ingest(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Load newly landed files into bronze."""
    warehouse = Warehouse.open(spark, options.warehouse)
    dialect = _build_csv_dialect(options)
    require_success(ingest(warehouse, options.landing, dialect=dialect))
    if options.every:
        feeds = landing.landed_feeds(spark, options.landing, dialect)
        loaders = (
            FeedLoader(warehouse, options.landing, feed, dialect) for feed in feeds
        )
        await_queries(*(loader.watch(options.every) for loader in loaders))
    return []


def _inbox(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Load files by header names and list those quarantined as duplicates or for bad headers."""
    warehouse = Warehouse.open(spark, options.warehouse)
    ingest_inbox(warehouse, options.landing)
    return [get_quarantined_files(warehouse).orderBy("file_path")]


def _silver(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Run the six silver loads on pending bronze rows and summarize each load."""
    warehouse = _open_warehouse(spark, options)
    runs = refresh_silver(warehouse, strict=options.strict)
    require_success(runs.values())
    return [summarize_loads(warehouse, runs)]


def _gold(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Refresh the five gold reports from silver and summarize the changes."""
    warehouse = _open_warehouse(spark, options)
    return [refresh_gold(warehouse, options.as_of, rebuild=options.rebuild)]


def _live(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Stream updates directly from bronze into the live tables."""
    warehouse = _open_warehouse(spark, options)
    tables = [_LIVE_TABLES[name](warehouse) for name in dict.fromkeys(options.tables)]
    await_queries(*(table.start(options.every) for table in tables))
    return [table.read() for table in tables]


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Roll back bronze loads in a time range, repair silver and gold, and summarize the changes."""
    warehouse = Warehouse.existing(spark, options.warehouse)
    return [roll_back_loads(warehouse, options.start, options.end, options.as_of)]


def _publish(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Register all tables persistently in the session catalog; later runs keep them up to date."""
    publish(_open_warehouse(spark, options), options.prefix)
    return []


def _status(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Show table row counts, the last day's task runs, and the silver backlog."""
    warehouse = _open_warehouse(spark, options)
    backlog_df = pending_rows_backlog(
        spark, warehouse.bronze_dir, warehouse.run_log.read()
    )
    return [table_summary(warehouse), get_nightly_history(warehouse), backlog_df]


def _sql(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Run a Spark SQL statement over the stored tables."""
    _open_warehouse(spark, options).register_views()
    return _output_results(spark.sql(options.statement), options.output)


def _query(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    """Run a named check, analysis or model over a warehouse or a folder of bronze tables."""
    query = catalog.discover_queries()[options.name]
    allowed_params = catalog.parameters(query)[2:]
    settings = dict(options.settings)
    if not settings.keys() <= set(allowed_params):
        raise argparse.ArgumentError(
            None, f"The parameters of {options.name} are {allowed_params}."
        )
    bronze_dir = Warehouse.bronze_folder(spark, options.folder)
    if "warehouse_dir" in allowed_params and bronze_dir != options.folder:
        settings.setdefault("warehouse_dir", options.folder)
    return _output_results(query(spark, bronze_dir, **settings), options.output)


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    if options.bronze:
        return Warehouse.open(spark, options.warehouse, bronze_dir=options.bronze)
    return Warehouse.existing(spark, options.warehouse)


def _output_results(df: DataFrame, output_path: str | None) -> list[DataFrame]:
    if not output_path:
        return [df]
    df.write.parquet(output_path)
    return []


def _build_csv_dialect(options: argparse.Namespace) -> landing.CsvDialect:
    return landing.CsvDialect(file_names=dict(options.file_names))


def _parse_feed_file(text: str) -> tuple[str, str]:
    feed, _, file_name = text.partition("=")
    if feed not in FEED_COLUMNS or not file_name:
        raise argparse.ArgumentTypeError(
            f"Give FEED=NAME, with one of {list(FEED_COLUMNS)}."
        )
    return feed, file_name


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse ``name=value``, reading the value as JSON, a date or a datetime where possible."""
    name, _, value = text.partition("=")
    for parse in (json.loads, date.fromisoformat, datetime.fromisoformat):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


# Argument definitions for all subcommands, keyed by positional name or flag.
_ARGUMENTS = {
    "landing": {"help": "folder with one subfolder of CSV files per feed"},
    "warehouse": {"help": "folder of the warehouse"},
    "folder": {"help": "a warehouse, or a folder of bronze tables"},
    "start": {
        "type": datetime.fromisoformat,
        "help": "the first load time to withdraw",
    },
    "end": {
        "type": datetime.fromisoformat,
        "help": "the first later load time to keep",
    },
    "prefix": {"help": "tables are named <prefix>_<layer>.<table>"},
    "statement": {"help": "tables go by their own names, such as fact_orders"},
    "tables": {
        "nargs": "+",
        "choices": _LIVE_TABLES,
        "metavar": "table",
        "help": "%(choices)s",
    },
    "--bronze": {
        "metavar": "FOLDER",
        "help": "read bronze tables that something else loads",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the reporting date; today by default",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail a load that meets an unreadable value",
    },
    "--reset": {
        "action": "store_true",
        "help": "start from empty tables and load every file",
    },
    "--rebuild": {"action": "store_true", "help": "count every order again"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running and poll, e.g. '10 minutes'",
    },
    "--output": {
        "help": "write all rows to this new Parquet folder instead of printing some"
    },
    "--rows": {"type": int, "default": 50, "help": "the most rows to print"},
    "--file": {
        "action": "append",
        "default": [],
        "type": _parse_feed_file,
        "dest": "file_names",
        "metavar": "FEED=NAME",
        "help": "the file name or pattern of a feed that has no subfolder",
    },
    "--set": {
        "action": "append",
        "default": [],
        "type": _parse_setting,
        "dest": "settings",
        "metavar": "NAME=VALUE",
        "help": "a parameter of the query, e.g. as_of=2025-03-01",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        return subparser

    load_args = ("landing", "warehouse", "--file")
    warehouse_args = ("warehouse", "--bronze")
    add_command("run", _run, *load_args, "--strict", "--reset", "--as-of", "--rows")
    add_command("nightly", _nightly, *load_args, "--strict", "--as-of", "--rows")
    add_command("check", _check, "landing", "--file", "--output", "--rows")
    add_command("ingest", _ingest, *load_args, "--every")
    add_command("inbox", _inbox, "landing", "warehouse", "--rows")
    add_command("silver", _silver, *warehouse_args, "--strict", "--rows")
    add_command("gold", _gold, *warehouse_args, "--as-of", "--rebuild", "--rows")
    add_command("live", _live, *warehouse_args, "tables", "--every", "--rows")
    add_command("withdraw", _withdraw, "warehouse", "start", "end", "--as-of", "--rows")
    add_command("publish", _publish, *warehouse_args, "prefix")
    add_command("status", _status, *warehouse_args, "--rows")
    add_command("sql", _sql, *warehouse_args, "statement", "--output", "--rows")

    queries = catalog.discover_queries()
    query_parser = add_command("query", _query, "folder", "--set", "--output", "--rows")
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {catalog.summary(queries[name])}" for name in queries
    )
    return parser
