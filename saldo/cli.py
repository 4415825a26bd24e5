"""Command-line interface: ``python -m saldo --warehouse FOLDER COMMAND ...``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from saldo.functions.charsets import FALLBACK_CHARSET
from saldo.learning.charsets import with_guessed_charsets
from saldo.operators.turnover import TURNOVER_METHODS
from saldo.periods import OPENING_DAY, Period
from saldo.plans import accounts, ingest, marts, reports, setup, upkeep
from saldo.plans.month_close import close_month
from saldo.plans.stages import StageFailed
from saldo.queries.catalog import discover_queries
from saldo.session import create_session_builder
from saldo.sources.csv_files import export_csv
from saldo.sources.deliveries import read_deliveries
from saldo.sources.file_scans import discover_files
from saldo.sources.jdbc import Database
from saldo.sources.layouts import ALL_LAYOUTS
from saldo.sources.ledger import read_parquet
from saldo.sources.statements import run_statement
from saldo.sources.warehouse import Warehouse
from saldo.streaming import loads as live_loads
from saldo.streaming import marts as live_marts
from saldo.streaming.inbox import read_inbox
from saldo.tables import (
    CONTROL_TABLES,
    CORE_TABLES,
    DELIVERIES,
    DETAIL_TABLES,
    LOAD_LOGS,
    POSTINGS,
    STAGED_ACCOUNTS,
)

log = logging.getLogger("saldo")

LAYOUTS = {layout.table.name: layout for layout in ALL_LAYOUTS}
TABLES = {table.name: table for table in (*CORE_TABLES, *CONTROL_TABLES)}
LIVE_MARTS = {
    "turnover": live_marts.LIVE_TURNOVER,
    "ledger-turnover": live_marts.LIVE_LEDGER_TURNOVER,
    "balances": live_marts.LIVE_BALANCES,
    "arrivals": live_marts.LIVE_ARRIVALS,
}
READERS = {name: partial(Warehouse.read, table=table) for name, table in TABLES.items()}
READERS |= {mart.name: mart.read for mart in LIVE_MARTS.values()}
MAX_DISPLAY_ROWS = 50

Args = argparse.Namespace
Command = Callable[[Warehouse, Args], None]
Option = tuple[str, dict]

COMMANDS: dict[Command, Sequence[Option]] = {}


def option(name: str, **kwargs) -> Option:
    return name, kwargs


def command(*options: Option) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it, using its docstring as help text."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = options
        return handler

    return register


def _file_source(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in LAYOUTS or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with one of {', '.join(LAYOUTS)}"
        )
    return path, table


PERIOD_OPTIONS = (
    option("first_day", type=date.fromisoformat),
    option(
        "last_day", type=date.fromisoformat, nargs="?", help="defaults to the first day"
    ),
)
METHOD_OPTION = option(
    "--method",
    choices=TURNOVER_METHODS,
    default="credit-side",
    help="how turnover is booked",
)
FILE_OPTIONS = (
    option(
        "--file", type=_file_source, action="append", default=[], metavar="TABLE=PATH"
    ),
    option(
        "--deliveries",
        metavar="FOLDER",
        help="a folder that holds extract_files.parquet",
    ),
    option(
        "--guess-charsets", action="store_true", help="learn each file's 8-bit charset"
    ),
)
DATABASE_OPTIONS = (
    option(
        "connection", type=Path, help="a JSON file with the JDBC url and its properties"
    ),
    option("database_table"),
)
CHARSET_OPTION = option(
    "--charset", default=FALLBACK_CHARSET, help="of files that are not Unicode"
)
CSV_OUTPUT_OPTION = option(
    "--csv", metavar="FOLDER", help="export the whole result instead of showing it"
)


def _get_period(args: Args) -> Period:
    return Period(args.first_day, args.last_day or args.first_day)


def _read_source_files(warehouse: Warehouse, args: Args) -> DataFrame:
    files = discover_files(warehouse.spark, args.file)
    if args.deliveries:
        delivered_files = read_deliveries(warehouse.spark, args.deliveries)
        files = files.unionByName(delivered_files, allowMissingColumns=True)
    return with_guessed_charsets(files) if args.guess_charsets else files


def _load_database_config(args: Args) -> Database:
    return Database(**json.loads(args.connection.read_text()))


def _show_or_export(df: DataFrame, args: Args) -> None:
    if args.csv:
        export_csv(df, args.csv)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


@command(
    option(
        "--copy-from",
        metavar="FOLDER",
        help="Parquet detail and audit tables to move in",
    )
)
def create_tables(warehouse: Warehouse, args: Args) -> None:
    """Create the three warehouse layers and their tables if they do not exist."""
    setup.create_tables(warehouse)
    if args.copy_from:
        tables = (*DETAIL_TABLES, LOAD_LOGS)
        source_dfs = {
            table: read_parquet(warehouse.spark, args.copy_from, table)
            for table in tables
        }
        setup.move_in(warehouse, source_dfs)


@command(*FILE_OPTIONS, CHARSET_OPTION)
def load_files(warehouse: Warehouse, args: Args) -> None:
    """Load each new CSV file atomically."""
    ingest.load_files(
        warehouse, _read_source_files(warehouse, args), ALL_LAYOUTS, args.charset
    )


@command(
    option("table", choices=TABLES),
    option("path"),
    CHARSET_OPTION,
    option(
        "--exported",
        action="store_true",
        help="the files come from --csv, not from a sender",
    ),
)
def load_bulk(warehouse: Warehouse, args: Args) -> None:
    """Load all CSV files at a path into any table as a single atomic batch."""
    if args.exported or args.table not in LAYOUTS:
        row_count = ingest.import_table(warehouse, args.path, TABLES[args.table])
    else:
        row_count = ingest.load_csv(
            warehouse, args.path, LAYOUTS[args.table], args.charset
        )
    log.info("loaded %d rows", row_count)


@command(option("file_ids", type=int, nargs="+", help="as the file journal lists them"))
def withdraw_files(warehouse: Warehouse, args: Args) -> None:
    """Roll back loaded files by removing their rows from the target tables."""
    files = warehouse.spark.sql("SELECT explode(?) AS file_id", [args.file_ids])
    log.info("withdrew %d files", upkeep.withdraw_files(warehouse, files))


@command(
    option("table", choices=[name for name, table in TABLES.items() if table.loaded]),
    option(
        "--before", type=date.fromisoformat, help="leave this day and later ones alone"
    ),
)
def compact(warehouse: Warehouse, args: Args) -> None:
    """Compact the small files left in a table by incremental loads."""
    log.info(
        "replaced %d files", upkeep.compact(warehouse, TABLES[args.table], args.before)
    )


@command(option("table", choices=LAYOUTS), *FILE_OPTIONS)
def salvage_files(warehouse: Warehouse, args: Args) -> None:
    """Load the valid records from rejected files and quarantine the invalid ones."""
    ingest.load_valid_records_from_rejected(
        warehouse, _read_source_files(warehouse, args), LAYOUTS[args.table]
    )


@command(option("table", choices=LAYOUTS), *DATABASE_OPTIONS, option("split_column"))
def from_database(warehouse: Warehouse, args: Args) -> None:
    """Load a database table with a parallel JDBC read, range-partitioned on one column."""
    source_df = _load_database_config(args).read(
        warehouse.spark, args.database_table, args.split_column
    )
    log.info(
        "loaded %d rows",
        ingest.load_foreign_rows(warehouse, LAYOUTS[args.table], source_df),
    )


@command(option("table", choices=READERS), *DATABASE_OPTIONS)
def to_database(warehouse: Warehouse, args: Args) -> None:
    """Atomically append a warehouse table to a relational database table."""
    _load_database_config(args).append(
        READERS[args.table](warehouse), args.database_table
    )


@command(option("folder", help="a folder that holds stg_account_d.parquet"))
def merge_accounts(warehouse: Warehouse, args: Args) -> None:
    """Merge staged account changes into the account table."""
    staged_changes = read_parquet(warehouse.spark, args.folder, STAGED_ACCOUNTS)
    accounts.merge_account_changes(warehouse, staged_changes).groupBy(
        "outcome"
    ).count().show()


@command(
    option("day", type=date.fromisoformat, nargs="?", help="must be the --opening-day")
)
def open_balances(warehouse: Warehouse, args: Args) -> None:
    """Initialize the balance mart from the source balances as of the opening day."""
    if args.day not in (None, args.opening_day):
        raise SystemExit(f"to open the books on {args.day}, give it as --opening-day")
    marts.store_opening_balances(warehouse, warehouse.ledger())


@command(*PERIOD_OPTIONS, METHOD_OPTION)
def fill_turnover(warehouse: Warehouse, args: Args) -> None:
    """Overwrite the turnover mart for a date or date range."""
    marts.refresh_turnover(
        warehouse, warehouse.ledger(), _get_period(args), TURNOVER_METHODS[args.method]
    )


@command(*PERIOD_OPTIONS)
def fill_balances(warehouse: Warehouse, args: Args) -> None:
    """Roll the balance mart forward from the stored prior-day balances and stored turnover."""
    marts.refresh_balances(warehouse, warehouse.ledger(), _get_period(args))


@command(*PERIOD_OPTIONS)
def check_keys(warehouse: Warehouse, args: Args) -> None:
    """Fail if a backfill would encounter ambiguous rates, opening balances or versions."""
    marts.check_keys(warehouse.ledger(), _get_period(args), strict=True)


@command(
    *PERIOD_OPTIONS,
    METHOD_OPTION,
    option("--resume", action="store_true", help="skip the finished days"),
)
def backfill(warehouse: Warehouse, args: Args) -> None:
    """Backfill both daily marts for a date range."""
    job = marts.resume_backfill if args.resume else marts.backfill
    job(warehouse, warehouse.ledger(), _get_period(args), TURNOVER_METHODS[args.method])


@command(
    *PERIOD_OPTIONS,
    METHOD_OPTION,
    CSV_OUTPUT_OPTION,
    option("--since", type=date.fromisoformat, required=True),
)
def restate(warehouse: Warehouse, args: Args) -> None:
    """Restate a date range for postings that arrived on or after a given date."""
    ledger = warehouse.ledger()
    method = TURNOVER_METHODS[args.method]
    _show_or_export(
        marts.restate(warehouse, ledger, _get_period(args), args.since, method), args
    )


@command(
    option("report_dates", type=date.fromisoformat, nargs="+"),
    option("--count-once", action="store_true", help="count each account once"),
)
def report(warehouse: Warehouse, args: Args) -> None:
    """Rebuild Form 101 for the month before each report date."""
    reports.refresh_reports(
        warehouse, warehouse.ledger(), args.report_dates, args.count_once
    )


@command(option("folder"))
def export_report(warehouse: Warehouse, args: Args) -> None:
    """Export the Form 101 table as CSV."""
    reports.export_report(warehouse, args.folder)


@command(option("path"))
def import_report(warehouse: Warehouse, args: Args) -> None:
    """Append an exported, possibly edited, Form 101 to the copy table."""
    log.info("imported %d rows", reports.import_report(warehouse, args.path))


@command(
    option("report_date", type=date.fromisoformat),
    option("export_folder"),
    *FILE_OPTIONS,
)
def month_close(warehouse: Warehouse, args: Args) -> None:
    """Load new files, refresh the marts, then build, export and copy the prior month's report."""
    close_month(
        warehouse,
        _read_source_files(warehouse, args),
        args.report_date,
        args.export_folder,
    )


@command(
    option("job", choices=("files", "postings", *LIVE_MARTS)),
    option("inbox", help="the folder into which Parquet files arrive"),
    option(
        "--every", metavar="INTERVAL", help="keep running; without it, catch up and end"
    ),
    option(
        "--report-date",
        type=date.fromisoformat,
        help="balances close the month before this",
    ),
    option(
        "--rebuild",
        action="store_true",
        help="forget the live mart and replay the inbox",
    ),
)
def stream(warehouse: Warehouse, args: Args) -> None:
    """Run a streaming job that updates a table from an inbox of delivered files or postings."""
    stream_df = read_inbox(
        warehouse.spark, args.inbox, DELIVERIES if args.job == "files" else POSTINGS
    )
    ledger = warehouse.ledger()
    trigger_interval = args.every
    if args.rebuild and args.job in LIVE_MARTS:
        LIVE_MARTS[args.job].reset(warehouse)
    match args.job:
        case "files":
            query = live_loads.load_file_stream(
                warehouse, stream_df, ALL_LAYOUTS, trigger_interval
            )
        case "postings":
            query = live_loads.load_posting_stream(
                warehouse, stream_df, trigger_interval
            )
        case "turnover":
            query = live_marts.maintain_turnover(
                warehouse, ledger, stream_df, trigger_interval
            )
        case "ledger-turnover":
            query = live_marts.maintain_ledger_turnover(
                warehouse, ledger, stream_df, trigger_interval
            )
        case "arrivals":
            query = live_marts.monitor_arrivals(warehouse, stream_df, trigger_interval)
        case "balances" if args.report_date:
            month = Period.month_before(args.report_date)
            query = live_marts.maintain_closing_balances(
                warehouse, ledger, stream_df, month, trigger_interval
            )
        case _:
            raise SystemExit("the balances job needs --report-date")
    query.awaitTermination()


@command(
    option("statement"),
    option("--bind", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")),
    CSV_OUTPUT_OPTION,
)
def sql(warehouse: Warehouse, args: Args) -> None:
    """Run a SQL statement using unqualified table names and :name bind parameters."""
    tables = {name: reader(warehouse) for name, reader in READERS.items()}
    _show_or_export(
        run_statement(warehouse.spark, tables, args.statement, dict(args.bind)), args
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="saldo", description="Bank-ledger jobs on Apache Spark."
    )
    parser.add_argument(
        "--warehouse", metavar="FOLDER", help="where the tables are stored"
    )
    parser.add_argument(
        "--prefix", default="", help="put before the names of the catalog schemas"
    )
    parser.add_argument(
        "--opening-day",
        type=date.fromisoformat,
        default=OPENING_DAY,
        help="the day at whose end the source balances stand (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for handler, options in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a Parquet folder."
    )
    query_subparsers = query_parser.add_subparsers(metavar="NAME", required=True)
    for name, handler in discover_queries().items():
        summary = inspect.getdoc(handler).splitlines()[0].replace("%", "%%")
        subparser = query_subparsers.add_parser(name, help=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument("data_dir")
        subparser.add_argument(CSV_OUTPUT_OPTION[0], **CSV_OUTPUT_OPTION[1])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. If a stage fails, log the stage and cause and return exit code 1."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command != "query" and not args.warehouse:
        parser.error(f"{args.command} needs --warehouse")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = create_session_builder().getOrCreate()
    try:
        if args.command == "query":
            _show_or_export(args.run(spark, args.data_dir), args)
        else:
            args.run(
                Warehouse(spark, args.warehouse, args.prefix, args.opening_day), args
            )
    except StageFailed as exc:
        log.error("%s", exc)
        return 1
    return 0
