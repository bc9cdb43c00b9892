"""Command-line interface. On a cluster, pass ``__main__.py`` to spark-submit with the same arguments."""

from __future__ import annotations

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from datetime import date

from ledgerhouse.catalog import ANALYSIS_MODULES, jobs
from ledgerhouse.plans.run_log import TableOutcome
from ledgerhouse.plans.warehouse import IncompleteRunError, Warehouse
from ledgerhouse.publishing import publish_results
from ledgerhouse.session import build_session
from ledgerhouse.sources.csv_load import LoadSettings
from ledgerhouse.sources.raw import RawTables
from ledgerhouse.sources.schemas import FEED_SCHEMAS


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    return arguments.command(arguments) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerhouse", description="A retail-banking warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int | None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    raw_help = "folder of raw_<feed>.parquet tables (default: the tables that 'load' put in the warehouse)"

    load = add_command("load", _load_raw_tables)
    load.add_argument("warehouse")
    load.add_argument("exports", help="folder of CSV files named after their feeds")
    load.add_argument(
        "--strict", action="store_true", help="refuse a whole file for one bad line"
    )

    run = add_command("run", _run)
    run.add_argument("warehouse")
    input_group = run.add_mutually_exclusive_group()
    input_group.add_argument("--raw", help=raw_help)
    input_group.add_argument("--exports", help="folder of CSV files to load first")
    run.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="reporting date (default: today)",
    )
    run.add_argument(
        "--full-refresh", action="store_true", help="rebuild the facts from all history"
    )
    run.add_argument(
        "--lookback-days",
        type=int,
        default=0,
        help="rebuild this many days of stored transactions",
    )
    run.add_argument(
        "--restate",
        action="store_true",
        help="rebuild each account and loan that has a new delivery",
    )
    run.add_argument(
        "--column-type",
        action="append",
        default=[],
        type=_parse_column_type,
        metavar="FEED.COLUMN=TYPE",
        help="load a column of the exports in another type, such as transactions.amount=string",
    )
    run.add_argument(
        "--null-text",
        default="",
        help="how the exports write a missing value, such as NULL",
    )
    run.add_argument(
        "--strict",
        action="append",
        default=[],
        choices=FEED_SCHEMAS,
        metavar="FEED",
        help="refuse a file for one bad line",
    )

    resume = add_command("resume", _resume_run)
    resume.add_argument("warehouse")
    resume.add_argument("--raw", help=raw_help)

    add_command("totals", _show_control_totals).add_argument("warehouse")
    add_command("unused", _list_unused_folders).add_argument("warehouse")
    add_command("jobs", _list_jobs)

    sql = add_command("sql", _run_sql)
    sql.add_argument("warehouse")
    sql.add_argument("statement")

    publish = add_command("publish", _publish_results)
    publish.add_argument("warehouse")
    publish.add_argument(
        "names", nargs="+", choices=list(jobs(ANALYSIS_MODULES)), metavar="name"
    )

    job = add_command("job", _run_job)
    job.add_argument("name", choices=list(jobs()), metavar="name")
    job.add_argument(
        "data_dir",
        help="folder of raw_<feed>.parquet tables; for a report or model, also a warehouse",
    )
    job.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: show the first rows)",
    )
    job.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
        help="such as as_of=2025-06-30",
    )
    return parser


def _load_raw_tables(arguments: argparse.Namespace) -> None:
    """Replace the warehouse's raw tables with a folder of CSV exports."""
    _warehouse(arguments).feeds.load_folder(arguments.exports, arguments.strict).show(
        100, truncate=False
    )


def _run(arguments: argparse.Namespace) -> int:
    """Build or refresh the facts and replace the marts."""
    warehouse = _warehouse(arguments)
    options = (
        arguments.as_of,
        arguments.full_refresh,
        arguments.lookback_days,
        arguments.restate,
    )
    if not arguments.exports:
        return _report_run_status(
            lambda: warehouse.run(_read_raw_tables(warehouse, arguments), *options)
        )

    type_overrides: dict[str, dict[str, str]] = {}
    for feed, column, sql_type in arguments.column_type:
        type_overrides.setdefault(feed, {})[column] = sql_type
    load_settings = LoadSettings(type_overrides, arguments.null_text, arguments.strict)
    exit_code = _report_run_status(
        lambda: warehouse.run_from_exports(arguments.exports, *options, load_settings)
    )
    if arguments.strict and warehouse.feeds.quarantine.exists():
        warehouse.feeds.refused_files().show(100, truncate=False)
    return exit_code


def _resume_run(arguments: argparse.Namespace) -> int:
    """Resume the last run by building its unfinished tables."""
    warehouse = _warehouse(arguments)
    return _report_run_status(
        lambda: warehouse.resume(_read_raw_tables(warehouse, arguments))
    )


def _show_control_totals(arguments: argparse.Namespace) -> None:
    """Show the control totals of the stored facts and marts."""
    _warehouse(arguments).control_totals().show(truncate=False)


def _list_unused_folders(arguments: argparse.Namespace) -> None:
    """List folders that are no longer referenced by any table."""
    for folder in _warehouse(arguments).unused_folders():
        print(folder)


def _run_sql(arguments: argparse.Namespace) -> None:
    """Query the stored facts and marts by name."""
    _warehouse(arguments).expose().spark.sql(arguments.statement).show(
        100, truncate=False
    )


def _publish_results(arguments: argparse.Namespace) -> None:
    """Run reports and models against an existing warehouse and save the results to it."""
    publish_results(_warehouse(arguments), arguments.names)


def _list_jobs(arguments: argparse.Namespace) -> None:
    """List the reports, models and other jobs."""
    for name, job in jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    """Run one job on a folder of raw tables."""
    job = jobs()[arguments.name]
    defaults = {
        name: p.default
        for name, p in inspect.signature(job).parameters.items()
        if p.default is not p.empty
    }
    parameters = {}
    for name, _, text in (setting.partition("=") for setting in arguments.set):
        if name not in defaults:
            raise SystemExit(
                f"{arguments.name} has no parameter {name}; it has: {', '.join(defaults) or 'none'}"
            )
        parameters[name] = (
            date.fromisoformat(text)
            if isinstance(defaults[name], date)
            else type(defaults[name])(text)
        )

    result_df = job(build_session(), arguments.data_dir, **parameters)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


def _parse_column_type(text: str) -> tuple[str, ...]:
    if not (match := re.fullmatch(r"(\w+)\.(\w+)=(.+)", text)):
        raise argparse.ArgumentTypeError(f"{text} is not of the form FEED.COLUMN=TYPE")
    return match.groups()


def _warehouse(arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), arguments.warehouse)


def _read_raw_tables(warehouse: Warehouse, arguments: argparse.Namespace) -> RawTables:
    return (
        RawTables.read(warehouse.spark, arguments.raw)
        if arguments.raw
        else warehouse.feeds.raw_tables()
    )


def _report_run_status(run_fn: Callable[[], list[TableOutcome]]) -> int:
    try:
        outcomes = run_fn()
    except IncompleteRunError as exc:
        outcomes = exc.outcomes
    for outcome in outcomes:
        print(
            f"{outcome.table_name:24}{outcome.status:9}{outcome.seconds:8.1f}s  {outcome.message or ''}".rstrip()
        )
    return 0 if all(outcome.is_finished for outcome in outcomes) else 1
