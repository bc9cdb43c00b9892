"""Build, refresh and resume the stored warehouse."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.files import HadoopPath
from ledgerhouse.functions.columns import summarize, union_all
from ledgerhouse.functions.money import converted_total
from ledgerhouse.plans import (
    customer_mart,
    fraud_fact,
    loan_mart,
    refresh,
    repayment_fact,
    revenue_mart,
    transaction_fact,
)
from ledgerhouse.plans.facts import Facts
from ledgerhouse.plans.run_log import (
    ERROR,
    REUSED,
    SKIPPED,
    SUCCESS,
    TableOutcome,
    RunLog,
    RunParameters,
)
from ledgerhouse.plans.staging import Staging
from ledgerhouse.session import (
    map_concurrently,
    create_scratch_folder,
    short_lived_scratch,
)
from ledgerhouse.sources.csv_load import FeedStore, LoadSettings
from ledgerhouse.sources.raw import RawTables, register_temp_view
from ledgerhouse.sources.schemas import FEED_SCHEMAS
from ledgerhouse.sources.table import MonthlyPartitioning, Snapshot, Table

logger = logging.getLogger(__name__)

TRANSACTIONS = "fact_transactions"
FRAUD_EVENTS = "fact_fraud_events"
REPAYMENTS = "fact_loan_repayments"
CUSTOMER_MART = "mart_customer_360"
LOAN_MART = "mart_loan_portfolio"
REVENUE_MART = "mart_monthly_revenue"


@dataclass(frozen=True)
class TableSpec:
    """A table's key, control total column, partition date column and upstream tables."""

    key: str
    control_amount: str
    dated_by: str | None = None
    reads: tuple[str, ...] = ()


TABLES = {
    TRANSACTIONS: TableSpec("transaction_id", "amount_uah", "transaction_date"),
    FRAUD_EVENTS: TableSpec(
        "event_id", "transaction_amount_uah", "alert_date", reads=(TRANSACTIONS,)
    ),
    REPAYMENTS: TableSpec("repayment_id", "cumulative_paid", "payment_date"),
    CUSTOMER_MART: TableSpec(
        "customer_id",
        "lifetime_spend_uah",
        reads=(TRANSACTIONS, FRAUD_EVENTS, REPAYMENTS),
    ),
    LOAN_MART: TableSpec(
        "application_id", "current_outstanding_balance", reads=(REPAYMENTS,)
    ),
    REVENUE_MART: TableSpec(
        "month", "net_revenue_uah", reads=(TRANSACTIONS, REPAYMENTS)
    ),
}

# Tables in a stage depend only on earlier stages, so they are built concurrently.
BUILD_STAGES = (
    (TRANSACTIONS, REPAYMENTS),
    (FRAUD_EVENTS, LOAN_MART, REVENUE_MART),
    (CUSTOMER_MART,),
)

_REBUILD_FUNCTIONS = {
    TRANSACTIONS: refresh.rebuild_transactions,
    REPAYMENTS: refresh.rebuild_repayments,
}
_RESTATE_FUNCTIONS = {
    TRANSACTIONS: refresh.restate_transactions,
    REPAYMENTS: refresh.restate_repayments,
}

# Files do not guarantee row order, so marts are sorted on read. Spark eliminates the sort for aggregate queries.
_MART_SORT_FUNCTIONS = {
    CUSTOMER_MART: customer_mart.in_order,
    LOAN_MART: loan_mart.in_order,
    REVENUE_MART: revenue_mart.in_order,
}


class IncompleteRunError(RuntimeError):
    """Raised when some tables failed or were skipped. The others are stored, and the run can be resumed."""

    def __init__(self, outcomes: Collection[TableOutcome]):
        self.outcomes = list(outcomes)
        unfinished = (
            f"{o.table_name}: {o.status} ({o.message})"
            for o in outcomes
            if not o.is_finished
        )
        super().__init__("; ".join(unfinished))


class Warehouse:
    """Three facts, three marts, the raw tables loaded from exports, and a run log in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.log = RunLog(spark, f"{folder}/runs")
        self.feeds = FeedStore(spark, folder)
        self._opened: dict[str, tuple[Snapshot, DataFrame]] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch space."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def table(self, name: str) -> Table:
        date_column = TABLES[name].dated_by
        return Table(
            self.spark,
            f"{self.folder}/{name}",
            MonthlyPartitioning(date_column) if date_column else None,
        )

    def result(self, job_name: str) -> Table:
        """Return the output table of a report or model job run on this warehouse."""
        return Table(self.spark, f"{self.folder}/results/{job_name}")

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot. Its file listing is cached per version and shared by all readers."""
        table = self.table(name)
        snapshot = table.current()
        if name not in self._opened or self._opened[name][0] != snapshot:
            self._opened[name] = snapshot, table.read(snapshot)
        _, df = self._opened[name]
        return _MART_SORT_FUNCTIONS[name](df) if name in _MART_SORT_FUNCTIONS else df

    def facts(self) -> Facts:
        return Facts(
            self.read(TRANSACTIONS), self.read(FRAUD_EVENTS), self.read(REPAYMENTS)
        )

    def expose(self) -> Warehouse:
        """Register the stored facts and marts as temp views in this session. Every run also does this."""
        for name in TABLES:
            self._expose(name)
        return self

    def run(
        self,
        raw: RawTables,
        as_of: date,
        full_refresh: bool = False,
        lookback_days: int = 0,
        restate: bool = False,
    ) -> list[TableOutcome]:
        """Refresh existing facts as described in :class:`RunParameters`, build missing ones, and overwrite the marts.

        A failure skips only the downstream tables, and raises :class:`IncompleteRunError`
        once the remaining tables are done.
        """
        return self._run(
            RunParameters(as_of, full_refresh, lookback_days, restate), raw
        )

    def run_from_exports(
        self,
        export_folder: str,
        as_of: date,
        full_refresh: bool = False,
        lookback_days: int = 0,
        restate: bool = False,
        load: LoadSettings = LoadSettings(),
    ) -> list[TableOutcome]:
        """Load a folder of CSV exports into the warehouse's raw tables, then run on them if all loads succeed."""
        parameters = RunParameters(
            as_of, full_refresh, lookback_days, restate, export_folder, load
        )
        return self._run(parameters, self.feeds.raw_tables())

    def resume(self, raw: RawTables | None = None) -> list[TableOutcome]:
        """Retry the last run's unfinished tables with the same parameters. ``raw`` defaults to the loaded tables."""
        last_run = self.log.last_run()
        if not last_run:
            raise ValueError(f"There is no run to resume in {self.folder}")
        finished_tables = [
            outcome.table_name
            for outcome in self.log.outcomes(last_run)
            if outcome.is_finished
        ]
        return self._run(
            self.log.parameters(last_run),
            raw or self.feeds.raw_tables(),
            keep=finished_tables,
        )

    def build(self, name: str, staging: Staging) -> DataFrame:
        """Build all rows of one table from staging and its stored upstream tables."""
        if name == TRANSACTIONS:
            return transaction_fact.from_staging(staging)
        if name == FRAUD_EVENTS:
            return fraud_fact.build(
                staging.fraud_alerts, self.read(TRANSACTIONS), staging.owners
            )
        if name == REPAYMENTS:
            return repayment_fact.build(staging.loan_repayments, staging.loans)
        if name == CUSTOMER_MART:
            return customer_mart.build(
                staging.customers, staging.accounts, self.facts(), staging.as_of
            )
        if name == LOAN_MART:
            return loan_mart.build(staging.loans, self.read(REPAYMENTS))
        if name == REVENUE_MART:
            return revenue_mart.build(
                self.read(TRANSACTIONS), self.read(REPAYMENTS), staging.fraud_alerts
            )
        raise KeyError(name)

    def update(
        self, name: str, staging: Staging, parameters: RunParameters | None = None
    ) -> Table:
        """Update one table. Facts default to an incremental refresh by latest date; marts are rebuilt in full."""
        table = self.table(name)
        parameters = parameters or RunParameters(staging.as_of)
        if name in _REBUILD_FUNCTIONS and parameters.full_refresh:
            return _REBUILD_FUNCTIONS[name](table, staging)
        if name in _RESTATE_FUNCTIONS and parameters.restate:
            return _RESTATE_FUNCTIONS[name](table, staging)
        if name == TRANSACTIONS:
            return refresh.refresh_transactions(
                table, staging, parameters.lookback_days
            )
        if name == REPAYMENTS:
            return refresh.refresh_repayments(table, staging)
        # Any restated transaction may belong to an old alert, so restating rebuilds the fraud fact (the smallest one).
        if name == FRAUD_EVENTS and not (parameters.full_refresh or parameters.restate):
            return refresh.refresh_fraud_events(table, staging, self.read(TRANSACTIONS))
        return table.replace(self.build(name, staging))

    def control_totals(self) -> DataFrame:
        """Return each stored table's row count, distinct key count and control total, to reconcile runs and copies."""
        return union_all(
            summarize(
                self.read(name),
                [],
                table_name=f"'{name}'",
                row_count="count(*)",
                distinct_keys=f"count(DISTINCT {spec.key})",
                control_total=converted_total(f"sum({spec.control_amount})"),
            )
            for name, spec in TABLES.items()
        )

    def unused_folders(self) -> list[str]:
        """List the folders, across all tables, referenced only by earlier versions or abandoned writes."""
        result_tables = map(
            self.result, HadoopPath(self.spark, f"{self.folder}/results").names()
        )
        tables = [
            *map(self.table, TABLES),
            *self.feeds.tables.values(),
            self.feeds.quarantine,
            *result_tables,
        ]
        return [folder for table in tables for folder in table.unused_folders()]

    def _expose(self, name: str) -> None:
        if self.table(name).exists():
            register_temp_view(self.read(name), name)

    def _run(
        self, parameters: RunParameters, raw: RawTables, keep: Collection[str] = ()
    ) -> list[TableOutcome]:
        with short_lived_scratch():
            feed_writers = {}
            if parameters.export_folder and not set(self.feeds.table_names()) <= set(
                keep
            ):
                feed_store = parameters.load.store(self.spark, self.folder)
                feed_writers = feed_store.writers(
                    feed_store.read_exports(parameters.export_folder)
                )
            tracker = _RunTracker(self.log, parameters, keep)
            map_concurrently(
                self.spark,
                lambda name: tracker.attempt(name, feed_writers[name]),
                feed_writers,
            )
        staging = Staging(raw, parameters.as_of)
        _register_views(staging)

        def update_table(name: str) -> None:
            with short_lived_scratch():
                tracker.attempt(
                    name,
                    partial(self.update, name, staging, parameters),
                    needs=[*feed_writers, *TABLES[name].reads],
                )
            self._expose(name)

        for stage in BUILD_STAGES:
            map_concurrently(self.spark, update_table, stage)

        outcomes = [tracker.outcomes[name] for name in (*feed_writers, *TABLES)]
        if not all(outcome.is_finished for outcome in outcomes):
            raise IncompleteRunError(outcomes)
        return outcomes


class _RunTracker:
    """Tracks the table outcomes of one run, logging each as soon as it is known."""

    def __init__(self, log: RunLog, parameters: RunParameters, keep: Collection[str]):
        self._log = log
        self._number = log.start_run(parameters)
        self.outcomes: dict[str, TableOutcome] = {}
        for name in keep:
            self._record(name, REUSED)

    def attempt(
        self, name: str, write: Callable[[], object], needs: Collection[str] = ()
    ) -> None:
        if name in self.outcomes:
            return
        if unmet_dependencies := [
            upstream for upstream in needs if not self.outcomes[upstream].is_finished
        ]:
            self._record(
                name, SKIPPED, message=f"needs {', '.join(unmet_dependencies)}"
            )
            return
        start_time = time.monotonic()
        try:
            write()
        except Exception as error:
            logger.exception("Could not build %s", name)
            self._record(
                name, ERROR, time.monotonic() - start_time, _summarize_error(error)
            )
        else:
            self._record(name, SUCCESS, time.monotonic() - start_time)

    def _record(
        self, name: str, status: str, seconds: float = 0.0, message: str | None = None
    ) -> None:
        self.outcomes[name] = TableOutcome(self._number, name, status, seconds, message)
        self._log.record(self.outcomes[name])


def _register_views(staging: Staging) -> None:
    """Register the raw and staging temp views for each feed.

    Errors are logged rather than raised, so an unreadable feed fails only the tables that depend on it.
    """
    for feed in FEED_SCHEMAS:
        try:
            staging.raw.expose(feed)
            staging.expose(feed)
        except Exception as error:
            logger.error("No views for feed %s: %s", feed, _summarize_error(error))


def _summarize_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}".splitlines()[0]
