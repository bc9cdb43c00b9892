"""Input tables for reports and models, either read from a stored warehouse or derived from raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.operators.joins import FactRows
from ledgerhouse.plans import loan_mart, revenue_mart
from ledgerhouse.plans.facts import build_fraud_events_without_amounts
from ledgerhouse.plans.staging import Staging
from ledgerhouse.plans.warehouse import (
    FRAUD_EVENTS,
    LOAN_MART,
    REVENUE_MART,
    TRANSACTIONS,
    Warehouse,
)
from ledgerhouse.session import create_scratch_folder
from ledgerhouse.settings import REPORTING_DATE


class DerivedTables:
    """Facts and marts derived lazily from a folder of raw tables, skipping work that aggregate queries do not need."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: date):
        self._spark = spark
        self.staging = Staging.read(spark, data_dir, as_of)

    def transactions(self, valued: bool = True) -> FactRows:
        """Return the transaction fact. If not ``valued``, it may omit ``amount_uah`` to skip reading exchange rates."""
        return (
            self.staging.owned_transactions if valued else self.staging.owned_activity
        )

    def fraud_events(self) -> FactRows:
        """Return the fraud fact, which may omit transaction amounts."""
        return build_fraud_events_without_amounts(self.staging)

    def loan_positions(self) -> DataFrame:
        """Return the loan mart, which may omit its rank columns."""
        return loan_mart.build_positions(self.staging.loans, self.staging.loan_payments)

    def monthly_revenue(self) -> DataFrame:
        return revenue_mart.build(
            self.transactions(), self.staging.loan_payments, self.staging.fraud_alerts
        )

    def model_folder(self, name: str) -> str:
        """Return the output folder for a model and its quality report."""
        return create_scratch_folder(self._spark, name)


class StoredTables:
    """The :class:`DerivedTables` interface backed only by a warehouse's stored facts, marts and loaded feeds."""

    def __init__(self, warehouse: Warehouse, as_of: date):
        self._warehouse = warehouse
        self.staging = Staging(warehouse.feeds.raw_tables(), as_of)

    def transactions(self, valued: bool = True) -> FactRows:
        return self._warehouse.read(TRANSACTIONS)

    def fraud_events(self) -> FactRows:
        return self._warehouse.read(FRAUD_EVENTS)

    def loan_positions(self) -> DataFrame:
        return self._warehouse.table(LOAN_MART).read()

    def monthly_revenue(self) -> DataFrame:
        return self._warehouse.table(REVENUE_MART).read()

    def model_folder(self, name: str) -> str:
        return f"{self._warehouse.folder}/models/{name}"


def open_tables(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DerivedTables | StoredTables:
    """Open ``folder`` as a warehouse if it has a logged run, otherwise as a folder of raw tables."""
    warehouse = Warehouse(spark, folder)
    return (
        StoredTables(warehouse, as_of)
        if warehouse.log.last_run()
        else DerivedTables(spark, folder, as_of)
    )
