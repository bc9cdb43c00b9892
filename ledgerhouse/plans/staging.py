"""The staging layer: cleaned inputs for facts, marts and reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.operators.joins import DeferredJoin, Lookup
from ledgerhouse.plans import cleaning, currency, dimensions
from ledgerhouse.settings import REPORTING_DATE
from ledgerhouse.sources.raw import RawTables, register_temp_view

# Views listing the values that cleaning could not parse, keyed by feed.
UNPARSEABLE_VALUE_VIEWS = {
    "customers": ("unreadable_credit_scores", cleaning.unreadable_credit_scores),
    "transactions": ("unreadable_transaction_times", cleaning.unreadable_times),
}


@dataclass(frozen=True)
class Staging:
    """Cleaned DataFrames over a set of raw tables. Each is planned on first access; none is persisted."""

    raw: RawTables
    as_of: date = REPORTING_DATE

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
    ) -> Staging:
        return cls(RawTables.read(spark, data_dir), as_of)

    def received_through(self, cutoff: date) -> Staging:
        """Return staging restricted to data delivered on or before ``cutoff``."""
        return Staging(self.raw.received_through(cutoff), self.as_of)

    def expose(self, feed: str) -> DataFrame:
        """Register a cleaned feed as the temp view ``stg_<feed>``, plus its unparseable-values view if it has one."""
        if feed in UNPARSEABLE_VALUE_VIEWS:
            view_name, build_report = UNPARSEABLE_VALUE_VIEWS[feed]
            register_temp_view(build_report(self.raw[feed]), view_name)
        return register_temp_view(getattr(self, feed), f"stg_{feed}")

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw["customers"], self.as_of)

    @cached_property
    def accounts(self) -> DataFrame:
        return cleaning.clean_accounts(self.raw["accounts"])

    @cached_property
    def transactions(self) -> DataFrame:
        return cleaning.clean_transactions(self.raw["transactions"])

    @cached_property
    def exchange_rates(self) -> DataFrame:
        return cleaning.clean_exchange_rates(self.raw["exchange_rates"])

    @cached_property
    def fraud_alerts(self) -> DataFrame:
        return cleaning.clean_fraud_alerts(self.raw["fraud_alerts"])

    @cached_property
    def loan_applications(self) -> DataFrame:
        return cleaning.clean_loan_applications(self.raw["loan_applications"])

    @cached_property
    def loan_repayments(self) -> DataFrame:
        return cleaning.clean_loan_repayments(self.raw["loan_repayments"])

    @cached_property
    def base_rates(self) -> Lookup:
        return currency.base_rates(self.exchange_rates)

    @cached_property
    def owners(self) -> DataFrame:
        return dimensions.join_account_owners(self.accounts, self.customers)

    @cached_property
    def loans(self) -> DataFrame:
        return dimensions.join_loan_borrowers(self.loan_applications, self.customers)

    @cached_property
    def valued_transactions(self) -> DataFrame:
        return currency.with_base_amount(self.transactions, self.base_rates)

    @property
    def owned_transactions(self) -> DeferredJoin:
        """Transactions joined to account owners: the transaction fact without its window columns."""
        return DeferredJoin(self.valued_transactions, self.owners, "account_id")

    @property
    def owned_activity(self) -> DeferredJoin:
        """``owned_transactions`` without ``amount_uah``, for consumers that do not need exchange rates."""
        return DeferredJoin(self.transactions, self.owners, "account_id")

    @property
    def loan_payments(self) -> DeferredJoin:
        """Repayments joined to loans: the repayment fact without its derived columns."""
        return DeferredJoin(self.loan_repayments, self.loans, "application_id")
