"""The three fact tables used as input to marts and reports."""

from __future__ import annotations

from dataclasses import dataclass

from ledgerhouse.operators.joins import DeferredJoin, FactRows
from ledgerhouse.plans.fraud_fact import build_alert_context_join
from ledgerhouse.plans.staging import Staging


@dataclass(frozen=True)
class Facts:
    """Stored fact tables, or equivalent deferred joins when no warehouse has been built."""

    transactions: FactRows
    fraud_events: FactRows
    repayments: FactRows

    @classmethod
    def from_staging(cls, staging: Staging) -> Facts:
        """Build facts that yield the same aggregates as the stored tables, without their sorts and wide shuffles."""
        transactions = staging.owned_transactions
        fraud_events = build_alert_context_join(
            staging.fraud_alerts, transactions, staging.owners
        )
        return cls(transactions, fraud_events, staging.loan_payments)


def build_fraud_events_without_amounts(staging: Staging) -> DeferredJoin:
    """Build fraud fact rows without transaction amounts, avoiding the dependency on exchange rates."""
    return build_alert_context_join(
        staging.fraud_alerts, staging.owned_activity, staging.owners
    )
