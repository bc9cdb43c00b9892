"""The bank's classification rules.

Thresholds are evaluated in order and the first match applies. Nulls match none and get the default label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

# Thresholds and labels as published in the facts and marts.
DIRECTIONS = (("< 0", "debit"), ("> 0", "credit")), "zero"
RISK_LEVELS = ((">= 80", "High"), (">= 50", "Medium"), (">= 20", "Low")), "Minimal"
OVERDUE_BUCKETS = (
    ("= 0", "On Time"),
    ("<= 30", "Slightly Late"),
    ("<= 90", "Moderately Late"),
), "Severely Late"
CHURN_RISKS = (("> 180", "High"), ("> 90", "Medium"), ("> 30", "Low")), "Active"
NON_PERFORMING_DAYS = 90
LOAN_HEALTH = (
    (f"> {NON_PERFORMING_DAYS}", "Non-Performing"),
    ("> 30", "Watchlist"),
), "Performing"
HIGH_VALUE_AMOUNT = 1000

# Filter predicates for staged transactions.
COMPLETED = "status = 'Completed'"
DEBIT = "amount < 0"
CREDIT = "amount > 0"
# Spark re-evaluates a derived column when filtering on it, so check the two cheaper inputs instead of the timestamp.
HAS_TIMESTAMP = "transaction_date IS NOT NULL AND transaction_time IS NOT NULL"


def transaction_direction(amount: str) -> Column:
    """Classify a transaction as debit, credit or zero by the sign of its amount, regardless of transaction type."""
    return _label_by_threshold(amount, *DIRECTIONS)


def is_high_value(amount: str) -> Column:
    """Return whether the absolute amount exceeds ``HIGH_VALUE_AMOUNT`` in the transaction's own currency."""
    return expr(f"coalesce(abs({amount}) > {HIGH_VALUE_AMOUNT}, false)")


def risk_level(score: str) -> Column:
    """Map an alert score (0 to 100) to a risk level."""
    return _label_by_threshold(score, *RISK_LEVELS)


def overdue_bucket(days_overdue: str) -> Column:
    """Bucket a payment by days overdue. Only 0 is on time; negative values count as slightly late."""
    return _label_by_threshold(days_overdue, *OVERDUE_BUCKETS)


def churn_risk(idle_days: str) -> Column:
    """Classify churn risk by days since the customer's last transaction."""
    return _label_by_threshold(idle_days, *CHURN_RISKS)


def loan_health(worst_delay: str) -> Column:
    """Classify a loan by its maximum days overdue."""
    return _label_by_threshold(worst_delay, *LOAN_HEALTH)


def npl_status(loan_status: str, worst_delay: str) -> Column:
    """Return the non-performing loan (NPL) status. Only loans with an approved or null status are classified."""
    return when(col(loan_status) != "Approved", "Not Applicable").otherwise(
        loan_health(worst_delay)
    )


def _label_by_threshold(
    value: str, thresholds: Sequence[tuple[str, str]], default_label: str
) -> Column:
    when_clauses = " ".join(
        f"WHEN {value} {condition} THEN '{label}'" for condition, label in thresholds
    )
    return expr(f"CASE {when_clauses} ELSE '{default_label}' END")
