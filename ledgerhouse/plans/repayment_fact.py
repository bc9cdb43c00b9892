"""The repayment fact: payments enriched with loan and borrower details, delinquency and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerhouse.functions.columns import conform_to_schema, derive
from ledgerhouse.functions.dates import days_between
from ledgerhouse.functions.money import MONEY, MONEY_TOTAL
from ledgerhouse.functions.rules import overdue_bucket
from ledgerhouse.operators.joins import DeferredJoin
from ledgerhouse.operators.slicing import plan_slices
from ledgerhouse.operators.windows import with_totals

FACT_SCHEMA = {
    "repayment_id": "string",
    "application_id": "string",
    "customer_id": "string",
    "customer_name": "string",
    "customer_segment": "string",
    "credit_score": "int",
    "loan_type": "string",
    "approved_amount": MONEY,
    "interest_rate": "decimal(5,2)",
    "term_months": "int",
    "loan_status": "string",
    "disbursement_date": "date",
    "payment_date": "date",
    "scheduled_date": "date",
    "amount_paid": MONEY,
    "principal_paid": MONEY,
    "interest_paid": MONEY,
    "outstanding_balance": MONEY,
    "is_overdue": "boolean",
    "days_overdue": "int",
    "days_early_or_late": "bigint",
    "overdue_bucket": "string",
    "cumulative_paid": MONEY_TOTAL,
    "payment_number": "bigint",
}

_RUNNING_TOTALS = {"cumulative_paid": "amount_paid", "payment_number": "1"}

# All remaining columns act as tiebreakers, so the result is deterministic regardless of partitioning.
_LEADING_SORT_COLUMNS = ["payment_date", "repayment_id"]
_PAYMENT_SORT_COLUMNS = [
    *_LEADING_SORT_COLUMNS,
    *(
        name
        for name in FACT_SCHEMA
        if name not in (*_LEADING_SORT_COLUMNS, *_RUNNING_TOTALS)
    ),
]


def with_delinquency(repayments: DataFrame) -> DataFrame:
    """Add days from the due date (negative if early) and the bucket for the lender-reported ``days_overdue``."""
    return derive(
        repayments,
        days_early_or_late=days_between("scheduled_date", "payment_date"),
        overdue_bucket=overdue_bucket("days_overdue"),
    )


def build(
    repayments: DataFrame, loans: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Build the fact from staged repayments, for all loans or for those listed in ``only``."""
    slice_plan = plan_slices(repayments, ["application_id"], _LEADING_SORT_COLUMNS)
    repayments = slice_plan.only_groups(repayments, only)
    enriched_repayments = with_delinquency(slice_plan.left_join(repayments, loans))
    source_join = DeferredJoin(repayments, loans, "application_id")
    return conform_to_schema(
        with_totals(
            enriched_repayments,
            slice_plan,
            _PAYMENT_SORT_COLUMNS,
            running=_RUNNING_TOTALS,
            origin=source_join,
        ),
        FACT_SCHEMA,
    )
