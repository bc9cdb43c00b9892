"""The loan portfolio mart: repayment performance and exposure of every application."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerhouse.functions.columns import (
    conform_to_schema,
    derive,
    fill_nulls_with_zero,
)
from ledgerhouse.functions.money import MONEY, MONEY_TOTAL, percentage
from ledgerhouse.functions.rules import npl_status
from ledgerhouse.operators.joins import FactRows, totals
from ledgerhouse.operators.ranking import Ranking, with_ranks

POSITION_SCHEMA = {
    "application_id": "string",
    "customer_id": "string",
    "customer_name": "string",
    "customer_segment": "string",
    "credit_score": "int",
    "city": "string",
    "region": "string",
    "loan_type": "string",
    "application_date": "date",
    "approved_amount": MONEY,
    "interest_rate": "decimal(5,2)",
    "term_months": "int",
    "loan_status": "string",
    "disbursement_date": "date",
    "total_payments_made": "bigint",
    "overdue_payments": "bigint",
    "total_paid": MONEY_TOTAL,
    "total_principal_paid": MONEY_TOTAL,
    "total_interest_paid": MONEY_TOTAL,
    "current_outstanding_balance": MONEY,
    "max_days_overdue": "int",
    "last_payment_date": "date",
    "npl_status": "string",
    "pct_repaid": "double",
}

RANKINGS = {
    "exposure_rank": Ranking("current_outstanding_balance"),
    "overdue_rank_in_type": Ranking("overdue_payments", within=["loan_type"]),
}

# Repayment measures that default to 0 for a loan without payments.
_REPAYMENT_AGGREGATES = {
    "total_payments_made": "count(*)",
    "overdue_payments": "count_if(is_overdue)",
    "total_paid": "sum(amount_paid)",
    "total_principal_paid": "sum(principal_paid)",
    "total_interest_paid": "sum(interest_paid)",
    "max_days_overdue": "max(days_overdue)",
}


def aggregate_repayments(repayments: FactRows) -> DataFrame:
    """Aggregate amounts paid, delinquency and the minimum outstanding balance per loan."""
    return totals(
        repayments,
        ["application_id"],
        **_REPAYMENT_AGGREGATES,
        lowest_balance="min(outstanding_balance)",
        last_payment_date="max(payment_date)",
    )


def with_rollups(loans: DataFrame, repayments: FactRows) -> DataFrame:
    """Left join repayment aggregates to all applications, including rejected and unpaid ones."""
    return fill_nulls_with_zero(
        loans.join(aggregate_repayments(repayments), "application_id", "left"),
        *_REPAYMENT_AGGREGATES,
    )


def build_positions(loans: DataFrame, repayments: FactRows) -> DataFrame:
    """Build the mart without rank columns, using each loan's all-time minimum balance and maximum days overdue."""
    positions = derive(
        with_rollups(loans, repayments),
        current_outstanding_balance="coalesce(lowest_balance, approved_amount)",
        npl_status=npl_status("loan_status", "max_days_overdue"),
        pct_repaid=percentage("total_principal_paid", "approved_amount", decimals=1),
    )
    return conform_to_schema(positions, POSITION_SCHEMA)


def in_order(mart: DataFrame) -> DataFrame:
    """Sort by exposure rank. The ID tiebreaker avoids partition skew from the many applications with no balance."""
    return mart.orderBy("exposure_rank", "application_id")


def build(loans: DataFrame, repayments: FactRows) -> DataFrame:
    """Build one row per application and borrower row, ranked by exposure and by overdue payments within loan type."""
    return with_ranks(build_positions(loans, repayments), RANKINGS)
