"""The customer mart: each customer's accounts, spend, fraud exposure, loans and churn risk.

Includes transactions of any status and unconfirmed fraud losses.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from ledgerhouse.functions.columns import (
    conform_to_schema,
    derive,
    summarize,
    fill_nulls_with_zero,
)
from ledgerhouse.functions.dates import days_between
from ledgerhouse.functions.money import CONVERTED_TOTAL, MONEY_TOTAL
from ledgerhouse.functions.rules import DEBIT, churn_risk
from ledgerhouse.operators.joins import FactRows, totals
from ledgerhouse.operators.ranking import Ranking, with_ranks
from ledgerhouse.plans.dimensions import with_customer_name
from ledgerhouse.plans.facts import Facts

PROFILE_SCHEMA = {
    "customer_id": "string",
    "customer_name": "string",
    "customer_segment": "string",
    "city": "string",
    "region": "string",
    "credit_score": "int",
    "is_active": "boolean",
    "age_years": "bigint",
    "registration_date": "date",
    "days_since_registration": "bigint",
    "total_accounts": "bigint",
    "total_balance_uah": MONEY_TOTAL,
    "total_credit_limit": MONEY_TOTAL,
    "total_transactions": "bigint",
    "lifetime_spend_uah": CONVERTED_TOTAL,
    "last_transaction_date": "date",
    "days_since_last_txn": "bigint",
    "flagged_txn_count": "bigint",
    "total_fraud_alerts": "bigint",
    "confirmed_fraud_count": "bigint",
    "total_fraud_loss_uah": MONEY_TOTAL,
    "max_risk_score": "decimal(5,2)",
    "approved_loans": "bigint",
    "total_loan_amount_uah": MONEY_TOTAL,
    "churn_risk": "string",
}

RANKINGS = {
    "spend_rank": Ranking("lifetime_spend_uah"),
    "spend_rank_in_segment": Ranking("lifetime_spend_uah", within=["customer_segment"]),
}


def aggregate_accounts(accounts: DataFrame) -> DataFrame:
    """Aggregate accounts per customer. Balances are summed without currency conversion."""
    return summarize(
        accounts,
        ["customer_id"],
        total_accounts="count(*)",
        total_balance_uah=f"CAST(sum(current_balance) AS {MONEY_TOTAL})",
        total_credit_limit=f"CAST(sum(credit_limit) AS {MONEY_TOTAL})",
    )


def aggregate_transactions(transactions: FactRows) -> DataFrame:
    """Aggregate transactions per customer. Spend is the sum of all debits, including declined ones."""
    return totals(
        transactions,
        ["customer_id"],
        total_transactions="count(*)",
        lifetime_spend_uah=f"sum(amount_uah) FILTER (WHERE {DEBIT})",
        last_transaction_date="max(transaction_date)",
        flagged_txn_count="count_if(is_flagged)",
    )


def aggregate_fraud_events(fraud_events: FactRows) -> DataFrame:
    """Aggregate alerts and losses per customer, counting every version of an alert."""
    return totals(
        fraud_events,
        ["customer_id"],
        total_fraud_alerts="count(*)",
        confirmed_fraud_count="count_if(is_confirmed_fraud)",
        total_fraud_loss_uah="sum(loss_amount)",
        max_risk_score="max(risk_score)",
    )


def aggregate_loans(repayments: FactRows) -> DataFrame:
    """Aggregate approved loans per customer. A loan is counted once per repayment, so loans with none are excluded."""
    payment_counts = totals(
        repayments,
        ["customer_id", "loan_status", "approved_amount"],
        payments="count(*)",
    )
    return summarize(
        payment_counts,
        ["customer_id"],
        approved_loans="sum(if(loan_status = 'Approved', payments, 0))",
        total_loan_amount_uah="sum(if(loan_status = 'Approved', payments * approved_amount, NULL))",
    )


def with_rollups(customers: DataFrame, accounts: DataFrame, facts: Facts) -> DataFrame:
    """Left join account, transaction, fraud and loan aggregates to customers, filling missing measures with 0."""
    rollups = [
        aggregate_accounts(accounts),
        aggregate_transactions(facts.transactions),
        aggregate_fraud_events(facts.fraud_events),
        aggregate_loans(facts.repayments),
    ]
    joined_df = customers
    for rollup in rollups:
        joined_df = joined_df.join(rollup, "customer_id", "left")
    non_measure_columns = {*customers.columns, "last_transaction_date"}
    return fill_nulls_with_zero(
        joined_df,
        *(name for name in joined_df.columns if name not in non_measure_columns),
    )


def with_churn_risk(customers: DataFrame, as_of: date) -> DataFrame:
    """Add days since the last transaction and churn risk. Customers with no transactions are classified as active."""
    recency_df = derive(
        customers, days_since_last_txn=days_between("last_transaction_date", as_of)
    )
    return derive(recency_df, churn_risk=churn_risk("days_since_last_txn"))


def build_profiles(
    customers: DataFrame, accounts: DataFrame, facts: Facts, as_of: date
) -> DataFrame:
    """Build the mart without rank columns. Spark prunes joins to facts whose aggregates are not selected."""
    return conform_to_schema(
        with_churn_risk(
            with_rollups(with_customer_name(customers), accounts, facts), as_of
        ),
        PROFILE_SCHEMA,
    )


def in_order(mart: DataFrame) -> DataFrame:
    """Sort by spend rank. The ID tiebreaker avoids partition skew from the many customers with zero spend."""
    return mart.orderBy("spend_rank", "customer_id")


def build(
    customers: DataFrame, accounts: DataFrame, facts: Facts, as_of: date
) -> DataFrame:
    """Build one row per staged customer row, ranked by lifetime spend overall and within the segment."""
    return with_ranks(build_profiles(customers, accounts, facts, as_of), RANKINGS)
