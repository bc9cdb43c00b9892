"""Individual transformation steps of the warehouse models, each runnable as a standalone job.

Each job calls the same functions as the models and returns the step's inputs alongside its output,
so that a value in a mart can be traced back to its source.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.functions.columns import conform_to_schema
from ledgerhouse.operators.ranking import with_ranks
from ledgerhouse.operators.slicing import salted_join
from ledgerhouse.operators.upsert import ReplaceSpec, filter_after_latest_date, upsert
from ledgerhouse.plans import (
    cleaning,
    currency,
    customer_mart,
    dimensions,
    fraud_fact,
    loan_mart,
    repayment_fact,
    revenue_mart,
    transaction_fact,
)
from ledgerhouse.plans.facts import Facts
from ledgerhouse.plans.refresh import OPEN_EVENT_DAYS
from ledgerhouse.plans.staging import Staging
from ledgerhouse.settings import REPLAY_CUTOFF, REPORTING_DATE
from ledgerhouse.sources.raw import RawTables
from ledgerhouse.sources.table import MonthlyPartitioning, Table


def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the label columns of each transaction."""
    label_columns = cleaning.LABEL_COLUMNS["transactions"]
    raw_transactions = RawTables.read(spark, data_dir)["transactions"]
    return cleaning.standardize_text_columns(raw_transactions, *label_columns).select(
        "transaction_id", *label_columns
    )


def customer_age_tenure(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute each customer's age in calendar years and tenure in days."""
    customers = cleaning.with_age_and_tenure(
        RawTables.read(spark, data_dir)["customers"], as_of
    )
    return customers.select(
        "customer_id",
        "date_of_birth",
        "registration_date",
        "age_years",
        "days_since_registration",
    )


def customer_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each customer's display name."""
    customers = dimensions.with_customer_name(Staging.read(spark, data_dir).customers)
    return customers.select("customer_id", "first_name", "last_name", "customer_name")


def available_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's available balance."""
    accounts = cleaning.with_available_balance(
        RawTables.read(spark, data_dir)["accounts"]
    )
    return accounts.select(
        "account_id", "current_balance", "overdraft_limit", "available_balance"
    )


def transaction_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each transaction's date and time into a timestamp."""
    transactions = cleaning.with_timestamp(
        RawTables.read(spark, data_dir)["transactions"]
    )
    return transactions.select(
        "transaction_id",
        "transaction_date",
        "transaction_time",
        "transaction_timestamp",
    )


def transaction_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each signed amount into an absolute amount and a direction."""
    transactions = cleaning.with_direction(
        RawTables.read(spark, data_dir)["transactions"]
    )
    return transactions.select(
        "transaction_id", "amount", "amount_abs", "transaction_direction"
    )


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions dated on a Saturday or Sunday."""
    flagged = cleaning.with_review_flags(
        RawTables.read(spark, data_dir)["transactions"]
    )
    return flagged.select("transaction_id", "transaction_date", "is_weekend")


def high_value_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag high-value transactions, based on the amount in the original currency."""
    flagged = cleaning.with_review_flags(
        RawTables.read(spark, data_dir)["transactions"]
    )
    return flagged.select("transaction_id", "amount", "is_high_value")


def latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest exchange rate for each currency pair."""
    return currency.get_latest_rates(Staging.read(spark, data_dir).exchange_rates)


def join_txn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its currency's latest rate to UAH, if any."""
    staging = Staging.read(spark, data_dir)
    return staging.base_rates.attach(staging.transactions).select(
        "transaction_id", "currency", "rate"
    )


def fx_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each transaction's amount to UAH."""
    converted = Staging.read(spark, data_dir).valued_transactions
    return converted.select("transaction_id", "currency", "amount_abs", "amount_uah")


def join_txn_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its customer."""
    joined = salted_join(Staging.read(spark, data_dir).owned_activity, "transaction_id")
    return joined.select(
        "transaction_id",
        "account_id",
        "customer_id",
        "customer_name",
        "customer_segment",
        "customer_region",
    )


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the account's running balance after each transaction."""
    fact = transaction_fact.from_staging(Staging.read(spark, data_dir))
    return fact.select(
        "transaction_id",
        "account_id",
        "transaction_timestamp",
        "amount",
        "running_balance_uah",
    )


def txn_recency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each account's transactions, most recent first."""
    fact = transaction_fact.from_staging(Staging.read(spark, data_dir))
    return fact.select(
        "transaction_id", "account_id", "transaction_timestamp", "txn_recency_rank"
    )


def completed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed transactions that feed the monthly mart."""
    completed = salted_join(
        revenue_mart.completed(Staging.read(spark, data_dir).owned_transactions),
        "transaction_id",
    )
    return completed.select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        "transaction_direction",
        "amount_uah",
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the surrogate key (event id) for each alert."""
    alerts = fraud_fact.with_event_id(Staging.read(spark, data_dir).fraud_alerts)
    return alerts.select("alert_id", "transaction_id", "event_id")


def risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each alert's risk score to a risk level."""
    alerts = fraud_fact.with_risk_level(Staging.read(spark, data_dir).fraud_alerts)
    return alerts.select("alert_id", "risk_score", "risk_level")


def join_alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each alert to its transaction and customer."""
    alerts = _enrich_alerts(Staging.read(spark, data_dir))
    return alerts.select(
        "alert_id",
        "transaction_id",
        "customer_id",
        "customer_name",
        "transaction_date",
        "transaction_amount_uah",
    )


def days_to_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of days from transaction to alert."""
    alerts = _enrich_alerts(Staging.read(spark, data_dir))
    return fraud_fact.with_detection_delay(alerts).select(
        "alert_id", "transaction_date", "alert_date", "days_to_alert"
    )


def amount_vs_account_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each alerted amount with the average alerted amount for its account."""
    staging = Staging.read(spark, data_dir)
    fact = fraud_fact.build(
        staging.fraud_alerts, staging.owned_transactions, staging.owners
    )
    return fact.select(
        "alert_id", "account_id", "transaction_amount_uah", "amount_vs_account_avg"
    )


def join_repayment_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to its loan and borrower."""
    payments = salted_join(Staging.read(spark, data_dir).loan_payments, "repayment_id")
    return payments.select(
        "repayment_id",
        "application_id",
        "customer_id",
        "customer_name",
        "loan_type",
        "approved_amount",
        "loan_status",
    )


def days_early_or_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of days from due date to payment date."""
    payments = repayment_fact.with_delinquency(
        Staging.read(spark, data_dir).loan_repayments
    )
    return payments.select(
        "repayment_id", "scheduled_date", "payment_date", "days_early_or_late"
    )


def overdue_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each payment to a delinquency bucket."""
    payments = repayment_fact.with_delinquency(
        Staging.read(spark, data_dir).loan_repayments
    )
    return payments.select("repayment_id", "days_overdue", "overdue_bucket")


def cumulative_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total paid on the loan after each payment."""
    fact = _build_repayment_fact(Staging.read(spark, data_dir))
    return fact.select(
        "repayment_id",
        "application_id",
        "payment_date",
        "amount_paid",
        "cumulative_paid",
    )


def payment_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each loan's payments in chronological order."""
    fact = _build_repayment_fact(Staging.read(spark, data_dir))
    return fact.select(
        "repayment_id", "application_id", "payment_date", "payment_number"
    )


def agg_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accounts, balance and credit limit per customer."""
    return customer_mart.aggregate_accounts(Staging.read(spark, data_dir).accounts)


def agg_customer_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, spend and latest activity per customer."""
    return customer_mart.aggregate_transactions(
        Staging.read(spark, data_dir).owned_transactions
    )


def agg_customer_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts, losses and maximum risk score per customer."""
    return customer_mart.aggregate_fraud_events(
        Facts.from_staging(Staging.read(spark, data_dir)).fraud_events
    )


def agg_customer_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments on approved loans, and the associated loan amounts, per customer."""
    return customer_mart.aggregate_loans(Staging.read(spark, data_dir).loan_payments)


def join_customer_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every customer to the account, transaction, fraud and loan rollups."""
    staging = Staging.read(spark, data_dir)
    customer_ids = staging.customers.select("customer_id")
    joined = customer_mart.with_rollups(
        customer_ids, staging.accounts, Facts.from_staging(staging)
    )
    return conform_to_schema(
        joined, {name: customer_mart.PROFILE_SCHEMA[name] for name in joined.columns}
    )


def churn_risk(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Classify each customer's churn risk by days since their last transaction."""
    profiles = _build_customer_profiles(Staging.read(spark, data_dir, as_of))
    return profiles.select(
        "customer_id", "last_transaction_date", "days_since_last_txn", "churn_risk"
    )


def spend_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by lifetime spend."""
    spend = _build_customer_profiles(Staging.read(spark, data_dir)).select(
        "customer_id", "lifetime_spend_uah"
    )
    return with_ranks(spend, {"spend_rank": customer_mart.RANKINGS["spend_rank"]})


def spend_rank_in_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by lifetime spend within each segment."""
    spend = _build_customer_profiles(Staging.read(spark, data_dir)).select(
        "customer_id", "customer_segment", "lifetime_spend_uah"
    )
    return with_ranks(
        spend,
        {"spend_rank_in_segment": customer_mart.RANKINGS["spend_rank_in_segment"]},
    )


def sort_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort customers in mart order, highest spend first."""
    return customer_mart.in_order(spend_rank(spark, data_dir))


def agg_loan_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments, amounts, maximum days overdue and minimum balance per loan."""
    return loan_mart.aggregate_repayments(Staging.read(spark, data_dir).loan_payments)


def join_loan_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every application to its borrower and repayment totals."""
    staging = Staging.read(spark, data_dir)
    return loan_mart.with_rollups(staging.loans, staging.loan_payments).select(
        "application_id",
        "customer_name",
        "total_payments_made",
        "total_paid",
        "max_days_overdue",
        "last_payment_date",
    )


def npl_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each loan as performing, watchlist or non-performing."""
    positions = _build_loan_positions(Staging.read(spark, data_dir))
    return positions.select(
        "application_id", "loan_status", "max_days_overdue", "npl_status"
    )


def pct_repaid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of principal repaid on each loan."""
    positions = _build_loan_positions(Staging.read(spark, data_dir))
    return positions.select(
        "application_id", "approved_amount", "total_principal_paid", "pct_repaid"
    )


def outstanding_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's outstanding balance."""
    positions = _build_loan_positions(Staging.read(spark, data_dir))
    return positions.select(
        "application_id", "approved_amount", "current_outstanding_balance"
    )


def exposure_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank applications by outstanding balance."""
    balances = _build_loan_positions(Staging.read(spark, data_dir)).select(
        "application_id", "current_outstanding_balance"
    )
    return with_ranks(balances, {"exposure_rank": loan_mart.RANKINGS["exposure_rank"]})


def overdue_rank_in_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank applications by overdue payment count within each loan type."""
    overdue_counts = _build_loan_positions(Staging.read(spark, data_dir)).select(
        "application_id", "loan_type", "overdue_payments"
    )
    return with_ranks(
        overdue_counts,
        {"overdue_rank_in_type": loan_mart.RANKINGS["overdue_rank_in_type"]},
    )


def sort_loans_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort applications in mart order, largest exposure first."""
    return loan_mart.in_order(exposure_rank(spark, data_dir))


def agg_monthly_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed transactions, spend, inflow and active customers per month."""
    return revenue_mart.aggregate_monthly_transactions(
        Staging.read(spark, data_dir).owned_transactions
    )


def agg_monthly_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate interest income, loans serviced and overdue payments per month."""
    return revenue_mart.aggregate_monthly_interest(
        Staging.read(spark, data_dir).loan_payments
    )


def agg_monthly_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts and confirmed losses per month."""
    return revenue_mart.aggregate_monthly_fraud(
        Staging.read(spark, data_dir).fraud_alerts
    )


def join_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the transaction, interest and fraud series by month."""
    return _build_monthly_series(Staging.read(spark, data_dir))


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net revenue as interest income minus confirmed fraud losses."""
    months = revenue_mart.with_revenue(
        _build_monthly_series(Staging.read(spark, data_dir))
    )
    return months.select(
        "month", "interest_income_uah", "confirmed_fraud_losses_uah", "net_revenue_uah"
    )


def fraud_cost_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly confirmed fraud losses as a percentage of interest income."""
    months = revenue_mart.with_revenue(
        _build_monthly_series(Staging.read(spark, data_dir))
    )
    return months.select(
        "month",
        "interest_income_uah",
        "confirmed_fraud_losses_uah",
        "fraud_cost_pct_of_revenue",
    )


def spend_mom_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage change in spend from the previous row of the monthly mart."""
    months = revenue_mart.with_trends(
        _build_monthly_series(Staging.read(spark, data_dir))
    )
    return months.select("month", "total_spend_uah", "spend_mom_pct_change")


def rolling_3m_avg_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling average spend over the current and two preceding rows of the monthly mart."""
    months = revenue_mart.with_trends(
        _build_monthly_series(Staging.read(spark, data_dir))
    )
    return months.select("month", "total_spend_uah", "rolling_3m_avg_spend_uah")


def cumulative_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative interest income by month."""
    months = revenue_mart.with_trends(
        _build_monthly_series(Staging.read(spark, data_dir))
    )
    return months.select(
        "month", "interest_income_uah", "cumulative_interest_income_uah"
    )


def sort_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort months in mart order, ascending with nulls last."""
    months = revenue_mart.in_order(_build_monthly_series(Staging.read(spark, data_dir)))
    return months.select("month", "transaction_count", "total_fraud_alerts")


def table_sink(
    spark: SparkSession, data_dir: str, cutoff: date = REPLAY_CUTOFF
) -> DataFrame:
    """Write repayment totals per loan as of ``cutoff``, then overwrite them in full, as a mart refresh does."""
    staging = Staging.read(spark, data_dir)
    table = Table.temporary(spark)
    table.replace(
        loan_mart.aggregate_repayments(staging.received_through(cutoff).loan_payments)
    )
    return table.replace(loan_mart.aggregate_repayments(staging.loan_payments)).read()


def incremental_date_filter(
    spark: SparkSession, data_dir: str, cutoff: date = REPLAY_CUTOFF
) -> DataFrame:
    """Return the repayments that an incremental refresh would load into a table written as of ``cutoff``."""
    staging = Staging.read(spark, data_dir)
    table = Table.temporary(spark, MonthlyPartitioning("payment_date"))
    return filter_after_latest_date(
        staging.loan_repayments,
        table.replace(staging.received_through(cutoff).loan_repayments),
    )


def upsert_bounded(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = REPLAY_CUTOFF,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Write alerts as of ``cutoff``, then upsert newer ones, replacing only alerts within the open-event window."""
    staging = Staging.read(spark, data_dir)
    table = Table.temporary(spark, MonthlyPartitioning("alert_date"))
    table.replace(staging.received_through(cutoff).fraud_alerts)
    replace_spec = ReplaceSpec(
        "alert_id", only_from=as_of - timedelta(days=OPEN_EVENT_DAYS)
    )
    return upsert(
        table, filter_after_latest_date(staging.fraud_alerts, table), replace_spec
    ).read()


def _enrich_alerts(staging: Staging) -> DataFrame:
    return fraud_fact.with_context(
        staging.fraud_alerts, staging.owned_transactions, staging.owners
    )


def _build_repayment_fact(staging: Staging) -> DataFrame:
    return repayment_fact.build(staging.loan_repayments, staging.loans)


def _build_customer_profiles(staging: Staging) -> DataFrame:
    return customer_mart.build_profiles(
        staging.customers, staging.accounts, Facts.from_staging(staging), staging.as_of
    )


def _build_loan_positions(staging: Staging) -> DataFrame:
    return loan_mart.build_positions(staging.loans, staging.loan_payments)


def _build_monthly_series(staging: Staging) -> DataFrame:
    return revenue_mart.align_monthly_series(
        staging.owned_transactions, staging.loan_payments, staging.fraud_alerts
    )
