"""Report entry points. Each reads a directory of raw tables or a stored warehouse and returns a DataFrame."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.plans import cleaning, transaction_fact
from ledgerhouse.plans.books import open_tables
from ledgerhouse.plans.queries import fact_transactions_incremental
from ledgerhouse.plans.staging import Staging
from ledgerhouse.reports import (
    cash_flows,
    customers,
    finance,
    fraud,
    lending,
    networks,
    quality,
    sketches,
)
from ledgerhouse.settings import REPLAY_CUTOFF, REPORTING_DATE
from ledgerhouse.sources.raw import read_loss_events
from ledgerhouse.sources.schemas import RECEIVED_DATE
from ledgerhouse.sources.table import Table


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and conflicting keys in each of the seven input tables."""
    return quality.key_audit(_open_staging(spark, data_dir).raw)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned foreign keys and currencies that fall back to an exchange rate of 1."""
    return quality.orphan_references(_open_staging(spark, data_dir).raw)


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the raw spellings that map to each transaction label."""
    raw = _open_staging(spark, data_dir).raw
    return quality.label_spellings(
        raw["transactions"], cleaning.LABEL_COLUMNS["transactions"]
    )


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unparseable credit scores and transaction times that staging sets to null."""
    raw = _open_staging(spark, data_dir).raw
    return cleaning.unreadable_credit_scores(raw["customers"]).union(
        cleaning.unreadable_times(raw["transactions"])
    )


def late_rows_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the late-arriving rows that a daily high-watermark load would silently skip for each fact table."""
    return quality.late_rows_missed(_open_staging(spark, data_dir).raw)


def incremental_drift(
    spark: SparkSession, data_dir: str, cutoff: date = REPLAY_CUTOFF
) -> DataFrame:
    """Compare the incrementally refreshed transaction fact with a full rebuild, by month."""
    staging = _open_staging(spark, data_dir)
    rebuilt = transaction_fact.from_staging(staging)
    return quality.incremental_drift(
        fact_transactions_incremental(spark, data_dir, cutoff), rebuilt
    )


def repayment_ledger_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repayments that are inconsistent internally or with the previous payment."""
    return quality.repayment_ledger_check(
        _open_staging(spark, data_dir).loan_repayments
    )


def fx_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value foreign-currency transactions at the transaction-date rate and at the latest rate."""
    staging = _open_staging(spark, data_dir)
    return finance.fx_revaluation(staging.valued_transactions, staging.exchange_rates)


def customer_net_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's deposits minus debt in UAH."""
    tables = open_tables(spark, data_dir)
    staging = tables.staging
    loans = tables.loan_positions()
    return finance.customer_net_position(
        staging.customers, staging.accounts, staging.base_rates, loans
    )


def monthly_revenue_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue with month-over-month and year-over-year changes and year-to-date totals."""
    return finance.monthly_revenue_calendar(
        open_tables(spark, data_dir).monthly_revenue()
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total spend between the customer and monthly marts, breaking down the difference by cause."""
    tables = open_tables(spark, data_dir)
    return finance.mart_reconciliation(tables.transactions(), tables.staging.customers)


def account_monthly_statement(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute opening, closing and average balances and cash flows per account and month."""
    return finance.account_monthly_statement(
        _open_staging(spark, data_dir).valued_transactions, as_of
    )


def top_spenders_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten spenders in each segment."""
    tables = open_tables(spark, data_dir)
    return customers.top_spenders_by_segment(
        tables.transactions(), tables.staging.customers
    )


def churn_risk_by_segment(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Summarise customers and balances at risk of churn per segment and region."""
    tables = open_tables(spark, data_dir)
    staging = tables.staging
    activity = tables.transactions(valued=False)
    return customers.churn_risk_by_segment(
        activity, staging.accounts, staging.customers, as_of
    )


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and customer counts by every combination of month, segment, category and channel."""
    return customers.spend_cube(open_tables(spark, data_dir).transactions())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention per registration cohort, based on transaction activity."""
    staging = _open_staging(spark, data_dir)
    return customers.cohort_retention(
        staging.transactions, staging.accounts, staging.customers
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each customer with spend."""
    return customers.rfm_scores(open_tables(spark, data_dir).transactions(), as_of)


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect subscriptions and standing orders."""
    return customers.recurring_payments(_open_staging(spark, data_dir).transactions)


def top_fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by fraud losses."""
    return fraud.top_fraud_exposure(open_tables(spark, data_dir).fraud_events())


def alert_rule_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate, losses and detection delay per alert rule and risk level."""
    return fraud.alert_rule_performance(open_tables(spark, data_dir).fraud_events())


def flagged_without_alert(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report the backlog of flagged transactions with no matching alert."""
    staging = _open_staging(spark, data_dir)
    return fraud.flagged_without_alert(
        staging.valued_transactions, staging.fraud_alerts, as_of
    )


def alert_account_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each alerted account's spend in the 30 days before the alert."""
    staging = _open_staging(spark, data_dir)
    return fraud.alert_account_baseline(
        staging.fraud_alerts, staging.valued_transactions
    )


def rapid_repeat_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of equal debits on the same account within minutes."""
    return fraud.rapid_repeat_transactions(_open_staging(spark, data_dir).transactions)


def location_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cards used in person in two different cities within an hour."""
    return fraud.location_jumps(_open_staging(spark, data_dir).transactions)


def account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each debit with its account's debit activity over the trailing hour, day and 30 days."""
    return fraud.account_velocity(_open_staging(spark, data_dir).valued_transactions)


def dormant_account_reactivations(
    spark: SparkSession, data_dir: str, idle_days: int = 180
) -> DataFrame:
    """Return the reactivation dates of dormant accounts and the associated outflows."""
    return fraud.dormant_account_reactivations(
        _open_staging(spark, data_dir).valued_transactions, idle_days
    )


def investigation_backlog(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count opened, resolved and pending alerts per rule and month."""
    alerts = cleaning.clean_fraud_alerts(
        _open_staging(spark, data_dir).raw["fraud_alerts"], keep=[RECEIVED_DATE]
    )
    return fraud.investigation_backlog(alerts, as_of)


def loan_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise repayment performance per loan type."""
    return lending.loan_type_performance(open_tables(spark, data_dir).loan_positions())


def credit_exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up credit exposure and its concentration by city, region and grand total."""
    return lending.credit_exposure_rollup(open_tables(spark, data_dir).loan_positions())


def loan_approval_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise approvals and rejections per loan type and credit score band."""
    staging = _open_staging(spark, data_dir)
    return lending.loan_approval_rates(staging.loan_applications, staging.customers)


def loan_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition rates between overdue buckets across consecutive instalments."""
    staging = _open_staging(spark, data_dir)
    return lending.loan_roll_rates(staging.loan_repayments, staging.loan_applications)


def loan_vintage_curves(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute the cumulative non-performing rate of each monthly loan vintage."""
    staging = _open_staging(spark, data_dir)
    return lending.loan_vintage_curves(
        staging.loan_applications, staging.loan_repayments, as_of
    )


def loan_book_movements(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute disbursements, repayments, write-offs and closing balances per loan type and month."""
    staging = _open_staging(spark, data_dir)
    losses = read_loss_events(spark, data_dir)
    return lending.loan_book_movements(
        staging.loan_applications, staging.loan_repayments, losses, as_of
    )


def loan_amortization_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each approved loan's monthly instalment schedule, exact to the cent."""
    return cash_flows.build_amortization_schedule(
        _open_staging(spark, data_dir).loan_applications
    )


def loan_arrears(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute each loan's arrears against its schedule, including loans whose payments have stopped."""
    staging = _open_staging(spark, data_dir)
    return cash_flows.compute_arrears(
        staging.loan_applications, staging.loan_repayments, as_of
    )


def loan_realized_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's annualised yield from its actual payments."""
    staging = _open_staging(spark, data_dir)
    return cash_flows.compute_realized_yield(
        staging.loan_applications, staging.loan_repayments
    )


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers by shared phones and emails to find households, duplicate profiles and fraud rings."""
    return networks.linked_customers(_open_staging(spark, data_dir).raw["customers"])


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score merchants and accounts by graph proximity to confirmed fraud."""
    staging = _open_staging(spark, data_dir)
    return networks.fraud_risk_propagation(staging.transactions, staging.fraud_alerts)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and 30-day active customers from stored daily sketches."""
    staging = _open_staging(spark, data_dir)
    sketch_table = Table.temporary(spark).replace(
        sketches.build_daily_customer_sketches(staging.transactions, staging.accounts)
    )
    return sketches.active_customers(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of debit amounts per category and channel."""
    return sketches.amount_quantiles(_open_staging(spark, data_dir).valued_transactions)


def approx_spend_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's percentile rank by lifetime spend."""
    tables = open_tables(spark, data_dir)
    return sketches.spend_percentile(tables.transactions(), tables.staging.customers)


def approx_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which merchants account for at least 1% of each month's purchases."""
    return sketches.top_merchants(_open_staging(spark, data_dir).transactions)


def _open_staging(spark: SparkSession, data_dir: str) -> Staging:
    return open_tables(spark, data_dir).staging
