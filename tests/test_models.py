"""Test fact tables and marts on a dataset small enough to verify by hand."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from ledgerhouse.plans import queries, steps
from ledgerhouse.plans.staging import Staging
from ledgerhouse.plans.warehouse import (
    CUSTOMER_MART,
    FRAUD_EVENTS,
    LOAN_MART,
    REPAYMENTS,
    REVENUE_MART,
    TRANSACTIONS,
    Warehouse,
)
from tests.banks import make_raw_tables, records
from tests.comparing import to_row_multiset

AS_OF = date(2025, 1, 1)

# All customers and amounts are synthetic.
SOURCE_DATA = {
    "customers": records(
        "customer_id first_name last_name customer_segment date_of_birth credit_score",
        ("C1", "ana", "BELL", "GOLD", "2000-12-31", "700"),
        ("C2", "Cy", None, "gold", None, "n/a"),
    ),
    "accounts": records(
        "account_id customer_id account_type currency current_balance overdraft_limit",
        ("A1", "C1", "CURRENT", "UAH", 100, 50),
        ("A2", "C1", "current", "USD", 10, 50),
        ("A3", "C2", "CURRENT", "UAH", 5, None),
    ),
    "exchange_rates": records(
        "rate_id rate_date currency_from currency_to rate",
        ("X1", "2024-01-01", "USD", "UAH", 38),
        ("X2", "2024-08-01", "usd", "uah", 41),
        ("X3", "2024-08-01", "USD", "UAH", 40),
        ("X4", "2024-08-01", "GBP", "USD", 2),
    ),
    "transactions": records(
        "transaction_id account_id transaction_date transaction_time amount currency status",
        ("T1", "A1", "2024-01-05", "noon", 1000, "UAH", "COMPLETED"),
        ("T2", "A1", "2024-01-06", "10:00:00", -10, "USD", "COMPLETED"),
        ("T3", "A1", "2024-04-06", "10:00:00", -100, "GBP", "COMPLETED"),
        ("T4", "A1", "2024-04-06", "10:00:00", -7, "UAH", "DECLINED"),
    ),
    "fraud_alerts": records(
        "alert_id transaction_id account_id alert_date risk_score is_confirmed_fraud loss_amount",
        ("F1", "T2", "A3", "2024-01-08", 80, True, 3),
        ("F2", "T3", "A3", "2024-02-01", None, False, 9),
    ),
    "loan_applications": records(
        "application_id customer_id loan_type approved_amount status",
        ("L1", "C1", "HOME", 2000, "APPROVED"),
        ("L2", "C2", "HOME", 5000, "APPROVED"),
        ("L3", "C2", "HOME", 0, "REJECTED"),
    ),
    "loan_repayments": records(
        "repayment_id application_id payment_date amount_paid"
        " principal_paid interest_paid outstanding_balance days_overdue",
        ("R1", "L1", "2024-01-10", 108, 100, 8, 1900, 31),
        ("R2", "L1", "2024-02-10", 107, 101, 6, 1950, 0),
    ),
}


@pytest.fixture(scope="module")
def warehouse(spark):
    warehouse = Warehouse.temporary(spark)
    warehouse.run(make_raw_tables(spark, **SOURCE_DATA), AS_OF)
    return warehouse


def test_overdraft_requires_exact_match_on_raw_account_type(spark):
    accounts_df = Staging(make_raw_tables(spark, **SOURCE_DATA)).accounts
    assert to_row_multiset(
        accounts_df, "account_type", "currency", "available_balance"
    ) == Counter(
        [("Current", "Uah", 150), ("Current", "Usd", 10), ("Current", "Uah", None)]
    )


def test_staging_exposes_views_for_staged_rows_and_unparseable_values(spark):
    staging = Staging(make_raw_tables(spark, **SOURCE_DATA), AS_OF)
    staging.expose("customers")
    staging.expose("transactions")
    assert to_row_multiset(
        spark.table("stg_customers"), "credit_score", "age_years"
    ) == Counter([(700, 25), (None, None)])
    assert to_row_multiset(spark.table("unreadable_credit_scores")) == {
        ("credit_score", "n/a", 1): 1
    }
    assert to_row_multiset(spark.table("unreadable_transaction_times")) == {
        ("transaction_time", "noon", 1): 1
    }


def test_transactions_use_latest_rate_and_sort_null_timestamps_last(warehouse):
    actual = to_row_multiset(
        warehouse.read(TRANSACTIONS),
        "transaction_id",
        "amount_uah",
        "running_balance_uah",
        "txn_recency_rank",
    )
    assert actual == Counter(
        [
            ("T2", 400, -10, 3),
            ("T3", 100, -110, 2),
            ("T4", 7, -117, 1),
            ("T1", 1000, 883, 4),
        ]
    )


def test_fraud_events_resolve_customer_from_alert_account(warehouse):
    actual = to_row_multiset(
        warehouse.read(FRAUD_EVENTS),
        "customer_id",
        "risk_level",
        "days_to_alert",
        "amount_vs_account_avg",
    )
    assert actual == Counter([("C2", "High", 2, 150.0), ("C2", "Minimal", -65, -150.0)])


def test_repayments_accumulate_in_date_order(warehouse):
    actual = to_row_multiset(
        warehouse.read(REPAYMENTS),
        "customer_name",
        "overdue_bucket",
        "cumulative_paid",
        "payment_number",
    )
    assert actual == Counter(
        [("Ana Bell", "Moderately Late", 108, 1), ("Ana Bell", "On Time", 215, 2)]
    )


def test_customer_mart_includes_declined_spend_and_counts_loans_per_repayment(
    warehouse,
):
    mart_df = warehouse.read(CUSTOMER_MART)
    actual = to_row_multiset(
        mart_df,
        "customer_name",
        "total_balance_uah",
        "lifetime_spend_uah",
        "churn_risk",
        "spend_rank_in_segment",
    )
    assert actual == Counter(
        [("Ana Bell", 110, 507, "High", 1), (None, 5, 0, "Active", 2)]
    )
    actual = to_row_multiset(
        mart_df, "total_fraud_loss_uah", "approved_loans", "total_loan_amount_uah"
    )
    assert actual == Counter([(0, 2, 4000), (12, 0, 0)])


def test_loan_mart_uses_min_balance_and_max_days_overdue(warehouse):
    actual = to_row_multiset(
        warehouse.read(LOAN_MART),
        "current_outstanding_balance",
        "npl_status",
        "pct_repaid",
        "exposure_rank",
    )
    assert actual == Counter(
        [
            (5000, "Performing", 0.0, 1),
            (1900, "Watchlist", 10.1, 2),
            (0, "Not Applicable", None, 3),
        ]
    )


def test_revenue_mart_splits_month_without_transactions_into_separate_rows(warehouse):
    columns = (
        "net_revenue_uah",
        "fraud_cost_pct_of_revenue",
        "spend_mom_pct_change",
        "cumulative_interest_income_uah",
    )
    assert to_row_multiset(warehouse.read(REVENUE_MART), "month", *columns) == Counter(
        [
            (date(2024, 1, 1), Decimal(5), 37.5, None, 8),
            (date(2024, 2, 1), Decimal(6), 0.0, -100.0, 14),
            (date(2024, 2, 1), Decimal(0), None, None, 14),
            (date(2024, 4, 1), Decimal(0), None, None, 14),
        ]
    )


@pytest.mark.parametrize("bank", ["awkward"])
@pytest.mark.parametrize(
    ("job", "column"),
    [
        (queries.mart_customer_360, "spend_rank"),
        (queries.mart_loan_portfolio, "exposure_rank"),
        (queries.mart_monthly_revenue, "month"),
        (steps.sort_customers_by_spend, "spend_rank"),
        (steps.sort_loans_by_exposure, "exposure_rank"),
        (steps.sort_months, "month"),
    ],
)
def test_mart_output_is_sorted(job, column, bank, result):
    actual = result[column].to_pylist()
    assert actual == sorted(actual, key=lambda value: (value is None, value or 0))
