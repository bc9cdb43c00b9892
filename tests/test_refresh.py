"""Tests for the rows that each incremental refresh strategy retains, replaces and skips."""

from collections import Counter
from datetime import date

import pytest

from ledgerhouse.plans import refresh, transaction_fact
from ledgerhouse.plans.staging import Staging
from ledgerhouse.plans.warehouse import (
    FRAUD_EVENTS,
    REPAYMENTS,
    TRANSACTIONS,
    Warehouse,
)
from ledgerhouse.sources.table import Table
from tests.banks import make_raw_tables, records
from tests.comparing import to_row_multiset

FIRST = date(2024, 11, 30)
SECOND = date(2024, 12, 5)

SOURCE_DATA = {
    "transactions": [
        {"account_id": "A1", "transaction_time": "10:00:00", **row}
        for row in records(
            "transaction_id transaction_date amount received_date",
            ("resent", "2024-10-01", 1, FIRST),
            ("kept", "2024-11-30", 10, FIRST),
            ("late", "2024-11-23", 100, SECOND),
            ("same day", "2024-11-30", 1000, SECOND),
            ("resent", "2024-12-01", 10000, SECOND),
            ("undated", None, 100000, SECOND),
        )
    ],
    "fraud_alerts": records(
        "alert_id alert_date received_date",
        ("closed", "2024-10-02", FIRST),
        ("open", "2024-10-03", FIRST),
        ("closed", "2024-12-01", SECOND),
        ("open", "2024-12-01", SECOND),
    ),
    "loan_repayments": records(
        "repayment_id application_id payment_date amount_paid received_date",
        ("R1", "L1", "2024-11-01", 5, FIRST),
        ("R2", "L2", "2024-11-01", 6, FIRST),
        ("R3", "L1", "2024-12-01", 7, SECOND),
    ),
}

POSTING_COLUMNS = "transaction_id", "running_balance_uah", "txn_recency_rank"


@pytest.fixture
def staging(spark):
    return Staging(make_raw_tables(spark, **SOURCE_DATA), date(2025, 1, 1))


@pytest.fixture
def refreshed(spark, staging, monkeypatch):
    """Load the first batch, fail a refresh before it publishes, then retry and rerun it to check idempotency."""

    def fail_publish(*args, **kwargs):
        raise ConnectionError

    def run_refresh(table_name, update, **options):
        table = Warehouse.temporary(spark).table(table_name)
        initial_rows = to_row_multiset(
            update(table, staging.received_through(FIRST), **options).read()
        )
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(Table, "publish", fail_publish)
            update(table, staging, **options)
        assert to_row_multiset(table.read()) == initial_rows
        assert to_row_multiset(
            update(table, staging, **options).read()
        ) == to_row_multiset(update(table, staging, **options).read())
        return table.read()

    return run_refresh


def test_refresh_drops_late_rows_but_counts_them_in_new_balances(refreshed):
    stored_df = refreshed(TRANSACTIONS, refresh.refresh_transactions)
    assert to_row_multiset(stored_df, *POSTING_COLUMNS) == Counter(
        [("kept", 11, 1), ("resent", 11111, 1)]
    )


def test_refresh_rebuilds_days_strictly_inside_lookback_window(refreshed):
    stored_df = refreshed(TRANSACTIONS, refresh.refresh_transactions, lookback_days=7)
    assert to_row_multiset(stored_df, *POSTING_COLUMNS) == Counter(
        [("kept", 111, 3), ("same day", 1111, 2), ("resent", 11111, 1)]
    )


def test_restatement_matches_full_rebuild(refreshed, staging):
    stored_df = refreshed(TRANSACTIONS, refresh.restate_transactions)
    assert to_row_multiset(stored_df) == to_row_multiset(
        transaction_fact.from_staging(staging)
    )


def test_fraud_events_are_replaced_within_90_days_and_duplicated_after(
    refreshed, staging
):
    stored_df = refreshed(
        FRAUD_EVENTS,
        refresh.refresh_fraud_events,
        stored_transactions=transaction_fact.from_staging(staging),
    )
    assert to_row_multiset(stored_df, "alert_id") == {("closed",): 2, ("open",): 1}


def test_payment_numbers_restart_on_refresh(refreshed):
    stored_df = refreshed(REPAYMENTS, refresh.refresh_repayments)
    actual = to_row_multiset(
        stored_df, "repayment_id", "payment_number", "cumulative_paid"
    )
    assert actual == Counter([("R1", 1, 5), ("R2", 1, 6), ("R3", 1, 7)])


def test_payment_numbers_continue_when_restated(refreshed):
    stored_df = refreshed(REPAYMENTS, refresh.restate_repayments, mark=True)
    actual = to_row_multiset(stored_df, "payment_number", "cumulative_paid", "restated")
    assert actual == Counter([(1, 5, True), (1, 6, False), (2, 12, True)])


@pytest.mark.parametrize(
    ("lookback_days", "expected"),
    [
        (0, [("old", 1, 1), ("dated", 100, 1)]),
        (7, [("dated", 100, 1), ("old", 101, 3), ("undated", 111, 2)]),
    ],
)
def test_table_with_all_null_dates_is_retained_unless_lookback_is_set(
    spark, lookback_days, expected
):
    rows = records(
        "transaction_id transaction_date transaction_time amount received_date",
        ("old", None, None, 1, FIRST),
        ("undated", None, None, 10, SECOND),
        ("dated", "2024-12-01", "10:00:00", 100, SECOND),
    )
    staging = Staging(make_raw_tables(spark, transactions=rows))
    table = Warehouse.temporary(spark).table(TRANSACTIONS)
    refresh.refresh_transactions(table, staging.received_through(FIRST))
    assert to_row_multiset(
        refresh.refresh_transactions(table, staging, lookback_days).read(),
        *POSTING_COLUMNS
    ) == Counter(expected)


@pytest.mark.parametrize(
    "update", [refresh.refresh_transactions, refresh.restate_transactions]
)
def test_daily_load_writes_only_affected_accounts_and_preserves_existing_files(
    spark, banks, update
):
    staging = Staging.read(spark, banks["small"])
    table = Warehouse.temporary(spark).table(TRANSACTIONS)
    before = update(table, staging.received_through(date(2024, 12, 1))).current()
    after = update(table, staging.received_through(date(2024, 12, 2))).current()
    assert before.folders.items() < after.folders.items()
    written_df = table.read(after.within(after.folders.keys() - before.folders.keys()))
    batch_df = staging.raw["transactions"].where("received_date = DATE '2024-12-02'")
    assert set(to_row_multiset(written_df, "account_id")) <= set(
        to_row_multiset(batch_df, "account_id")
    )


def test_restatement_after_refresh_restores_row_moved_to_another_account(spark):
    rows = records(
        "transaction_id account_id transaction_date amount received_date",
        ("moved", "A1", "2024-11-01", 1, FIRST),
        ("idle", "A3", "2024-10-01", 5, FIRST),
        ("moved", "A2", "2024-12-01", 2, SECOND),
    )
    staging = Staging(make_raw_tables(spark, transactions=rows))
    table = Warehouse.temporary(spark).table(TRANSACTIONS)
    initial_snapshot = refresh.refresh_transactions(
        table, staging.received_through(FIRST)
    ).current()
    refresh.refresh_transactions(table, staging)
    assert to_row_multiset(
        refresh.restate_transactions(table, staging).read()
    ) == to_row_multiset(transaction_fact.from_staging(staging))
    assert (
        initial_snapshot.folders.items()
        < refresh.refresh_transactions(table, staging).current().folders.items()
    )
