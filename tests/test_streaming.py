"""Tests for streaming jobs across restarts, with out-of-order data and a crash between write and checkpoint commit."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerhouse.plans.staging import Staging
from ledgerhouse.sources.schemas import get_raw_schema
from ledgerhouse.sources.table import Table
from ledgerhouse.streaming import alerts, ingest, loans, transactions
from ledgerhouse.streaming.live_table import watch_deliveries
from tests.banks import make_arrow_table, make_raw_tables, records
from tests.comparing import to_row_multiset


def simulate_crash_after_write(live_table):
    def store_then_fail(*args, **progress):
        live_table.store(*args, **progress)
        raise ConnectionError("crashed")

    with pytest.raises(StreamingQueryException, match="crashed"):
        replace(live_table, store=store_then_fail).catch_up()


@pytest.fixture
def replay(spark, tmp_path):
    """Run a job over two deliveries per feed, crashing after the first write so that Spark replays that batch."""

    def run(job, **deliveries):
        def write_delivery_and_build_job(index):
            for feed, batches in deliveries.items():
                (tmp_path / feed).mkdir(exist_ok=True)
                pq.write_table(
                    make_arrow_table(get_raw_schema(feed), batches[index]),
                    tmp_path / feed / f"{index}.parquet",
                )
            return job(
                *(
                    watch_deliveries(spark, str(tmp_path / feed), feed)
                    for feed in deliveries
                ),
                str(tmp_path / "table"),
            )

        simulate_crash_after_write(write_delivery_and_build_job(0))
        return write_delivery_and_build_job(1).catch_up()

    return run


def test_csv_ingest_loads_or_quarantines_each_line_exactly_once(spark, tmp_path):
    table = Table.temporary(spark)
    quarantine = Table.temporary(spark)
    job = partial(ingest.csv_ingest, str(tmp_path), "exchange_rates", table, quarantine)
    # The malformed lines are synthetic test data.
    (tmp_path / "1.csv").write_text("header\nX1,,,,1\nX1,,,,1\ncut off\n")
    simulate_crash_after_write(job())
    (tmp_path / "2.csv").write_text('"header"\r\n"X2,,,,x"\r\n\r\n"X3,,,,3"')
    assert to_row_multiset(job().catch_up(), "rate_id", "rate") == {
        ("X1", 1): 2,
        ("X3", 3): 1,
    }
    assert to_row_multiset(quarantine.read(), "line_no", "reason") == Counter(
        [(4, "field_count"), (2, "value")]
    )


def test_deduplication_drops_duplicates_and_keeps_corrections(replay):
    make_rows = partial(records, "transaction_id transaction_date city received_date")
    first_batch = make_rows(
        ("T1", "2020-01-01", "a", "2020-01-01"),
        ("T1", "2020-01-01", "a", "2020-01-02"),
        (None, None, None, "2020-01-01"),
    )
    second_batch = make_rows(
        ("T1", "2020-01-01", "a", "2024-12-01"),
        ("T1", "2020-01-01", "A", "2024-12-01"),
        (None, None, None, "2024-12-01"),
    )
    result_df = replay(
        ingest.unique_transactions, transactions=[first_batch, second_batch]
    )
    assert to_row_multiset(result_df, "transaction_id", "city") == Counter(
        [("T1", "a"), ("T1", "A"), (None, None)]
    )


def test_review_queue_contains_flagged_and_large_transactions(spark, replay):
    rates = records("currency_from currency_to rate", ("USD", "UAH", 40))
    staging = Staging(
        make_raw_tables(
            spark,
            accounts=records("account_id customer_id", ("A1", "C1")),
            exchange_rates=rates,
        )
    )
    make_rows = partial(records, "account_id amount currency is_flagged")
    deliveries = [
        make_rows(("A1", -2, "usd", True), ("A1", 1000, "USD", False)),
        make_rows(("A9", 1001, "GBP", None)),
    ]
    result_df = replay(
        partial(
            transactions.review_queue,
            owners=staging.owners,
            rates_to_base=staging.base_rates,
        ),
        transactions=deliveries,
    )
    assert to_row_multiset(result_df, "customer_id", "amount_uah") == Counter(
        [("C1", 80), (None, 1001)]
    )


def test_balances_include_late_arriving_rows(replay):
    make_rows = partial(
        records, "transaction_id account_id transaction_date transaction_time amount"
    )
    first_batch = make_rows(
        ("T2", "A1", "2024-05-02", "10:00:00", 10),
        ("T3", "A2", None, None, None),
        ("T4", None, None, None, 1),
    )
    second_batch = make_rows(
        ("T9", "A1", "2024-05-01", "10:00:00", -3),
        (None, "A1", "2024-05-02", "10:00:00", None),
    )
    result_df = replay(
        transactions.account_balances, transactions=[first_batch, second_batch]
    )
    assert to_row_multiset(result_df) == Counter(
        [("A1", 3, 7, datetime(2024, 5, 2, 10), "T2"), ("A2", 1, None, None, None)]
    )


def test_daily_totals_exclude_rows_more_than_a_week_late(spark, replay):
    row = {
        "transaction_date": "2024-05-01",
        "channel": "pos",
        "status": "COMPLETED",
        "amount": -5,
    }
    deliveries = [
        [row | {"received_date": "2024-05-09"}],
        [row | {"received_date": "2024-05-08"}],
    ]
    job = partial(
        transactions.daily_channel_totals,
        rates_to_base=Staging(make_raw_tables(spark)).base_rates,
    )
    assert to_row_multiset(replay(job, transactions=deliveries)) == {
        (date(2024, 5, 1), "Pos", 1, 0, 5, 0, 1): 1
    }


def test_late_row_merges_two_sessions_across_months(replay):
    make_rows = partial(records, "account_id transaction_date transaction_time")
    first_batch = make_rows(
        ("A1", "2024-01-05", "10:00:00"),
        ("A1", "2024-04-30", "23:40:00"),
        ("A1", "2024-05-01", "00:40:00"),
    )
    second_batch = make_rows(
        ("A1", "2024-05-01", "00:10:00"), ("A1", "2024-05-01", "01:10:01")
    )
    result_df = replay(
        transactions.account_sessions, transactions=[first_batch, second_batch]
    )
    assert to_row_multiset(result_df, "started_at", "transaction_count") == Counter(
        [
            (datetime(2024, 1, 5, 10), 1),
            (datetime(2024, 4, 30, 23, 40), 3),
            (datetime(2024, 5, 1, 1, 10, 1), 1),
        ]
    )


def test_older_alert_version_does_not_overwrite_newer_version(replay):
    make_rows = partial(records, "alert_id received_date risk_score")
    deliveries = [
        make_rows(("F1", "2024-06-01", 10), ("F2", "2024-01-01", 30)),
        make_rows(("F1", "2024-01-01", 90), ("F2", "2024-06-01", 60)),
    ]
    risk_levels = to_row_multiset(
        replay(alerts.current_alerts, fraud_alerts=deliveries), "risk_level"
    )
    assert risk_levels == Counter([("Minimal",), ("Medium",)])


def test_alerts_match_transactions_regardless_of_arrival_order(replay):
    make_alerts = partial(records, "transaction_id alert_date")
    make_transactions = partial(records, "transaction_id transaction_date")
    fraud_alerts = [
        make_alerts(("T1", "2024-05-08"), ("T1", "2024-05-09"), ("T0", "2020-01-02")),
        make_alerts(("T2", "2024-05-01"), ("T2", "2024-04-30")),
    ]
    deliveries = [
        make_transactions(("T2", "2024-05-01"), (None, None)),
        make_transactions(("T1", "2024-05-01"), ("T0", "2020-01-01")),
    ]
    matches_df = replay(
        alerts.alert_matches, fraud_alerts=fraud_alerts, transactions=deliveries
    )
    assert to_row_multiset(matches_df, "transaction_id", "days_to_alert") == Counter(
        [("T0", 1), ("T1", 7), ("T2", 0)]
    )


def test_alert_matching_uses_no_state_store_and_prunes_month_partitions(
    spark, tmp_path
):
    def write_and_match(transaction_id, day):
        streams = []
        for feed, date_column in (
            ("fraud_alerts", "alert_date"),
            ("transactions", "transaction_date"),
        ):
            rows = records(f"transaction_id {date_column}", (transaction_id, day))
            pq.write_to_dataset(
                make_arrow_table(get_raw_schema(feed), rows), tmp_path / feed
            )
            streams.append(watch_deliveries(spark, str(tmp_path / feed), feed))
        matches = alerts.alert_matches(*streams, str(tmp_path / "table"))
        query = matches.start(availableNow=True)
        query.awaitTermination()
        assert query.lastProgress.stateOperators == []
        return matches.table.read()

    write_and_match("T0", "2020-01-01")
    # Corrupt the old month's files so that the stream fails if it reads that partition again.
    for file in (tmp_path / "table").glob("seen_*/data/*/*/*.parquet"):
        file.write_bytes(b"unreadable")
    assert to_row_multiset(
        write_and_match("T1", "2024-05-01"), "transaction_id"
    ) == Counter([("T0",), ("T1",)])


def test_late_row_rewrites_only_the_affected_session(spark, replay, tmp_path):
    make_rows = partial(records, "account_id transaction_date transaction_time")
    history = make_rows(
        *(
            (account, day, "10:00:00")
            for account in ("A1", "A2")
            for day in ("2023-01-05", "2024-05-01")
        )
    )
    result_df = replay(
        transactions.account_sessions,
        transactions=[history, make_rows(("A1", "2023-01-05", "10:20:00"))],
    )
    assert to_row_multiset(result_df, "account_id", "transaction_count") == {
        ("A1", 2): 1,
        ("A1", 1): 1,
        ("A2", 1): 2,
    }
    table = Table(spark, str(tmp_path / "table"))
    assert table.read(replace(table.current(), removals={})).count() == len(history) + 1
    assert all(folder.endswith("=0") for folder in table.unused_folders())


def test_late_row_extends_a_session_that_ends_months_later(replay):
    timestamps = [
        datetime(2024, 1, 30) + timedelta(minutes=30 * step) for step in range(48 * 35)
    ]
    make_rows = partial(records, "account_id transaction_date transaction_time")
    first_batch = make_rows(*(("A1", ts.date(), f"{ts:%H:%M:%S}") for ts in timestamps))
    result_df = replay(
        transactions.account_sessions,
        transactions=[first_batch, make_rows(("A1", "2024-01-29", "23:30:00"))],
    )
    assert to_row_multiset(result_df, "started_at", "ended_at") == {
        (datetime(2024, 1, 29, 23, 30), timestamps[-1]): 1
    }


def test_loan_status_tracks_repayments_of_approved_loans(spark, replay):
    applications = records(
        "application_id status",
        ("L1", "APPROVED"),
        ("L1", "approved"),
        ("L2", "REJECTED"),
    )
    make_rows = partial(
        records, "application_id amount_paid outstanding_balance days_overdue"
    )
    deliveries = [
        make_rows(("L1", 5, 80, 0), ("L2", 1, 1, 1)),
        make_rows(("L1", None, 90, 91)),
    ]
    job = partial(
        loans.loan_status,
        applications=Staging(
            make_raw_tables(spark, loan_applications=applications)
        ).loan_applications,
    )
    assert to_row_multiset(replay(job, loan_repayments=deliveries)) == {
        ("L1", 2, 5, 91, 80, None, "Non-Performing"): 1
    }
