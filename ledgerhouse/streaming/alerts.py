"""Streaming tables built from the fraud alert stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerhouse.functions.columns import derive, summarize
from ledgerhouse.operators.joins import filter_by_batch_keys
from ledgerhouse.plans.alert_history import VERSION_ORDER
from ledgerhouse.plans.cleaning import clean_fraud_alerts
from ledgerhouse.plans.fraud_fact import with_event_id, with_risk_level
from ledgerhouse.session import materialize
from ledgerhouse.sources.schemas import RECEIVED_DATE
from ledgerhouse.sources.table import MonthlyPartitioning, Table
from ledgerhouse.streaming.live_table import (
    LAST_BATCH_KEY,
    StreamingTable,
    is_batch_committed,
)


def current_alerts(raw: DataFrame, folder: str) -> StreamingTable:
    """Maintain the latest version of each fraud event. A late-arriving older version does not overwrite it."""
    versions = with_event_id(clean_fraud_alerts(raw, keep=[RECEIVED_DATE]))
    latest_versions = summarize(
        versions, ["event_id"], winner=f"max(struct({', '.join(VERSION_ORDER)}))"
    )
    return StreamingTable.keyed(
        with_risk_level(latest_versions.select("event_id", "winner.*")),
        folder,
        "event_id",
    )


def alert_matches(
    raw_alerts: DataFrame,
    raw_transactions: DataFrame,
    folder: str,
    within_days: int = 7,
) -> StreamingTable:
    """Join each alert to its transaction if raised at most ``within_days`` days after it. Either may arrive first.

    Late data must never cause a missed match, so a stream-stream join would need unbounded state.
    Instead, both sides are appended to tables partitioned by month, and each micro-batch looks up its
    join keys only in the partitions that can contain a match. The stream itself is stateless.
    """
    spark = raw_alerts.sparkSession
    seen_alerts = Table(
        spark, f"{folder}/seen_alerts", MonthlyPartitioning("alert_date")
    )
    seen_transactions = Table(
        spark, f"{folder}/seen_transactions", MonthlyPartitioning("transaction_date")
    )

    def write_batch(table: Table, batch: DataFrame, **progress: int) -> None:
        batch_id = progress[LAST_BATCH_KEY]
        incoming = materialize(batch)
        alerts, transactions = (
            incoming.dropna(subset=side).select(f"{side}.*")
            for side in ("alert", "transaction")
        )
        # The join inputs are committed before the matches, so after a crash their tables may already contain this batch.
        for history_table, rows in (
            (seen_alerts, alerts),
            (seen_transactions, transactions),
        ):
            if not is_batch_committed(history_table, batch_id):
                history_table.append(
                    rows.withColumn("batch_no", lit(batch_id).cast("long")), **progress
                )

        candidate_transactions = _find_match_candidates(
            seen_transactions,
            alerts,
            f"sequence(alert_date - {within_days}, alert_date)",
        )
        alert_dates_sql = (
            f"sequence(transaction_date, transaction_date + {within_days})"
        )
        prior_alerts = _find_match_candidates(
            seen_alerts, transactions, alert_dates_sql
        ).where(col("batch_no") < batch_id)
        table.append(
            _join_alerts_to_transactions(
                alerts, candidate_transactions, within_days
            ).union(
                _join_alerts_to_transactions(prior_alerts, transactions, within_days)
            ),
            **progress,
        )

    alert_stream = raw_alerts.dropna(
        subset=["transaction_id", "alert_date"]
    ).selectExpr(
        "struct(alert_id, transaction_id, account_id, alert_date, risk_score) AS alert"
    )
    transaction_stream = raw_transactions.dropna(
        subset=["transaction_id", "transaction_date"]
    ).selectExpr(
        "struct(transaction_id, transaction_date, amount, account_id AS paid_from) AS transaction"
    )
    schema = dict(
        _join_alerts_to_transactions(
            alert_stream.select("alert.*"),
            transaction_stream.select("transaction.*"),
            within_days,
        ).dtypes
    )
    combined_stream = alert_stream.unionByName(
        transaction_stream, allowMissingColumns=True
    )
    return StreamingTable(
        combined_stream, Table(spark, folder), write_batch, layout=schema
    )


def _find_match_candidates(
    history_table: Table, batch: DataFrame, candidate_dates_sql: str
) -> DataFrame:
    """Return stored rows that share a transaction ID with the batch, reading only the candidate dates' partitions."""
    months = MonthlyPartitioning("day").among(
        batch.selectExpr(f"explode({candidate_dates_sql}) AS day")
    )
    return filter_by_batch_keys(
        history_table.read(history_table.current().only(months.__contains__)),
        batch,
        "transaction_id",
    )


def _join_alerts_to_transactions(
    alerts: DataFrame, transactions: DataFrame, within_days: int
) -> DataFrame:
    """Explode alerts by candidate transaction date and join on ID and date, which reduces skew from reused IDs."""
    exploded_alerts = derive(
        alerts,
        transaction_date=f"explode(sequence(alert_date - {within_days}, alert_date))",
    )
    return exploded_alerts.join(
        transactions, ["transaction_id", "transaction_date"]
    ).selectExpr(
        "alert_id",
        "transaction_id",
        "account_id",
        "alert_date",
        "transaction_date",
        "bigint(datediff(alert_date, transaction_date)) AS days_to_alert",
        "risk_score",
        "amount",
        "(account_id = paid_from) IS TRUE AS same_account",
    )
