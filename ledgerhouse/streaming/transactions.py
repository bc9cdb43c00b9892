"""Streaming tables over the transaction stream. Each takes raw transactions and an output directory.

None sets a watermark, because a bank cannot drop late-arriving rows. Streaming state still stays
small, since it holds one row per account or per day and channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerhouse.functions.columns import derive, summarize
from ledgerhouse.functions.money import MONEY_TOTAL, converted_total
from ledgerhouse.functions.rules import COMPLETED, CREDIT, DEBIT
from ledgerhouse.operators.joins import (
    DeferredJoin,
    Lookup,
    broadcast_if_small,
    filter_by_batch_keys,
)
from ledgerhouse.operators.sessions import Sessionizer
from ledgerhouse.operators.slicing import salted_join
from ledgerhouse.plans.cleaning import (
    clean_transactions,
    standardize_text_columns,
    with_timestamp,
)
from ledgerhouse.plans.currency import with_base_amount
from ledgerhouse.session import materialize
from ledgerhouse.sources.schemas import RECEIVED_DATE
from ledgerhouse.sources.table import MonthlyPartitioning, Table
from ledgerhouse.streaming.live_table import StreamingTable

REVIEW_COLUMNS = [
    "transaction_id",
    "account_id",
    "customer_id",
    "customer_name",
    "customer_segment",
    "transaction_timestamp",
    "channel",
    "status",
    "transaction_direction",
    "amount_uah",
    "is_flagged",
    "is_high_value",
]

_SESSION_AGGREGATES = {
    "transaction_count": "count(*)",
    "declined_count": "count_if(status = 'Declined')",
    "flagged_count": "count_if(is_flagged)",
}
_SESSION_SCHEMA = {
    "account_id": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    **dict.fromkeys(_SESSION_AGGREGATES, "bigint"),
}


def review_queue(
    raw: DataFrame, folder: str, owners: DataFrame, rates_to_base: Lookup
) -> StreamingTable:
    """Stream flagged and high-value transactions, enriched with the account owner and the amount in UAH.

    Owners and rates are snapshotted at startup. Each micro-batch looks up only the owners of its own accounts.
    """
    owners_snapshot = materialize(
        owners.select(*(name for name in owners.columns if name in REVIEW_COLUMNS))
    )

    def append_batch(table: Table, batch: DataFrame, **progress: int) -> None:
        batch_df = materialize(batch)
        join = DeferredJoin(
            batch_df,
            filter_by_batch_keys(owners_snapshot, batch_df, "account_id"),
            "account_id",
        )
        table.append(
            salted_join(join, "transaction_id").select(*REVIEW_COLUMNS), **progress
        )

    converted_df = with_base_amount(
        clean_transactions(raw).where("is_flagged OR is_high_value"), rates_to_base
    )
    review_df = converted_df.select(
        *(name for name in converted_df.columns if name in REVIEW_COLUMNS)
    )
    column_types = dict(review_df.dtypes + owners_snapshot.dtypes)
    schema = {name: column_types[name] for name in REVIEW_COLUMNS}
    return StreamingTable(
        review_df, Table(raw.sparkSession, folder), append_batch, layout=schema
    )


def account_balances(raw: DataFrame, folder: str) -> StreamingTable:
    """Maintain each account's balance, without currency conversion, and its latest transaction."""
    aggregated_df = summarize(
        clean_transactions(raw).dropna(subset="account_id"),
        ["account_id"],
        transaction_count="count(*)",
        balance=f"CAST(sum(amount) AS {MONEY_TOTAL})",
        latest="max(if(transaction_timestamp IS NULL, NULL, struct(transaction_timestamp, transaction_id)))",
    )
    balances_df = derive(
        aggregated_df,
        last_transaction_at="latest.transaction_timestamp",
        last_transaction_id="latest.transaction_id",
    )
    return StreamingTable.keyed(balances_df.drop("latest"), folder, "account_id")


def daily_channel_totals(
    raw: DataFrame, folder: str, rates_to_base: Lookup, open_days: int = 7
) -> StreamingTable:
    """Aggregate completed transactions by day and channel.

    Rows received more than ``open_days`` after their transaction date count only toward ``late_rows``.
    Lateness is derived from each row's own dates, so the totals do not depend on processing time.
    """
    completed_df = (
        clean_transactions(raw, keep=[RECEIVED_DATE])
        .where(COMPLETED)
        .dropna(subset="transaction_date")
    )
    is_on_time = f"datediff({RECEIVED_DATE}, transaction_date) <= {open_days}"
    totals_df = summarize(
        derive(with_base_amount(completed_df, rates_to_base), in_time=is_on_time),
        ["transaction_date", "channel"],
        transaction_count="count_if(in_time)",
        flagged_count="count_if(in_time AND is_flagged)",
        spend_uah=converted_total(f"sum(if(in_time AND {DEBIT}, amount_uah, 0))"),
        inflow_uah=converted_total(f"sum(if(in_time AND {CREDIT}, amount_uah, 0))"),
        late_rows="count_if(NOT in_time)",
    )
    return StreamingTable(
        totals_df, Table(raw.sparkSession, folder), Table.replace, "complete"
    )


def account_sessions(
    raw: DataFrame, folder: str, max_gap_seconds: int = 30 * 60
) -> StreamingTable:
    """Sessionize each account's activity. A late-arriving row can extend a stored session or merge two.

    A micro-batch rewrites only the sessions of its own accounts on the days it affects. The scan is pruned
    to the monthly partitions in which those sessions can end, given the longest session so far.
    """
    sessionizer = Sessionizer(
        ["account_id"], "transaction_timestamp", max_gap_seconds, _SESSION_AGGREGATES
    )
    gap = f"INTERVAL {max_gap_seconds} SECONDS"

    def upsert_sessions(table: Table, batch: DataFrame, **progress: int) -> None:
        fragments_df = materialize(
            sessionizer.fragments(
                standardize_text_columns(with_timestamp(batch), "status")
            )
        )
        days_expr = f"explode(sequence(date(started_at - {gap}), date(ended_at + {gap}))) AS day"
        affected_keys = broadcast_if_small(
            fragments_df.selectExpr(
                "account_id AS reached_account", days_expr
            ).distinct()
        )

        snapshot = table.current()
        max_span_days = snapshot.progress.get("longest_days", 0)
        end_months_expr = f"explode(sequence(trunc(day, 'month'), day + {max_span_days}, INTERVAL 1 MONTH)) AS ended_at"
        partitions = table.partitioning.among(
            affected_keys.select("day").distinct().selectExpr(end_months_expr)
        )
        is_affected = expr(
            "account_id = reached_account AND day BETWEEN date(started_at) AND date(ended_at)"
        )
        affected_df = materialize(
            table.located(snapshot.only(partitions.__contains__)).join(
                affected_keys, is_affected, "left_semi"
            )
        )

        merged_files = table.write(
            sessionizer.merge(
                affected_df.select(*_SESSION_SCHEMA).unionByName(fragments_df)
            )
        )
        (span_days,) = (
            table.read(merged_files)
            .selectExpr("max(datediff(date(ended_at), date(started_at)))")
            .first()
        )
        table.publish(
            table.without(snapshot, affected_df) + merged_files,
            **progress,
            longest_days=max(max_span_days, span_days or 0),
        )

    events_df = raw.select(
        "account_id", "transaction_date", "transaction_time", "status", "is_flagged"
    )
    return StreamingTable(
        events_df,
        Table(raw.sparkSession, folder, MonthlyPartitioning("ended_at")),
        upsert_sessions,
        layout=_SESSION_SCHEMA,
    )
