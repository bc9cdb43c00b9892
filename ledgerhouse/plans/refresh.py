"""Update stored fact tables. Each function runs a full build if its table does not exist.

The ``refresh_`` functions use a business date watermark: they are cheap, but miss late-arriving rows
and leave existing rows stale. The ``restate_`` functions use the delivery date and match a full rebuild.
Every write is atomic, so an interrupted run can safely be retried.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerhouse.operators.joins import broadcast_if_small, filter_by_batch_keys
from ledgerhouse.operators.upsert import (
    LAST_DELIVERY,
    OnSchemaChange,
    ReplaceSpec,
    last_delivery,
    get_latest_date,
    filter_after_latest_date,
    upsert,
)
from ledgerhouse.plans import fraud_fact, repayment_fact, transaction_fact
from ledgerhouse.plans.staging import Staging
from ledgerhouse.session import materialize
from ledgerhouse.sources.schemas import RECEIVED_DATE
from ledgerhouse.sources.table import Table

# A stored fraud event can be replaced for this many days; after that it is immutable.
OPEN_EVENT_DAYS = 90

# Records the upsert key used by refreshes since the table last matched a full build. An ID redelivered
# under another account or loan deletes rows from the original one, which restatement must then restore.
_REPLACED_BY = "replaced_by"


def rebuild_transactions(table: Table, staging: Staging) -> Table:
    """Overwrite the transaction fact with a full build."""
    fact_df = transaction_fact.from_staging(staging)
    return table.replace(
        fact_df,
        rebalance=False,
        **_get_full_build_progress(staging.raw["transactions"]),
    )


def rebuild_repayments(table: Table, staging: Staging) -> Table:
    """Overwrite the repayment fact with a full build."""
    fact_df = repayment_fact.build(staging.loan_repayments, staging.loans)
    return table.replace(
        fact_df, **_get_full_build_progress(staging.raw["loan_repayments"])
    )


def refresh_transactions(
    table: Table, staging: Staging, lookback_days: int = 0
) -> Table:
    """Upsert transactions dated after the latest stored date, replacing redelivered IDs.

    Running balances account for the full history. With ``lookback_days``, that many days before the
    latest date are also reprocessed, which picks up same-day and slightly late rows. If no stored row has
    a date, there is no watermark: all dated rows are treated as new, and a lookback triggers a full rebuild.
    """
    if lookback_days < 0:
        raise ValueError("lookback_days cannot be negative")
    latest_date = get_latest_date(table)
    if latest_date is None and (
        lookback_days or not table.exists() or table.read().isEmpty()
    ):
        return rebuild_transactions(table, staging)
    watermark = latest_date and latest_date - timedelta(days=lookback_days)
    batch_df = transaction_fact.build_after(
        staging.raw["transactions"], staging.base_rates, staging.owners, watermark
    )
    replace_spec = ReplaceSpec(
        "transaction_id", all_after=watermark if lookback_days else None
    )
    return upsert(
        table,
        batch_df,
        replace_spec,
        OnSchemaChange.SYNC,
        rebalance=False,
        **{_REPLACED_BY: replace_spec.key},
    )


def refresh_fraud_events(
    table: Table, staging: Staging, stored_transactions: DataFrame
) -> Table:
    """Upsert alerts dated after the latest stored date. Account averages cover that batch only.

    A redelivered event replaces a stored version dated within ``OPEN_EVENT_DAYS``, and is otherwise appended.
    """
    if not table.exists():
        return table.replace(
            fraud_fact.build(staging.fraud_alerts, stored_transactions, staging.owners)
        )
    # Materialize the new alerts so their size is known and a typical batch is broadcast to the transaction scan.
    new_alerts = materialize(filter_after_latest_date(staging.fraud_alerts, table))
    batch_df = fraud_fact.build(new_alerts, stored_transactions, staging.owners)
    replaceable_from = staging.as_of - timedelta(days=OPEN_EVENT_DAYS)
    return upsert(
        table,
        batch_df,
        ReplaceSpec("event_id", only_from=replaceable_from),
        OnSchemaChange.IGNORE,
    )


def refresh_repayments(table: Table, staging: Staging) -> Table:
    """Upsert payments dated after the latest stored date. Payment numbers and running totals restart in each batch."""
    if not table.exists():
        return rebuild_repayments(table, staging)
    batch_df = repayment_fact.build(
        filter_after_latest_date(staging.loan_repayments, table), staging.loans
    )
    return upsert(
        table,
        batch_df,
        ReplaceSpec("repayment_id"),
        OnSchemaChange.SYNC,
        **{_REPLACED_BY: "repayment_id"},
    )


def restate_transactions(table: Table, staging: Staging, mark: bool = False) -> Table:
    """Rebuild the full history of each account with rows delivered since the table last matched a full build.

    With ``mark``, a ``restated`` column distinguishes replaced rows from those of the initial build.
    """
    build_fn = partial(transaction_fact.from_staging, staging)
    return _restate(
        table,
        build_fn,
        staging.raw["transactions"],
        "account_id",
        mark,
        rebalance=False,
    )


def restate_repayments(table: Table, staging: Staging, mark: bool = False) -> Table:
    """Rebuild the full history of each loan with payments delivered since the table last matched a full build."""
    build_fn = partial(repayment_fact.build, staging.loan_repayments, staging.loans)
    return _restate(
        table, build_fn, staging.raw["loan_repayments"], "application_id", mark
    )


def _restate(
    table: Table,
    build_fn: Callable[..., DataFrame],
    raw_df: DataFrame,
    group_key: str,
    mark: bool,
    rebalance: bool = True,
) -> Table:
    """Rebuild the groups affected by new deliveries, or the whole table if the source or table has no delivery date."""

    def with_restated_flag(df: DataFrame, restated: bool) -> DataFrame:
        return df.withColumn("restated", lit(restated)) if mark else df

    progress = _get_full_build_progress(raw_df)
    watermark = last_delivery(table)
    if not progress or watermark is None:
        return table.replace(
            with_restated_flag(build_fn(), table.exists()),
            rebalance=rebalance,
            **progress,
        )
    if progress[LAST_DELIVERY] <= watermark.isoformat():
        return table

    new_rows_df = raw_df.where(col(RECEIVED_DATE) > watermark)
    affected_keys = new_rows_df.select(group_key)
    if upsert_key := table.progress(_REPLACED_BY):
        affected_keys = affected_keys.union(
            filter_by_batch_keys(raw_df, new_rows_df, upsert_key).select(group_key)
        )
    batch_df = with_restated_flag(
        build_fn(only=broadcast_if_small(affected_keys.distinct())), True
    )
    replace_spec = ReplaceSpec(group_key, null_is_a_key=True)
    return upsert(
        table,
        batch_df,
        replace_spec,
        OnSchemaChange.SYNC,
        rebalance=rebalance,
        **progress,
    )


def _get_full_build_progress(raw_df: DataFrame) -> dict[str, str]:
    """Return the progress metadata for a table that matches a full build from ``raw_df``."""
    max_received_date = (
        raw_df.agg(F.max(RECEIVED_DATE)).first()[0]
        if RECEIVED_DATE in raw_df.columns
        else None
    )
    return (
        {LAST_DELIVERY: max_received_date.isoformat(), _REPLACED_BY: ""}
        if max_received_date
        else {}
    )
