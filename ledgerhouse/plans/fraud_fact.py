"""The fraud fact: alerts enriched with transaction and customer details and deviation from the account average."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerhouse.functions.columns import conform_to_schema, derive, summarize
from ledgerhouse.functions.dates import days_between
from ledgerhouse.functions.money import CONVERTED, MONEY, safe_divide, reduce_precision
from ledgerhouse.functions.rules import risk_level
from ledgerhouse.functions.text import surrogate_key
from ledgerhouse.operators.joins import DeferredJoin, FactRows, filter_by_batch_keys
from ledgerhouse.operators.slicing import SLICE, lookup_join, plan_slices
from ledgerhouse.operators.windows import with_totals
from ledgerhouse.session import materialize

FACT_SCHEMA = {
    "event_id": "string",
    "alert_id": "string",
    "transaction_id": "string",
    "account_id": "string",
    "customer_id": "string",
    "customer_name": "string",
    "customer_segment": "string",
    "credit_score": "int",
    "alert_date": "date",
    "alert_type": "string",
    "risk_score": "decimal(5,2)",
    "risk_level": "string",
    "investigation_status": "string",
    "is_confirmed_fraud": "boolean",
    "fraud_type": "string",
    "loss_amount": MONEY,
    "transaction_date": "date",
    "transaction_amount_uah": CONVERTED,
    "merchant_category": "string",
    "channel": "string",
    "days_to_alert": "bigint",
    "amount_vs_account_avg": "double",
}

_ALERT_SORT_COLUMNS = ["alert_id", "transaction_id"]
_TRANSACTION_DETAIL_COLUMNS = {
    "transaction_id",
    "transaction_date",
    "amount_uah",
    "merchant_category",
    "channel",
}


def with_event_id(alerts: DataFrame) -> DataFrame:
    """Add the surrogate key shared by all versions of an alert on the same transaction."""
    return derive(alerts, event_id=surrogate_key("alert_id", "transaction_id"))


def with_risk_level(alerts: DataFrame) -> DataFrame:
    """Add the risk level derived from each alert's risk score."""
    return derive(alerts, risk_level=risk_level("risk_score"))


def with_detection_delay(alerts: DataFrame) -> DataFrame:
    """Add the number of days from the transaction to its alert."""
    return derive(alerts, days_to_alert=days_between("transaction_date", "alert_date"))


def get_alerted_transactions(
    alerts: DataFrame, transaction_fact: FactRows
) -> DataFrame:
    """Return details of the transactions that have an alert, including the converted amount if available.

    An outer join from the alerts could not broadcast them. This join broadcasts them when they are small
    enough, and otherwise shuffles five columns by transaction ID. For a stored fact, that shuffle
    contains little more than the alerted rows.
    """
    transactions = (
        transaction_fact
        if isinstance(transaction_fact, DataFrame)
        else transaction_fact.rows
    )
    detail_columns = [
        name for name in transactions.columns if name in _TRANSACTION_DETAIL_COLUMNS
    ]
    if isinstance(transaction_fact, DataFrame):
        alerted_df = filter_by_batch_keys(
            transactions.select(*detail_columns), alerts, "transaction_id"
        )
    else:
        alerted_ids = alerts.select("transaction_id")
        alerted_df = transactions.select(*detail_columns, "account_id").join(
            alerted_ids, "transaction_id", "left_semi"
        )
        # No owner columns are needed, so only reproduce the join fan-out for the few accounts with multiple owner rows.
        multi_owner_accounts = summarize(
            transaction_fact.dimension, ["account_id"], owners="int(count(*))"
        ).where("owners > 1")
        joined_df = lookup_join(
            DeferredJoin(alerted_df, multi_owner_accounts, "account_id"),
            "transaction_id",
        )
        alerted_df = derive(
            joined_df, owner_no="explode(sequence(1, coalesce(owners, 1)))"
        )
    return alerted_df.select(*detail_columns).withColumnRenamed(
        "amount_uah", "transaction_amount_uah"
    )


def build_alert_context_join(
    alerts: DataFrame, transaction_fact: FactRows, owners: DataFrame
) -> DeferredJoin:
    """Join alerts to their transactions, with a deferred join to owners on the alert's own ``account_id``."""
    enriched_alerts = alerts.join(
        get_alerted_transactions(alerts, transaction_fact), "transaction_id", "left"
    )
    return DeferredJoin(enriched_alerts, owners, "account_id")


def with_context(
    alerts: DataFrame, transaction_fact: FactRows, owners: DataFrame
) -> DataFrame:
    """Return all rows of :func:`build_alert_context_join`, distributing skewed accounts across tasks."""
    enriched_alerts = build_alert_context_join(alerts, transaction_fact, owners).rows
    return (
        plan_slices(alerts, ["account_id"], _ALERT_SORT_COLUMNS)
        .left_join(enriched_alerts, owners)
        .drop(SLICE)
    )


def build(
    alerts: DataFrame, transaction_fact: FactRows, owners: DataFrame
) -> DataFrame:
    """Build the fact from staged alerts. An account's average covers its alerted transactions only."""
    slice_plan = plan_slices(alerts, ["account_id"], _ALERT_SORT_COLUMNS)
    # Materialize so that the second pass over a large account does not rescan the transaction fact.
    transactions = materialize(get_alerted_transactions(alerts, transaction_fact))
    enriched_alerts = slice_plan.left_join(
        alerts.join(transactions, "transaction_id", "left"), owners
    )
    account_sums = {
        "_amount": "transaction_amount_uah",
        "_valued": "int(transaction_amount_uah IS NOT NULL)",
    }
    # Subtracting before dividing keeps the difference exact, however large the amounts are.
    scaled_amount = reduce_precision(
        "transaction_amount_uah * CAST(_valued AS DECIMAL(11,0))"
    )
    deviation = safe_divide(f"{scaled_amount} - _amount", "_valued")
    deviation_df = derive(
        with_totals(
            enriched_alerts, slice_plan, _ALERT_SORT_COLUMNS, overall=account_sums
        ),
        amount_vs_account_avg=deviation,
    )
    return conform_to_schema(
        with_detection_delay(with_risk_level(with_event_id(deviation_df))), FACT_SCHEMA
    )
