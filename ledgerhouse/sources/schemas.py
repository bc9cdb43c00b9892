"""Schemas for the seven feeds that the bank exports.

Schemas are declared, never inferred: inference needs an extra scan and would treat phone numbers as numeric.
"""

from __future__ import annotations

from ledgerhouse.functions.columns import ColumnTypes
from ledgerhouse.functions.money import MONEY

# Each feed's columns in file order. The first column is the record ID.
FEED_SCHEMAS: dict[str, ColumnTypes] = {
    "customers": {
        "customer_id": "string",
        "first_name": "string",
        "last_name": "string",
        "date_of_birth": "date",
        "gender": "string",
        "phone": "bigint",
        "email": "string",
        "city": "string",
        "region": "string",
        "registration_date": "date",
        "customer_segment": "string",
        "credit_score": "int",
        "is_active": "boolean",
    },
    "accounts": {
        "account_id": "string",
        "customer_id": "string",
        "account_type": "string",
        "currency": "string",
        "opened_date": "date",
        "status": "string",
        "credit_limit": MONEY,
        "current_balance": MONEY,
        "overdraft_limit": MONEY,
    },
    "transactions": {
        "transaction_id": "string",
        "account_id": "string",
        "transaction_date": "date",
        "transaction_time": "string",
        "amount": MONEY,
        "currency": "string",
        "transaction_type": "string",
        "merchant_category": "string",
        "merchant_name": "string",
        "city": "string",
        "country": "string",
        "channel": "string",
        "status": "string",
        "is_flagged": "boolean",
    },
    "exchange_rates": {
        "rate_id": "string",
        "rate_date": "date",
        "currency_from": "string",
        "currency_to": "string",
        "rate": "decimal(18,6)",
    },
    "fraud_alerts": {
        "alert_id": "string",
        "transaction_id": "string",
        "account_id": "string",
        "alert_date": "date",
        "alert_type": "string",
        "risk_score": "decimal(5,2)",
        "investigation_status": "string",
        "is_confirmed_fraud": "boolean",
        "fraud_type": "string",
        "loss_amount": MONEY,
    },
    "loan_applications": {
        "application_id": "string",
        "customer_id": "string",
        "application_date": "date",
        "loan_type": "string",
        "requested_amount": MONEY,
        "approved_amount": MONEY,
        "interest_rate": "decimal(5,2)",
        "term_months": "int",
        "status": "string",
        "rejection_reason": "string",
        "disbursement_date": "date",
    },
    "loan_repayments": {
        "repayment_id": "string",
        "application_id": "string",
        "payment_date": "date",
        "scheduled_date": "date",
        "amount_paid": MONEY,
        "principal_paid": MONEY,
        "interest_paid": MONEY,
        "outstanding_balance": MONEY,
        "is_overdue": "boolean",
        "days_overdue": "int",
    },
}

# The collection department's ledger, which is not exported with the feeds.
LOSS_EVENTS_SCHEMA: ColumnTypes = {
    "loss_event_id": "bigint",
    "application_id": "string",
    "event_date": "date",
    "event_type": "string",
    "written_off": MONEY,
    "recovered": MONEY,
}

# Load manually entered numbers as strings to preserve plus signs, leading zeros and "n/a".
TYPE_OVERRIDES: dict[str, ColumnTypes] = {
    "customers": {"phone": "string", "credit_score": "string"}
}

# Feeds delivered in daily increments. Each row is tagged with the date it was received.
INCREMENTAL_FEEDS = ("transactions", "fraud_alerts", "loan_repayments")
RECEIVED_DATE = "received_date"


def get_load_schema(feed: str, overrides: ColumnTypes | None = None) -> ColumnTypes:
    """Return the schema used to load a feed. ``overrides`` replaces the feed's default type overrides."""
    overrides = TYPE_OVERRIDES.get(feed, {}) if overrides is None else overrides
    if unknown_columns := sorted(overrides.keys() - FEED_SCHEMAS[feed].keys()):
        raise ValueError(f"Feed {feed} has no column {', '.join(unknown_columns)}")
    return {**FEED_SCHEMAS[feed], **overrides}


def get_load_schemas(*feeds: str) -> dict[str, ColumnTypes]:
    """Return the default load schemas for the given feeds, or for all seven if none are given."""
    return {feed: get_load_schema(feed) for feed in feeds or FEED_SCHEMAS}


def get_raw_schema(feed: str) -> ColumnTypes:
    """Return the schema of the ``raw_<feed>`` table."""
    return {
        **get_load_schema(feed),
        **({RECEIVED_DATE: "date"} if feed in INCREMENTAL_FEEDS else {}),
    }


def id_column(feed: str) -> str:
    """Return the name of a feed's record ID column. Its values are not guaranteed to be unique."""
    return next(iter(FEED_SCHEMAS[feed]))
