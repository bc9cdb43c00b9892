"""Predict which alerts will be confirmed as fraud, using features available at alert time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from ledgerhouse.functions.columns import summarize
from ledgerhouse.scoring.classifier import Classifier
from ledgerhouse.scoring.model_store import ModelStore
from ledgerhouse.session import materialize

CLASSIFIER = Classifier(
    label="is_confirmed_fraud",
    probability="fraud_probability",
    numeric={
        "risk": "(risk_score - 55) / 20",
        "size": "(ln(1 + paid.amount_uah) - 8) / 1.5",
        "at_night": "hour(paid.transaction_timestamp) < 5",
        "flagged": "paid.is_flagged",
        "declined": "paid.status = 'Declined'",
        "untraced": "paid IS NULL",
    },
    categorical={"rule": "alert_type", "channel": "paid.channel"},
    baselines={"risk_score": "risk_score / 100"},
)

_ALERT_COLUMNS = ["alert_id", "transaction_id", "alert_date", "is_confirmed_fraud"]


def build_alert_features(alerts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Left-join each alert to its deduplicated, currency-converted transaction as the struct ``paid``."""
    feature_columns = [
        "transaction_timestamp",
        "amount_uah",
        "channel",
        "status",
        "is_flagged",
    ]
    alerted_transactions = transactions.join(
        alerts.select("transaction_id"), "transaction_id", "left_semi"
    )
    # Spark cannot split a skewed key in a join that shares its shuffle with an aggregation. Deduplicating
    # before this aggregation and materializing its result isolates it from both joins.
    versions = alerted_transactions.select(
        "transaction_id", *feature_columns
    ).distinct()
    latest = materialize(
        summarize(versions, ["transaction_id"], paid=F.max(struct(*feature_columns)))
    )
    return alerts.select(*_ALERT_COLUMNS, "alert_type", "risk_score").join(
        latest, "transaction_id", "left"
    )


def backtest(
    alerts: DataFrame, transactions: DataFrame, store: ModelStore, split_date: date
) -> DataFrame:
    """Train on labelled alerts before ``split_date`` and score all alerts on or after it."""
    features = materialize(build_alert_features(alerts, transactions))
    is_train = col("alert_date") < split_date
    scored = CLASSIFIER.backtest(
        features.where(is_train), features.where(~is_train), store
    )
    return scored.select(*_ALERT_COLUMNS, CLASSIFIER.probability)
