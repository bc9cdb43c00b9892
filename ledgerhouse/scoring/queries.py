"""Job entry points that run each model on a folder of raw tables or a stored warehouse and return its scores.

Models and evaluation metrics are saved in the warehouse if there is one, otherwise in scratch space.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.plans.books import open_tables
from ledgerhouse.plans.staging import Staging
from ledgerhouse.scoring import (
    anomalies,
    churn,
    credit_loss,
    fraud_confirmation,
    loan_default,
    merchant_category,
    spend_clusters,
    volume_forecast,
)
from ledgerhouse.scoring.model_store import ModelStore
from ledgerhouse.settings import REPORTING_DATE
from ledgerhouse.sources.table import Table


def fraud_confirmation_model(
    spark: SparkSession, data_dir: str, split: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict the probability that each alert on or after ``split`` is confirmed, training on earlier alerts."""
    staging, store = _open_scoring_inputs(spark, data_dir, "fraud_confirmation")
    return fraud_confirmation.backtest(
        staging.fraud_alerts, staging.valued_transactions, store, split
    )


def loan_default_model(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Predict the first-year default probability of each loan disbursed in ``year``, training on earlier loans."""
    staging, store = _open_scoring_inputs(spark, data_dir, "loan_default")
    return loan_default.backtest(staging.loans, staging.loan_repayments, store, year)


def churn_model(
    spark: SparkSession,
    data_dir: str,
    train_at: date = date(2024, 7, 1),
    score_at: date = date(2024, 10, 1),
) -> DataFrame:
    """Predict the probability that each customer active at ``score_at`` is inactive for the next 90 days."""
    staging, store = _open_scoring_inputs(spark, data_dir, "churn")
    return churn.backtest(
        staging.transactions,
        staging.accounts,
        staging.customers,
        store,
        train_at,
        score_at,
    )


def customer_spend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five behavioural clusters and compute the distance to its centroid."""
    tables = open_tables(spark, data_dir)
    centroid_table = Table(spark, tables.model_folder("spend_clusters"))
    return spend_clusters.spend_clusters(
        tables.transactions(valued=False), centroid_table
    )


def merchant_category_model(
    spark: SparkSession, data_dir: str, split: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict a category for each merchant first seen on or after ``split``."""
    staging, store = _open_scoring_inputs(spark, data_dir, "merchant_category")
    return merchant_category.backtest(staging.transactions, store, split)


def channel_volume_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 11, 1)
) -> DataFrame:
    """Return four weeks of forecast and actual daily volume per channel."""
    return volume_forecast.channel_volume_forecast(
        open_tables(spark, data_dir).staging.transactions, start
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transaction's amount, time, location and channel are for its account."""
    return anomalies.transaction_anomaly_scores(
        open_tables(spark, data_dir).staging.valued_transactions
    )


def expected_credit_loss(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute the lifetime expected credit loss provision for each open loan."""
    staging = open_tables(spark, data_dir).staging
    return credit_loss.expected_credit_loss(
        staging.loans, staging.loan_repayments, as_of
    )


def _open_scoring_inputs(
    spark: SparkSession, data_dir: str, model_name: str
) -> tuple[Staging, ModelStore]:
    tables = open_tables(spark, data_dir)
    return tables.staging, ModelStore(spark, tables.model_folder(model_name))
