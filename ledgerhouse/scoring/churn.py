"""Churn prediction for active customers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from ledgerhouse.functions.columns import derive, summarize
from ledgerhouse.functions.dates import days_between
from ledgerhouse.operators.joins import DeferredJoin, totals
from ledgerhouse.scoring.classifier import Classifier
from ledgerhouse.scoring.model_store import ModelStore
from ledgerhouse.session import materialize

# Active customers have a transaction in the window before a cutoff; churned ones have none in the window starting at it.
WINDOW_DAYS = 90

CLASSIFIER = Classifier(
    label="churned",
    probability="churn_probability",
    numeric={
        "idle": "(idle_days - 20) / 20",
        "month": "ln(1 + last_month) - 1",
        "quarter": "ln(last_quarter) - 1.5",
        "pace": "ln(history * 90 / greatest(known_days, 90)) - 1.5",
        "overdue": "sqrt(idle_days * history / greatest(known_days, 90)) - 1",
        "score": "if(credit_score BETWEEN 0 AND 1000, (credit_score - 650) / 80, NULL)",
    },
    categorical={"segment": "customer_segment"},
    baselines={"idle_days": f"idle_days / {WINDOW_DAYS}"},
)


def build_customer_features(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    cutoffs: Sequence[date],
) -> DataFrame:
    """Build features and the churn label per ``cutoff`` and active customer, in one pass over the transactions."""
    with_age = derive(
        transactions.select(
            "account_id",
            "transaction_date",
            explode(lit(list(cutoffs))).alias("cutoff"),
        ),
        age=days_between("transaction_date", "cutoff"),
    ).where(f"age > -{WINDOW_DAYS}")
    activity = totals(
        DeferredJoin(
            with_age,
            accounts.select("account_id", "customer_id").distinct(),
            "account_id",
        ),
        ["customer_id", "cutoff"],
        idle_days="min(age) FILTER (WHERE age > 0)",
        known_days="max(age)",
        last_month="count_if(age BETWEEN 1 AND 30)",
        last_quarter=f"count_if(age BETWEEN 1 AND {WINDOW_DAYS})",
        history="count_if(age > 0)",
        afterwards="count_if(age <= 0)",
    )
    attributes = summarize(
        customers,
        ["customer_id"],
        credit_score="max(credit_score)",
        customer_segment="max(customer_segment)",
    )
    active = activity.where("customer_id IS NOT NULL AND last_quarter > 0").join(
        attributes, "customer_id", "left"
    )
    return derive(active, churned="afterwards = 0").drop("afterwards")


def backtest(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    store: ModelStore,
    train_at: date,
    score_at: date,
) -> DataFrame:
    """Train on the customers active at ``train_at`` and score those active at ``score_at``."""
    if (score_at - train_at).days < WINDOW_DAYS:
        raise ValueError(
            f"The cut-offs must lie {WINDOW_DAYS} days apart, or training would see the scored period"
        )
    features = materialize(
        build_customer_features(transactions, accounts, customers, [train_at, score_at])
    )
    train_df, test_df = (
        features.where(col("cutoff") == cutoff) for cutoff in (train_at, score_at)
    )
    return CLASSIFIER.backtest(train_df, test_df, store).select(
        "customer_id", "idle_days", "churned", CLASSIFIER.probability
    )
