"""Predict the probability that a new loan becomes non-performing in its first year."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerhouse.functions.columns import derive, summarize
from ledgerhouse.functions.rules import NON_PERFORMING_DAYS
from ledgerhouse.scoring.classifier import Classifier
from ledgerhouse.scoring.model_store import ModelStore
from ledgerhouse.session import materialize

HORIZON_DAYS = 365

CLASSIFIER = Classifier(
    label="defaulted",
    probability="default_probability",
    numeric={
        "score": "if(credit_score BETWEEN 0 AND 1000, (credit_score - 650) / 80, NULL)",
        "rate": "(interest_rate - 18) / 6",
        "term": "ln(term_months / 24)",
        "size": "(ln(approved_amount) - 11) / 1.5",
    },
    categorical={"product": "loan_type", "segment": "customer_segment"},
    baselines={"credit_score": "1 - least(greatest(credit_score, 0), 1000) / 1000"},
)


def build_loan_features(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Return the earliest record of each disbursed loan, labelled with whether it ``defaulted`` within the horizon."""
    disbursed = loans.where("loan_status = 'Approved'").dropna(
        subset=["application_id", "disbursement_date"]
    )
    terms = "disbursement_date, loan_type, approved_amount, interest_rate, term_months, credit_score, customer_segment"
    deduplicated = summarize(
        disbursed, ["application_id"], terms=f"min(struct({terms}))"
    ).select("application_id", "terms.*")
    non_performing = repayments.where(f"days_overdue > {NON_PERFORMING_DAYS}")
    defaults = summarize(
        non_performing, ["application_id"], turned_bad="min(payment_date)"
    )
    defaulted = f"(datediff(turned_bad, disbursement_date) <= {HORIZON_DAYS}) IS TRUE"
    return derive(
        deduplicated.join(defaults, "application_id", "left"), defaulted=defaulted
    ).drop("turned_bad")


def backtest(
    loans: DataFrame, repayments: DataFrame, store: ModelStore, year: int
) -> DataFrame:
    """Train on loans disbursed before ``year`` and score those disbursed in that year."""
    features = materialize(build_loan_features(loans, repayments))
    train_df, test_df = (
        features.where(f"year(disbursement_date) {operator} {year}")
        for operator in ("<", "=")
    )
    scored = CLASSIFIER.backtest(train_df, test_df, store)
    return scored.select(
        "application_id", "disbursement_date", "defaulted", CLASSIFIER.probability
    )
