"""Tests for model quality on held-out data, edge cases and temporal data leakage."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from ledgerhouse.functions.columns import derive
from ledgerhouse.operators.slicing import SLICE
from ledgerhouse.plans.staging import Staging
from ledgerhouse.scoring import (
    anomalies,
    churn,
    credit_loss,
    fraud_confirmation,
    loan_default,
    merchant_category,
    queries,
    volume_forecast,
)
from ledgerhouse.scoring.classifier import Classifier
from ledgerhouse.scoring.model_store import ModelStore
from ledgerhouse.scoring.spend_clusters import spend_clusters
from ledgerhouse.session import map_concurrently
from ledgerhouse.sources.table import Table
from tests.banks import frame, make_raw_tables, records, write_bank_dataset
from tests.comparing import (
    assert_same_rows,
    to_row_multiset,
    defined,
    get_physical_plan,
)
from tests.conftest import low_slicing_threshold_spark

parametrize_datasets = pytest.mark.parametrize("bank", ["large", "awkward", "empty"])


def roc_auc(labels, scores):
    labels = np.asarray(labels, bool)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def table(name, data_dir, *columns):
    return defined(name, data_dir).select(columns).to_pandas()


@parametrize_datasets
@pytest.mark.parametrize(
    ("job", "least_auc"),
    [
        (queries.fraud_confirmation_model, 0.80),
        (queries.loan_default_model, 0.72),
        (queries.churn_model, 0.79),
    ],
)
def test_classifiers_meet_minimum_holdout_auc(job, least_auc, bank, result):
    label_col, probability_col = result.column_names[-2:]
    predictions = result.to_pandas()
    assert predictions[probability_col].between(0, 1).all()
    if bank == "large":
        labelled = predictions.dropna(subset=label_col)
        assert roc_auc(labelled[label_col], labelled[probability_col]) >= least_auc


@parametrize_datasets
@pytest.mark.parametrize("job", [queries.merchant_category_model])
def test_predicts_categories_for_new_merchants(job, bank, banks, result):
    transactions = table(
        "stg_transactions", banks[bank], "merchant_name", "transaction_date"
    ).dropna()
    first_seen = (
        transactions.query("merchant_name != ''")
        .groupby("merchant_name")
        .transaction_date.min()
    )
    predictions = result.to_pandas()
    assert sorted(predictions.merchant_name) == sorted(
        first_seen[first_seen >= date(2024, 7, 1)].index
    )
    if bank == "large":
        assert (
            predictions.predicted_category == predictions.actual_category
        ).mean() >= 0.8


@parametrize_datasets
@pytest.mark.parametrize("job", [queries.customer_spend_clusters])
def test_clusters_have_low_inertia_and_exact_centroid_distances(
    job, bank, banks, result
):
    transactions = table(
        "fact_transactions",
        banks[bank],
        "customer_id",
        "merchant_category",
        "status",
        "transaction_direction",
    )
    debits = transactions.dropna().query(
        "status == 'Completed' and transaction_direction == 'debit' and merchant_category != ''"
    )
    counts = pd.crosstab(debits.customer_id, debits.merchant_category)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    assignments = result.to_pandas().set_index("customer_id").sort_index()

    assert assignments.debit_count.to_dict() == counts.sum(axis=1).to_dict()
    assert assignments.cluster_id.isin(range(5)).all()
    for _, cluster in assignments.groupby("cluster_id"):
        cluster_profiles = profiles.loc[cluster.index]
        np.testing.assert_allclose(
            cluster.centre_distance,
            np.linalg.norm(cluster_profiles - cluster_profiles.mean(), axis=1),
            atol=1e-7,
        )
    if bank == "large":
        assert (assignments.centre_distance**2).sum() <= 0.7 * (
            (profiles - profiles.mean()) ** 2
        ).to_numpy().sum()


@parametrize_datasets
@pytest.mark.parametrize("job", [queries.channel_volume_forecast])
def test_forecast_outperforms_flat_baseline(job, bank, result):
    forecast = result.to_pandas()
    assert (forecast.groupby("channel").forecast_date.nunique() == 28).all()
    assert forecast.forecast_count.between(0, np.inf, inclusive="left").all()
    if bank == "large":
        errors = (
            forecast[["forecast_count", "baseline_count"]]
            .sub(forecast.actual_count, axis=0)
            .abs()
            .sum()
        )
        assert errors.forecast_count <= 0.7 * errors.baseline_count


@pytest.mark.parametrize("bank", ["medium", "awkward", "empty"])
@pytest.mark.parametrize("job", [queries.transaction_anomaly_scores])
def test_anomaly_scores_cover_every_row_and_predict_confirmed_fraud(
    job, bank, banks, result
):
    columns = ["transaction_id", "account_id", "amount_uah"]
    assert_same_rows(
        result.select(columns),
        defined("valued_transactions", banks[bank]).select(columns),
    )
    scored = result.to_pandas()
    assert scored.anomaly_score.between(0, np.inf, inclusive="left").all()
    if bank == "medium":
        alerts = table(
            "stg_fraud_alerts", banks[bank], "transaction_id", "is_confirmed_fraud"
        ).dropna()
        is_fraud = scored.transaction_id.isin(
            alerts.transaction_id[alerts.is_confirmed_fraud.astype(bool)]
        )
        assert roc_auc(is_fraud, scored.anomaly_score) >= 0.68


@pytest.mark.parametrize("bank", ["medium", "awkward", "empty"])
@pytest.mark.parametrize("job", [queries.expected_credit_loss])
def test_credit_loss_provisions_are_within_bounds(job, bank, result):
    loans = result.to_pandas()
    assert loans.application_id.is_unique
    assert loans.default_probability_12m.between(
        0, loans.default_probability_lifetime
    ).all()
    assert loans.default_probability_lifetime.between(0, 1 + 1e-9).all()
    assert loans.expected_loss_uah.between(0, loans.outstanding_balance).all()
    assert (loans.default_probability_12m[loans.stage == 3] == 1).all()


def test_credit_loss_predicts_12_month_defaults(spark, banks):
    staging = Staging.read(spark, banks["large"])
    provisions_df = credit_loss.expected_credit_loss(
        staging.loans, staging.loan_repayments, date(2023, 7, 1)
    )
    loans = provisions_df.where("stage < 3").toPandas()
    payments = table(
        "stg_loan_repayments",
        banks["large"],
        "application_id",
        "payment_date",
        "scheduled_date",
        "days_overdue",
    ).dropna()
    in_horizon = (payments.payment_date >= date(2023, 7, 1)) & (
        payments.scheduled_date < date(2024, 7, 1)
    )
    over_90_days_past_due = loans.application_id.isin(
        payments.application_id[in_horizon & (payments.days_overdue > 90)]
    )
    defaulted = over_90_days_past_due | ~loans.application_id.isin(
        payments.application_id
    )
    assert roc_auc(defaulted, loans.default_probability_12m) >= 0.8
    assert loans.default_probability_12m.sum() == pytest.approx(
        defaulted.sum(), rel=0.2
    )


def test_identical_spend_profiles_form_one_cluster(spark):
    accounts = records("account_id customer_id", ("A1", "C1"), ("A2", "C2"))
    debits = [
        account | {"status": "COMPLETED", "amount": -1, "merchant_category": "FOOD"}
        for account in accounts
    ]
    staging = Staging(make_raw_tables(spark, accounts=accounts, transactions=debits))
    centroids_table = Table.temporary(spark)
    assert to_row_multiset(
        spend_clusters(staging.owned_activity, centroids_table),
        "cluster_id",
        "centre_distance",
    ) == {(0, 0): 2}
    assert to_row_multiset(centroids_table.read()) == {(0, 2, "Food", 1): 1}


def test_groups_differing_only_in_rare_categories_form_separate_clusters(spark):
    accounts = records(
        "account_id customer_id", *((f"A{i}", f"C{i}") for i in range(20))
    )
    debits = [
        account | {"status": "COMPLETED", "amount": -1, "merchant_category": category}
        for i, account in enumerate(accounts)
        for category in [
            *(f"common {category_id}" for category_id in range(40)),
            *[f"rare {i % 5}"] * (100 + i),
        ]
    ]
    staging = Staging(make_raw_tables(spark, accounts=accounts, transactions=debits))
    assignments = spend_clusters(
        staging.owned_activity, Table.temporary(spark)
    ).collect()
    assert (
        len({(int(row.customer_id[1:]) % 5, row.cluster_id) for row in assignments})
        == 5
    )
    assert len({row.cluster_id for row in assignments}) == 5


def test_clusters_are_independent_of_row_order(spark):
    samples = np.random.default_rng(0).integers([200, 8], size=(2_000, 2)).tolist()
    debits = [
        (f"C{customer_id}", f"kind {category_id}", "Completed", -1)
        for customer_id, category_id in samples
    ]
    columns = ["customer_id", "merchant_category", "status", "amount"]
    original_assignments, reversed_assignments = (
        to_row_multiset(
            spend_clusters(
                spark.createDataFrame(rows, columns), Table.temporary(spark)
            ),
            "customer_id",
            "cluster_id",
        )
        for rows in (debits, debits[::-1])
    )
    assert original_assignments == reversed_assignments


def test_churn_labels_boundary_dates_and_uses_full_history(spark, tmp_path):
    cutoff = date(2024, 10, 1)
    days_from_cutoff = {
        "lapsed": [-91, 0],
        "just in": [-90, 89],
        "just gone": [-3000, -1, 90],
        "same day": [-5, 0],
    }
    accounts = records(
        "account_id customer_id", *((name, name) for name in days_from_cutoff)
    )
    activity = [
        (name, cutoff + timedelta(days))
        for name, offsets in days_from_cutoff.items()
        for days in offsets
    ]
    data_dir = write_bank_dataset(
        tmp_path,
        accounts=accounts * 2,
        transactions=records("account_id transaction_date", *activity),
    )
    assert to_row_multiset(
        queries.churn_model(spark, data_dir), "customer_id", "idle_days", "churned"
    ) == Counter(
        [("just in", 90, False), ("just gone", 1, True), ("same day", 5, False)]
    )
    staging = Staging.read(spark, data_dir)
    features_df = churn.build_customer_features(
        staging.transactions, staging.accounts, staging.customers, [cutoff]
    )
    assert to_row_multiset(features_df.where("churned"), "known_days", "history") == {
        (3000, 2): 1
    }


def test_loan_default_labels_boundary_dates(spark, tmp_path):
    disbursement_date = date(2023, 1, 1)
    payments = {
        "last day": (365, 91),
        "day after": (366, 91),
        "not late enough": (100, 90),
    }
    loans = [
        *((name, disbursement_date) for name in payments),
        ("unpaid", "2023-12-31"),
        ("later", "2024-01-01"),
    ]
    data_dir = write_bank_dataset(
        tmp_path,
        loan_applications=[
            row | {"status": "APPROVED"}
            for row in records("application_id disbursement_date", *loans)
        ],
        loan_repayments=records(
            "application_id payment_date days_overdue",
            *(
                (name, disbursement_date + timedelta(days), days_overdue)
                for name, (days, days_overdue) in payments.items()
            ),
        ),
    )
    assert to_row_multiset(
        queries.loan_default_model(spark, data_dir), "application_id", "defaulted"
    ) == Counter(
        [
            ("last day", True),
            ("day after", False),
            ("not late enough", False),
            ("unpaid", False),
        ]
    )


def test_merchants_are_labelled_by_most_frequent_category_and_classified_by_shared_tokens(
    spark, tmp_path
):
    train_rows = [(f"{owner} bakery", "2024-06-30", "FOOD", "POS") for owner in "abc"]
    train_rows += [(f"{owner} garage", "2024-01-01", "CARS", "POS") for owner in "defg"]
    holdout_rows = [
        ("new bakery", "2024-07-01", category, "POS")
        for category in ("TOYS", "GIFTS", "", "", None)
    ]
    holdout_rows += [
        ("a bakery", "2024-07-01", "FOOD", "POS"),
        ("nameless", "2024-08-01", None, "ATM"),
    ]
    rows = records(
        "merchant_name transaction_date merchant_category channel",
        *train_rows,
        *holdout_rows,
    )
    assert to_row_multiset(
        queries.merchant_category_model(
            spark, write_bank_dataset(tmp_path, transactions=rows)
        )
    ) == Counter([("New Bakery", 5, "Gifts", "Food"), ("Nameless", 1, None, "Cars")])


def test_merchant_vocabulary_size_is_unbounded(spark):
    merchants_df = spark.range(3 * 70_000).selectExpr(
        "string(id) AS merchant_name",
        "string(id div 3 % 2) AS actual_category",
        "array(string(id div 3)) AS tokens",
    )
    store = ModelStore.temporary(spark)
    merchant_category.train(merchants_df, store)
    assert (
        merchant_category.score(merchants_df, store)
        .where("predicted_category = actual_category")
        .count()
        == 210_000
    )


def test_main_reason_identifies_each_anomaly_type(spark):
    baseline = {
        "account_id": "A1",
        "transaction_date": "2024-01-01",
        "transaction_time": "12:00:00",
        "amount": -50,
        "city": "a",
        "channel": "POS",
    }
    deviations = {
        "amount": {"amount": -90000},
        "time": {"transaction_time": "03:00:00"},
        "place": {"city": "b"},
        "channel": {"channel": "ATM"},
    }
    rows = [baseline] * 30 + [
        {**baseline, **overrides, "transaction_id": reason}
        for reason, overrides in deviations.items()
    ]
    scored_df = anomalies.transaction_anomaly_scores(
        Staging(make_raw_tables(spark, transactions=rows)).valued_transactions
    )
    assert to_row_multiset(scored_df, "transaction_id", "main_reason") == {
        (None, None): 30
    } | {(reason, reason): 1 for reason in deviations}


def test_skewed_key_is_sliced_without_changing_anomaly_scores(spark):
    payments = (
        (f"T{i}", "A1", -1 - i % 9, "POS" if i % 50 else "ATM") for i in range(200)
    )
    rows = records("transaction_id account_id amount channel", *payments)
    unsliced_df, sliced_df = (
        anomalies.transaction_anomaly_scores(
            Staging(make_raw_tables(session, transactions=rows)).valued_transactions
        )
        for session in (spark, low_slicing_threshold_spark(spark))
    )
    assert SLICE in get_physical_plan(sliced_df) and SLICE not in get_physical_plan(
        unsliced_df
    )
    assert to_row_multiset(sliced_df) == to_row_multiset(unsliced_df)


def test_forecast_counts_days_without_transactions_as_zero(spark):
    days = [
        "2024-10-03",
        "2024-10-04",
        "2024-10-31",
        "2024-11-01",
        "2024-11-28",
        "2024-11-28",
        "2024-11-29",
        None,
    ]
    rows = records(
        "channel status transaction_date",
        *(("POS", "COMPLETED", day) for day in days),
        ("NEW", "COMPLETED", "2024-11-02"),
    )
    forecast_df = volume_forecast.channel_volume_forecast(
        Staging(make_raw_tables(spark, transactions=rows)).transactions,
        date(2024, 11, 1),
    )
    assert to_row_multiset(forecast_df, "channel", "baseline_count") == {
        ("Pos", 2 / 28): 28
    }
    assert [
        row.actual_count for row in forecast_df.orderBy("forecast_date").collect()
    ] == [1, *[0] * 26, 2]


def test_reloaded_classifier_reproduces_scores_and_reports_metrics(spark, tmp_path):
    classifier = Classifier(
        "y", "p", numeric={"x": "x"}, categorical={}, baselines={"coin": "0.5"}
    )
    df = frame(
        spark,
        {"x": "int", "y": "boolean"},
        [(-2, False), (-1, True), (None, False), (2, True), (3, None)],
    )
    scored_df = classifier.backtest(df, df, ModelStore(spark, str(tmp_path)))
    reopened_store = ModelStore(spark, str(tmp_path))
    assert to_row_multiset(classifier.score(df, reopened_store)) == to_row_multiset(
        scored_df
    )
    assert to_row_multiset(reopened_store.quality.read()) == {
        ("p", 2, 2, 0.75): 1,
        ("coin", 2, 2, 0.5): 1,
    }
    classifier.train(df.where("y"), reopened_store)
    assert to_row_multiset(classifier.score(df, reopened_store), "p") == {(0.75,): 5}


def fraud_scores(staging, tampered):
    alerts_df = staging.fraud_alerts
    if tampered:
        flipped_label_expr = "if(alert_date < DATE '2024-07-01', is_confirmed_fraud, NOT is_confirmed_fraud)"
        alerts_df = derive(
            alerts_df,
            is_confirmed_fraud=flipped_label_expr,
            loss_amount="0",
            fraud_type="''",
            investigation_status="''",
        )
    scored_df = fraud_confirmation.backtest(
        alerts_df,
        staging.valued_transactions,
        ModelStore.temporary(alerts_df.sparkSession),
        date(2024, 7, 1),
    )
    assert (
        scored_df.count() == alerts_df.where("alert_date >= DATE '2024-07-01'").count()
    )
    return scored_df.drop("is_confirmed_fraud")


def churn_scores(staging, tampered):
    transactions_df = staging.transactions.where(
        "transaction_date < DATE '2024-10-01'" if tampered else "true"
    )
    store = ModelStore.temporary(transactions_df.sparkSession)
    cutoffs = date(2024, 7, 1), date(2024, 10, 1)
    return churn.backtest(
        transactions_df, staging.accounts, staging.customers, store, *cutoffs
    ).drop("churned")


def merchant_scores(staging, tampered):
    is_masked = lit(tampered) & (col("transaction_date") >= date(2024, 7, 1))
    transactions_df = derive(
        staging.transactions,
        merchant_category=when(is_masked, "Hidden").otherwise(col("merchant_category")),
    )
    store = ModelStore.temporary(transactions_df.sparkSession)
    return merchant_category.backtest(transactions_df, store, date(2024, 7, 1)).drop(
        "actual_category"
    )


def default_scores(staging, tampered):
    loans_df = staging.loans.where(
        "year(disbursement_date) < 2023" if tampered else "true"
    )
    repayments_df = staging.loan_repayments.join(
        loans_df, "application_id", "left_semi"
    )
    return loan_default.backtest(
        staging.loans,
        repayments_df,
        ModelStore.temporary(repayments_df.sparkSession),
        2023,
    ).drop("defaulted")


def forecast_scores(staging, tampered):
    transactions_df = staging.transactions.where(
        "transaction_date < DATE '2024-11-01'" if tampered else "true"
    )
    return volume_forecast.channel_volume_forecast(
        transactions_df, date(2024, 11, 1)
    ).drop("actual_count")


def credit_loss_scores(staging, tampered):
    repayments_df = staging.loan_repayments.where(
        "payment_date < DATE '2024-01-01'" if tampered else "true"
    )
    return credit_loss.expected_credit_loss(
        staging.loans, repayments_df, date(2024, 1, 1)
    )


@pytest.mark.parametrize(
    "scores",
    [
        fraud_scores,
        churn_scores,
        merchant_scores,
        default_scores,
        forecast_scores,
        credit_loss_scores,
    ],
)
def test_future_data_does_not_leak_into_predictions(spark, banks, scores):
    staging = Staging.read(
        spark, banks["medium" if scores is default_scores else "small"]
    )
    assert_same_rows(
        *map_concurrently(
            spark, lambda tampered: scores(staging, tampered).toArrow(), [True, False]
        )
    )
