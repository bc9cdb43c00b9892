"""Categorize new merchants with naive Bayes on name tokens and payment features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from ledgerhouse.functions.columns import derive, merging, summarize
from ledgerhouse.operators.joins import DeferredJoin
from ledgerhouse.operators.slicing import lookup_join
from ledgerhouse.operators.statistics import weighted_mode
from ledgerhouse.scoring.model_store import ModelStore
from ledgerhouse.session import materialize

# Minimum document frequency. Rarer words are treated as proper names with no predictive value.
MIN_MERCHANTS_PER_WORD = 3

# Additive smoothing, so that no token has zero probability in any category.
SMOOTHING = 0.1

_PAYMENT_AGGREGATES = {
    "transaction_count": "count(*)",
    "priced": "count(amount)",
    "log_amounts": "sum(CAST(ln(1 + amount_abs) AS DECIMAL(8,6)))",
    "in_person": "count_if(channel = 'Pos')",
    "online": "count_if(channel = 'E_commerce')",
}


def build_merchant_features(transactions: DataFrame, split_date: date) -> DataFrame:
    """Return each merchant's most frequent category and feature ``tokens`` on each side of ``split_date``.

    Each merchant is one example regardless of transaction volume, because the merchants to be classified are small.
    """
    with_split = derive(
        transactions.where("merchant_name != ''"),
        is_past=col("transaction_date") < split_date,
    )
    group_keys = ["merchant_name", "is_past"]
    per_category = summarize(
        with_split.dropna(subset="is_past"),
        [*group_keys, "merchant_category"],
        **_PAYMENT_AGGREGATES,
    )
    modal_category = weighted_mode("nullif(merchant_category, '')", "transaction_count")
    merchants = summarize(
        per_category,
        group_keys,
        actual_category=modal_category,
        **merging(_PAYMENT_AGGREGATES),
    )

    name_tokens = (
        r"array_distinct(regexp_extract_all(lower(merchant_name), r'\p{L}+', 0))"
    )
    amount_token = (
        "'size:' || coalesce(floor(try_divide(log_amounts, priced) * 1.5), -1)"
    )
    channel_token = """CASE
        WHEN 2 * in_person > transaction_count THEN 'paid:in person'
        WHEN 2 * online > transaction_count THEN 'paid:online'
        ELSE 'paid:otherwise' END"""
    tokens = f"concat({name_tokens}, array({amount_token}, {channel_token})) AS tokens"
    return merchants.selectExpr(
        *group_keys, "transaction_count", "actual_category", tokens
    )


def train(merchants: DataFrame, store: ModelStore) -> None:
    """Count tokens per category across labelled merchants and save the naive Bayes weights.

    A category's score is the sum of its ``prior``, its ``unseen`` term for each in-vocabulary token of the
    merchant, and the ``gain`` of the tokens observed in it. Only observed token-category pairs need a row.
    """
    labelled = merchants.dropna(subset="actual_category").withColumnRenamed(
        "actual_category", "category"
    )
    token_counts = summarize(
        derive(labelled, token="explode(tokens)"),
        ["token", "category"],
        uses="count(*)",
    )
    frequent_tokens = derive(
        token_counts, users="sum(uses) OVER (PARTITION BY token)"
    ).where(f"users >= {MIN_MERCHANTS_PER_WORD}")
    frequent_tokens = materialize(frequent_tokens)
    vocab_size = frequent_tokens.select("token").distinct().count()
    merchant_counts = materialize(
        summarize(labelled, ["category"], merchants="count(*)")
    )
    category_totals = summarize(
        frequent_tokens, ["category"], all_uses="sum(uses)"
    ).join(merchant_counts, "category")
    weights = lookup_join(
        DeferredJoin(frequent_tokens, category_totals, "category"), "token"
    ).selectExpr(
        "token",
        "category",
        f"ln(1 + uses / {SMOOTHING}D) AS gain",
        f"-ln(all_uses / {SMOOTHING}D + {vocab_size}) AS unseen",
        "ln(merchants) AS prior",
    )
    store.weights.replace(
        weights,
        commonest=merchant_counts.select(
            weighted_mode("category", "merchants")
        ).first()[0],
    )


def score(merchants: DataFrame, store: ModelStore) -> DataFrame:
    """Predict the most likely category that shares a token with each merchant, falling back to the majority class.

    The prediction is null if the saved model had no labelled training data.
    """
    tokens = merchants.selectExpr("merchant_name", "explode(tokens) AS token")
    token_weights = lookup_join(
        DeferredJoin(tokens, store.weights.read(), "token"), "merchant_name"
    ).dropna()
    with_token_count = derive(
        token_weights,
        known_tokens="size(collect_set(token) OVER (PARTITION BY merchant_name))",
    )
    # Round so that ties, and therefore predictions, do not depend on floating-point summation order.
    log_score = "round(max(prior + known_tokens * unseen) + sum(gain), 9)"
    scores = summarize(with_token_count, ["merchant_name", "category"], score=log_score)
    predictions = summarize(
        scores, ["merchant_name"], predicted_category=weighted_mode("category", "score")
    )
    category_or_default = coalesce(
        "predicted_category", lit(store.weights.progress("commonest"))
    )
    return derive(
        merchants.join(predictions, "merchant_name", "left"),
        predicted_category=category_or_default,
    )


def backtest(transactions: DataFrame, store: ModelStore, split_date: date) -> DataFrame:
    """Train on merchants seen before ``split_date``, classify those first seen on or after it, and save the accuracy."""
    features = materialize(build_merchant_features(transactions, split_date))
    train_df = features.where("is_past")
    train(train_df, store)
    test_df = features.where("NOT is_past").join(train_df, "merchant_name", "left_anti")
    scored = store.scores.replace(
        score(test_df, store).drop("is_past", "tokens")
    ).read()
    accuracy = "avg(int(predicted_category <=> actual_category))"
    labelled = scored.dropna(subset="actual_category")
    store.quality.replace(
        summarize(labelled, [], merchants="count(*)", accuracy=accuracy)
    )
    return scored
