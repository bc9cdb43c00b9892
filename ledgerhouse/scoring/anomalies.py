"""Unsupervised anomaly scoring of transactions against their account's behaviour profile."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerhouse.functions.columns import derive, summarize
from ledgerhouse.operators.slicing import plan_slices
from ledgerhouse.session import materialize

# Maps each score column to the categorical feature it is computed from.
FEATURE_BY_SCORE = {
    "time_surprise": "day_part",
    "place_surprise": "city",
    "channel_surprise": "channel",
}
HOURS_PER_DAY_PART = 6

# Prior variance of log amounts, which dominates until an account has enough history of its own.
PRIOR_VARIANCE = 1.5
PRIOR_ROWS = 5

_BEHAVIOR_KEY = ["account_id", "transaction_direction", *FEATURE_BY_SCORE.values()]


def transaction_anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Return each valued transaction with four component scores, their sum and the name of the largest.

    Each component is the natural log of the likelihood ratio between the account's most common behaviour
    and the observed one: 0 is typical, 3 is about twenty times rarer. Missing values and accounts
    without history score 0.
    """
    features = derive(
        transactions,
        day_part=f"hour(transaction_timestamp) DIV {HOURS_PER_DAY_PART}",
        size="CAST(ln(1 + amount_uah) AS DECIMAL(8,6))",
    )
    slice_plan = plan_slices(features, _BEHAVIOR_KEY, ["transaction_id"])
    with_profiles = slice_plan.join_groups(
        features, materialize(_build_behavior_profiles(features)), "left"
    )
    # Use leave-one-out statistics so that an outlier does not inflate its own baseline.
    leave_one_out = derive(
        with_profiles,
        others="nullif(sized - 1, 0)",
        sizes="sizes - size",
        squares="squares - size * size",
    )
    variance = f"(squares - sizes * sizes / others + {PRIOR_VARIANCE * PRIOR_ROWS}) / (others - 1 + {PRIOR_ROWS})"
    excess_over_mean = "greatest(size - sizes / others, 0)"
    scores = {
        "amount_surprise": f"coalesce(pow({excess_over_mean}, 2) / (2 * {variance} * (1 + 1 / others)), 0)",
        **{name: f"coalesce({name}, 0)" for name in FEATURE_BY_SCORE},
    }
    score_structs = ", ".join(
        f"struct({name} AS surprise, '{name.removesuffix('_surprise')}' AS name)"
        for name in scores
    )
    return derive(leave_one_out, **scores).selectExpr(
        "transaction_id",
        "account_id",
        "transaction_timestamp",
        "amount_uah",
        "is_flagged",
        *scores,
        f"{' + '.join(scores)} AS anomaly_score",
        f"if(anomaly_score > 0, greatest({score_structs}).name, NULL) AS main_reason",
    )


def _build_behavior_profiles(transactions: DataFrame) -> DataFrame:
    """Compute amount statistics and categorical scores per account and observed feature combination.

    The windows run over these combinations, so partitions stay small even for high-volume accounts.
    """
    profiles = summarize(
        transactions.dropna(subset="account_id"),
        _BEHAVIOR_KEY,
        uses="count(*)",
        sized="count(size)",
        sizes="sum(size)",
        squares="sum(size * size)",
    ).repartition("account_id")
    amount_totals = {
        name: f"double(sum({name}) OVER (PARTITION BY account_id, transaction_direction))"
        for name in ("sized", "sizes", "squares")
    }
    feature_counts = {
        name: f"sum(if({feature} IS NULL, NULL, uses)) OVER (PARTITION BY account_id, {feature})"
        for name, feature in FEATURE_BY_SCORE.items()
    }
    scores = {
        name: f"ln(max({name}) OVER (PARTITION BY account_id) / {name})"
        for name in FEATURE_BY_SCORE
    }
    return derive(derive(profiles, **amount_totals, **feature_counts), **scores).drop(
        "uses"
    )
