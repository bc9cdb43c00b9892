"""Approximate reports built on bounded-size sketches, for when exact computation is too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hll_sketch_agg, percentile_approx, xxhash64

from ledgerhouse.functions.columns import derive, summarize
from ledgerhouse.functions.dates import month_start
from ledgerhouse.functions.money import CONVERTED, converted_total
from ledgerhouse.functions.rules import COMPLETED, DEBIT
from ledgerhouse.operators.joins import FactRows, join_null_safe, totals
from ledgerhouse.operators.search import with_bucket
from ledgerhouse.reports.customers import get_customer_activity
from ledgerhouse.session import materialize

# A HyperLogLog with 2**14 registers takes at most 16 KB and has a relative error of about 0.8%.
HLL_BITS = 14

# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50_uah": 0.5, "p90_uah": 0.9, "p99_uah": 0.99}

# Below this limit, a double preserves all eight decimal places of a converted amount.
_EXACT_DOUBLE_LIMIT = 10**7

PERCENTILE_STEPS = 1000

# With this many counters, the error in a merchant's count is below 0.05% of the month's rows.
MAX_TRACKED_MERCHANTS = 10_000


def build_daily_customer_sketches(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build one mergeable HyperLogLog ``sketch`` of active customers per ``activity_date``."""
    activity = get_customer_activity(
        derive(transactions, activity_date="transaction_date"),
        accounts,
        "activity_date",
    )
    # Hash the ids first because the sketch ignores empty strings.
    return summarize(
        activity,
        ["activity_date"],
        sketch=hll_sketch_agg(xxhash64("customer_id"), HLL_BITS),
    )


def active_customers(sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate active customers per day and over the trailing ``window_days``, using only daily sketches."""
    exploded = sketches.selectExpr(
        "activity_date AS day",
        "sketch",
        f"explode(sequence(0, {window_days - 1})) AS age",
    )
    estimates = {
        "active_1d": "max(if(age = 0, hll_sketch_estimate(sketch), NULL))",
        f"active_{window_days}d": "hll_sketch_estimate(hll_union_agg(sketch))",
    }
    return summarize(
        derive(exploded, activity_date="date_add(day, age)"),
        ["activity_date"],
        **estimates,
    ).dropna()


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate quantiles of completed debits per category and channel. Each quantile is an observed amount."""
    group_keys = ["merchant_category", "channel"]
    debits = (
        transactions.where(COMPLETED)
        .where(DEBIT)
        .selectExpr(*group_keys, "amount_uah", "double(amount_uah) AS size")
    )
    quantiles = percentile_approx("size", list(QUANTILES.values()), QUANTILE_ACCURACY)
    estimates = materialize(
        summarize(debits, group_keys, debit_count="count(*)", sizes=quantiles)
    )
    if estimates.where(
        f"exists(sizes, size -> abs(size) >= {_EXACT_DOUBLE_LIMIT})"
    ).isEmpty():
        amount_exprs = (
            f"CAST(sizes[{i}] AS {CONVERTED}) AS {name}"
            for i, name in enumerate(QUANTILES)
        )
        return estimates.selectExpr(*group_keys, "debit_count", *amount_exprs)

    # The sketch uses doubles, which lose precision at this magnitude; a second pass recovers the exact amounts.
    exact_amounts = {
        name: f"min(amount_uah) FILTER (WHERE size = sizes[{i}])"
        for i, name in enumerate(QUANTILES)
    }
    return summarize(
        join_null_safe(debits, estimates, group_keys, "inner"),
        [*group_keys, "debit_count"],
        **exact_amounts,
    )


def spend_percentile(transactions: FactRows, customers: DataFrame) -> DataFrame:
    """Estimate the share of customers who spent less than each customer, using quantiles to avoid a global sort."""
    spend = totals(transactions.where(DEBIT), ["customer_id"], spend="sum(amount_uah)")
    all_customers = (
        customers.select("customer_id")
        .dropna()
        .distinct()
        .join(spend, "customer_id", "left")
    )
    lifetime_spend = materialize(
        all_customers.select(
            "customer_id", converted_total("spend").alias("lifetime_spend_uah")
        )
    )

    spend_as_double = derive(lifetime_spend, size="double(lifetime_spend_uah)")
    probabilities = ", ".join(
        str((step + 1) / PERCENTILE_STEPS) for step in range(PERCENTILE_STEPS)
    )
    (quantiles,) = spend_as_double.selectExpr(
        f"percentile_approx(size, array({probabilities}), {QUANTILE_ACCURACY})"
    ).first()
    bucketed = with_bucket(
        spend_as_double,
        "steps",
        "size",
        [repr(boundary) for boundary in quantiles or []],
        inclusive=False,
    )
    return bucketed.selectExpr(
        *lifetime_spend.columns, f"steps / {PERCENTILE_STEPS} AS spend_percentile"
    )


def top_merchants(transactions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find merchants with at least ``min_share`` of a month's completed purchases, using a frequent-items sketch.

    The threshold is lowered by 10%, more than the sketch can undercount, to avoid false negatives.
    """
    threshold = 0.9 * min_share
    top_k = int(1 / threshold) + 1
    purchases = transactions.where(
        f"{COMPLETED} AND {DEBIT} AND merchant_name != '' AND transaction_date IS NOT NULL"
    )
    monthly = summarize(
        derive(purchases, month=month_start("transaction_date")),
        ["month"],
        frequent=f"approx_top_k(merchant_name, {top_k}, {max(MAX_TRACKED_MERCHANTS, 50 * top_k)})",
        month_rows="count(*)",
    )
    merchants = monthly.selectExpr(
        "month", "inline(frequent) AS (merchant_name, estimated_count)", "month_rows"
    )
    return merchants.where(col("estimated_count") >= threshold * col("month_rows"))
