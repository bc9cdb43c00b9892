"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from ledgerhouse.reports import queries, sketches
from ledgerhouse.reports.sketches import QUANTILES
from tests.comparing import defined

parametrize_datasets = pytest.mark.parametrize("bank", ["medium", "awkward", "empty"])


def load_completed_debits(data_dir):
    rows = defined("valued_transactions", data_dir).to_pylist()
    return [
        row
        for row in rows
        if row["status"] == "Completed" and row["transaction_direction"] == "debit"
    ]


@parametrize_datasets
@pytest.mark.parametrize("job", [queries.approx_active_customers])
def test_active_customers(job, bank, banks, result):
    customers_by_date = defaultdict(set)
    for row in defined("completed_transactions", banks[bank]).to_pylist():
        if row["customer_id"] is not None and row["transaction_date"]:
            customers_by_date[row["transaction_date"]].add(row["customer_id"])

    assert sorted(result["activity_date"].to_pylist()) == sorted(customers_by_date)
    for day, estimate_1d, estimate_30d in (row.values() for row in result.to_pylist()):
        customers_30d = set().union(
            *(
                customers_by_date.get(day - timedelta(days=offset), ())
                for offset in range(30)
            )
        )
        assert (estimate_1d, estimate_30d) == pytest.approx(
            (len(customers_by_date[day]), len(customers_30d)), rel=0.03
        )


@parametrize_datasets
@pytest.mark.parametrize("job", [queries.approx_amount_quantiles])
def test_amount_quantiles_are_observed_values_within_rank_tolerance(
    job, bank, banks, result
):
    amounts_by_group = defaultdict(list)
    for row in load_completed_debits(banks[bank]):
        amounts_by_group[row["merchant_category"], row["channel"]].append(
            row["amount_uah"]
        )

    assert result.num_rows == len(amounts_by_group)
    for row in result.to_pylist():
        amounts = sorted(amounts_by_group[row["merchant_category"], row["channel"]])
        rank_tolerance = 0.001 * len(amounts) + 1
        assert row["debit_count"] == len(amounts)
        for name, quantile in QUANTILES.items():
            assert row[name] in amounts
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert (
                min_rank - rank_tolerance
                <= quantile * len(amounts)
                <= max_rank + rank_tolerance
            )


@parametrize_datasets
@pytest.mark.parametrize("job", [queries.approx_spend_percentile])
def test_spend_percentile(job, bank, banks, result):
    spend_by_customer = {
        row["customer_id"]: row["lifetime_spend_uah"]
        for row in defined("spend_rank", banks[bank]).drop_null().to_pylist()
    }
    rows = result.sort_by("lifetime_spend_uah").to_pylist()
    sorted_spend = sorted(spend_by_customer.values())

    assert sorted(
        (row["customer_id"], row["lifetime_spend_uah"]) for row in rows
    ) == sorted(spend_by_customer.items())
    estimates = [row["spend_percentile"] for row in rows]
    assert estimates == sorted(estimates)
    assert estimates == pytest.approx(
        [bisect_left(sorted_spend, value) / len(rows) for value in sorted_spend],
        abs=0.002,
    )


@parametrize_datasets
@pytest.mark.parametrize("job", [queries.approx_top_merchants])
def test_top_merchants(job, bank, banks, result):
    purchases = [
        row
        for row in load_completed_debits(banks[bank])
        if row["merchant_name"] and row["transaction_date"]
    ]
    exact_counts = Counter(
        (row["transaction_date"].replace(day=1), row["merchant_name"])
        for row in purchases
    )
    monthly_counts = Counter(month for month, _ in exact_counts.elements())
    reported = {(row["month"], row["merchant_name"]): row for row in result.to_pylist()}

    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * monthly_counts[key[0]]
    } <= reported.keys()
    for key, row in reported.items():
        assert row["month_rows"] == monthly_counts[key[0]]
        assert exact_counts[key] >= 0.008 * row["month_rows"]
        assert row["estimated_count"] == pytest.approx(
            exact_counts[key], abs=0.002 * row["month_rows"]
        )


def test_estimates_stay_accurate_when_cardinality_exceeds_sketch_capacity(spark):
    """Cardinality far exceeds every sketch's capacity; two merchants narrowly bracket the frequency threshold."""
    row_count = 300_000
    df = spark.range(row_count, numPartitions=8).selectExpr(
        "string(id) AS account_id",
        "string(id) AS customer_id",
        "date_add(DATE '2024-01-01', int(id % 3)) AS transaction_date",
        "'Completed' AS status",
        "-1 AS amount",
        f"CAST(id * 7919 % {row_count} AS DECIMAL(26,8)) AS amount_uah",
        "CASE WHEN id % 10000 < 100 THEN 'In' WHEN id % 10000 < 179 THEN 'Out' ELSE string(id) END AS merchant_name",
        "'Food' AS merchant_category",
        "'Pos' AS channel",
    )
    (merchant,) = sketches.top_merchants(df).collect()
    assert (merchant.merchant_name, merchant.estimated_count) == (
        "In",
        pytest.approx(row_count / 100, abs=0.0005 * row_count),
    )

    quantiles = sketches.amount_quantiles(df).first()
    assert {
        name: float(quantiles[name]) / row_count for name in QUANTILES
    } == pytest.approx(QUANTILES, abs=0.0002)

    last_day = (
        sketches.active_customers(sketches.build_daily_customer_sketches(df, df))
        .orderBy("activity_date")
        .tail(1)
    )
    assert last_day[0][1:] == pytest.approx((row_count / 3, row_count), rel=0.03)
