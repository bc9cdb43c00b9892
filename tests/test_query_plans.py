"""Test physical plans under cluster-like conditions, where dimension tables are too large to broadcast."""

import re
from itertools import takewhile

import pytest

from ledgerhouse.plans import steps, transaction_fact
from ledgerhouse.plans.staging import Staging
from ledgerhouse.reports import queries
from tests.comparing import assert_same_rows, defined, get_physical_plan
from tests.conftest import low_slicing_threshold_spark


def disable_broadcast_joins(session):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def path_from_scan(plan, column):
    """Return the operators from the first file scan that reads `column` up to the plan root."""
    operators = [
        (match.start(), line[match.start() :])
        for line in plan.splitlines()
        if (match := re.search("[A-Z]", line))
    ]
    scan_index = next(
        i
        for i, (_, text) in enumerate(operators)
        if text.startswith("FileScan") and column in text
    )
    path = [operators[scan_index]]
    for depth, text in reversed(operators[:scan_index]):
        if depth < path[-1][0]:
            path.append((depth, text))
    return [text for _, text in path]


def find_shuffles(operators):
    return [text for text in operators if text.startswith("Exchange")]


@pytest.mark.parametrize("is_sliced", [False, True])
def test_owner_join_and_windows_share_one_transaction_shuffle(spark, banks, is_sliced):
    session = disable_broadcast_joins(
        low_slicing_threshold_spark(spark) if is_sliced else spark.newSession()
    )
    plan = get_physical_plan(
        transaction_fact.from_staging(Staging.read(session, banks["small"]))
    )
    (shuffle,) = find_shuffles(path_from_scan(plan, "merchant_name"))
    assert ("_slice" in shuffle) == is_sliced
    assert plan.count("REPARTITION_BY_COL") == 1


@pytest.mark.parametrize(
    "job",
    [
        steps.agg_customer_transactions,
        steps.agg_monthly_transactions,
        queries.spend_cube,
    ],
)
def test_column_pruning_and_partial_aggregation_precede_first_transaction_shuffle(
    spark, banks, job
):
    path = path_from_scan(
        get_physical_plan(
            job(disable_broadcast_joins(spark.newSession()), banks["small"])
        ),
        "transaction_date",
    )
    assert "merchant_name" not in path[0]
    assert "partial_" in path[path.index(find_shuffles(path)[0]) - 1]


def test_filters_are_pushed_down_to_parquet_scan(spark, banks):
    scan = path_from_scan(
        get_physical_plan(
            queries.rapid_repeat_transactions(
                disable_broadcast_joins(spark.newSession()), banks["small"]
            )
        ),
        "amount",
    )[0]
    assert "LessThan(amount,0.00)" in scan.partition("PushedFilters")[2]


@pytest.mark.parametrize(
    "job", [steps.spend_rank, steps.exposure_rank, queries.rfm_scores]
)
def test_large_table_ranking_avoids_single_partition(spark, banks, job):
    plan = get_physical_plan(job(low_slicing_threshold_spark(spark), banks["small"]))
    assert all(
        "_slice" in shuffle for shuffle in find_shuffles(path_from_scan(plan, "_id#"))
    )


@pytest.mark.parametrize(
    "job", [queries.top_spenders_by_segment, queries.top_fraud_exposure]
)
def test_top_n_queries_apply_window_group_limit_before_shuffle(spark, banks, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(job(spark, banks["small"]))
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 1_000])
@pytest.mark.parametrize(
    "job",
    [
        steps.join_alert_context,
        steps.agg_customer_fraud,
        queries.alert_rule_performance,
    ],
)
def test_alerts_and_transactions_are_not_shuffled_by_account_id_alone(
    spark, banks, monkeypatch, job, max_broadcast_rows
):
    monkeypatch.setattr(
        "ledgerhouse.operators.slicing.MAX_BROADCAST_ROWS", max_broadcast_rows
    )
    result_df = job(
        disable_broadcast_joins(low_slicing_threshold_spark(spark)), banks["awkward"]
    )
    plan_lines = get_physical_plan(result_df).splitlines()
    scan_indices = [
        i
        for i, line in enumerate(plan_lines)
        if "FileScan" in line and "transaction_id#" in line
    ]
    assert len(scan_indices) >= 2
    for i in scan_indices:
        path = path_from_scan(
            "\n".join([*plan_lines[:i], f"{plan_lines[i]} (this one)"]), "(this one)"
        )
        pre_agg_shuffles = find_shuffles(
            takewhile(lambda operator: "partial_" not in operator, path)
        )
        assert not any(
            re.search(r"hashpartitioning\(account_id#\d+, \d+\)", shuffle)
            for shuffle in pre_agg_shuffles
        )
    assert_same_rows(result_df.toArrow(), defined(job.__name__, banks["awkward"]))
