"""Check sliced windows and ranks against pure Python references, and verify that slicing mitigates data skew."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgerhouse.operators.ranking import Ranking, filter_top_ranked, with_ranks
from ledgerhouse.operators.sessions import Sessionizer
from ledgerhouse.operators.slicing import SLICE, plan_slices
from ledgerhouse.operators.windows import (
    TrailingSum,
    with_previous_row,
    with_totals,
    with_trailing_sums,
)
from tests.banks import frame
from tests.comparing import to_row_multiset
from tests.conftest import low_slicing_threshold_spark

SCHEMA = {"key": "string", "time": "bigint", "value": "bigint"}
ORDER = ["time", "value"]


def generate_skewed_rows(num_duplicates):
    """Generate rows with two hot keys (one null), many infrequent keys and ``num_duplicates`` copies of one row."""
    rng = random.Random(num_duplicates)
    keys = ["hot"] * 10 + [None] * 6 + list("abcdefghijklmn")
    times = [None, None, *rng.sample(range(2000), 298)]
    return [
        (rng.choice(keys), time, rng.choice([None, -5, 1, 7])) for time in times
    ] + [("hot", 50, 3)] * num_duplicates


def group_and_sort_rows(rows):
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: [(value is None, value or 0) for value in row[1:]]
    ):
        groups[row[0]].append(row)
    return groups.values()


def total(rows):
    non_null_values = [value for _, _, value in rows if value is not None]
    return sum(non_null_values) if non_null_values else None


def create_skewed_df(spark, num_rows=30_000, time="id"):
    return (
        low_slicing_threshold_spark(spark)
        .range(num_rows, numPartitions=16)
        .selectExpr("if(id % 3 = 0, -1, id) AS key", f"{time} AS time")
    )


def get_max_partition_size(df):
    df.sparkSession.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return max(
        Counter(
            row.task for row in df.withColumn("task", spark_partition_id()).collect()
        ).values()
    )


@pytest.mark.parametrize("copies", [0, 150])
def test_running_and_overall_totals(any_slicing, copies):
    rows = generate_skewed_rows(copies)
    df = frame(any_slicing, SCHEMA, rows)
    totals_df = with_totals(
        df,
        plan_slices(df, ["key"], ["time"]),
        ORDER,
        {"so_far": "value", "number": "1"},
        {"whole": "value"},
    )
    assert to_row_multiset(totals_df) == Counter(
        (*row, total(group[:row_number]), row_number, total(group))
        for group in group_and_sort_rows(rows)
        for row_number, row in enumerate(group, 1)
    )


@pytest.mark.parametrize("copies", [0, 150])
def test_previous_row(any_slicing, copies):
    rows = generate_skewed_rows(copies)
    df = frame(any_slicing, SCHEMA, rows)
    assert to_row_multiset(
        with_previous_row(df, plan_slices(df, ["key"], ["time"]), ORDER)
    ) == Counter(
        (*row, group[index - 1][1:] if index else None)
        for group in group_and_sort_rows(rows)
        for index, row in enumerate(group)
    )


@pytest.mark.parametrize("copies", [0, 150])
def test_trailing_sums(any_slicing, copies):
    rows = [row for row in generate_skewed_rows(copies) if None not in row[1:]]
    df = frame(any_slicing, SCHEMA, rows)
    measures = {"rows": TrailingSum("1", 10), "recent": TrailingSum("value", 200)}

    def get_window_rows(row, span):
        return [
            other
            for other in rows
            if other[0] == row[0] and row[1] - span < other[1] <= row[1]
        ]

    trailing_df = with_trailing_sums(
        df, plan_slices(df, ["key"], ["time"]), "time", measures
    )
    assert to_row_multiset(trailing_df) == Counter(
        (*row, len(get_window_rows(row, 10)), total(get_window_rows(row, 200)))
        for row in rows
    )


@pytest.mark.parametrize("copies", [0, 150])
def test_ranks(any_slicing, copies):
    rows = generate_skewed_rows(copies)

    def rank(value, values):
        return 1 + sum(
            other is not None and (value is None or other > value) for other in values
        )

    ranked_df = with_ranks(
        frame(any_slicing, SCHEMA, rows),
        {"a": Ranking("time"), "b": Ranking("value", ["key"])},
        count_as="n",
    )
    assert to_row_multiset(ranked_df) == Counter(
        (
            key,
            time,
            value,
            rank(time, [row[1] for row in rows]),
            rank(value, [row[2] for row in rows if row[0] == key]),
            len(rows),
        )
        for key, time, value in rows
    )


def test_top_ranked_keeps_ties(spark):
    df = frame(
        spark,
        SCHEMA,
        [("a", 1, 9), ("a", 2, 5), ("a", 3, 5), ("a", 4, 1), (None, 5, 0)],
    )
    top_df = filter_top_ranked(df, Ranking("value", ["key"]), 2, "place")
    assert to_row_multiset(top_df, "time", "place") == Counter(
        [(1, 1), (2, 2), (3, 2), (5, 1)]
    )


def test_salted_joins_match_unsalted_joins(any_slicing):
    df = frame(any_slicing, SCHEMA, generate_skewed_rows(0))
    owners_df = frame(
        any_slicing,
        {"key": "string", "owner": "int"},
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4)],
    )
    slice_plan = plan_slices(df, ["key"], ["time"])
    assert to_row_multiset(
        slice_plan.left_join(df, owners_df).drop(SLICE)
    ) == to_row_multiset(df.join(owners_df, "key", "left"))
    assert to_row_multiset(
        slice_plan.only_groups(df, owners_df).drop(SLICE)
    ) == to_row_multiset(df.where("key IN ('hot', 'a') OR key IS NULL"))


def test_only_hot_key_is_sliced(spark):
    df = create_skewed_df(spark)
    slice_sizes = to_row_multiset(
        plan_slices(df, ["key"], ["time"]).label(df), "key", SLICE
    )
    assert {key for key, slice_id in slice_sizes if slice_id} == {-1}
    assert max(slice_sizes.values()) < 600


@pytest.mark.parametrize("time", ["id", "0L"], ids=["distinct rows", "exact copies"])
def test_hot_key_is_distributed_across_partitions(spark, time):
    df = create_skewed_df(spark, time=time)
    assert (
        get_max_partition_size(
            with_totals(
                df, plan_slices(df, ["key"], ["time"]), ["time"], {"number": "1"}
            )
        )
        < 6_000
    )


def test_large_tie_group_is_ranked_across_partitions(spark):
    assert (
        get_max_partition_size(
            with_ranks(create_skewed_df(spark), {"place": Ranking("key")})
        )
        < 9_000
    )


def test_sessionizer_groups_events_within_gap_and_merges_late_events(spark):
    def make_events(*offset_seconds):
        return (
            spark.range(1)
            .selectExpr("'a' AS key", f"explode(array{offset_seconds}) AS s")
            .selectExpr(
                "key",
                "timestampadd(SECOND, s, TIMESTAMP_NTZ '2024-01-01 23:59:00') AS at",
            )
        )

    sessionizer = Sessionizer(["key"], "at", 60, {"events": "count(*)"})
    sessions_df = sessionizer.of(make_events(0, 0, 60, 120, 181, 400))
    assert [row.events for row in sessions_df.orderBy("started_at").collect()] == [
        4,
        1,
        1,
    ]
    merged_df = sessionizer.merge(
        sessions_df.unionByName(sessionizer.fragments(make_events(30, 150)))
    )
    assert [row.events for row in merged_df.orderBy("started_at").collect()] == [7, 1]
