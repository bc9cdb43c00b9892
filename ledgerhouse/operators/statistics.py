"""Exact per-group statistics computed from value counts, so no group is held in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr

from ledgerhouse.functions.columns import derive, summarize


def weighted_mode(value: str, weight: str) -> Column:
    """Aggregate to the non-null value with the highest weight, breaking ties by the smallest value."""
    return expr(
        f"min_by({value}, if({value} IS NULL, NULL, struct(-{weight}, {value})))"
    )


def commonest(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Return each group's mode, its most frequent non-null value."""
    return summarize(
        summarize(df, [*keys, value], _rows="count(*)"),
        keys,
        **{name: weighted_mode(value, "_rows")},
    )


def with_median_flag(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add an ``is_middle`` flag to value counts. The mean of a group's flagged values is its median."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    non_null_count = expr(f"sum(if({value_col} IS NULL, 0, {count_col}))")
    cumulative_df = derive(
        histogram_df,
        _through=non_null_count.over(window),
        _total=non_null_count.over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    )
    is_middle = f"{value_col} IS NOT NULL AND _total BETWEEN 2 * (_through - {count_col}) AND 2 * _through"
    return derive(cumulative_df, is_middle=is_middle).drop("_through", "_total")
