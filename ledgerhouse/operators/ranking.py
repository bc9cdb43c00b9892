"""Exact ranking over a whole table or a few large groups, without a single-task sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, lit, rank

from ledgerhouse.functions.columns import derive, summarize
from ledgerhouse.operators.joins import join_null_safe
from ledgerhouse.operators.slicing import SLICE, SlicePlan, plan_slices
from ledgerhouse.session import materialize


class Ranking(NamedTuple):
    """A SQL ``rank()`` within each group, ordered by ``value`` descending with nulls last."""

    value: str
    within: Sequence[str] = ()


def with_ranks(
    df: DataFrame, rankings: Mapping[str, Ranking], count_as: str | None = None
) -> DataFrame:
    """Add one column per ranking and, optionally, the total row count as the column ``count_as``."""
    base_df = materialize(df)
    row_count = base_df.count()
    ranked_df = base_df
    for rank_col, (value, group_cols) in rankings.items():
        plan = plan_slices(base_df, group_cols, [f"-({value})"], row_count)
        if plan.cuts:
            ranked_df = _rank_in_slices(ranked_df, base_df, plan, value, rank_col)
        else:
            # No group is too large for one task, so a plain window is enough.
            ranked_df = derive(ranked_df, **{rank_col: _rank_sql(value, group_cols)})
    return (
        ranked_df.withColumn(count_as, lit(row_count).cast("bigint"))
        if count_as
        else ranked_df
    )


def filter_top_ranked(
    df: DataFrame, ranking: Ranking, max_rank: int, rank_col: str
) -> DataFrame:
    """Return the rows ranked up to ``max_rank``, including ties. Spark prunes the rest before the shuffle."""
    window = Window.partitionBy(*ranking.within).orderBy(desc(expr(ranking.value)))
    top_df = df.withColumn(rank_col, rank().over(window)).where(
        f"{rank_col} <= {max_rank}"
    )
    return derive(top_df, **{rank_col: f"CAST({rank_col} AS BIGINT)"})


def _rank_sql(value: str, partition_cols: Sequence[str]) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    )
    return f"CAST(rank() OVER ({partition_clause} ORDER BY {value} DESC NULLS LAST) AS BIGINT)"


def _rank_in_slices(
    df: DataFrame, base_df: DataFrame, plan: SlicePlan, value: str, rank_col: str
) -> DataFrame:
    """Rank within each slice, then offset by the row count of the preceding slices.

    A very frequent value, such as a zero balance, ends up as a slice boundary. It gets a dedicated
    slice in which every row has rank 1, so those rows can be salted across any number of tasks.
    """

    def assign_slices(input_df: DataFrame) -> DataFrame:
        flagged_df = plan.label(input_df).withColumn("_tied", plan.sits_on_cut())
        return derive(flagged_df, **{SLICE: f"2 * {SLICE} - int(_tied)"})

    slice_keys = plan.columns
    preceding_window = (
        Window.partitionBy(*plan.keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts_df = summarize(
        assign_slices(base_df.where(plan.is_cut)), slice_keys, _ahead="count(*)"
    )
    offsets_df = counts_df.withColumn("_ahead", F.sum("_ahead").over(preceding_window))

    salted_df = derive(
        assign_slices(df), _salt="if(_tied, spark_partition_id(), 0)"
    ).repartition(*slice_keys, "_salt")
    local_ranks_df = derive(
        salted_df, **{rank_col: _rank_sql(value, [*slice_keys, "_salt"])}
    )
    # There is one offset per slice, so MAX_SLICES bounds the broadcast size.
    ranks_df = join_null_safe(local_ranks_df, broadcast(offsets_df), slice_keys, "left")
    return derive(ranks_df, **{rank_col: f"{rank_col} + coalesce(_ahead, 0)"}).drop(
        SLICE, "_tied", "_salt", "_ahead"
    )
