"""Running totals, lags and trailing sums that split skewed groups into slices.

``order_by`` is a list of columns, sorted ascending with nulls last. It must start with the leading
sort expressions of the accompanying slice plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    lag,
    max_by,
    rand,
    struct,
    zeroifnull,
)

from ledgerhouse.functions.columns import conform_to_schema, derive, summarize
from ledgerhouse.operators.joins import DeferredJoin, join_null_safe, totals
from ledgerhouse.operators.slicing import SLICE, SlicePlan, plan_slices, sort_key
from ledgerhouse.session import materialize

_TIE_BREAK = "_tie_break"

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class TrailingSum(NamedTuple):
    """The sum of a non-null SQL expression over the last ``span`` units of time."""

    value: str
    span: int


def add_null_safe(left: str, right: str) -> Column:
    """Add two partial sums with SQL ``sum`` semantics: the result is null only if both are null."""
    return F.expr(f"coalesce({left} + {right}, {left}, {right})")


def with_totals(
    df: DataFrame,
    plan: SlicePlan,
    order_by: Sequence[str],
    running: Mapping[str, str] | None = None,
    overall: Mapping[str, str] | None = None,
    origin: DeferredJoin | None = None,
) -> DataFrame:
    """Add per-group sums of SQL expressions: ``running`` up to the current row, ``overall`` over the whole group.

    If ``df`` comes from a join, pass that join as ``origin`` to compute the slice totals before joining.
    """
    running, overall = running or {}, overall or {}
    if plan.has_uncut_ties:
        (df, plan, order_by), origin = (
            _slice_with_tiebreaker(df, plan.keys, order_by),
            None,
        )
    sums = {name: f"sum({value})" for name, value in {**running, **overall}.items()}
    window = _within_slice_window(plan, order_by)
    cumulative = window.rowsBetween(*_RUNNING_FRAME)
    unbounded = window.rowsBetween(*_UNBOUNDED_FRAME)
    window_sums = {
        name: F.expr(expr).over(cumulative if name in running else unbounded)
        for name, expr in sums.items()
    }
    if not plan.cuts:
        return df.withColumns(window_sums)

    labelled_fact = (
        replace(origin, rows=plan.label(origin.rows)) if origin else plan.label(df)
    )
    slices_df = totals(labelled_fact.where(plan.is_cut), plan.columns, **sums)
    preceding, full = (
        _cross_slice_window(plan).rowsBetween(*frame)
        for frame in (_PRECEDING_FRAME, _UNBOUNDED_FRAME)
    )
    carry_df = derive(
        slices_df,
        **{
            name: F.sum(name).over(preceding if name in running else full)
            for name in sums
        },
    )
    merge_exprs = {name: add_null_safe(f"_carried.{name}", name) for name in running}
    merge_exprs |= {name: coalesce(f"_carried.{name}", name) for name in overall}
    return _apply_slice_carryover(
        plan.shuffle(df).withColumns(window_sums), carry_df, plan, merge_exprs
    )


def with_previous_row(
    df: DataFrame, plan: SlicePlan, order_by: Sequence[str], name: str = "previous"
) -> DataFrame:
    """Add a struct with the ``order_by`` columns of the previous row in the group, or null for the first row."""
    order_values = struct(*order_by)
    if plan.has_uncut_ties:
        df, plan, order_by = _slice_with_tiebreaker(df, plan.keys, order_by)
    previous_row = lag(order_values).over(_within_slice_window(plan, order_by))
    if not plan.cuts:
        return df.withColumn(name, previous_row)

    last_row = max_by(order_values, F.expr(sort_key(order_by)))
    slices_df = summarize(
        plan.label(df.where(plan.is_cut)), plan.columns, **{name: last_row}
    )
    carry_df = slices_df.withColumn(name, lag(name).over(_cross_slice_window(plan)))
    merge_exprs = {name: coalesce(name, f"_carried.{name}")}
    return _apply_slice_carryover(
        plan.shuffle(df).withColumn(name, previous_row), carry_df, plan, merge_exprs
    )


def with_trailing_sums(
    df: DataFrame, plan: SlicePlan, time_col: str, measures: Mapping[str, TrailingSum]
) -> DataFrame:
    """Add per-group sums over the trailing interval ``(time_col - span, time_col]``.

    ``time_col`` must be a non-null integer column. The cost is linear in the row count, regardless of window size.
    """
    if not plan.cuts:
        return _trailing_by_difference(df, plan.keys, time_col, measures)
    non_skewed_df = _trailing_by_difference(
        df.where(~plan.is_cut), plan.keys, time_col, measures
    )
    skewed_df = _trailing_by_sweep(
        materialize(df.where(plan.is_cut)), plan.keys, time_col, measures
    )
    return non_skewed_df.unionByName(skewed_df)


def _within_slice_window(plan: SlicePlan, order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*plan.columns).orderBy(*map(asc_nulls_last, order_by))


def _cross_slice_window(plan: SlicePlan) -> WindowSpec:
    return Window.partitionBy(*plan.keys).orderBy(SLICE)


def _apply_slice_carryover(
    df: DataFrame,
    carry_df: DataFrame,
    plan: SlicePlan,
    merge_exprs: Mapping[str, Column],
) -> DataFrame:
    """Combine per-slice results with the carryover from the group's other slices.

    ``carry_df`` has one row per slice of a skewed group, so ``MAX_SLICES`` bounds the broadcast size.
    ``merge_exprs`` computes the final columns from the per-slice values and the ``_carried`` struct.
    """
    # Cast back: a sum of sums widens to precision 38, and Spark drops a decimal place when it adds such values.
    cast_df = conform_to_schema(
        carry_df,
        {name: sql_type for name, sql_type in df.dtypes if name in carry_df.columns},
    )
    packed_df = cast_df.select(*plan.columns, struct(*merge_exprs).alias("_carried"))
    merged_df = derive(
        join_null_safe(df, broadcast(packed_df), plan.columns, "left"), **merge_exprs
    )
    return merged_df.drop("_carried", SLICE, _TIE_BREAK)


def _slice_with_tiebreaker(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, SlicePlan, Sequence[str]]:
    """Replan slices on the full sort order when the leading columns cannot split a group.

    A random tiebreaker separates exact duplicates. It is materialized so that every pass sees the same values.
    """
    df = materialize(df.drop(SLICE).withColumn(_TIE_BREAK, rand()))
    order_by = [*order_by, _TIE_BREAK]
    return df, plan_slices(df, keys, order_by), order_by


def _trailing_by_difference(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Mapping[str, TrailingSum],
) -> DataFrame:
    """Compute trailing sums by subtracting two cumulative sums. A sliding frame would be re-summed for every row."""
    window = Window.partitionBy(*keys).orderBy(time_col)

    def cumsum(value: str, offset: int) -> Column:
        return zeroifnull(
            F.expr(f"sum({value})").over(
                window.rangeBetween(Window.unboundedPreceding, -offset)
            )
        )

    return derive(
        df,
        **{
            name: cumsum(value, 0) - cumsum(value, span)
            for name, (value, span) in measures.items()
        },
    )


def _trailing_by_sweep(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Mapping[str, TrailingSum],
) -> DataFrame:
    """Compute trailing sums as a running total of deltas: add each value at its time and subtract it a span later."""
    delays = ", ".join(
        map(str, sorted({0, *(measure.span for measure in measures.values())}))
    )
    delta_exprs = [
        f"CASE _delay WHEN 0 THEN {value} WHEN {span} THEN -({value}) END AS {name}"
        for name, (value, span) in measures.items()
    ]
    events_df = df.selectExpr(
        "*", f"explode(array({delays}, NULL)) AS _delay"
    ).selectExpr(
        *keys,
        f"{time_col} + coalesce(_delay, 0) AS _at",
        "_delay IS NULL AS _reads",
        f"if(_delay IS NULL, struct({', '.join(df.columns)}), NULL) AS _row",
        *delta_exprs,
    )
    order_by = ["_at", "_reads"]
    totals_df = with_totals(
        events_df,
        plan_slices(events_df, keys, order_by),
        order_by,
        {name: name for name in measures},
    )
    return totals_df.where("_reads").select("_row.*", *measures)
