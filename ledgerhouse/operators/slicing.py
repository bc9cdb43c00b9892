"""Handle data skew by splitting groups that are too large for one task into ordered slices.

A window processes each group in a single task, and one clearing account can hold a third of a bank's
rows. A small sample identifies skewed groups and evenly spaced boundaries in their sort order. Windows
then run per slice and add the carryover from preceding slices. The boundaries only affect load
balancing: any choice of boundaries gives the same result.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    from_json,
    get,
    lit,
    row_number,
    sequence,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from ledgerhouse.functions.columns import derive
from ledgerhouse.operators.joins import (
    MAX_BROADCAST_ROWS,
    DeferredJoin,
    join_null_safe,
    apply_bloom_filter,
)
from ledgerhouse.operators.partitioning import repartition_by_row_count
from ledgerhouse.operators.search import with_bucket
from ledgerhouse.session import materialize, get_shuffle_partitions

SLICE = "_slice"

# Groups up to this many rows are never split: the extra passes would cost more than they save.
LARGE_GROUP_ROWS_SETTING = "spark.ledgerhouse.largeGroupRows"
LARGE_GROUP_ROWS = 50_000

# Groups smaller than this fraction of an average shuffle partition are not split either.
LARGE_GROUP_SHARE = 0.25

# Slices are hash partitioned, so a skewed group needs enough of them to be distributed evenly.
MIN_SLICES_PER_GROUP = 8

# Caps the number of boundaries and per-slice totals that are broadcast, regardless of input size.
MAX_SLICES = 200_000

SAMPLES_PER_SLICE = 10


@dataclass(frozen=True)
class SlicePlan:
    """Slice boundaries for the skewed groups of ``keys``, along their ``leading`` sort expressions.

    ``cuts`` holds the sorted boundaries as (group hash, JSON-encoded position) pairs.
    ``expected_rows``, if given, sizes the partitions in :meth:`shuffle`.
    """

    keys: Sequence[str]
    leading: Sequence[str]
    cuts: Sequence[tuple[int, str]] = ()
    position_type: DataType | None = None
    expected_rows: int = 0

    @property
    def columns(self) -> list[str]:
        """The window partition columns: the keys, plus the slice number if any group is split."""
        return [*self.keys, SLICE] if self.cuts else list(self.keys)

    @property
    def has_uncut_ties(self) -> bool:
        """Whether enough rows tie on all leading sort expressions to form a skewed group on their own."""
        return max(Counter(self.cuts).values(), default=0) >= MIN_SLICES_PER_GROUP

    @cached_property
    def is_cut(self) -> Column:
        """Whether a row belongs to a skewed group."""
        return F.expr(
            f"{_group_hash(self.keys)} IN ({', '.join(f'{group_hash}L' for group_hash in self._spans)})"
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's slice number, which is non-decreasing in its group's sort order."""
        if not self.cuts or SLICE in df.columns:
            return df
        positioned_df = df.withColumn(
            "_position", when(self.is_cut, _position(self.keys, self.leading))
        )
        return with_bucket(
            positioned_df, SLICE, "_position", [position for _, position in self.cuts]
        ).drop("_position")

    def shuffle(self, df: DataFrame) -> DataFrame:
        """Repartition by group and slice. Otherwise Spark would reuse an existing partitioning by group alone."""
        return repartition_by_row_count(
            self.label(df), self.columns, self.expected_rows
        )

    def sits_on_cut(self) -> Column:
        """Return whether a labelled row ties with the lower boundary of its slice."""
        return get(self._cut_points, col(SLICE) - 1).eqNullSafe(
            _position(self.keys, self.leading)
        )

    def left_join(self, df: DataFrame, dimension_df: DataFrame) -> DataFrame:
        """Left join on the keys, salted by slice, so that a subsequent window reuses the shuffle."""
        return self.label(df).join(
            self._for_each_slice(dimension_df), self.columns, "left"
        )

    def only_groups(self, df: DataFrame, groups_df: DataFrame | None) -> DataFrame:
        """Filter to the groups in ``groups_df`` with a null-safe semi join, or return all rows if it is None."""
        return df if groups_df is None else self.join_groups(df, groups_df, "left_semi")

    def join_groups(self, df: DataFrame, groups_df: DataFrame, how: str) -> DataFrame:
        """Join group-level rows using null-safe equality, salted by slice."""
        return join_null_safe(
            self.label(df), self._for_each_slice(groups_df), self.columns, how
        )

    def _for_each_slice(self, dimension_df: DataFrame) -> DataFrame:
        """Replicate the dimension rows of each skewed group once per slice."""
        if not self.cuts:
            return dimension_df
        slice_ranges = from_json(
            lit(json.dumps(self._spans)), "map<string, array<int>>"
        )
        slice_range = slice_ranges[F.expr(_group_hash(self.keys)).cast("string")]
        slice_numbers = when(
            self.is_cut, sequence(slice_range[0], slice_range[1])
        ).otherwise(lit([0]))
        return dimension_df.withColumn(SLICE, explode(slice_numbers))

    @cached_property
    def _cut_points(self) -> Column:
        positions = ",".join(position for _, position in self.cuts)
        return from_json(lit(f"[{positions}]"), ArrayType(self.position_type))

    @cached_property
    def _spans(self) -> dict[int, list[int]]:
        """The first and last slice number of each skewed group, keyed by group hash."""
        slice_ranges: dict[int, list[int]] = {}
        for index, (group_hash, _) in enumerate(self.cuts):
            slice_ranges.setdefault(group_hash, [index, index])[1] = index + 1
        return slice_ranges


def plan_slices(
    df: DataFrame,
    keys: Sequence[str],
    sort_exprs: Sequence[str],
    row_count: int | None = None,
) -> SlicePlan:
    """Sample ``df`` to find groups that are too large for one task and choose their slice boundaries.

    Only the key and sort columns are read. Pass the cheapest DataFrame that has them, such as a
    table before its joins; the plan applies to any DataFrame with those columns.
    """
    row_count = df.count() if row_count is None else row_count
    slice_size = _rows_per_slice(df.sparkSession, row_count)
    if row_count <= slice_size * MIN_SLICES_PER_GROUP:
        return SlicePlan(keys, sort_exprs)

    stride = min(SAMPLES_PER_SLICE, slice_size)
    # Unlike sample(), a filter is pushed down below the projections, so only sampled rows are cleaned.
    sample_df = df.where(f"rand(0) < {stride} / {slice_size}").select(
        _position(keys, sort_exprs).alias("position")
    )
    sample_df = derive(sample_df, group="position.group")
    window = Window.partitionBy("group")
    boundary_rows = (
        derive(
            sample_df,
            sampled=count("*").over(window),
            earlier=row_number().over(window.orderBy("position")) - 1,
        )
        .where(
            f"sampled > {stride * MIN_SLICES_PER_GROUP} AND earlier > 0 AND earlier % {stride} = 0"
        )
        .select("group", "earlier", to_json("position"))
        .collect()
    )
    boundaries = [
        (group_hash, position) for group_hash, _, position in sorted(boundary_rows)
    ]
    return SlicePlan(
        keys, sort_exprs, boundaries, sample_df.schema["position"].dataType
    )


def salted_join(join: DeferredJoin, spread_by: str) -> DataFrame:
    """Apply a deferred join, salting skewed keys by ``spread_by`` to distribute them across tasks."""
    return (
        plan_slices(join.rows, [join.on], [spread_by])
        .left_join(join.rows, join.dimension)
        .drop(SLICE)
    )


def lookup_join(join: DeferredJoin, spread_by: str) -> DataFrame:
    """Apply a deferred join to a narrow, usually small dimension: broadcast if small enough, otherwise salted."""
    dimension_df = materialize(join.dimension)
    if dimension_df.count() <= MAX_BROADCAST_ROWS:
        return join.rows.join(broadcast(dimension_df), join.on, "left")
    return salted_join(
        DeferredJoin(materialize(join.rows), dimension_df, join.on), spread_by
    )


def filter_by_groups(df: DataFrame, groups_df: DataFrame, spread_by: str) -> DataFrame:
    """Filter to the groups in ``groups_df`` with a null-safe semi join: broadcast if small enough, otherwise salted."""
    keys_df = materialize(groups_df)
    if (group_count := keys_df.count()) <= MAX_BROADCAST_ROWS:
        return join_null_safe(df, broadcast(keys_df), keys_df.columns, "left_semi")
    plan = plan_slices(df, keys_df.columns, [spread_by])
    return plan.only_groups(apply_bloom_filter(df, keys_df, group_count), keys_df).drop(
        SLICE
    )


def get_large_group_threshold(spark: SparkSession) -> int:
    """Return the row count up to which a group is never split."""
    return int(spark.conf.get(LARGE_GROUP_ROWS_SETTING, str(LARGE_GROUP_ROWS)))


def sort_key(sort_exprs: Sequence[str]) -> str:
    """Return SQL for a struct that sorts by ``sort_exprs``, ascending with nulls last."""
    fields = (
        f"({expr}) IS NULL AS null{i}, {expr} AS value{i}"
        for i, expr in enumerate(sort_exprs)
    )
    return f"struct({', '.join(fields)})"


def _rows_per_slice(spark: SparkSession, row_count: int) -> int:
    threshold = max(
        get_large_group_threshold(spark),
        LARGE_GROUP_SHARE * row_count / get_shuffle_partitions(spark),
    )
    return math.ceil(max(threshold / MIN_SLICES_PER_GROUP, row_count / MAX_SLICES))


def _group_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys) or '0'})"


def _position(keys: Sequence[str], sort_exprs: Sequence[str]) -> Column:
    return F.expr(
        f"struct({_group_hash(keys)} AS group, {sort_key(sort_exprs)} AS place)"
    )
