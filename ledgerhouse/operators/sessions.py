"""Sessionize events: a new session starts when the gap between consecutive events exceeds a limit.

Spark's built-in session window sorts all events for a key in one task. This module first aggregates
them into time buckets as wide as the maximum gap. Events in a bucket always share a session, so even
a heavily skewed key contributes at most one row per bucket to the sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor

from ledgerhouse.functions.columns import derive, merging, summarize
from ledgerhouse.functions.dates import epoch_seconds
from ledgerhouse.operators.partitioning import repartition_by_row_count


@dataclass(frozen=True)
class Sessionizer:
    """Builds sessions per ``keys``, each with ``started_at``, ``ended_at`` and mergeable ``measures``."""

    keys: Sequence[str]
    time: str
    max_gap_seconds: int
    measures: Mapping[str, str]

    def of(self, events_df: DataFrame, row_count: int | None = None) -> DataFrame:
        """Build complete sessions. ``row_count`` sizes the partitions; pass an upper bound if counting is expensive."""
        row_count = events_df.count() if row_count is None else row_count
        return self.merge(
            repartition_by_row_count(self.fragments(events_df), self.keys, row_count)
        )

    def fragments(self, events_df: DataFrame) -> DataFrame:
        """Build partial sessions with the same schema as complete ones. Events with a null key or time are dropped."""
        valid_df = events_df.dropna(subset=[*self.keys, self.time])
        bucketed_df = derive(
            valid_df, _slot=floor(epoch_seconds(self.time) / self.max_gap_seconds)
        )
        return summarize(
            bucketed_df, [*self.keys, "_slot"], **self._all_measures()
        ).drop("_slot")

    def merge(self, fragments_df: DataFrame) -> DataFrame:
        """Merge partial or existing sessions that overlap or are within the maximum gap of each other."""
        window = Window.partitionBy(*self.keys).orderBy("started_at")
        max_previous_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        with_previous_end_df = derive(fragments_df, _reach=max_previous_end)
        gap_count = expr(
            f"count_if(started_at > _reach + INTERVAL {self.max_gap_seconds} SECONDS)"
        )
        numbered_df = derive(with_previous_end_df, _session=gap_count.over(window))
        return summarize(
            numbered_df, [*self.keys, "_session"], **merging(self._all_measures())
        ).drop("_session")

    def _all_measures(self) -> dict[str, str]:
        return {
            "started_at": f"min({self.time})",
            "ended_at": f"max({self.time})",
            **self.measures,
        }
