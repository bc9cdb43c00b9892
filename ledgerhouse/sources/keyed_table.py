"""A table with one current row per key, optimized for small, frequent upserts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from ledgerhouse.functions.columns import ColumnTypes, summarize
from ledgerhouse.sources.table import Snapshot, Table

_REVISION = "_revision"


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A merge-on-read table that is compacted after every ``compact_after`` upserts.

    A micro-batch's keys are spread across the whole table, so copy-on-write would amount to a full
    rewrite. With merge-on-read, the cost of an upsert is proportional to its batch size.
    """

    key: str
    compact_after: int = 20

    def create(self, schema: ColumnTypes) -> None:
        super().create({**schema, _REVISION: "int"})

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        snapshot = snapshot or self.current()
        rows = super().read(snapshot)
        if snapshot.progress.get(_REVISION, 0) <= 1:
            return rows
        latest_row = max_by(struct(*rows.columns), _REVISION)
        return summarize(self.located(snapshot), [self.key], current=latest_row).select(
            "current.*"
        )

    def upsert(self, rows: DataFrame, **progress: str | int) -> None:
        """Insert or replace ``rows``, which must be unique by key."""
        revision = (self.progress(_REVISION) or 0) + 1
        self.append(
            rows.withColumn(_REVISION, lit(revision)),
            **progress,
            **{_REVISION: revision},
        )
        if revision > self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table, keeping only the latest row for each key."""
        self.replace(
            self.read().withColumn(_REVISION, lit(1)),
            **{**self.current().progress, _REVISION: 1},
        )
