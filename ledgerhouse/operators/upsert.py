"""Upserts into stored tables. Each upsert writes only its batch and a list of the rows it replaces."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerhouse.functions.columns import (
    ColumnTypes,
    conform_to_schema,
    derive,
    summarize,
)
from ledgerhouse.operators.slicing import filter_by_groups
from ledgerhouse.session import materialize
from ledgerhouse.sources.schemas import RECEIVED_DATE
from ledgerhouse.sources.table import (
    ROW,
    NULL_DATE_PARTITION,
    MonthlyPartitioning,
    Snapshot,
    Table,
)

LAST_DELIVERY = "last_delivery"


class OnSchemaChange(Enum):
    """How to handle a batch whose schema differs from the table's."""

    SYNC = "the table takes the batch's columns"
    IGNORE = "the table keeps its columns"


@dataclass(frozen=True)
class ReplaceSpec:
    """Specifies which existing rows a batch replaces: those whose ``key`` appears in the batch.

    Null keys never match unless ``null_is_a_key`` is set. In a table partitioned by month,
    ``only_from`` preserves rows with an earlier or null date, and ``all_after`` also replaces every
    row with a later date, regardless of key.
    """

    key: str
    null_is_a_key: bool = False
    only_from: date | None = None
    all_after: date | None = None


@dataclass(frozen=True)
class SchemaChanges:
    """Differences between the batch and table schemas, with columns matched by name."""

    added: list[str]
    removed: list[str]
    retyped: list[str]

    @classmethod
    def between(
        cls, table_schema: ColumnTypes, batch_schema: ColumnTypes
    ) -> SchemaChanges:
        return cls(
            added=[name for name in batch_schema if name not in table_schema],
            removed=[name for name in table_schema if name not in batch_schema],
            retyped=[
                name
                for name in batch_schema
                if table_schema.get(name, batch_schema[name]) != batch_schema[name]
            ],
        )


def upsert(
    table: Table,
    batch_df: DataFrame,
    spec: ReplaceSpec,
    on_schema_change: OnSchemaChange = OnSchemaChange.IGNORE,
    *,
    rebalance: bool = True,
    **progress: str | int,
) -> Table:
    """Atomically delete the existing rows that the batch replaces and insert the whole batch.

    ``rebalance`` controls how the batch is written; see :meth:`Table.write`.
    """
    snapshot = table.current()
    if snapshot is None:
        return table.replace(batch_df, rebalance=rebalance, **progress)

    changes = SchemaChanges.between(snapshot.layout, dict(batch_df.dtypes))
    keep_schema = on_schema_change is OnSchemaChange.IGNORE
    if keep_schema and changes.removed:
        raise ValueError(
            f"The batch lacks columns of {table.path}: {', '.join(changes.removed)}"
        )
    inserted = table.write(
        conform_to_schema(batch_df, snapshot.layout) if keep_schema else batch_df,
        rebalance,
    )
    retained = table.without(
        snapshot, _find_replaced_rows(table, snapshot, table.read(inserted), spec)
    )
    # Old files read added columns as null. Dropped columns need a rewrite, or re-adding one would restore its values.
    if not keep_schema and (changes.removed or changes.retyped):
        widened_df = derive(
            table.read(retained), **dict.fromkeys(changes.added, "NULL")
        )
        retained = retained.within(set()) + table.write(
            conform_to_schema(widened_df, inserted.layout)
        )
    table.publish(replace(retained, layout=inserted.layout) + inserted, **progress)
    return table


def get_latest_date(table: Table) -> date | None:
    """Return the latest date in a table partitioned by month, read from its last non-empty partition."""
    snapshot = table.current()
    for month in sorted(
        set(snapshot.folders.values()) - {NULL_DATE_PARTITION} if snapshot else (),
        reverse=True,
    ):
        if (
            latest_date := table.read(snapshot.only(month.__eq__))
            .agg(F.max(table.partitioning.column))
            .first()[0]
        ):
            return latest_date
    return None


def filter_after_latest_date(df: DataFrame, table: Table) -> DataFrame:
    """Return the rows strictly after the latest date in a table partitioned by month, or all rows if it is empty."""
    snapshot = table.current()
    if snapshot is None or not snapshot.folders:
        return df
    row_date = col(table.partitioning.column)
    latest_date = get_latest_date(table)
    return df.where(row_date > latest_date if latest_date else row_date.isNotNull())


def last_delivery(table: Table) -> date | None:
    """Return the date of the last delivery applied to the table."""
    iso_date = table.progress(LAST_DELIVERY)
    return date.fromisoformat(iso_date) if iso_date else None


def apply_deliveries(
    table: Table, df: DataFrame, key: str, through: date | None = None
) -> Table:
    """Upsert the daily deliveries not yet applied to the table, up to and including ``through`` if given.

    Each delivery replaces all rows for its keys, so only the latest delivery per key matters and
    any backlog can be applied in a single upsert.
    """
    received_date = col(RECEIVED_DATE)
    watermark = last_delivery(table)
    backlog_df = df.where(received_date > watermark) if watermark else df
    backlog_df = backlog_df.where(received_date <= through) if through else backlog_df
    new_watermark = backlog_df.agg(F.max(received_date)).first()[0]
    if new_watermark is None:
        return table

    latest_dates_df = materialize(
        summarize(backlog_df, [key], **{RECEIVED_DATE: F.max(received_date)})
    )
    latest_records_df = backlog_df.join(
        latest_dates_df, [key, RECEIVED_DATE], "left_semi"
    )
    batch_df = backlog_df.where(col(key).isNull()).unionByName(latest_records_df)
    return upsert(
        table, batch_df, ReplaceSpec(key), **{LAST_DELIVERY: new_watermark.isoformat()}
    )


def _find_replaced_rows(
    table: Table, snapshot: Snapshot, batch_df: DataFrame, spec: ReplaceSpec
) -> DataFrame:
    """Return the existing rows that a batch replaces, with their locations. Only the key and date columns are read."""
    keys_df = batch_df.select(spec.key).distinct()
    keys_df = keys_df if spec.null_is_a_key else keys_df.dropna()
    df = (
        _read_rows_since(table, snapshot, spec.only_from)
        if spec.only_from
        else table.located(snapshot)
    )
    if spec.all_after is None:
        return filter_by_groups(df, keys_df, spread_by=ROW)
    row_date = col(table.partitioning.column)
    matched_df = filter_by_groups(
        df.where(row_date.isNull() | (row_date <= spec.all_after)),
        keys_df,
        spread_by=ROW,
    )
    return matched_df.unionByName(
        _read_rows_since(table, snapshot, spec.all_after + timedelta(days=1))
    )


def _read_rows_since(table: Table, snapshot: Snapshot, start_date: date) -> DataFrame:
    pruned_snapshot = snapshot.only(
        lambda month: month >= MonthlyPartitioning.number_of(start_date)
    )
    return table.located(pruned_snapshot).where(
        col(table.partitioning.column) >= start_date
    )
