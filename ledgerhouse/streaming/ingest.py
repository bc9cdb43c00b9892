"""Streaming ingestion: load export files into a typed table and deduplicate incoming transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerhouse.functions.columns import conform_to_schema, summarize
from ledgerhouse.functions.text import fingerprint
from ledgerhouse.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    filter_by_batch_keys,
)
from ledgerhouse.session import materialize
from ledgerhouse.sources.csv_records import (
    parse_lines,
    rejected_lines,
    to_typed_records,
)
from ledgerhouse.sources.export_files import number_lines, watch_export_folder
from ledgerhouse.sources.schemas import get_load_schema
from ledgerhouse.sources.table import FOLDER, MonthlyPartitioning, Table
from ledgerhouse.streaming.live_table import (
    LAST_BATCH_KEY,
    StreamingTable,
    is_batch_committed,
)


def csv_ingest(
    export_folder: str, feed: str, table: Table, quarantine: Table, **options: str | int
) -> StreamingTable:
    """Append each new file's valid lines to ``table`` and its invalid lines to the stream's dedicated ``quarantine``."""
    schema = get_load_schema(feed)

    def write_batch(table: Table, batch: DataFrame, **progress: int) -> None:
        lines = number_lines(parse_lines(batch, schema))
        # The quarantine is committed before the target table, so on a retry it may already contain this batch.
        if not is_batch_committed(quarantine, progress[LAST_BATCH_KEY]):
            quarantine.append(rejected_lines(lines, {feed: schema}), **progress)
        table.append(to_typed_records(lines, feed, schema), **progress)

    return StreamingTable(
        watch_export_folder(table.spark, export_folder, feed, **options),
        table,
        write_batch,
        layout=schema,
    )


def unique_transactions(raw: DataFrame, folder: str) -> StreamingTable:
    """Drop exact duplicate rows, however late they arrive. All corrected versions are kept.

    Without a watermark, streaming deduplication would need unbounded state. The target table is used
    instead, as it already stores every row with a fingerprint. Each micro-batch scans that column in
    the month partitions it touches, and compares full rows only in folders with a matching fingerprint.
    A row whose fingerprint is neither in the table nor duplicated in its batch skips the comparison.
    """
    schema = get_load_schema("transactions")

    def write_batch(table: Table, batch: DataFrame, **progress: int) -> None:
        incoming = materialize(batch)
        pruned_snapshot = table.current().only(
            table.partitioning.among(incoming).__contains__
        )
        existing_hashes = table.located(pruned_snapshot).select("_content", FOLDER)
        matched_hashes = (
            materialize(filter_by_batch_keys(existing_hashes, incoming, "_content"))
            if pruned_snapshot.folders
            else existing_hashes
        )
        matched_folders = {
            folder for (folder,) in matched_hashes.select(FOLDER).distinct().collect()
        }
        existing_rows = filter_by_batch_keys(
            table.located(pruned_snapshot.within(matched_folders)),
            matched_hashes,
            "_content",
        )

        duplicate_hashes = summarize(incoming, ["_content"], copies="count(*)").where(
            "copies > 1"
        )
        candidate_hashes = broadcast_if_small(
            duplicate_hashes.select("_content").union(matched_hashes.select("_content"))
        )
        candidate_rows = incoming.join(
            candidate_hashes, "_content", "left_semi"
        ).distinct()
        unmatched_rows = join_null_safe(
            candidate_rows, existing_rows.select(*schema), list(schema), "left_anti"
        )
        new_rows = incoming.join(candidate_hashes, "_content", "left_anti").unionByName(
            unmatched_rows
        )
        table.append(new_rows.select(*incoming.columns), **progress)

    transactions = conform_to_schema(raw, schema).withColumn(
        "_content", fingerprint(schema)
    )
    return StreamingTable(
        transactions,
        Table(raw.sparkSession, folder, MonthlyPartitioning("transaction_date")),
        write_batch,
    )
