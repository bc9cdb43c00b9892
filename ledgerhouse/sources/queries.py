"""Ingestion and storage jobs that read a data folder and return a DataFrame. Tables are written to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.functions.columns import summarize, union_all
from ledgerhouse.sources.csv_load import FeedStore
from ledgerhouse.sources.csv_records import rejected_lines, to_typed_records
from ledgerhouse.sources.export_files import read_lines_table
from ledgerhouse.sources.raw import RawTables
from ledgerhouse.sources.schemas import (
    FEED_SCHEMAS,
    TYPE_OVERRIDES,
    get_load_schema,
    get_load_schemas,
)


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table: every rejected export line with its source location and rejection reason."""
    store = FeedStore.temporary(spark)
    return store.quarantine.replace(
        rejected_lines(read_lines_table(spark, data_dir), store.layouts)
    ).read()


def csv_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports, rejecting any file that has an invalid line, and return the result for each file."""
    return FeedStore.temporary(spark).load_whole_files(
        read_lines_table(spark, data_dir)
    )


def csv_load(
    spark: SparkSession, data_dir: str, feed: str = "loan_applications"
) -> DataFrame:
    """Return one feed's records, cast to their declared types."""
    return to_typed_records(
        read_lines_table(spark, data_dir), feed, get_load_schema(feed)
    )


def csv_column_types(
    spark: SparkSession, data_dir: str, feed: str = "customers"
) -> DataFrame:
    """Return a feed's columns that have type overrides, along with the source ``line_id``."""
    overrides = TYPE_OVERRIDES[feed]
    records = to_typed_records(
        read_lines_table(spark, data_dir),
        feed,
        get_load_schema(feed, overrides),
        "line_id",
    )
    return records.select("line_id", *overrides)


def csv_quoted_lines(
    spark: SparkSession, data_dir: str, feed: str = "fraud_alerts"
) -> DataFrame:
    """Parse a feed whose lines are wrapped in quotes, and return each record with its original ``line_text``."""
    return to_typed_records(
        read_lines_table(spark, data_dir), feed, get_load_schema(feed), "line_text"
    )


def csv_reload(
    spark: SparkSession, data_dir: str, feed: str = "loan_repayments"
) -> DataFrame:
    """Load the same exports twice and return the feed's table."""
    store = FeedStore.temporary(spark, get_load_schemas(feed))
    lines = read_lines_table(spark, data_dir).where(f"feed = '{feed}'")
    store.load(lines)
    store.load(lines)
    return store.tables[feed].read()


def raw_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the seven raw tables as views and return their names and row counts."""
    raw = RawTables.read(spark, data_dir)
    return union_all(
        summarize(raw.expose(feed), [], view_name=f"'raw_{feed}'", row_count="count(*)")
        for feed in FEED_SCHEMAS
    )
