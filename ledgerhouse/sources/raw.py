"""The seven raw tables: typed, but not cleaned."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerhouse.functions.columns import to_ddl
from ledgerhouse.sources.csv_records import cast_to_declared_types
from ledgerhouse.sources.schemas import (
    INCREMENTAL_FEEDS,
    LOSS_EVENTS_SCHEMA,
    RECEIVED_DATE,
    get_raw_schema,
)


class RawTables:
    """The raw table for each feed, loaded lazily by a function that maps a feed name to a DataFrame."""

    def __init__(self, read_feed: Callable[[str], DataFrame]):
        self._as_loaded = cache(read_feed)
        self._typed = cache(
            lambda feed: cast_to_declared_types(
                self._as_loaded(feed), get_raw_schema(feed)
            )
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> RawTables:
        """Read the Parquet files or folders named ``raw_<feed>.parquet`` in ``data_dir``."""
        return cls(
            lambda feed: spark.read.schema(to_ddl(get_raw_schema(feed))).parquet(
                f"{data_dir}/raw_{feed}.parquet"
            )
        )

    def __getitem__(self, feed: str) -> DataFrame:
        """Return a feed's rows, casting columns loaded as strings to their raw schema types."""
        return self._typed(feed)

    def received_through(self, as_of_date: date) -> RawTables:
        """Return the tables with incremental feeds filtered to rows received on or before ``as_of_date``."""
        is_received = col(RECEIVED_DATE) <= as_of_date
        return RawTables(
            lambda feed: (
                self[feed].where(is_received)
                if feed in INCREMENTAL_FEEDS
                else self[feed]
            )
        )

    def expose(self, feed: str) -> DataFrame:
        """Register a feed's table, unchanged, as the temporary view ``raw_<feed>``."""
        return register_temp_view(self._as_loaded(feed), f"raw_{feed}")


def read_loss_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of write-offs and recoveries in ``loan_loss_events.parquet``."""
    return spark.read.schema(to_ddl(LOSS_EVENTS_SCHEMA)).parquet(
        f"{data_dir}/loan_loss_events.parquet"
    )


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
