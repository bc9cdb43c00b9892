"""A streaming table sink with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerhouse.functions.columns import ColumnTypes, to_ddl
from ledgerhouse.session import short_lived_scratch
from ledgerhouse.sources.keyed_table import KeyedTable
from ledgerhouse.sources.schemas import get_raw_schema
from ledgerhouse.sources.table import Table

LAST_BATCH_KEY = "last_batch"

# Writes a micro-batch to a table and commits the keyword arguments as the table's progress markers.
BatchWriter = Callable[..., object]


def watch_deliveries(
    spark: SparkSession, folder: str, feed: str, **options: str | int
) -> DataFrame:
    """Stream a feed's raw rows from Parquet files as they arrive in a folder.

    ``options`` are passed to the file source; ``maxBytesPerTrigger`` limits the size of a micro-batch.
    """
    return (
        spark.readStream.schema(to_ddl(get_raw_schema(feed)))
        .options(**options)
        .parquet(folder)
    )


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether a micro-batch has already been committed to the table."""
    last_batch_id = table.progress(LAST_BATCH_KEY)
    return last_batch_id is not None and batch_id <= last_batch_id


@dataclass(frozen=True)
class StreamingTable:
    """A stream, its target table and the function that writes each micro-batch.

    Spark replays any micro-batch not marked complete in the checkpoint. The batch ID is committed
    atomically with its rows, which makes replays idempotent. The checkpoint is stored in the
    table's folder, because the two are only valid together.
    """

    stream: DataFrame
    table: Table
    store: BatchWriter
    output_mode: str = "append"
    layout: ColumnTypes | None = None

    @classmethod
    def keyed(cls, aggregate: DataFrame, folder: str, key: str) -> StreamingTable:
        """Maintain one current row per key by upserting the aggregate groups that each micro-batch updates."""
        return cls(
            aggregate,
            KeyedTable(aggregate.sparkSession, folder, key=key),
            KeyedTable.upsert,
            "update",
        )

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query from its checkpoint, with a trigger such as ``processingTime="1 minute"``."""
        self.table.create(self.layout or dict(self.stream.dtypes))
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._store_once
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.table.path}/checkpoint")

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the table's rows."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()

    def _store_once(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.table, batch_id):
            # A replayed batch must still be evaluated to update the state store.
            batch.write.format("noop").mode("append").save()
            return
        with short_lived_scratch():
            self.store(self.table, batch, **{LAST_BATCH_KEY: batch_id})
