"""Run this package's Python functions in Spark tasks on size-bounded batches of text."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerhouse.files import TemporaryFolder
from ledgerhouse.session import get_checkpoint_root

# Working memory scales with this value, regardless of Spark's input batch size.
SLICE_BYTES = 1 << 20

# A batch of rows in columnar form: lists, NumPy arrays or Arrow arrays.
Columns = Sequence[Sequence]

_ARCHIVE_NAME = "ledgerhouse-tasks.zip"
_ship_lock = threading.Lock()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return a DataFrame with the given ``schema``."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    payload_column: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batch slices containing about ``SLICE_BYTES`` of ``payload_column`` data each."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, payload_column)), schema
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], payload_column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into zero-copy slices at row boundaries. Oversized rows are never split."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch[payload_column]).fill_null(0).to_numpy(),
            dtype=np.int64,
        )
        split_points = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
        for start, stop in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, stop - start)


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application."""
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        # If the package is not a directory, it was imported from an archive that spark-submit already distributed.
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        archive_path = (
            TemporaryFolder(spark, get_checkpoint_root(spark), "ledgerhouse-code")
            / _ARCHIVE_NAME
        )
        archive_path.create_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(str(archive_path))
