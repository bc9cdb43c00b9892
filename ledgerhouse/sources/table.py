"""Parquet tables with atomic commits.

Spark cannot overwrite a folder that it is reading, and an interrupted overwrite loses rows.
Every write therefore goes to a new folder, and a small JSON manifest then lists the folders that
make up the table. Until the manifest is committed, readers see the previous version.

    <table>/data/<write id>/_partition=<n>/*.parquet
    <table>/versions/<number>.json

Small deletes are recorded in position delete files and applied on read, so their cost depends on
the number of deleted rows rather than the size of the data files. Delete files are compacted periodically.
Columns whose names start with an underscore are internal to the writer and hidden from readers.

A table supports one writer at a time. This module never deletes files; see :meth:`Table.unused_folders`.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Set
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from ledgerhouse.files import HadoopPath
from ledgerhouse.functions.columns import (
    ColumnTypes,
    to_ddl,
    derive,
    alias_columns,
    summarize,
    union_all,
)
from ledgerhouse.operators.joins import MAX_BROADCAST_ROWS
from ledgerhouse.session import create_scratch_folder

PARTITION = "_partition"
NULL_DATE_PARTITION = 0

# A row's physical location: its folder, a hash of its file path, and its row index in that file.
FOLDER, ROW = "_folder", "_row"
_ROW_LOCATION_SCHEMA = {FOLDER: "string", "_file": "bigint", ROW: "bigint"}

# Large delete sets are applied as bitmasks, one per block of a file. Each mask has this many 64-bit words.
_MASK_WORDS = 8

COMPRESSION_CODEC_KEY = "spark.sql.parquet.compression.codec"
_FAST_ZSTD_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# Compaction thresholds that bound read amplification regardless of the number of commits.
MAX_REMOVAL_LISTS = 10
MAX_FOLDERS_PER_PARTITION = 64


@dataclass(frozen=True)
class MonthlyPartitioning:
    """Partitioning by the month of a date column, with YYYYMM values such as 202411."""

    column: str

    def number(self) -> Column:
        return expr(
            f"coalesce(year({self.column}) * 100 + month({self.column}), {NULL_DATE_PARTITION})"
        )

    def among(self, rows: DataFrame) -> set[int]:
        """Return the distinct month partitions in ``rows``."""
        return {month for (month,) in rows.select(self.number()).distinct().collect()}

    @staticmethod
    def number_of(day: date) -> int:
        return day.year * 100 + day.month


@dataclass(frozen=True)
class Snapshot:
    """A table version: its Parquet folders, their partition values and the writer's progress markers.

    ``removals`` maps each position delete file to its deleted row count per data folder.
    """

    layout: ColumnTypes
    folders: Mapping[str, int]
    progress: Mapping[str, str | int] = field(default_factory=dict)
    removals: Mapping[str, Mapping[str, int]] = field(default_factory=dict)

    @property
    def thinned(self) -> set[str]:
        """The folders that contain deleted rows."""
        return {
            folder
            for delete_counts in self.removals.values()
            for folder in delete_counts
            if folder in self.folders
        }

    def only(self, partition_filter: Callable[[int], bool]) -> Snapshot:
        return self.within(
            {
                name
                for name, partition in self.folders.items()
                if partition_filter(partition)
            }
        )

    def within(self, folders: Set[str]) -> Snapshot:
        """Return a snapshot restricted to ``folders`` and the delete files that apply to them."""
        selected_folders = {
            name: partition
            for name, partition in self.folders.items()
            if name in folders
        }
        removals = {
            name: delete_counts
            for name, delete_counts in self.removals.items()
            if not folders.isdisjoint(delete_counts)
        }
        return replace(self, folders=selected_folders, removals=removals)

    def __add__(self, other: Snapshot) -> Snapshot:
        return replace(
            self,
            folders={**self.folders, **other.folders},
            removals={**self.removals, **other.removals},
        )


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table at ``path``, which need not exist yet."""

    spark: SparkSession
    path: str
    partitioning: MonthlyPartitioning | None = None

    @classmethod
    def temporary(
        cls, spark: SparkSession, partitioning: MonthlyPartitioning | None = None
    ) -> Table:
        """Return a table backed by a scratch folder."""
        return cls(spark, create_scratch_folder(spark, "table"), partitioning)

    def current(self) -> Snapshot | None:
        """Return the latest committed snapshot, or None if there is none."""
        manifest = self._versions().latest_version()
        return Snapshot(**json.loads(manifest)) if manifest else None

    def exists(self) -> bool:
        return self.current() is not None

    def create(self, schema: ColumnTypes) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self.publish(Snapshot(schema, {}))

    def progress(self, name: str) -> str | int | None:
        """Return a progress marker committed with the data, such as the last delivery applied."""
        snapshot = self.current()
        return snapshot.progress.get(name) if snapshot else None

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read the given snapshot, or the current one by default."""
        snapshot = snapshot or self.current()
        if snapshot is None:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        public_schema = {
            name: sql_type
            for name, sql_type in snapshot.layout.items()
            if not name.startswith("_")
        }
        return (
            self.located(snapshot).select(*public_schema)
            if snapshot.thinned
            else self._scan(snapshot.folders, public_schema)
        )

    def located(self, snapshot: Snapshot) -> DataFrame:
        """Read a snapshot for a writer, including internal columns and the row locations :meth:`without` needs."""
        unaffected_rows = self._placed(
            snapshot.folders.keys() - snapshot.thinned, snapshot.layout
        )
        if not snapshot.thinned:
            return unaffected_rows
        position_deletes = self._scan(snapshot.removals, _ROW_LOCATION_SCHEMA).drop(
            FOLDER
        )
        affected_rows = self._placed(snapshot.thinned, snapshot.layout)
        if (
            sum(
                sum(delete_counts.values())
                for delete_counts in snapshot.removals.values()
            )
            > MAX_BROADCAST_ROWS
        ):
            return unaffected_rows.unionByName(
                _apply_deletion_vectors(affected_rows, position_deletes)
            )
        return unaffected_rows.unionByName(
            affected_rows.join(
                broadcast(position_deletes), position_deletes.columns, "left_anti"
            )
        )

    def without(self, snapshot: Snapshot, rows_to_delete: DataFrame) -> Snapshot:
        """Return a snapshot with the given rows from :meth:`located` marked as deleted. No data files are rewritten."""
        (delete_path,) = (
            Table(self.spark, self.path)
            .write(rows_to_delete.select(*_ROW_LOCATION_SCHEMA).hint("rebalance"))
            .folders
        )
        delete_counts = dict(
            self._scan([delete_path], _ROW_LOCATION_SCHEMA)
            .groupBy(FOLDER)
            .count()
            .collect()
        )
        return (
            replace(
                snapshot, removals={**snapshot.removals, delete_path: delete_counts}
            )
            if delete_counts
            else snapshot
        )

    def partition_number(self) -> Column:
        """Return an expression for each row's partition value."""
        return self.partitioning.number() if self.partitioning else lit(0)

    def replace(
        self, rows: DataFrame, *, rebalance: bool = True, **progress: str | int
    ) -> Table:
        """Create or overwrite the table. See :meth:`write` for ``rebalance``."""
        self.publish(self.write(rows, rebalance), **progress)
        return self

    def append(self, rows: DataFrame, **progress: str | int) -> Table:
        """Append rows that match the table's schema, creating the table if needed."""
        existing = self.current()
        staged = self.write(rows)
        if existing and existing.layout != staged.layout:
            raise ValueError(
                f"The rows do not have the columns of {self.path}: {to_ddl(existing.layout)}"
            )
        self.publish(existing + staged if existing else staged, **progress)
        return self

    def compact(self) -> None:
        """Rewrite the whole table into one folder per partition, dropping deleted rows."""
        snapshot = self.current()
        self.publish(self._rewritten(snapshot, snapshot.folders.keys()))

    def write(self, rows: DataFrame, rebalance: bool = True) -> Snapshot:
        """Stage rows in a new folder. They are not visible until a snapshot that includes them is committed.

        Rebalancing merges small partitions and splits large ones to produce well-sized files, at the
        cost of a full shuffle. Skip it if the input partitions are already balanced and large enough:
        each task then writes one file per table partition.
        """
        folder = f"data/{uuid.uuid4().hex}"
        target_path = f"{self.path}/{folder}"
        if self.partitioning is None:
            self._writer(rows).parquet(f"{target_path}/{PARTITION}=0")
        else:
            with_partition = rows.withColumn(PARTITION, self.partition_number())
            output = (
                with_partition.hint("rebalance", PARTITION)
                if rebalance
                else with_partition
            )
            self._writer(output).parquet(target_path, partitionBy=PARTITION)
        return Snapshot(dict(rows.dtypes), self._partitions_in(folder))

    def publish(self, snapshot: Snapshot, **progress: str | int) -> None:
        """Atomically commit a snapshot and its progress markers as the table's current version."""
        new_snapshot = replace(
            self._tidied(snapshot), progress={**snapshot.progress, **progress}
        )
        self._versions().add_version(json.dumps(asdict(new_snapshot), indent=1))

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and uncommitted writes, for a retention job to delete between runs."""
        snapshot = self.current()
        write_ids = HadoopPath(self.spark, f"{self.path}/data").names()
        all_folders = [
            folder
            for write_id in write_ids
            for folder in self._partitions_in(f"data/{write_id}")
        ]
        referenced_folders = (
            {*snapshot.folders, *snapshot.removals} if snapshot else set()
        )
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in referenced_folders
        ]

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        """Use fast zstd unless the session sets a codec: IDs and amounts are digits, which Snappy compresses poorly."""
        codec = self.spark.conf.get(COMPRESSION_CODEC_KEY, None)
        return rows.write if codec else rows.write.options(**_FAST_ZSTD_OPTIONS)

    def _scan(self, folders: Iterable[str], schema: ColumnTypes) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(schema)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(f"{self.path}/{folder}" for folder in sorted(folders)))

    def _placed(self, folders: Set[str], schema: ColumnTypes) -> DataFrame:
        """Read rows with their locations. Paths are sliced by length, as searching each would cost more than the read."""
        scans = []
        for length in sorted(set(map(len, folders))) or [0]:
            path_sql = f"substring(binary(_metadata.file_path), -{length + 1} - octet_length(_metadata.file_name))"
            folder_sql = f"string(substring({path_sql}, 1, {length}))"
            location_columns = alias_columns(
                _folder=folder_sql,
                _file=f"xxhash64({path_sql})",
                _row="_metadata.row_index",
            )
            scans.append(
                self._scan(
                    (name for name in folders if len(name) == length), schema
                ).select("*", *location_columns)
            )
        return union_all(scans)

    def _tidied(self, snapshot: Snapshot) -> Snapshot:
        """Compact when thresholds are exceeded: apply delete files, and merge the smaller half of a partition's folders."""
        folders_to_compact = (
            snapshot.thinned if len(snapshot.removals) > MAX_REMOVAL_LISTS else set()
        )
        for partition, folder_count in Counter(snapshot.folders.values()).items():
            if folder_count > MAX_FOLDERS_PER_PARTITION:
                folders = [
                    name
                    for name, folder_partition in snapshot.folders.items()
                    if folder_partition == partition
                ]
                folders.sort(
                    key=lambda name: HadoopPath(
                        self.spark, f"{self.path}/{name}"
                    ).size()
                )
                folders_to_compact.update(folders[: folder_count // 2 + 1])
        return (
            self._rewritten(snapshot, folders_to_compact)
            if folders_to_compact
            else snapshot
        )

    def _rewritten(self, snapshot: Snapshot, folders: Set[str]) -> Snapshot:
        rows = self.located(snapshot.within(folders)).select(*snapshot.layout)
        return snapshot.within(snapshot.folders.keys() - folders) + self.write(rows)

    def _versions(self) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/versions")

    def _partitions_in(self, folder: str) -> dict[str, int]:
        names = HadoopPath(self.spark, f"{self.path}/{folder}").names(f"{PARTITION}=*")
        return {f"{folder}/{name}": int(name.partition("=")[2]) for name in names}


def _apply_deletion_vectors(rows: DataFrame, position_deletes: DataFrame) -> DataFrame:
    """Filter out deleted rows by location. At one bit per row, even deletes for most of a large table can be broadcast."""
    block_index = f"{ROW} DIV {64 * _MASK_WORDS}"
    word_index = f"int({ROW} DIV 64 % {_MASK_WORDS})"
    bit_index = f"int({ROW} % 64)"
    words_sql = ", ".join(
        f"bit_or(if({word_index} = {i}, shiftleft(1L, {bit_index}), 0L))"
        for i in range(_MASK_WORDS)
    )
    masks = summarize(
        derive(position_deletes, _block=block_index),
        ["_file", "_block"],
        _mask=f"array({words_sql})",
    )
    if masks.count() <= MAX_BROADCAST_ROWS:
        masks = broadcast(masks)
    joined = derive(rows, _block=block_index).join(masks, ["_file", "_block"], "left")
    return joined.where(
        f"_mask IS NULL OR getbit(_mask[{word_index}], {bit_index}) = 0"
    ).drop("_block", "_mask")
