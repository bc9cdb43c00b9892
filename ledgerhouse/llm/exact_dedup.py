"""Exact deduplication using an extendible hash index of the texts, persisted in shared storage.

1. An initial scan measures the load per key prefix, and the directory grows until no bucket exceeds capacity.
2. Each batch pre-aggregates its duplicates and routes each text to the partition (owner) of its bucket.
3. Each owner task scans its key range. Texts with the same key form a collision chain, and a text matches
   an entry only if all bytes are equal, so a hash collision never merges different texts.
4. A heavily duplicated text is salted across overflow pages of several owners. Each owner stores the text
   once, and these partial results are merged afterwards, so no single task processes all the duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, shiftrightunsigned

from ledgerhouse.files import HadoopPath
from ledgerhouse.functions.columns import derive, summarize
from ledgerhouse.llm.documents import (
    doc_id,
    filter_kept_documents,
    text_hash,
    text_or_empty,
)
from ledgerhouse.llm.hash_directory import MAX_DEPTH, HashDirectory
from ledgerhouse.llm.tasks import Columns, map_partitions, map_slices, slice_batches
from ledgerhouse.session import create_scratch_folder, get_shuffle_partitions

# Several buckets per owner balance the load; the spare bits let a hot key be isolated from neighbouring keys.
BUCKETS_PER_OWNER = 8
SPARE_DEPTH = 4

# Per-row size added to the text length, so that a large number of empty texts also triggers overflow.
ROW_OVERHEAD_BYTES = 64

_ENTRIES_PER_BATCH = 256
_ROUTED_SCHEMA = (
    "owner int, key long, overflows boolean, text binary, doc_ids array<long>"
)
_ENTRY_SCHEMA = (
    "owner int, key long, link int, overflows boolean, text_sha256 string, "
    "keep_id long, group_size long, doc_ids array<long>, text binary"
)


class TextIndex:
    """An index from each distinct text to its documents, stored as ``directory.json`` and ``pages/owner=N/``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.directory = HashDirectory.from_json(
            (HadoopPath(spark, folder) / "directory.json").read_text()
        )
        self._entries = spark.read.schema(_ENTRY_SCHEMA).parquet(f"{folder}/pages")

    @classmethod
    def build(cls, documents: DataFrame, folder: str) -> TextIndex:
        """Index ``doc_id`` and ``text`` in a new shared folder. The directory is written last as the commit marker."""
        spark = documents.sparkSession
        keyed_df = documents.select(
            doc_id(),
            text_hash().alias("key"),
            text_or_empty().cast("binary").alias("text"),
        )
        directory = _plan_directory(keyed_df, get_shuffle_partitions(spark))
        directory_bc = spark.sparkContext.broadcast(directory)
        routed_df = map_slices(
            keyed_df,
            "text",
            lambda batch: _route_batch(batch, directory_bc.value),
            _ROUTED_SCHEMA,
        )
        sorted_df = routed_df.repartitionById(
            directory.owners, "owner"
        ).sortWithinPartitions("key")
        map_partitions(sorted_df, _index_partition, _ENTRY_SCHEMA).write.partitionBy(
            "owner"
        ).parquet(f"{folder}/pages")
        (HadoopPath(spark, folder) / "directory.json").create_text(directory.to_json())
        return cls(spark, folder)

    def groups(self) -> DataFrame:
        """Return each document's duplicate group, as described in :func:`duplicate_groups`."""
        columns = ["key", "text_sha256", "keep_id", "group_size", "doc_ids"]
        entries_df = self._entries.where("NOT overflows").select(columns)
        if self.directory.pages.max() > 1:
            entries_df = entries_df.union(self._merged_overflow().select(columns))
        return entries_df.withColumn("doc_id", explode("doc_ids")).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "text_sha256",
            "key AS text_hash",
        )

    def find(self, text: str) -> DataFrame:
        """Return the ``doc_id`` of each row with this text's key and SHA-256. Reads only its bucket's partitions."""
        (key,) = (
            self._spark.range(1)
            .select(lit(text).alias("text"))
            .select(text_hash())
            .first()
        )
        keys = np.array([key])
        pages = self.directory.page_of(
            keys, np.arange(self.directory.pages[self.directory.slot_of(keys)].item())
        )
        in_bucket = col("owner").isin(
            np.unique(self.directory.owner_of(pages)).tolist()
        ) & (col("key") == key)
        digest_matches = col("text_sha256") == hashlib.sha256(text.encode()).hexdigest()
        return self._entries.where(in_bucket & digest_matches).select(
            explode("doc_ids").alias("doc_id")
        )

    def _merged_overflow(self) -> DataFrame:
        """Merge overflow entries with byte-identical text. A text has at most one chain entry per owner."""
        overflow_df = self._entries.where("overflows")
        join_keys = ["owner", "key", "link"]
        window = Window.partitionBy("key", "text")
        texts_df = overflow_df.where("text IS NOT NULL")
        merged_df = derive(
            texts_df,
            keep_id=F.max("keep_id").over(window),
            group_size=F.sum("group_size").over(window),
        )
        return overflow_df.select(*join_keys, "doc_ids").join(
            merged_df.drop("doc_ids"), join_keys
        )


def duplicate_groups(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Group rows with identical ``text`` and mark the one with the highest ``doc_id`` as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash`` for
    each row. Null text is treated as empty. A null id is kept only if its group has no non-null id.
    Duplicate rows are all counted and get the same result. Empty input gives an empty result. The
    index is built in ``folder``, which defaults to shared scratch space.
    """
    return TextIndex.build(
        documents, folder or create_scratch_folder(documents.sparkSession, "text-index")
    ).groups()


def drop_exact_duplicates(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Keep one row, with all columns, per group from :func:`duplicate_groups`. Identical rows are kept once."""
    return filter_kept_documents(documents, duplicate_groups(documents, folder))


@dataclass
class _ChainEntry:
    """A distinct text in a key's collision chain, with one chunk of document ids per input row."""

    text: bytes
    portions: list[list[int | None]] = field(default_factory=list)


def _plan_directory(keyed_df: DataFrame, owners: int) -> HashDirectory:
    num_buckets = min(owners * BUCKETS_PER_OWNER, 1 << (MAX_DEPTH - 2))
    depth = min(num_buckets.bit_length() + SPARE_DEPTH, MAX_DEPTH)
    prefixed_df = keyed_df.withColumn("prefix", shiftrightunsigned("key", 64 - depth))
    stats = summarize(
        prefixed_df, ["prefix"], load=f"sum(octet_length(text) + {ROW_OVERHEAD_BYTES}L)"
    ).toArrow()
    loads = np.zeros(1 << depth, np.int64)
    loads[stats["prefix"].to_numpy()] = stats["load"].to_numpy()
    return HashDirectory.grow(
        loads, max(int(loads.sum()) // num_buckets, ROW_OVERHEAD_BYTES), owners
    )


def _route_batch(batch: pa.RecordBatch, directory: HashDirectory) -> Columns:
    """Pre-aggregate duplicates and assign owners. Salting by input partition id keeps task retries deterministic."""
    grouped = (
        pa.table(batch)
        .group_by(["key", "text"], use_threads=False)
        .aggregate([("doc_id", "list")])
    )
    keys = grouped["key"].to_numpy()
    owners = directory.owner_of(
        directory.page_of(keys, TaskContext.get().partitionId() * BUCKETS_PER_OWNER)
    )
    overflows = directory.pages[directory.slot_of(keys)] > 1
    return (
        owners,
        keys,
        overflows,
        grouped["text"].combine_chunks(),
        grouped["doc_id_list"].combine_chunks(),
    )


def _index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    input_rows = (
        row for batch in slice_batches(batches, "text") for row in batch.to_pylist()
    )
    chains = groupby(input_rows, itemgetter("owner", "key", "overflows"))
    entries = (
        entry
        for chain_key, rows in chains
        for entry in _build_chain_entries(*chain_key, rows)
    )
    while entry_batch := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield list(zip(*entry_batch))


def _build_chain_entries(
    owner: int, key: int, overflows: bool, rows: Iterable[dict]
) -> Iterator[tuple]:
    chain: list[_ChainEntry] = []
    for row in rows:
        entry = next((entry for entry in chain if entry.text == row["text"]), None)
        if entry is None:
            chain.append(entry := _ChainEntry(row["text"]))
        entry.portions.append(row["doc_ids"])

    for entry_index, entry in enumerate(chain):
        digest = hashlib.sha256(entry.text).hexdigest()
        group_size = sum(map(len, entry.portions))
        keep_id = max(
            (id_ for doc_ids in entry.portions for id_ in doc_ids if id_ is not None),
            default=None,
        )
        for chunk_index, doc_ids in enumerate(entry.portions):
            text = entry.text if overflows and chunk_index == 0 else None
            yield owner, key, entry_index, overflows, digest, keep_id, group_size, doc_ids, text
