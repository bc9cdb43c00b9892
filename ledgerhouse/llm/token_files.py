"""Store tokenized documents in binary files with random access to individual documents.

A dataset directory contains ``shards/*.zst`` and ``catalog/``. Each shard is a seekable Zstandard file
with one frame per document; its metadata records the document ids and the token id dtype. The catalog
is a Parquet table of document locations and acts as the commit manifest: each task attempt writes to
unique file names, and only the files from the successful attempt are listed. Executor loss
therefore leaves, at worst, orphaned files that are never read.
"""

from __future__ import annotations

import io
import json
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from ledgerhouse.files import HadoopPath
from ledgerhouse.functions.columns import summarize
from ledgerhouse.llm.bpe import ID_TYPE
from ledgerhouse.llm.documents import doc_id, valid_utf8_text
from ledgerhouse.llm.library_encoder import LibraryEncoder
from ledgerhouse.llm.seekable import SeekableReader, SeekableWriter
from ledgerhouse.llm.tasks import SLICE_BYTES, Columns, map_partitions, slice_batches
from ledgerhouse.operators.slicing import plan_slices
from ledgerhouse.operators.windows import with_totals
from ledgerhouse.session import materialize, get_shuffle_partitions

CATALOG_SCHEMA = "doc_id long, shard string, frame int, n_tokens long"

# Limits the size of a shard's seek table and metadata, which writers and readers hold in memory.
MAX_SHARD_DOCUMENTS = 250_000


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 256 << 20,
) -> None:
    """Tokenize each ``text`` with a ``tokenizers`` file, append ``end_id``, and write the results in ``doc_id`` order.

    The tokenizer adds no special tokens and treats any that appear in the input as plain text. Null or
    empty text is stored as just ``end_id``, and long text is not truncated. Null ids sort first. Rows with
    duplicate ids are all stored, ordered by text hash. Empty input produces an empty catalog.

    ``output_dir`` must be accessible to Spark and PyArrow from every executor, and must not already
    contain a catalog. A shard is closed once it reaches ``shard_bytes`` of uncompressed token ids.
    """
    shard_dir = HadoopPath(documents.sparkSession, f"{output_dir}/shards").uri()
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = _get_encoder(definition.value, end_id)
        encoded_docs = chain.from_iterable(
            zip(
                batch["doc_id"].to_pylist(),
                encoder.encode(batch["text"].to_pylist()),
                strict=True,
            )
            for batch in slice_batches(batches, "text")
        )
        for shard_index, first_doc in enumerate(encoded_docs):
            shard_name = f"{TaskContext.get().partitionId():08d}-{shard_index:06d}-{uuid.uuid4().hex}.zst"
            remaining_docs = chain([first_doc], encoded_docs)
            doc_ids, token_counts = _write_shard(
                f"{shard_dir}/{shard_name}",
                remaining_docs,
                encoder.id_type,
                shard_bytes,
            )
            yield doc_ids, [shard_name] * len(token_counts), range(
                len(token_counts)
            ), token_counts

    sort_keys = ["doc_id", xxhash64("text")]
    texts = documents.select(doc_id(), valid_utf8_text().cast("binary").alias("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    map_partitions(sorted_texts, write_partition, CATALOG_SCHEMA).write.parquet(
        f"{output_dir}/catalog"
    )


def read_token_files(
    spark: SparkSession, input_dir: str, requested_docs: DataFrame | None = None
) -> DataFrame:
    """Read all stored documents, or decompress only those whose ``doc_id`` is in ``requested_docs``.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and
    ``token_ids``, packed as little-endian unsigned 32-bit integers. A frame checksum mismatch
    fails the job.
    """
    shard_dir = HadoopPath(spark, f"{input_dir}/shards").uri()
    catalog = spark.read.schema(CATALOG_SCHEMA).parquet(f"{input_dir}/catalog")
    shard_totals = materialize(summarize(catalog, ["shard"], n_tokens="sum(n_tokens)"))
    end_offsets = with_totals(
        shard_totals,
        plan_slices(shard_totals, [], ["shard"]),
        ["shard"],
        {"stop": "n_tokens"},
    )
    shards = end_offsets.selectExpr("shard", "stop - n_tokens AS start")
    if requested_docs is not None:
        matched_entries = catalog.join(
            requested_docs.select(doc_id()).distinct(), "doc_id", "left_semi"
        )
        shards = shards.join(
            summarize(
                matched_entries, ["shard"], frames="sort_array(collect_list(frame))"
            ),
            "shard",
        )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(
                f"{shard_dir}/{row['shard']}", row["start"], row.get("frames")
            )

    repartitioned = shards.repartition(get_shuffle_partitions(spark))
    return map_partitions(
        repartitioned,
        read_shards,
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


def _write_shard(
    uri: str,
    encoded_docs: Iterable[tuple[int | None, bytes]],
    id_type: np.dtype,
    shard_bytes: int,
) -> tuple[list[int | None], list[int]]:
    """Write documents until the shard is full, and return their document ids and token counts."""
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(posixpath.dirname(path))
    doc_ids = []
    token_counts = []
    uncompressed_bytes = 0
    with fs.open_output_stream(
        path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        writer = SeekableWriter(stream)
        for document_id, packed_ids in encoded_docs:
            writer.add(packed_ids)
            doc_ids.append(document_id)
            token_counts.append(len(packed_ids) // id_type.itemsize)
            uncompressed_bytes += len(packed_ids)
            if (
                uncompressed_bytes >= shard_bytes
                or len(token_counts) >= MAX_SHARD_DOCUMENTS
            ):
                break
        writer.finish(json.dumps({"id_type": id_type.str, "doc_ids": doc_ids}).encode())
    return doc_ids, token_counts


def _read_shard(
    uri: str, shard_offset: int, frames: list[int] | None
) -> Iterator[Columns]:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as file:
        reader = SeekableReader(
            io.BufferedReader(file, SLICE_BYTES) if frames is None else file
        )
        metadata = json.loads(reader.note)
        id_type = np.dtype(metadata["id_type"])
        token_counts = reader.sizes // id_type.itemsize
        token_offsets = shard_offset + np.cumsum(token_counts) - token_counts
        frame_indices = (
            np.arange(len(token_counts)) if frames is None else np.array(frames)
        )
        split_points = (
            np.flatnonzero(
                np.diff(np.cumsum(reader.sizes[frame_indices]) // SLICE_BYTES)
            )
            + 1
        )
        for batch in np.split(frame_indices, split_points):
            packed_ids = [
                np.frombuffer(reader.frame(frame), id_type).astype(ID_TYPE).tobytes()
                for frame in batch
            ]
            yield [metadata["doc_ids"][frame] for frame in batch], token_offsets[
                batch
            ], token_counts[batch], packed_ids


@lru_cache(maxsize=1)
def _get_encoder(definition: str, end_id: int) -> LibraryEncoder:
    """Return a cached encoder. Python workers are reused, so the encoder's word cache persists across tasks."""
    return LibraryEncoder(definition, end_id)
