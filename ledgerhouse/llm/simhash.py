"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints with a small Hamming distance."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, pmod, spark_partition_id
from xxhash import xxh64_intdigest

from ledgerhouse.functions.columns import summarize
from ledgerhouse.llm.documents import (
    doc_id,
    filter_kept_documents,
    text_hash,
    text_or_empty,
)
from ledgerhouse.llm.hamming import BITS, find_near_pairs
from ledgerhouse.llm.tasks import Columns, map_slices
from ledgerhouse.operators.graph import connected_components
from ledgerhouse.operators.joins import with_group_minimum
from ledgerhouse.session import materialize, get_shuffle_partitions

SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash of a text as a signed 64-bit integer: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle
    counts. A text shorter than ``shingle_words`` is a single shingle; a text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Reads ``doc_id`` and the full ``text``. For each row, returns ``doc_id``, ``text_hash``,
    ``fingerprint``, ``component_id`` (the minimum id in the cluster) and ``kept`` (whether the row is
    that canonical document, with ties on id broken by text hash). Null, empty and blank texts all have
    fingerprint 0 and are clustered like any other text. Null ids sort last. Duplicate rows get
    identical results, and empty input produces empty output.

    Text is never shuffled. Fingerprints are deduplicated before the pair search, and cluster
    labels are attached to the original rows with a salted join.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    salt = pmod(
        spark_partition_id(), lit(get_shuffle_partitions(documents.sparkSession))
    )
    fingerprints = materialize(
        _compute_fingerprints(documents, shingle_words).withColumn("salt", salt)
    )
    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash)"
    deduplicated = materialize(
        summarize(
            fingerprints,
            ["fingerprint"],
            first=f"min({sort_key})",
            salts="collect_set(salt)",
        )
    )

    components = connected_components(
        find_near_pairs(deduplicated.select("fingerprint"), max_distance)
    )
    clustered = deduplicated.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    clustered = clustered.withColumn("component", coalesce("component", "fingerprint"))
    with_canonical = with_group_minimum(clustered, "component", "first", "leader")
    labels = with_canonical.selectExpr(
        "fingerprint", "leader", "explode(salts) AS salt"
    )
    return fingerprints.join(labels, ["fingerprint", "salt"]).selectExpr(
        "doc_id",
        "text_hash",
        "fingerprint",
        "leader.doc_id AS component_id",
        f"leader = {sort_key} AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, per :func:`near_duplicate_groups` cluster. Exact duplicates are removed too."""
    return filter_kept_documents(
        documents, near_duplicate_groups(documents, shingle_words, max_distance)
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_slice(batch: pa.RecordBatch) -> Columns:
        fingerprints = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        return batch["doc_id"], batch["text_hash"], fingerprints

    texts = documents.select(
        doc_id(), text_hash(), text_or_empty().cast("binary").alias("text")
    )
    return map_slices(
        texts,
        "text",
        fingerprint_slice,
        "doc_id long, text_hash long, fingerprint long",
    )
