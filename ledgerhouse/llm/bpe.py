"""Byte-level BPE encoding and decoding using a ranks file in tiktoken format.

Token IDs are packed into one binary value per document as little-endian unsigned 32-bit integers, which a
data loader can read with ``numpy.frombuffer(token_ids, "<u4")``. Neither operation requires a shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from ledgerhouse.llm.bpe_transducer import Transducer
from ledgerhouse.llm.documents import doc_id, valid_utf8_text
from ledgerhouse.llm.pieces import PieceEncoder
from ledgerhouse.llm.tasks import Columns, map_slices
from ledgerhouse.llm.utf8_stream import REPLACEMENT_CHARACTER, IncrementalUtf8Decoder

# Pre-tokenization pattern used to train GPT-2 and similar vocabularies.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE = np.dtype("<u4")
_DECODE_CHUNK_SIZE = 1 << 16
_DECODED_SCHEMA = "doc_id long, token_ids binary, text string"


class StreamingDecoder:
    """Decodes token IDs incrementally, buffering only the bytes of an incomplete UTF-8 character."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens) + 1
        self._tokens = pa.array(
            [
                tokens.get(rank, REPLACEMENT_CHARACTER.encode())
                for rank in range(self._unknown + 1)
            ]
        )
        self._characters = IncrementalUtf8Decoder()

    def feed(self, ids: Sequence[int]) -> str:
        """Decode ``ids`` and return the completed characters. Out-of-vocabulary IDs decode to U+FFFD."""
        tokens = self._tokens.take(np.minimum(np.asarray(ids, ID_TYPE), self._unknown))
        return self._characters.feed(
            tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
        )

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        return self._characters.finish()

    def decode(self, packed_ids: bytes) -> str:
        """Decode a complete sequence of packed token IDs."""
        ids = np.frombuffer(packed_ids, ID_TYPE)
        parts = [
            self.feed(ids[start : start + _DECODE_CHUNK_SIZE])
            for start in range(0, len(ids), _DECODE_CHUNK_SIZE)
        ]
        return "".join(parts) + self.finish()


def encode(
    documents: DataFrame, ranks_file: str, pattern: str = GPT2_PATTERN
) -> DataFrame:
    """Tokenize ``text``, encoding each match of ``pattern`` independently and without special tokens.

    Returns ``doc_id`` and ``token_ids`` for every row, including duplicate rows and null or duplicate
    IDs. Null or empty text produces no tokens, text is never truncated, and empty input produces
    empty output. ``ranks_file`` is read on the driver and then broadcast.
    """
    vocabulary = _broadcast_ranks(documents, ranks_file)

    def encode_slice(batch: pa.RecordBatch) -> Columns:
        encoder = _get_encoder(vocabulary.value, pattern)
        return batch["doc_id"], [
            encoder.encode(text) for text in batch["text"].to_pylist()
        ]

    text_df = documents.select(doc_id(), valid_utf8_text())
    return map_slices(text_df, "text", encode_slice, "doc_id long, token_ids binary")


def decode(encoded_df: DataFrame, ranks_file: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the decoded ``text`` for each row.

    Null ``token_ids`` are treated as empty. Unknown IDs and invalid UTF-8 bytes decode to U+FFFD.
    """
    vocabulary = _broadcast_ranks(encoded_df, ranks_file)

    def decode_slice(batch: pa.RecordBatch) -> Columns:
        decoder = _get_decoder(vocabulary.value)
        return *batch.columns, [
            decoder.decode(packed_ids) for packed_ids in batch["token_ids"].to_pylist()
        ]

    token_ids_df = encoded_df.select(
        doc_id(), coalesce("token_ids", lit(b"")).alias("token_ids")
    )
    return map_slices(token_ids_df, "token_ids", decode_slice, _DECODED_SCHEMA)


def round_trip(
    documents: DataFrame, ranks_file: str, pattern: str = GPT2_PATTERN
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one Python worker, so callers can verify tokenization is lossless.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``token_ids`` for each row.
    """
    vocabulary = _broadcast_ranks(documents, ranks_file)

    def round_trip_slice(batch: pa.RecordBatch) -> Columns:
        ids = list(
            map(
                _get_encoder(vocabulary.value, pattern).encode,
                batch["text"].to_pylist(),
            )
        )
        return (
            batch["doc_id"],
            ids,
            list(map(_get_decoder(vocabulary.value).decode, ids)),
        )

    text_df = documents.select(doc_id(), valid_utf8_text())
    return map_slices(text_df, "text", round_trip_slice, _DECODED_SCHEMA).selectExpr(
        "doc_id",
        f"octet_length(token_ids) div {ID_TYPE.itemsize} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
        "token_ids",
    )


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a ranks file with one base64-encoded token and its rank per line."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _broadcast_ranks(df: DataFrame, ranks_file: str) -> Broadcast[bytes]:
    """Broadcast the ranks file, which is only a few megabytes regardless of corpus size."""
    return df.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: bytes, pattern: str) -> PieceEncoder:
    """Return an encoder cached per Python worker, so transducer states are reused across tasks."""
    transducer = Transducer(parse_ranks(vocabulary))
    return PieceEncoder(pattern, lambda piece: transducer.encode(piece.encode()))


@lru_cache(maxsize=1)
def _get_decoder(vocabulary: bytes) -> StreamingDecoder:
    return StreamingDecoder(parse_ranks(vocabulary))
