"""Prediction by partial matching (Cleary and Witten, 1984) over bytes, with Moffat's escape method C and exclusion.

Each byte is encoded in the longest context where it was observed. Every longer context that exists
first emits an escape, which excludes the bytes observed in that context. The model is static,
so a byte's cost depends only on its context, and each distinct n-gram only needs to be scored once.

An n-gram is packed into an integer: the context bytes, oldest first, followed by the next byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# An n-gram must fit in a signed 64-bit integer.
MAX_ORDER = 6

# Padding prepended to each text as its initial context. This byte never occurs in UTF-8.
_START_SYMBOL = 0xFF
_PORTION = 1 << 18


class _TreeLevel(NamedTuple):
    """All nodes at one depth of a context tree. A node's parent is its context without the oldest byte."""

    contexts: np.ndarray
    escape_bits: np.ndarray
    ngrams: np.ndarray
    byte_bits: np.ndarray


class ContextTree:
    """Contexts of orders 0 to ``order`` for one language, built from its highest-order n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_TreeLevel] = []
        # Order -1 is uniform: each of the 256 bytes has count 1 and there is no escape.
        prev_ngrams = np.arange(256)
        prev_counts = np.ones(256)
        prev_totals = np.full(256, 256.0)
        for depth in range(order + 1):
            level_ngrams, inverse_idx = np.unique(
                ngrams & _mask(depth), return_inverse=True
            )
            level_counts = np.bincount(inverse_idx, counts)
            contexts, first_idx, node_idx, distinct_counts = np.unique(
                level_ngrams >> 8, True, True, True
            )
            totals = np.bincount(node_idx, level_counts) + distinct_counts

            # Excluding a node's bytes reduces its parent's total. Subtract the bits saved from the escape cost.
            parent_idx = np.searchsorted(
                prev_ngrams, level_ngrams & _mask(max(depth - 1, 0))
            )
            parent_totals = prev_totals[parent_idx[first_idx]]
            remaining = parent_totals - np.bincount(node_idx, prev_counts[parent_idx])
            escape_bits = np.log2(totals / distinct_counts) - np.log2(
                parent_totals / remaining
            )
            self._levels.append(
                _TreeLevel(
                    contexts,
                    escape_bits,
                    level_ngrams,
                    np.log2(totals[node_idx] / level_counts),
                )
            )
            prev_ngrams = level_ngrams
            prev_counts = level_counts
            prev_totals = totals[node_idx]

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the exact code length, in bits, of each n-gram's last byte."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self._levels))):
            suffixes = ngrams[pending] & _mask(depth)
            indices, found = _find(level.ngrams, suffixes)
            bits[pending[found]] += level.byte_bits[indices[found]]
            pending = pending[~found]
            indices, found = _find(level.contexts, suffixes[~found] >> 8)
            bits[pending[found]] += level.escape_bits[indices[found]]
        bits[pending] += 8
        return bits


def code_lengths(
    texts: Sequence[bytes], trees: Sequence[ContextTree], order: int
) -> np.ndarray:
    """Return the total code length, in bits, of each text (row) under each tree (column)."""
    lengths = np.zeros((len(texts), len(trees)))
    for ngrams, text_indices, start_offsets in iter_ngram_chunks(texts, order):
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        inverse_idx = encoded.indices.to_numpy().astype(np.intp)
        sort_idx = np.argsort(unique_ngrams)
        bits = np.empty(len(unique_ngrams))
        for tree_idx, tree in enumerate(trees):
            bits[sort_idx] = tree.bits(unique_ngrams[sort_idx])
            lengths[text_indices, tree_idx] += np.add.reduceat(
                bits[inverse_idx], start_offsets
            )
    return lengths


def iter_ngram_chunks(
    texts: Sequence[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-grams of UTF-8 texts, one per byte, in chunks of bounded size.

    Each item holds the n-grams, the indices of the texts they span, and each text's start offset in the chunk.
    """
    padding = bytes([_START_SYMBOL])
    joined = padding * 7 + (padding * order).join(texts)
    windows = np.ndarray(len(joined) - 7, ">i8", joined, strides=(1,))
    offsets = np.cumsum([0, *map(len, texts)])
    num_emitted = 0
    for start in range(0, len(windows), _PORTION):
        ngrams = windows[start : start + _PORTION].astype(np.int64) & _mask(order)
        ngrams = ngrams[ngrams & 0xFF != _START_SYMBOL]
        local_offsets = np.clip(offsets - num_emitted, 0, len(ngrams))
        text_indices = np.flatnonzero(np.diff(local_offsets))
        num_emitted += len(ngrams)
        yield ngrams, text_indices, local_offsets[text_indices]


def _mask(order: int) -> int:
    return (1 << 8 * (order + 1)) - 1


def _find(sorted_values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys
