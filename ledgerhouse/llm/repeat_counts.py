"""Compute exact substring counts across page groups, shuffling only a few bits for substrings unique to one group.

Uses duplicate detection with a distributed single-shot Bloom filter (Sanders, Schlag and Müller, 2013).
Each group first sends only the filter cell of each hash. Equal hashes map to the same cell, so a hash
with no cell collision cannot occur in another group. Colliding hashes are then sent in full with their counts.
Responses identify a hash by its index in the group's sorted hashes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_HEADER = struct.Struct("<IBq")


class HashGrid(NamedTuple):
    """Partitions the unsigned 64-bit hash space evenly into ``buckets`` of ``width`` cells each."""

    buckets: int
    width: int

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the global cell index of each hash."""
        return (
            (hashes >> np.uint64(1))
            // np.uint64(2**63 // (self.buckets * self.width) + 1)
        ).view(np.int64)

    def spans(self, cells: np.ndarray) -> dict[int, slice]:
        """Map each non-empty bucket to its slice of ``cells``, which must be sorted in ascending order."""
        bucket_ids = cells // self.width
        boundaries = np.flatnonzero(np.diff(bucket_ids, prepend=-1, append=-1)).tolist()
        return {
            int(bucket_ids[start]): slice(start, stop)
            for start, stop in zip(boundaries, boundaries[1:])
        }


def pack(values: np.ndarray, base_value: int = 0) -> bytes:
    """Rice-encode non-negative integers. Each takes about two bits more than the bit length of their mean."""
    values = np.ascontiguousarray(values, "<i8")
    remainder_width = (int(values.sum()) // max(2 * len(values), 1)).bit_length()
    unary_ends = np.cumsum((values >> remainder_width) + 1)
    unary_bits = np.zeros(unary_ends.max(initial=0), np.uint8)
    unary_bits[unary_ends - 1] = 1
    low_bits = np.unpackbits(
        values.view(np.uint8).reshape(-1, 8),
        axis=1,
        count=remainder_width,
        bitorder="little",
    )
    return (
        _HEADER.pack(len(values), remainder_width, base_value)
        + np.packbits(np.append(low_bits, unary_bits)).tobytes()
    )


def unpack(packed: bytes) -> np.ndarray:
    count, remainder_width, _ = _HEADER.unpack_from(packed)
    bits = np.unpackbits(np.frombuffer(packed, np.uint8, offset=_HEADER.size))
    remainders = bits[: count * remainder_width].reshape(count, remainder_width) @ (
        1 << np.arange(remainder_width)
    )
    return (
        np.diff(np.flatnonzero(bits[count * remainder_width :].view(bool)), prepend=-1)
        - 1
    ) << remainder_width | remainders


def delta_encode(values: np.ndarray) -> bytes:
    """Encode sorted integers as the first value followed by Rice-coded deltas."""
    base_value = int(values[0]) if len(values) else 0
    return pack(np.diff(values, prepend=base_value), base_value)


def unpack_ascending(packed: bytes) -> np.ndarray:
    return _HEADER.unpack_from(packed)[-1] + np.cumsum(unpack(packed))


def pack_hashes(hashes: np.ndarray) -> tuple[bytes, bytes]:
    """Delta-encode the closely spaced upper 32 bits of sorted hashes and store the incompressible lower 32 bits raw."""
    return (
        delta_encode((hashes >> np.uint64(32)).view(np.int64)),
        hashes.astype("<u4").tobytes(),
    )


def unpack_hashes(upper: bytes, lower: bytes) -> np.ndarray:
    return unpack_ascending(upper).view(np.uint64) << np.uint64(32) | np.frombuffer(
        lower, "<u4"
    )


def joined(arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate zero or more integer arrays."""
    return np.concatenate([np.empty(0, np.int64), *arrays])


def find_shared_cell_indices(cells_by_group: list[np.ndarray]) -> list[np.ndarray]:
    """Return, for each group, the indices of its cells that occur more than once within a single bucket."""
    sorted_cells = np.sort(joined(cells_by_group))
    is_shared = np.zeros(sorted_cells[-1] - sorted_cells[0] + 1, bool)
    is_shared[
        sorted_cells[1:][sorted_cells[1:] == sorted_cells[:-1]] - sorted_cells[0]
    ] = True
    return [
        np.flatnonzero(is_shared[group_cells - sorted_cells[0]])
        for group_cells in cells_by_group
    ]


def sum_counts_by_hash(
    hashes: list[np.ndarray], counts: list[np.ndarray]
) -> list[np.ndarray]:
    """Return, for each group, the total count of each of its hashes across all groups."""
    hash_indices = (
        pa.array(np.concatenate(hashes)).dictionary_encode().indices.to_numpy()
    )
    totals = np.bincount(hash_indices, joined(counts)).astype(np.int64)[hash_indices]
    return np.split(totals, np.cumsum(list(map(len, hashes)))[:-1])
