"""An extendible hashing directory (Fagin, Nievergelt, Pippenger and Strong, 1979) for 64-bit keys."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# The directory is collected and broadcast, so cap it at about a million slots regardless of data size.
MAX_DEPTH = 20


@dataclass(frozen=True)
class HashDirectory:
    """Maps keys to buckets, with one slot per key prefix of ``depth`` bits.

    A bucket with local depth d holds the keys that share a d-bit prefix, so all slots with that
    prefix point to it. A bucket has one page, plus overflow pages if splitting cannot bring it within
    capacity. Pages are numbered in key order and range-partitioned across ``owners`` partitions.
    """

    local_depths: np.ndarray
    pages: np.ndarray
    owners: int

    @classmethod
    def grow(cls, loads: np.ndarray, capacity: int, owners: int) -> HashDirectory:
        """Start with one bucket and split those over capacity, doubling the directory when a split needs another bit.

        ``loads`` holds the load per key prefix at the maximum allowed depth.
        """
        max_depth = len(loads).bit_length() - 1
        cumulative_loads = np.concatenate([[0], np.cumsum(loads)])
        depth, local_depths = 0, np.zeros(1, np.int64)
        while True:
            prefixes = np.arange(1 << depth) >> (depth - local_depths)
            suffix_bits = max_depth - local_depths
            bucket_loads = (
                cumulative_loads[(prefixes + 1) << suffix_bits]
                - cumulative_loads[prefixes << suffix_bits]
            )
            needs_split = (bucket_loads > capacity) & (local_depths < max_depth)
            if not needs_split.any():
                return cls(
                    local_depths, np.maximum(-(-bucket_loads // capacity), 1), owners
                )
            if local_depths[needs_split].max() == depth:
                depth = depth + 1
                local_depths = local_depths.repeat(2)
                needs_split = needs_split.repeat(2)
            local_depths = local_depths + needs_split

    @classmethod
    def from_json(cls, text: str) -> HashDirectory:
        fields = json.loads(text)
        return cls(
            np.array(fields["local_depths"]),
            np.array(fields["pages"]),
            fields["owners"],
        )

    def to_json(self) -> str:
        return json.dumps(
            {
                "local_depths": self.local_depths.tolist(),
                "pages": self.pages.tolist(),
                "owners": self.owners,
            }
        )

    @property
    def depth(self) -> int:
        return len(self.local_depths).bit_length() - 1

    def slot_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> (64 - MAX_DEPTH) & (1 << MAX_DEPTH) - 1) >> (
            MAX_DEPTH - self.depth
        )

    def page_of(self, keys: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
        """Return the page number for each key; ``salt`` selects among its bucket's overflow pages."""
        slots = self.slot_of(keys)
        return self._page_ends[slots] - self.pages[slots] + salt % self.pages[slots]

    def owner_of(self, pages: np.ndarray) -> np.ndarray:
        return pages * self.owners // self._page_ends[-1]

    @cached_property
    def _page_ends(self) -> np.ndarray:
        is_bucket_start = (
            np.arange(len(self.pages)) % (1 << (self.depth - self.local_depths)) == 0
        )
        return np.cumsum(self.pages * is_bucket_start)
