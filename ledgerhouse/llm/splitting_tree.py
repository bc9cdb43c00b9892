"""Allocate exact per-source block quotas to shards without coordination between tasks.

The root of a binary tree holds all quotas. Each node assigns a multivariate hypergeometric sample
of its blocks to its left child and the rest to its right child, which matches the distribution of a
uniform shuffle of all blocks. Each sample is seeded by the node's position in the tree, so any task
can compute any shard range independently, and task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Maximum population size supported by NumPy's sampler.
MAX_BLOCKS = 10**9 - 1


class Permutation(NamedTuple):
    """An affine permutation of ``range(size)``. Blocks are already random, so it only needs to spread them out."""

    size: int
    factor: int
    shift: int

    @classmethod
    def seeded(cls, size: int, *seed: int) -> Permutation:
        rng = np.random.default_rng(seed)
        while math.gcd(factor := int(rng.integers(1, size + 2)), size) != 1:
            pass
        return cls(size, factor, int(rng.integers(size + 1)))

    def __call__(self, positions: np.ndarray) -> np.ndarray:
        return (positions * self.factor + self.shift) % self.size


class SplittingTree:
    """Distributes ``quotas[source]`` samples from each source so that shard sizes differ by at most one."""

    def __init__(self, quotas: Sequence[int], num_shards: int, seed: int):
        self._quotas = np.array(quotas, np.int64)
        self._shards = num_shards
        self._seed = seed
        self._orders = [
            Permutation.seeded(quota, seed, source)
            for source, quota in enumerate(quotas)
        ]

    def draws(self, shard_range: range) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield ``(shard, source, sample_indices)`` for each shard in ``shard_range`` and each source it contains."""
        for shard, offsets, counts in self._leaves(
            range(self._shards), 0 * self._quotas, self._quotas, shard_range
        ):
            for source in np.flatnonzero(counts):
                yield shard, source, self._orders[source](
                    offsets[source] + np.arange(counts[source])
                )

    def _leaves(
        self, node: range, offsets: np.ndarray, counts: np.ndarray, shard_range: range
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the requested leaves. ``offsets`` counts each source's samples in earlier shards, keeping shards disjoint."""
        if node.stop <= shard_range.start or node.start >= shard_range.stop:
            return
        if len(node) == 1:
            yield node.start, offsets, counts
            return
        left = node[: len(node) // 2]
        right = node[len(node) // 2 :]
        total = int(self._quotas.sum())
        left_size = (
            total * left.stop // self._shards - total * left.start // self._shards
        )
        left_counts = np.random.default_rng(
            [self._seed, node.start, node.stop]
        ).multivariate_hypergeometric(counts, left_size)
        yield from self._leaves(left, offsets, left_counts, shard_range)
        yield from self._leaves(
            right, offsets + left_counts, counts - left_counts, shard_range
        )
