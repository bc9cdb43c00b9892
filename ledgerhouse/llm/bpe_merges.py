"""Recover the merge rules from BPE ranks and compute which tokens may follow each token.

A token sequence is the BPE encoding of its bytes if and only if no merge crosses the boundary between
adjacent tokens (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024).
A merge crosses a boundary if its left part is at the end of one token, its right part is at the start
of the next, and it is applied before either part is merged into a larger token.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Mapping
from functools import cache, lru_cache
from itertools import pairwise

_NO_MERGE_RANK = math.inf
_START, _END = 0, 1


class MergeIndex:
    """Lazy, memoized lookups over BPE merges. Cache sizes are bounded by the vocabulary.

    Tokens are sorted in byte order, so those with a common prefix are contiguous and any subset
    of them can be represented as a bitmask with one bit per token.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._tokens = sorted(ranks)
        self._beyond = b"\xff" * max(map(len, ranks))
        self.followers = lru_cache(maxsize=4 * len(ranks))(self._followers)
        self._span = cache(self._find_span)
        self._halves = cache(self._find_halves)
        self._edge = cache(self._find_edge)
        self._reached = cache(self._find_reached)

    def narrowed(self, mask: int, prefix: bytes, new_prefix: bytes) -> int:
        """Restrict a bitmask of tokens starting with ``prefix`` to those starting with the longer ``new_prefix``."""
        start, stop = self._span(prefix)
        idx = bisect_left(self._tokens, new_prefix, start, stop)
        if idx == stop or not self._tokens[idx].startswith(new_prefix):
            return 0
        return mask >> (idx - start) & (1 << (self._span(new_prefix)[1] - idx)) - 1

    def includes_itself(self, mask: int, prefix: bytes) -> bool:
        """Return whether ``prefix`` is itself a token in ``mask`` that BPE can produce."""
        return (
            bool(mask & 1)
            and prefix in self._ranks
            and (len(prefix) == 1 or bool(self._halves(prefix)))
        )

    def _followers(self, token: bytes, byte: bytes) -> int:
        """Return a bitmask of the tokens starting with ``byte`` that may follow ``token`` (all, if it is empty)."""
        start, stop = self._span(byte)
        mask = (1 << (stop - start)) - 1
        for part, merge_rank in self._edge(token, _END).items():
            for merged_token in self._tokens[slice(*self._find_span(part + byte))]:
                if self._ranks[merged_token] < merge_rank and self._halves(
                    merged_token
                )[:1] == (part,):
                    mask &= ~self._reached(merged_token)
        return mask

    def _find_reached(self, merged_token: bytes) -> int:
        """Return a bitmask of the tokens that still start with a merge's right part when that merge is applied."""
        rank = self._ranks[merged_token]
        right = self._halves(merged_token)[_END]
        start = self._span(right[:1])[0]
        leading_parts = {
            idx - start: self._edge(self._tokens[idx], _START)
            for idx in range(*self._span(right))
        }
        return sum(
            1 << bit
            for bit, parts in leading_parts.items()
            if parts.get(right, -1) >= rank
        )

    def _find_edge(self, token: bytes, side: int) -> dict[bytes, float]:
        """Map each part along one side of a token's merge tree to the rank of the merge that consumes it."""
        parts, merge_rank = {}, _NO_MERGE_RANK
        while token:
            parts[token], pair = merge_rank, self._halves(token)
            token, merge_rank = pair[side] if pair else b"", self._ranks[token]
        return parts

    def _find_halves(self, token: bytes) -> tuple[bytes, ...]:
        """Return the pair that merges into ``token``, or an empty tuple for a single byte or an unreachable token."""
        parts = [bytes([byte]) for byte in token]
        while len(parts) > 2:
            ranks = [
                self._ranks.get(left + right, _NO_MERGE_RANK)
                for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == _NO_MERGE_RANK:
                return ()
            idx = ranks.index(min_rank)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        if any(
            len(part) > 1 and self._ranks[part] > self._ranks[token] for part in parts
        ):
            raise ValueError(
                f"The token {token!r} is ranked before its own parts, so the ranks are no merge order"
            )
        return tuple(parts) if len(parts) == 2 else ()

    def _find_span(self, prefix: bytes) -> tuple[int, int]:
        return bisect_left(self._tokens, prefix), bisect_left(
            self._tokens, prefix + self._beyond
        )
