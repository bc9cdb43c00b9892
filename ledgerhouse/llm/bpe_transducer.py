"""BPE encoding as a lazily determinized finite-state transducer from bytes to token IDs.

The valid token successors define a nondeterministic transducer: at each byte, either extend the
current token, or complete it and start one of its valid successors.

Subset construction makes it deterministic. A state is the set of remaining candidate parses, each
with its completed but not yet emitted tokens. A token is emitted as soon as all candidates agree
on it, so the lookahead is bounded by the vocabulary rather than the text length. The full
automaton would be huge, so only the arcs traversed by the input are built.
"""

from __future__ import annotations

import struct
from collections.abc import Mapping

from ledgerhouse.llm.bpe_merges import MergeIndex

# (IDs completed but not yet emitted, prefix of the current token, bitmask of the tokens it may become)
ParseCandidate = tuple[bytes, bytes, int]

START = 0
_ID_STRUCT = struct.Struct("<I")


class Transducer:
    """Encodes bytes using ``ranks``, where a token's rank is both its ID and its merge priority.

    IDs are packed as little-endian unsigned 32-bit integers. When the cache reaches ``max_arcs``, it
    is cleared and rebuilt on demand, which bounds memory use without affecting results.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 600_000):
        self._ranks = ranks
        self._merges = MergeIndex(ranks)
        self._max_arcs = max_arcs
        self._forget_states()

    def encode(self, piece: bytes) -> bytes:
        """Encode one piece of text. A piece found in the vocabulary maps directly to its ID, bypassing the merges."""
        if piece in self._ranks:
            return _ID_STRUCT.pack(self._ranks[piece])
        ids, state = self.feed(START, piece)
        return ids + self._held_back[state]

    def feed(self, state: int, data: bytes) -> tuple[bytes, int]:
        """Consume ``data`` from ``START`` or the last returned state. Return the finalized IDs and the new state."""
        ids = bytearray()
        for byte in data:
            emitted, state = self._arcs.get(state << 8 | byte) or self._add_arc(
                state, byte
            )
            ids += emitted
        return bytes(ids), state

    def finish(self, state: int) -> bytes:
        """Return the remaining IDs for a piece that ends in ``state``."""
        return self._held_back[state]

    def _add_arc(self, state: int, byte: int) -> tuple[bytes, int]:
        symbol, candidates = bytes([byte]), []
        for pending, prefix, mask in self._readings[state]:
            if mask := self._merges.narrowed(
                mask, prefix, new_prefix := prefix + symbol
            ):
                candidates.append((pending, new_prefix, mask))
        if mask := self._merges.followers(self._last_token[state], symbol):
            candidates.append((self._held_back[state], symbol, mask))

        emitted = _common_id_prefix(min(candidates)[0], max(candidates)[0])
        next_candidates = tuple(
            [
                (pending[len(emitted) :], prefix, mask)
                for pending, prefix, mask in candidates
            ]
        )
        if len(self._arcs) >= self._max_arcs:
            self._forget_states()
            return emitted, self._state_of(next_candidates)
        arc = self._arcs[state << 8 | byte] = emitted, self._state_of(next_candidates)
        return arc

    def _state_of(self, candidates: tuple[ParseCandidate, ...]) -> int:
        state = self._numbers.setdefault(candidates, len(self._readings))
        if state == len(self._readings):
            # The input so far has a unique encoding, so exactly one candidate can complete its current token here.
            ((pending, token),) = [
                (pending, prefix)
                for pending, prefix, mask in candidates
                if self._merges.includes_itself(mask, prefix)
            ]
            self._readings.append(candidates)
            self._last_token.append(token)
            self._held_back.append(pending + _ID_STRUCT.pack(self._ranks[token]))
        return state

    def _forget_states(self) -> None:
        self._numbers: dict[tuple[ParseCandidate, ...], int] = {}
        self._readings: list[tuple[ParseCandidate, ...]] = [()]
        self._last_token = [b""]
        self._held_back = [b""]
        self._arcs: dict[int, tuple[bytes, int]] = {}


def _common_id_prefix(min_ids: bytes, max_ids: bytes) -> bytes:
    """Return the longest common ID prefix of a set of sequences, given its lexicographic minimum and maximum."""
    while not max_ids.startswith(min_ids):
        min_ids = min_ids[: -_ID_STRUCT.size]
    return min_ids
