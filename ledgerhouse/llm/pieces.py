"""Pre-tokenize text into pieces and encode each one, caching its token ids."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Longer pieces rarely repeat, so they are not cached. Longer texts are matched in chunks to limit memory use.
MAX_CACHED_PIECE_LENGTH = 64
_PORTION = 1 << 18


class _UnicodeVersionMismatch(Exception):
    """Raised when a piece contains a character in :func:`_newer_unicode_substitutes` and may be split incorrectly."""


class PieceEncoder(dict[str, bytes]):
    """Encodes each match of ``pattern`` separately. Caches up to ``capacity`` pieces and clears the cache when full."""

    def __init__(
        self,
        pattern: str,
        encode_piece: Callable[[str], bytes],
        capacity: int = 500_000,
    ):
        super().__init__()
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("The split pattern may have only non-capturing groups")
        self._encode_piece = encode_piece
        self._capacity = capacity

    def encode(self, text: str) -> bytes:
        try:
            if len(text) <= _PORTION:
                return b"".join(
                    map(self.__getitem__, self._pattern.findall(text, concurrent=False))
                )
            return _concat_encoded(
                self[match[0]] for match in self._pattern.finditer(text)
            )
        except _UnicodeVersionMismatch:
            matches = self._pattern.finditer(
                text.translate(_newer_unicode_substitutes())
            )
            return _concat_encoded(
                self._encode_piece(text[match.start() : match.end()])
                for match in matches
            )

    def __missing__(self, piece: str) -> bytes:
        if not piece.isascii() and piece != piece.translate(
            _newer_unicode_substitutes()
        ):
            raise _UnicodeVersionMismatch
        token_ids = self._encode_piece(piece)
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            if len(self) >= self._capacity:
                self.clear()
            self[piece] = token_ids
        return token_ids


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def _concat_encoded(encoded: Iterator[bytes]) -> bytes:
    return b"".join(map(b"".join, iter(lambda: list(islice(encoded, _PORTION)), [])))


@cache
def _newer_unicode_substitutes() -> dict[int, str]:
    """Map letters and digits that ``regex`` recognises but Arrow's older Unicode version lacks to a placeholder.

    Arrow uses the same Unicode version as tiktoken, which treats these characters as unassigned.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alnum_chars = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    newer_chars = alnum_chars.filter(pc.invert(pc.utf8_is_alnum(alnum_chars)))
    return dict.fromkeys(map(ord, newer_chars.to_pylist()), "\N{REPLACEMENT CHARACTER}")
