"""Encode texts with the ``tokenizers`` library, showing it each distinct word only once where that is exact."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from ledgerhouse.llm.pieces import MAX_CACHED_PIECE_LENGTH

# The first bytes, in UTF-8, of the white space characters beyond ASCII that have two and three bytes.
_WIDE_SPACE_LEADS = {2: b"\xc2", 3: b"\xe1\xe2\xe3"}
_WORDS_PER_RUN = 64


class LibraryEncoder:
    """Gives the packed ids of texts, in the narrowest ``id_type``, each followed by ``end_id``.

    No special token is added, and one that a text spells out is ordinary text. Up to ``capacity``
    words are remembered; then the memory starts afresh.
    """

    def __init__(self, definition: str, end_id: int, capacity: int = 1_500_000):
        # A task has one core, so the library must not start threads of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_sizes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self.id_type = np.dtype(
            "<u2" if max(end_id, *vocabulary.values()) < 1 << 16 else "<u4"
        )
        self._end = np.array([end_id], self.id_type).tobytes()
        self._by_word = _encodes_words_separately(self._tokenizer)
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """The texts are valid UTF-8."""
        encoded = (
            self._word_by_word(texts) if self._by_word else self._ask_library(texts)
        )
        return [ids + self._end for ids in encoded]

    def _word_by_word(self, texts: Sequence[bytes]) -> list[bytes]:
        joined = b"".join(texts)
        text_starts = np.cumsum([0, *map(len, texts)])
        starts_word = _token_boundaries(joined)
        starts_word[text_starts] = True
        starts = np.flatnonzero(starts_word)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(joined)]
        numbered = pa.Array.from_buffers(
            pa.large_binary(), len(starts) - 1, buffers
        ).dictionary_encode()
        distinct = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._recall(distinct), pa.large_binary()).take(numbered.indices)
        id_starts = np.append(0, np.cumsum(pc.binary_length(ids)))[
            np.searchsorted(starts, text_starts)
        ]
        return _split_at_offsets(memoryview(ids.buffers()[2]), id_starts)

    def _recall(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > self._capacity:
            self._known.clear()
        ids = list(map(self._known.get, words))
        new = [at for at, found in enumerate(ids) if found is None]
        for at, encoded in zip(
            new, self._encode_words([words[at] for at in new]), strict=True
        ):
            ids[at] = encoded
            if len(words[at]) <= MAX_CACHED_PIECE_LENGTH:
                self._known[words[at]] = encoded
        return ids

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """The library is fastest on running text, so words are strung together wherever no token can join them."""
        joined = b"".join(words)
        starts = np.cumsum([0, *map(len, words)])
        apart = ~_token_boundaries(joined)[starts]
        apart[::_WORDS_PER_RUN] = apart[-1] = True
        packed = b"".join(self._ask_library(_split_at_offsets(joined, starts[apart])))
        token_ends = np.cumsum(self._token_sizes[np.frombuffer(packed, self.id_type)])
        return _split_at_offsets(
            packed,
            np.searchsorted(token_ends, starts, side="right") * self.id_type.itemsize,
        )

    def _ask_library(self, texts: Sequence[bytes]) -> Iterator[bytes]:
        for text in texts:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )
            yield np.array(encoding.ids, self.id_type).tobytes()


def _encodes_words_separately(tokenizer: Tokenizer) -> bool:
    """Whether a text's ids are those of its parts between :func:`_token_boundaries`, and spell exactly its bytes."""
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.continuing_subword_prefix or model.end_of_word_suffix or model.dropout
        )
        and all(model.token_to_id(byte) is not None for byte in ByteLevel.alphabet())
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _token_boundaries(text: bytes) -> np.ndarray:
    """Mark positions, from 0 through the text's length, that the byte-level split pattern never reaches across.

    These are white space after anything else, and closing punctuation after an ASCII letter.
    """

    def has(choices: bytes, back: int) -> np.ndarray:
        flags = text.translate(bytes(byte in choices for byte in range(256)))
        return np.frombuffer(bytes(back) + flags + b"\0", bool, len(text) + 1)

    spaces = string.whitespace.encode()
    boundaries = has(spaces, 0) & ~has(spaces, 1)
    for width, leads in _WIDE_SPACE_LEADS.items():
        boundaries &= ~has(leads, width)
    return boundaries | (has(b".,:;!?", 0) & has(string.ascii_letters.encode(), 1))


def _split_at_offsets(content: bytes | memoryview, starts: np.ndarray) -> list[bytes]:
    return [bytes(content[start:stop]) for start, stop in pairwise(starts.tolist())]
