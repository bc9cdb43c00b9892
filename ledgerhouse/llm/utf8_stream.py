"""Incrementally decode a UTF-8 byte stream in which tokens, and therefore chunks, may end mid-character."""

from __future__ import annotations

REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"

# Well-formed UTF-8 sequences (Unicode Standard, table 3-7): lead bytes and the valid range of each continuation byte.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_SEQUENCES = (
    (range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _CONTINUATION_BYTES)),
    (range(0xE1, 0xED), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _CONTINUATION_BYTES)),
    (range(0xEE, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    lead: expected for leads, expected in _SEQUENCES for lead in leads
}
_MAX_PENDING_BYTES = 3


class IncrementalUtf8Decoder:
    """A state machine that buffers an incomplete character and tracks the continuation byte ranges still expected.

    Regardless of chunk boundaries, the concatenated output equals the result of decoding all
    bytes at once, with U+FFFD replacing each ill-formed sequence.
    """

    def __init__(self) -> None:
        self._held = b""
        self._expected: tuple[range, ...] = ()

    def feed(self, chunk: bytes) -> str:
        """Decode a chunk and return the characters it completes."""
        pending = self._held + chunk
        # UTF-8 resynchronizes at every lead byte, so the state after a chunk depends only on its trailing bytes.
        if len(chunk) > _MAX_PENDING_BYTES:
            self._held, self._expected = b"", ()
        for byte in chunk[-_MAX_PENDING_BYTES:]:
            self._step(byte)
        return pending[: len(pending) - len(self._held)].decode(errors="replace")

    def finish(self) -> str:
        """Flush and reset the decoder, returning U+FFFD if the stream ended mid-character."""
        incomplete_bytes, self._held, self._expected = self._held, b"", ()
        return REPLACEMENT_CHARACTER if incomplete_bytes else ""

    def _step(self, byte: int) -> None:
        if self._expected and byte in self._expected[0]:
            self._expected = self._expected[1:]
        else:
            self._held, self._expected = b"", _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
        self._held = self._held + bytes([byte]) if self._expected else b""
