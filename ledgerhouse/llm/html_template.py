"""Separate a host's boilerplate from its main content, over a group of pages that fits in one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from xxhash import xxh64_intdigest

from ledgerhouse.llm.html_blocks import Block, parse_page
from ledgerhouse.llm.suffix_array import count_shared_substrings

MIN_REPEAT_PAGES = 2

_BLOCK_DTYPE = np.dtype(list(zip(Block._fields, ["<i4", "<i4", "<i8", "?", "?"])))
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for classifying a block as boilerplate.

    A substring of ``min_tokens`` tags and words is repeated if it occurs on two distinct pages of a host,
    regardless of host size. It is ubiquitous if it occurs on at least ``share`` of the host's pages and on
    at least ``min_pages``. A block is repeated or ubiquitous if such substrings cover at least half its words.

    Repetition alone is not enough, because articles also get copied and quoted. A repeated block must also
    be ubiquitous, or be in a layout slot where at least ``share`` of all words are repeated, as in menus
    and rotating adverts. Inside article markup, only ubiquitous blocks count as boilerplate.
    """

    min_tokens: int = 6
    share: float = 0.6
    min_pages: int = 5

    def __post_init__(self) -> None:
        if self.min_tokens < 1 or self.min_pages < 2 or not self.share > 0:
            raise ValueError("Expected min_tokens >= 1, min_pages >= 2 and share > 0")


class PackedPage(NamedTuple):
    """A serialized page: compressed, newline-delimited tokens and a structured array of blocks."""

    tokens: bytes
    blocks: bytes

    @classmethod
    def read(cls, html: str) -> PackedPage:
        page = parse_page(html)
        lines = "\n".join(page.tokens) + "\n"
        return cls(
            zstandard.compress(lines.encode(), level=5),
            np.array(page.blocks, _BLOCK_DTYPE).tobytes(),
        )


class BlockCoverage(NamedTuple):
    """Boolean masks of the repeated and ubiquitous blocks in a page group."""

    repeated: np.ndarray
    ubiquitous: np.ndarray


class SlotWordCounts(NamedTuple):
    """Word counts per layout slot: total, repeated, in articles, and ubiquitous within articles."""

    slot: np.ndarray
    words: np.ndarray
    repeated: np.ndarray
    in_articles: np.ndarray
    ubiquitous: np.ndarray


class HostLayout(NamedTuple):
    """Classification of a host's layout slots, derived from their word counts.

    If most of the text is repeated, the pages are near-duplicates of one article rather than different pages
    sharing a template. Marked-up articles are then preserved, as is the largest slot if all slots are repeated.
    """

    repeated_slots: Sequence[int]
    spared_slots: Sequence[int]
    spares_articles: bool


class ExtractionResult(NamedTuple):
    """A page's main text, with counts of the words removed as host boilerplate or, failing that, by their markup."""

    text: str
    repeated_words: int
    marked_words: int


class PageGroup:
    """The concatenated token streams of one or more pages of a host. Tokens and substrings are compared by hash."""

    def __init__(self, pages: Sequence[PackedPage], config: BoilerplateConfig):
        self._rules, self._count = config, len(pages)
        streams = list(
            map(
                zstandard.ZstdDecompressor().decompress, (page.tokens for page in pages)
            )
        )
        self._stream = b"".join(streams)
        self._offsets = np.append(
            0, np.flatnonzero(np.frombuffer(self._stream, np.uint8) == ord("\n")) + 1
        )
        self._hashes = _hash_tokens(self._stream, self._offsets)
        self._edges = np.searchsorted(self._offsets, np.cumsum([0, *map(len, streams)]))
        self._token_pages = np.arange(self._count).repeat(np.diff(self._edges))
        self._blocks = np.frombuffer(
            b"".join(page.blocks for page in pages), _BLOCK_DTYPE
        )
        self._block_pages = np.arange(self._count).repeat(
            [len(page.blocks) // _BLOCK_DTYPE.itemsize for page in pages]
        )
        self._starts, self._stops = (
            self._edges[self._block_pages] + self._blocks[key]
            for key in ("start", "stop")
        )

    def sharing(self, page_indices: Sequence[int]) -> np.ndarray:
        """For each token, count the pages in ``page_indices`` that contain the substring starting there.

        Uses a suffix array over those pages. Tokens on other pages get 0.
        """
        streams = np.split(
            (self._hashes >> np.uint64(1)).view(np.int64), self._edges[1:-1]
        )
        page_counts = np.zeros(len(self._hashes), np.int64)
        if selected := [streams[page] for page in sorted(page_indices)]:
            page_counts[np.isin(self._token_pages, page_indices)] = (
                count_shared_substrings(selected, self._rules.min_tokens)
            )
        return page_counts

    @cached_property
    def distinct(self) -> np.ndarray:
        """The distinct unsigned substring hashes of all pages, sorted ascending and independent of page order."""
        sorted_hashes = np.sort(self._substrings[self._fits])
        return np.append(
            sorted_hashes[:1],
            sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
        )

    def sharing_given(self, indices: np.ndarray, pages: np.ndarray) -> np.ndarray:
        """Like :meth:`sharing`, using precomputed page counts for ``indices`` into :attr:`distinct` and 0 elsewhere."""
        return np.append(pages, 0)[self._find(self.distinct[indices])]

    def count(
        self, page_indices: Sequence[int], requested_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the :attr:`distinct` indices of requested or locally repeated substrings, and their page counts.

        Only pages in ``page_indices`` are counted.
        """
        page_counts = self.sharing(page_indices)
        repeated_hashes = pc.unique(
            self._substrings[self._fits & (page_counts >= MIN_REPEAT_PAGES)]
        ).to_numpy()
        output_mask = np.zeros(len(self.distinct), bool)
        output_mask[requested_indices] = output_mask[
            np.searchsorted(self.distinct, repeated_hashes)
        ] = True
        indices = np.flatnonzero(output_mask)
        output_counts = np.zeros(len(indices) + 1, np.int64)
        np.maximum.at(output_counts, self._find(self.distinct[indices]), page_counts)
        return indices, output_counts[:-1]

    def cover(self, page_counts: np.ndarray, num_host_pages: int) -> BlockCoverage:
        return BlockCoverage(
            self._half_covered(page_counts >= MIN_REPEAT_PAGES),
            self._half_covered(
                page_counts
                >= max(self._rules.min_pages, self._rules.share * num_host_pages)
            ),
        )

    def tally(
        self, coverage: BlockCoverage, page_indices: Sequence[int]
    ) -> SlotWordCounts:
        """Return word counts for every slot in the group, counting only the pages in ``page_indices``."""
        slots, slot_indices = np.unique(self._blocks["slot"], return_inverse=True)
        selected = np.isin(self._block_pages, page_indices)
        in_article = self._blocks["in_article"]
        masks = True, coverage.repeated, in_article, in_article & coverage.ubiquitous
        return SlotWordCounts(
            slots,
            *(self._words(selected & mask, slot_indices, len(slots)) for mask in masks),
        )

    def extract(
        self, coverage: BlockCoverage, layout: HostLayout
    ) -> list[ExtractionResult]:
        slots = self._blocks["slot"]
        excluded_by_markup = self._blocks["is_furniture"]
        is_candidate = coverage.ubiquitous | (
            coverage.repeated & np.isin(slots, layout.repeated_slots)
        )
        is_boilerplate = np.where(
            self._blocks["in_article"],
            coverage.ubiquitous & (not layout.spares_articles),
            is_candidate & ~np.isin(slots, layout.spared_slots),
        )
        lines: list[list[bytes]] = [[] for _ in range(self._count)]
        spans = np.column_stack(
            [self._block_pages, self._offsets[self._starts], self._offsets[self._stops]]
        )
        for page, start, stop in spans[~is_boilerplate & ~excluded_by_markup].tolist():
            lines[page].append(self._stream[start : stop - 1].replace(b"\n", b" "))
        texts = (b"\n".join(page_lines).decode() for page_lines in lines)
        removed = (
            self._words(mask, self._block_pages, self._count)
            for mask in (is_boilerplate, excluded_by_markup & ~is_boilerplate)
        )
        return list(
            map(
                ExtractionResult,
                texts,
                *(word_counts.tolist() for word_counts in removed),
            )
        )

    @cached_property
    def _substrings(self) -> np.ndarray:
        """The hash of the substring starting at each token. Only valid where :attr:`_fits` is true."""
        hashes = self._hashes
        for offset in range(1, self._rules.min_tokens):
            hashes = hashes * _HASH_FACTOR + np.roll(self._hashes, -offset)
        return hashes

    @cached_property
    def _fits(self) -> np.ndarray:
        return (
            np.arange(len(self._hashes)) + self._rules.min_tokens
            <= self._edges[1:][self._token_pages]
        )

    def _find(self, substring_hashes: np.ndarray) -> np.ndarray:
        """For each token, return the index in ``substring_hashes`` of the substring starting there, or -1."""
        indices = (
            pc.index_in(self._substrings, pa.array(substring_hashes))
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(self._fits, indices.astype(np.int64), -1)

    def _half_covered(self, is_substring_start: np.ndarray) -> np.ndarray:
        covered = is_substring_start.copy()
        for offset in range(1, self._rules.min_tokens):
            covered[offset:] |= is_substring_start[:-offset]
        prefix_sums = np.append(0, np.cumsum(covered))
        return (
            2 * (prefix_sums[self._stops] - prefix_sums[self._starts])
            >= self._stops - self._starts
        )

    def _words(
        self, block_mask: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        return np.bincount(
            bins, (self._stops - self._starts) * block_mask, num_bins
        ).astype(np.int64)


def extract_host(
    html_pages: Sequence[str], config: BoilerplateConfig = BoilerplateConfig()
) -> list[ExtractionResult]:
    """Extract the main text of a host's pages (at least one), removing shared boilerplate. Duplicates count once."""
    unique_pages = list(dict.fromkeys(html_pages))
    group = PageGroup(list(map(PackedPage.read, unique_pages)), config)
    coverage = group.cover(group.sharing(range(len(unique_pages))), len(unique_pages))
    slot_counts = group.tally(coverage, range(len(unique_pages)))
    is_repeated = slot_counts.repeated >= config.share * slot_counts.words
    largest_slot = slot_counts.slot[np.argsort(slot_counts.words, kind="stable")[-1:]]
    preserve_articles = 2 * slot_counts.ubiquitous.sum() > slot_counts.in_articles.sum()
    layout = HostLayout(
        slot_counts.slot[is_repeated],
        largest_slot if is_repeated.all() else [],
        preserve_articles,
    )
    results_by_html = dict(zip(unique_pages, group.extract(coverage, layout)))
    return [results_by_html[html] for html in html_pages]


def _hash_tokens(stream: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return the hash of every token, using dictionary encoding to hash each distinct token only once."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(stream)]
    dict_encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    unique_tokens = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, unique_tokens), np.uint64, len(unique_tokens)
    )[dict_encoded.indices.to_numpy()]
