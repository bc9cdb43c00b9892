"""Find substrings shared between token streams using a suffix array over their concatenation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. A suffix that is a prefix of another sorts first.

    Uses prefix doubling (Manber and Myers, 1993). Following Larsson and Sadakane (2007), each
    pass sorts only the suffixes that are still tied, so text without long repeats finishes early.
    """
    suffixes = np.argsort(tokens)
    ranks = np.zeros(len(tokens) + 1, np.int64)
    tied = np.arange(len(tokens))
    keys = tokens[suffixes]
    prefix_length = 1
    while len(tied):
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1]])
        ranks[suffixes[tied]] = (
            np.maximum.accumulate(np.where(is_group_start, tied, 0)) + 1
        )
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        starts = suffixes[tied]
        keys = (
            ranks[starts] * len(ranks)
            + ranks[np.minimum(starts + prefix_length, len(tokens))]
        )
        sort_order = np.argsort(keys)
        suffixes[tied], keys, prefix_length = (
            starts[sort_order],
            keys[sort_order],
            2 * prefix_length,
        )
    return suffixes


def lcp_array(tokens: np.ndarray, suffixes: np.ndarray, max_length: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor, capped at ``max_length``."""
    padded = np.append(tokens, tokens.min(initial=0) - 1)
    lengths = np.zeros(len(suffixes), np.int32)
    matching = np.arange(1, len(suffixes))
    for offset in range(max_length):
        matching = matching[
            padded[suffixes[matching] + offset]
            == padded[suffixes[matching - 1] + offset]
        ]
        lengths[matching] += 1
    return lengths


def count_shared_substrings(streams: Sequence[np.ndarray], length: int) -> np.ndarray:
    """For each position in the concatenated streams, count the streams containing the ``length`` tokens starting there.

    Tokens must be non-negative. The count is 1 for a substring found in only one stream, even if it
    repeats within that stream, and for a position too close to the end of its stream.
    """
    sizes = np.array([len(stream) + 1 for stream in streams])
    tokens = np.concatenate(
        [
            np.append(stream, -1 - stream_index)
            for stream_index, stream in enumerate(streams)
        ]
    )
    suffixes = suffix_array(tokens)

    # Suffixes that start with the same substring form a contiguous run. Count the distinct streams in each run.
    run_ids = np.cumsum(lcp_array(tokens, suffixes, length) < length)
    run_stream_keys = np.sort(
        run_ids * len(streams) + np.arange(len(streams)).repeat(sizes)[suffixes]
    )
    distinct_keys = run_stream_keys[
        np.append(True, run_stream_keys[1:] != run_stream_keys[:-1])
    ]
    stream_counts = np.empty(len(tokens), np.int64)
    stream_counts[suffixes] = np.bincount(distinct_keys // len(streams))[run_ids]
    return stream_counts[tokens >= 0]
