"""Find all pairs of 64-bit fingerprints within a small Hamming distance, using multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
A fingerprint is split into segments, each the key of one hash table. Two close fingerprints must be
even closer in some segment, so enumerating a small Hamming ball around each segment, looking up
candidates in its table and verifying the full distance finds every pair.
"""

from __future__ import annotations

import json
import math
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, from_json, lit

from ledgerhouse.functions.columns import summarize
from ledgerhouse.operators.joins import broadcast_if_small
from ledgerhouse.session import materialize

BITS = 64


class Segment(NamedTuple):
    """The bit positions that form one hash table's key, and the Hamming radius to search in that table."""

    bits: range
    radius: int

    @property
    def mask(self) -> int:
        return _to_signed_int64(sum(1 << bit for bit in self.bits))

    def ball(self) -> list[int]:
        """Return every XOR mask that flips up to ``radius`` of the segment's bits."""
        bit_subsets = (
            bits
            for num_flips in range(self.radius + 1)
            for bits in combinations(self.bits, num_flips)
        )
        return [_to_signed_int64(sum(1 << bit for bit in bits)) for bits in bit_subsets]


def build_segments(max_distance: int, num_segments: int) -> list[Segment]:
    """Build segments with the smallest radii such that exceeding them all takes ``max_distance + 1`` bit flips."""
    radius, remainder = divmod(max_distance, num_segments)
    return [
        Segment(
            range(BITS * index // num_segments, BITS * (index + 1) // num_segments),
            radius - (index > remainder),
        )
        for index in range(min(num_segments, max_distance + 1))
    ]


def find_near_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    num_segments: int = 2,
    bucket_limit: int | None = None,
) -> DataFrame:
    """Return the pairs ``a``, ``b`` of distinct ``fingerprint`` values that differ in at most ``max_distance`` bits.

    Each pair is returned once. Two 32-bit segments keep buckets small up to about ten billion
    fingerprints, but a large cluster of near-duplicates can still cause skew. Fingerprints in a bucket
    larger than ``bucket_limit`` are therefore not compared pairwise: their full Hamming ball is
    enumerated and matched exactly. The limit defaults to the size of that ball, where enumeration
    becomes cheaper, so the work per fingerprint is bounded. The limit never changes the result.
    """
    if not 0 <= max_distance < BITS or not 1 <= num_segments <= BITS:
        raise ValueError(
            f"The distance must be 0 to {BITS - 1}, and the number of segments 1 to {BITS}"
        )
    if bucket_limit is None:
        bucket_limit = sum(
            math.comb(BITS, num_flips) for num_flips in range(max_distance + 1)
        )
    segments = build_segments(max_distance, num_segments)
    entries_df = _entries(fingerprints, segments)
    bucket_sizes_df = summarize(entries_df, ["segment", "key"], members="count(*)")
    hot_buckets_df = broadcast_if_small(
        bucket_sizes_df.where(col("members") > float(bucket_limit))
    )
    if hot_buckets_df.isEmpty():
        return _search_segments(fingerprints, segments, max_distance)

    hot_entries_df = entries_df.join(hot_buckets_df, ["segment", "key"], "left_semi")
    hot_df = materialize(hot_entries_df.select("fingerprint").distinct())
    cold_df = materialize(fingerprints.join(hot_df, "fingerprint", "left_anti"))
    full_width = build_segments(max_distance, 1)
    cross_pairs_df = (
        _generate_probes(hot_df, full_width)
        .join(cold_df.selectExpr("fingerprint AS key"), "key")
        .selectExpr("a", "key AS b")
    )
    return (
        _search_segments(cold_df, segments, max_distance)
        .union(_search_segments(hot_df, full_width, max_distance))
        .union(cross_pairs_df)
    )


def _search_segments(
    fingerprints: DataFrame, segments: list[Segment], max_distance: int
) -> DataFrame:
    """Find each near pair once by probing from the greater key and keeping only the first matching segment."""
    probes_df = _generate_probes(fingerprints, segments).where("key <= own_key")
    candidates_df = probes_df.join(
        _entries(fingerprints, segments).withColumnRenamed("fingerprint", "b"),
        ["segment", "key"],
    )
    radius_checks = ", ".join(
        f"bit_count((a ^ b) & {segment.mask}L) <= {segment.radius}"
        for segment in segments
    )
    within_distance = f"bit_count(a ^ b) <= {max_distance}"
    is_first_match = f"(key < own_key OR b < a) AND segment = array_position(array({radius_checks}), true) - 1"
    return candidates_df.where(f"{within_distance} AND {is_first_match}").select(
        "a", "b"
    )


def _entries(fingerprints: DataFrame, segments: list[Segment]) -> DataFrame:
    key_exprs = ", ".join(f"fingerprint & {segment.mask}L" for segment in segments)
    return fingerprints.selectExpr(
        "fingerprint", f"posexplode(array({key_exprs})) AS (segment, key)"
    )


def _generate_probes(fingerprints: DataFrame, segments: list[Segment]) -> DataFrame:
    flip_masks = from_json(
        lit(json.dumps([segment.ball() for segment in segments])), "array<array<long>>"
    )
    exploded_df = _entries(fingerprints, segments).withColumn(
        "flips", explode(flip_masks[col("segment")])
    )
    return exploded_df.selectExpr(
        "fingerprint AS a", "segment", "key AS own_key", "key ^ flips AS key"
    )


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> (BITS - 1) << BITS)
