import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from ledgerhouse.llm import queries
from ledgerhouse.llm.hamming import find_near_pairs, build_segments
from ledgerhouse.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.comparing import to_row_multiset
from tests.llm.corpora import (
    make_document_table,
    make_documents_df,
    generate_text,
    stored_rows,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_duplicate_groups(rows):
    """Yield each row's ID, fingerprint and the minimum ID in its connected component, by comparing all pairs."""
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = {value: {value} for _, value in fingerprints}
    for a, b in combinations(list(components), 2):
        if hamming_distance(a, b) <= 2 and components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in components[value] and other_id is not None
        ]
        yield doc_id, f"{value:016x}", min(member_ids, default=None)


def test_groups_match_brute_force(spark, any_corpus):
    rows = [(row["doc_id"], row["text"]) for row in stored_rows(any_corpus)]
    assert to_row_multiset(queries.simhash_groups(spark, any_corpus)) == Counter(
        reference_duplicate_groups(rows)
    )


def test_near_duplicates_are_grouped_transitively(spark):
    words = split_words(generate_text(0, 1_500))
    texts = []
    for step in range(60):
        words[step * 7] = f"edit{step}"
        texts.append(" ".join(words))
    expected = list(reference_duplicate_groups(enumerate(texts)))
    assert any(
        hamming_distance(int(value, 16), int(expected[min_id][1], 16)) > 2
        for _, value, min_id in expected
    )
    groups_df = near_duplicate_groups(make_documents_df(spark, texts)).select(
        "doc_id", "component_id", "kept"
    )
    assert to_row_multiset(groups_df) == Counter(
        (doc_id, min_id, doc_id == min_id) for doc_id, _, min_id in expected
    )


@pytest.mark.parametrize(
    ("max_distance", "segments", "bucket_limit"),
    [(0, 2, None), (2, 2, None), (2, 2, 6), (3, 2, None), (5, 3, None)],
)
def test_finds_each_near_pair_exactly_once(spark, max_distance, segments, bucket_limit):
    rng, values = random.Random(1), set()
    clusters = {
        0: range(64),
        2**64 - 1: range(64),
        rng.getrandbits(64): [0, 5, 31, 32, 40, 50, 63],
    }
    for center, flippable_bits in clusters.items():
        values |= {
            center
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(5)))
            for _ in range(150)
        }
    signed = [value - (value >> 63 << 64) for value in values]
    pairs_df = find_near_pairs(
        spark.createDataFrame(pa.table({"fingerprint": signed})),
        max_distance,
        segments,
        bucket_limit,
    )
    expected = [
        pair
        for pair in combinations(sorted(signed), 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert sorted(tuple(sorted(pair)) for pair in pairs_df.collect()) == expected


def test_distance_two_uses_one_radius_one_ball_and_one_exact_lookup():
    assert [len(segment.ball()) for segment in build_segments(2, 2)] == [33, 1]


def test_shingle_length_is_configurable():
    assert (
        fingerprint(b"a b c", 1)
        == fingerprint(b"C\tB A", 1)
        != fingerprint(b"a b c", 2)
    )


def test_deduplication_handles_duplicate_rows_and_shared_ids(spark):
    text = generate_text(0)
    rows = [
        (7, text),
        (7, text),
        (7, text.upper()),
        (None, text),
        (9, text),
        (None, generate_text(1)),
        (None, generate_text(2)),
    ]
    deduplicated_df = drop_near_duplicates(
        spark.createDataFrame(make_document_table(rows))
    ).selectExpr("doc_id", "lower(text)")
    assert to_row_multiset(deduplicated_df) == Counter(
        [(7, text), (None, generate_text(1)), (None, generate_text(2))]
    )
