from collections import Counter, defaultdict
from itertools import cycle, groupby

import numpy as np
import pytest

from ledgerhouse.llm import queries
from ledgerhouse.llm.mixing import (
    MixSettings,
    Mixture,
    compute_capped_targets,
    select_first_fit,
    assign_cyclic_weights,
)
from ledgerhouse.llm.splitting_tree import SplittingTree
from tests.comparing import to_row_multiset
from tests.llm.corpora import (
    make_document_table,
    generate_text,
    stored_rows,
    split_words,
)

OTHER_SOURCES = ["web", "web", "books", None]
ROWS = [
    (i, generate_text(i, 5 + i % 30), "en", "hot" if i % 3 else OTHER_SOURCES[i % 4])
    for i in range(1_500)
]
WEIGHTS = {"hot": 1, "web": 2, "books": 1.5, None: 4}
SMALL_SHARDS = MixSettings(block_documents=8, shard_blocks=20)


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([1, 2, 3])
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_words = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_words * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_targets_match_reference_and_are_met(spark, any_corpus):
    documents = [
        (row["doc_id"], row["source"], len(split_words(row["text"])))
        for row in stored_rows(any_corpus)
    ]
    sizes_by_source = defaultdict(list)
    for _, source, size in documents:
        sizes_by_source[source].append(size)
    targets = reference_targets(
        {source: sum(sizes) for source, sizes in sizes_by_source.items()}
    )
    expected = [
        (
            (doc_id, size, sum(sizes_by_source[source]), round(targets[source], 6)),
            source,
        )
        for doc_id, source, size in documents
    ]

    rows = queries.source_mix(spark, any_corpus).collect()
    actual = [
        (row.doc_id, row.size, row.source_size, round(row.target, 6)) for row in rows
    ]
    assert Counter(actual) == Counter(key for key, _ in expected)
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in rows)
    sampled_words = Counter()
    source_by_key = dict(expected)
    for key, row in zip(actual, rows):
        sampled_words[source_by_key[key]] += row.taken
    for source, sizes in sizes_by_source.items():
        assert abs(sampled_words[source] - targets[source]) <= (
            0.01 * targets[source] if len(sizes) > 40 else max(sizes)
        )


def test_redistributes_excess_share_of_capped_sources():
    sizes = {"big": 90, "small": 2, "middle": 8, "void": 0, "unwanted": 20}
    assert compute_capped_targets(
        sizes, {"big": 1, "small": 6, "middle": 1, "void": 1, "absent": 5}
    ) == {
        "big": 90,
        "small": 6,
        "middle": 24,
        "void": 0,
        "unwanted": 0,
    }
    assert compute_capped_targets(
        {"a": 10, "b": 10}, {"a": 1, "b": 3}, scale=10, max_passes=2
    ) == {"a": 20, "b": 20}
    with pytest.raises(ValueError):
        compute_capped_targets({"a": 1}, {"a": -1})


def test_shards_match_report_and_interleave_sources(any_slicing):
    mixture = Mixture(
        any_slicing.createDataFrame(make_document_table(ROWS)), WEIGHTS, SMALL_SHARDS
    )
    by_shard = groupby(mixture.shards().collect(), lambda row: row.shard)
    shards = {shard: [row.document for row in rows] for shard, rows in by_shard}
    placements = {
        (row.doc_id, shard, position)
        for shard, rows in shards.items()
        for position, row in enumerate(rows)
    }
    assert placements == {
        (row.doc_id, *placement)
        for row in mixture.report().collect()
        for placement in row.places
    }
    assert len(shards) > 5
    for rows in shards.values():
        assert len(list(groupby(row.source for row in rows))) > len(rows) / 4

    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(split_words(text))
    for row in (row for rows in shards.values() for row in rows):
        sampled_words[row.source] += len(split_words(row.text))
    assert sampled_words == pytest.approx(
        compute_capped_targets(sizes, WEIGHTS), abs=10
    )
    assert sampled_words[None] == 3 * sizes[None]


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark):
    def run_mix(rows, n_partitions, seed):
        documents_df = spark.createDataFrame(make_document_table(rows)).repartition(
            n_partitions
        )
        return to_row_multiset(
            Mixture(documents_df, WEIGHTS, MixSettings(seed=seed)).shards(),
            "shard",
            "pass_no",
            "document.doc_id",
        )

    assert (
        run_mix(ROWS, 1, seed=0)
        == run_mix(ROWS[::-1], 7, seed=0)
        != run_mix(ROWS, 1, seed=1)
    )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = [None, "é", "b", "Z", "a", "a"]
    documents_df = spark.createDataFrame(
        make_document_table((1, "", "", source) for source in sources)
    )
    assert assign_cyclic_weights(documents_df, (1, 2, 3)) == {
        "Z": 1,
        "a": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


@pytest.mark.parametrize("shards", [1, 7, 64])
def test_tree_assigns_each_draw_once_to_balanced_shards_regardless_of_batching(shards):
    quotas = [1_000, 1, 0, 333, 64]
    tree = SplittingTree(quotas, shards, seed=3)
    batched = [
        (shard, source, draw)
        for shard, source, draws in tree.draws(range(shards))
        for draw in draws
    ]
    per_shard = [
        assignment
        for shard in range(shards)
        for assignment in tree.draws(range(shard, shard + 1))
    ]
    assert batched == [
        (shard, source, draw) for shard, source, draws in per_shard for draw in draws
    ]
    expected_draws = [
        (source, draw) for source, quota in enumerate(quotas) for draw in range(quota)
    ]
    assert sorted(row[1:] for row in batched) == expected_draws
    assert np.ptp(np.bincount([shard for shard, _, _ in batched])) <= 1


def test_shard_source_counts_match_hypergeometric_mean_and_variance():
    trees = (SplittingTree([60, 40], 4, seed) for seed in range(1_500))
    counts = [
        sum(len(draws) for _, source, draws in tree.draws(range(2, 3)) if source == 0)
        for tree in trees
    ]
    assert np.mean(counts) == pytest.approx(15, abs=0.2)
    assert np.var(counts) == pytest.approx(25 * 0.6 * 0.4 * 75 / 99, rel=0.12)


def test_first_fit_approximates_target_even_when_large_document_comes_last():
    assert select_first_fit([5, 90, 3, 2], 10) == [0, 2, 3]
    assert sorted(select_first_fit([5, 4, 90], 94)) == [1, 2]
    assert (select_first_fit([100], 49), select_first_fit([100], 51)) == ([], [0])
