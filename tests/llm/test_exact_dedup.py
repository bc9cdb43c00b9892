from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from ledgerhouse.llm import exact_dedup, queries
from ledgerhouse.llm.exact_dedup import (
    TextIndex,
    drop_exact_duplicates,
    duplicate_groups,
)
from ledgerhouse.llm.hash_directory import HashDirectory
from tests.comparing import assert_same_rows, to_row_multiset, defined
from tests.llm.corpora import make_document_table, make_documents_df, generate_text


def reference_duplicate_groups(texts):
    keep_ids = {text: doc_id for doc_id, text in enumerate(texts)}
    group_sizes = Counter(texts)
    return Counter(
        (doc_id, keep_ids[text], group_sizes[text]) for doc_id, text in enumerate(texts)
    )


def test_duplicate_groups_match_reference_sql(spark, any_corpus):
    assert_same_rows(
        queries.exact_duplicates(spark, any_corpus).toArrow(),
        defined("exact_duplicates", any_corpus),
    )


def test_splits_only_overfull_buckets_and_uses_overflow_pages_for_hot_bucket():
    directory = HashDirectory.grow(
        np.array([1, 1, 1, 1, 6, 4, 35, 2]), capacity=10, owners=7
    )
    assert directory.local_depths.tolist() == [1, 1, 1, 1, 2, 2, 3, 3]
    keys = (np.arange(8, dtype=np.uint64) << np.uint64(61)).view(np.int64)
    assert directory.page_of(keys, 0).tolist() == [0, 0, 0, 0, 1, 1, 2, 6]
    assert {directory.page_of(keys, salt)[6] for salt in range(40)} == {2, 3, 4, 5}
    assert (
        HashDirectory.from_json(directory.to_json()).page_of(keys, 3).tolist()
        == directory.page_of(keys, 3).tolist()
    )


def test_directory_grows_to_minimum_required_depth():
    depths = [
        HashDirectory.grow(np.full(64, 1), capacity, owners=1).depth
        for capacity in (64, 63, 16, 15)
    ]
    assert depths == [0, 1, 2, 3]


def test_resolves_hash_collisions_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "text_hash", lambda: xxhash64(F.length("text")))
    texts = [f"text {i % 70}" for i in range(300)]
    texts += ["x" * length + suffix for length in range(9, 99) for suffix in "aab"]
    assert to_row_multiset(
        duplicate_groups(make_documents_df(spark, texts)),
        "doc_id",
        "keep_id",
        "group_size",
    ) == reference_duplicate_groups(texts)


def test_index_spreads_hot_key_across_partitions_and_finds_all_duplicates(
    spark, tmp_path
):
    texts = [generate_text(0 if i % 2 else i, 20) for i in range(2_000)]
    TextIndex.build(make_documents_df(spark, texts).repartition(24), str(tmp_path))
    index = TextIndex(spark, str(tmp_path))
    assert to_row_multiset(
        index.groups(), "doc_id", "keep_id", "group_size"
    ) == reference_duplicate_groups(texts)

    hot_key_df = spark.read.parquet(f"{tmp_path}/pages").where(
        col("text") == texts[1].encode()
    )
    assert hot_key_df.select("owner").distinct().count() >= 3
    assert to_row_multiset(index.find(texts[1])) == Counter(
        (doc_id,) for doc_id, text in enumerate(texts) if text == texts[1]
    )
    assert to_row_multiset(index.find(texts[10])) == {(10,): 1}
    assert index.find("never seen").isEmpty()


def test_deduplication_keeps_one_row_per_text(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (2, "b"), (None, "b")]
    rows += [(None, "c"), (None, "c"), (3, None), (4, ""), (5, "a ")]
    deduplicated_df = drop_exact_duplicates(
        spark.createDataFrame(make_document_table(rows))
    )
    assert to_row_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(2, "a"), (2, "b"), (None, "c"), (4, ""), (5, "a ")]
    )
