import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from ledgerhouse.llm import queries
from tests.comparing import to_row_multiset
from tests.llm.corpora import make_document_table, generate_text, stored_rows
from tests.test_lost_executors import losing_shuffle_output


@pytest.mark.parametrize("name", ["odd", "empty"])
@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_schema_and_returns_subset_of_input_rows(
    spark, corpora, stage, name
):
    documents_df = spark.read.parquet(f"{corpora[name]}/documents.parquet")
    result_df = stage(spark, documents_df, corpora[name])
    output_rows = to_row_multiset(result_df)
    assert result_df.dtypes == documents_df.dtypes
    assert set(output_rows) <= set(to_row_multiset(documents_df))
    assert bool(output_rows) == (name == "odd")


@pytest.mark.parametrize("name", ["odd", "empty"])
def test_pipeline_handles_edge_case_tables(spark, corpora, name):
    rows = stored_rows(corpora[name])
    digests = {
        (row["doc_id"], hashlib.sha256((row["text"] or "").encode()).hexdigest())
        for row in rows
    }
    encoded = to_row_multiset(
        corpus_pipeline.run(spark, corpora[name]), "doc_id", "decoded_sha256"
    )
    assert set(encoded) <= digests
    assert max(encoded.values(), default=0) == (3 if name == "odd" else 0)


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(12)}
    rows = [
        (doc_id, text, "en", "a" if doc_id < 8 else "b")
        for doc_id, text in texts.items()
    ]
    texts_to_drop = {
        20: "too short",
        -1: texts[8],
        21: texts[9].replace(" the ", " The "),
    }
    rows += [(doc_id, text, "en", "b") for doc_id, text in texts_to_drop.items()]
    spark.createDataFrame(make_document_table(rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    counts_by_id = Counter(
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    )
    assert [counts_by_id.pop(doc_id) for doc_id in range(8, 12)] == [2, 2, 2, 2]
    assert list(counts_by_id.values()) == [1, 1, 1, 1] and set(counts_by_id) < set(
        range(8)
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.token_files,
        queries.exact_duplicates,
        queries.simhash_groups,
        queries.source_mix,
    ],
)
def test_shuffle_recomputation_does_not_change_results(spark, corpora, job):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with losing_shuffle_output(spark) as recomputed:
        recovered_table = job(session, corpora["medium"]).toArrow()
    assert recomputed
    assert recovered_table.sort_by("doc_id") == job(
        spark, corpora["medium"]
    ).toArrow().sort_by("doc_id")
