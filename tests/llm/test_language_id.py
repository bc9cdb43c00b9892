import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerhouse.llm import ppm, queries
from ledgerhouse.llm.language_id import LanguageModel, sample_training_texts
from ledgerhouse.llm.ppm import ContextTree, code_lengths, iter_ngram_chunks
from tests.comparing import to_row_multiset
from tests.llm.corpora import (
    make_document_table,
    make_documents_df,
    generate_text,
    stored_rows,
)

TRAINING_TEXTS = [
    b"abracadabra",
    "años de abril".encode(),
    b"a",
    generate_text(0, 40).encode(),
]


def build_context_tree(texts, order):
    ngrams = np.concatenate([chunk for chunk, _, _ in iter_ngram_chunks(texts, order)])
    return ContextTree(*np.unique(ngrams, return_counts=True), order)


def reference_code_length(training_texts, text, order):
    """Compute the code length in bits, one byte at a time, using PPM method C with exclusion."""

    def get_context_byte_pairs(text):
        padded = b"\xff" * order + text
        return [
            ([padded[i + offset : i + order] for offset in range(order + 1)], byte)
            for i, byte in enumerate(text)
        ]

    counts_by_context = defaultdict(Counter)
    bits = 0.0
    for contexts, byte in (
        pair for sample in training_texts for pair in get_context_byte_pairs(sample)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    for contexts, byte in get_context_byte_pairs(text):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 1, 2, 4, 6])
@pytest.mark.parametrize("portion", [3, 1 << 18])
def test_code_lengths_match_reference(monkeypatch, order, portion):
    monkeypatch.setattr(ppm, "_PORTION", portion)
    texts = [
        b"",
        b"abracadabra",
        b"",
        "cadáver 中\x00".encode(),
        b"b",
        generate_text(1, 30).encode(),
        b"",
    ]
    expected = [reference_code_length(TRAINING_TEXTS, text, order) for text in texts]
    assert code_lengths(texts, [build_context_tree(TRAINING_TEXTS, order)], order)[
        :, 0
    ] == pytest.approx(expected)


@pytest.mark.parametrize("context", [b"abr", b"xxa", b"xyz", b"\xff\xff\xff"])
def test_next_byte_probabilities_sum_to_one(context):
    ngrams = (int.from_bytes(context, "big") << 8) + np.arange(256)
    assert np.exp2(
        -build_context_tree(TRAINING_TEXTS, 3).bits(ngrams)
    ).sum() == pytest.approx(1)


def test_predicts_language_of_held_out_documents(spark, corpora):
    languages = {row["doc_id"]: row["lang"] for row in stored_rows(corpora["medium"])}
    rows = queries.document_languages(spark, corpora["medium"]).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in languages
    }
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


@pytest.mark.parametrize("name", ["odd", "empty"])
def test_returns_prediction_for_every_edge_case_row(spark, corpora, name):
    expected = Counter(
        (
            row["doc_id"],
            *(
                ("en", 1.0)
                if any(map(str.isalpha, row["text"] or ""))
                else ("und", 0.0)
            ),
        )
        for row in stored_rows(corpora[name])
    )
    result_df = queries.document_languages(spark, corpora[name]).where(
        "held_out IS NOT NULL"
    )
    assert to_row_multiset(result_df, "doc_id", "lang_pred", "score") == expected


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (
            i,
            generate_text(i, 10),
            "leak" if zlib.crc32(str(i).encode()) % 4 == 2 else "en",
        )
        for i in range(40)
    ]
    spark.createDataFrame(make_document_table(rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_row_multiset(
        queries.document_languages(spark, str(tmp_path)), "lang_pred"
    ) == {("en",): 40}


def test_ties_break_alphabetically_and_unlabeled_training_predicts_undetermined(spark):
    documents_df = make_documents_df(spark, ["same words"])
    tied_model = LanguageModel.train(
        spark.createDataFrame(
            make_document_table([(1, "same", "nb"), (2, "same", "da")])
        )
    )
    assert to_row_multiset(tied_model.identify(documents_df), "lang_pred", "score") == {
        ("da", 0.5): 1
    }
    assert to_row_multiset(
        LanguageModel.train(documents_df).identify(documents_df), "lang_pred", "score"
    ) == {("und", 0.0): 1}


def test_training_sample_is_capped_per_language_and_deduplicated(spark):
    rows = [(i, generate_text(i, 20), "big") for i in range(2_000)]
    rows += [(0, "tiny", "small")] * 500 + [(0, "x" * 50_000, "long")]
    sample_df = sample_training_texts(
        spark.createDataFrame(make_document_table(rows)), sample_bytes=30_000
    )
    sizes = dict(
        sample_df.selectExpr("lang", "length(text) AS size")
        .groupBy("lang")
        .sum()
        .collect()
    )
    assert 9_000 < sizes.pop("big") <= 10_000
    assert sizes == {"small": 4, "long": 50_000}
