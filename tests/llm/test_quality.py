import re

from ledgerhouse.llm import queries
from ledgerhouse.llm.quality import Threshold, evaluate_quality, filter_by_quality
from tests.comparing import (
    assert_same_rows,
    to_row_multiset,
    defined,
    get_physical_plan,
)
from tests.llm.corpora import make_documents_df, generate_text, stored_rows, split_words


def test_counts_match_reference_sql(spark, any_corpus):
    actual = queries.quality_verdicts(spark, any_corpus).toArrow()
    expected = defined("quality_counts", any_corpus)
    assert_same_rows(actual.select(expected.schema.names), expected)
    assert all(row["kept"] is (row["broken_rules"] == "") for row in actual.to_pylist())
    assert not any(row["kept"] and row["base_failed"] for row in actual.to_pylist())


def test_counts_match_worked_example(spark):
    text = "The cat sat #1\n \n- a b c…\nThe cat sat #1\n* x y ... \r\n42"
    assert evaluate_quality(make_documents_df(spark, [text])).drop(
        "broken_rules"
    ).first().asDict() == {
        "doc_id": 0,
        "n_words": 16,
        "word_chars": 36,
        "n_symbols": 3,
        "n_letterless_words": 6,
        "n_stop_words": 3,
        "n_repeat_words": 8,
        "n_lines": 5,
        "n_dup_lines": 1,
        "n_bullet_lines": 2,
        "n_ellipsis_lines": 2,
        "kept": False,
    }


def test_each_rule_flags_its_violation_and_bounds_are_inclusive(spark):
    valid_text = generate_text(0, 100)
    lines = valid_text.splitlines()
    content_words = [word for word in split_words(valid_text) if len(word) == 6]
    repeated_phrase = " ".join(content_words[:25])
    cases = {
        generate_text(0, 50): [],
        generate_text(0, 49): ["length"],
        f"{repeated_phrase} {generate_text(1, 50)} {repeated_phrase}": [],
        f"{repeated_phrase} {generate_text(1, 49)} {repeated_phrase}": [
            "repeated_words"
        ],
        " ".join(
            word * 3 if len(word) == 6 else word for word in split_words(valid_text)
        ): ["word_length"],
        valid_text + "#" * 10: [],
        valid_text + "#" * 11: ["symbols"],
        valid_text
        + "".join(f" {number}" for number in range(26)): ["letterless_words"],
        " ".join(content_words): ["stop_words"],
        "\n".join(f"{line}\nmore\nless" for line in lines): ["repeated_lines"],
        "\n".join(f"• {line}" for line in lines): ["bullet_lines"],
        valid_text.replace("\n", "...\n", 2): ["ellipsis_lines"],
        None: ["length"],
    }
    rows = evaluate_quality(make_documents_df(spark, cases)).orderBy("doc_id").collect()
    assert [row.broken_rules for row in rows] == list(cases.values())


def test_thresholds_and_stop_words_are_configurable(spark):
    documents_df = make_documents_df(spark, ["кіт і пес", "cat and dog"])
    ukrainian_result_df = evaluate_quality(
        documents_df, [Threshold("stop_words", "n_stop_words", least=1)], {"і"}
    )
    assert to_row_multiset(ukrainian_result_df, "doc_id", "kept") == {
        (0, True): 1,
        (1, False): 1,
    }
    assert to_row_multiset(evaluate_quality(documents_df, []), "kept") == {(True,): 2}


def test_results_match_labels_for_documents_passing_base_rules(spark, corpora):
    labels = {
        row["doc_id"]: row["quality"] == 1
        for row in stored_rows(corpora["large"], "labels")
    }
    rows = (
        queries.quality_verdicts(spark, corpora["large"])
        .where("NOT base_failed")
        .collect()
    )
    is_correct = [
        row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.995 * len(is_correct) > 1_000


def test_filter_runs_in_one_pass_without_shuffles_or_udfs(spark, corpora):
    plan = get_physical_plan(
        filter_by_quality(spark.read.parquet(f"{corpora['medium']}/documents.parquet"))
    )
    assert not re.search("Exchange|Python|Arrow|Pandas|UDF", plan)
    assert plan.count("sort_array") == 1
