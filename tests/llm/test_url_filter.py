import math
import random
import re
import string
from collections import Counter

import pyarrow as pa
import pytest

from ledgerhouse.llm import queries
from ledgerhouse.llm.url_filter import classify_urls, label_by_host_words
from ledgerhouse.llm.url_model import FEATURES, UrlModel
from tests.comparing import to_row_multiset, get_physical_plan
from tests.llm.corpora import make_page_table, stored_rows

RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def reference_split_url(url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    return host.encode().lower().decode(), slash + path


def reference_match_rule(host, path):
    matching_rules = [
        rule
        for rule in RULES
        if f".{host}".endswith(f".{rule.partition('/')[0]}")
        and path.startswith(rule[rule.index("/") :])
    ]
    return max(matching_rules, key=len, default=None)


def generate_urls(seed, count):
    """Yield labelled synthetic URLs. Blocked URLs follow three patterns, so no single feature separates the classes."""
    rng = random.Random(seed)
    for _ in range(count):
        name, page = (
            "".join(rng.choices("aeinrst", k=rng.randint(5, 12))) for _ in range(2)
        )
        kind = rng.randrange(6)
        host = "".join(rng.choices(string.digits + "xq", k=9)) if kind == 0 else name
        suffix = "invalid" if kind == 1 else rng.choice(["example", "test"])
        query = "&".join(
            f"p{i}={name}"
            for i in range(rng.randint(4, 7) if kind == 2 else rng.randrange(3))
        )
        yield {"url": f"https://{host}.{suffix}/{page}?{query}", "blocked": kind < 3}


def test_url_parsing_and_rules_match_reference(spark, any_corpus):
    result = queries.url_verdicts(spark, any_corpus)
    assert not re.search(
        "Python|Arrow|Pandas|UDF|ExistingRDD", get_physical_plan(result)
    )
    verdicts = result.collect()
    url_parts = [
        (row["page_id"], *reference_split_url(row["url"]))
        for row in stored_rows(any_corpus, "pages")
    ]
    assert Counter(row[:4] for row in verdicts) == Counter(
        (*row, reference_match_rule(*row[1:])) for row in url_parts
    )
    for row in verdicts:
        assert row.verdict == RULES.get(
            row.rule, "block" if row.block_score > 0.5 else "allow"
        )


def test_model_trained_on_bounded_sample_classifies_held_out_urls(spark):
    labelled_df = spark.createDataFrame(
        pa.Table.from_pylist(list(generate_urls(0, 3_000)))
    )
    model = UrlModel.train(labelled_df, max_examples=1_000)
    held_out = list(generate_urls(1, 1_000))
    verdicts_df = classify_urls(
        spark.createDataFrame(
            make_page_table((i, row["url"]) for i, row in enumerate(held_out))
        ),
        model,
    )
    is_correct = [
        (row.verdict == "block") == held_out[row.page_id]["blocked"]
        for row in verdicts_df.collect()
    ]
    assert sum(is_correct) >= 0.98 * len(held_out)


def test_features_match_hand_computed_values(spark):
    url = "http://my-4.Test/a/b7.html?x=1&y=22#z"
    labelled_df = spark.createDataFrame(
        [(url, True), ("http://a.example/", True)], "url string, blocked boolean"
    )
    passthrough_model = UrlModel(
        f"struct({', '.join(FEATURES)})", UrlModel.train(labelled_df).suffixes, 1.0
    )
    features = passthrough_model.scores(labelled_df.limit(1)).first().block_score

    def entropy(text):
        return -sum(
            count / len(text) * math.log2(count / len(text))
            for count in Counter(text).values()
        )

    expected = [
        37,
        9,
        10,
        2,
        2,
        5 / 37,
        1 / 9,
        1,
        2,
        8,
        4,
        4,
        entropy(url),
        entropy("my-4.test"),
        0.5,
        1.0,
    ]
    assert list(features) == pytest.approx(expected)


def test_single_class_training_predicts_that_class_and_ignores_null_labels(spark):
    rows = [
        ("http://a.test/", True),
        ("http://a.test/", False),
        ("http://b.test/", None),
        (None, False),
    ]
    model = UrlModel.train(spark.createDataFrame(rows, "url string, blocked boolean"))
    assert (
        classify_urls(spark.createDataFrame(make_page_table([(1, None)])), model)
        .first()
        .verdict
        == "block"
    )


def test_labelling_matches_only_whole_words_in_host(spark):
    urls = [
        "http://best-Casino7.test/",
        "http://roads.test/",
        "http://news.test/casino",
        None,
    ]
    labels_df = label_by_host_words(
        spark.createDataFrame(make_page_table(enumerate(urls)))
    )
    assert to_row_multiset(labels_df) == Counter(zip(urls, [True, False, False, False]))
