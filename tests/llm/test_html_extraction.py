import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerhouse.llm import html_extraction, queries
from ledgerhouse.llm.html_extraction import extract_main_text
from ledgerhouse.llm.html_template import extract_host
from ledgerhouse.llm.repeat_counts import (
    pack,
    delta_encode,
    pack_hashes,
    unpack,
    unpack_ascending,
    unpack_hashes,
)
from ledgerhouse.llm.suffix_array import count_shared_substrings, suffix_array
from tests.comparing import to_row_multiset
from tests.llm.corpora import make_page_table, generate_text, stored_rows

TOKEN_LISTS = st.lists(st.integers(0, 2), max_size=25)


def make_page_without_markup_hints(page_number, article):
    """Build a synthetic page with no semantic markup, so its boilerplate can only be detected by repetition."""
    paragraphs = "".join(f"<p>{line}</p>" for line in article.splitlines())
    return (
        "<div class=x><span>Home</span> <span>News</span></div><div class=y>Shop</div>"
        f"<div class=z>{generate_text(900 + page_number % 4, 12)}</div><div>{paragraphs}<p>Tell us what you think of this.</p></div>"
        f"<div class=w>All of this site belongs to its makers. Page built in {page_number} ms</div>"
    )


def extract_texts(pages):
    return [extract.text for extract in extract_host(pages)]


@settings(deadline=None, database=None)
@given(TOKEN_LISTS)
def test_suffixes_are_sorted(tokens):
    assert suffix_array(np.array(tokens, np.int64)).tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i:]
    )


@settings(deadline=None, database=None)
@given(st.lists(TOKEN_LISTS, min_size=1, max_size=4), st.integers(1, 5))
def test_shared_substring_counts_match_brute_force(streams, length):
    ngrams = [
        [tuple(stream[i : i + length]) for i in range(len(stream) - length + 1)]
        for stream in streams
    ]
    stream_counts = Counter(
        ngram for stream_ngrams in ngrams for ngram in set(stream_ngrams)
    )
    expected = [
        stream_counts[tuple(stream[i : i + length])] or 1
        for stream in streams
        for i in range(len(stream))
    ]
    assert (
        count_shared_substrings(
            [np.array(stream, np.int64) for stream in streams], length
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("size", ["medium", "large"])
def test_extracts_exact_article_text_from_sample_pages(spark, corpora, size):
    expected = Counter()
    for page in stored_rows(corpora[size], "pages"):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert (
        to_row_multiset(
            queries.page_texts(spark, corpora[size]),
            "page_id",
            "url",
            "text",
            "n_chars",
        )
        == expected
    )


def test_repetition_removes_more_words_than_markup_on_large_hosts(spark, corpora):
    totals_df = (
        queries.page_texts(spark, corpora["large"])
        .groupBy()
        .sum("repeated_words", "marked_words")
    )
    removed_by_repetition, removed_by_markup = totals_df.first()
    assert removed_by_repetition > removed_by_markup


@pytest.mark.parametrize("name", ["odd", "empty"])
def test_extracts_text_for_every_edge_case_row(spark, corpora, name):
    pages = stored_rows(corpora[name], "pages")
    texts = [
        " ".join((page["html"] or "").removeprefix("<p>").split()) for page in pages
    ]
    expected = Counter(
        (page["page_id"], page["url"], text) for page, text in zip(pages, texts)
    )
    assert (
        to_row_multiset(
            queries.page_texts(spark, corpora[name]), "page_id", "url", "text"
        )
        == expected
    )


@pytest.mark.parametrize("group_pages", [1_000, 60])
def test_repetition_alone_removes_boilerplate_from_split_and_unsplit_hosts(
    spark, group_pages
):
    articles = [generate_text(seed) for seed in range(300)]
    rows = [
        (i, f"http://big.test/{i}", make_page_without_markup_hints(i, article))
        for i, article in enumerate(articles)
    ]
    extracted_df = extract_main_text(
        spark.createDataFrame(make_page_table(rows)), group_pages=group_pages
    )
    assert to_row_multiset(extracted_df, "page_id", "text", "marked_words") == {
        (i, text, 0): 1 for i, text in enumerate(articles)
    }


@pytest.mark.parametrize("group_pages", [3, 150])
def test_extraction_is_independent_of_group_size(spark, group_pages):
    def make_page_with_ad(page_number, ad_id):
        return (
            make_page_without_markup_hints(page_number, generate_text(page_number, 40))
            + f"<div class=v>{generate_text(5_000 + ad_id, 12)}</div>"
        )

    pages_by_host = {
        "pairs": [make_page_with_ad(i, i // 2) for i in range(40)],
        "sixes": [make_page_with_ad(i, i // 6) for i in range(300)],
        "fives": [make_page_with_ad(i, i // 5) for i in range(300)],
        "mostly-copies": [make_page_without_markup_hints(0, generate_text(0))] * 200
        + [make_page_without_markup_hints(i, generate_text(i)) for i in range(1, 9)],
        "versions": [
            f"<div class=a>{generate_text(1, 10)}</div><p>{generate_text(0)} version {i}"
            for i in range(12)
        ],
        "marked-versions": [
            f"<nav>Menu</nav><article><p>{generate_text(0)}<p>version {i}"
            for i in range(12)
        ],
        "no-words": ["", "<p>", "<br>", "<hr>"] * 3,
    }
    rows, expected = [], Counter()
    for host, pages in pages_by_host.items():
        for i, (page, extract) in enumerate(zip(pages, extract_host(pages))):
            n_copies = 2 if i == 1 else 1
            rows += [(i, f"http://{host}.test/", page)] * n_copies
            expected[(i, f"http://{host}.test/", *extract)] = n_copies
    assert (
        to_row_multiset(
            extract_main_text(
                spark.createDataFrame(make_page_table(rows)), group_pages=group_pages
            )
        )
        == expected
    )

    ad_text = generate_text(5_000, 12)
    assert [
        ad_text in extract_texts(pages_by_host[host])[0]
        for host in list(pages_by_host)[:3]
    ] == [False, False, False]


@pytest.mark.parametrize(
    "sizes",
    [{"group_pages": 1_000}, {"group_pages": 40}, {"group_bytes": 20_000}],
    ids=str,
)
def test_removes_ad_from_two_pages_of_large_host_and_their_duplicates(spark, sizes):
    articles = [generate_text(seed, 40) for seed in range(401)]
    ads = [generate_text(5_000 + i // 2, 12) for i in range(401)]
    pages = [
        f"{make_page_without_markup_hints(i, articles[i])}<div class=v>{ads[i]}</div>"
        for i in range(401)
    ]
    # The last ad appears on only one distinct page; duplicates of that page do not count as repetition.
    texts = [*articles[:400], f"{articles[400]}\n{ads[400]}"]
    page_numbers = [*range(401), *[0, 400] * 10]
    rows = [
        (i, f"http://big.test/{i}", pages[page_number])
        for i, page_number in enumerate(page_numbers)
    ]
    extracted_df = extract_main_text(
        spark.createDataFrame(make_page_table(rows)), **sizes
    )
    assert to_row_multiset(extracted_df, "page_id", "text") == {
        (i, texts[page_number]): 1 for i, page_number in enumerate(page_numbers)
    }


def test_split_host_pages_are_read_once_across_passes(spark):
    rows = [
        (i, "http://big.test/", make_page_without_markup_hints(i, generate_text(i)))
        for i in range(40)
    ]
    extracted_df = extract_main_text(
        spark.createDataFrame(make_page_table(rows)), group_pages=10
    )
    extracted_df.collect()
    plan = (
        extracted_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
    assert (
        plan.count("MapInArrow run(host"),
        plan.count("FlatMapCoGroupsInArrow"),
    ) == (1, 3)
    assert plan.count("_add_up(") == 1


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**50), max_size=40))
def test_integer_packing_round_trips(numbers):
    assert unpack(pack(np.array(numbers, np.int64))).tolist() == numbers
    assert unpack_ascending(
        delta_encode(np.array(sorted(numbers), np.int64))
    ).tolist() == sorted(numbers)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1), max_size=40).map(sorted))
def test_hash_packing_round_trips(hashes):
    assert unpack_hashes(*pack_hashes(np.array(hashes, np.uint64))).tolist() == hashes


def test_substring_unique_to_one_group_shuffles_under_three_bytes(spark, monkeypatch):
    shuffled_bytes = spark.sparkContext.accumulator(0)
    grouped_data_cls = type(spark.range(0).groupBy())
    original_apply = grouped_data_cls.applyInArrow

    def apply_with_byte_count(grouped_data, func, schema):
        def count_bytes(table):
            shuffled_bytes.add(table.nbytes if "bucket" in table.column_names else 0)
            return func(table)

        return original_apply(grouped_data, count_bytes, schema)

    monkeypatch.setattr(grouped_data_cls, "applyInArrow", apply_with_byte_count)
    # Synthetic articles in which every word is unique.
    articles = [
        " ".join(f"w{page}x{word}" for word in range(500)) for page in range(60)
    ]
    rows = [
        (i, f"http://big.test/{i}", make_page_without_markup_hints(i, article))
        for i, article in enumerate(articles)
    ]
    extracted_df = extract_main_text(
        spark.createDataFrame(make_page_table(rows)), group_pages=15
    )
    assert to_row_multiset(extracted_df, "page_id", "text") == Counter(
        enumerate(articles)
    )
    assert 0 < shuffled_bytes.value < 3 * 500 * 60


def test_hash_cell_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "_CELLS_PER_BYTE", 0)
    articles = [generate_text(seed) for seed in range(30)]
    rows = [
        (i, f"http://big.test/{i}", make_page_without_markup_hints(i, article))
        for i, article in enumerate(articles)
    ]
    extracted_df = extract_main_text(
        spark.createDataFrame(make_page_table(rows)), group_pages=8
    )
    assert to_row_multiset(extracted_df, "page_id", "text") == Counter(
        enumerate(articles)
    )


def test_repetition_is_not_counted_across_hosts(spark):
    urls = ["http://a.test", "http://b.test", None, None]
    rows = [
        (i, url, make_page_without_markup_hints(0, generate_text(i)))
        for i, url in enumerate(urls)
    ]
    assert to_row_multiset(
        extract_main_text(spark.createDataFrame(make_page_table(rows))),
        "repeated_words",
    ) == {(0,): 4}


def test_preserves_duplicated_and_quoted_articles():
    articles = [generate_text(seed) for seed in range(12)]
    articles += [
        articles[0],
        articles[1] + "\nwith an afterword",
        f"{generate_text(50)}\n{articles[2].splitlines()[0]}",
    ]
    assert (
        extract_texts(
            [
                make_page_without_markup_hints(i, article)
                for i, article in enumerate(articles)
            ]
        )
        == articles
    )


def test_preserves_article_when_all_host_pages_are_near_duplicates():
    versions = [f"{generate_text(0)}\nversion {i}" for i in range(8)]
    assert (
        extract_texts(
            [
                "<nav>Menu</nav><article><p>" + text.replace("\n", "<p>")
                for text in versions
            ]
        )
        == versions
    )


def test_removes_notice_repeated_inside_articles():
    notice = "<p>Enjoyed this? Pass it on to a friend.</p>"
    articles = [generate_text(seed, 20) for seed in range(6)]
    assert (
        extract_texts(
            [f"<article><p>{article}</p>{notice}</article>" for article in articles]
        )
        == articles
    )


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>a &amp; b&nbsp;&#233;&#x4e2d; &lt;p&gt; AT&T", "a & b é中 <p> AT&T"),
        ("<p> un<b>broken</b>\n\t <i>words</i> <p>next", "unbroken words\nnext"),
        ("<p>first<br>line<ul><li>one<li>two</ul>", "first\nline\none\ntwo"),
        (
            "<title>T</title><style>p{}</style><p>a<script>x='</p>'</script><!-- c -->b<![if x]>",
            "ab",
        ),
        (
            "<header>Site</header><nav>Menu</nav><p>Text<aside>More</aside><form>Ask</form><footer>End",
            "Text",
        ),
        (
            "<div class='cookie-notice'>Accept</div><p>Text</p><div id=readerComments><p>First!</div>",
            "Text",
        ),
        (
            "<div>Teaser</div><main><article><header><h1>Head</h1></header>Body<div class=ad>Buy</div>",
            "Head\nBody",
        ),
        (
            "<p>Text</p><section class=comments><article>First!</article></section>",
            "Text",
        ),
        (
            "<form><div class=sidebar-left><h1>Head</h1><p>The story<div class=sidebar>More",
            "Head\nThe story",
        ),
        (
            "<div class=has-sidebar><article class='post tag-ads'>Story</article><aside>Far more words",
            "Story",
        ),
        (
            "<p><a href=/a>One</a> | <a href=/b>Two</a><p>See <a href=/c>this</a>",
            "See this",
        ),
        ("<p hidden>No<p style='display: none'>No<p>Yes", "Yes"),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<nav>Menu</nav><article></article><footer>End</footer>", ""),
        ("<p>Cut off<script>var", "Cut off"),
    ],
    ids=range(15),
)
def test_extracts_text_from_single_page(source, text):
    assert extract_texts([source]) == [text]


@pytest.mark.parametrize("unclosed", ["<div>", "<font>", "<span>"])
def test_markup_hints_apply_at_any_nesting_depth(unclosed):
    boilerplate = (
        "<aside>More</aside><div class=comments>First!</div><span hidden>No</span>"
    )
    assert extract_texts(
        [f"<article>{unclosed * 20_000}<p>Story</p>{boilerplate * 2_000}<p>End"]
    ) == ["Story\nEnd"]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<|>|</|/>|<!|<![|<!--|-->|<?|p|a|div|script|article|class=|'|&|&#|x|;| ".split(
                "|"
            )
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    (text,) = extract_texts(["".join(fragments)])
    assert text == "\n".join(" ".join(line.split()) for line in text.splitlines())
