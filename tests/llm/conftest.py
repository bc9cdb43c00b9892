from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_edge_case_rows,
    make_page_table,
    with_conflicting_columns,
)

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/no-scheme",
    "://",
    "http://example.com",
    "HTTPS://WWW.Example.COM/en/Page?Q=1#Top",
    "http://a.www.example.com/en/",
    "http://blog.example.com/en/?x",
    "http://notexample.com/en/",
    "http://example.com/EN/",
    "http://example.com:8080/en/",
    "http://net/es/",
    "http://ÉCOLE.net/fr/été#a?b",
    "http://example.net?next=/es/",
    "http://example.org/go?to=http://example.net/fr/",
    "http://line\nbreak.net/es/x\ny",
    "http://" + "very." * 4_000 + "long.net/fr/" + "9." * 20_000,
]


@pytest.fixture(scope="session")
def corpora(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Map each corpus name to a directory containing ``documents`` and ``pages`` tables.

    The generated tables also have extra columns whose names conflict with the operators' own.
    """
    test_data_dir = Path(os.environ["TEST_DATA_DIR"])
    corpus_dirs = {
        "medium": str(test_data_dir / "sf0.01"),
        "large": str(test_data_dir / "sf0.1"),
    }
    edge_case_pages = [
        *((i, url, f"<p>Page {i}") for i, url in enumerate(EDGE_CASE_URLS)),
        *(
            (100 + i, f"http://odd.example.org/{i}", text)
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *[(200, "http://twice.example.org/", "<p>The same row")] * 2,
        (None, None, None),
    ]
    for name, documents, pages in [
        ("odd", make_edge_case_rows(), edge_case_pages),
        ("empty", [], []),
    ]:
        corpus_dir = tmp_path_factory.mktemp(name)
        pq.write_table(
            with_conflicting_columns(make_document_table(documents)),
            corpus_dir / "documents.parquet",
        )
        pq.write_table(
            with_conflicting_columns(make_page_table(pages)),
            corpus_dir / "pages.parquet",
        )
        corpus_dirs[name] = str(corpus_dir)
    return corpus_dirs


@pytest.fixture(params=["medium", "odd", "empty"])
def any_corpus(request: pytest.FixtureRequest, corpora: dict[str, str]) -> str:
    return corpora[request.param]
