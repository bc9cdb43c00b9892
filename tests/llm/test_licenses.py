import textwrap
from collections import Counter

import pytest

from ledgerhouse.llm import queries
from ledgerhouse.llm.license_templates import TEMPLATES, Template
from ledgerhouse.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpora import make_documents_df, generate_text, stored_rows

SCANNER = LicenseScanner()
MIT = next(template.wording for template in TEMPLATES if template.license == "MIT")

# License notices used in the sample documents, mapped to their SPDX identifiers.
NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def detect_licenses(text):
    return [finding.license for finding in SCANNER.scan(text)]


@pytest.mark.parametrize("name", ["large", "odd", "empty"])
def test_detected_licenses_match_document_notices(spark, corpora, name):
    expected = Counter(
        (
            row["doc_id"],
            *sorted(
                spdx
                for notice, spdx in NOTICES.items()
                if notice in (row["text"] or "")
            ),
        )
        for row in stored_rows(corpora[name])
    )
    rows = queries.document_licenses(spark, corpora[name]).collect()
    assert Counter((row.doc_id, *row.licenses) for row in rows) == expected


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_template_is_best_match_verbatim_and_rewrapped_as_comment(template):
    comment = textwrap.indent(
        textwrap.fill(template.wording, 50, break_long_words=False), " * "
    )
    for text in (
        template.wording,
        f"{generate_text(0)} /*\n{comment}\n */ {generate_text(1)}",
    ):
        (finding,) = SCANNER.scan(text)
        assert (finding.license, finding.similarity) == (template.license, 1)


def test_finding_reports_offsets_and_word_diff():
    # The license text is deliberately modified for this test.
    modified = MIT.replace("free of charge, ", "").replace(
        "any person", "any friendly person"
    )
    (finding,) = SCANNER.scan(f"é🙂 {modified} And so on.")
    assert (finding.license, finding.start, finding.stop) == (
        "MIT",
        3,
        3 + len(modified) - 1,
    )
    assert (finding.missing_words, finding.added_words) == (
        ["free", "of", "charge"],
        ["friendly"],
    )
    assert 0.8 < finding.reduction < 1.2


def test_reports_clause_inserted_before_disclaimer():
    # The license text is deliberately modified for this test.
    clause = "The Software shall be used for Good not Evil"
    (finding,) = SCANNER.scan(
        MIT.replace("of the\nSoftware.", f"of the Software. {clause}.")
    )
    assert sorted(finding.added_words) == sorted(clause.lower().split())
    assert (finding.license, finding.status, finding.missing_words) == (
        "MIT",
        "departs",
        [],
    )
    assert finding.similarity < 1


@pytest.mark.parametrize(
    "spdx",
    ["Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"],
)
def test_long_license_is_compared_in_full(spdx):
    words = max(
        (template.wording for template in TEMPLATES if template.license == spdx),
        key=len,
    ).split()
    assert len(words) > 1_000
    # The license text is deliberately modified for this test.
    (finding,) = SCANNER.scan(
        " ".join([*words[:-20], "Sundays excepted", *words[-20:]])
    )
    assert (finding.license, finding.missing_words, finding.added_words) == (
        spdx,
        [],
        ["sundays", "excepted"],
    )
    (truncated,) = SCANNER.scan(" ".join(words[: len(words) // 2]))
    assert (truncated.license, truncated.status, truncated.similarity) == (
        spdx,
        "departs",
        pytest.approx(0.5, abs=0.05),
    )


def test_license_prefix_is_not_confirmed_as_full_license():
    prefix = MIT.partition("THE SOFTWARE IS PROVIDED")[0]
    findings = SCANNER.scan(
        f"{prefix}\n{MIT}\nGNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"
    )
    assert [finding.status for finding in findings] == [
        "departs",
        "confirmed",
        "title only",
    ]
    assert "warranty" in findings[0].missing_words


def test_detects_notice_nested_in_another_license():
    # The license text is deliberately modified for this test.
    modified = MIT.replace(
        "IN NO EVENT", "Images are licensed under CC BY-NC 4.0. IN NO EVENT"
    )
    assert detect_licenses(modified) == ["MIT", "CC-BY-NC-4.0"]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("DISTRIBUTED UNDER THE MIT LICENCE", ["MIT"]),
        ("Licensed under the GNU General Public License v3.0", ["GPL-3.0"]),
        ("Licensed under the terms of the Apache License, Version 2.0", ["Apache-2.0"]),
        (
            "Code is licensed under the MIT License; text is available under CC BY-SA 4.0.",
            ["MIT", "CC-BY-SA-4.0"],
        ),
        (
            "Text is licensed under CC BY 4.0, images are licensed under CC BY-NC 4.0.",
            ["CC-BY-4.0", "CC-BY-NC-4.0"],
        ),
        ("This file is not licensed under the MIT License.", []),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("Have you read the GNU Lesser General Public License, version 2.1?", []),
        ("Licensed under the Acme License.", []),
        ("Some rights reserved.", []),
        (
            "She lost her driving licence, and the permit for the public domain of the city.",
            [],
        ),
    ],
)
def test_accepts_notice_variants_and_rejects_false_positives(text, expected):
    assert detect_licenses(text) == expected


def test_scans_long_text_in_full_and_counts_each_notice_once():
    assert detect_licenses(f"{generate_text(0, 50_000)} {MIT}") == ["MIT"]
    assert (
        detect_licenses(f"{MIT}\nAll rights reserved.\n" * 20)
        == ["MIT", "LicenseRef-All-Rights-Reserved"] * 20
    )
    assert len(detect_licenses("All rights reserved. " * 400)) == 400


def test_templates_are_configurable(spark):
    custom_templates = [
        Template("LicenseRef-Club", "Licensed to members of the club for private study")
    ]
    documents_df = make_documents_df(
        spark, ["licensed to members of the club, for private study only"]
    )
    assert scan_licenses(documents_df, custom_templates).first().licenses == [
        "LicenseRef-Club"
    ]
    with pytest.raises(ValueError, match="No cue"):
        scan_licenses(documents_df, [Template("LicenseRef-Mute", "Do as you please")])
