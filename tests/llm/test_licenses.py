import textwrap

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    edge_case_docs,
    random_text,
    read_docs,
)
from watchstats.llm import queries
from watchstats.llm.license_templates import TEMPLATES, LicenseTemplate
from watchstats.llm.licenses import MIN_SIMILARITY, LicenseScanner, scan_licenses

SCANNER = LicenseScanner(TEMPLATES, MIN_SIMILARITY)
MIT = TEMPLATES[0].wording
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
}


def scan_matches(text):
    return [(match.license, match.confirmed) for match in SCANNER.scan(text.encode())]


@pytest.mark.parametrize("around", [0, 3, 300])
def test_each_template_matches_only_its_own_license(around):
    for seed, template in enumerate(TEMPLATES):
        comment = textwrap.indent(textwrap.fill(template.wording.upper(), 60), " * ")
        assert scan_matches(
            f"{random_text(seed, around)}\n/*{comment} */\n{random_text(-1, around)}"
        ) == [(template.license, True)]


def test_finds_multiple_notices_in_one_block():
    assert (
        scan_matches("\n".join([*NOTICES, *NOTICES]))
        == [(name, True) for name in NOTICES.values()] * 2
    )


@pytest.mark.parametrize("notice, name", NOTICES.items())
@pytest.mark.parametrize("tagged", ["Apache-2.0", "GPL-2.0"])
def test_finds_notice_adjacent_to_spdx_tag_at_any_offset(notice, name, tagged):
    for prefix_words in range(16):
        text = f"{random_text(1, prefix_words)} {notice} SPDX-License-Identifier: {tagged} {random_text(2, 20)}"
        assert scan_matches(text) == [(name, True), (tagged, True)]


def test_minor_edits_are_reported_and_match_is_confirmed():
    text = "é😀 " + MIT.replace("THE AUTHORS", "EXAMPLE LTD").replace('"', "“")
    (match,) = SCANNER.scan(text.encode())
    assert (match.confirmed, match.missing, match.added) == (
        True,
        ["the authors"],
        ["example ltd"],
    )
    assert (match.start, match.end) == (3, len(text) - 1)


def test_substantive_edit_is_not_confirmed():
    (match,) = SCANNER.scan(
        MIT.replace("is hereby granted", "is hereby not granted").encode()
    )
    assert (match.license, match.confirmed, match.added) == ("MIT", False, ["not"])
    assert not any(
        confirmed
        for _, confirmed in scan_matches("GNU General Public License, version 9")
    )


@pytest.mark.parametrize("name", ["ISC", "BSD-2-Clause", "BSD-3-Clause", "Unlicense"])
def test_modified_disclaimer_is_not_confirmed(name):
    license_text = next(
        template.wording for template in TEMPLATES if template.license == name
    )
    # The modified license is synthetic test data.
    (match,) = SCANNER.scan(
        license_text.replace("IN NO EVENT", "IN EVERY EVENT").encode()
    )
    assert (match.license, match.confirmed, match.missing, match.added) == (
        name,
        False,
        ["no"],
        ["every"],
    )


@pytest.mark.parametrize("name", ["ISC", "BSD-2-Clause", "BSD-3-Clause", "Unlicense"])
@pytest.mark.parametrize("further_words", [0, 20])
def test_truncated_license_is_reported_with_missing_text(name, further_words):
    template = next(template for template in TEMPLATES if template.license == name)
    # The truncated license is synthetic test data.
    text = " ".join(
        template.wording.split()[: len(template.opening.split()) + further_words]
    ).rstrip(".,")
    (match,) = SCANNER.scan(text.encode())
    assert (match.license, match.confirmed, match.end, len(match.missing)) == (
        name,
        False,
        len(text),
        1,
    )
    for prefix_words in range(0, 130, 10):
        for mit_text in (MIT, "Released under the MIT License."):
            assert scan_matches(
                f"{random_text(1, prefix_words)} {text} {mit_text}"
            ) == [(name, False), ("MIT", True)]


def test_license_keywords_in_prose_do_not_match():
    assert (
        scan_matches(
            "My driving license expired, so I lost the rights to a car without permission or warranty."
        )
        == []
    )


def test_keyword_dense_text_is_fully_scanned():
    filler = " ".join(f"rights {word}" for word in random_text(1, 995).split())
    assert (
        scan_matches(f"{filler} {MIT} {filler} {filler} {MIT}") == [("MIT", True)] * 2
    )


def test_custom_templates_and_edge_case_rows(spark):
    custom_template = LicenseTemplate(
        "House", "Whoever reads this owes the kitchen one cake"
    )
    scanned_df = scan_licenses(
        make_docs_df(
            spark,
            [(1, f"Note: {custom_template.wording}."), (2, MIT), *edge_case_docs()],
        ),
        [custom_template],
    )
    expected = [
        (1, ["House"]),
        (2, []),
        *((doc_id, []) for doc_id, _ in edge_case_docs()),
    ]
    assert_same_rows(scanned_df.select("doc_id", "licenses"), expected)
    assert_extra_columns_preserved(scanned_df)


def test_document_licenses_query_on_sample_data(spark, data_root):
    expected = [
        (
            doc_id,
            ",".join(
                name
                for notice, name in NOTICES.items()
                if notice.lower() in " ".join(text.lower().split())
            ),
        )
        for doc_id, text in read_docs(data_root / "sf0.01")
    ]
    assert_same_rows(
        queries.document_licenses(spark, str(data_root / "sf0.01")).select(
            "doc_id", "licenses"
        ),
        expected,
    )


def test_empty_input(spark):
    assert scan_licenses(make_docs_df(spark, [])).collect() == []
