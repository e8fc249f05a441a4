"""Tests for license detection. Some notices are deliberately altered for testing."""

import re

import pytest

from touchline.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    Template,
    standard_templates,
)
from touchline.llm.licenses import scan_licenses
from touchline.llm.queries import license_notices
from tests.llm.support import documents, edge_case_rows, prose
from tests.support.compare import assert_same_rows, collect_sorted_rows

TEMPLATES = standard_templates()
LONGEST_TEXT_BY_LICENSE = {
    template.license: template.text
    for template in sorted(TEMPLATES, key=lambda t: len(t.text))
}


def collect_license_scan(spark, texts, *options) -> list:
    return sorted(scan_licenses(documents(spark, enumerate(texts)), *options).collect())


def test_detects_every_template_at_any_offset(spark):
    cases = [
        (template, prose(n, 37 * n % 400)) for n, template in enumerate(TEMPLATES * 4)
    ]
    rows = collect_license_scan(
        spark,
        [
            f"{prefix} {template.text} {prose(prefix, 150)}"
            for template, prefix in cases
        ],
    )
    for (template, prefix), row in zip(cases, rows):
        assert [
            (n.license, n.start, n.confirmed, n.differences) for n in row.notices
        ] == [(template.license, len(prefix) + 1, True, [])], template


def test_wording_differences_determine_confirmation(spark):
    commented = "\n".join(
        f" * {line.upper()}" for line in LONGEST_TEXT_BY_LICENSE["MIT"].splitlines()
    )
    changed_holder = LONGEST_TEXT_BY_LICENSE["BSD-3-Clause"].replace(
        "the copyright holder", "Example Ltd"
    )
    negated = LONGEST_TEXT_BY_LICENSE["MIT"].replace(
        "is hereby granted", "is not granted"
    )
    changed_version = LONGEST_TEXT_BY_LICENSE["Apache-2.0"].replace("2.0", "9.9")
    rows = collect_license_scan(
        spark,
        [
            commented,
            changed_holder,
            negated,
            changed_version,
            "It is not released under the MIT Licence.",
        ],
    )
    assert [
        [(n.license, n.confirmed, list(map(tuple, n.differences))) for n in row.notices]
        for row in rows
    ] == [
        [("MIT", True, [])],
        [("BSD-3-Clause", True, [("the copyright holder", "example ltd")])],
        [("MIT", False, [("hereby", "not")])],
        [("Apache-2.0", False, [("2.0", "9.9")])],
        [("MIT", False, [])],
    ]
    assert [row.licenses for row in rows] == [["MIT"], ["BSD-3-Clause"], [], [], []]


def test_classifies_common_one_line_notices(spark):
    cc_prefix = "This work is licensed under a Creative Commons Attribution"
    expected = {
        "Distributed under the terms of the MIT license.": ["MIT"],
        "It is not distributed under the terms of the MIT license.": [],
        "Text is available under CC BY-SA 3.0.": ["CC-BY-SA-3.0"],
        "Licensed under the Creative Commons Attribution 4.0 International License.": [
            "CC-BY-4.0"
        ],
        f"{cc_prefix}-NoDerivs 3.0 Unported License.": ["CC-BY-ND-3.0"],
        f"{cc_prefix}-NonCommercial-NoDerivs 4.0 International License.": [
            "CC-BY-NC-ND-4.0"
        ],
        f"{cc_prefix}-NonCommercial-Sampling 4.0 International License.": [],
    }
    assert [
        row.licenses for row in collect_license_scan(spark, list(expected))
    ] == list(expected.values())


def test_ignores_negation_in_previous_sentence(spark):
    assert collect_license_scan(spark, ["They said no.\nAll rights reserved."])[
        0
    ].licenses == [ALL_RIGHTS_RESERVED]


def test_ignores_incidental_license_mentions(spark):
    texts = [
        "She lost her driving license under the bridge.",
        "Human rights are reserved for all.",
        "mit License",
    ]
    assert [row.notices for row in collect_license_scan(spark, texts)] == [[], [], []]


def test_detects_each_notice_in_long_text_exactly_once(spark):
    statement = "Released under the MIT License. All rights reserved.\n"
    text = f"{statement * 60}{prose(1, 60_000)}\n😀 Licensed under CC BY-NC 4.0."
    (row,) = collect_license_scan(spark, [text])
    assert row.licenses == ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED, "MIT"]
    expected = ["under the MIT License", "All rights reserved"] * 60 + [
        "under CC BY-NC 4.0"
    ]
    assert [text[notice.start : notice.end] for notice in row.notices] == expected


def test_custom_templates_require_cue_word(spark):
    custom_templates = [
        Template("House", "for use inside Example Ltd only"),
        Template("Twin", "For use inside Example Ltd. only"),
    ]
    assert collect_license_scan(
        spark, ["It is for use inside Example Ltd only."], custom_templates, ["inside"]
    )[0].licenses == ["House"]
    with pytest.raises(ValueError, match="House"):
        collect_license_scan(spark, [], custom_templates)


def test_edge_case_rows_and_empty_input_have_no_notices(odd_docs, no_docs):
    assert_same_rows(
        collect_sorted_rows(scan_licenses(odd_docs)),
        [(doc_id, [], []) for doc_id, _, _ in edge_case_rows()],
    )
    assert scan_licenses(no_docs).isEmpty()


def test_license_notices_query_matches_regex_search(spark, tables, stored_texts):
    phrases = {
        "Apache-2.0": "under the Apache License Version 2.0",
        "CC-BY-NC-4.0": "under CC BY NC 4.0",
        "GPL-3.0": "under the GNU General Public License version 3",
        ALL_RIGHTS_RESERVED: "All rights reserved",
        "MIT": "under the MIT License",
    }

    def find_licenses(text: str) -> str:
        return ",".join(
            name
            for name, phrase in phrases.items()
            if re.search(phrase.replace(" ", r"\W+"), text, re.I)
        )

    expected = [(doc_id, find_licenses(text)) for doc_id, text in stored_texts.items()]
    assert_same_rows(
        collect_sorted_rows(
            license_notices(spark, tables).select("doc_id", "licenses")
        ),
        expected,
    )
    assert {names for _, names in expected} >= set(phrases)
