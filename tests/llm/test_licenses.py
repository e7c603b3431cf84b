"""Test license template matching, and compare the scan with a naive phrase search. All notices are synthetic."""

import random
import re

import pytest

from shelfcast.llm import license_templates, licenses
from tests.llm.corpora import documents, generate_edge_case_rows
from tests.support import assert_same_rows

TEMPLATE = """Copyright <<var;name="holder";original="<year> <name>";match=".+">> You may
    <<beginOptional>>freely <<beginOptional>>and gladly<<endOptional>><<endOptional>>
    <<var;name="verb";match="copy|pass on">> this <<var;name="bullet";match=".{0,3}">> work."""


def words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


@pytest.mark.parametrize(
    ("text", "matches"),
    [
        ("Copyright 2020 Ada. You may copy this work.", [(0, 8)]),
        ("(see) COPYRIGHT Ada -- you may freely\npass on this work", [(1, 10)]),
        ("Copyright Ada: you may freely and gladly copy this 1 a work", [(0, 12)]),
        ("Copyright Ada: you may and gladly copy this work", []),
        ("Copyright Ada: you may not copy this work", []),
        ("Copyright Ada: you may sell this work", []),
        ("Copyright Ada: you may copy this a b c work", []),
        ("Copyright Ada: you may copy this", []),
        ("Copyright: you may copy this work", []),
    ],
)
def test_mandatory_wording_must_match_exactly(text, matches):
    assert list(licenses.TemplateAutomaton(TEMPLATE).matches(words(text))) == matches


@pytest.mark.parametrize(
    "template",
    [
        "a <<beginOptional>>b",
        "a<<endOptional>>",
        "<<beginOptional>>a<<endOptional>>",
        "",
    ],
)
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError):
        licenses.TemplateAutomaton(template)


def test_license_name_matches_equal_naive_phrase_search(spark):
    rng = random.Random(16)
    parts = [
        "GNU General",
        "public LICENSE",
        "apache",
        "license",
        "cc",
        "by",
        "MIT",
        "licenseé",
        "é",
        "x",
    ]
    rows = [
        (n, "".join(part + rng.choice(" \n-_") for part in rng.choices(parts, k=n)))
        for n in range(200)
    ]
    rows += generate_edge_case_rows(rng)

    def find_names(tokens):
        names = [
            (label, words(phrase)) for label, phrase in license_templates.NAME_TEMPLATES
        ]
        return [
            (label, i)
            for i in range(len(tokens))
            for label, name in names
            if tokens[i : i + len(name)] == name
        ]

    scanned = licenses.scan_licenses(documents(spark, rows)).collect()
    actual = [
        (row.doc_id, row.n_words, [match[:2] for match in row.matches if match.is_name])
        for row in scanned
    ]
    assert_same_rows(
        actual,
        [(doc_id, len(words(text)), find_names(words(text))) for doc_id, text in rows],
    )
    assert all(
        0 <= row.coverage <= 1 and bool(row.coverage) == bool(row.matches)
        for row in scanned
    )
    assert licenses.scan_licenses(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("count", [3, 31, 5000])
def test_matches_any_number_of_copyright_holders(spark, count):
    # The copyright holders are synthetic.
    holders = ", ".join(f"Holder{n}" for n in range(count))
    clauses = licenses.MARKUP_PATTERN.sub("", license_templates.BSD_TEMPLATE)
    bsd2_notice = f'{clauses} THIS SOFTWARE IS PROVIDED BY {holders} "AS IS"'
    bsd3_notice = f"""{clauses} * Neither the name of {holders} nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission."""
    text, expected = "", []
    for label, notice in [
        ("bsd-2-clause", bsd2_notice),
        ("bsd-3-clause", bsd3_notice),
    ] * 2:
        expected.append((label, len(words(text)), len(words(text + notice))))
        text += f"{notice} Leave this line as is. "
    assert [
        match[:3]
        for match in licenses.scan_licenses(documents(spark, [(1, text)]))
        .first()
        .matches
    ] == expected


def test_handles_unterminated_wildcards():
    assert (
        list(
            licenses.TemplateAutomaton(TEMPLATE).matches(
                words("Copyright Ada. " * 50_000)
            )
        )
        == []
    )
    open_ended = licenses.TemplateAutomaton('Written by <<var;match=".+">>')
    assert list(open_ended.matches(words("Written by" + " Ada" * 40))) == [(0, 42)]


def test_notices_produce_expected_labels(spark):
    expected = {
        "Licensed under the Apache License, Version 2.0.": {"apache", "apache-2.0"},
        "under the GNU General Public License, version 3": {"gpl", "gpl-3.0"},
        "GNU General Public License as published by the Free Software Foundation; either version 2": {
            "gpl",
            "gpl-2.0",
        },
        "the GNU Lesser General Public License": {"lgpl"},
        "CC BY-NC-SA 4.0. All rights reserved": {
            "cc-by",
            "cc-by-nc",
            "cc-by-sa",
            "all-rights-reserved",
        },
        "Mozilla Public License, v. 2.0": {"mpl-2.0"},
        "all wrongs reserved under a license": set(),
    }
    scanned = (
        licenses.scan_licenses(documents(spark, enumerate(expected)))
        .orderBy("doc_id")
        .collect()
    )
    assert [{match.label for match in row.matches} for row in scanned] == list(
        expected.values()
    )
