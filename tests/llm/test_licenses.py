"""Test that license templates match exactly the wording they define. All notices and copyright holders are synthetic."""

import re
from itertools import product

import pytest

from tests.llm.texts import prose, add_conflicting_columns
from tests.rows import values
from touchmark.llm.corpus import read_table
from touchmark.llm.licenses import TokenAutomaton, scan_licenses
from touchmark.llm.queries import license_scan

BSD_LICENSE_TEXT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
 *    following disclaimer.
 * -  Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
 *    following disclaimer in the documentation and/or other materials provided with the distribution.
 * {endorsement}
 * THIS SOFTWARE IS PROVIDED BY THE LITTLE TEAPOT COMPANY ``AS IS''"""
ENDORSEMENT_CLAUSE = """c) Neither the name of Teapot Ltd. nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""


def test_automaton_matches_equivalent_regex():
    automaton = TokenAutomaton("[c] a [b [c]] {b|c a} {any:2} a [b]")
    pattern = re.compile("c?a(bc?)?(b|ca).{0,2}ab?")
    for letters in map("".join, product("abc", repeat=8)):
        expected_ends = {
            i: j
            for i in range(8)
            for j in range(i, 9)
            if pattern.fullmatch(letters, i, j)
        }
        assert (
            dict(automaton.matches([letter.encode() for letter in letters]))
            == expected_ends
        )


@pytest.mark.parametrize("markup", ["a [b", "a] b", "a {b", "[a] {b|c}", ""])
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        TokenAutomaton(markup)


def test_allows_variable_regions_but_requires_mandatory_wording(docs_of):
    cases = [
        (BSD_LICENSE_TEXT.format(endorsement=""), ["bsd-2-clause"]),
        (BSD_LICENSE_TEXT.format(endorsement=ENDORSEMENT_CLAUSE), ["bsd-3-clause"]),
        (
            BSD_LICENSE_TEXT.format(endorsement="").replace(
                "are permitted", "are not permitted"
            ),
            [],
        ),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0", "apache"]),
        ("Released under Apache 2.0", ["apache-2.0"]),
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc-4.0", "cc-by"]),
        (
            "It comes under the GNU Lesser General Public License, version 2.1",
            ["lgpl-2.1"],
        ),
        ("a permit license, MIT licensed, MİT License", []),
    ]
    scanned = scan_licenses(docs_of(enumerate(text for text, _ in cases)))
    assert values(scanned, "doc_id", "licenses.label") == list(
        enumerate(labels for _, labels in cases)
    )


def test_handles_edge_case_rows(docs_of):
    long_text = prose(1, 200_000) + " MIT-license"
    docs = add_conflicting_columns(
        docs_of([(1, None), (2, ""), (None, "cc by"), (None, "cc by"), (3, long_text)]),
        "licenses",
        "start",
    )
    assert values(
        scan_licenses(docs), "doc_id", "n_words", "licenses.start", "start"
    ) == [
        (None, 2, [0], "mine"),
        (None, 2, [0], "mine"),
        (1, 0, [], "mine"),
        (2, 0, [], "mine"),
        (3, 200_002, [200_000], "mine"),
    ]
    assert scan_licenses(docs_of([])).collect() == []


def test_finds_every_license_mention_in_sample(spark, sample):
    label_by_name = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    texts = dict(values(read_table(spark, sample, "documents"), "doc_id", "text"))
    rows = license_scan(spark, sample).collect()
    for row in rows:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            texts[row.doc_id].encode().lower().decode(),
        )
        mentions = [
            (i, label_by_name[name])
            for i in range(len(words))
            for n in (2, 4)
            if i + n <= len(words)
            and (name := " ".join(words[i : i + n])) in label_by_name
        ]
        starts = [i for i, _ in mentions] or [None]
        labels = {label for _, label in mentions}
        assert row[1:6] == (
            len(words),
            len(mentions),
            starts[0],
            starts[-1],
            ",".join(sorted(labels)),
        )
        assert labels <= set(row.labels.split(",")) and (0 < row.score <= 1) == bool(
            row.labels
        )
    assert len(rows) == len(texts) and any(
        row.labels != row.base_labels for row in rows
    )
