"""Test template automata against regular expressions, and the license scan against reference SQL."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm import queries
from pitwall.llm.licenses import LicenseScanner, scan_licenses
from pitwall.llm.templates import Template
from tests.compare import assert_same_rows
from tests.llm import corpora

BSD_TEMPLATE = """Copyright (c) 2024 Example Works. Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
 * following disclaimer.
 * - Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
 * the following disclaimer in the documentation and/or other materials provided with the distribution. {}
 * THIS SOFTWARE IS PROVIDED BY EXAMPLE WORKS AND FRIENDS ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES,
 * INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
 * PURPOSE ARE DISCLAIMED."""
THIRD_CLAUSE = """(c) Neither the name of Example Works nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""
BSD_LIABILITY = """IN NO EVENT SHALL EXAMPLE WORKS OR FRIENDS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
    ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Maps each license label to its (opening, remainder) text. The copyright holder, Example Works, is fictional.
LICENSE_TEXTS = {
    "bsd-2-clause": (BSD_TEMPLATE.format(""), BSD_LIABILITY),
    "bsd-3-clause": (BSD_TEMPLATE.format(THIRD_CLAUSE), BSD_LIABILITY),
    "isc": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies. THE SOFTWARE IS PROVIDED "AS IS" AND EXAMPLE WORKS DISCLAIMS ALL WARRANTIES WITH REGARD TO
        THIS SOFTWARE""",
        """INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL EXAMPLE WORKS BE
        LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING
        FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
        ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
    "unlicense": (
        """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
        compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
        """In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
        and all copyright interest in the software to the public domain. We make this dedication for the
        benefit of the public at large and to the detriment of our heirs and successors. We intend this
        dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this
        software under copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS
        OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
        PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
        LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
        WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    "apache-2.0": (
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied.""",
        "See the License for the specific language governing permissions and limitations under the License.",
    ),
}

# Template fragments paired with equivalent regular expressions, where each letter represents one token.
ATOMS = [
    ("a ", "a"),
    ("B, ", "b"),
    ('<<var;match="a b|c|">>', "(?:ab|c|)"),
    *((f'<<var;match="{pattern}">>', pattern) for pattern in (".{1,3}", ".+", ".*")),
]
TEMPLATES = st.recursive(
    st.sampled_from(ATOMS),
    lambda inner: st.tuples(inner, inner).map(
        lambda pair: (pair[0][0] + pair[1][0], pair[0][1] + pair[1][1])
    )
    | inner.map(
        lambda fragment: (
            f"<<beginOptional>>{fragment[0]}<<endOptional>>",
            f"(?:{fragment[1]})?",
        )
    ),
    max_leaves=8,
)


@settings(deadline=None, database=None, max_examples=300)
@given(TEMPLATES, st.text("abc", max_size=10))
def test_automaton_matches_equivalent_regex(template, letters):
    (markup, pattern), text = template, f"c{letters}"
    match_lengths = [
        length
        for length in range(len(text) + 1)
        if re.fullmatch(f"c{pattern}", text[:length])
    ]
    assert Template(f"c {markup}").match([c.encode() for c in f"x{text}"], 1) == max(
        match_lengths, default=0
    )


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "a <<other>>",
        '<<var;match=".{1,2}">> a',
        'a <<var;match="licen[cs]e">>',
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        Template(markup)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (BSD_TEMPLATE.format(""), "bsd-2-clause"),
        (BSD_TEMPLATE.format(THIRD_CLAUSE), "bsd-3-clause"),
        (BSD_TEMPLATE.format("").replace("are permitted", "are not permitted"), ""),
        (BSD_TEMPLATE.format("3. Never use it on Sundays."), ""),
        (
            "the GNU General Public License as published by the Free Software Foundation; either version 2",
            "gpl gpl-2.0",
        ),
        ("GNU Lesser General Public Licence v2.1", "lgpl lgpl-2.1"),
        ("Licensed under CC BY-NC 4.0.", "cc-by cc-by-nc"),
        ("// SPDX-License-Identifier: MPL-2.0", "mpl-2.0"),
        ("mit einer License, apache licenses, éMIT license", ""),
    ],
    ids=range(9),
)
def test_only_replaceable_and_optional_wording_may_differ(text, labels):
    tokens = re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
    assert {label for _, label, *_ in LicenseScanner().scan(tokens)} == set(
        labels.split()
    )


@pytest.mark.parametrize("label", LICENSE_TEXTS)
def test_full_match_strength_requires_complete_license_text(label):
    def get_match_strength(*parts):
        tokens = re.findall(rb"[a-z0-9]+", " ".join(parts).encode().lower())
        return max(
            strength
            for _, matched_label, strength, *_ in scanner.scan(tokens)
            if matched_label == label
        )

    scanner = LicenseScanner()
    opening = LICENSE_TEXTS[label][0]
    remainder = LICENSE_TEXTS[label][1].split()
    assert get_match_strength(opening, *remainder) == 1.0
    # The truncated and modified licenses are synthetic test data.
    for position in range(len(remainder)):
        assert get_match_strength(opening, *remainder[:position]) == 0.8
    for position in (0, len(remainder) // 2, len(remainder) - 1):
        assert (
            get_match_strength(
                opening, *remainder[:position], "never", *remainder[position + 1 :]
            )
            == 0.8
        )


def test_matches_sql_on_sample_corpus(spark, sample_dir):
    report = queries.license_report(spark, sample_dir)
    corpora.assert_rows_match_sql(report, sample_dir, queries.LICENSE_NAMES_SQL)
    assert {"apache,apache-2.0", "gpl,gpl-3.0"} <= {
        row.labels for row in report.collect()
    }


def test_detects_license_names_in_edge_case_texts(spark, tmp_path):
    long_text = f"MIT_license {corpora.generate_text(1, corpora.LONG_DOC_WORD_COUNT)} apache\n\nLICENSE"
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        "cc by cc-by CC",
        "gnu general public",
        "mit\xa0license mit mit license",
        long_text,
    ]
    data_dir = corpora.write(tmp_path, documents=enumerate(texts))
    corpora.assert_rows_match_sql(
        queries.license_report(spark, data_dir), data_dir, queries.LICENSE_NAMES_SQL
    )


def test_scoring_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (None, None),
        (1, "an MIT license"),
        (1, "an MIT license"),
        (2, "Released under the MIT License"),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.table(spark, "documents", rows), "labels score findings n_words"
    )
    expected = [(None, "", 0.0), (1, "mit", 0.5), (1, "mit", 0.5), (2, "mit", 0.8)]
    assert_same_rows(scan_licenses(docs).select("doc_id", "labels", "score"), expected)
    assert scan_licenses(docs.limit(0)).isEmpty()
