"""Test license scanning, using license texts embedded in synthetic documents."""

import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from phaselens.llm import queries
from phaselens.llm.license_templates import TEMPLATES, LicenseTemplate
from phaselens.llm.licenses import (
    longest_increasing_subsequence,
    patience_alignment,
    scan_licenses,
)
from phaselens.llm.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.made_up import make_documents, replace_random_words, random_text

SEQUENCES = st.lists(st.integers(0, 6), max_size=9)


def scan_texts(spark, texts: list[str], **options) -> list[list]:
    return [
        row.matches
        for row in sorted(
            scan_licenses(
                make_documents(spark, list(enumerate(texts))), **options
            ).collect()
        )
    ]


@given(SEQUENCES)
def test_patience_sorting_finds_a_longest_increasing_subsequence(numbers):
    pairs = list(enumerate(numbers))
    subsequences = (
        subsequence
        for size in range(len(pairs) + 1)
        for subsequence in combinations(pairs, size)
    )
    increasing = [
        list(subsequence)
        for subsequence in subsequences
        if all(a[1] < b[1] for a, b in pairwise(subsequence))
    ]
    assert longest_increasing_subsequence(pairs) in increasing and len(
        longest_increasing_subsequence(pairs)
    ) == len(increasing[-1])


@given(SEQUENCES, SEQUENCES)
def test_alignment_preserves_order_and_leaves_no_matches_in_gaps(text, template):
    pairs = patience_alignment(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    for (i, j), (next_i, next_j) in pairwise(
        [(-1, -1), *pairs, (len(text), len(template))]
    ):
        assert (
            i < next_i
            and j < next_j
            and set(text[i + 1 : next_i]).isdisjoint(template[j + 1 : next_j])
        )
    assert len(patience_alignment(text, text)) == len(text)


def test_alignment_prefers_unique_anchors_over_longer_repeated_matches():
    assert patience_alignment("aaaU", "Uaaa") == [(3, 0)]
    assert patience_alignment("aXaYa", "aXYa") == [(0, 0), (1, 1), (3, 2), (4, 3)]


def test_each_template_matches_only_its_own_license(spark):
    rng = random.Random(13)
    results = scan_texts(
        spark,
        [
            f"{random_text(rng, 20)}\n{template.text}\n{random_text(rng, 20)}"
            for template in TEMPLATES
        ],
    )
    assert [[match[:3] for match in matches] for matches in results] == [
        [(template.license, 1, 20)] for template in TEMPLATES
    ]


def test_handles_edits_comment_markers_repeats_and_near_misses(spark):
    rng = random.Random(14)
    mit = " ".join(TEMPLATES[0].text.split())
    expected = {
        replace_random_words(rng, mit, 15): ["MIT"],
        mit.upper().replace(", ", ",\n * "): ["MIT"],
        f"{random_text(rng, 100_000)} {mit} {mit}": ["MIT", "MIT"],
        "Licensed under the MIT license. All rights reserved.": [
            "MIT",
            "LicenseRef-All-Rights-Reserved",
        ],
        "All rights reserved. " * 3: ["LicenseRef-All-Rights-Reserved"] * 3,
        "/* SPDX-License-Identifier: LGPL-2.1-or-later */": ["LGPL-2.1-or-later"],
        "# SPDX-License-Identifier: Acme-2.0": [],
        mit[: len(mit) // 2]: [],
        " ".join(sorted(mit.split())): [],
        "Released under the Acme License": [],
        "All of us have rights, though the seats over there are reserved.": [],
    }
    results = scan_texts(spark, list(expected))
    assert [[match.license for match in matches] for matches in results] == list(
        expected.values()
    )
    assert (
        results[0][0].coverage == pytest.approx(0.9, abs=0.02)
        and results[2][1].coverage == 1
    )


def test_distinguishes_older_versions_and_variants_with_extra_clauses(spark):
    bsd = next(
        template.text for template in TEMPLATES if template.license == "BSD-3-Clause"
    )
    advertising_clause = """All advertising materials mentioning features or use of this software must display the following
        acknowledgement: This product includes software developed by Acme Widgets. 4. Neither"""
    expected = {
        bsd.replace("Neither", advertising_clause): ["BSD-4-Clause"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": [
            "CC-BY-SA-3.0"
        ],
        "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 2.5 License": [
            "CC-BY-NC-ND-2.5"
        ],
        "Photo licensed under CC BY-NC 2.0": ["CC-BY-NC-2.0"],
        "// SPDX-License-Identifier: GPL-2.0\n#include <stdio.h>": ["GPL-2.0"],
        "// SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0-only"],
        "Licensed under CC BY 9.0": [],
    }
    results = scan_texts(spark, list(expected))
    assert [[match.license for match in matches] for matches in results] == list(
        expected.values()
    )


def test_handles_edge_case_documents_and_templates(spark, awkward_rows):
    rows = [*awkward_rows, *[(None, "Do as you please")] * 2]
    matches_df = scan_licenses(
        make_documents(spark, rows),
        [LicenseTemplate("none", "..."), LicenseTemplate("own", "do as you please")],
    )
    expected = [(doc_id, []) for doc_id, _ in awkward_rows] + [(None, ["own"])] * 2
    assert_same_rows(matches_df.select("doc_id", "matches.license").collect(), expected)


def test_finds_all_sample_notices_without_false_positives(spark, medium_dir):
    notices = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0-only": "GNU General Public License",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    expected = [
        (
            row.doc_id,
            ",".join(
                name
                for name, notice in notices.items()
                if notice.lower() in row.text.lower()
            ),
        )
        for row in read_table(spark, medium_dir, "documents").collect()
    ]
    assert_same_rows(
        queries.license_matches(spark, medium_dir)
        .select("doc_id", "licenses")
        .collect(),
        expected,
    )
