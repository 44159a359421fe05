"""License scanning detects exact, edited and repeated license texts with correct offsets and no false positives."""

from itertools import combinations, pairwise
from random import Random

import pytest

from rowsmith.llm.license_templates import TEMPLATES
from rowsmith.llm.licenses import scan_licenses
from rowsmith.llm.patience import align, longest_increasing_subsequence
from rowsmith.llm.queries import license_matches
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    make_documents,
    generate_text,
    read_documents,
)

MIT_WORDS = TEMPLATES[0].text.split()


def scan(spark, texts):
    return collect_sorted_by_doc_id(scan_licenses(make_documents(spark, texts)))


def rises(pairs):
    return all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))


@pytest.mark.parametrize("size", range(10))
def test_longest_increasing_subsequence_has_maximum_length(size):
    pairs = list(enumerate(Random(size).sample(range(size), size)))
    subsequence = longest_increasing_subsequence(pairs)
    assert rises(subsequence) and set(subsequence) <= set(pairs)
    assert not any(map(rises, combinations(pairs, len(subsequence) + 1)))


@pytest.mark.parametrize(
    "text, template, aligned",
    [
        ("", "ab", ""),
        ("xAxBx", "xAxBx", "xAxBx"),
        ("C.xA.xB", "xAxBC", "xAxB"),
        ("AxxxB", "AxxB", "AxxB"),
        (".xx.", "xx", ""),
    ],
)
def test_aligns_common_words_between_unique_anchors(text, template, aligned):
    pairs = align(text, template)
    assert rises(pairs)
    assert [(text[a], template[b]) for a, b in pairs] == list(zip(aligned, aligned))


def test_detects_every_template_with_correct_offsets(spark):
    prefix = generate_text(50, 1, ["é", "th", "🔑"])
    rows = scan(
        spark,
        [
            f"{prefix}{template.text.upper()} {generate_text(50, 2)}"
            for template in TEMPLATES
        ],
    )
    for row, (name, text, _) in zip(rows, TEMPLATES, strict=True):
        start = len(text) - len(text.lstrip())
        end = len(text.rstrip("\n./"))
        assert (row.license, row.coverage) == (name, 1)
        assert row.matches == [(name, 1, len(prefix) + start, len(prefix) + end)]


def test_edits_reduce_coverage_and_shuffled_or_truncated_text_does_not_match(spark):
    edited = [
        " * zork" if index % 12 == 5 else word for index, word in enumerate(MIT_WORDS)
    ]
    shuffled = Random(1).sample(MIT_WORDS, len(MIT_WORDS))
    rows = scan(
        spark, ["\n# ".join(words) for words in (edited, shuffled, MIT_WORDS[:80])]
    )
    assert [row.license for row in rows] == ["MIT", None, None]
    assert 0.88 < rows[0].coverage < 0.93


def test_detects_repeated_mixed_and_reworded_notices(spark):
    expected = {
        "All rights reserved. " * 3: ["LicenseRef-All-Rights-Reserved"] * 3,
        " ".join(MIT_WORDS * 2) + " or CC BY-SA 4.0": ["MIT", "MIT", "CC-BY-SA-4.0"],
        "Distributed under the terms of the MIT license.": ["MIT"],
        "Licensed under the Apache License, Version 1.1.": [],
        "She left MIT to get a license under the new law.": [],
    }
    rows = scan(spark, [*expected, *EDGE_CASE_TEXTS])
    assert [[match.license for match in row.matches] for row in rows[:5]] == list(
        expected.values()
    )
    assert all(row[1:] == (None, 0, []) for row in rows[5:])


def test_detects_notices_in_stored_corpus(spark, sample_dir):
    notices = {
        "MIT": "under the MIT License",
        "Apache-2.0": "under the Apache License, Version 2.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
    }
    docs = read_documents(sample_dir)
    for row in license_matches(spark, sample_dir).collect():
        text, detected = docs.pop(row.doc_id)["text"], {
            match.license for match in row.matches
        }
        assert detected >= {name for name, notice in notices.items() if notice in text}
        assert not detected or any(
            word in text.lower() for word in ("license", "rights")
        )
    assert not docs
