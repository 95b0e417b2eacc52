"""Test winnowing and alignment against brute force, and license scanning on synthetic texts."""

import numpy as np
import pyarrow as pa
import pytest

from ordertrail.llm.license_templates import Template, standard_templates
from ordertrail.llm.licenses import LicenseIndex, align, scan_licenses, winnow
from tests.llm import samples
from tests.llm.samples import generate_text

TEMPLATES = standard_templates()


@pytest.fixture(scope="module")
def scan():
    index = LicenseIndex(TEMPLATES, min_coverage=0.8, band=16)
    return lambda *texts: index.scan(pa.array([text.encode() for text in texts]))[0]


def best_local_alignment_score(
    template: np.ndarray, words: np.ndarray, low: int, high: int
) -> int:
    scores = {}
    for i, template_word in enumerate(template):
        for j in range(max(0, i + low), min(len(words), i + high + 1)):
            diagonal_score = scores.get((i - 1, j - 1), 0) + (
                2 if words[j] == template_word else -1
            )
            scores[i, j] = max(
                0,
                diagonal_score,
                scores.get((i - 1, j), 0) - 1,
                scores.get((i, j - 1), 0) - 1,
            )
    return max(scores.values(), default=0)


def test_winnowing_selects_rightmost_minimum_hash_per_window():
    values = np.random.default_rng(0).integers(0, 6, 200).tolist()
    expected = {min(range(i, i + 4), key=lambda n: (values[n], -n)) for i in range(197)}
    assert winnow(np.array(values, np.uint64) << 40, 4).tolist() == sorted(expected)


def test_banded_alignment_finds_best_score_within_band():
    rng = np.random.default_rng(0)
    for _ in range(300):
        template, words = (
            rng.integers(0, 4, rng.integers(1, 25), np.uint64) for _ in "ab"
        )
        low, high = sorted(rng.integers(-8, 20, 2).tolist())
        score, pairs = align(template, words, low, high)
        assert (
            score
            == best_local_alignment_score(template, words, low, high)
            <= 2 * len(pairs)
        )
        assert all(template[i] == words[j] and low <= j - i <= high for i, j in pairs)
        assert (np.diff(np.reshape(pairs, (-1, 2)), axis=0) > 0).all()


def test_detects_correct_license_for_each_template(scan):
    texts = [
        f"{generate_text(1, 30, 'bb')}\n{template.text}\n{generate_text(2, 30)}"
        for template in TEMPLATES
    ]
    for template, text, matches in zip(TEMPLATES, texts, scan(*texts)):
        actual = [
            (m.license, m.coverage, text.encode()[m.start : m.end].decode())
            for m in matches
        ]
        assert actual == [(template.license, 1.0, template.text.rstrip("./"))]


def test_reports_coverage_for_edited_notice_and_ignores_fragment(scan):
    words = TEMPLATES[0].text.replace("/", " ").split()
    edited = [
        *words[:10],
        "the",
        "good",
        "people",
        *words[10:30],
        "changed",
        *words[36:],
    ]
    (match,), fragment_matches = scan(
        "\n * ".join(edited).upper(), " ".join(words[:40])
    )
    assert (match.license, match.matched_words) == ("MIT", len(words) - 6)
    assert match.coverage == (len(words) - 6) / len(words) and fragment_matches == []


def test_distinguishes_similar_license_notices(scan):
    unknown_license_matches, known_license_matches = scan(
        "Released under the Example License. Licensed under the Apache License, Version 1.1.",
        "All rights reserved. All rights reserved. Licensed under CC BY-NC-SA 4.0.",
    )
    reserved_id = "LicenseRef-All-Rights-Reserved"
    assert unknown_license_matches == []
    assert [match.license for match in known_license_matches] == [
        reserved_id,
        reserved_id,
        "CC-BY-NC-SA-4.0",
    ]


def test_handles_edge_case_rows_and_custom_templates(spark):
    rows = samples.make_edge_case_rows()
    long_text = dict(rows)[4]
    rows += [(7, f"{long_text} Do as you please."), (8, "do as"), (9, "you please")]
    docs_df = samples.with_conflicting_columns(
        samples.documents(spark, rows), "licenses"
    )

    result = scan_licenses(docs_df, [Template("Own", "do as you please")]).collect()

    matches = [(row.doc_id, *match) for row in result for match in row.licenses]
    assert matches == [
        (7, "Own", 1.0, 4, len(long_text) + 1, len(long_text) + 17)
    ] and len(result) == len(rows)
    samples.assert_extra_columns_preserved(result)
    assert scan_licenses(docs_df.limit(0)).collect() == []
