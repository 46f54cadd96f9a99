"""Tests for license detection: names against a naive search, and edited or truncated notices."""

import random
import re

import pytest

from starforge.llm import queries
from starforge.llm.license_templates import LICENSE_NOTICES, LicenseTemplate
from starforge.llm.licenses import scan_licenses
from tests.llm.support import make_dataframe, random_words, read_texts
from tests.support.compare import assert_rows_equal, rows_of

LICENSE_NAME_TOKENS = {
    "gpl": [b"gnu", b"general", b"public", b"license"],
    "apache": [b"apache", b"license"],
    "cc-by": [b"cc", b"by"],
    "mit": [b"mit", b"license"],
}
FUZZY_NOTICES = [notice for notice in LICENSE_NOTICES if not notice.exact]


def summarize_license_mentions(text: str) -> tuple:
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
    matches = [
        (start, label)
        for start in range(len(words))
        for label, name_tokens in LICENSE_NAME_TOKENS.items()
        if words[start : start + len(name_tokens)] == name_tokens
    ]
    starts = [start for start, _ in matches] or [None]
    labels = {label for _, label in matches}
    return len(words), len(matches), starts[0], starts[-1], ",".join(sorted(labels))


def find_best_spans(
    words: list[str], template_words: list[str], min_score: float
) -> list[tuple]:
    candidates, selected = [], []
    for start in range(len(words)):
        lcs_row = [0] * (len(template_words) + 1)
        for stop, word in enumerate(words[start:], start + 1):
            prev_row, lcs_row = lcs_row, [0]
            for i, template_word in enumerate(template_words):
                lcs_row.append(
                    prev_row[i] + 1
                    if word == template_word
                    else max(lcs_row[i], prev_row[i + 1])
                )
            candidates.append(
                (start, stop, 2 * lcs_row[-1] / (stop - start + len(template_words)))
            )
    for start, stop, score in sorted(candidates, key=lambda span: -span[2]):
        if score >= min_score and all(
            stop <= other_start or start >= other_stop
            for other_start, other_stop, _ in selected
        ):
            selected.append((start, stop, score))
    return sorted(selected)


def test_license_names_match_naive_search(spark, corpus_dir):
    labels_df = queries.license_labels(spark, corpus_dir)
    expected = [
        (doc_id, *summarize_license_mentions(text))
        for doc_id, text in read_texts(corpus_dir).items()
    ]
    assert_rows_equal(labels_df.drop("labels", "score"), expected)
    for base_labels, labels, score in rows_of(
        labels_df, "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert score == bool(labels)


def test_detects_complete_and_edited_notices_but_not_fragments(spark):
    rng, rows, expected = random.Random(1), [], {}
    for notice in FUZZY_NOTICES:
        words = re.findall("[A-Za-z0-9]+", notice.wording)
        third = len(words) // 3
        # Deliberately altered for the test: insert one word and delete a later one.
        edited = [
            *words[:third],
            "inserted",
            *words[third : 2 * third],
            *words[2 * third + 1 :],
        ]
        for variant in (words, edited, words[: len(words) // 2]):
            if len(variant) == len(words):
                score = 1 if variant == words else 1 - 1 / len(words)
                expected[len(rows)] = (
                    notice.label,
                    40,
                    40 + len(words),
                    pytest.approx(score),
                )
            rows.append(
                (
                    len(rows),
                    " ".join(
                        [*random_words(rng, 40), *variant, *random_words(rng, 40)]
                    ).upper(),
                )
            )
    matches_df = scan_licenses(make_dataframe(spark, rows), FUZZY_NOTICES).selectExpr(
        "doc_id", "inline(matches)"
    )
    actual = rows_of(matches_df, "doc_id", "label", "start", "stop", "score")
    assert actual == [(doc_id, *match) for doc_id, match in expected.items()]


def test_detects_notices_edited_up_to_score_threshold(spark):
    (notice,) = [notice for notice in FUZZY_NOTICES if notice.label == "mit"]
    rng = random.Random(2)
    words = re.findall("[A-Za-z0-9]+", notice.wording)
    # Synthetic variants: a long insertion, a long deletion, and a filler after every second word.
    variants = [
        [*words[:25], *random_words(rng, 20), *words[25:]],
        [*words[:17], *words[33:]],
        " filler ".join(" ".join(words[i : i + 2]) for i in range(0, 49, 2)).split(),
    ]
    texts = [
        " ".join([*random_words(rng, 40), *variant, *random_words(rng, 40)])
        for variant in variants
    ]
    scanned_df = scan_licenses(make_dataframe(spark, list(enumerate(texts))), [notice])
    matches_df = scanned_df.selectExpr("doc_id", "inline(matches)")
    assert rows_of(matches_df, "doc_id", "start", "stop", "score") == [
        (0, 40, 109, pytest.approx(98 / 118)),
        (1, 40, 73, pytest.approx(66 / 82)),
        (2, 40, 113, pytest.approx(98 / 122)),
    ]


@pytest.mark.parametrize("min_score", [0.6, 0.8, 0.9])
def test_detected_spans_match_brute_force(spark, min_score):
    rng = random.Random(3)
    # Synthetic data: templates with repeated words, and texts of consecutive randomly edited copies.
    template_word_lists = [random_words(rng, size, 12) for size in (1, 3, 6, 10, 17)]
    texts = []
    for _ in range(60):
        edit_rate, text = rng.random() * 0.3, []
        for word in rng.choice(template_word_lists) * rng.randint(1, 3):
            text += [word] * (rng.random() > edit_rate) + random_words(
                rng, 2 * (rng.random() < edit_rate), 20
            )
        texts.append(text)
    templates = [
        LicenseTemplate("made-up", " ".join(template_words))
        for template_words in template_word_lists
    ]
    documents_df = make_dataframe(spark, list(enumerate(map(" ".join, texts))))
    matches_df = scan_licenses(documents_df, templates, min_score).selectExpr(
        "doc_id", "inline(matches)"
    )
    expected = [
        (doc_id, template_index, *span)
        for doc_id, text in enumerate(texts)
        for template_index, template_words in enumerate(template_word_lists)
        for span in find_best_spans(text, template_words, min_score)
    ]
    assert_rows_equal(matches_df.drop("label"), expected)


def test_handles_overlapping_matches_edge_case_rows_and_invalid_arguments(spark):
    rows = [
        (1, "No, no: NO no"),
        (1, "No, no: NO no"),
        (2, None),
        (3, "no"),
        (None, "no no"),
    ]
    scanned_df = scan_licenses(
        make_dataframe(spark, rows), [LicenseTemplate("refusal", "no no", exact=True)]
    )
    assert rows_of(scanned_df, "doc_id", "n_words", "matches.start") == [
        (1, 4, [0, 1, 2]),
        (2, 0, []),
        (3, 1, []),
    ]
    with pytest.raises(ValueError, match="a word each"):
        scan_licenses(make_dataframe(spark, rows), [LicenseTemplate("blank", "...")])
    with pytest.raises(ValueError, match="min_score"):
        scan_licenses(make_dataframe(spark, rows), min_score=0)
