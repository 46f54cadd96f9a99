"""Test text metrics against plain Python, and the label model against known accuracies and labels."""

import random
import re
from collections import Counter

import pytest

from starforge.llm import queries
from starforge.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    RULES,
    LabelModel,
    QualityRule,
    classify_quality,
    compute_text_metrics,
)
from tests.llm.support import (
    make_dataframe,
    get_physical_plan,
    random_sentences,
    read_texts,
)
from tests.support.compare import assert_rows_equal, rows_of


def compute_base_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def test_metrics_match_brute_force(spark, corpus_dir):
    quality_df = queries.quality_verdicts(spark, corpus_dir)
    expected = [
        (doc_id, *compute_base_metrics(text))
        for doc_id, text in read_texts(corpus_dir).items()
    ]
    assert_rows_equal(quality_df.drop("kept", "quality"), expected)
    assert quality_df.filter("base_failed AND kept").isEmpty()


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    words = spark.range(300_000).selectExpr("concat('w', id) AS word")
    hashed = words.selectExpr("word", "shiftleft(xxhash64(word, 'a', 'b'), 32) AS hash")
    collisions = hashed.join(hashed.toDF("other", "hash"), "hash").filter(
        "word < other"
    )
    left, right = rows_of(collisions, "word", "other")[0]
    texts = [f"{left} a b {right} a b", f"{left} a b x {right} a b y {left} a b"]
    metrics = compute_text_metrics(make_dataframe(spark, enumerate(texts)))
    assert rows_of(metrics, "doc_id", "n_repeat_words") == [(0, 0), (1, 6)]


def test_predictions_match_held_out_labels(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").toDF(
        "doc_id", "good", "toxic"
    )
    quality_df = queries.quality_verdicts(spark, f"{data_root}/sf0.1").filter(
        "NOT base_failed"
    )
    counts = Counter(rows_of(quality_df.join(labels, "doc_id"), "good", "kept"))
    assert counts[1, False] <= 0.005 * counts[1, True]
    assert counts[0, True] <= 0.05 * counts[0, False]


def test_fit_recovers_accuracies_and_class_prior():
    rng = random.Random(2)
    accuracies = (0.95, 0.9, 0.8, 0.7, 0.55)

    def sample_votes(label: int) -> tuple:
        votes = (
            label if rng.random() < accuracy else -label for accuracy in accuracies
        )
        return tuple(vote if rng.random() < 0.7 else ABSTAIN for vote in votes)

    patterns = Counter(
        sample_votes(GOOD if rng.random() < 0.7 else BAD) for _ in range(40_000)
    )
    model = LabelModel.fit(patterns, len(accuracies))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_uninformative_rule_does_not_affect_classification(spark):
    rng = random.Random(3)
    clean = [random_sentences(rng, 12) for _ in range(150)]
    # Deliberately corrupted for the test.
    corrupted = [
        random_sentences(rng, 12).upper().replace(" ", "!!! ") for _ in range(30)
    ]
    rules = [*RULES, QualityRule("coin", bad="n_words % 2 = 0")]
    quality_df, model = classify_quality(
        make_dataframe(spark, enumerate(clean + corrupted)), rules
    )
    assert rows_of(quality_df.filter("kept"), "doc_id") == [
        (doc_id,) for doc_id in range(150)
    ]
    assert model.accuracies[-1] == 0.5


def test_edge_case_rows_are_classified_independently_without_python_udfs(spark):
    good_text = random_sentences(random.Random(4), 12)
    documents = make_dataframe(
        spark, [(None, good_text), (1, good_text), (1, good_text), (2, None), (3, "")]
    )
    quality_df, _ = classify_quality(documents)
    expected = [(None, True), (1, True), (1, True), (2, False), (3, False)]
    assert rows_of(quality_df, "doc_id", "kept") == expected
    assert not re.search(
        "Python|Arrow|Exchange", get_physical_plan(compute_text_metrics(documents))
    )
