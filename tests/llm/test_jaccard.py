"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from starforge.llm import queries
from starforge.llm.jaccard import crowds, join
from starforge.llm.jaccard.census import count_shared_shingles
from starforge.llm.jaccard.join import JaccardJoin, near_duplicate_groups
from starforge.llm.jaccard.similarity import JaccardSimilarity
from tests.llm.support import make_dataframe, random_words, run_sql_query
from tests.support.compare import assert_rows_equal, rows_of


def shingles(text: str, size: int) -> set[tuple]:
    words = text.split()
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    } - {()}


def generate_edit_chains(seed: int) -> list[str]:
    """Generate successively edited texts of varied lengths, with many pairs near any threshold."""
    rng, texts = random.Random(seed), []
    footer = random_words(rng, 25)
    for length in [1, 3, 6, 8, 9, 12, 17, 20, 33, 36, 60, 68, 130, 260] * 2:
        words = random_words(rng, length) + rng.choice([[], footer])
        for _ in range(12):
            texts.append(" ".join(words))
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            inserted = random_words(rng, rng.randint(0, length // 8 + 1))
            words = (
                words[:pos] + inserted + words[pos + rng.randint(0, length // 8 + 1) :]
            )
    texts = sorted(set(texts))
    rng.shuffle(texts)
    return texts


def generate_near_duplicates(count: int, most_edits: int) -> list[str]:
    """Generate variants of one text by replacing a few words. Some variants share an edit."""
    rng, texts = random.Random(count), set()
    base_words = random_words(rng, 150)
    while len(texts) < count:
        edits = dict(
            zip(
                rng.sample(range(150), rng.randint(0, most_edits)),
                random_words(rng, 99, 30),
            )
        )
        texts.add(" ".join(edits.get(i, word) for i, word in enumerate(base_words)))
    return sorted(texts)


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_rows_equal(
        queries.near_duplicates(spark, corpus_dir),
        run_sql_query(corpus_dir, "near_duplicates"),
    )


@pytest.mark.parametrize(
    "similarity, crowded_cost",
    [
        (JaccardSimilarity(), 4),
        (JaccardSimilarity(), 10**9),
        (JaccardSimilarity(1, 40), 0),
        (JaccardSimilarity(2, 90), 4),
    ],
)
def test_pairs_and_components_match_brute_force(
    spark, monkeypatch, similarity, crowded_cost
):
    monkeypatch.setattr(crowds, "_CROWDED_COST", crowded_cost)
    texts = generate_edit_chains(similarity.percent) + generate_near_duplicates(
        150, most_edits=7
    )
    shingle_sets = [shingles(text, similarity.words) for text in texts]
    expected_pairs = [
        (high_id, low_id, len(a & b), len(a | b))
        for (low_id, a), (high_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]
    components = {i: {i} for i in range(len(texts))}
    for high_id, low_id, *_ in expected_pairs:
        merged = components[high_id] | components[low_id]
        components.update(dict.fromkeys(merged, merged))

    jaccard_join = JaccardJoin(make_dataframe(spark, enumerate(texts)), similarity)
    assert len(expected_pairs) > 50
    assert_rows_equal(jaccard_join.pairs(), expected_pairs)
    assert_rows_equal(
        jaccard_join.components(),
        [(i, len(shingle_sets[i]), min(components[i])) for i in components],
    )


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    words = "a b c d e f g h i".split()
    rows = [
        (1, " ".join(words[:7])),
        (2, " ".join(words[:8])),
        (3, " ".join(words[:6])),
    ]
    rows += [
        (4, None),
        (5, ""),
        (None, "a b"),
        (6, "a b"),
        (6, "a b"),
        (7, "A B"),
        (7, "A"),
    ]
    jaccard_join = JaccardJoin(make_dataframe(spark, [*rows, (8, "a b")]))
    sizes = [3, 4, 2, 0, 0, 1, 1, 1]
    assert rows_of(jaccard_join.components()) == list(
        zip(range(1, 9), sizes, [1, 1, 3, 4, 5, 6, 6, 6])
    )
    assert rows_of(jaccard_join.members()) == list(
        zip(range(1, 9), sizes, [1, 2, 3, 4, 5, 6, 7, 6])
    )


def test_shared_shingles_are_counted_within_and_across_blocks(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "9"})
    texts = generate_edit_chains(3)
    shingle_sets = [shingles(text, 5) for text in texts]
    expected = [
        (
            i,
            len(doc_shingles),
            len(doc_shingles & set().union(*shingle_sets[:i], *shingle_sets[i + 1 :])),
        )
        for i, doc_shingles in enumerate(shingle_sets)
    ]
    documents_df = make_dataframe(spark, enumerate(texts)).select("doc_id", "text")
    assert_rows_equal(
        count_shared_shingles(documents_df, JaccardSimilarity(), 0), expected
    )


@pytest.mark.parametrize("texts_per_batch", ["1", "100"])
def test_shingles_repeated_within_one_doc_id_are_not_counted_as_shared(
    spark, configure, texts_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": texts_per_batch})
    documents_df = make_dataframe(
        spark, [(1, "a b c"), (1, "a b d"), (2, "d e"), (3, "f")]
    ).coalesce(1)
    counts_df = count_shared_shingles(
        documents_df.select("doc_id", "text"), JaccardSimilarity(words=1), 0
    )
    assert rows_of(counts_df, "doc_id", "shared") == [(1, 1), (2, 1), (3, 0)]


def test_isolated_groups_are_excluded_from_full_index(spark, monkeypatch):
    original_build_index = join.build_index
    indexed_ids = []

    def build_index_spy(texts, similarity):
        indexed_ids.extend(rows_of(texts, "doc_id"))
        return original_build_index(texts, similarity)

    monkeypatch.setattr(join, "build_index", build_index_spy)
    rng = random.Random(5)
    originals = [random_words(rng, 100) for _ in range(20)]
    texts = [
        " ".join(words + suffix) for words in originals for suffix in ([], ["end"])
    ]
    excerpt = " ".join(originals[0][:30])
    groups_df = near_duplicate_groups(
        make_dataframe(spark, enumerate([*texts, excerpt]))
    )
    assert rows_of(groups_df, "doc_id", "component_id") == [
        (i, i - i % 2) for i in range(41)
    ]
    assert indexed_ids == [(40,)]


@pytest.mark.parametrize("most_edits", [2, 8], ids=["all alike", "with many strays"])
def test_large_near_duplicate_group_is_verified_in_linear_time(
    spark, monkeypatch, most_edits
):
    original_compare = join._compare
    comparison_count = spark.sparkContext.accumulator(0)

    def compare_spy(batches, similarity):
        for batch in batches:
            comparison_count.add(len(batch))
            yield from original_compare([batch], similarity)

    monkeypatch.setattr(join, "_compare", compare_spy)
    texts = generate_near_duplicates(1500, most_edits)
    groups_df = near_duplicate_groups(make_dataframe(spark, enumerate(texts)))
    *other_sizes, (largest_size,) = rows_of(
        groups_df.groupBy("component_id").count(), "count"
    )
    assert (
        largest_size == 1500
        if most_edits == 2
        else largest_size > 600 and len(other_sizes) > 400
    )
    assert comparison_count.value < 10 * len(texts)
