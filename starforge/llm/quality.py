"""Filter documents by quality using weak supervision.

Each rule is a labeling function that votes good, votes bad or abstains. With no ground-truth
labels, expectation-maximisation (EM) estimates each rule's accuracy from rule agreement across the
corpus (Dawid and Skene 1979; Ratner et al., "Data Programming", 2016). A document is then
classified by its posterior probability of being good, so one unreliable rule cannot reject it.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.corpus import text_or_empty
from starforge.runtime.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# The prior treats each rule as having been correct in eight of ten votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-7

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


@dataclass(frozen=True)
class QualityRule:
    """Two SQL predicates on `compute_text_metrics` columns. The rule abstains if neither holds."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        """Return a column that evaluates to BAD, GOOD or ABSTAIN."""
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("length", bad="n_words < 50"),
    QualityRule(
        "word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"
    ),
    QualityRule("symbols", bad="n_symbols > 0.1 * n_words"),
    QualityRule("capitals", bad="n_capitals > 0.4 * word_chars"),
    QualityRule("digits", bad="n_digits > 0.3 * word_chars"),
    QualityRule("exclamations", bad="n_exclamations > 0.2 * n_words"),
    QualityRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    QualityRule("repeated_phrases", bad="n_repeat_words > 0.4 * n_words"),
    QualityRule(
        "punctuation",
        bad="n_punctuation > 0.45 * n_words",
        good="n_punctuation BETWEEN 0.03 * n_words AND 0.35 * n_words AND n_words > 0",
    ),
    QualityRule(
        "running_text",
        bad="n_capitals + n_digits + n_punctuation > 0.25 * word_chars",
        good="n_capitals + n_digits + n_punctuation < 0.1 * word_chars",
    ),
    QualityRule(
        "sentences",
        bad="n_sentence_lines < n_lines / 10",
        good="n_sentence_lines > n_lines / 2",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Estimated fraction of good documents and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
    ) -> "LabelModel":
        """Fit the model with EM from the document count for each vote pattern."""
        model = cls(0.5, (_PRIOR_ACCURACY,) * n_rules)
        sorted_patterns = sorted(pattern_counts.items())
        for _ in range(_MAX_ITERATIONS):
            prev_model = model
            model = model._improved(sorted_patterns)
            accuracy_delta = math.dist(prev_model.accuracies, model.accuracies)
            if (
                accuracy_delta + abs(prev_model.good_share - model.good_share)
                < _TOLERANCE
            ):
                break
        return model

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        return 1 / (1 + F.exp(-F.lit(self._log_odds(votes))))

    def _log_odds(self, votes):
        weighted_votes = (
            votes[idx] * _logit(accuracy)
            for idx, accuracy in enumerate(self.accuracies)
        )
        return sum(weighted_votes, _logit(self.good_share))

    def _improved(
        self, pattern_counts: Sequence[tuple[tuple[int, ...], int]]
    ) -> "LabelModel":
        """Run one EM iteration, clamping accuracies to at least 0.5 to prevent label switching."""
        expected_good, n_documents = 1.0, 2
        correct_votes = [_PRIOR_ACCURACY * _PRIOR_VOTES] * len(self.accuracies)
        total_votes = [_PRIOR_VOTES] * len(self.accuracies)
        for votes, count in pattern_counts:
            p_good = (1 + math.tanh(self._log_odds(votes) / 2)) / 2
            expected_good = expected_good + count * p_good
            n_documents = n_documents + count
            for idx, vote in enumerate(votes):
                if vote != ABSTAIN:
                    correct_votes[idx] += count * (
                        p_good if vote == GOOD else 1 - p_good
                    )
                    total_votes[idx] += count
        return LabelModel(
            expected_good / n_documents,
            tuple(
                max(correct / total, 0.5)
                for correct, total in zip(correct_votes, total_votes)
            ),
        )


def classify_quality(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> tuple[DataFrame, LabelModel]:
    """Classify every row and return the predictions along with the model fitted on all rows.

    Predictions contain the `compute_text_metrics` columns, the rules' `votes`, the posterior
    `quality`, `base_failed` (under 50 words, or over half of the words repeated) and `kept` (not
    `base_failed`, and `quality` of at least `threshold`). Rows are not deduplicated, so null and
    duplicate ids each produce a row. Null or empty text fails the base check. Other columns are
    ignored. Empty input returns no rows.

    Text is read once and never shuffled. Fitting collects one count per vote pattern to the driver,
    at most 3 ** len(rules) rows.
    """
    votes = F.array(*(rule.vote() for rule in rules)).cast("array<int>")
    metrics_with_votes = materialize(compute_text_metrics(documents)).withColumn(
        "votes", votes
    )
    pattern_counts = metrics_with_votes.groupBy("votes").count().collect()
    model = LabelModel.fit(
        {tuple(pattern): count for pattern, count in pattern_counts}, len(rules)
    )
    predictions = metrics_with_votes.withColumns(
        {
            "quality": model.posterior(F.col("votes")),
            "base_failed": F.expr(_BASE_FAILURE_CONDITION),
        }
    )
    passes_filter = ~F.col("base_failed") & (F.col("quality") >= threshold)
    return predictions.withColumn("kept", passes_filter), model


def compute_text_metrics(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and the counts used by quality rules. Words are split on ASCII whitespace.

    `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts words covered by a trigram that occurs more than once in the text.
    """
    tokenized = documents.select("doc_id", text_or_empty()).selectExpr(
        "doc_id",
        f"regexp_extract_all(text, r'{_WORD_CHARACTER}+', 0) AS words",
        rf"filter(split(text, '\n'), line -> line RLIKE r'{_WORD_CHARACTER}') AS lines",
        # Removing lowercase letters leaves a short string that is cheap to scan repeatedly.
        r"regexp_replace(text, r'[a-z\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+', '') AS marks",
    )
    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(marks, '[#*$%&|<>]')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": """aggregate(
            repeats, named_struct('covered', 0, 'last', -3),
            (so_far, at) -> named_struct(
                'covered', so_far.covered + least(at - so_far.last, 3), 'last', at)).covered""",
        "n_sentence_lines": r"""size(filter(
            lines, line -> right(line, 8) RLIKE r'[.!?…。！？][\x22\x27\p{Pf}\p{Pe}\s]*$'))""",
        "n_capitals": r"regexp_count(marks, r'\p{L}')",
        "n_digits": r"regexp_count(marks, r'\p{N}')",
        "n_punctuation": r"regexp_count(marks, r'[^\p{L}\p{N}]')",
        "n_exclamations": "regexp_count(marks, '!')",
    }
    return _with_repeated_trigrams(tokenized).selectExpr(
        "doc_id", *(f"bigint({expr}) AS {name}" for name, expr in metric_exprs.items())
    )


def _with_repeated_trigrams(tokenized: DataFrame) -> DataFrame:
    """Add `repeats`, the sorted start positions of word trigrams that occur more than once.

    Sorting makes equal trigrams adjacent in O(n log n) time for any text. Trigrams are first sorted
    as integers (hash in the high bits, start position in the low bits), which is much cheaper. Only
    those that share a hash are then sorted and compared as strings.
    """
    hashes_expr = """sort_array(transform(
        slice(words, 1, greatest(size(words) - 2, 0)),
        (word, at) -> shiftleft(xxhash64(word, words[at + 1], words[at + 2]), 32) | at))"""
    candidates_expr = """transform(
        filter(hashed, (one, rank) ->
            shiftright(one ^ get(hashed, rank - 1), 32) = 0
            OR shiftright(one ^ get(hashed, rank + 1), 32) = 0),
        one -> int(one & 4294967295))"""
    trigrams_expr = f"""sort_array(transform({candidates_expr}, at -> named_struct(
        'phrase', concat(words[at], ' ', words[at + 1], ' ', words[at + 2]), 'at', at)))"""
    repeats_expr = """sort_array(filter(windows, (one, rank) ->
        one.phrase <=> get(windows, rank - 1).phrase
        OR one.phrase <=> get(windows, rank + 1).phrase).at)"""
    return (
        tokenized.selectExpr("*", f"{hashes_expr} AS hashed")
        .selectExpr("*", f"{trigrams_expr} AS windows")
        .selectExpr("*", f"{repeats_expr} AS repeats")
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
