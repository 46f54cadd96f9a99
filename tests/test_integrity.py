"""Tests for constraint checks on integer columns, which use bitmap aggregation."""

import random

from starforge.operators.integrity import (
    FOREIGN_KEY,
    UNIQUE,
    ConstraintCheck,
    count_violations,
)
from starforge.runtime.frames import literal_rows
from tests.support.compare import rows_of
from tests.support.plans import plan_of


def test_violation_counts_are_exact_without_grouping_by_value(spark):
    rng = random.Random(1)
    values = [None, -(2**63), 2**63 - 1, 2**40, *range(-130, 130)]
    pairs = [
        (value, rng.choice([None, 1, 2]))
        for value in values + rng.choices(values, k=300)
    ]
    parent_keys = [None, *rng.choices(values, k=200)]
    checks = [
        ConstraintCheck(UNIQUE, "t", ("a",)),
        ConstraintCheck(UNIQUE, "t", ("a", "b")),
        ConstraintCheck(FOREIGN_KEY, "t", ("a",), "p"),
    ]
    violations_df = count_violations(
        checks,
        {"t": literal_rows(spark, pairs, "a bigint, b int")},
        {"p": literal_rows(spark, zip(parent_keys), "id bigint")},
    )
    non_null_keys = [a for a, _ in pairs if a is not None]
    non_null_pairs = [pair for pair in pairs if None not in pair]
    assert rows_of(violations_df) == [
        (FOREIGN_KEY, "t.a", sum(a not in parent_keys for a in non_null_keys)),
        (UNIQUE, "t.a", len(non_null_keys) - len(set(non_null_keys))),
        (UNIQUE, "t.a+b", len(non_null_pairs) - len(set(non_null_pairs))),
    ]
    shuffles = [
        line
        for line in plan_of(violations_df).splitlines()
        if "hashpartitioning" in line
    ]
    assert shuffles and not any("col1" in line for line in shuffles)
