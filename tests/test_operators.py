"""Tests for the generic operators, using small datasets and brute-force reference results."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from starforge.operators import (
    capture,
    dedup,
    history,
    integrity,
    joins,
    merge,
    ordered,
)
from starforge.operators.allocation import Allocation
from starforge.operators.components import connected_components
from starforge.operators.cooccurrence import (
    find_frequent_pairs,
    find_large_basket_candidates,
)
from starforge.operators.hierarchy import build_root_paths
from starforge.operators.ranges import covering_ranges, land_keys
from starforge.operators.validation import RULE, Rule, build_reject_log, apply_rules
from starforge.runtime.frames import literal_rows
from tests.support.compare import assert_rows_equal, rows_of

POSITIVE_VALUE_RULES = [
    Rule("positive", "value IS NULL OR value <= 0", "it's %s", ["value"])
]


def at(day: int, hour: int = 0) -> datetime:
    return datetime(2026, 3, day, hour)


def test_first_failed_rule_is_reported_and_null_conditions_pass(spark):
    df = literal_rows(spark, [(1, -1), (2, None), (3, 3), (4, 4)], "id int, value int")
    odd_rules = [Rule("odd", "value % 2 != 0", "an odd number")]
    assert rows_of(apply_rules(df, odd_rules), RULE) == [
        (None,),
        (None,),
        ("odd",),
        ("odd",),
    ]
    assert rows_of(
        build_reject_log(
            apply_rules(apply_rules(df, POSITIVE_VALUE_RULES), odd_rules),
            "numbers",
            "id",
        )
    ) == [
        ("numbers", "1", "positive", "it's -1"),
        ("numbers", "2", "positive", "it's null"),
        ("numbers", "3", "odd", "an odd number"),
    ]


@pytest.mark.parametrize(
    "operator, expected",
    [
        (dedup.first_seen, ["positive", "dedup", "dedup", "dedup", "dedup"]),
        (dedup.first_valid, ["positive", "positive", None, "dedup", "dedup"]),
    ],
)
def test_dedup_selects_first_seen_or_first_valid_row_per_key(spark, operator, expected):
    records = [
        (1, at(1), 0),
        (1, at(1), 0),
        (1, at(2), 5),
        (1, at(2), 5),
        (1, at(2, 1), None),
    ]
    df = literal_rows(spark, reversed(records), "id int, seen timestamp_ntz, value int")
    validated_df = operator(df, ["id"], "seen", POSITIVE_VALUE_RULES)
    assert rows_of(validated_df, "occurrence", RULE) == list(enumerate(expected, 1))


def test_latest_row_preserves_nulls_and_flags_only_its_own_duplicates(spark):
    records = [
        (1, 1, "a"),
        (1, 1, "a"),
        (1, 2, None),
        (2, 1, "a"),
        (2, 2, "b"),
        (2, 2, "b"),
    ]
    df = literal_rows(spark, records, "id int, seen int, value string").repartition(4)
    latest_df = dedup.latest_per_key_with_duplicate_flag(df, ["id"], "seen")
    assert rows_of(latest_df) == [(1, 2, None, False), (2, 2, "b", True)]


def test_unique_conflicts_resolve_in_favor_of_the_stored_row(spark):
    stored_df = literal_rows(spark, [(7, "a")], "id int, code string")
    batch = [(1, "a", 1), (7, "a", 1), (2, "b", 0), (3, "b", 1), (4, "b", 1)]
    validated_df = apply_rules(
        literal_rows(spark, batch, "id int, code string, value int"),
        POSITIVE_VALUE_RULES,
    )
    actual = rows_of(
        dedup.reject_unique_conflicts(validated_df, stored_df, "id", "code"), "id", RULE
    )
    assert actual == [(1, "dedup"), (2, "positive"), (3, None), (4, "dedup"), (7, None)]


def test_repeat_rows_handles_counts_above_chunk_size(spark):
    df = literal_rows(spark, [(1, 250_001), (2, 1)], "id int, times bigint")
    grouped = ordered.repeat_rows(df, ["id"], "times", "number").groupBy("id")
    summary_df = grouped.agg(F.count("*"), F.count_distinct("number"), F.max("number"))
    assert rows_of(summary_df) == [(1, 250_001, 250_001, 250_000), (2, 1, 1, 0)]


def test_backlog_batches_rank_ids_across_the_bigint_range(spark):
    ids = [-(2**63), -(2**44), -1, 0, 1, 2**22, 2**22 + 1, 2**50, 2**63 - 1]
    df = literal_rows(
        spark, [("t", record_id) for record_id in ids * 2], "name string, id bigint"
    )
    assert rows_of(capture.plan_backlog_batches(df, "name", batch_size=4)) == [
        ("t", 1, 4, ids[0], ids[3], 5),
        ("t", 2, 4, ids[4], ids[7], 1),
        ("t", 3, 1, ids[8], ids[8], 0),
    ]


def test_watermarks_are_monotonic():
    steps = [(None, None), (None, -5), (0, -5), (3, None), (3, 4)]
    assert [capture.advance(*step) for step in steps] == [None, -5, 0, 3, 4]


ALLOCATION_CASES = [
    ("10.00", ["10.00"] * 3, ["3.33", "3.33", "3.34"]),
    ("0.05", ["1.00"] * 2, ["0.02", "0.03"]),
    ("-0.05", ["1.00"] * 2, ["-0.02", "-0.03"]),
    ("0.01", ["5000.01", "5000.00"], ["0.01", "0.00"]),
    ("0.03", ["1.00"] * 5, ["0.01"] * 4 + ["-0.01"]),
    ("50.00", ["10.00"], ["50.00"]),
    ("5.00", ["4.00", "-4.00"], ["0", "0"]),
    ("1.00", ["1.00", "2.00", None], ["0.33", "0.67", "0"]),
    ("9999999.00", ["9999999.01", "-9999999.00"], [None, None]),
    (None, ["1.00"], ["0"]),
]


def test_allocation(spark):
    lines, expected = [], []
    for group, (amount, weights, shares) in enumerate(ALLOCATION_CASES):
        for weight, share in zip(weights, shares):
            expected.append((len(lines), share and Decimal(share)))
            decimals = [text and Decimal(text) for text in (amount, weight)]
            lines.append((len(lines), group, *decimals))
    schema = "id int, owner int, amount decimal(22,2), value decimal(12,2)"
    validated_df = apply_rules(
        literal_rows(spark, lines, schema), [Rule("set", "value IS NULL", "unset")]
    )
    allocated_df = Allocation("owner", "id", "amount", "value", "share").apply(
        validated_df
    )
    assert rows_of(allocated_df, "id", "share") == expected


def test_ranges_cover_all_keys_and_exclude_largest_gaps(spark):
    keys = [-(2**63), 5, 6, 7, 2**60, 2**62, 2**63 - 1]
    sparse_keys = land_keys(literal_rows(spark, zip([*keys, None]), "id bigint"))
    for max_ranges in (1, 2, 32):
        ranges = covering_ranges(sparse_keys, max_ranges)
        assert len(ranges) == min(max_ranges, 5)
        assert all(
            sum(start <= key <= end for start, end in ranges) == 1 for key in keys
        )
    clustered_keys = land_keys(literal_rows(spark, zip([1, 2, 4, 90, 91]), "id bigint"))
    assert covering_ranges(clustered_keys, 2) == [(1, 4), (90, 91)]
    assert covering_ranges(land_keys(spark.range(0))) == []


def test_root_paths_handle_deep_chains_cycles_and_missing_parents(spark):
    parents = {node: node - 1 for node in range(1, 150)} | {0: None}
    parents |= {200: 200, 201: 202, 202: 201, 203: 201, 204: 999}
    parents |= {300 + step: 300 + (step + 1) % 21 for step in range(21)}
    expected = []
    for node in parents:
        path = [node]
        while parents[path[0]] in parents and parents[path[0]] not in path:
            path.insert(0, parents[path[0]])
        expected.append((node, path, [str(path_node % 2) for path_node in path]))
    nodes = [(node, parent, str(node % 2)) for node, parent in parents.items()]
    df = literal_rows(spark, nodes, "id bigint, parent bigint, name string")
    assert_rows_equal(build_root_paths(df, "id", "parent", "name"), expected)


def test_connected_components_handle_long_chains_hubs_and_isolated_nodes(spark):
    chain = Random(3).sample(range(200), 200)
    links = [
        (node, f"{i + offset}") for i, node in enumerate(chain) for offset in (0, 1)
    ]
    links += [(node, "hub") for node in range(300, 400)]
    nodes_df = spark.range(410).toDF("node")
    components_df = connected_components(
        nodes_df, literal_rows(spark, links, "node bigint, link string")
    )
    expected_labels = [
        0 if node < 200 else 300 if 300 <= node < 400 else node for node in range(410)
    ]
    assert_rows_equal(components_df, enumerate(expected_labels))


@pytest.mark.parametrize(
    "min_baskets, tile_items", [(3, 64), (3, 4), (1, 4), (2, 2), (4, 1)]
)
def test_frequent_pairs_match_brute_force(spark, min_baskets, tile_items):
    rng = Random(5)
    baskets = [
        sorted(rng.sample(range(30), rng.choice([1, 2, 3, 6, 20]))) for _ in range(25)
    ]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = literal_rows(spark, basket_items, "basket bigint, item bigint")
    expected = [
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    ]
    assert_rows_equal(find_frequent_pairs(df, min_baskets, tile_items), expected)


def test_large_baskets_are_counted_without_enumerating_all_pairs(spark):
    items_df = spark.range(100_000)
    basket_items_df = items_df.selectExpr(
        "explode(array(-1, -2, id div 2)) AS basket", "id AS item"
    )
    pairs_df = find_frequent_pairs(basket_items_df, min_baskets=3)
    assert rows_of(pairs_df.groupBy(F.expr("item_b - item_a"), "baskets").count()) == [
        (1, 3, 50_000)
    ]


def test_large_basket_grid_yields_only_the_injected_candidate_pair(spark):
    grid_size = 151
    cell = f"id % {grid_size * grid_size}"
    row = f"{cell} div {grid_size}"
    column = f"{cell} % {grid_size}"
    basket_ids_sql = f"{row}, {grid_size} + {column}, {2 * grid_size} + ({row} + {column}) % {grid_size}"
    basket_items_df = spark.range(grid_size * grid_size + 1).selectExpr(
        f"explode(array({basket_ids_sql})) basket", "id item"
    )
    candidates_df = find_large_basket_candidates(
        basket_items_df.withColumn("size", F.lit(grid_size)), 3, 64
    )
    assert rows_of(candidates_df) == [(0, grid_size * grid_size)]
    assert rows_of(find_frequent_pairs(basket_items_df, 3)) == [
        (0, grid_size * grid_size, 3)
    ]


STATE_ROWS = [
    *[(1, at(1, 8), "a"), (1, at(1, 9), "b"), (1, at(3), "b"), (1, at(5, 8), "b")],
    *[(1, at(5, 9), "c"), (1, at(5, 10), "b"), (1, at(7), None), (2, at(4), "x")],
]
STATE_SCHEMA = "id int, seen timestamp_ntz, value string"


def test_builds_scd2_versions_from_states(spark):
    states_df = literal_rows(spark, STATE_ROWS, STATE_SCHEMA)
    assert_rows_equal(
        history.build_scd2_versions(states_df, "id", "seen", ["value"]),
        [
            (1, "a", history.MIN_EFFECTIVE_DATE, date(2026, 2, 28), False),
            (1, "b", date(2026, 3, 1), date(2026, 3, 4), False),
            (1, "b", date(2026, 3, 5), date(2026, 3, 6), False),
            (1, None, date(2026, 3, 7), history.MAX_EFFECTIVE_DATE, True),
            (2, "x", history.MIN_EFFECTIVE_DATE, history.MAX_EFFECTIVE_DATE, True),
        ],
    )


def test_previous_version_is_effective_until_the_change_timestamp(spark):
    states_df = literal_rows(spark, STATE_ROWS, STATE_SCHEMA)
    event_times = [at(1, 7), at(1, 8), at(1, 9), at(5, 8), at(5, 10)]
    events_df = literal_rows(
        spark, [(1, ts) for ts in event_times], "id int, seen timestamp_ntz"
    )
    result_df = history.with_version_at_event_time(
        events_df, states_df, "id", "seen", ["value"]
    )
    effective_dates = [
        None,
        history.MIN_EFFECTIVE_DATE,
        date(2026, 3, 1),
        date(2026, 3, 1),
        date(2026, 3, 5),
    ]
    assert rows_of(result_df, "seen", "effective_from") == list(
        zip(event_times, effective_dates)
    )


def test_merge_actions_use_null_safe_comparison(spark):
    schema = "id int, value string"
    stored_df = literal_rows(spark, [(1, None), (2, "a"), (3, "a"), (4, "a")], schema)
    batch_df = literal_rows(spark, [(1, None), (2, None), (3, "A"), (5, "a")], schema)

    def get_actions(changes_df):
        return [action for _, action in rows_of(changes_df, "id", merge.ACTION_COLUMN)]

    expected_actions = ["unchanged", "updated", "updated", "inserted"]
    assert (
        get_actions(merge.upsert(batch_df, stored_df, ["id"], ["value"]))
        == expected_actions
    )
    insert_only_actions = get_actions(
        merge.insert_if_absent(batch_df, stored_df, ["id"])
    )
    assert insert_only_actions == ["unchanged"] * 3 + ["inserted"]
    expected_actions.insert(3, "deleted")
    assert (
        get_actions(merge.synchronize(batch_df, stored_df, ["id"], ["value"]))
        == expected_actions
    )


def test_surrogate_keys_are_unique_nearly_dense_and_deterministic(spark):
    inserts_df = spark.range(400_000).withColumn(
        merge.ACTION_COLUMN, F.lit(merge.INSERTED)
    )
    summaries = {
        merge.assign_surrogate_keys(
            inserts_df.repartition(num_partitions), "number", ["id"], last_key=100
        )
        .selectExpr(
            "count(DISTINCT number)",
            "min(number)",
            "max(number)",
            "sum(hash(id, number))",
        )
        .first()
        for num_partitions in (1, 5)
    }
    ((distinct_count, min_key, max_key, _),) = summaries
    assert (distinct_count, min_key) == (400_000, 101) and max_key < 2 * distinct_count


def test_priority_union_prefers_the_batch(spark):
    batch_df = literal_rows(spark, [(1, "batch")], "id int, origin string")
    fetched_df = literal_rows(
        spark, [(1, "fetched"), (2, "fetched")], "id int, origin string"
    )
    assert rows_of(joins.priority_union(batch_df, fetched_df, ["id"])) == [
        (1, "batch"),
        (2, "fetched"),
    ]


def test_violations_are_counted_per_check(spark):
    df = literal_rows(spark, [(1, 1), (1, 9), (1, 9), (2, None)], "id int, parent int")
    checks = [
        integrity.ConstraintCheck(integrity.UNIQUE, "t", ("id",)),
        integrity.ConstraintCheck(integrity.NOT_NULL, "t", ("id",)),
        integrity.ConstraintCheck(integrity.NOT_NULL, "t", ("parent",)),
        integrity.ConstraintCheck(integrity.FOREIGN_KEY, "t", ("parent",), parent="t"),
    ]
    assert rows_of(
        integrity.count_violations(checks, {"t": df}, {"t": df.select("id")})
    ) == [
        ("foreign_key", "t.parent", 2),
        ("not_null", "t.id", 0),
        ("not_null", "t.parent", 1),
        ("unique", "t.id", 2),
    ]
