"""Count violations of constraints that Parquet does not enforce.

All checks with the same kind and data types share one scan per table and one shuffle. Integers are
aggregated into bitmaps with 64 consecutive values per word, so IDs, surrogate keys and dates need
far less memory and shuffle I/O than they would with one row per value.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import lookup
from starforge.runtime.frames import literal_rows, union_all
from starforge.runtime.scratch import land

UNIQUE = "unique"
NOT_NULL = "not_null"
FOREIGN_KEY = "foreign_key"

_BITMAP_WORD_EXPR = "shiftright(col1, 6) AS word"
_BITMAP_BIT_EXPR = "shiftleft(1L, int(col1 & 63))"


@dataclass(frozen=True)
class ConstraintCheck:
    """A constraint on `columns` of `table`. Only unique checks support multiple columns.

    Unique and foreign key checks ignore nulls. A foreign key must be an integer that exists in its
    `parent` table's keys. If set, `alias` replaces the column names in the report.
    """

    kind: str
    table: str
    columns: tuple[str, ...]
    parent: str | None = None
    alias: str | None = None

    @property
    def target(self) -> str:
        """The name under which the check is reported."""
        return f"{self.table}.{self.alias or '+'.join(self.columns)}"


def count_violations(
    checks: Sequence[ConstraintCheck],
    tables: Mapping[str, DataFrame],
    parent_keys: Mapping[str, DataFrame],
) -> DataFrame:
    """Return one row per check with its `check_kind`, `target` and `violations` count, even if 0.

    `parent_keys` maps each parent referenced by a foreign key to a single-column DataFrame of keys.
    """
    suite = _CheckSuite(checks, tables)
    by_kind = _group_checks(checks, lambda check: check.kind)
    count_dfs = [
        suite.nulls(group)
        for group in _group_checks(by_kind[NOT_NULL], _table).values()
    ]
    count_dfs += [
        suite.repeats(group)
        for group in _group_checks(by_kind[UNIQUE], suite.types).values()
    ]
    if by_kind[FOREIGN_KEY]:
        count_dfs.append(suite.orphans(by_kind[FOREIGN_KEY], parent_keys))
    totals_df = (
        union_all(count_dfs)
        .groupBy("number")
        .agg(F.expr("sum(violations) AS violations"))
    )
    checks_df = literal_rows(
        totals_df.sparkSession,
        [(check_id, check.kind, check.target) for check_id, check in enumerate(checks)],
        "number int, check_kind string, target string",
    )
    return checks_df.join(totals_df, "number", "left").drop("number").fillna(0)


class _CheckSuite:
    """Computes `violations` keyed by an integer check ID (`number`), which is cheap to shuffle."""

    def __init__(
        self, checks: Sequence[ConstraintCheck], tables: Mapping[str, DataFrame]
    ):
        self._numbers = {check: check_id for check_id, check in enumerate(checks)}
        self._tables = tables

    def types(self, check: ConstraintCheck) -> tuple[str, ...]:
        dtypes = dict(self._tables[check.table].dtypes)
        return tuple(dtypes[column] for column in check.columns)

    def nulls(self, checks: Sequence[ConstraintCheck]) -> DataFrame:
        predicates = {
            self._numbers[check]: f"{check.columns[0]} IS NULL" for check in checks
        }
        stack_args = ", ".join(
            f"{check_id}, bigint({predicate})"
            for check_id, predicate in predicates.items()
        )
        # Parquet's null counts let this filter skip every file without a violation.
        null_rows_df = self._tables[checks[0].table].filter(
            " OR ".join(predicates.values())
        )
        return null_rows_df.selectExpr(
            f"stack({len(predicates)}, {stack_args}) AS (number, violations)"
        )

    def repeats(self, checks: Sequence[ConstraintCheck]) -> DataFrame:
        values_df = self._values(checks, "{}")
        if self.types(checks[0])[0] in ("int", "bigint"):
            grouped = values_df.groupBy(
                *values_df.drop("col1").columns, F.expr(_BITMAP_WORD_EXPR)
            )
            distinct_count = f"bit_count(bit_or({_BITMAP_BIT_EXPR}))"
        else:
            grouped = values_df.groupBy(*values_df.columns)
            distinct_count = "1"
        counts_df = grouped.agg(F.expr(f"count(*) - {distinct_count} AS violations"))
        return counts_df.select("number", "violations")

    def orphans(
        self, checks: Sequence[ConstraintCheck], parent_keys: Mapping[str, DataFrame]
    ) -> DataFrame:
        parents = sorted({check.parent for check in checks})
        parent_keys_df = union_all(
            parent_keys[name]
            .toDF("col1")
            .selectExpr(f"{index} AS parent", "bigint(col1) AS col1")
            for index, name in enumerate(parents)
        )
        parent_cases = " ".join(
            f"WHEN {self._numbers[check]} THEN {parents.index(check.parent)}"
            for check in checks
        )
        values_df = self._values(checks, "bigint({})").selectExpr(
            "*", _BITMAP_WORD_EXPR
        )
        parent_bitmap_df = parent_keys_df.groupBy(
            "parent", F.expr(_BITMAP_WORD_EXPR)
        ).agg(F.expr(f"bit_or({_BITMAP_BIT_EXPR}) AS known"))
        child_bitmap_df = values_df.groupBy("number", "word").agg(
            F.expr(f"bit_or({_BITMAP_BIT_EXPR}) AS used")
        )
        orphan_bitmap = land(
            child_bitmap_df.withColumn(
                "parent", F.expr(f"CASE number {parent_cases} END")
            )
            .join(parent_bitmap_df, ["parent", "word"], "left")
            .selectExpr("number", "word", "used & ~coalesce(known, 0) AS bits")
            .filter("bits != 0")
        )
        # Rescan the tables to count violating rows only if there are orphaned keys.
        candidates_df = values_df if orphan_bitmap.count else values_df.limit(0)
        joined_df = lookup(
            candidates_df, orphan_bitmap.rows, ["number", "word"], "inner"
        )
        return joined_df.filter(f"(bits & {_BITMAP_BIT_EXPR}) != 0").selectExpr(
            "number", "1L AS violations"
        )

    def _values(self, checks: Sequence[ConstraintCheck], template: str) -> DataFrame:
        """Unpivot each check's values into the columns `col1`, `col2` and so on."""
        dfs = []
        for table_name, table_checks in _group_checks(checks, _table).items():
            stack_args = ", ".join(
                ", ".join(
                    [str(self._numbers[check]), *map(template.format, check.columns)]
                )
                for check in table_checks
            )
            dfs.append(
                self._tables[table_name].selectExpr(
                    f"stack({len(table_checks)}, {stack_args})"
                )
            )
        return union_all(dfs).withColumnRenamed("col0", "number").dropna()


def _table(check: ConstraintCheck) -> str:
    return check.table


def _group_checks(
    checks: Iterable[ConstraintCheck], key_func: Callable[[ConstraintCheck], Hashable]
) -> dict:
    groups = defaultdict(list)
    for check in checks:
        groups[key_func(check)].append(check)
    return groups
