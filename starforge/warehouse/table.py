"""Warehouse table definitions and their foreign key references."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import fold_case_and_accents, label_at, sql_text
from starforge.operators.joins import lookup, lookup_version

# Loads a dimension lazily, since not every reference needs to read it.
Members = Callable[[], DataFrame]


@dataclass(frozen=True)
class Origin:
    """A table's upstream cleaning step, and how the reject log identifies that step's records."""

    step: str
    source_table: str
    source_id: str


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table. Loads match rows on `key`; a table without one is an append-only log.

    `unique` names a second unique column, `optional` the nullable columns, `dates` the foreign
    keys to the date dimension, and `labels` the fixed members of a label dimension. If
    `period_span` is set, files are partitioned by the first key column divided by that value.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    surrogate: str | None = None
    unique: str | None = None
    optional: tuple[str, ...] = ()
    references: tuple["Reference", ...] = ()
    dates: tuple[str, ...] = ()
    labels: tuple[str, ...] = ()
    origin: Origin | None = None
    period_span: int | None = None

    def __repr__(self) -> str:
        return self.name


@dataclass(frozen=True)
class Reference:
    """A dimension reference that maps `natural` in cleaned rows to the stored surrogate `key`."""

    role: str
    dimension: Table
    natural: str
    key: str

    @property
    def needs(self) -> set[str]:
        """The input columns required to resolve this reference."""
        return {self.natural}

    def attach(
        self, df: DataFrame, load_dim: Members, attributes: Sequence[str]
    ) -> DataFrame:
        """Add the surrogate key (null for unmatched rows) and the given dimension attributes."""
        return lookup(df, self._projected(load_dim, attributes), self.natural)

    def restore(
        self, df: DataFrame, load_dim: Members, attributes: Sequence[str]
    ) -> DataFrame:
        """Look up the natural key and the given dimension attributes by surrogate key."""
        return lookup(
            df.drop(self.natural), self._projected(load_dim, attributes), self.key
        )

    def _projected(self, load_dim: Members, attributes: Sequence[str]) -> DataFrame:
        return load_dim().selectExpr(
            f"{self.dimension.key[0]} AS {self.natural}",
            f"{self.dimension.surrogate} AS {self.key}",
            *attributes,
        )


class VersionReference(Reference):
    """A reference to the SCD Type 2 dimension version in effect on the row's `day`."""

    @property
    def needs(self) -> set[str]:
        return {self.natural, "day"}

    def attach(
        self, df: DataFrame, load_dim: Members, attributes: Sequence[str]
    ) -> DataFrame:
        validity_cols = [
            name
            for name in ("effective_from", "effective_to")
            if name not in attributes
        ]
        versions_df = self._projected(load_dim, [*attributes, *validity_cols])
        return lookup_version(df, versions_df, self.natural, "day").drop(*validity_cols)


class CollatedReference(Reference):
    """A case- and accent-insensitive reference by name. Output uses the dimension's spelling."""

    def attach(
        self, df: DataFrame, load_dim: Members, attributes: Sequence[str]
    ) -> DataFrame:
        normalized_key = fold_case_and_accents(self.natural)
        return lookup(
            df.withColumn("_folded", normalized_key).drop(self.natural),
            self._projected(load_dim, attributes).withColumn("_folded", normalized_key),
            "_folded",
        ).drop("_folded")


class LabelReference(Reference):
    """A label dimension reference. Keys are positions in a fixed list, so no join is needed."""

    def attach(
        self, df: DataFrame, load_dim: Members, attributes: Sequence[str]
    ) -> DataFrame:
        positions = enumerate(self.dimension.labels, 1)
        cases = " ".join(
            f"WHEN {sql_text(label)} THEN {key}" for key, label in positions
        )
        return df.withColumn(self.key, F.expr(f"CASE {self.natural} {cases} END"))

    def restore(
        self, df: DataFrame, load_dim: Members, attributes: Sequence[str]
    ) -> DataFrame:
        return df.withColumn(self.natural, label_at(self.key, self.dimension.labels))
