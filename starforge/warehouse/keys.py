"""Dimension lookups that map natural keys to surrogate keys and back."""

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame

from starforge.operators.validation import Rule, apply_rules
from starforge.warehouse.schema import DATE_NOT_IN_DIM, FIRST_DAY, LAST_DAY, ORPHAN_KEY
from starforge.warehouse.table import Reference, Table

# Takes a reference and the referencing rows, and returns the dimension rows to join against.
MemberSource = Callable[[Reference, DataFrame], DataFrame]


def attach_keys(
    df: DataFrame,
    references: Sequence[Reference],
    get_members: MemberSource,
    requested_columns: Collection[str] = (),
) -> DataFrame:
    """Look up missing surrogate keys and requested attributes where `df` has the join columns.

    Applying this to parent rows, such as orders, performs the join once for all their child rows.
    """
    keyed_df, existing_columns = df, set(df.columns)
    for reference in references:
        if (
            reference.needs <= existing_columns
            and reference.key not in existing_columns
        ):
            attributes = attributes_of(reference, requested_columns, existing_columns)
            keyed_df = reference.attach(
                keyed_df, partial(get_members, reference, df), attributes
            )
            existing_columns.update(attributes)
    return keyed_df


def resolve_keys(
    table: Table,
    validated_df: DataFrame,
    get_members: MemberSource,
    requested_columns: Collection[str] = (),
) -> DataFrame:
    """Resolve all of a table's foreign keys for validated rows, rejecting orphan rows."""
    keyed_df = attach_keys(
        validated_df, table.references, get_members, requested_columns
    )
    return apply_rules(keyed_df, key_rules(table.references, table.dates))


def key_rules(
    references: Sequence[Reference], date_columns: Sequence[str]
) -> list[Rule]:
    """Build rules that reject unresolved foreign keys and non-null date keys outside dim_date."""
    unresolved_roles = ", ".join(
        f"IF({ref.key} IS NULL, '{ref.role}', NULL)" for ref in references
    )
    rules = [
        Rule(
            ORPHAN_KEY,
            " OR ".join(f"{ref.key} IS NULL" for ref in references),
            "unresolved dimensions: %s",
            [f"concat_ws(', ', {unresolved_roles})"],
        )
    ]
    rules += [
        Rule(
            DATE_NOT_IN_DIM,
            f"{name} NOT BETWEEN {FIRST_DAY:%Y%m%d} AND {LAST_DAY:%Y%m%d}",
            f"{name} %s lies outside the calendar",
            [name],
        )
        for name in date_columns
    ]
    return rules


def restore_natural_keys(
    table: Table,
    stored_df: DataFrame,
    read_table: Callable[[Table], DataFrame],
    requested_columns: Collection[str],
) -> DataFrame:
    """Join stored rows to only the dimensions that provide the requested keys and attributes."""
    df = stored_df
    existing_columns = set(table.columns)
    for reference in table.references:
        attributes = attributes_of(reference, requested_columns, existing_columns)
        if attributes or (
            reference.natural in requested_columns
            and reference.natural not in existing_columns
        ):
            df = reference.restore(
                df, partial(read_table, reference.dimension), attributes
            )
            existing_columns.update([reference.natural, *attributes])
    return df


def attributes_of(
    reference: Reference,
    requested_columns: Collection[str],
    existing_columns: Collection[str] = (),
) -> list[str]:
    """Return the referenced dimension's non-key columns that are requested and not yet present."""
    dimension = reference.dimension
    excluded_columns = {*existing_columns, dimension.surrogate, dimension.key[0]}
    return [
        name
        for name in dimension.columns
        if name in requested_columns and name not in excluded_columns
    ]
