"""Row-level and table-level hashes for change detection."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions import ColumnOrName


def row_checksum(*fields: str) -> Column:
    """Compute the CRC-32 of SQL expressions concatenated with '|'.

    A source database can compute the same value, so both sides can be compared without transferring
    rows. Nulls are skipped, so a value that moves to an adjacent null field is not detected.
    """
    casts_sql = ", ".join(f"CAST({field} AS string)" for field in fields)
    return F.expr(f"crc32(concat_ws('|', {casts_sql}))")


def row_fingerprint(*fields: str) -> Column:
    """Compute a 64-bit hash of scalar SQL expressions that is sensitive to null positions."""
    return F.expr(
        f"xxhash64({', '.join(f'{field}, isnull({field})' for field in fields)})"
    )


def hash_sum(row_hash: ColumnOrName) -> Column:
    """Aggregate row hashes into an exact sum, or zero for empty input."""
    decimal_hash = F.coalesce(row_hash).cast("decimal(28,0)")
    return F.coalesce(F.sum(decimal_hash), F.lit(0))


def table_digest(row_hash: ColumnOrName) -> Column:
    """Aggregate row hashes into 'row count:hash sum', independent of row order and partitioning."""
    return F.format_string(
        "%d:%s", F.expr("count(*)"), hash_sum(row_hash).cast("string")
    )
