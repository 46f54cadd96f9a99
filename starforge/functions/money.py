"""Exact parsing and allocation of monetary amounts, with a single half-even rounding step."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions import ColumnOrName
from starforge.functions.text import WHITE_SPACE

MONEY_TYPE = "decimal(12,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

_NUMBER_PATTERN = rf"\A{WHITE_SPACE}*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE]([+-]?\d++))?){WHITE_SPACE}*+\z"
_NONZERO_PATTERN = r"\A[^1-9eE]*+[1-9]"

# Matches through the 15th significant digit if that digit or a later one is nonzero.
_EXCESS_PRECISION_PATTERN = r"\A(?<kept>[-+0.]*+(?:\d\.?){14})(?=[0.]*+[1-9])\d"


def parse_money(text: ColumnOrName) -> Column:
    """Parse a decimal string, with optional sign and exponent, and round it to cents.

    Returns null if the string is malformed or the value overflows.
    """
    return F.bround(_parse_wide_decimal(text), 2).try_cast(MONEY_TYPE)


def was_rounded(text: ColumnOrName, amount: Column) -> Column:
    """Check whether `amount`, the result of `parse_money`, differs from the number in `text`."""
    return (_parse_wide_decimal(text) != amount) | (
        (amount == 0) & F.rlike(text, F.lit(_NONZERO_PATTERN))
    )


def _parse_wide_decimal(text: ColumnOrName) -> Column:
    """Parse a numeric string of any precision into a decimal that rounds to the same cents.

    The cast itself rounds and must not create a half-cent tie. Such a tie has at most 13
    significant digits, so setting a longer number's 15th digit to 5 avoids double-rounding errors.
    """
    number = F.regexp_extract(text, _NUMBER_PATTERN, 1)
    exponent = F.regexp_extract(text, _NUMBER_PATTERN, 2).try_cast("double")
    # Casting 0e99 would overflow, and 1e-999999999 would compute a billion digits.
    is_effectively_zero = exponent.isNotNull() & (
        (exponent < -F.length(text)) | ~F.rlike(text, F.lit(_NONZERO_PATTERN))
    )
    tie_safe_number = F.regexp_replace(number, _EXCESS_PRECISION_PATTERN, "${kept}5")
    return (
        F.when(is_effectively_zero, "0")
        .otherwise(tie_safe_number)
        .try_cast("decimal(38,20)")
    )


def proportional_share(amount: str, weight: str, total_weight: str) -> Column:
    """Compute `amount * weight / total_weight` on integer-cent columns, rounding half-even once.

    Returns null if `total_weight` is zero or the result overflows. Spark rounds decimal quotients
    to six places, and rounding again can be off by a cent; division with a remainder is exact.
    """

    def build_quotient_sql(data_type: str) -> str:
        dividend = f"abs(CAST({amount} AS {data_type}) * CAST({weight} AS {data_type}))"
        divisor = f"abs({total_weight})"
        # Half-even rounding: in each two-cent interval, round up above 0.5 and again at 1.5.
        remainder = f"2 * ({dividend} % (2 * {divisor}))"
        increment = f"int({remainder} > {divisor}) + int({remainder} >= 3 * {divisor})"
        return f"2 * ({dividend} div (2 * {divisor})) + {increment}"

    product = f"double({amount}) * {weight}"
    magnitude = f"""
        CASE WHEN {total_weight} = 0 OR abs({product} / {total_weight}) > 1e18 THEN NULL
             WHEN abs({product}) < 1e18 THEN {build_quotient_sql("bigint")}
             ELSE {build_quotient_sql("decimal(19,0)")} END
    """
    return F.expr(f"{magnitude} * bigint(sign({product} * {total_weight}))")


def money_total(expression: str, alias: str) -> Column:
    """Cast a SQL expression to a money type wide enough for any sum, replacing null with zero."""
    return F.expr(f"CAST(coalesce({expression}, 0) AS {MONEY_TOTAL_TYPE}) AS {alias}")
