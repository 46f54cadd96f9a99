"""Pro rata allocation of a group-level amount across its rows, exact to the cent."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.money import MONEY_TYPE, proportional_share
from starforge.operators.joins import lookup
from starforge.operators.validation import RULE
from starforge.runtime.scratch import materialize


@dataclass(frozen=True)
class Allocation:
    """Allocates `amount` to valid rows in proportion to `weight`, as the money column `share`.

    `amount` is constant within a `group`. Shares are rounded half to even, and the row with the
    highest `key` absorbs the remainder so that they sum exactly. Rejected rows and groups whose
    weights sum to zero are allocated zero. A share that overflows the money type is null.
    """

    group: str
    key: str
    amount: str
    weight: str
    share: str

    def apply(self, validated_df: DataFrame) -> DataFrame:
        """Allocate using partial aggregation, so that no task has to hold an entire group.

        Only rows eligible for a share are shuffled.
        """
        df = materialize(validated_df)
        is_eligible = F.expr(f"{RULE} IS NULL AND coalesce({self.amount}, 0) != 0")
        excluded = df.filter(~is_eligible).withColumn(
            self.share, F.lit(0).cast(MONEY_TYPE)
        )
        return excluded.unionByName(
            self._shares(df.filter(is_eligible)).select(excluded.columns)
        )

    def _shares(self, df: DataFrame) -> DataFrame:
        columns = {"_amount": self.amount, "_weight": self.weight}
        cents_df = df.withColumns(
            {name: F.expr(f"bigint({columns[name]} * 100)") for name in columns}
        )
        total_weights = cents_df.groupBy(self.group).agg(
            F.expr("sum(_weight) AS _total")
        )
        group_totals = (
            _with_rounded_share(lookup(cents_df, total_weights, self.group))
            .groupBy(self.group, "_total")
            .agg(
                F.expr(f"max({self.key}) AS _last"),
                F.expr("try_sum(_rounded) AS _given"),
            )
        )
        remainder = f"IF({self.key} = _last, try_subtract(_amount, _given), 0)"
        share = f"try_cast(try_add(_rounded, {remainder}) * 0.01 AS {MONEY_TYPE})"
        rounded_df = _with_rounded_share(lookup(cents_df, group_totals, self.group))
        return rounded_df.withColumn(
            self.share, F.expr(f"IF(_total = 0, 0.00, {share})")
        )


def _with_rounded_share(df: DataFrame) -> DataFrame:
    return df.withColumn("_rounded", proportional_share("_amount", "_weight", "_total"))
