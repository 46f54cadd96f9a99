"""Stable sharding by jump consistent hashing.

Follows Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). A row's shard
depends only on its id and the shard count, so there is no hash ring to store or broadcast. Going
from n to n + 1 shards moves 1 / (n + 1) of the rows, all of them into the new shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.ordered import with_preceding_totals

# The paper's 64-bit LCG multiplier and its 32-bit halves. The low half is signed.
_MULTIPLIER = 2862933555777941757
_MULTIPLIER_HIGH = (_MULTIPLIER + (1 << 31)) >> 32
_MULTIPLIER_LOW = _MULTIPLIER - (_MULTIPLIER_HIGH << 32)
_LOW_BITS_MASK = (1 << 32) - 1
# A key jumps about ln(shards) times. The chance of exceeding this cap is below 1e-50 for any count.
_MAX_JUMPS = 128
# Slots are numbered within this many hash slices per shard, so no task sorts a whole shard.
_NUM_SLICES = 4096


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a uniformly distributed 64-bit key to a shard from 0 to `num_shards` - 1."""
    if not 0 < num_shards < 1 << 31:
        raise ValueError(f"shards must be a positive 32-bit integer, not {num_shards}")

    def make_state(seed: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            seed.alias("seed"), shard.alias("shard"), target.alias("target")
        )

    def jump(state: Column, _: Column) -> Column:
        seed = _next_seed(state["seed"])
        jump_factor = float(1 << 31) / (F.shiftrightunsigned(seed, 33) + 1)
        next_state = make_state(
            seed, state["target"], F.floor((state["target"] + 1) * jump_factor)
        )
        return F.when(state["target"] < num_shards, next_state).otherwise(state)

    zero = F.lit(0).cast("long")
    iterations = F.array_repeat(zero, min(num_shards, _MAX_JUMPS))
    return F.aggregate(iterations, make_state(key, zero, zero), jump)["shard"].cast(
        "int"
    )


def shard_for_key(key: str, num_shards: int) -> Column:
    """Return the shard for a key column, hashed as a string so that type widening moves no rows."""
    return jump_hash(F.xxhash64(F.col(key).cast("string")), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based index in deterministic pseudorandom order.

    Rows with the same `key`, such as a source, share a shard. Slots within a shard are ordered by a
    hash of `doc_id`, so even a heavily skewed key is numbered across many tasks. All rows and
    columns are preserved, except that existing `shard` and `slot` columns are replaced. Null keys
    and ids are treated as ordinary values, and rows with the same key and id get adjacent slots.
    Empty input gives empty output.
    """
    sharded = df.drop("shard", "slot").select(
        F.struct("*").alias("row"),
        "doc_id",
        shard_for_key(key, num_shards).alias("shard"),
    )
    slices = [f"pmod(xxhash64('slot', string(doc_id)), {_NUM_SLICES})"]
    numbered = with_preceding_totals(
        sharded, ["shard"], "doc_id", slices, {"slot": "1L"}
    )
    return numbered.select("row.*", "shard", "slot")


def write_shards(sharded: DataFrame, location: str) -> None:
    """Write `assign_shards` output to new `shard=<n>` partitions, one slot range per file."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(location)


def _next_seed(seed: Column) -> Column:
    """Compute (seed * _MULTIPLIER + 1) mod 2 ** 64 in 32-bit halves to avoid ANSI overflow."""
    low = seed.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftrightunsigned(seed, 32)
    low_term = low * _MULTIPLIER_LOW + 1
    cross_terms = (high * _MULTIPLIER_LOW).bitwiseAND(_LOW_BITS_MASK) + (
        low * _MULTIPLIER_HIGH
    ).bitwiseAND(_LOW_BITS_MASK)
    return F.shiftleft(F.shiftright(low_term, 32) + cross_terms, 32).bitwiseOR(
        low_term.bitwiseAND(_LOW_BITS_MASK)
    )
