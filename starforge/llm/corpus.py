"""What the corpus operators share: document identity, and joins that leave most texts in place.

Texts are by far the widest column. Operators therefore decide on ids and hashes, and bring their
decisions back to the texts with the joins below.
"""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.runtime.scratch import land, scratch_dir, scratch_scope
from starforge.runtime.session import overridden

# The sieve has 2 ** 18 words of 64 bits at most (2 MB), however many keys it is built from.
_SIEVE_WORD_BITS = 18
_LOW_RESOURCE_SETTINGS = {
    # Once a table is in the shared folder, nothing reads the shuffle files behind it again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks work on 2 MB of text at a time, so larger batches only hold memory outside the heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def eager(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run an operator when it is called, keeping only its result in the shared folder."""

    @wraps(operator)
    def run(rows: DataFrame, *arguments, **options) -> DataFrame:
        spark = rows.sparkSession
        location = f"{scratch_dir(spark, operator.__name__.strip('_'))}/rows"
        with scratch_scope(spark), overridden(spark, _LOW_RESOURCE_SETTINGS):
            return land(operator(rows, *arguments, **options), location).rows

    return run


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Make `doc_id` a key.

    Rows without an id are left out. Of rows that share an id, the one with the greatest text
    stands; the other columns break ties. The texts of the other ids stay where they are.
    """
    rows = documents.filter(F.col("doc_id").isNotNull())
    repeated = land(rows.groupBy("doc_id").count().filter("count > 1").select("doc_id"))
    if not repeated.count:
        return rows
    whole = F.struct("*")
    standing = F.max_by(whole, F.struct("text", F.to_json(whole))).alias("standing")
    suspects = _filter_by_key_bitmap(rows, repeated.rows, ["doc_id"], "left_semi")
    settled = suspects.groupBy("doc_id").agg(standing).select("standing.*")
    return _filter_by_key_bitmap(rows, repeated.rows, ["doc_id"], "left_anti").union(
        settled
    )


def select_document_texts(documents: DataFrame) -> DataFrame:
    """`doc_id` (long) and `text` alone, under the rules of `one_row_per_id`."""
    return deduplicate_by_id(
        documents.select(F.col("doc_id").cast("long"), text_or_empty())
    )


def text_or_empty(column: str = "text") -> Column:
    """A text column under its own name, with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def inner_join_sparse(rows: DataFrame, few: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join of wide rows with a stored table that concerns a small share of them."""
    return _filter_by_key_bitmap(rows, few, on, "left_semi").join(few, list(on))


def left_join_sparse(rows: DataFrame, few: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join of wide rows with a stored table that concerns a small share of them."""
    concerned = _filter_by_key_bitmap(rows, few, on, "left_semi").join(
        few, list(on), "left"
    )
    return concerned.unionByName(
        _filter_by_key_bitmap(rows, few, on, "left_anti"), allowMissingColumns=True
    )


def exclude_documents(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose `doc_id` is not in a stored table."""
    ids = dropped.select("doc_id")
    suspects = _filter_by_key_bitmap(documents, ids, ["doc_id"], "left_semi")
    cleared = suspects.join(ids, suspects["doc_id"] == ids["doc_id"], "left_anti")
    return _filter_by_key_bitmap(documents, ids, ["doc_id"], "left_anti").union(cleared)


def _filter_by_key_bitmap(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """The rows that may (`left_semi`) or cannot (`left_anti`) match a key, without a shuffle.

    The keys set bits in a bitmap of fixed size, which is broadcast. The more keys there are, the
    more rows pass on to the exact join; none is ever lost.
    """

    def word_and_bit(table: DataFrame) -> tuple[Column, Column]:
        slot = F.xxhash64(
            *(table[name].cast(keys.schema[name].dataType) for name in on)
        )
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int")
        )
        return F.shiftrightunsigned(slot, 64 - _SIEVE_WORD_BITS), bit

    word, bit = word_and_bit(keys)
    bitmap = keys.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    word, bit = word_and_bit(rows)
    is_set = (word == bitmap["word"]) & (bitmap["bits"].bitwiseAND(bit) != 0)
    return rows.join(F.broadcast(bitmap), is_set, how)
