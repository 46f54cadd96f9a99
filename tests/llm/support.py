"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import plain_sql
from starforge.runtime.frames import literal_rows

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE",
    "Ünïcode İstanbul ß\xa0no-break em 漢字 😀 \x00 \x1c \x85",
    "ünïcode İstanbul ß\xa0no-break em 漢字 😀 \x00 \x1c \x85",
    "a b c d",
    "A  b\nc\td ",
    "a b c d e",
    "it's <|endoftext|>  we'll\r\n\r\n 12,345.6!",
    "cc by cc by CC-BY the MIT\nLicense",
    "again " * 80,
    "x" * 5000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """bits bucket count digest first ids keep kept key lines locator matches n_words offset
    row shard size slot spans standing votes word words""".split()


def random_words(
    rng: random.Random, count: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def random_sentences(rng: random.Random, count: int) -> str:
    def random_word() -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))

    sentences = [
        " ".join(random_word() for _ in range(rng.randint(6, 14))) for _ in range(count)
    ]
    return "".join(
        f"{sentence.capitalize()}.{rng.choice('  \n')}" for sentence in sentences
    ).strip()


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    df = literal_rows(spark, rows, schema)
    extra_cols = {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_cols)


def write_documents(data_dir: Path, texts: Iterable[str | None]) -> str:
    """Write documents with sparse, negative and 64-bit IDs, and return the data directory."""
    texts = pa.array(texts, pa.string())
    ids = pa.array([(i - 3) * 3_000_000_019 for i in range(len(texts))], pa.int64())
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), data_dir / "documents.parquet"
    )
    return str(data_dir)


def read_texts(data_dir: str) -> dict[int, str]:
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def run_sql_query(data_dir: str, query_name: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    return connection.execute(plain_sql.build_statement(query_name)).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
