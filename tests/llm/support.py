"""Helpers for building small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.llm.corpus import SCHEMAS
from tillhouse.sources.literals import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size key score row rows position phase ids words digest kept count _salt".split()
)


def generate_text(seed, num_words: int, alphabet: str = "aeinrstlo") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


LONG_TEXT = generate_text("long", 60_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One\ttwo\nTHREE",
    "É é İ K ß no-break em\u0085next \x1f\x00 é ́ 日本語 🙂",
    "x" * 3000 + " " + "x" * 2999 + "y",
    "it's 12.5% <|endoftext|>a#b *$&|<>",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    LONG_TEXT,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from texts (assigned ids from 0) or dicts of column values.

    Adds `CONFLICTING_COLUMNS` to expose column name collisions.
    """
    records = [
        row if isinstance(row, dict) else {"doc_id": doc_id, "text": row}
        for doc_id, row in enumerate(rows)
    ]
    return create_literal_df(spark, records, SCHEMAS["documents"]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def make_docs_with_invalid_ids(spark: SparkSession) -> DataFrame:
    """Create 30-word documents with duplicate and null ids.

    Contains two identical rows with id 1, two different texts with id 2, a text with a null id and an all-null row.
    """
    rows = [
        {"doc_id": doc_id, "text": generate_text(seed, 30)}
        for doc_id, seed in [(1, 1), (1, 1), (2, 2), (2, 3), (None, 4)]
    ]
    return documents(spark, [*rows, {}])


def run_sql(statement: str, **tables: DataFrame | Path) -> pa.Table:
    """Run a DuckDB query on DataFrames or Parquet files. Registers a `crc32` UDF, as DuckDB has no built-in."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name, table in tables.items():
            connection.register(
                name,
                pq.read_table(table) if isinstance(table, Path) else table.toArrow(),
            )
        return pa.table(connection.sql(statement))
