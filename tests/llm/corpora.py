"""Small synthetic corpora and helpers for tests."""

import os
import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import to_multiset

TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "a\x00b \x00",
    "naïve Ünï 日本語 x y 🙂",
    "x" * 300,
]
# Column names the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "count row form size score spans item_ids clean_text kept_text n_words tokens digest id shard start "
    "weight copies key rank votes host _range _ a.b"
).split()


def random_words(seed: int, count: int, vocab_size: int = 5_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def text_of(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def frame(spark, rows, schema_ddl: str):
    """Create a DataFrame from tuples, using Arrow so that scanning it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table if rows else [], schema).coalesce(3)


def documents(spark, texts):
    """Create a documents DataFrame from (id, text) pairs, or from plain texts with their index as the id."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return frame(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def assert_matches_sql(df, data_dir, query: str) -> None:
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "conversations"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.execute(query)
        columns = [column[0] for column in result.description]
        expected = to_multiset(result.fetchall())
    actual = to_multiset(df.select(*columns).collect())
    assert df.columns[: len(columns)] == columns
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])
