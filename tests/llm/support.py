"""Synthetic text generators and query plan checks for corpus operator tests."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seriesforge.session import create_local_df
from tests.support import get_physical_plan

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "count",
    "key",
    "spans",
    "features",
    "draw",
    "original",
    "root",
    "odd.name",
)


def make_words(count: int, seed: object) -> list[str]:
    """Generate seeded random words. Duplicates are possible but very unlikely."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=7)) for _ in range(count)
    ]


def make_text(count: int, seed: object) -> str:
    """Generate a single line of random words."""
    return " ".join(make_words(count, seed))


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    return create_local_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names that operators must pass through unchanged."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: list) -> None:
    """Assert that the conflicting columns are unchanged in every collected row."""
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def uses_python_udf(df: DataFrame) -> bool:
    """Return whether the physical plan contains a Python, pandas or Arrow operator."""
    return bool(
        re.search(
            r"^\(\d+\) \w*(Python|Pandas|Arrow)", get_physical_plan(df), re.MULTILINE
        )
    )


def query_corpus(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over a dataset's corpus tables."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()
