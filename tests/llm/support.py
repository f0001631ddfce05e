"""Shared helpers for the corpus tests. All text is synthetic."""

from __future__ import annotations

import random
import string
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally.
CLASHING_NAMES = "row row_key score kept size shard slot words tokens text_hash n_tokens token_ids digest band".split()


def random_words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 9)))
        for _ in range(n)
    ]


def prose(n: int, seed: int) -> str:
    return " ".join(random_words(n, seed))


# Covers null, empty, blank and very long text, null and duplicate IDs, duplicate rows and non-ASCII characters.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, prose(40_000, 903)),
    (None, "a text without an id"),
    (None, "another text without one"),
    (None, None),
    (904, "a row that comes twice"),
    (904, "a row that comes twice"),
    (905, "one id"),
    (905, "for two texts"),
    (906, "İstanbul \u212a ſ naïve\u00a0日本語 😀\x00\x1c\x85 end"),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string").repartition(num_partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("the caller's") for name in CLASHING_NAMES})


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return conn.sql(sql).to_arrow_table()


def assert_no_python_in_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan
        for keyword in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
