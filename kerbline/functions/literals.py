"""Build Spark literals and small DataFrames from Python constants."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def typed_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build an array or map literal that is sent to the JVM in one call and constant-folded during planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan. Unlike `createDataFrame`, it needs no Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(typed_literal(list(rows), f"array<struct<{schema}>>"))
    )


def create_dimension_df(
    spark: SparkSession, col_name: str, values: Iterable, data_type: str
) -> DataFrame:
    """Create a dimension table with one row per value, so reports can include values with no matching records."""
    return create_literal_df(
        spark, ({col_name: value} for value in values), f"{col_name} {data_type}"
    )
