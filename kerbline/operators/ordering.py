"""Global row numbering without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.literals import typed_literal
from kerbline.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Add a global row number beginning at `start`. `order_by` must define a total order (no ties).

    To scale to any input size, rows are range-partitioned, sorted and numbered within each partition. The
    global offsets are then derived from the per-partition row counts.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_partition")
        .agg(F.min("_serial"), F.count("_serial"))
        .collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    for partition_id, first_serial, row_count in partition_stats:
        offsets[partition_id] = start - first_serial
        start += row_count
    row_number = F.col("_serial") + F.get(
        typed_literal(offsets, "array<bigint>"), "_partition"
    )
    return sorted_df.withColumn(output_col, row_number).drop("_partition", "_serial")


def with_group_row_number(
    df: DataFrame,
    by: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Like `with_row_number`, but restart the numbering for each `by` group. Scales to groups of any size."""
    numbered = with_row_number(df, [*by, *order_by], output_col, start)
    if not by:
        return numbered
    offsets = numbered.groupBy(*by).agg(
        F.expr(f"min({output_col}) - {start} AS _skipped")
    )
    return (
        numbered.join(offsets, list(by))
        .withColumn(output_col, F.expr(f"{output_col} - _skipped"))
        .drop("_skipped")
    )


def top_k_rows(df: DataFrame, order_by: SortOrder, k: int, rank_col: str) -> DataFrame:
    """Return the first `k` rows sorted by `order_by`, numbered from 1. Each task emits at most `k` rows."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(
            rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("long")
        )
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    k: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_col` if provided.

    Spark also applies this window group limit before the shuffle, so even a heavily skewed group shuffles
    at most `k` rows per task.
    """
    row_number_col = rank_col or "_place"
    numbered = df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
    )
    return numbered.filter(f"{row_number_col} <= {k}").drop("_place")


def collect_partition_values(df: DataFrame, partition_col: str) -> list:
    """Collect the sorted distinct partition values. Use only for low-cardinality columns, such as dates or buckets."""
    return sorted(value for (value,) in df.select(partition_col).distinct().collect())
