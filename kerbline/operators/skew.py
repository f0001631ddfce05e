"""Skew-aware joins for data in which a few hot keys account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys with at least this many rows are too large for one task and are treated as hot keys.
HOT_KEY_ROWS = 100_000

# Maximum number of hot keys to broadcast. Any key beyond this limit holds under 0.01% of the rows.
MAX_HOT_KEYS = 10_000


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `lookup`, which has one row per key, using a skew-aware, null-safe join.

    `count_col` names the `lookup` column that holds each key's row count. Hot keys use a broadcast join,
    and only the remaining rows are shuffled. Without hot keys, adaptive query execution prunes the broadcast
    branch. `how` is "inner" or "left". `lookup` is scanned twice, so pass a materialized table.
    """
    lookup_keys = {key: f"_lookup_{key}" for key in keys}
    lookup = lookup.withColumnsRenamed(lookup_keys)
    join_condition = F.expr(
        " AND ".join(
            f"{key} <=> {lookup_key}" for key, lookup_key in lookup_keys.items()
        )
    )
    hot_candidates = lookup.filter(f"{count_col} >= {HOT_KEY_ROWS}")
    hot_lookup = F.broadcast(
        hot_candidates.orderBy(F.desc(count_col), *lookup_keys.values()).limit(
            MAX_HOT_KEYS
        )
    )
    broadcast_joined = df.join(hot_lookup, join_condition)
    shuffle_joined = df.join(hot_lookup, join_condition, "left_anti").join(
        lookup, join_condition, how
    )
    return shuffle_joined.unionByName(broadcast_joined).drop(*lookup_keys.values())
