"""Bloom-style prefilter that isolates the few candidate rows for a join or aggregation, so the rest avoid a shuffle.

Each lookup key sets one bit in a broadcast bitmap. The bitmap has a fixed size, so a large key set only
passes more false positives to the exact match that follows. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The bitmap has 2**20 words of 64 bits. The false positive rate is about 1.5% per million keys.
WORD_INDEX_BITS = 20


class PrefilterResult(NamedTuple):
    """A disjoint split of all input rows: `suspected` rows may match a key, and `cleared` rows definitely do not."""

    suspected: DataFrame
    cleared: DataFrame


def key_hash(key: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns. Null keys hash to the same value."""
    return F.xxhash64(*key)


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> PrefilterResult:
    """Split `df`, without shuffling it, by whether each row's `key` may occur in `lookup`. Each part rescans `df`."""
    # Cast to the key types of `df`, because equal numbers of different types hash differently.
    lookup_keys = lookup.select(
        *(F.col(name).try_cast(df.schema[name].dataType).alias(name) for name in key)
    )
    return prefilter_by_hashes(
        df, lookup_keys.select(key_hash(key).alias("key_hash")), key
    )


def prefilter_by_hashes(
    df: DataFrame, hashes: DataFrame, key: Sequence[str]
) -> PrefilterResult:
    """Split `df` like `prefilter_by_keys`, given only the precomputed `key_hash` of each lookup key."""
    lookup_hash = F.col("key_hash")
    row_hash = key_hash(key)
    bitmap = hashes.groupBy(_word(lookup_hash).alias("_word")).agg(
        F.bit_or(_bit_mask(lookup_hash)).alias("_bits")
    )
    probed = df.join(F.broadcast(bitmap), _word(row_hash) == F.col("_word"), "left")
    is_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(_bit_mask(row_hash)) != 0
    return PrefilterResult(
        *(
            probed.filter(condition).drop("_word", "_bits")
            for condition in (is_set, ~is_set)
        )
    )


def _word(hash_col: Column) -> Column:
    return F.shiftrightunsigned(hash_col, 64 - WORD_INDEX_BITS)


def _bit_mask(hash_col: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), hash_col.bitwiseAND(63).cast("int")
    )
