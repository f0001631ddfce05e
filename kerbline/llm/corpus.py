"""Document schema conventions and helpers shared by all corpus operators.

A document is a row with `doc_id` and `text`. Operators read only those two columns, so others may have any
name or value. Null text is treated as empty. Ids may be null or duplicated, so a row is identified by the
combination of its id and text.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.ordering import top_k_per_group
from kerbline.sources.scratch import materialize

# Maximum size, in 64-bit words, of the Bloom filter that `split_by_candidate_keys` broadcasts to avoid shuffling text.
SIEVE_WORDS = 1 << 21


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages`, `benchmark` or `labels` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(column: str = "text") -> Column:
    """Cast `column` to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a non-null key that identifies a row by its `doc_id` and a hash of its text."""
    return F.concat_ws(":", "doc_id", F.hex(F.xxhash64(text_or_empty()))).alias(
        "row_key"
    )


def split_by_candidate_keys(
    df: DataFrame, keys: DataFrame, key: str = "row_key"
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in the materialized table `keys` and rows whose key definitely is not.

    Only the candidates need to be shuffled to join with `keys`. The Bloom filter has a fixed size, so its false
    positive rate grows with the number of keys; there are no false negatives.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 12), F.lit(SIEVE_WORDS))
    mask = F.expr(
        f"shiftleft(1L, int(xxhash64({key}) & 63)) | shiftleft(1L, int(shiftright(xxhash64({key}), 6) & 63))"
    )
    bloom_filter = F.broadcast(
        keys.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
    )
    joined = df.withColumn("word", word_index).join(bloom_filter, "word", "left")
    is_candidate = F.coalesce("bits", F.lit(0)).bitwiseAND(mask) == mask
    return joined.filter(is_candidate).select(*df.columns), joined.filter(
        ~is_candidate
    ).select(*df.columns)


def select_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all columns, per `row_key` marked `kept`. `keep_flags` must cover every row."""
    key_stats = keep_flags.groupBy("row_key").agg(
        F.count("*").alias("n_rows"), F.bool_or("kept").alias("kept")
    )
    affected_keys = materialize(key_stats.filter("n_rows > 1 OR NOT kept"))
    candidates, unaffected = split_by_candidate_keys(
        _pack_with_row_key(docs), affected_keys
    )
    deduped = top_k_per_group(candidates, ["row_key"], [F.col("row").cast("string")])
    return unaffected.unionByName(
        deduped.join(affected_keys.filter("NOT kept"), "row_key", "left_anti")
    ).select("row.*")


def drop_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `row_key` is not in `keys`, preserving all columns."""
    keys_to_drop = materialize(keys.select("row_key").distinct())
    candidates, unaffected = split_by_candidate_keys(
        _pack_with_row_key(docs), keys_to_drop
    )
    return unaffected.unionByName(
        candidates.join(keys_to_drop, "row_key", "left_anti")
    ).select("row.*")


def _pack_with_row_key(docs: DataFrame) -> DataFrame:
    # Nest the input columns in a struct so their names cannot collide with the key column.
    return docs.select(row_key(), F.struct("*").alias("row"))
