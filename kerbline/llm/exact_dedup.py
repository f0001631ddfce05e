"""Exact deduplication using Grace hash partitioning.

Records are spilled to the cluster's shared directory and hash-partitioned. Buckets that fit in memory are
deduplicated with an open-addressing hash table that compares full content, so hash collisions cannot affect results.
Oversized buckets are split, each split is deduplicated locally, and the remaining entries are spilled again
and repartitioned with a different hash until every bucket fits.

Hash partitioning alone cannot break up a very large duplicate group, but partial aggregation reduces it to one
entry per split at each level. Each row's final group is then resolved by following its entry through the levels.
No entry is the merge target of more than one bucket's worth of entries, so these joins have no skewed keys.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from kerbline.llm.corpus import select_kept_rows, row_key, text_or_empty
from kerbline.llm.tasks import Batches, slice_batches, find_run_starts
from kerbline.sources.scratch import materialize, temporary_folder

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Content capacity of one hash table. Buckets target half this size so that random variation rarely overflows them.
BUCKET_BYTES = 16 << 20
ENTRY_OVERHEAD = 128

# A bucket can always hold this many entries, regardless of their size, so that splitting makes progress.
MIN_BUCKET_ENTRIES = 16

# Broadcast the list of overflowing buckets up to this many rows; above that, use a regular join.
MAX_BROADCAST_BUCKETS = 1_000_000

# An entry represents `group_size` duplicate rows and carries the entry id, `doc_id` and length of the canonical one.
ENTRY_COLUMNS = ("entry", "doc_id", "n_chars", "group_size", "content")


def find_exact_duplicates(
    docs: DataFrame,
    ignored_chars: bytes = WHITE_SPACE,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `row_key` for every row.

    Texts are duplicates if they match after removing the ASCII `ignored_chars`; `text_sha256` is the digest of that
    normalised text. Each group keeps the row with the most code points, breaking ties by smallest id, nulls last.
    Null, empty and blank texts form one group, and long texts are compared in full. Identical rows are each counted,
    and at most one is `kept`. Other columns are ignored, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.monotonically_increasing_id().alias("entry"),
        "doc_id",
        F.length(text_or_empty()).alias("n_chars"),
        F.lit(1).cast("long").alias("group_size"),
        text_or_empty().cast("binary").alias("content"),
        row_key(),
    )
    id_type = dict(rows.dtypes)["doc_id"]
    merged_schema = f"entry long, doc_id {id_type}, n_chars int, group_size long, content binary, merged_into long"

    def deduplicate_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "content", bucket_bytes // 2):
            contents = [
                content.translate(None, ignored_chars)
                for content in batch["content"].to_pylist()
            ]
            yield pa.record_batch(
                merge_entries(batch, contents) | {"row_key": batch["row_key"]}
            )

    with temporary_folder(spark) as spill_dir:

        def spill(entries: DataFrame, level: int) -> DataFrame:
            weight = F.least(
                F.length("content") + ENTRY_OVERHEAD,
                F.lit(bucket_bytes // MIN_BUCKET_ENTRIES),
            )
            hashed = entries.withColumns(
                {"hash": F.xxhash64(F.lit(level), "content"), "weight": weight}
            )
            return materialize(hashed, f"{spill_dir}/level-{level}")

        initial_entries = spill(
            rows.mapInArrow(deduplicate_batches, f"{merged_schema}, row_key string"), 0
        )
        levels, pending = [], initial_entries.filter("entry = merged_into")
        for level in count(1):
            buckets, n_overflowing = _partition(pending, bucket_bytes, level)
            merged = buckets.applyInArrow(
                _merge_bucket, f"{merged_schema}, text_sha256 string"
            )
            levels.append(spill(merged, level))
            if not n_overflowing:
                return materialize(_follow_merges(initial_entries, levels))
            pending = levels[-1].filter("entry = merged_into AND text_sha256 IS NULL")


def drop_exact_duplicates(
    docs: DataFrame, ignored_chars: bytes = WHITE_SPACE
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, preserving all columns."""
    return select_kept_rows(docs, find_exact_duplicates(docs, ignored_chars))


def find_first_occurrences(
    contents: Sequence[bytes], hash_of: Callable[[bytes], int] = xxh3_64_intdigest
) -> list[int]:
    """Return the index of each value's first occurrence, using an open-addressing hash table with linear probing."""
    mask = (2 << len(contents).bit_length()) - 1
    table: list[int | None] = [None] * (mask + 1)
    first_indices = []
    for index, content in enumerate(contents):
        slot = hash_of(content) & mask
        while (stored_index := table[slot]) is not None and contents[
            stored_index
        ] != content:
            slot = (slot + 1) & mask
        if stored_index is None:
            table[slot] = stored_index = index
        first_indices.append(stored_index)
    return first_indices


def merge_entries(
    entries: pa.Table | pa.RecordBatch, contents: Sequence[bytes]
) -> dict:
    """Return the entry columns plus `merged_into`, each group's canonical entry. Other entries get null content."""
    groups = np.array(find_first_occurrences(contents), np.int64)
    ranking_table = pa.table(
        {
            "group": groups,
            **{name: entries[name] for name in ("n_chars", "doc_id", "entry")},
        }
    )
    sort_keys = [
        ("group", "ascending"),
        ("n_chars", "descending"),
        ("doc_id", "ascending"),
        ("entry", "ascending"),
    ]
    sorted_indices = (
        pc.sort_indices(ranking_table, sort_keys).to_numpy().astype(np.int64)
    )
    canonical_indices = sorted_indices[find_run_starts(groups[sorted_indices])]
    canonical_by_group = np.zeros_like(groups)
    group_sizes = np.zeros_like(groups)
    canonical_by_group[groups[canonical_indices]] = canonical_indices
    np.add.at(group_sizes, groups, entries["group_size"].to_numpy())
    is_canonical = canonical_by_group[groups] == np.arange(len(groups))
    return {
        **{name: entries[name] for name in ("entry", "doc_id", "n_chars")},
        "group_size": group_sizes[groups],
        "content": pa.array(contents, pa.binary(), mask=~is_canonical),
        "merged_into": entries["entry"].take(canonical_by_group[groups]),
    }


def _merge_bucket(entries: pa.Table) -> pa.Table:
    """Merge duplicates in a bucket or split. Groups in an unsplit bucket are final, so a digest replaces their content."""
    contents = entries["content"].to_pylist()
    merged = merge_entries(entries, contents) | {
        "text_sha256": pa.nulls(len(contents), pa.string())
    }
    if entries["pieces"][0].as_py() == 1:
        merged["content"] = pa.nulls(len(contents), pa.binary())
        merged["text_sha256"] = pa.array(
            [hashlib.sha256(content).hexdigest() for content in contents]
        )
    return pa.table(merged)


def _partition(entries: DataFrame, bucket_bytes: int, level: int):
    """Hash-partition entries, splitting oversized buckets. Return the grouped data and the number of buckets split."""
    target_bytes = bucket_bytes // 2
    n_buckets = (entries.agg(F.sum("weight")).first()[0] or 0) // target_bytes + 1
    entries = entries.withColumn("bucket", F.pmod("hash", F.lit(n_buckets)))
    bucket_sizes = (
        entries.groupBy("bucket")
        .agg(F.sum("weight").alias("load"))
        .filter(F.col("load") > bucket_bytes)
    )
    overflowing = materialize(
        bucket_sizes.select(
            "bucket", F.ceil(F.col("load") / target_bytes).alias("pieces")
        )
    )
    n_overflowing = overflowing.count()
    if n_overflowing <= MAX_BROADCAST_BUCKETS:
        overflowing = F.broadcast(overflowing)
    with_split_counts = entries.join(overflowing, "bucket", "left").fillna(
        {"pieces": 1}
    )
    salt = F.pmod(F.xxhash64(F.lit(level), "entry"), "pieces").alias("piece")
    return (
        with_split_counts.select("bucket", salt, "pieces", *ENTRY_COLUMNS).groupBy(
            "bucket", "piece"
        ),
        n_overflowing,
    )


def _follow_merges(rows: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Propagate each final group's attributes back through the merge levels to its input rows."""
    group_columns = ("kept_entry", "keep_id", "group_size", "text_sha256")
    resolved = None
    for level in reversed(levels):
        groups = level.filter(
            "entry = merged_into AND text_sha256 IS NOT NULL"
        ).selectExpr(
            "merged_into",
            "entry AS kept_entry",
            "doc_id AS keep_id",
            "group_size",
            "text_sha256",
        )
        if resolved is not None:
            groups = groups.unionByName(resolved)
        entry_groups = level.select("entry", "merged_into").join(groups, "merged_into")
        resolved = entry_groups.selectExpr("entry AS merged_into", *group_columns)
    members = rows.select("entry", "merged_into", "doc_id", "row_key").join(
        resolved, "merged_into"
    )
    return members.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "entry = kept_entry AS kept",
        "text_sha256",
        "row_key",
    )
