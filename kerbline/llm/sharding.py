"""Partition a corpus into shards of nearly equal byte size, keeping identical texts together.

Identical texts form a group, and groups are ordered by hash, which also randomises the corpus order. A binary
search finds the smallest capacity at which greedy packing fits the groups into the requested number of shards,
which minimises the largest shard for that ordering.

The groups and their byte offsets stay in Spark. A packing pass only needs the groups at its shard boundaries, so
the search estimates the ones it lacks, collects the groups around those estimates to the driver, and repeats until
no estimates are needed. Rows are only processed with DataFrame functions.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.literals import typed_literal
from kerbline.llm.corpus import text_or_empty
from kerbline.operators.ordering import with_row_number
from kerbline.sources.scratch import materialize

# Per-row overhead in bytes, in addition to the text.
ROW_OVERHEAD = 8

# Running totals are computed in parallel over 2**RANGE_BITS hash ranges.
RANGE_BITS = 14

# Fetch radius around an estimated boundary, in median group sizes. In hash order about every other group is at least
# that large, so each boundary collects at most about four times this many rows, regardless of corpus size.
REACH_GROUPS = 256


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Return each row's `doc_id`, `size`, `text_crc32`, 0-based `shard`, and gapless 0-based `slot` in that shard.

    `size` is the text's UTF-8 byte length plus `ROW_OVERHEAD`, with null texts treated as empty. A group or long
    text that exceeds the target shard size gets its own shard. No shard is empty unless there are fewer groups than
    shards. Within a group, slots are ordered by `doc_id`, nulls first, and duplicate rows get distinct slots. Other
    columns are ignored, and empty input produces empty output.
    """
    rows = materialize(
        _select_with_size_and_hash(
            docs, "doc_id", F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
        )
    )
    sharded = rows.withColumn(
        "shard", _shard_id(_find_shard_boundaries(rows, n_shards))
    )
    numbered = with_row_number(sharded, ["text_hash", "doc_id"], "position", start=0)
    first_positions = dict(numbered.groupBy("shard").agg(F.min("position")).collect())
    shard_offsets = typed_literal(
        [first_positions.get(shard, 0) for shard in range(n_shards)], "array<bigint>"
    )
    slot = F.col("position") - F.get(shard_offsets, "shard")
    return numbered.select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))


def write_shards(docs: DataFrame, n_shards: int, path: str) -> None:
    """Write all columns of `docs` to the new directory `path`, sharded as in `assign_shards`.

    Each shard is a `shard=N` partition of Parquet files, with rows in slot order when the files are read in name
    order. Any existing `shard` column in `docs` is replaced.
    """
    rows = _select_with_size_and_hash(docs.drop("shard"), F.struct("*").alias("row"))
    sharded = rows.withColumn(
        "shard", _shard_id(_find_shard_boundaries(rows, n_shards))
    )
    sorted_rows = sharded.orderBy("shard", "text_hash", "row.doc_id").select(
        "shard", "row.*"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def _select_with_size_and_hash(docs: DataFrame, *columns) -> DataFrame:
    size = F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD
    return docs.select(
        *columns, size.alias("size"), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def _shard_id(boundary_hashes: list[int]):
    return F.size(
        F.filter(
            typed_literal(boundary_hashes, "array<bigint>"),
            lambda bound: bound <= F.col("text_hash"),
        )
    )


def _find_shard_boundaries(rows: DataFrame, n_shards: int) -> list[int]:
    """Return the hash of the first group in each shard after shard 0."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    index = GroupOffsetIndex(
        materialize(rows.groupBy("text_hash").agg(F.sum("size").alias("size")))
    )
    while True:
        capacity = bisect_left(
            range(index.total + 1),
            True,
            key=lambda candidate: index.fits(candidate, n_shards),
        )
        # The capacity is proven minimal once it fits and capacity - 1 does not, without relying on estimates.
        index.guesses.clear()
        index.fits(capacity, n_shards)
        index.fits(max(capacity - 1, 0), n_shards)
        boundaries = index.even_cuts(capacity, n_shards)
        boundary_hashes = [
            index.group_at(offset)[2] for offset in boundaries if offset < index.total
        ]
        if not index.guesses:
            return boundary_hashes
        index.fetch_guessed()


class GroupOffsetIndex:
    """An index of groups by cumulative byte offset. Only a small subset is collected to the driver."""

    def __init__(self, groups: DataFrame):
        hash_range = (
            F.shiftright("text_hash", 64 - RANGE_BITS) + (1 << (RANGE_BITS - 1))
        ).cast("int")
        range_sizes = dict(groups.groupBy(hash_range).agg(F.sum("size")).collect())
        range_starts = [
            0,
            *accumulate(
                range_sizes.get(range_id, 0) for range_id in range(1 << RANGE_BITS)
            ),
        ]
        window = (
            Window.partitionBy(hash_range)
            .orderBy("text_hash")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        end = F.get(typed_literal(range_starts, "array<bigint>"), hash_range) + F.sum(
            "size"
        ).over(window)
        self.groups = materialize(groups.withColumn("end", end)).withColumn(
            "start", F.expr("end - size")
        )
        self.total = range_starts[-1]
        self.reach = REACH_GROUPS * (
            groups.agg(F.percentile_approx("size", 0.5, 100)).first()[0] or 0
        )
        self.fetched: list[tuple[int, int, int]] = []
        self.guesses: set[int] = set()

    def group_at(self, offset: int) -> tuple[int, int, int | None]:
        """Return (start, end, hash) of the group at `offset`. On a miss, record an estimate that one starts there."""
        index = bisect_right(self.fetched, offset, key=lambda group: group[0]) - 1
        if index >= 0 and offset < self.fetched[index][1]:
            return self.fetched[index]
        self.guesses.add(offset)
        return offset, offset + 1, None

    def fetch_guessed(self) -> None:
        is_near_estimate = F.exists(
            typed_literal(sorted(self.guesses), "array<bigint>"),
            lambda offset: (F.col("start") <= offset + self.reach)
            & (F.col("end") > offset - self.reach),
        )
        nearby_groups = (
            self.groups.filter(is_near_estimate)
            .select("start", "end", "text_hash")
            .collect()
        )
        self.fetched = sorted({*self.fetched, *map(tuple, nearby_groups)})

    def furthest_end(self, start: int, capacity: int) -> int:
        """Return the end offset of a shard filled greedily from `start`, always taking at least one group."""
        if start + capacity >= self.total:
            return self.total
        group_start, group_end, _ = self.group_at(start + capacity)
        return group_start if group_start > start else group_end

    def earliest_start(self, end: int, capacity: int) -> int:
        """Return the start offset of a shard filled backwards from `end`, mirroring `furthest_end`."""
        if end <= capacity:
            return 0
        group_start, group_end, _ = self.group_at(end - capacity - 1)
        return group_end if group_end < end else group_start

    def fits(self, capacity: int, n_shards: int) -> bool:
        """Return whether greedy packing fits all groups into `n_shards` shards."""
        offset = 0
        for _ in range(n_shards):
            offset = self.furthest_end(offset, capacity)
        return offset == self.total

    def even_cuts(self, capacity: int, n_shards: int) -> list[int]:
        """Return boundaries that respect `capacity` and spread the slack greedy packing leaves in the last shards."""
        earliest, latest = [self.total], [self.total]
        for _ in range(n_shards - 1):
            earliest.append(self.earliest_start(earliest[-1], capacity))
            latest.append(self.earliest_start(latest[-1], 0))
        boundaries, start = [], 0
        for remaining_shards in range(n_shards - 1, 0, -1):
            if start < self.total:
                target = start + (self.total - start) // (remaining_shards + 1)
                nearest = min(
                    self.group_at(target)[:2], key=lambda offset: abs(offset - target)
                )
                capped_end = min(
                    nearest,
                    self.furthest_end(start, capacity),
                    latest[remaining_shards],
                )
                start = max(
                    capped_end, earliest[remaining_shards], self.furthest_end(start, 0)
                )
            boundaries.append(start)
        return boundaries
