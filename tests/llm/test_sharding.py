import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, groupby

import pyarrow.parquet as pq
import pytest

from kerbline.llm import queries, sharding
from kerbline.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_documents_df,
    read_stored_rows,
    with_clashing_columns,
)


def optimal_max_shard_size(sizes, n_shards):
    """Return the smallest possible maximum shard size over all contiguous splits of `sizes`."""
    prefix_sums = [0, *accumulate(sizes)]

    @cache
    def solve(start, n_remaining):
        if n_remaining == 1:
            return prefix_sums[-1] - prefix_sums[start]
        return min(
            max(prefix_sums[end] - prefix_sums[start], solve(end, n_remaining - 1))
            for end in range(start, len(prefix_sums))
        )

    return solve(0, n_shards)


def validate_shard_loads(assignments, rows):
    """Check the sharding invariants, then return the shard sizes and the ordered group sizes in bytes."""
    assignments = sorted(assignments.collect(), key=lambda row: (row.shard, row.slot))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = row_multiset(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded
    )
    assert (
        row_multiset((row.doc_id, row.size, row.text_crc32) for row in assignments)
        == expected
    )
    slots_by_shard = defaultdict(list)
    shards_by_checksum = defaultdict(set)
    loads = Counter()
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_checksum[row.text_crc32].add(row.shard)
        loads[row.shard] += row.size
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(len(shards) == 1 for shards in shards_by_checksum.values())
    assert list(loads) == list(range(len(loads)))
    return list(loads.values()), [
        sum(r.size for r in group)
        for _, group in groupby(assignments, lambda r: r.text_crc32)
    ]


@pytest.mark.parametrize("seed, n_shards, reach", [(1, 5, 256), (2, 7, 1), (3, 1, 256)])
def test_minimizes_max_shard_size(
    spark, many_partitions, monkeypatch, seed, n_shards, reach
):
    monkeypatch.setattr(sharding, "REACH_GROUPS", reach)
    rng = random.Random(seed)
    rows = [(n, "x" * int(rng.lognormvariate(4, 1.2))) for n in range(150)]
    loads, group_sizes = validate_shard_loads(
        assign_shards(make_documents_df(spark, rows), n_shards), rows
    )
    assert len(loads) == n_shards
    assert max(loads) == optimal_max_shard_size(group_sizes, n_shards)


def test_large_duplicate_group_gets_dedicated_shard(spark, many_partitions):
    rows = [(n, "the same" if n % 3 == 0 else f"{n:08d}") for n in range(900)]
    loads, _ = validate_shard_loads(
        assign_shards(make_documents_df(spark, rows), 8), rows
    )
    assert len(loads) == 8 and max(loads) == 300 * 16
    assert sorted(loads)[-2] <= 600 * 16 / 6


def test_spreads_spare_capacity_evenly_across_shards(spark):
    rows = [(n, f"{n:04d}") for n in range(49)]
    loads, _ = validate_shard_loads(
        assign_shards(make_documents_df(spark, rows), 24), rows
    )
    assert Counter(loads) == {24: 23, 36: 1}


def test_edge_case_rows_use_one_shard_per_group(spark):
    loads, group_sizes = validate_shard_loads(
        assign_shards(
            with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS)), 24
        ),
        EDGE_CASE_ROWS,
    )
    assert (
        len(loads)
        == len(group_sizes)
        == len({text or "" for _, text in EDGE_CASE_ROWS})
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_documents_df(spark, []), 4).collect() == []
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), 0)


def test_write_shards_orders_rows_by_slot(spark, many_partitions, tmp_path):
    docs = make_documents_df(spark, [(n, f"text {n % 40}") for n in range(100)])
    write_shards(docs, 3, str(tmp_path / "shards"))
    written_rows = [
        (doc_id, shard, slot)
        for shard in range(3)
        for slot, doc_id in enumerate(
            pq.read_table(tmp_path / f"shards/shard={shard}")["doc_id"].to_pylist()
        )
    ]
    assert row_multiset(written_rows) == row_multiset(
        assign_shards(docs, 3).select("doc_id", "shard", "slot")
    )


def test_write_shards_preserves_rows_and_columns(spark, tmp_path):
    docs = with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    write_shards(docs, 2, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert row_multiset(written_df.drop("shard")) == row_multiset(docs.drop("shard"))
    assert {row.shard for row in written_df.select("shard").collect()} == {0, 1}


def test_job_balances_24_shards_within_max_group_size(spark, sample_corpus):
    assignments_df = queries.balanced_shards(spark, sample_corpus)
    loads, group_sizes = validate_shard_loads(
        assignments_df, read_stored_rows(sample_corpus, "documents", "doc_id", "text")
    )
    assert len(loads) == 24 and all(
        abs(load - sum(loads) / 24) <= max(group_sizes) for load in loads
    )
    assert row_multiset(
        assignments_df.select("law", "grown_shard").distinct()
    ) == row_multiset([("bytes", None)])
