"""Byte-level BPE merging, using a bucket priority queue indexed by a hierarchical bitmap.

Within a pre-token, the lowest-ranked adjacent pair is merged repeatedly, leftmost first. The tokens of many
pre-tokens share one linked list, and pair positions are queued in one bucket per rank. A find-first-set on the
bitmap selects the next bucket; stale entries are skipped and the rest are merged as a batch.
The input is never rescanned, so a million-byte pre-token costs no more per byte than a single word.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

from kerbline.llm.tasks import find_run_starts


class RankQueue:
    """A bucket queue of positions by rank. Leaf bits mark non-empty buckets, and root bits mark non-empty leaves."""

    def __init__(self, n_ranks: int):
        self.buckets: list[list[np.ndarray] | None] = [None] * n_ranks
        self.leaves = [0] * ((n_ranks >> 8) + 1)
        self.root = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue each position by rank. Ranks beyond the last bucket mark unmergeable pairs and are skipped."""
        entries = np.sort((ranks << 32 | positions)[ranks < len(self.buckets)])
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        starts = find_run_starts(ranks).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(entries)]
        ):
            if self.buckets[rank] is None:
                self.buckets[rank] = []
                self.leaves[rank >> 8] |= 1 << (rank & 255)
                self.root |= 1 << (rank >> 8)
            self.buckets[rank].append(positions[start:end])

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop the lowest rank and its positions until the queue is empty. Pushing during iteration is safe."""
        while self.root:
            leaf = _lowest_set_bit(self.root)
            rank = (leaf << 8) + _lowest_set_bit(self.leaves[leaf])
            self.leaves[leaf] ^= 1 << (rank & 255)
            if not self.leaves[leaf]:
                self.root ^= 1 << leaf
            bucket, self.buckets[rank] = self.buckets[rank], None
            yield rank, np.concatenate(bucket)


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class BpeMerger:
    """Applies BPE merges using a lookup table from token pair to merged token. `none` is the sentinel for no token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = ranks
        self.none = max(ranks.values()) + 1
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        pairs = [
            (ranks[a] << 32 | ranks[b], rank)
            for a, b, rank in splits
            if a in ranks and b in ranks
        ]
        self.pairs, self.pair_ranks = np.array(
            sorted([*pairs, (2**63 - 1, self.none)])
        ).T.copy()

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = left << 32 | right
        indices = self.pairs.searchsorted(pairs)
        return np.where(
            self.pairs[indices] == pairs, self.pair_ranks[indices], self.none
        )

    def packed_ids(self, pre_tokens: Sequence[bytes]) -> pa.BinaryArray:
        """Return the token ids of each pre-token, packed as little-endian uint32."""
        lengths = np.array([len(pre_token) + 1 for pre_token in pre_tokens], np.int64)
        separators = np.cumsum(lengths) - 1
        tokens = self.byte_ids[np.frombuffer(b"\0".join([*pre_tokens, b""]), np.uint8)]
        # A pre-token found in the vocabulary becomes a single token, even if no merge sequence would produce it.
        exact_ids = np.array(
            [self.ranks.get(pre_token, self.none) for pre_token in pre_tokens], np.int64
        )
        tokens[np.repeat(exact_ids != self.none, lengths)] = tokens[separators] = (
            self.none
        )
        self._merge(tokens, separators)
        tokens[separators] = exact_ids
        is_token = tokens != self.none
        offsets = 4 * np.concatenate(
            [[0], np.cumsum(is_token)[separators]], dtype=np.int32
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(tokens[is_token].astype("<u4")),
        ]
        return pa.Array.from_buffers(pa.binary(), len(pre_tokens), buffers)

    def _merge(self, tokens: np.ndarray, separators: np.ndarray) -> None:
        """Merge `tokens` in place. A token and the pair it starts are both indexed by the token's first byte."""
        positions = np.arange(len(tokens))
        next_pos, prev_pos = positions + 1, positions - 1
        pair_rank = self.rank_of(tokens, np.roll(tokens, -1))
        queue = RankQueue(self.none)
        queue.push(pair_rank, positions)
        for rank, queued in queue.drain():
            pending = np.sort(queued[pair_rank[queued] == rank])
            if not len(pending):
                continue
            starts = _select_non_overlapping_pairs(pending, next_pos)
            removed, previous = next_pos[starts], prev_pos[starts]
            ends, prev_tokens = next_pos[removed], tokens[previous]
            adjacent = (ends[:-1] == starts[1:]).nonzero()[0]
            previous[adjacent + 1], prev_tokens[adjacent + 1] = starts[adjacent], rank
            left_ranks, right_ranks = self.rank_of(prev_tokens, rank), self.rank_of(
                rank, tokens[ends]
            )

            # If a merge creates a lower-ranked pair, that pair must go next, so defer the pre-token's later merges.
            if (preempts := np.minimum(left_ranks, right_ranks) < rank).any():
                prior_preemptions = np.cumsum(preempts) - preempts
                pre_token_idx = separators.searchsorted(starts)
                can_merge = (
                    prior_preemptions
                    == prior_preemptions[pre_token_idx.searchsorted(pre_token_idx)]
                )
                starts, removed, previous, ends, left_ranks, right_ranks = (
                    values[can_merge]
                    for values in (
                        starts,
                        removed,
                        previous,
                        ends,
                        left_ranks,
                        right_ranks,
                    )
                )
                queue.push(np.full(len(pending), rank), pending)

            tokens[starts], next_pos[starts], prev_pos[ends] = rank, ends, starts
            tokens[removed] = pair_rank[removed] = self.none
            pair_rank[starts] = right_ranks
            pair_rank[previous] = left_ranks
            queue.push(
                np.concatenate([left_ranks, right_ranks]),
                np.concatenate([previous, starts]),
            )


def _select_non_overlapping_pairs(
    starts: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Drop overlapping pairs. In a run of identical tokens, only every other pair can be merged."""
    overlaps = next_pos[starts[:-1]] == starts[1:]
    if not overlaps.any():
        return starts
    index = np.arange(len(starts))
    run_start = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, index))
    return starts[(index - run_start) % 2 == 0]
