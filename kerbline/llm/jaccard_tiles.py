"""Compare two tiles of shingle sets: filter candidates by bitmap signature, then verify by exact intersection."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from kerbline.llm.shingles import JaccardThreshold, compute_shingle_set

SIGNATURE_BITS_PER_SHINGLE = 4


def compute_signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one bitmap per set as a row of 64-bit words. Each shingle sets the bit it hashes to."""
    n_bits = max(
        64, 1 << (SIGNATURE_BITS_PER_SHINGLE * max(map(len, sets)) - 1).bit_length()
    )
    bits = np.zeros((len(sets), n_bits), bool)
    for row, shingles in zip(bits, sets):
        row[shingles & np.uint64(n_bits - 1)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def compute_overlap_bounds(
    signature: np.ndarray,
    size: int,
    other_signatures: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on a set's overlap with each other set. Every differing bit implies an unshared shingle."""
    hamming_distances = np.bitwise_count(other_signatures ^ signature).sum(
        axis=1, dtype=np.int64
    )
    return np.minimum(
        (size + other_sizes - hamming_distances) // 2, np.minimum(size, other_sizes)
    )


def compute_intersection_sizes(
    shingles: np.ndarray, other_sets: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the intersection size of the sorted array `shingles` with each of `other_sets`. None may be empty."""
    other_shingles = np.concatenate(other_sets)
    is_shared = (
        shingles.take(np.searchsorted(shingles, other_shingles), mode="clip")
        == other_shingles
    )
    return np.add.reduceat(
        is_shared, np.cumsum([0, *map(len, other_sets[:-1])]), dtype=np.int64
    )


def links(
    sets: Sequence[np.ndarray],
    tiles: np.ndarray,
    is_home_band: np.ndarray,
    same_tile: bool,
    threshold: JaccardThreshold,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (index, indices of later matching sets) for sets in their home band. `sets` must be sorted by size."""
    sizes = np.array([len(shingles) for shingles in sets])
    signatures = compute_signatures(sets)
    for index in is_home_band[:-1].nonzero()[0].tolist():
        size = sizes[index]
        candidates = np.arange(
            index + 1,
            np.searchsorted(sizes, size * threshold.whole // threshold.shared, "right"),
        )
        if not same_tile:
            candidates = candidates[tiles[candidates] != tiles[index]]
        bounds = compute_overlap_bounds(
            signatures[index], size, signatures[candidates], sizes[candidates]
        )
        candidates = candidates[threshold.is_met(bounds, size + sizes[candidates])]
        if len(candidates):
            overlaps = compute_intersection_sizes(
                sets[index], [sets[candidate] for candidate in candidates.tolist()]
            )
            yield index, candidates[
                threshold.is_met(overlaps, size + sizes[candidates])
            ]


def compare_tiles(
    members: pa.Table, n_words: int, threshold: JaccardThreshold
) -> pa.Table:
    """Find links between two tiles, or within one, and return one row per linked set rather than per pair.

    `root` is the representative of the set's local component, and `n_links` counts the documents linked to the set.
    """
    members = members.sort_by("n_shingles")
    sets = [compute_shingle_set(text, n_words) for text in members["text"].to_pylist()]
    set_ids, doc_counts, tiles, is_home_band = (
        members[name].to_numpy() for name in ("set_id", "copies", "tile", "at_home")
    )
    same_tile = members["low_tile"][0] == members["high_tile"][0]
    roots = np.arange(len(sets))
    n_links = np.zeros(len(sets), np.int64)
    for index, matches in links(sets, tiles, is_home_band, same_tile, threshold):
        n_links[index] += doc_counts[matches].sum()
        n_links[matches] += doc_counts[index]
        merge_mask = np.zeros(len(sets), bool)
        merge_mask[roots[matches]] = True
        roots[merge_mask[roots]] = roots[index]
    has_links = n_links > 0
    return pa.table(
        {
            "set_id": set_ids[has_links],
            "root": set_ids[roots[has_links]],
            "n_links": n_links[has_links],
        }
    )
