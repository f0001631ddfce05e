"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, so exact duplicates add no further work.
2. Assign sets to size bands. Each pair is handled in the home band of its smaller set.
3. Split each band into blocks. Matches never cross blocks, because matching sets share one of their rarest part
   keys (see `JaccardThreshold.part_keys`). Most blocks are singletons and need no comparison.
4. Split each block into tiles of bounded size and compare each tile pair independently. Popcounts of hashed
   bitmap signatures give an upper bound on the overlap, and sorted arrays are intersected only if that bound
   meets the threshold. Each task emits link counts and a spanning forest rather than individual pairs.
5. Merge the spanning forests into connected components.

No step introduces false negatives. Shingles are compared as 64-bit hashes; for two million-word texts, the
probability that a collision inflates their overlap by one is below one in ten million. Counting all links in a
group of near duplicates is quadratic in the group size, but the work is distributed evenly across the cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from kerbline.llm.corpus import (
    select_kept_rows,
    row_key,
    split_by_candidate_keys,
    text_or_empty,
)
from kerbline.llm.jaccard_tiles import compare_tiles
from kerbline.llm.shingles import JaccardThreshold, compute_shingle_set
from kerbline.llm.tasks import SLICE_BYTES, Batches, slice_batches
from kerbline.operators.components import connected_components, with_component
from kerbline.operators.skew import join_lookup
from kerbline.sources.scratch import materialize, temporary_folder

# Target tile size in shingles or sets, whichever limit is reached first.
TILE_SHINGLES = 1 << 19
TILE_SETS = 1024

# A key is hot if it occurs in at least this many documents of one input slice. The hottest keys are broadcast to
# avoid shuffling all their documents to a single task. This affects which keys are pruned, but never the result.
FREQUENT_KEY_THRESHOLD = 4
MAX_CROWDED_KEYS = 200_000

_PROFILE_SCHEMA = (
    "row_key string, n_shingles long, digest binary, band int, at_home boolean, spare long, keys array<long>,"
    " crowded array<long>"
)


def find_near_duplicates(
    docs: DataFrame,
    n_words: int = 5,
    similarity: float = 0.8,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns `doc_id`, `n_shingles`, `component_id`, `n_links`, `kept` and `row_key` for each input row.

    Two rows are linked if the Jaccard similarity of their shingle sets (see `compute_shingle_set`) is at least
    `similarity`. `n_links` is the number of other rows linked to a row. `component_id` is the smallest id in the
    component, with nulls ordered last, and the row with that id is marked `kept`.

    Null, empty and blank texts have no shingles or links and are always kept. Long texts are not truncated.
    Duplicate rows link to each other and get the same result. Other columns are ignored, and empty input
    produces empty output.
    """
    if n_words < 1:
        raise ValueError("a shingle needs at least one word")
    threshold = JaccardThreshold.of(similarity)
    texts = docs.select(
        "doc_id", row_key(), text_or_empty().cast("binary").alias("text")
    )

    def profile_batches(batches: Batches) -> Batches:
        return (
            _profile_batch(batch, n_words, threshold)
            for batch in slice_batches(batches, "text", 4 * SLICE_BYTES)
        )

    def compare_tile_pair(members: pa.Table) -> pa.Table:
        return compare_tiles(members, n_words, threshold)

    with temporary_folder(docs.sparkSession) as temp_dir:
        schema = f"doc_id {dict(texts.dtypes)['doc_id']}, {_PROFILE_SCHEMA}"
        profiles = materialize(texts.mapInArrow(profile_batches, schema), temp_dir)
        doc_bands = materialize(
            profiles.select(
                "doc_id", "row_key", "n_shingles", "digest", "band", "at_home"
            )
        )
        blocking_edges = materialize(_build_blocking_edges(profiles))

    sets = materialize(_deduplicate_sets(doc_bands))
    tile_pairs = _group_by_tile_pair(
        sets, connected_components(blocking_edges), texts, tile_sets
    )
    tile_results = materialize(
        tile_pairs.applyInArrow(
            compare_tile_pair, "set_id long, root long, n_links long"
        )
    )
    return _assign_components(doc_bands.filter("at_home"), sets, tile_results)


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one row, with all columns, per component from `find_near_duplicates`. Identical rows are kept once."""
    return select_kept_rows(docs, find_near_duplicates(docs, n_words, similarity))


def _profile_batch(
    batch: pa.RecordBatch, n_words: int, threshold: JaccardThreshold
) -> pa.RecordBatch:
    """Return one row per document and candidate band. The first row lists the batch's hot keys in `crowded`."""
    records = []
    for row_index, text in enumerate(batch["text"].to_pylist()):
        shingles = compute_shingle_set(text, n_words)
        if len(shingles):
            bands = threshold.bands(len(shingles))
            digest = xxh3_128_digest(shingles)
            for band in bands:
                keys, prune_budget = threshold.part_keys(shingles, band)
                records.append(
                    (
                        row_index,
                        len(shingles),
                        digest,
                        band,
                        band == bands[-1],
                        keys,
                        prune_budget,
                    )
                )
        else:
            records.append((row_index, 0, None, 0, True, np.empty(0, np.int64), 0))
    row_indices, sizes, digests, bands, is_home_band, keys, prune_budget = zip(*records)
    all_keys = np.concatenate(keys)
    unique_keys, key_counts = np.unique(all_keys, return_counts=True)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(list(row_indices)),
            "row_key": batch["row_key"].take(list(row_indices)),
            "n_shingles": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "band": pa.array(bands, pa.int32()),
            "at_home": pa.array(is_home_band, pa.bool_()),
            "spare": pa.array(prune_budget, pa.int64()),
            "keys": pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, keys)], dtype=np.int32), all_keys
            ),
            "crowded": pa.array(
                [
                    unique_keys.repeat(key_counts // FREQUENT_KEY_THRESHOLD),
                    *[None] * (len(row_indices) - 1),
                ],
                pa.list_(pa.int64()),
            ),
        }
    )


def _vertex_id():
    """Hash (digest, band) to a vertex id. A collision disables key pruning for both sets and merges their blocks."""
    return F.xxhash64("digest", "band")


def _build_blocking_edges(profiles: DataFrame) -> DataFrame:
    """Build edges (a, b) connecting each vertex to one hub for every shared key that cannot be pruned."""
    key_counts = (
        profiles.select(F.explode("crowded").alias("key"))
        .groupBy("key")
        .agg(F.count("*").alias("crowd"))
    )
    hot_keys = F.broadcast(
        materialize(key_counts.orderBy(F.desc("crowd"), "key").limit(MAX_CROWDED_KEYS))
    )
    vertices = profiles.filter("n_shingles > 0").withColumn("vertex", _vertex_id())
    vertex_keys = vertices.select("vertex", F.explode("keys").alias("key"))

    # Keys are ordered by (is_crowded, holders, hub). Keys unique to one vertex sort first and produce no edges.
    key_window = Window.partitionBy("key")
    rare_rows = vertex_keys.join(hot_keys, "key", "left_anti").select(
        "vertex",
        F.lit(False).alias("is_crowded"),
        F.count("*").over(key_window).alias("holders"),
        F.min("vertex").over(key_window).alias("hub"),
        F.max("vertex").over(key_window).alias("last"),
    )
    hot_rows = vertex_keys.join(hot_keys, "key").selectExpr(
        "vertex", "true AS is_crowded", "crowd AS holders", "key AS hub"
    )
    shared_keys = rare_rows.filter("hub != last").drop("last").unionByName(hot_rows)
    key_groups = shared_keys.groupBy("vertex", "is_crowded", "holders", "hub").agg(
        F.count("*").alias("n_keys")
    )

    # Each duplicate of a set contributes its own keys, so the pruning budget is summed over duplicates too.
    no_collision = F.min(F.hash("digest", "band")) == F.max(F.hash("digest", "band"))
    budgets = vertices.groupBy("vertex").agg(
        F.when(no_collision, F.sum("spare")).otherwise(0).alias("spare")
    )
    frequency_window = Window.partitionBy("vertex").orderBy(
        F.desc("is_crowded"), F.desc("holders"), F.desc("hub")
    )
    running_counts = key_groups.join(budgets, "vertex").withColumn(
        "so_far", F.sum("n_keys").over(frequency_window)
    )
    return (
        running_counts.filter("so_far > spare AND vertex != hub")
        .selectExpr("hub AS a", "vertex AS b")
        .distinct()
    )


def _deduplicate_sets(doc_bands: DataFrame) -> DataFrame:
    """Return each distinct shingle set with its `set_id`, `bands`, row count (`copies`) and `first` row."""
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    sets = (
        doc_bands.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.count_if("at_home").alias("copies"),
            F.min(sort_key).alias("first"),
            F.sequence(F.min("band"), F.max("band")).alias("bands"),
        )
    )
    return sets.withColumn("set_id", F.monotonically_increasing_id())


def _group_by_tile_pair(
    sets: DataFrame, blocks: DataFrame, texts: DataFrame, tile_sets: int
):
    """Join the sets in non-singleton blocks to their texts and group them by block and tile pair."""
    set_bands = sets.select("*", F.explode("bands").alias("band")).withColumn(
        "node", _vertex_id()
    )
    members = materialize(
        set_bands.join(blocks, "node").select(
            "set_id",
            "n_shingles",
            "copies",
            "first.row_key",
            "component",
            "band",
            (F.col("band") == F.array_max("bands")).alias("at_home"),
        )
    )
    tiles_needed = F.greatest(
        F.sum("n_shingles") / TILE_SHINGLES, F.count("*") / tile_sets
    )
    block_sizes = members.groupBy("component", "band").agg(
        F.count("*").alias("n_sets"),
        F.least(F.ceil(tiles_needed), F.count("*")).alias("n_tiles"),
    )
    tiled = join_lookup(
        members,
        materialize(block_sizes.filter("n_sets > 1")),
        ["component", "band"],
        "n_sets",
    )
    tiled = materialize(
        tiled.withColumn("tile", F.pmod(F.xxhash64("row_key"), "n_tiles"))
    )

    candidate_texts, _ = split_by_candidate_keys(texts.select("row_key", "text"), tiled)
    with_texts = tiled.join(candidate_texts.dropDuplicates(["row_key"]), "row_key")
    paired = with_texts.withColumn(
        "other", F.explode(F.expr("sequence(0, n_tiles - 1)"))
    )
    paired = paired.withColumns(
        {"low_tile": F.least("tile", "other"), "high_tile": F.greatest("tile", "other")}
    )
    group_cols = ("component", "band", "low_tile", "high_tile")
    return paired.select(
        *group_cols, "set_id", "n_shingles", "copies", "tile", "at_home", "text"
    ).groupBy(*group_cols)


def _assign_components(
    docs: DataFrame, sets: DataFrame, tile_results: DataFrame
) -> DataFrame:
    """Merge the tiles' spanning forests into components and join each set's result back to its documents."""
    edges = tile_results.filter("set_id != root").selectExpr("root AS a", "set_id AS b")
    link_counts = tile_results.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    members = materialize(
        with_component(sets.drop("bands"), "set_id", edges).join(
            link_counts, "set_id", "left"
        )
    )
    representatives = materialize(
        members.groupBy("component").agg(
            F.min("first").alias("leader"), F.count("*").alias("n_sets")
        )
    )
    results = join_lookup(members, representatives, ["component"], "n_sets").selectExpr(
        "digest", "copies", "leader", "coalesce(n_links, 0) + copies - 1 AS n_links"
    )
    non_empty_docs = join_lookup(
        docs.filter("n_shingles > 0"), materialize(results), ["digest"], "copies"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "n_links",
        "row_key = leader.row_key AS kept",
        "row_key",
    )
    empty_docs = docs.filter("n_shingles = 0").selectExpr(
        "doc_id",
        "n_shingles",
        "doc_id AS component_id",
        "0L AS n_links",
        "true AS kept",
        "row_key",
    )
    return non_empty_docs.unionByName(empty_docs)
