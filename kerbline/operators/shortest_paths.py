"""Distributed shortest-path distances and strongly connected components for directed graphs of any size."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.kernels import spread_distances
from kerbline.operators.ordering import collect_partition_values, with_row_number
from kerbline.sources.files import Folder
from kerbline.sources.scratch import materialize, temporary_folder

log = logging.getLogger(__name__)

# Smaller blocks increase parallelism, but a path then crosses more blocks and needs more iterations.
# Block size is this factor times the square root of the edge count, so block size and block count both grow slowly.
BLOCK_SCALE = 40
MAX_BLOCK_EDGES = 1_000_000


def shortest_distances(
    edges: DataFrame, sources: DataFrame, targets: DataFrame, near: Sequence[str] = ()
) -> DataFrame:
    """Return the shortest distance in `metres` to every reachable `node` in `targets`, for each `search`.

    `edges` has columns (src, dst, length_m >= 0). `sources` (search, node, metres) gives the start nodes and initial
    distances for a small number of searches. A search with a negative id traverses the edges in reverse.

    Edges are sorted by `near` and partitioned into blocks that are searched in parallel. Each iteration fully
    searches every block with updated distances, and only distances at boundary nodes are exchanged. The iteration
    count therefore depends on the number of blocks along a path, not edges. The loop ends when no distance decreases.
    """
    spark = edges.sparkSession
    targets = targets.select("node")
    with temporary_folder(spark) as temp_dir:
        shortest_edges = edges.groupBy(*near, "src", "dst").agg(
            F.expr("min(length_m) AS length_m")
        )
        numbered_edges = with_row_number(
            shortest_edges, [*near, "src", "dst"], "edge_no", start=0
        )
        block_size = min(
            BLOCK_SCALE * (math.isqrt(numbered_edges.count()) + 1), MAX_BLOCK_EDGES
        )
        blocks = numbered_edges.selectExpr(
            "src", "dst", "length_m", f"edge_no div {block_size} AS block"
        )

        search_ids = F.explode(
            F.lit(collect_partition_values(sources, "search")).cast("array<int>")
        )
        tracked_nodes = _boundary_and_query_nodes(
            blocks, targets.union(sources.select("node"))
        ).withColumn("search", search_ids)
        distances = tracked_nodes.join(sources, ["search", "node"], "left").selectExpr(
            "block",
            "search",
            "node",
            "coalesce(metres, double('Infinity')) AS metres",
            "metres IS NOT NULL AS is_news",
        )
        for iteration in count():
            distances = materialize(distances, f"{temp_dir}/pass-{iteration}")
            if iteration:
                Folder(spark, temp_dir).discard(f"pass-{iteration - 1}")
            if not (
                active_blocks := collect_partition_values(
                    distances.filter("is_news"), "block"
                )
            ):
                break
            # An explicit partition count stops Spark from coalescing small blocks into one task.
            edge_groups, distance_groups = (
                df.filter(F.col("block").isin(active_blocks))
                .repartition(len(active_blocks), "block")
                .groupBy("block")
                for df in (blocks, distances)
            )
            relaxed = edge_groups.cogroup(distance_groups).applyInArrow(
                spread_distances, distances.drop("is_news").schema
            )
            distances = _propagate_block_distances(
                distances.drop("is_news").unionByName(relaxed)
            )
        log.info("Searched blocks of %d edges in %d passes", block_size, iteration)
        reachable = (
            distances.filter("metres < double('Infinity')")
            .select(*sources.columns)
            .union(sources)
        )
        target_distances = reachable.join(targets, "node", "left_semi")
        return materialize(
            target_distances.groupBy("search", "node").agg(
                F.expr("min(metres) AS metres")
            )
        )


def strong_components(edges: DataFrame) -> DataFrame:
    """Find the strongly connected components of materialized `edges` (src, dst).

    Each `node` is labelled with a representative node as its `component`. Omitted nodes are singleton components.

    Nodes are ranked in random order, and forward and backward searches find each node's minimum-rank ancestor and
    descendant. If these are the same node, it is the representative. The remaining nodes can only share a component
    with nodes that have the same pair, so all other edges are dropped before the next iteration.
    """
    resolved = [edges.selectExpr("src AS node", "dst AS component").limit(0)]
    while not edges.isEmpty():
        nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
        ranked_nodes = with_row_number(
            nodes, [F.xxhash64(F.lit(len(resolved)), "node"), "node"], "place"
        )
        sources = ranked_nodes.selectExpr(
            "explode(array(1, -1)) AS search", "node", "double(place) AS metres"
        )
        min_ranks = (
            shortest_distances(
                edges.withColumn("length_m", F.lit(0.0)), sources, ranked_nodes
            )
            .groupBy("node")
            .agg(
                F.expr("bigint(min(metres) FILTER (WHERE search = 1)) AS reached_by"),
                F.expr("bigint(min(metres) FILTER (WHERE search = -1)) AS reaches"),
            )
        )
        representatives = ranked_nodes.selectExpr(
            "place AS reaches", "node AS component"
        )
        resolved.append(
            min_ranks.filter("reached_by = reaches")
            .join(representatives, "reaches")
            .select("node", "component")
        )
        unresolved = min_ranks.filter("reached_by != reaches")
        remaining_edges = edges.join(
            unresolved.withColumnRenamed("node", "src"), "src"
        ).join(
            unresolved.withColumnRenamed("node", "dst"),
            ["dst", "reached_by", "reaches"],
            "left_semi",
        )
        edges = materialize(remaining_edges.select("src", "dst"))
    return reduce(DataFrame.union, resolved)


def _boundary_and_query_nodes(blocks: DataFrame, query_nodes: DataFrame) -> DataFrame:
    """Return (block, node) pairs for nodes that belong to multiple blocks or appear in `query_nodes`."""
    block_nodes = blocks.selectExpr(
        "block", "explode(array(src, dst)) AS node"
    ).distinct()
    # Query nodes get one extra occurrence, so they pass the same filter as boundary nodes.
    occurrences = block_nodes.unionByName(
        query_nodes.distinct(), allowMissingColumns=True
    )
    counted = occurrences.withColumn("n", F.expr("count(*) OVER (PARTITION BY node)"))
    return counted.filter("n > 1 AND block IS NOT NULL").drop("n")


def _propagate_block_distances(distances: DataFrame) -> DataFrame:
    """Propagate each node's minimum distance to all its blocks, setting `is_news` where it lowers the block's value."""
    block_min = (
        distances.repartition("node")
        .groupBy("search", "node", "block")
        .agg(F.expr("min(metres) AS own"))
    )
    global_min = block_min.withColumn(
        "metres", F.expr("min(own) OVER (PARTITION BY search, node)")
    )
    return global_min.selectExpr(
        "block", "search", "node", "metres", "metres < own AS is_news"
    )
