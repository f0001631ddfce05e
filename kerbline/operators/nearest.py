"""Exact nearest-neighbour join from points to road nodes, with no distance limit.

Both sides are indexed in a hierarchy of square tiles, each with a bounding circle. Starting from a few
coarse tiles, each point tile keeps only the node tiles that could contain the nearest node to one of its
points, and both sides are then subdivided. Only a few candidates per tile remain at each level, in both
dense and sparse areas, so the cost scales with points + nodes rather than points * nodes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.geo import (
    EARTH_RADIUS_M,
    METRES_PER_DEGREE,
    Z_ORDER_BITS,
    haversine_m,
    haversine_sql,
    z_order,
)
from kerbline.functions.literals import typed_literal, create_literal_df
from kerbline.operators.skew import join_lookup
from kerbline.session import run_concurrently
from kerbline.sources.scratch import materialize

# A level is the number of bits dropped from the z-order key. Each step splits a tile into 4 x 4 subtiles.
LEVEL_STEP = 4

# The search starts at the finest level with at most this many node tiles. Those tiles are replicated to every task.
MAX_START_TILES = 256

# The search stops at the first level where no tile contains more than this many nodes.
MAX_LEAF_NODES = 64

# Maximum number of query points (probes) to inline as a literal in the node scan.
MAX_PROBES = 100

# Tolerance for floating-point error when pruning candidates.
_TOLERANCE_M = 1e-3


def with_nearest_node(
    points: DataFrame, lat_col: str, lon_col: str, nodes: DataFrame
) -> DataFrame:
    """Add each point's nearest `node_id` and its unrounded `distance_m`; both are null if there are no nodes.

    Ties are broken by the lowest node id. Every point must have coordinates.
    """
    indexed_points, (indexed_nodes, levels) = run_concurrently(
        points.sparkSession,
        [
            lambda: materialize(points.withColumn("z", z_order(lat_col, lon_col))),
            lambda: _index_nodes(nodes),
        ],
    )
    if not levels:
        return indexed_points.drop("z").selectExpr(
            "*", "bigint(NULL) AS node_id", "double(NULL) AS distance_m"
        )

    point_level = max(levels[-1] - LEVEL_STEP, 0)
    positions = indexed_points.selectExpr("z", f"{lat_col} AS lat", f"{lon_col} AS lon")
    candidates = materialize(
        _find_candidate_nodes(positions, indexed_nodes, levels, point_level)
    )
    joined = join_lookup(
        indexed_points.withColumn("tile", F.shiftright("z", point_level)),
        candidates,
        ["tile"],
        "n_points",
    )
    distance_sql = haversine_sql(lat_col, lon_col, "node.node_lat", "node.node_lon")
    nearest = F.expr(
        f"array_min(transform(shortlist, node -> struct({distance_sql} AS distance_m, node.node_id)))"
    )
    return joined.withColumn("nearest", nearest).select(
        *points.columns, "nearest.node_id", "nearest.distance_m"
    )


def find_nearest_node_ids(
    query_points: Sequence[tuple[float, float]], nodes: DataFrame
) -> list[int | None]:
    """Return the nearest `node_id` for each (lat, lon) query point, using the same rules as `with_nearest_node`.

    For up to `MAX_PROBES` points, scanning the nodes twice is cheaper than tiling them. The first scan finds the
    minimum chord distance on the unit sphere. The second computes haversine distances for the nodes at that minimum.
    """
    if len(query_points) > MAX_PROBES:
        rows = (
            {"probe": i, "y": lat, "x": lon}
            for i, (lat, lon) in enumerate(query_points)
        )
        points = create_literal_df(
            nodes.sparkSession, rows, "probe int, y double, x double"
        )
        return [
            point.node_id
            for point in with_nearest_node(points, "y", "x", nodes)
            .orderBy("probe")
            .collect()
        ]

    rows = [
        {"probe": i, "at": point, "towards": _to_unit_vector(*point)}
        for i, point in enumerate(query_points)
    ]
    chords = (
        nodes.selectExpr(
            "*",
            "cos(radians(lat)) * cos(radians(lon)) AS x",
            "cos(radians(lat)) * sin(radians(lon)) AS y",
            "sin(radians(lat)) AS z",
        )
        .select(
            "*",
            F.inline(
                typed_literal(
                    rows,
                    "array<struct<probe:int,at:array<double>,towards:array<double>>>",
                )
            ),
        )
        .withColumn(
            "chord",
            F.expr(
                "sqrt(pow(x - towards[0], 2) + pow(y - towards[1], 2) + pow(z - towards[2], 2))"
            ),
        )
        .filter("NOT isnan(x)")
    )
    search_radii = chords.groupBy("probe").agg(
        F.expr(f"min(chord) + {_TOLERANCE_M / EARTH_RADIUS_M}D AS reach")
    )
    distance_sql = haversine_sql("at[0]", "at[1]", "lat", "lon")
    nearest = (
        chords.join(F.broadcast(search_radii), "probe")
        .filter("chord <= reach")
        .groupBy("probe")
        .agg(F.expr(f"min_by(node_id, struct({distance_sql}, node_id))"))
    )
    node_id_by_index = dict(nearest.collect())
    return [node_id_by_index.get(i) for i in range(len(query_points))]


def _to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
    lat, lon = math.radians(lat), math.radians(lon)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def _index_nodes(nodes: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return the nodes deduplicated by position, and the levels to search from coarse to fine."""
    indexed_nodes = materialize(
        nodes.groupBy("lat", "lon")
        .agg(F.expr("min(node_id) AS node_id"), z_order("lat", "lon").alias("z"))
        .filter("z IS NOT NULL")
    )
    level_stats = (
        _explode_levels(indexed_nodes.select("z"), range(0, Z_ORDER_BITS, LEVEL_STEP))
        .groupBy("level", "tile")
        .count()
        .groupBy("level")
        .agg(F.expr("count(*) AS n_tiles"), F.expr("max(count) AS most_nodes"))
        .collect()
    )
    if not level_stats:
        return indexed_nodes, []
    start_level = min(
        row.level for row in level_stats if row.n_tiles <= MAX_START_TILES
    )
    leaf_level = max(
        (row.level for row in level_stats if row.most_nodes <= MAX_LEAF_NODES),
        default=0,
    )
    return indexed_nodes, list(
        range(max(start_level, leaf_level), leaf_level - 1, -LEVEL_STEP)
    )


def _find_candidate_nodes(
    points: DataFrame, nodes: DataFrame, levels: Sequence[int], point_level: int
) -> DataFrame:
    """Return the nearest-node candidates (`shortlist`) for each point `tile` at `point_level`."""
    point_tiles, node_tiles = run_concurrently(
        points.sparkSession,
        [
            lambda: _build_tiles(points, {*levels, point_level}),
            lambda: _build_tiles(nodes, set(levels)),
        ],
    )

    def get_point_tiles(level: int, parent_level: int) -> DataFrame:
        parent_sql = f"shiftright(tile, {parent_level - level}) AS parent"
        return point_tiles.filter(f"level = {level}").selectExpr(
            parent_sql, "tile", "lat", "lon", "radius", "n"
        )

    def get_node_tiles(level: int, parent_level: int) -> DataFrame:
        parent_sql = f"shiftright(tile, {parent_level - level}) AS node_parent"
        prefixed_cols = (
            f"{name} AS node_{name}" for name in ("tile", "lat", "lon", "radius")
        )
        return node_tiles.filter(f"level = {level}").selectExpr(
            parent_sql, *prefixed_cols
        )

    def refine_pairs(
        pairs: DataFrame, finer_points: DataFrame, finer_nodes: DataFrame
    ) -> DataFrame:
        parents = pairs.selectExpr("tile AS parent", "node_tile AS node_parent")
        return _prune_tile_pairs(
            parents.join(finer_nodes, "node_parent").join(finer_points, "parent")
        )

    start_tiles = (
        get_node_tiles(levels[0], levels[0]).agg(F.collect_list(F.struct("*"))).scalar()
    )
    pairs = _prune_tile_pairs(
        get_point_tiles(levels[0], levels[0])
        .withColumn("start", start_tiles)
        .select("*", F.inline("start"))
    )
    for coarse, fine in pairwise(levels):
        pairs = refine_pairs(
            pairs, get_point_tiles(fine, coarse), get_node_tiles(fine, coarse)
        )
    leaf_nodes = nodes.selectExpr(
        f"shiftright(z, {levels[-1]}) AS node_parent",
        "node_id",
        "lat AS node_lat",
        "lon AS node_lon",
        "0D AS node_radius",
    )
    pairs = refine_pairs(pairs, get_point_tiles(point_level, levels[-1]), leaf_nodes)
    return pairs.groupBy("tile").agg(
        F.expr("max(n) AS n_points"),
        F.expr("collect_list(struct(node_id, node_lat, node_lon)) AS shortlist"),
    )


def _prune_tile_pairs(pairs: DataFrame) -> DataFrame:
    """For each point tile, drop node tiles whose distance lower bound exceeds the smallest upper bound."""
    pair_distances = pairs.withColumn(
        "centres_m", haversine_m("lat", "lon", "node_lat", "node_lon")
    )
    upper_bound = F.expr("min(centres_m + node_radius)").over(
        Window.partitionBy("tile")
    )
    return pair_distances.withColumn("assured_m", upper_bound).filter(
        f"centres_m - node_radius - radius <= assured_m + radius + {_TOLERANCE_M}D"
    )


def _build_tiles(positions: DataFrame, levels: set[int]) -> DataFrame:
    """Return the non-empty tiles at each level, with their position count `n` and bounding circle."""
    finest_tiles = positions.groupBy(F.shiftright("z", min(levels))).agg(
        *map(F.expr, ("min(z) AS z", "count(*) AS n")),
        *map(
            F.expr,
            (
                "min(lat) AS south",
                "max(lat) AS north",
                "min(lon) AS west",
                "max(lon) AS east",
            ),
        ),
    )
    # A degree of longitude is never longer than a degree of latitude, so this never underestimates the radius.
    half_diagonal = f"hypot(max(north) - min(south), max(east) - min(west)) * {METRES_PER_DEGREE / 2}D"
    return materialize(
        _explode_levels(finest_tiles, sorted(levels))
        .groupBy("level", "tile")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("(min(south) + max(north)) / 2 AS lat"),
            F.expr("(min(west) + max(east)) / 2 AS lon"),
            F.expr(f"{half_diagonal} AS radius"),
        )
    )


def _explode_levels(df: DataFrame, levels: Sequence[int]) -> DataFrame:
    exploded = df.withColumn(
        "level", F.explode(typed_literal(list(levels), "array<int>"))
    )
    return exploded.withColumn("tile", F.expr("shiftright(z, level)"))
