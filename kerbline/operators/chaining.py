"""Single-linkage clustering, used to measure the chaining effect that is the reason zones use a fixed grid.

Records within a distance threshold are linked. Exact clusters are found without enumerating linked pairs, of
which a busy intersection has billions. The city is divided into grid cells small enough that all records in a
cell are linked, so each pair of neighbouring cells only needs to be checked for a single link. A small sample
of points from each usually finds one. If it does not, and either cell has unsampled points, both are split
into subcells and the check is repeated on those, until every pair is resolved.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import METRES_PER_DEGREE, haversine_m
from kerbline.functions.literals import typed_literal
from kerbline.functions.rounding import percent
from kerbline.operators.components import with_component
from kerbline.operators.ordering import top_k_per_group
from kerbline.operators.scoring import CELL
from kerbline.settings import DEFAULT_SETTINGS, Box, Settings
from kerbline.sources.scratch import materialize

# Maximum number of points sampled from a subcell before it is split.
MAX_SAMPLE_POINTS = 8

# Each split divides a cell into 2**2 by 2**2 subcells.
_SPLIT_BITS = 2

# Safety margin on planar distance bounds, so that borderline cases are decided by the haversine distance.
_TOLERANCE = 1e-6

_PAIR_KEY = ("row_a", "col_a", "row_b", "col_b")


@dataclass(frozen=True)
class _SpatialGrid:
    """A grid of cells covering a city, or of their subcells after `depth` splits."""

    link_m: float
    lat_step: float
    lon_step: float
    shortest_lon_degree_m: float
    depth: int = 0

    @classmethod
    def over(cls, city: Box, link_m: float) -> _SpatialGrid:
        lat_step = link_m / math.sqrt(2) / METRES_PER_DEGREE * (1 - _TOLERANCE)
        min_abs_lat = max(city.south, -city.north, 0)
        max_abs_lat = max(city.north, -city.south)
        lon_step = lat_step / math.cos(math.radians(min_abs_lat))
        return cls(
            link_m,
            lat_step,
            lon_step,
            METRES_PER_DEGREE * math.cos(math.radians(max_abs_lat)),
        )

    def split(self) -> _SpatialGrid:
        return replace(self, depth=self.depth + 1)

    def locate(self, points: DataFrame) -> DataFrame:
        """Add each point's `row` and `col`. Scaling by a power of two keeps subcells exactly nested."""
        return points.selectExpr(
            "*",
            f"floor(latitude / {self.lat_step}D * {self._per_square}) AS row",
            f"floor(longitude / {self.lon_step}D * {self._per_square}) AS col",
        )

    def square_id(self, row: str, col: str) -> Column:
        """Return the numeric id of the top-level cell that contains a subcell."""
        bits = self.depth * _SPLIT_BITS
        return F.expr(
            f"shiftleft(shiftright({row}, {bits}), 32) + shiftright({col}, {bits})"
        )

    def neighbour_steps(self) -> list[tuple[int, int]]:
        """Return offsets to half of the cells within link distance. The other half are covered by symmetry."""
        rows = math.ceil(
            self.link_m * (1 + _TOLERANCE) / (self.lat_step * METRES_PER_DEGREE)
        )
        cols = math.ceil(
            self.link_m
            * (1 + _TOLERANCE)
            / (self.lon_step * self.shortest_lon_degree_m)
        )
        return [
            (row, col)
            for row in range(rows + 1)
            for col in range(-cols, cols + 1)
            if (row, col) > (0, 0)
        ]

    def may_link(self, lat_delta: str, lon_delta: str) -> Column:
        """Return a predicate that is false only if this separation in degrees definitely exceeds the link distance."""
        north_m = f"({lat_delta}) * {METRES_PER_DEGREE}D"
        east_m = f"({lon_delta}) * {self.shortest_lon_degree_m}D"
        return F.expr(
            f"pow({north_m}, 2) + pow({east_m}, 2) <= {(self.link_m * (1 + _TOLERANCE)) ** 2}D"
        )

    def patches_may_link(self) -> Column:
        return self.may_link(
            f"greatest(abs(row_a - row_b) - 1, 0) * {self.lat_step / self._per_square}D",
            f"greatest(abs(col_a - col_b) - 1, 0) * {self.lon_step / self._per_square}D",
        )

    @property
    def _per_square(self) -> int:
        return 2 ** (self.depth * _SPLIT_BITS)


def find_single_linkage_clusters(
    scored: DataFrame, settings: Settings = DEFAULT_SETTINGS, link_m: float = 20
) -> DataFrame:
    """Link records at most `link_m` metres apart and return the clusters that meet the minimum hotspot size."""
    records = materialize(
        scored.select("record_id", "latitude", "longitude", "police_station", *CELL)
    )
    grid = _SpatialGrid.over(settings.city, link_m)
    links = _find_linked_cells(
        materialize(records.select("latitude", "longitude").distinct()), grid
    )
    cell_counts = (
        grid.locate(records)
        .groupBy(grid.square_id("row", "col").alias("square"), "police_station", *CELL)
        .agg(F.expr("min(record_id) AS first_record_id"), F.expr("count(*) AS n"))
    )
    clusters = (
        with_component(cell_counts, "square", links)
        .groupBy("component")
        .agg(
            F.expr("min(first_record_id) AS first_record_id"),
            F.expr("sum(n) AS n_records"),
            F.count_distinct(*CELL).alias("n_cells"),
            F.count_distinct("police_station").alias("n_stations"),
            percent("sum(n)", str(records.count())).alias("share_pct"),
        )
    )
    return clusters.filter(f"n_records >= {settings.ranking.min_violations}").drop(
        "component"
    )


def _find_linked_cells(points: DataFrame, grid: _SpatialGrid) -> DataFrame:
    """Return the cell pairs (a, b) connected by at least one link."""
    subcells = _build_subcells(points, grid)
    offsets = F.explode(typed_literal(grid.neighbour_steps(), "array<array<int>>"))
    pairs = (
        _suffix_join_side(subcells, "a")
        .withColumn("step", offsets)
        .withColumns(
            {"row_b": F.expr("row_a + step[0]"), "col_b": F.expr("col_a + step[1]")}
        )
        .join(_suffix_join_side(subcells, "b"), ["row_b", "col_b"])
    )
    links = []
    while True:
        pairs = pairs.withColumns(
            {
                "a": grid.square_id("row_a", "col_a"),
                "b": grid.square_id("row_b", "col_b"),
            }
        )
        links.append(materialize(_find_sample_links(pairs, grid)))
        partially_sampled = pairs.filter("has_more_a OR has_more_b")
        unresolved = materialize(
            partially_sampled.join(links[-1], ["a", "b"], "left_anti").select(
                *_PAIR_KEY
            )
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, links)

        to_split = materialize(
            unresolved.selectExpr(
                "stack(2, row_a, col_a, row_b, col_b) AS (row, col)"
            ).distinct()
        )
        points = materialize(
            grid.locate(points)
            .join(to_split, ["row", "col"], "left_semi")
            .drop("row", "col")
        )
        grid = grid.split()
        subcells = _build_subcells(points, grid)
        pairs = (
            unresolved.toDF(*(f"parent_{name}" for name in _PAIR_KEY))
            .join(_suffix_join_side(subcells, "a"), ["parent_row_a", "parent_col_a"])
            .join(_suffix_join_side(subcells, "b"), ["parent_row_b", "parent_col_b"])
            .filter(grid.patches_may_link())
        )


def _build_subcells(points: DataFrame, grid: _SpatialGrid) -> DataFrame:
    """Return each non-empty subcell with its sampled points (`tried`) and whether it has others (`has_more`)."""
    hash_order = [F.hash("latitude", "longitude"), "latitude", "longitude"]
    sample = top_k_per_group(
        grid.locate(points), ["row", "col"], hash_order, MAX_SAMPLE_POINTS + 1, "place"
    )
    return materialize(
        sample.groupBy("row", "col").agg(
            F.expr(
                f"collect_list(struct(latitude, longitude)) FILTER (WHERE place <= {MAX_SAMPLE_POINTS}) AS tried"
            ),
            F.expr(f"count(*) > {MAX_SAMPLE_POINTS} AS has_more"),
        )
    )


def _suffix_join_side(subcells: DataFrame, side: str) -> DataFrame:
    parents = {
        f"parent_{index}": F.shiftright(index, _SPLIT_BITS) for index in ("row", "col")
    }
    with_parents = subcells.withColumns(parents)
    return with_parents.toDF(*(f"{name}_{side}" for name in with_parents.columns))


def _find_sample_links(pairs: DataFrame, grid: _SpatialGrid) -> DataFrame:
    point_pairs = pairs.selectExpr(
        "a", "b", "tried_b", "inline(tried_a) AS (lat_a, lon_a)"
    ).selectExpr("a", "b", "lat_a", "lon_a", "inline(tried_b) AS (lat_b, lon_b)")
    is_link = haversine_m("lat_a", "lon_a", "lat_b", "lon_b") <= grid.link_m
    return (
        point_pairs.filter(grid.may_link("lat_a - lat_b", "lon_a - lon_b") & is_link)
        .select("a", "b")
        .distinct()
    )
