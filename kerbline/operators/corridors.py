"""Group adjacent priority zones into corridors that one patrol beat can cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.impact import milli_to_cis
from kerbline.functions.literals import typed_literal
from kerbline.operators.components import with_component
from kerbline.operators.scoring import CELL
from kerbline.operators.zone_views import priority_zones
from kerbline.sources.scratch import materialize

# (row, column) offsets to half of a cell's eight neighbours. The other half are covered by symmetry.
_NEIGHBOUR_OFFSETS = [(0, 1), (1, -1), (1, 0), (1, 1)]


def find_hotspot_corridors(zones: DataFrame) -> DataFrame:
    """Assign each Critical or High zone to a corridor, identified by the corridor's top-ranked zone."""
    members = materialize(
        priority_zones(zones).select("cluster_id", "priority_rank", "cis_milli", *CELL)
    )
    neighbours = members.withColumn(
        "step", F.explode(typed_literal(_NEIGHBOUR_OFFSETS, "array<array<int>>"))
    ).selectExpr(
        "priority_rank AS a",
        "grid_lat_idx + step[0] AS grid_lat_idx",
        "grid_lon_idx + step[1] AS grid_lon_idx",
    )
    edges = neighbours.join(members.selectExpr("priority_rank AS b", *CELL), list(CELL))
    # The grid bounds the size of each window partition, regardless of the number of records.
    corridor_window = Window.partitionBy("component")
    return with_component(members, "priority_rank", edges, near=CELL).select(
        "cluster_id",
        "priority_rank",
        F.min_by("cluster_id", "priority_rank")
        .over(corridor_window)
        .alias("corridor_id"),
        F.count("cluster_id").over(corridor_window).alias("corridor_zones"),
        milli_to_cis(F.sum("cis_milli").over(corridor_window)).alias("corridor_cis"),
    )
