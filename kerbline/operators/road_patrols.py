"""Plan the city's patrol tours by road distance and compare them with the straight-line plan."""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Row

from kerbline.functions.literals import create_literal_df
from kerbline.operators.kernels import find_optimal_tours
from kerbline.operators.nearest import find_nearest_node_ids
from kerbline.operators.patrols import select_patrol_stops, plan_patrols
from kerbline.operators.road_networks import (
    select_city_component,
    drivable_components,
    drivable_edges,
)
from kerbline.operators.shortest_paths import shortest_distances
from kerbline.session import run_concurrently
from kerbline.settings import DEFAULT_SETTINGS, PatrolRules
from kerbline.sources.schemas import ddl
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import RoadMap

PLAN_FIELDS = {
    "node_id": "bigint",
    "vehicle": "int",
    "stop_seq": "int",
    "tour_m": "double",
    "plan_cost": "double",
    "straight_vehicle": "int",
    "straight_stop_seq": "int",
    "straight_cost": "bigint",
    "straight_driven_cost": "double",
}

Tours = list[list[int]]


def plan_road_patrols(
    zones: DataFrame, road_map: RoadMap, rules: PatrolRules = DEFAULT_SETTINGS.patrol
) -> DataFrame:
    """Return the city's patrol stops with `PLAN_FIELDS`, or an empty DataFrame if there are too few stops.

    Each stop is snapped to its nearest node in the main strongly connected component around the top zones.
    The first plan columns hold the lowest-cost road plan. The `straight_*` columns hold the straight-line plan
    and its actual cost by road. The columns of an infeasible plan are null.

    The graph search runs on the cluster. Only the stops and their pairwise distances are collected to the driver.
    """
    spark = zones.sparkSession
    zones, components = run_concurrently(
        spark, [lambda: materialize(zones), lambda: drivable_components(road_map)]
    )
    stops_df = select_patrol_stops(zones, rules)
    schema = ddl(dict(stops_df.dtypes) | PLAN_FIELDS)
    stops = stops_df.orderBy("stop_rank").collect()
    if len(stops) < max(rules.min_stops, 1):
        return create_literal_df(spark, [], schema)

    network = RoadMap(
        materialize(
            select_city_component(components, zones).select("node_id", "lat", "lon")
        ),
        road_map.edges,
    )
    node_ids = find_nearest_node_ids(
        [(stop.lat, stop.lon) for stop in stops], network.nodes
    )
    rows = [
        stop.asDict() | {"node_id": node_id} for stop, node_id in zip(stops, node_ids)
    ]
    straight_plan = sorted(
        plan_patrols(stops_df, rules).collect(), key=lambda stop: stop.stop_seq
    )
    for stop in straight_plan:
        rows[stop.stop_rank - 1].update(
            straight_vehicle=stop.vehicle,
            straight_stop_seq=stop.stop_seq,
            straight_cost=stop.plan_cost,
        )
    if None not in node_ids:
        _add_road_plan(
            rows, _road_distance_matrix(node_ids, network), straight_plan, rules
        )
    return create_literal_df(spark, rows, schema)


def _road_distance_matrix(node_ids: list[int], network: RoadMap) -> np.ndarray:
    """Return the matrix of pairwise road distances between the given nodes, in metres."""
    source_rows = (
        {"search": search_id, "node": node_id, "metres": 0.0}
        for search_id, node_id in enumerate(node_ids)
    )
    sources = create_literal_df(
        network.nodes.sparkSession,
        source_rows,
        "search int, node bigint, metres double",
    )
    distance_rows = shortest_distances(
        drivable_edges(network), sources, sources, near=["z"]
    ).collect()
    distances = {(row.search, row.node): row.metres for row in distance_rows}
    return np.array(
        [
            [distances[search_id, node_id] for node_id in node_ids]
            for search_id in range(len(node_ids))
        ]
    )


def _add_road_plan(
    rows: list[dict],
    distance_matrix: np.ndarray,
    straight_plan: list[Row],
    rules: PatrolRules,
) -> None:
    def get_tour_lengths(tours: Tours) -> list[float]:
        return [
            math.fsum(distance_matrix[leg] for leg in pairwise([0, *tour, 0]))
            for tour in tours
        ]

    def get_plan_cost(tours: Tours) -> float:
        return math.fsum(get_tour_lengths(tours)) + rules.span_cost * max(
            get_tour_lengths(tours)
        )

    _, optimal_tours = find_optimal_tours(
        distance_matrix, rules.vehicles, rules.max_tour_m, rules.span_cost
    )
    candidate_plans = [optimal_tours] if optimal_tours else []
    if straight_plan:
        straight_tours = [
            [stop.stop_rank - 1 for stop in straight_plan if stop.vehicle == n]
            for n in range(rules.vehicles)
        ]
        for row in rows:
            row["straight_driven_cost"] = get_plan_cost(straight_tours)
        # Include the straight-line plan as a candidate so that rounding can never make the road plan more expensive.
        candidate_plans += (
            [straight_tours]
            if max(get_tour_lengths(straight_tours)) <= rules.max_tour_m
            else []
        )
    if candidate_plans:
        best_plan = min(candidate_plans, key=get_plan_cost)
        rows[0].update(stop_seq=0, plan_cost=get_plan_cost(best_plan))
        for vehicle, (tour, tour_m) in enumerate(
            zip(best_plan, get_tour_lengths(best_plan))
        ):
            for stop_seq, stop in enumerate(tour, 1):
                rows[stop].update(
                    vehicle=vehicle,
                    stop_seq=stop_seq,
                    tour_m=tour_m,
                    plan_cost=get_plan_cost(best_plan),
                )
