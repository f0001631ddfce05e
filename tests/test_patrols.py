import math
import random
from collections import defaultdict
from itertools import combinations_with_replacement, pairwise, permutations

import numpy as np
import pyarrow.parquet as pq
import pytest

from kerbline.operators import documents, patrols, road_patrols
from kerbline.operators.kernels import find_optimal_tours
from kerbline.plans import patrolling
from kerbline.settings import DEFAULT_SETTINGS
from kerbline.sources.tables import RoadMap
from tests.support import (
    collect_by_key,
    run_sql_definition,
    reference_shortest_distances,
    make_df,
    in_cell,
    metres_between,
    read_published_json,
)

ZONES_SCHEMA = (
    "cluster_id string, priority_rank long, centroid_lat double, centroid_lon double, dominant_police_station string,"
    " priority_tier string, epi double, sample_location string, cis_milli long"
)


def make_zones_df(spark, **cells_by_station):
    station_cells = [
        (station, cell) for station, cells in cells_by_station.items() for cell in cells
    ]
    rows = [
        (
            f"zone {rank}",
            rank,
            *in_cell(*cell).values(),
            station,
            "Critical",
            50.0,
            None,
            50_500,
        )
        for rank, (station, cell) in enumerate(station_cells, 1)
    ]
    return make_df(spark, rows, ZONES_SCHEMA)


def tour_lengths(distance_matrix, tours) -> list:
    return [
        sum(distance_matrix[a][b] for a, b in pairwise([0, *tour, 0])) for tour in tours
    ]


def compute_plan_cost(distance_matrix, tours, max_tour_m=100_000) -> float:
    lengths = tour_lengths(distance_matrix, tours)
    return sum(lengths) + 100 * max(lengths) if max(lengths) <= max_tour_m else math.inf


def brute_force_min_cost(distance_matrix, max_tour_m=100_000) -> float:
    return min(
        compute_plan_cost(
            distance_matrix,
            [
                order[:first_split],
                order[first_split:second_split],
                order[second_split:],
            ],
            max_tour_m,
        )
        for order in permutations(range(1, len(distance_matrix)))
        for first_split, second_split in combinations_with_replacement(
            range(len(distance_matrix)), 2
        )
    )


def validate_tours(stops: list) -> tuple[list, list]:
    """Assert that one area's stops form a valid plan, then return its distance matrix and three tours."""
    depot, *other_stops = stops = sorted(stops, key=lambda stop: stop.priority_rank)
    distance_matrix = [
        [int(metres_between((a.lat, a.lon), (b.lat, b.lon))) for b in stops]
        for a in stops
    ]
    assert (depot.vehicle, depot.stop_seq) == (None, 0)
    visits = [
        sorted(
            (stop.stop_seq, idx)
            for idx, stop in enumerate(stops)
            if stop.vehicle == vehicle
        )
        for vehicle in range(3)
    ]
    assert sum(map(len, visits)) == len(other_stops)
    assert all(
        [seq for seq, _ in tour] == list(range(1, len(tour) + 1)) for tour in visits
    )
    tours = [[idx for _, idx in tour] for tour in visits]
    assert {stop.plan_cost for stop in stops} == {
        compute_plan_cost(distance_matrix, tours)
    }
    return distance_matrix, tours


@pytest.mark.parametrize("n_stops", [1, 2, 5, 6, 7])
@pytest.mark.parametrize("max_tour_m", [60_000, 85_000, 200_000])
def test_optimal_tours_match_brute_force_cost(n_stops, max_tour_m):
    rng = random.Random(n_stops)
    points = [
        (rng.uniform(12.8, 13.2), rng.uniform(77.4, 77.8)) for _ in range(n_stops)
    ]
    distance_matrix = [[int(metres_between(a, b)) for b in points] for a in points]
    cost, tours = find_optimal_tours(
        np.array(distance_matrix, float), 3, max_tour_m, 100
    )
    if cost is None:
        assert brute_force_min_cost(distance_matrix, max_tour_m) == math.inf
    else:
        assert sorted(stop for tour in tours for stop in tour) == list(
            range(1, n_stops)
        )
        assert (
            cost
            == compute_plan_cost(distance_matrix, tours, max_tour_m)
            == brute_force_min_cost(distance_matrix, max_tour_m)
        )


def test_ten_stop_plan_costs_no_more_than_reference_plan(spark):
    cells = [
        (-7, 35),
        (72, 43),
        (3, 35),
        (8, 54),
        (6, 59),
        (156, 109),
        (5, 59),
        (2, 35),
        (26, 120),
        (-29, 117),
    ]
    distance_matrix, tours = validate_tours(
        patrols.plan_patrols(
            patrols.select_patrol_stops(make_zones_df(spark, city=cells))
        ).collect()
    )
    assert (
        compute_plan_cost(distance_matrix, tours)
        <= compute_plan_cost(distance_matrix, [[3, 4, 6, 9, 8, 1, 2, 7], [], [5]])
        == 5_481_584
    )


def test_areas_without_a_plan_do_not_affect_other_areas(spark):
    collinear_cells = [(row, 0) for row in range(5)]
    zones_df = make_zones_df(
        spark,
        few=collinear_cells[:4],
        far=[*collinear_cells[:4], (400, 0)],
        fine=collinear_cells,
    )
    plans_df = patrols.plan_patrols(
        patrols.select_patrol_stops(zones_df, by="dominant_police_station")
    )
    summary_df = patrols.route_summary(plans_df).select(
        "area", "area_stops", "n_stops", "tour_m"
    )
    assert sorted(summary_df.collect()) == [
        ("fine", 5, 1, 0),
        ("fine", 5, 1, 0),
        ("fine", 5, 5, 1200),
    ]
    assert documents.build_routes_document(
        plans_df.filter("area = 'far'"), DEFAULT_SETTINGS
    ).collect() == [([],)]


def test_published_routes_match_returned_plan(spark, sample_city, tmp_path):
    stops = sorted(
        patrolling.patrol_routes(spark, sample_city, tmp_path).collect(),
        key=lambda row: row.priority_rank,
    )
    assert [stop.priority_rank for stop in stops] == list(range(1, 11))
    _, tours = validate_tours(stops)
    (routes,) = read_published_json(tmp_path, "patrol_routes")
    published_stops = [[stop["cluster_id"] for stop in route] for route in routes]
    assert published_stops == [
        [stops[idx].cluster_id for idx in [0, *tour]] for tour in tours
    ]


def test_each_station_with_enough_stops_has_plan_and_matching_summary(
    spark, sample_city, tmp_path
):
    target_cells = defaultdict(set)
    planned_stops = defaultdict(list)
    for stop in run_sql_definition(sample_city, "station_patrol_stops").to_pylist():
        target_cells[stop["police_station"]].add(stop["cluster_id"])
    for stop in (
        patrolling.station_patrol_routes(spark, sample_city, tmp_path)
        .orderBy("priority_rank")
        .collect()
    ):
        planned_stops[stop.police_station].append(stop)
    visited_cells = {
        station: {stop.cluster_id for stop in stops}
        for station, stops in planned_stops.items()
    }
    assert visited_cells and visited_cells == {
        station: cells for station, cells in target_cells.items() if len(cells) >= 5
    }

    published_routes = {
        row["police_station"]: row["routes"]
        for row in read_published_json(tmp_path, "station_patrol_routes")
    }
    assert published_routes.keys() == planned_stops.keys()
    expected = []
    for station, stops in planned_stops.items():
        distance_matrix, tours = validate_tours(stops)
        published_stops = [
            [(stop["cluster_id"], stop["location"]) for stop in route]
            for route in published_routes[station]
        ]
        assert published_stops == [
            [(stops[idx].cluster_id, stops[idx].location) for idx in [0, *tour]]
            for tour in tours
        ]
        for vehicle, (tour, tour_m) in enumerate(
            zip(tours, tour_lengths(distance_matrix, tours))
        ):
            expected.append(
                (
                    station,
                    vehicle,
                    stops[0].cluster_id,
                    len(stops),
                    len(tour) + 1,
                    tour_m,
                )
            )
    assert sorted(
        patrolling.patrol_route_summary(spark, sample_city).collect()
    ) == sorted(expected)


@pytest.mark.parametrize("edge_m, plan_cost", [(1_000.0, 505_000), (30_000.0, None)])
def test_route_follows_direction_of_one_way_ring_road(spark, edge_m, plan_cost):
    # Node 9 is nearest to the depot but has no outgoing edges.
    nodes = [(row, *in_cell(row, 0.1).values()) for row in range(5)] + [
        (9, *in_cell(0).values())
    ]
    edges = [(src, dst, edge_m) for src, dst in [*pairwise([0, 3, 1, 4, 2, 0]), (0, 9)]]
    road_map = RoadMap(
        make_df(spark, nodes, "road_nodes"), make_df(spark, edges, "road_edges")
    )
    stops = road_patrols.plan_road_patrols(
        make_zones_df(spark, city=[(row, 0) for row in range(5)]), road_map
    ).collect()
    assert [stop.node_id for stop in stops] == list(range(5))
    assert [stop.stop_seq for stop in stops] == (
        [0, 2, 4, 1, 3] if plan_cost else [None] * 5
    )
    assert {(stop.plan_cost, stop.straight_cost) for stop in stops} == {
        (plan_cost, 121_200)
    }
    assert stops[0].straight_driven_cost >= 101 * 2 * 5 * edge_m


def test_empty_road_map_yields_only_straight_line_plan(spark):
    empty_road_map = RoadMap(
        make_df(spark, [], "road_nodes"), make_df(spark, [], "road_edges")
    )
    plan_df = road_patrols.plan_road_patrols(
        make_zones_df(spark, city=[(row, 0) for row in range(5)]), empty_road_map
    )
    assert (
        plan_df.select("node_id", "plan_cost", "straight_cost").collect()
        == [(None, None, 121_200)] * 5
    )


def test_road_tour_lengths_match_reference_shortest_paths(spark, sample_city, tmp_path):
    stops = patrolling.road_patrol_routes(spark, sample_city, tmp_path).collect()
    node_ids = set(
        pq.read_table(f"{sample_city}/road_nodes.parquet")["node_id"].to_pylist()
    )
    edges = zip(
        *pq.read_table(f"{sample_city}/road_edges.parquet").to_pydict().values()
    )
    valid_edges = [
        (src, dst, length_m)
        for src, dst, length_m in edges
        if length_m is not None and length_m >= 0 and {src, dst} <= node_ids
    ]
    shortest_distances = [
        reference_shortest_distances(stop.node_id, valid_edges) for stop in stops
    ]
    distance_matrix = [
        [distance_by_node[stop.node_id] for stop in stops]
        for distance_by_node in shortest_distances
    ]

    def extract_tours(vehicle_col: str, stop_seq_col: str) -> list[list[int]]:
        sorted_indices = sorted(
            range(len(stops)), key=lambda idx: stops[idx][stop_seq_col]
        )
        return [
            [idx for idx in sorted_indices if stops[idx][vehicle_col] == vehicle]
            for vehicle in range(3)
        ]

    tours = extract_tours("vehicle", "stop_seq")
    straight_line_tours = extract_tours("straight_vehicle", "straight_stop_seq")
    assert all(
        stop.tour_m == pytest.approx(tour_lengths(distance_matrix, tours)[stop.vehicle])
        for stop in stops[1:]
    )
    assert stops[0].plan_cost == pytest.approx(
        compute_plan_cost(distance_matrix, tours)
    )
    assert (
        stops[0].plan_cost
        <= stops[0].straight_driven_cost
        == pytest.approx(
            compute_plan_cost(distance_matrix, straight_line_tours, math.inf)
        )
    )
    (routes,) = read_published_json(tmp_path, "road_patrol_routes")
    published_stops = [[stop["cluster_id"] for stop in route] for route in routes]
    assert published_stops == [
        [stops[idx].cluster_id for idx in [0, *tour]] for tour in tours
    ]


def test_deterrence_rounds_exact_halves_up(spark):
    scenarios_df = patrols.deterrence_scenarios(
        make_zones_df(spark, north=[(0, 0), (1, 0)]), rates=[50]
    )
    actual = collect_by_key(
        scenarios_df, "area", "scope", "n_zones", "base_cis", "cis_reduction"
    )
    assert actual == {"all": ("city", 2, 101.0, 51), "north": ("station", 2, 101.0, 51)}
