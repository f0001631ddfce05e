"""Python kernels for connected components, shortest paths and vehicle routing, run in tasks on bounded inputs.

They are pickled by value, so executors need NumPy and PyArrow but not this package.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]


def make_component_finder(chunk_size: int, seed: int) -> Callable[[Batches], Batches]:
    """Return a function that maps each `node` to its connected component's `root` within each chunk of edges (a, b)."""

    def label_components(chunk: pa.Table) -> pa.RecordBatch:
        nodes, endpoints = np.unique(
            np.concatenate([chunk["a"].to_numpy(), chunk["b"].to_numpy()]),
            return_inverse=True,
        )
        # Randomise the node order so that union-find trees merge in O(log n) iterations regardless of the ids.
        permutation = np.random.default_rng(seed).permutation(len(nodes))
        nodes = nodes[np.argsort(permutation)]
        a, b = np.split(permutation[endpoints], 2)
        parent = np.arange(len(nodes))
        while len(a):
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            roots_differ = parent[a] != parent[b]
            a = parent[a[roots_differ]]
            b = parent[b[roots_differ]]
        return pa.record_batch({"node": nodes, "root": nodes[parent]})

    def label_chunks(batches):
        buffer = None
        for batch in batches:
            batch_table = pa.Table.from_batches([batch])
            buffer = (
                batch_table
                if buffer is None
                else pa.concat_tables([buffer, batch_table])
            )
            while buffer.num_rows >= chunk_size:
                yield label_components(buffer[:chunk_size])
                buffer = buffer[chunk_size:]
        if buffer is not None and buffer.num_rows:
            yield label_components(buffer)

    return label_chunks


def spread_distances(edges: pa.Table, known: pa.Table) -> pa.Table:
    """Run Dijkstra for each search over one block of edges, starting from its updated (`is_news`) `known` nodes.

    Returns the known nodes whose distance decreased. A search with a negative id traverses the edges in reverse.
    """
    nodes, endpoints = np.unique(
        np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()]),
        return_inverse=True,
    )
    search_ids, old_dist, is_updated = (
        known[name].to_numpy() for name in ("search", "metres", "is_news")
    )
    known_idx = np.searchsorted(nodes, known["node"].to_numpy())
    new_dist = old_dist.copy()
    for is_reverse, (src, dst) in enumerate(
        [np.split(endpoints, 2), np.split(endpoints, 2)[::-1]]
    ):
        if not len(
            active_ids := np.unique(
                search_ids[is_updated & ((search_ids < 0) == is_reverse)]
            )
        ):
            continue
        src_order = np.argsort(src, kind="stable")
        offsets = np.searchsorted(src[src_order], np.arange(len(nodes) + 1)).tolist()
        targets = dst[src_order].tolist()
        lengths = edges["length_m"].to_numpy()[src_order].tolist()
        for mask in (search_ids == search_id for search_id in active_ids):
            dist = np.full(len(nodes), np.inf)
            dist[known_idx[mask]] = old_dist[mask]
            relaxed_dist = _dijkstra(
                offsets,
                targets,
                lengths,
                dist.tolist(),
                known_idx[mask & is_updated].tolist(),
            )
            new_dist[mask] = np.array(relaxed_dist)[known_idx[mask]]
    return (
        known.select(["block", "search", "node"])
        .append_column("metres", [new_dist])
        .filter(new_dist < old_dist)
    )


def _dijkstra(
    offsets: list, targets: list, lengths: list, dist: list[float], sources: list[int]
) -> list[float]:
    frontier = sorted((dist[node], node) for node in sources)
    while frontier:
        node_dist, node = heapq.heappop(frontier)
        if node_dist > dist[node]:
            continue
        for edge in range(offsets[node], offsets[node + 1]):
            neighbour = targets[edge]
            candidate_dist = node_dist + lengths[edge]
            if candidate_dist < dist[neighbour]:
                dist[neighbour] = candidate_dist
                heapq.heappush(frontier, (candidate_dist, neighbour))
    return dist


def make_tour_planner(
    n_vehicles: int, max_tour_m: int, span_cost: int
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that adds `vehicle`, `stop_seq` and `plan_cost` to one area's stops, given their `legs`.

    The function returns an empty table if there is no feasible plan.
    """

    def plan_tours(stops):
        stops = stops.sort_by("stop_rank")
        cost, tours = find_optimal_tours(
            np.array(stops["legs"].to_pylist(), float),
            n_vehicles,
            max_tour_m,
            span_cost,
        )
        vehicle_ids = [None] * len(stops)
        stop_seq = [0] * len(stops)
        for vehicle_id, tour in enumerate(tours):
            for position, stop in enumerate(tour, 1):
                vehicle_ids[stop], stop_seq[stop] = vehicle_id, position
        planned_stops = (
            stops.drop_columns("legs")
            .append_column("vehicle", pa.array(vehicle_ids, pa.int32()))
            .append_column("stop_seq", pa.array(stop_seq, pa.int32()))
            .append_column("plan_cost", pa.array([cost] * len(stops), pa.int64()))
        )
        return planned_stops if tours else planned_stops.schema.empty_table()

    return plan_tours


def find_optimal_tours(
    dist: np.ndarray, n_vehicles: int, max_tour_m: int, span_cost: int
) -> tuple[int | None, list]:
    """Return the minimum cost and each vehicle's ordered stops, or `(None, [])` if there is no feasible plan.

    Tours start and end at the depot (stop 0). Held-Karp computes the shortest tour for every subset of stops,
    encoded as a bitmask. Those lengths are then used to evaluate every assignment of stops to vehicles.
    """
    n = len(dist) - 1
    bits = 1 << np.arange(n)
    stop_dist, depot_dist = dist[1:, 1:], dist[1:, 0]
    path_m = np.full((1 << n, n), np.inf)
    path_m[bits, np.arange(n)] = dist[0, 1:]
    for subset in range(1, 1 << n):
        unvisited = np.flatnonzero(subset & bits == 0)
        path_m[subset | bits[unvisited], unvisited] = (
            path_m[subset, :, None] + stop_dist[:, unvisited]
        ).min(axis=0)
    tour_m = (path_m + depot_dist).min(axis=1, initial=np.inf)
    tour_m[0] = 0

    assignments = np.zeros((1, n_vehicles), np.int64)
    for bit in bits:
        assignments = (
            assignments[:, None, :] + bit * np.eye(n_vehicles, dtype=np.int64)
        ).reshape(-1, n_vehicles)
    longest_m = tour_m[assignments].max(axis=1)
    costs = np.where(
        longest_m <= max_tour_m,
        tour_m[assignments].sum(axis=1) + span_cost * longest_m,
        np.inf,
    )
    if np.isinf(costs.min()):
        return None, []

    def reconstruct_tour(subset: int) -> list[int]:
        reversed_tour, dist_to_next = [], depot_dist
        while subset:
            last_stop = int((path_m[subset] + dist_to_next).argmin())
            reversed_tour.append(last_stop + 1)
            subset = subset ^ (1 << last_stop)
            dist_to_next = stop_dist[:, last_stop]
        return reversed_tour[::-1]

    return int(costs.min()), [
        reconstruct_tour(subset) for subset in assignments[costs.argmin()].tolist()
    ]
