import random
from itertools import combinations

import pytest

from kerbline.functions.geo import METRES_PER_DEGREE
from kerbline.operators.chaining import find_single_linkage_clusters
from kerbline.operators.scoring import score_records
from kerbline.plans.robustness import density_chaining_check
from tests.support import (
    collect_by_key,
    run_sql_definition,
    make_df,
    reference_connected_components,
    metres_between,
    record,
)

COLUMNS = ("first_record_id", "n_records", "n_cells", "n_stations", "share_pct")


def brute_force_clusters(scored_rows: list[dict]) -> dict:
    rows_by_id = {row["record_id"]: row for row in scored_rows}
    coords = {
        record_id: (row["latitude"], row["longitude"])
        for record_id, row in rows_by_id.items()
    }
    edges = (
        pair
        for pair in combinations(rows_by_id, 2)
        if metres_between(coords[pair[0]], coords[pair[1]]) <= 20
    )
    return {
        min(component): (
            len(component),
            len({rows_by_id[member]["cluster_id"] for member in component}),
            len(
                {rows_by_id[member]["police_station"] for member in component} - {None}
            ),
            pytest.approx(100 * len(component) / len(rows_by_id)),
        )
        for component in reference_connected_components(rows_by_id, edges)
        if len(component) >= 10
    }


def test_clusters_near_distance_threshold_match_brute_force(spark):
    rng = random.Random(19)
    # Points are (north, east) offsets in metres: a line of dense clusters with gaps of about 20 m, a long
    # thin chain, repeated points at one camera location, and sparse noise.
    dense_points = [
        (21.9 * i + rng.uniform(-1, 1), rng.uniform(-1, 1))
        for i in range(14)
        for _ in range(45)
    ]
    chain_points = [(14.0 * step, 300 - 14.2 * step) for step in range(-60, -1)]
    noise_points = [(rng.uniform(500, 800), rng.uniform(0, 300)) for _ in range(330)]
    records = [
        record(
            record_id,
            latitude=13 + north / METRES_PER_DEGREE,
            longitude=77.6 + east / METRES_PER_DEGREE,
            police_station=rng.choice([None, "A", "a"]),
        )
        for record_id, (north, east) in enumerate(
            dense_points + chain_points + [(-90, -90)] * 40 + noise_points
        )
    ]
    scored_df = score_records(make_df(spark, records))
    expected = brute_force_clusters(scored_df.toArrow().to_pylist())
    assert {45, 90} <= {cluster[0] for cluster in expected.values()}
    assert collect_by_key(find_single_linkage_clusters(scored_df), *COLUMNS) == expected


def test_clusters_on_small_dataset_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = brute_force_clusters(
        run_sql_definition(data_dir, "scored_records").to_pylist()
    )
    assert (
        expected
        and collect_by_key(density_chaining_check(spark, data_dir), *COLUMNS)
        == expected
    )
