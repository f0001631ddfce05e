"""Test reports against hand-calculated results for a small synthetic city.

    cell  records  days  score  total  station
    A     20       4     7.5    150    Mill Lane; four records share one vehicle
    B     12       3     15     180    Fish Market; all records are unreviewed
    C     10       5     12.5   125    Mill Lane
    D     1        1     1.8    1.8    null; adjacent to A and recorded two months later

Six additional records are dropped, one for each drop reason.
"""

import datetime
from concurrent.futures import ThreadPoolExecutor

import pytest
from pytest import approx

from kerbline.plans.catalog import JOBS
from kerbline.sources.outputs import Outputs
from tests.cities import write_city
from tests.support import (
    assert_same_rows,
    make_df,
    make_hotspot_records,
    in_cell,
    on_day,
    record,
)

A, B, C = "9600_55900", "9604_55900", "9608_55900"
JANUARY = datetime.date(2026, 1, 1)
FISH_MARKET = {"police_station": "Fish Market"}

ZONE_A_RECORDS = [
    row | {"vehicle_number": "FLEET"} if i < 4 else row
    for i, row in enumerate(make_hotspot_records(0, 20, 4, **in_cell(0)))
]
SCORED = [
    *ZONE_A_RECORDS,
    *make_hotspot_records(
        100,
        12,
        3,
        **in_cell(4),
        **FISH_MARKET,
        vehicle_type="HGV",
        validation_status=None
    ),
    *make_hotspot_records(
        200,
        10,
        5,
        **in_cell(8),
        vehicle_type="SCOOTER",
        violation_type='["DOUBLE PARKING","NO PARKING"]'
    ),
    record(
        300,
        **in_cell(1),
        created_datetime="2026-03-01 23:00:00+00",
        police_station=None
    ),
]
DROPPED = [
    record(400, created_datetime="soon"),
    ZONE_A_RECORDS[0] | FISH_MARKET | {"record_id": 401},
    record(402, latitude=0.0, description="off the map"),
    record(403, **in_cell(8), validation_status="rejected"),
    record(
        404,
        violation_type="[]",
        police_station="Nowhere",
        created_datetime="2025-12-01 08:00:00+00",
    ),
    record(405, **on_day(7), violation_type='["UNLISTED"]', police_station="Quay"),
]
NODES = [(1, *in_cell(0).values()), (2, *in_cell(4).values()), (3, 13.2, 77.8)]

EXPECTED = {
    "zone_ranking": [
        (A, 100 * 25 / 55, 100, 0, 52.73, 2, "Low"),
        (B, 100, 100 * 2 / 3, 100, 90, 1, "Medium"),
        (C, 0, 0, 100 * 5 / 7.5, 13.33, 3, "Low"),
    ],
    "station_summary": [("Fish Market", 12, 180, 1, 2), ("Mill Lane", 30, 275, 2, 1)],
    "violation_breakdown": [("DOUBLE PARKING", 10, 2), ("NO PARKING", 43, 1)],
    "hourly_profile": [
        (hour, {8: 455, 23: 2}.get(hour, 0), not 8 <= hour <= 20) for hour in range(24)
    ],
    "top_labels_and_stations": [
        ("labels", 1, "NO PARKING", 43),
        ("labels", 2, "DOUBLE PARKING", 10),
        ("stations", 1, "Mill Lane", 275),
        ("stations", 2, "Fish Market", 180),
    ],
    "tier_summary": [
        ("Critical", 0, 0, None, None),
        ("High", 0, 0, None, None),
        ("Low", 2, 1, 13.33, 52.73),
        ("Medium", 1, 1, 90, 90),
    ],
    "zone_day_part_profile": [
        (
            cell,
            day_part,
            *((n, cis, 100, True) if day_part == "morning_peak" else (0, 0, 0, False)),
        )
        for cell, n, cis in [(A, 20, 150), (B, 12, 180), (C, 10, 125)]
        for day_part in [
            "daytime_offpeak",
            "evening_peak",
            "late_night_early_morning",
            "morning_peak",
            "night",
        ]
    ],
    "zone_chronic_share": [
        (A, 2, 150, 1, 30, 20, "FLEET"),
        (B, 1, 180, 0, 0, 0, None),
        (C, 3, 125, 0, 0, 0, None),
    ],
    # Mill Lane has 27 vehicles. The top one, two and five account for 30, 42.5 and 80 of its total score of 275.
    "station_offender_concentration": [
        ("Fish Market", 12, 0, 0, 8.33, 16.67, 0, 0),
        ("Mill Lane", 27, 0, 10.91, 15.45, 29.09, 1, 10.91),
    ],
    "station_data_quality": [
        ("Fish Market", 13, 12, 0, 1, 0, 0, 0, 0, 12, 0),
        ("Mill Lane", 33, 0, 1, 0, 1, 1, 0, 0, 30, 0),
        ("Nowhere", 1, 0, 0, 0, 0, 0, 1, 0, 0, None),
        ("Quay", 1, 0, 0, 0, 0, 0, 0, 1, 0, None),
        ("Unknown", 1, 0, 0, 0, 0, 0, 0, 0, 1, 100),
    ],
    "dataset_profile": [(45, 43, "2026-01-01", "2026-03-01", 3)],
    "cell_concentration": [(43, 4, A, 20, 100 * 20 / 43, False)],
    "run_metadata": [(48, 45, 43, 43, 4, 3, 2, "2026-01-01", "2026-03-01", 3)],
    "scoped_road_nodes": NODES[:2],
    "road_node_impact": [(1, 2, 0, 21, 151.8, 150), (2, 3, 1, 22, 305, 601)],
    # At 13:30 local time the traffic weight is 1.8 instead of 2.5.
    "local_time_ranking": [
        (A, 108, 52.73, 2, "Low", 2, "Low"),
        (B, 129.6, 90, 1, "Medium", 1, "Medium"),
        (C, 90, 13.33, 3, "Low", 3, "Low"),
    ],
    "status_policy_ranking": [
        ("all", A, 20, 150, 48.42, 2, "Low", 2),
        ("all", B, 12, 180, 89.29, 1, "Medium", 1),
        ("all", C, 11, 132.5, 13.33, 3, "Low", 3),
        ("approved_only", A, 20, 150, 80, 1, "Medium", 2),
        ("approved_only", C, 10, 125, 20, 2, "Low", 3),
        ("standard", A, 20, 150, 52.73, 2, "Low", 2),
        ("standard", B, 12, 180, 90, 1, "Medium", 1),
        ("standard", C, 10, 125, 13.33, 3, "Low", 3),
    ],
    "grid_size_comparison": [
        *((size, 4, 3, 100 * 455 / 456.8, 100 * 20 / 43) for size in (75, 150)),
        *((size, 3, 3, 100, 100 * 21 / 43) for size in (300, 600)),
    ],
    "monthly_zone_ranking": [
        (JANUARY, A, 20, 150, 52.73, 2, "Low", None),
        (JANUARY, B, 12, 180, 90, 1, "Medium", None),
        (JANUARY, C, 10, 125, 13.33, 3, "Low", None),
    ],
    "ranking_holdout_check": [
        ("Critical", 0, 0, 0, 0, 0),
        ("High", 0, 0, 0, 0, 0),
        ("Low", 2, 0, 0, 0, 0),
        ("Medium", 1, 0, 0, 0, 0),
        ("Unranked", 1, 1, 1, 1.8, 100),
    ],
}


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    edges = [(1, 2, 700.0), (2, 1, 700.0), (2, 3, 9000.0)]
    return write_city(
        tmp_path_factory.mktemp("city"),
        violations=SCORED + DROPPED,
        road_nodes=NODES,
        road_edges=edges,
    )


@pytest.fixture(scope="module")
def results(spark, city):
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            job: pool.submit(lambda name: JOBS[name](spark, city).collect(), job)
            for job in EXPECTED
        }


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_hand_calculated_values(results, job):
    assert sorted(map(tuple, results[job].result())) == [
        approx(row) for row in EXPECTED[job]
    ]


def test_baseline_forecast_errors_in_first_and_last_folds(spark, city):
    # Fold 0 trains on 37.5 and 60, and tests on 25 (no prior row) and 37.5 (lag 37.5). Fold 4 tests on two rows of 25.
    errors = {
        (row.fold, row.predictor): row[2:]
        for row in JOBS["lag_baseline_errors"](spark, city).collect()
    }
    assert errors[0, "training_mean"] == approx((2, -7.84, 17.5, 345.3125**0.5))
    assert errors[0, "lag_1h_cis"] == approx((2, -7, 12.5, 312.5**0.5))
    assert errors[4, "lag_24h_cis"] == approx((2, None, 25, 25))


def test_dropped_records_are_quarantined_unchanged(spark, city, tmp_path):
    JOBS["dropped_records"](spark, city, str(tmp_path))
    assert_same_rows(
        Outputs(spark, tmp_path).read_table("dropped_records"), make_df(spark, DROPPED)
    )
