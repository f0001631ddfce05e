import bisect
import random
from collections import Counter, defaultdict

import pytest

from kerbline.operators import offenders, sketches
from kerbline.plans import vehicles
from tests.support import collect_by_key, run_sql_definition, make_df

SCORED_SCHEMA = "record_id long, vehicle_number string, cis_milli long, location string"


@pytest.fixture(scope="module")
def scored_rows(sample_city):
    return run_sql_definition(sample_city, "score_violations").to_pylist()


def test_profile_lists_first_distinct_locations_in_arrival_order_including_null(spark):
    locations = ["b", None, "b", "a", "c", "d", "e"]
    rows = [
        (record_id, "V", 1000, location) for record_id, location in enumerate(locations)
    ][::-1] + [(9, None, 1000, "z")]
    profiles_df = offenders.offender_profiles(make_df(spark, rows, SCORED_SCHEMA))
    assert [tuple(row) for row in profiles_df.collect()] == [
        ("V", 7, 7.0, ["b", None, "a", "c", "d"])
    ]


def test_impact_concentration_counts_tied_vehicles_only_up_to_cutoff(spark):
    rows = [
        (record_id, f"V{record_id}", cis_milli, None)
        for record_id, cis_milli in enumerate([50, 20, 10, 10, 10])
    ]
    shares_df = offenders.compute_impact_concentration(
        make_df(spark, rows, SCORED_SCHEMA), percents=[10, 20, 50, 60]
    )
    curve_df = offenders.build_lorenz_curve(shares_df, [10, 20, 50, 60])
    assert collect_by_key(curve_df, "x", "y") == {
        0: 0,
        10: 0,
        20: 50,
        50: 70,
        60: 80,
        100: 100,
    }


def test_chronic_status_depends_on_record_count_not_impact(spark):
    violations = [
        ("A", 4),
        ("A", 3),
        ("A", 3),
        ("B", 15),
        ("B", 15),
        (None, 99),
        (None, 99),
        (None, 99),
    ]
    scored_df = make_df(
        spark,
        [
            (record_id, *violation, None)
            for record_id, violation in enumerate(violations)
        ],
        SCORED_SCHEMA,
    )
    assert tuple(
        offenders.build_tier_breakdown(
            offenders.compute_impact_concentration(scored_df)
        ).first()
    )[4:] == (1, 50, 25, 2)
    assert collect_by_key(
        offenders.top_chronic_offenders(scored_df), "vehicle_number", "offender_rank"
    ) == {"A": 1}


def test_approx_distinct_vehicles_per_cell_are_within_tolerance(
    spark, sample_city, scored_rows
):
    plates_by_cell = defaultdict(list)
    for row in scored_rows:
        plates_by_cell[row["cluster_id"]].append(row["vehicle_number"])
    estimates_df = vehicles.approx_zone_vehicles(spark, sample_city)
    assert collect_by_key(
        estimates_df, "cluster_id", "total_violations", "approx_vehicles"
    ) == {
        cell: (len(plates), pytest.approx(len(set(plates) - {None}), rel=0.05))
        for cell, plates in plates_by_cell.items()
    }


def test_sketch_rollup_counts_each_vehicle_once_per_group(
    spark, sample_city, scored_rows
):
    plates_by_group = defaultdict(list)
    for row in scored_rows:
        station = row["police_station"]
        month = f"{row['date']:%Y-%m}"
        if station is not None and row["vehicle_number"] is not None:
            groups = [
                ("station_month", station, month),
                ("station", station, "all"),
                ("city_month", "all", month),
            ]
            for group in [*groups, ("city", "all", "all")]:
                plates_by_group[group].append(row["vehicle_number"])
    rollup_rows = vehicles.approx_station_vehicle_rollup(spark, sample_city).collect()
    assert {row[:3]: row[3:] for row in rollup_rows} == {
        group: (len(plates), pytest.approx(len(set(plates)), rel=0.05))
        for group, plates in plates_by_group.items()
    }


def test_approx_quantiles_are_within_rank_error_bound(spark, sample_city):
    totals = sorted(
        run_sql_definition(sample_city, "offender_profiles")["total_cis"].to_pylist()
    )
    cutoffs = collect_by_key(
        vehicles.approx_offender_quantiles(spark, sample_city),
        "top_pct",
        "n_vehicles",
        "cutoff_cis",
    )
    assert sorted(cutoffs) == [1, 5, 10, 20, 50]
    for pct, (n, cutoff) in cutoffs.items():
        assert n == len(totals) and cutoff in totals
        assert bisect.bisect_left(totals, cutoff) <= (1 - pct / 100 + 0.001) * n
        assert bisect.bisect_right(totals, cutoff) >= (1 - pct / 100 - 0.001) * n


def assert_frequent_plates_found(result_df, plates: list, min_share: float):
    counts = Counter(plate for plate in plates if plate is not None)
    total = counts.total()
    estimates = collect_by_key(
        result_df, "vehicle_number", "approx_violations", "n_records"
    )
    heavy_hitters = {plate for plate, n in counts.items() if n >= min_share * total}
    assert heavy_hitters and heavy_hitters <= estimates.keys()
    for plate, estimate in estimates.items():
        assert counts[plate] >= min_share / 2 * total
        assert estimate == (
            pytest.approx(counts[plate], abs=min_share / 2 * total),
            total,
        )


def test_finds_frequent_plates_in_sample_city(spark, sample_city, scored_rows):
    result_df = vehicles.approx_frequent_vehicles(spark, sample_city)
    assert_frequent_plates_found(
        result_df, [row["vehicle_number"] for row in scored_rows], 0.0004
    )


def test_finds_frequent_plates_when_sketch_overflows(spark, many_partitions):
    plates = (
        [f"ONCE-{i}" for i in range(40_000)] + ["STAND-IN"] * 30_000 + [None, ""] * 2000
    )
    plates += [
        f"FLEET-{count}" for count in range(100, 1600, 100) for _ in range(count)
    ]
    random.Random(3).shuffle(plates)
    scored_df = make_df(spark, zip(plates), "vehicle_number string").repartition(5)
    assert_frequent_plates_found(
        sketches.frequent_vehicles(scored_df, min_share=0.01), plates, 0.01
    )
