import datetime

import pytest

from kerbline.operators import patrol_log
from tests.support import collect_by_key, make_df

SCORED_SCHEMA = "cluster_id string, created_at timestamp, date date, cis_milli long"


def utc_timestamp(day: int, hour: float = 0) -> datetime.datetime:
    return datetime.datetime(2026, 1, day, tzinfo=datetime.UTC) + datetime.timedelta(
        hours=hour
    )


def run(spark, operator, violations: list[tuple], visits: list[tuple], **options):
    scored_df = make_df(
        spark,
        [
            (cell, created_at, created_at.date(), 1000 * cis)
            for cell, created_at, cis in violations
        ],
        SCORED_SCHEMA,
    )
    visits_df = make_df(
        spark,
        [
            (1, cell, "UNIT-1", arrived_at, left_at)
            for cell, arrived_at, left_at in visits
        ],
        "patrol_visits",
    )
    return operator(
        scored_df, scored_df.select("cluster_id").distinct(), visits_df, **options
    )


def test_coverage_merges_overlapping_visits_and_clips_to_record_date_range(spark):
    violations = [
        ("A", utc_timestamp(5, 8), 1),
        ("A", utc_timestamp(5, 9.5), 2),
        ("A", utc_timestamp(5, 9.25), 4),
        ("A", utc_timestamp(6, 8), 8),
        ("B", utc_timestamp(6, 8), 16),
    ]
    overlapping_visits = [
        ("A", utc_timestamp(5, 8), utc_timestamp(5, 9.25)),
        ("A", utc_timestamp(5, 8.25), utc_timestamp(5, 8.5)),
        ("A", utc_timestamp(5, 8.75), utc_timestamp(5, 9.5)),
    ]
    boundary_visits = [
        ("A", utc_timestamp(1), utc_timestamp(5, 0.5)),
        ("A", utc_timestamp(6, 23.75), utc_timestamp(20)),
    ]
    zero_coverage_visits = [
        ("A", utc_timestamp(6, 8), utc_timestamp(6, 8)),
        ("A", utc_timestamp(6, 9), utc_timestamp(6, 7)),
        ("A", utc_timestamp(6), None),
        ("A ", utc_timestamp(6), utc_timestamp(7)),
    ]
    coverage_df = run(
        spark,
        patrol_log.patrol_coverage,
        violations,
        2 * overlapping_visits + boundary_visits + zero_coverage_visits,
    )
    coverage_by_hour = collect_by_key(
        coverage_df.filter("cluster_id = 'A'"), *coverage_df.columns[1:]
    )
    assert coverage_df.count() == 48
    assert {
        hour: row for hour, row in coverage_by_hour.items() if row != (0, 0, 0, 0, None)
    } == {
        0: (0.5, 0, 0, 0, 0),
        8: (1, 9, 1, 1, 1),
        9: (0.5, 6, 1, 4, 8),
        23: (0.25, 0, 0, 0, 0),
    }


def test_patrol_effect_uses_unpatrolled_controls_with_closest_baseline_impact(spark):
    controls = {
        "c1": (8, 4),
        "c2": (12, 99),
        "c3": (8, 99),
        "c4": (10, 5),
        "c5": (1, 99),
    }
    impacts = {"P": (10, 3), "early": (10, 99), **controls}
    violations = [
        (cell, utc_timestamp(day), cis)
        for cell, before_after in impacts.items()
        for day, cis in zip((8, 12), before_after)
    ]
    visits = [
        ("P", utc_timestamp(10, 23), utc_timestamp(11)),
        ("P", utc_timestamp(9), utc_timestamp(8)),
        ("P", utc_timestamp(12), utc_timestamp(12)),
        ("early", utc_timestamp(9), utc_timestamp(9)),
    ]
    violations.append(("P", utc_timestamp(10), 50))
    (effect,) = run(
        spark, patrol_log.patrol_effect, violations, visits, days=2, n_controls=2
    ).collect()
    assert effect[:2] == ("P", datetime.date(2026, 1, 10))
    assert effect[2:] == pytest.approx((10, 3, 18, 9, 5, 40, 40))
