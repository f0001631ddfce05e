import datetime
import logging
import math

from kerbline.operators import audit, cleaning, scoring
from kerbline.plans.records import clean_violations
from kerbline.settings import Settings, Weights
from tests.cities import write_city
from tests.support import collect_by_key, collect_column, make_df, on_day, record

# One valid record that gets scored, followed by records covering each drop reason.
CLEANING_CASES = [
    record(1, vehicle_number="A"),
    record(2, created_datetime="never", latitude=None),
    record(
        3,
        vehicle_number="A",
        created_datetime="2026-01-05T13:30:00+05:30",
        validation_status="rejected",
    ),
    record(4, vehicle_number=None, latitude=None, validation_status="rejected"),
    record(5, vehicle_number=None, latitude=math.nan),
    record(6, validation_status="duplicate", violation_type=None),
    record(7, violation_type="NO PARKING"),
    record(8, violation_type='["DEFECTIVE NUMBER PLATE"]'),
]


def clean_ids(spark, records) -> list[int]:
    return collect_column(cleaning.clean_records(make_df(spark, records)), "record_id")


def test_deduplication_picks_first_record_even_if_rejected(spark):
    records = [
        record(2, vehicle_number="A"),
        record(1, vehicle_number="A", validation_status="rejected"),
        record(4, vehicle_number=None),
        record(3, vehicle_number=None),
        record(5, vehicle_number=None, created_datetime="2026-01-05 08:00:01+00"),
    ]
    assert clean_ids(spark, records) == [3, 5]


def test_city_bounding_box_is_inclusive(spark):
    latitudes = [12.7, 13.3, 13.3001, None, math.nan]
    assert clean_ids(
        spark, [record(i, latitude=lat) for i, lat in enumerate(latitudes)]
    ) == [0, 1]


def test_invalid_status_filter_requires_exact_match(spark):
    statuses = [None, "Rejected", "rejected ", "rejected", "duplicate"]
    records = [record(i, validation_status=status) for i, status in enumerate(statuses)]
    assert clean_ids(spark, records) == [0, 1, 2]


def test_date_parts_use_configured_time_zone(spark):
    records_df = make_df(
        spark, [record(1, created_datetime="2024-01-01 02:00:00+05:30")]
    )

    def get_date_parts(time_zone: str) -> tuple:
        cleaned_df = cleaning.clean_records(records_df, Settings(time_zone=time_zone))
        return tuple(
            cleaned_df.select("date", "hour", "month", "dow", "is_weekend").first()
        )

    assert get_date_parts("UTC") == (datetime.date(2023, 12, 31), 20, 12, 6, 1)
    assert get_date_parts("Asia/Kolkata") == (datetime.date(2024, 1, 1), 2, 1, 0, 0)


def test_scores_match_hand_calculated_values(spark):
    cases = [
        ('["DOUBLE PARKING"]', "HGV", 8, 37.5),
        ('["PARKING ON FOOTPATH"]', "SCOOTER", 3, 0.6),
        ('["NO PARKING","WRONG PARKING"]', "CAR", 12, 8.1),
        ('["WRONG PARKING","DEFECTIVE NUMBER PLATE"]', "PASSENGER AUTO", 22, 5.76),
        ('["NO PARKING"]', "MINI LORRY", 23, 2.64),
        ('["PARKING IN A MAIN ROAD"]', None, 10, 15.0),
        ("['NO PARKING']", "hgv", 6, 1.8),
        ('["DEFECTIVE NUMBER PLATE"]', "CAR", 8, None),
        ('["no parking"]', "CAR", 8, None),
    ]
    records = [
        record(i, violation_type=labels, vehicle_type=vehicle_type, **on_day(5, hour))
        for i, (labels, vehicle_type, hour, _) in enumerate(cases)
    ]
    scores = collect_by_key(
        scoring.score_records(make_df(spark, records)), "record_id", "cis"
    )
    assert [scores.get(i) for i in range(len(cases))] == [case[-1] for case in cases]


def test_custom_weights_support_higher_precision_and_quotes_in_labels(spark):
    weights = Weights(
        severities={"DOCTOR'S BAY": 3, "A\\B": 1},
        footprints={"CAR": 1.2344},
        traffic_from_hour={0: 1},
    )
    raw_labels = ['["DOCTOR\'S BAY"]', "['DOCTOR'S BAY']", r'["A\\B"]', r'["A\B"]']
    records_df = make_df(
        spark, [record(i, violation_type=text) for i, text in enumerate(raw_labels)]
    )
    scores = collect_by_key(
        scoring.score_records(records_df, Settings(weights=weights)), "record_id", "cis"
    )
    assert scores == {0: 3.703, 2: 1.234, 3: 1.234}


def test_records_without_labels_can_be_filtered_out(spark):
    labelled_df = scoring.filter_labelled(
        scoring.with_labels(make_df(spark, CLEANING_CASES[4:]))
    )
    assert collect_by_key(labelled_df, "record_id", "n_violations") == {5: 1, 8: 1}


def test_dropped_record_gets_first_matching_reason(spark):
    assert collect_by_key(
        audit.dropped_records(make_df(spark, CLEANING_CASES)),
        "record_id",
        "reason",
        "first_record_id",
    ) == {
        2: ("bad_time", None),
        3: ("repeat", 1),
        4: ("outside_box", None),
        5: ("repeat", 4),
        6: ("invalid_status", None),
        7: ("no_labels", None),
        8: ("zero_score", None),
    }


def test_cleaning_funnel_counts_each_dropped_record_once(spark):
    records_df = make_df(spark, CLEANING_CASES)
    funnel_df = audit.build_cleaning_funnel(
        audit.count_rows_by_stage(audit.flag_cleaning_stages(records_df))
    )
    assert [tuple(row[2:]) for row in funnel_df.collect()] == [
        (8, 0),
        (7, 1),
        (5, 2),
        (4, 1),
        (3, 1),
        (2, 1),
        (1, 1),
    ]


def test_median_score_is_interpolated_for_even_count(spark):
    records = [record(hour, **on_day(5, hour)) for hour in (3, 8, 12, 21)] + [
        record(9, violation_type='["OTHER"]')
    ]
    distribution = audit.compute_score_distribution(
        audit.flag_cleaning_stages(make_df(spark, records))
    ).first()
    assert tuple(distribution) == (1, 4, 4.575, 4.5, 7.5)


def test_cleaning_logs_duplicate_and_invalid_record_counts(spark, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "kerbline"):
        clean_violations(spark, write_city(tmp_path, violations=CLEANING_CASES))
    assert "2 resent copies and 1 invalid records" in caplog.text
