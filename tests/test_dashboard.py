import random

import pyarrow.parquet as pq
import pytest

from kerbline.operators import reports
from kerbline.operators.scoring import CELL, score_records
from kerbline.plans import dashboard, vehicles
from kerbline.sources.outputs import Outputs
from kerbline.sources.scratch import materialize
from tests.cities import make_edge_case_records, write_city
from tests.support import (
    assert_same_rows,
    collect_by_key,
    run_sql_definition,
    make_df,
    make_hotspot_records,
    with_read_counter,
    read_published_json,
)

SQL_DEFINITION_BY_OUTPUT = {
    "hotspot_zones": "hotspot_zones_export",
    "chronic_offender_analysis": "top_chronic_offenders",
    "metadata": "run_metadata",
}


def test_second_edition_overwrites_first_at_same_paths(spark, data_root, tmp_path):
    city_dir = str(data_root / "sf0.001")
    output_dir = tmp_path / "out"
    road_tables = {
        name: pq.read_table(f"{city_dir}/{name}.parquet").to_pylist()
        for name in ("road_nodes", "road_edges")
    }
    corrected_dir = write_city(
        tmp_path,
        violations=run_sql_definition(city_dir, "merge_violation_updates").to_pylist(),
        **road_tables,
    )
    editions_df = dashboard.dashboard_refresh(spark, city_dir, str(output_dir))

    for edition, input_dir in enumerate([city_dir, corrected_dir], 1):
        n_critical = (
            run_sql_definition(input_dir, "zone_ranking")["priority_tier"]
            .to_pylist()
            .count("Critical")
        )
        expected = {
            "dispatch_routes": (min(n_critical, 10) + 2 if n_critical >= 5 else 0, None)
        }
        for name in dashboard.DASHBOARD_FILES.keys() - expected.keys():
            sql_result = run_sql_definition(
                input_dir, SQL_DEFINITION_BY_OUTPUT.get(name, name)
            )
            total_cis = (
                pytest.approx(sum(sql_result["total_cis"].to_pylist()))
                if "total_cis" in sql_result.column_names
                else None
            )
            expected[name] = (sql_result.num_rows, total_cis)
        assert (
            collect_by_key(
                editions_df.filter(f"edition = {edition}"),
                "artifact",
                "n_items",
                "total_cis",
            )
            == expected
        )

    assert (
        read_published_json(output_dir, "daily_trend")
        == run_sql_definition(corrected_dir, "daily_trend").sort_by("date").to_pylist()
    )
    assert [
        read_published_json(output_dir, "metadata")[0]["data_summary"]
    ] == run_sql_definition(corrected_dir, "run_metadata").to_pylist()
    stored_scores = pq.read_table(output_dir / "scored_records.parquet")
    assert (
        stored_scores.num_rows
        == run_sql_definition(corrected_dir, "score_violations").num_rows
    )


def test_publishing_all_nine_files_scans_scored_records_five_times(spark, tmp_path):
    outputs = Outputs(spark, tmp_path)
    records_df = make_df(
        spark,
        make_hotspot_records(0, 12) + make_hotspot_records(12, 3, vehicle_number="V"),
    )
    stored_df, summary_df = dashboard.store_scores(records_df, outputs)
    scored_df, read_counter = with_read_counter(stored_df)
    dashboard.publish_dashboard(scored_df, summary_df, None, outputs)
    assert read_counter.value == 5 * 15


@pytest.mark.parametrize("n_records", [0, 300])
def test_preaggregated_reports_match_record_level_reports_with_nulls_and_duplicates(
    spark, n_records
):
    irregular_records = make_hotspot_records(
        9000,
        2,
        police_station=None,
        vehicle_type=None,
        violation_type='["NO PARKING", "NO PARKING"]',
    )
    base_df = score_records(
        make_df(
            spark,
            (irregular_records + make_edge_case_records(random.Random(3), 300))[
                :n_records
            ],
        )
    )
    scored_df = materialize(base_df.union(base_df))
    by_time_df, by_location_df, by_type_df = reports.aggregate_records(scored_df)
    for report, aggregated_df in [
        (reports.hour_dow_heatmap, by_time_df),
        (reports.daily_trend, by_time_df),
        (reports.station_summary, by_location_df),
        (lambda df: df.select(*CELL).distinct(), by_location_df),
        (reports.violation_breakdown, by_type_df),
        (reports.vehicle_breakdown, by_type_df),
    ]:
        assert_same_rows(report(aggregated_df), report(scored_df))


def test_offender_report_counts_duplicates_and_null_locations_but_excludes_null_plates(
    spark, tmp_path
):
    # The plates and the address are synthetic test data.
    rows = [
        (1, "A", None, 1000),
        (2, "A", "Mill Lane", 500),
        (3, "B", None, 500),
        *[(4, None, None, 9000)] * 3,
    ]
    scored_df = make_df(
        spark,
        rows * 2,
        "record_id bigint, vehicle_number string, location string, cis_milli bigint",
    )
    shares_df = vehicles.publish_offender_report(
        scored_df, Outputs(spark, tmp_path), "report"
    )
    assert [row[4:] for row in shares_df.collect()] == [(1, 50, 75, 2)]
    assert read_published_json(tmp_path, "report")[0]["top_chronic_offenders"] == [
        {
            "vehicle_number": "A",
            "offender_rank": 1,
            "n_violations": 4,
            "total_cis": 3,
            "zones_hit": [None, "Mill Lane"],
        }
    ]
