from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbline.operators import corridors, reports, zone_views, zones
from kerbline.operators.scoring import score_records
from kerbline.operators.zone_views import Search
from kerbline.plans.run import JobContext
from kerbline.settings import TIERS
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_column,
    make_df,
    make_hotspot_records,
    in_cell,
    record,
)


def ranking(spark, records):
    return zones.rank_zones(zones.zone_metrics(score_records(make_df(spark, records))))


def test_hotspot_requires_ten_records_on_three_days_and_single_hotspot_is_low_tier(
    spark,
):
    records = (
        make_hotspot_records(0, 10, **in_cell(0))
        + make_hotspot_records(100, 9, **in_cell(1))
        + make_hotspot_records(200, 10, days=2, **in_cell(2))
    )
    actual = collect_by_key(
        ranking(spark, records), "cluster_id", *zones.RANKING_COLUMNS
    )
    assert actual == {"9600_55900": (0.0, 1, "Low")}


@pytest.mark.parametrize(
    ("n_zones", "tier_sizes"), [(10, [1, 2, 3, 4]), (9, [0, 2, 3, 4])]
)
def test_ranks_and_tiers_break_ties_by_cluster_id(spark, n_zones, tier_sizes):
    records = [
        row
        for grid_row in range(n_zones)
        for row in make_hotspot_records(100 * grid_row, 10, **in_cell(grid_row))
    ]
    ranked_zones = ranking(spark, records).orderBy("cluster_id").collect()
    assert [zone.priority_rank for zone in ranked_zones] == list(range(1, n_zones + 1))
    assert [
        Counter(zone.priority_tier for zone in ranked_zones)[tier] for tier in TIERS
    ] == tier_sizes


@pytest.mark.parametrize("by", [[], ["month"]])
def test_distributed_ranking_matches_single_task_ranking(
    spark, sample_city, many_partitions, monkeypatch, by
):
    metrics_df = zones.zone_metrics(
        JobContext(spark, sample_city).stored_scores("month"), by=by
    )
    single_task_df = zones.rank_zones(metrics_df, by=by)
    monkeypatch.setattr(zones, "MAX_CELLS_SORTED_IN_ONE_TASK", 0)
    assert_same_rows(zones.rank_zones(metrics_df, by=by), single_task_df)


def test_dominant_values_skip_nulls_and_break_ties_by_code_point(spark):
    records = [
        record(
            i,
            police_station=station,
            location=None,
            vehicle_type=None,
            violation_type=labels,
        )
        for i, (station, labels) in enumerate(
            [
                ("b", '["NO PARKING","X","X","X"]'),
                ("a", '"NO PARKING"'),
                ("C", '"WRONG PARKING"'),
            ]
            + [(None, '"DOUBLE PARKING"')] * 2
        )
    ]
    dominant_df = zones.dominant_values(score_records(make_df(spark, records))).select(
        *zones.DOMINANT_VALUES
    )
    assert tuple(dominant_df.first()) == ("C", None, "No Junction", "Unknown", "X")


def test_search_is_literal_case_insensitive_and_returns_top_ranked_matches(spark):
    zone_rows = [
        (1, "Critical", "CAFÉ Row (E. side)", "North"),
        (2, "Low", None, "Market"),
        (3, "Low", "a.*", "market"),
    ]
    schema = "priority_rank long, priority_tier string, sample_location string, dominant_police_station string"
    searches = [
        Search("café"),
        Search("cafe"),
        Search("(e."),
        Search(".*"),
        Search("MARKET", "Low"),
        Search(),
    ]
    matches_df = zone_views.search_zones(
        make_df(spark, zone_rows, schema), searches, limit=2
    )
    ranks_df = matches_df.groupBy("search_no").agg(
        F.sort_array(F.collect_list("priority_rank")).alias("ranks")
    )
    assert collect_by_key(ranks_df, "search_no", "ranks") == {
        1: [1],
        3: [1],
        4: [3],
        5: [2, 3],
        6: [1, 2],
    }


def test_corridors_connect_diagonally_but_not_through_low_tier_zones(spark):
    zone_rows = [
        ("a", 2, "High", 0, 0),
        ("b", 1, "Critical", 1, -1),
        ("c", 9, "Low", 2, 0),
        ("d", 3, "High", 3, 0),
    ]
    schema = "cluster_id string, priority_rank long, priority_tier string, grid_lat_idx long, grid_lon_idx long"
    corridors_df = corridors.find_hotspot_corridors(
        make_df(spark, zone_rows, schema).withColumn("cis_milli", F.lit(1500))
    )
    actual = collect_by_key(
        corridors_df, "cluster_id", "corridor_id", "corridor_zones", "corridor_cis"
    )
    assert actual == {"a": ("b", 2, 3.0), "b": ("b", 2, 3.0), "d": ("d", 1, 1.5)}


def test_vehicle_mix_keeps_others_bucket_separate_from_type_named_others(spark):
    vehicle_types = ["Others", "Others", "CAR", "VAN", None]
    scored_df = score_records(
        make_df(
            spark,
            [record(i, vehicle_type=name) for i, name in enumerate(vehicle_types)],
        )
    )
    mix = collect_by_key(
        reports.vehicle_mix_with_other(scored_df, k=2), "slot", "label", "count"
    )
    assert mix == {1: ("Others", 2), 2: ("CAR", 1), 3: ("Others", 1)}
    assert collect_column(
        reports.vehicle_mix_with_other(scored_df), "count", order_by="slot"
    ) == [2, 1, 1, 0]


def test_ranking_is_independent_of_partitioning(spark, sample_city, many_partitions):
    records_df = JobContext(spark, sample_city).table("violations")

    def collect_ranking(df):
        return sorted(zones.rank_zones(zones.zone_metrics(score_records(df))).collect())

    assert collect_ranking(records_df.repartition(7)) == collect_ranking(records_df)
