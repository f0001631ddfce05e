"""Tests for the operators that keep large and skewed data distributed, and for the core jobs' query plans."""

import random
import re

import pytest
from pyspark.sql import functions as F

from kerbline.default_weights import OFFENCE_SEVERITIES
from kerbline.operators import ordering, skew
from kerbline.plans.catalog import JOBS
from kerbline.plans.run import ScoredDataDir
from kerbline.sources import tables
from kerbline.sources.scratch import materialize
from tests.cities import make_edge_case_records, write_city
from tests.support import (
    assert_same_rows,
    assert_same_tables,
    collect_by_key,
    run_sql_definition,
    make_df,
    record,
)


def explain_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_row_numbers_follow_sort_order_across_partitions(spark, many_partitions):
    values = random.Random(2).sample(range(10**6), 3000)
    df = make_df(
        spark, [(value, value % 3) for value in values], "value long, kind long"
    )
    numbered_df = ordering.with_row_number(df, [F.desc("value")], "place")
    assert collect_by_key(numbered_df, "place", "value") == dict(
        enumerate(sorted(values, reverse=True), 1)
    )
    group_numbered_df = ordering.with_group_row_number(
        df, ["kind"], ["value"], "place", start=0
    ).filter("kind = 1")
    assert collect_by_key(group_numbered_df, "place", "value") == dict(
        enumerate(sorted(value for value in values if value % 3 == 1))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_rows_are_joined_without_shuffle(
    spark, many_partitions, monkeypatch, how
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    df = spark.range(3000, numPartitions=6).selectExpr(
        "id", "array(-1, NULL, id % 50)[int(id % 3)] AS key"
    )
    lookup_df = materialize(
        df.groupBy("key").agg(F.expr("count(*) AS size")).filter("NOT key <=> 7")
    )
    joined_df = skew.join_lookup(df, lookup_df, ["key"], "size", how)
    assert_same_rows(
        joined_df,
        df.join(lookup_df, df.key.eqNullSafe(lookup_df.key), how).select(
            "id", df.key, "size"
        ),
    )
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    assert (
        len({partition_id for key, partition_id in key_partitions if key is None}) == 6
    )


def test_large_weight_lookup_is_joined_and_scores_match_sql(spark, tmp_path):
    severities = [
        *OFFENCE_SEVERITIES.items(),
        *((f"OFFENCE {n}", 1 + n % 5) for n in range(20_000)),
    ]
    records = [
        *make_edge_case_records(random.Random(3), 400),
        record(10**9, violation_type='["OFFENCE 19999"]'),
    ]
    city = write_city(tmp_path, violations=records, offence_severities=severities)
    assert tables.with_weight_tables(spark, city).weights.tables
    for job in ("score_violations", "stream_score_violations"):
        assert_same_tables(
            JOBS[job](spark, city).toArrow(), run_sql_definition(city, job)
        )


def test_jobs_with_scored_input_skip_raw_record_scan(
    spark, data_root, tmp_path, capsys
):
    city = str(data_root / "sf0.001")
    JOBS["score_violations"](spark, city, str(tmp_path))
    for job in ("zone_ranking", "zone_hour_panel", "zone_day_part_profile"):
        result_df = JOBS[job](
            spark, ScoredDataDir(city, f"{tmp_path}/scored_records.parquet")
        )
        assert not re.search(
            r"violations\.parquet|hashpartitioning\(created_at",
            explain_plan(result_df, capsys),
        )
        assert_same_tables(result_df.toArrow(), run_sql_definition(city, job))


def test_cleaning_deduplicates_once_and_reads_materialized_table(
    spark, sample_city, capsys
):
    assert not re.search(
        r"violations\.parquet|Exchange",
        explain_plan(JOBS["clean_violations"](spark, sample_city), capsys),
    )


def test_ranking_uses_column_pruning_pushdown_and_partial_deduplication(
    spark, sample_city, capsys
):
    plan = explain_plan(JOBS["zone_ranking"](spark, sample_city), capsys)
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert not re.search("location|police_station|modified|description", read_schema)
    assert "GreaterThanOrEqual(latitude,12.7)" in plan
    assert "row_number(), 1, Partial" in plan
    assert "AS labels" not in plan


@pytest.mark.parametrize(
    "job",
    [
        "violation_labels",
        "zone_metrics",
        "zone_dominant_values",
        "zone_hour_panel",
        "hourly_profile",
        "offender_concentration_curve",
        "local_time_ranking",
        "status_policy_ranking",
        "grid_size_comparison",
        "monthly_zone_ranking",
    ],
)
def test_job_scans_and_parses_once_and_stays_in_the_jvm(
    spark, sample_city, capsys, job
):
    plan = explain_plan(JOBS[job](spark, sample_city), capsys)
    assert plan.count("ReadSchema:") == 1
    assert plan.count("RLIKE(violation_type") == 1
    assert not re.search("Cartesian|NestedLoop|Python", plan)
