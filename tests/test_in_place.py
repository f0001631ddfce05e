"""Test that full records are shuffled only when duplicated or updated, and that results remain exact."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbline import incremental, session
from kerbline.operators import audit, cleaning, sieve, versions
from kerbline.operators.scoring import score_records
from kerbline.plans import dashboard
from kerbline.sources import store
from kerbline.sources.outputs import Outputs
from kerbline.sources.schemas import RECORD_FIELDS
from tests.cities import make_edge_case_records, make_edge_case_updates
from tests.support import (
    assert_same_rows,
    collect_column,
    make_df,
    with_read_counter,
    on_day,
    record,
)

LATER = "2026-02-01 00:00:00+00"


@pytest.fixture
def coarse_sieve(monkeypatch):
    """Shrink the prefilter's bitmap so that it produces many false positives."""
    monkeypatch.setattr(sieve, "WORD_INDEX_BITS", 1)


@pytest.fixture
def short_files(monkeypatch):
    monkeypatch.setattr(store, "MIN_ROWS_PER_FILE", 1)


def make_two_partition_df(spark, **overrides):
    """Build records 0 to 199 with the same date and location, 100 per partition."""
    constant_columns = {
        name: F.lit(value).cast(RECORD_FIELDS[name])
        for name, value in record(0, **overrides).items()
    }
    unique_columns = {
        "record_id": F.col("id"),
        "vehicle_number": F.col("id").cast("string"),
    }
    return (
        spark.range(200, numPartitions=2)
        .withColumns(constant_columns | unique_columns)
        .drop("id")
    )


def make_update_df(spark, record_id: int, **overrides):
    return make_df(
        spark,
        [record(record_id, update_id=1, modified_datetime=LATER, **overrides)],
        "violation_updates",
    )


def file_row_counts(table) -> list[int]:
    return collect_column(table.read().groupBy("_metadata.file_path").count(), "count")


def test_prefilter_has_no_false_negatives_and_preserves_partitions(
    spark, many_partitions, coarse_sieve
):
    df = spark.range(600, numPartitions=3).selectExpr(
        "id", "if(id = 0, -0D, nullif(double(id), 1)) AS key"
    )
    keys_df = make_df(
        spark, [(0.0,), (None,), *((float(n),) for n in range(2, 40))], "key double"
    )
    candidates_df, unmatched_df = sieve.prefilter_by_keys(df, keys_df, ["key"])
    assert set(range(40)) < set(collect_column(candidates_df, "id"))
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert {
        partition_id - n // 200
        for n, partition_id in unmatched_df.select(
            "id", F.spark_partition_id()
        ).collect()
    } == {0}


def test_stored_cleaning_flags_match_computed_flags_and_read_without_shuffle(
    spark, tmp_path, coarse_sieve, capsys
):
    records = make_edge_case_records(random.Random(5), 400)
    records_df = make_df(spark, records + records[:20])
    stored_df = audit.flag_cleaning_stages(records_df, store_in=str(tmp_path))
    assert_same_rows(stored_df, audit.flag_cleaning_stages(records_df))
    stored_df.explain("formatted")
    assert "hashpartitioning(created_at" not in capsys.readouterr().out


def test_upsert_shuffles_only_updated_records_until_small_files_need_compaction(
    spark, tmp_path, short_files, monkeypatch
):
    record_table = incremental.RecordTable(Outputs(spark, tmp_path).table("records"))
    record_table.create(make_two_partition_df(spark))
    assert file_row_counts(record_table.table) == [100, 100]
    record_table.upsert(make_update_df(spark, 7))
    assert file_row_counts(record_table.table) == [1, 99, 100]
    monkeypatch.setattr(store, "MIN_ROWS_PER_FILE", 100)
    record_table.upsert(make_update_df(spark, 8))
    assert file_row_counts(record_table.table) == [200]


def test_in_place_upsert_is_exact_despite_prefilter_false_positives(
    spark, tmp_path, short_files, coarse_sieve
):
    rng = random.Random(7)
    records = make_edge_case_records(rng, 300)
    records_df = make_df(spark, records)
    updates_df = make_df(
        spark, make_edge_case_updates(rng, records, 60), "violation_updates"
    )
    record_table = incremental.RecordTable(Outputs(spark, tmp_path).table("records"))
    record_table.create(records_df)
    record_table.upsert(updates_df)
    all_versions_df = versions.with_update_id(records_df).unionByName(
        updates_df.drop("delivered_at")
    )
    assert_same_rows(
        record_table.table.read(), versions.get_latest_versions(all_versions_df)
    )


def test_large_merge_scans_records_once_per_branch(spark, many_partitions):
    records_df, read_counter = with_read_counter(make_df(spark, map(record, range(50))))
    assert (
        len(versions.merge_updates(records_df, make_update_df(spark, 7)).collect())
        == 50
    )
    assert read_counter.value == 2 * 50


def test_merge_preserves_null_ids_and_duplicate_ids_without_updates(
    spark, coarse_sieve
):
    record_ids = [None, *range(200)]
    updated_ids = [None, *range(100)]
    updates_df = make_df(
        spark,
        [record(n, update_id=1, modified_datetime=LATER) for n in updated_ids * 2],
        "violation_updates",
    )
    records_df = make_df(spark, map(record, record_ids * 2))

    def count_merged_versions(*dfs) -> Counter:
        return Counter(
            map(
                tuple,
                versions.merge_updates(*dfs).select("record_id", "update_id").collect(),
            )
        )

    expected_updates = {(n, 1): 1 for n in updated_ids}
    assert count_merged_versions(records_df, updates_df) == expected_updates | {
        (n, None): 2 for n in [None, *range(100, 200)]
    }
    assert count_merged_versions(records_df.limit(0), updates_df) == expected_updates
    assert count_merged_versions(records_df, updates_df.limit(0)) == {
        (n, None): 2 for n in record_ids
    }


def test_small_splits_restores_config_only_when_outermost_context_exits(spark):
    config_key = "spark.sql.files.maxPartitionBytes"
    with session.small_splits(spark):
        with session.small_splits(spark):
            pass
        assert spark.conf.get(config_key) == str(session.SMALL_SPLIT_BYTES)
    assert spark.conf.get(config_key, None) is None


def test_daily_rebuild_and_restate_do_not_shuffle_unchanged_records(
    spark, tmp_path, short_files
):
    scored_store = incremental.ScoredRecordStore(Outputs(spark, tmp_path))
    scored_store.rebuild(make_two_partition_df(spark))
    assert (
        file_row_counts(scored_store.records.by_day)
        == file_row_counts(scored_store.table)
        == [100, 100]
    )
    scored_store.restate(make_update_df(spark, 7))
    assert file_row_counts(scored_store.records.by_day) == [1, 99, 100]


def test_in_place_restate_matches_full_recompute(
    spark, tmp_path, short_files, coarse_sieve
):
    rng = random.Random(11)
    records = make_edge_case_records(rng, 200)
    records_df = make_df(spark, records)
    updates_df = make_df(
        spark, make_edge_case_updates(rng, records, 50), "violation_updates"
    )
    scored_store = incremental.ScoredRecordStore(Outputs(spark, tmp_path))
    scored_store.rebuild(records_df.coalesce(2))
    scored_store.restate(updates_df)
    assert_same_rows(
        scored_store.table.read(),
        score_records(versions.merge_updates(records_df, updates_df)).drop("update_id"),
    )


def test_dashboard_groups_only_duplicated_records(spark, tmp_path, monkeypatch):
    original_deduplicate = cleaning.counted_first_copies
    grouped_ids = []

    def deduplicate_spy(events_df):
        grouped_ids.extend(collect_column(events_df, "record_id"))
        return original_deduplicate(events_df)

    monkeypatch.setattr(cleaning, "counted_first_copies", deduplicate_spy)
    records_df = make_df(
        spark, [*map(record, range(50)), record(50, vehicle_number="PLATE-3")]
    )
    scored_df, summary_df = dashboard.store_scores(records_df, Outputs(spark, tmp_path))
    assert grouped_ids == [3, 50]
    assert_same_rows(scored_df, score_records(records_df))
    assert summary_df.first()[:3] == (51, 50, 50)


def test_unique_records_are_quarantined_without_shuffle(spark, many_partitions):
    plate_with_duplicate = F.expr("if(record_id = 150, '3', vehicle_number)")
    records_df = make_two_partition_df(spark, validation_status="rejected").withColumn(
        "vehicle_number", plate_with_duplicate
    )
    dropped_df = audit.dropped_records(records_df).select(
        "record_id", "reason", "first_record_id", F.spark_partition_id()
    )
    actual = sorted(dropped_df.collect())
    expected = [
        (n, "repeat", 3) if n == 150 else (n, "invalid_status", None)
        for n in range(200)
    ]
    assert [row[:3] for row in actual] == expected
    assert [n for n, *_, partition_id in actual if partition_id != n // 100] == [3, 150]


def test_zone_refresh_does_not_shuffle_scores_of_unaffected_days(
    spark, tmp_path, short_files
):
    zone_store = incremental.ZoneStore(Outputs(spark, tmp_path))
    zone_store.rebuild(make_two_partition_df(spark))
    zone_store.refresh(make_update_df(spark, 500, **on_day(9)))
    assert file_row_counts(zone_store.scores) == [1, 200]
    assert collect_column(zone_store.metrics.read(), "total_violations") == [201]
