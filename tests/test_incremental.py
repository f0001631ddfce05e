import datetime
import random

import pytest

from kerbline import incremental
from kerbline.operators import versions
from kerbline.operators.scoring import score_records
from kerbline.operators.zones import rank_zones, zone_metrics
from kerbline.sources.files import Folder
from kerbline.sources.outputs import Outputs
from kerbline.sources.store import StoredTable
from tests.cities import START, make_edge_case_records, make_edge_case_updates
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_column,
    make_df,
    make_hotspot_records,
    in_cell,
    on_day,
    record,
    corrupt_files,
)

LATER = "2026-02-01 00:00:00+00"


def update(update_id: int, base_record: dict, **overrides) -> dict:
    return (
        base_record | {"update_id": update_id, "modified_datetime": LATER} | overrides
    )


def test_merge_replaces_entire_record_with_latest_version(spark):
    records = [
        record(1),
        record(2),
        record(3),
        record(4, modified_datetime="unreadable"),
        record(5),
    ]
    updates = [
        update(10, record(1), police_station=None),
        update(11, record(1), modified_datetime="2026-02-01 05:00:00+05:30"),
        update(12, record(2), modified_datetime=None),
        update(13, record(3), modified_datetime="2026-01-05T09:00:00Z"),
        update(15, record(4), modified_datetime=None),
        update(14, record(4), modified_datetime="also unreadable"),
        update(16, record(6)),
        update(16, record(6)),
    ]
    merged_df = versions.merge_updates(
        make_df(spark, records), make_df(spark, updates, "violation_updates")
    )
    assert collect_by_key(merged_df, "record_id", "update_id") == {
        1: 10,
        2: None,
        3: 13,
        4: 15,
        5: None,
        6: 16,
    }
    assert merged_df.filter("record_id = 1").first().police_station is None


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    record_table = incremental.RecordTable(StoredTable(spark, tmp_path))
    record_table.create_if_absent(
        make_df(spark, [record(1), record(10**6), record(2**63 - 1)])
    )
    files_before = set(record_table.table.read().inputFiles())
    record_table.upsert(
        make_df(spark, [update(1, record(10**6 + 1))], "violation_updates")
    )
    assert len(files_before & set(record_table.table.read().inputFiles())) == 2
    assert collect_column(record_table.table.read(), "record_id") == [
        1,
        10**6,
        10**6 + 1,
        2**63 - 1,
    ]


def test_interrupted_upsert_leaves_table_readable_and_completes_on_restart(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(23)
    records = make_edge_case_records(rng, 150)
    records_df = make_df(spark, records)
    updates_df = make_df(
        spark, make_edge_case_updates(rng, records, 60), "violation_updates"
    )
    record_table = incremental.RecordTable(StoredTable(spark, tmp_path))
    record_table.create_if_absent(records_df)
    record_table.upsert(updates_df.filter("update_id >= 40"))

    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_text", raise_interrupted)
        record_table.upsert_deliveries(updates_df)
    assert_same_rows(
        record_table.table.read(),
        versions.merge_updates(records_df, updates_df.filter("update_id >= 40")),
    )

    restarted_table = incremental.RecordTable(StoredTable(spark, tmp_path))
    restarted_table.create_if_absent(records_df)
    restarted_table.upsert_deliveries(updates_df)
    assert_same_rows(
        restarted_table.table.read(), versions.merge_updates(records_df, updates_df)
    )


def test_upsert_deliveries_commits_once_per_delivery(spark, tmp_path):
    record_table = incremental.RecordTable(StoredTable(spark, tmp_path))
    record_table.create_if_absent(
        make_df(spark, [record(0)]).select("record_id", "modified_datetime")
    )
    daily_updates = [
        update(n, record(n), delivered_at=START + datetime.timedelta(days=n))
        for n in range(40)
    ]
    record_table.upsert_deliveries(make_df(spark, daily_updates, "violation_updates"))
    assert (
        max(int(commit.stem) for commit in (tmp_path / "_commits").glob("*.json"))
        == 1 + 40
    )
    assert collect_column(record_table.table.read(), "update_id") == list(range(40))


@pytest.fixture(scope="module")
def revised_city(spark):
    """Return records plus updates that lower a maximum, empty a cell and a day, and create and resolve a duplicate."""
    max_impact_record = record(50, **on_day(1), **in_cell(0), vehicle_type="HGV")
    isolated_record = record(51, **on_day(9), **in_cell(5))
    first_duplicate = record(
        52,
        **on_day(2),
        **in_cell(0),
        vehicle_number="TWICE",
        validation_status="rejected"
    )
    second_duplicate = first_duplicate | {"record_id": 53, "validation_status": None}
    records = [
        *make_hotspot_records(100, 10, **in_cell(0)),
        *make_hotspot_records(200, 10, **in_cell(1)),
        *make_hotspot_records(300, 12, **in_cell(2)),
    ]
    updates = [
        update(1, max_impact_record, validation_status="rejected"),
        update(2, isolated_record, **on_day(1), **in_cell(6)),
        update(3, first_duplicate, vehicle_number="CORRECTED"),
        update(4, records[13], vehicle_number=records[10]["vehicle_number"]),
        update(
            5,
            records[22],
            validation_status="rejected",
            modified_datetime="2020-01-01 00:00:00",
        ),
    ]
    return make_df(
        spark,
        [
            max_impact_record,
            isolated_record,
            first_duplicate,
            second_duplicate,
            *records,
        ],
    ), make_df(spark, updates, "violation_updates")


def test_zone_refresh_matches_full_recompute_after_failure(
    spark, tmp_path, revised_city, monkeypatch
):
    zone_store = incremental.ZoneStore(Outputs(spark, tmp_path))
    zone_store.rebuild(revised_city[0])
    corrupt_files(zone_store.records.by_day.read(["2026-01-03"]).inputFiles())
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(zone_store.metrics, "replace", None)
        zone_store.refresh(revised_city[1])
    for _ in range(2):
        zone_store.refresh(revised_city[1])
    expected_df = zone_metrics(score_records(versions.merge_updates(*revised_city)))
    assert_same_rows(zone_store.metrics.read(), expected_df)
    assert_same_rows(zone_store.ranking.read(), rank_zones(expected_df))
    assert collect_by_key(
        zone_store.ranking.read(), "cluster_id", "total_violations"
    ) == {"9600_55900": 11, "9602_55900": 12}


def test_successive_batches_read_and_restate_only_affected_days(
    spark, tmp_path, revised_city
):
    records_df, first_batch_df = revised_city
    scored_store = incremental.ScoredRecordStore(Outputs(spark, tmp_path))
    scored_store.rebuild(records_df)
    unaffected_files = scored_store.table.read(["2026-01-03"]).inputFiles()
    corrupt_files(scored_store.records.by_day.read(["2026-01-03"]).inputFiles())
    assert scored_store.restate(first_batch_df) == [
        "2026-01-01",
        "2026-01-02",
        "2026-01-09",
    ]
    assert scored_store.restate(first_batch_df) == []
    assert scored_store.table.read(["2026-01-09"]).isEmpty()

    date_updates = [
        update(6, record(51, **on_day(4))),
        update(7, record(52, created_datetime="unreadable")),
    ]
    second_batch_df = make_df(spark, date_updates, "violation_updates")
    restated_partitions = incremental.ScoredRecordStore(
        Outputs(spark, tmp_path)
    ).restate(second_batch_df)
    assert restated_partitions == [
        "2026-01-01",
        "2026-01-02",
        "2026-01-04",
        incremental.UNDATED_PARTITION,
    ]
    merged_df = versions.merge_updates(
        records_df, first_batch_df.union(second_batch_df)
    )
    assert_same_rows(
        scored_store.table.read(), score_records(merged_df).drop("update_id")
    )
    assert (
        unaffected_files
        and scored_store.table.read(["2026-01-03"]).inputFiles() == unaffected_files
    )
