"""Incremental table maintenance that recomputes only the data affected by incoming updates.

Each step is atomic and idempotent, so an interrupted job can be recovered by
rerunning it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import local_date
from kerbline.operators import versions
from kerbline.operators.cleaning import parse_records, filter_to_bounding_box
from kerbline.operators.ordering import collect_partition_values
from kerbline.operators.scoring import (
    CELL,
    score_records,
    score_records_split,
    with_cell,
)
from kerbline.operators.sieve import prefilter_by_keys
from kerbline.operators.zones import rank_zones, zone_metrics
from kerbline.session import run_concurrently
from kerbline.settings import DEFAULT_SETTINGS, Settings
from kerbline.sources.outputs import Outputs
from kerbline.sources.schemas import RECORD_FIELDS
from kerbline.sources.scratch import materialize
from kerbline.sources.store import StoredTable, arrange_for_partitioned_write

RECORD_BUCKETS = 1024
MIN_IDS_PER_BUCKET = 50_000
CELL_BUCKETS = 32
MAX_BROADCAST_CELL_DAYS = 1_000_000

# Partition for records whose creation timestamp cannot be parsed.
UNDATED_PARTITION = "undated"

_INDEX_COLUMNS = (
    "record_id",
    "update_id",
    "modified_datetime",
    "latitude",
    "longitude",
    "day",
)


class RecordTable:
    """Stores the latest version of each record, bucketed by id range.

    Most updates target recent records, whose ids are close together, so each batch rewrites only a few buckets.
    """

    def __init__(self, table: StoredTable):
        self.table = table

    def create_if_absent(self, records: DataFrame) -> None:
        """Run the initial load unless the table exists, since an earlier run may have merged updates into it."""
        if not self.table.exists:
            self.create(records)

    def create(self, records: DataFrame) -> None:
        """Create or overwrite the table with `records`."""
        ids_per_bucket = max(
            MIN_IDS_PER_BUCKET, math.ceil(records.count() / RECORD_BUCKETS)
        )
        bucketed = versions.with_update_id(records).withColumn(
            "bucket", _record_bucket(ids_per_bucket)
        )
        partitioned = arrange_for_partitioned_write(bucketed, "bucket", bucketed)
        self.table.replace(
            partitioned,
            partition_by="bucket",
            gather=False,
            ids_per_bucket=ids_per_bucket,
        )

    def upsert(self, updates: DataFrame) -> list[int]:
        """Upsert one batch of updates and return the affected buckets."""
        bucketed = self._bucketed(updates)
        if affected_buckets := collect_partition_values(bucketed, "bucket"):
            existing = self.table.read(affected_buckets)
            merged = arrange_for_partitioned_write(
                existing, "bucket", *versions.merge_updates_split(existing, bucketed)
            )
            self.table.replace_partitions(
                merged, "bucket", affected_buckets, gather=False
            )
        return affected_buckets

    def upsert_deliveries(self, updates: DataFrame) -> None:
        """Upsert update batches in `delivered_at` order, committing after each one."""
        for micros in collect_partition_values(
            updates.select(F.unix_micros("delivered_at").alias("micros")), "micros"
        ):
            self.upsert(
                updates.filter(
                    F.col("delivered_at") == F.timestamp_micros(F.lit(micros))
                )
            )

    def buckets_of(self, df: DataFrame) -> DataFrame:
        """Read all records from the buckets that the `record_id` values in `df` map to."""
        return self.table.read(collect_partition_values(self._bucketed(df), "bucket"))

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "bucket", _record_bucket(self.table.properties["ids_per_bucket"])
        )


class ChangeSet(NamedTuple):
    """The affected `days`, all their `records` after the update, and the old and new versions of `changed` records."""

    days: list[str]
    records: DataFrame
    changed: DataFrame


class DatePartitionedRecordStore:
    """Stores the latest version of each raw record, partitioned by event date, with an index from id to partition.

    Duplicates share the same timestamp, so each date partition can be cleaned and scored independently.
    """

    def __init__(self, outputs: Outputs, name: str, time_zone: str = "UTC"):
        self.by_day = outputs.table(f"{name}_records")
        self.index = RecordTable(outputs.table(f"{name}_index"))
        self.time_zone = time_zone

    def rebuild(self, records: DataFrame) -> None:
        dated = self._dated(versions.with_update_id(records))
        run_concurrently(
            records.sparkSession,
            [
                lambda: self.by_day.replace(
                    arrange_for_partitioned_write(dated, "day", dated),
                    partition_by="day",
                    gather=False,
                ),
                lambda: self.index.create(dated.select(*_INDEX_COLUMNS)),
            ],
        )

    @contextmanager
    def revising(self, updates: DataFrame) -> Iterator[ChangeSet]:
        """Upsert `updates` and yield a `ChangeSet` for refreshing downstream tables. Only affected days are read.

        The index is committed last, so until then a retry with the same updates yields the same change set.
        """
        incoming = self._dated(updates)
        index_entries = self.index.buckets_of(incoming).select(*_INDEX_COLUMNS)
        effective_updates = materialize(
            versions.get_effective_updates(index_entries, incoming)
        )
        superseded = versions.get_affected_versions(index_entries, effective_updates)
        changed = materialize(
            superseded.unionByName(effective_updates.select(*_INDEX_COLUMNS))
        )
        if days := collect_partition_values(changed, "day"):
            existing = self.by_day.read(days)
            candidates, unaffected = prefilter_by_keys(
                existing, effective_updates, ["record_id"]
            )
            merged = candidates.join(
                effective_updates, "record_id", "left_anti"
            ).unionByName(effective_updates)
            self.by_day.replace_partitions(
                arrange_for_partitioned_write(existing, "day", unaffected, merged),
                "day",
                days,
                gather=False,
            )
        yield ChangeSet(days, self.by_day.read(days).select(*RECORD_FIELDS), changed)
        self.index.upsert(effective_updates)

    def _dated(self, records: DataFrame) -> DataFrame:
        day = F.coalesce(
            local_date("created_at", self.time_zone).cast("string"),
            F.lit(UNDATED_PARTITION),
        )
        return parse_records(records).select(
            *RECORD_FIELDS, "update_id", day.alias("day")
        )


class ZoneStore:
    """Stores per-cell `metrics` and the zone `ranking` derived from them.

    Max and distinct count are not invertible aggregates, so their few input columns are also stored, bucketed by cell.
    """

    def __init__(self, outputs: Outputs, settings: Settings = DEFAULT_SETTINGS):
        self.metrics = outputs.table("cell_metrics")
        self.ranking = outputs.table("zone_ranking")
        self.scores = outputs.table("cell_metrics_scores")
        self.settings = settings
        self.records = DatePartitionedRecordStore(
            outputs, "cell_metrics", settings.time_zone
        )

    def rebuild(self, records: DataFrame) -> None:
        """Store the records and recompute the metrics and ranking for all cells."""

        def rebuild_metrics() -> None:
            self.scores.replace(self._score(records), partition_by="bucket")
            self._store(zone_metrics(self.scores.read(), self.settings.grid))

        run_concurrently(
            records.sparkSession,
            [rebuild_metrics, lambda: self.records.rebuild(records)],
        )

    def refresh(self, updates: DataFrame) -> None:
        """Apply `updates`, rescore the affected (cell, date) pairs, and recompute the metrics for those cells."""
        cell_keys = list(CELL)
        cell_day_keys = [*CELL, "date"]
        with self.records.revising(updates) as change_set:
            changed_with_cell = with_cell(
                filter_to_bounding_box(change_set.changed, self.settings.city),
                self.settings.grid,
            )
            affected = changed_with_cell.select(
                *CELL, F.col("day").try_cast("date").alias("date"), _cell_bucket()
            )
            affected = materialize(affected.filter("date IS NOT NULL").distinct())
            if buckets := collect_partition_values(affected, "bucket"):
                # The key count is bounded by cells x dates. Broadcast when small enough to avoid shuffling hot cells.
                if use_broadcast := affected.count() <= MAX_BROADCAST_CELL_DAYS:
                    affected = F.broadcast(affected)
                rescored = self._score(change_set.records).join(
                    affected, cell_day_keys, "left_semi"
                )
                existing = self.scores.read(buckets)
                unaffected = existing.join(affected, cell_day_keys, "left_anti")
                scores = (
                    arrange_for_partitioned_write(
                        existing, "bucket", unaffected, rescored
                    )
                    if use_broadcast
                    else unaffected.unionByName(rescored)
                )
                self.scores.replace_partitions(
                    scores, "bucket", buckets, gather=not use_broadcast
                )
                updated_metrics = zone_metrics(
                    self.scores.read(buckets).join(affected, cell_keys, "left_semi"),
                    self.settings.grid,
                )
                self._store(
                    self.metrics.read()
                    .join(affected, cell_keys, "left_anti")
                    .unionByName(updated_metrics)
                )

    def _score(self, records: DataFrame) -> DataFrame:
        scored = score_records(records, self.settings)
        return scored.select(
            *CELL, "date", "cis_milli", "vehicle_number", _cell_bucket()
        )

    def _store(self, metrics: DataFrame) -> None:
        self.metrics.replace(metrics)
        self.ranking.replace(rank_zones(self.metrics.read(), self.settings))


class ScoredRecordStore:
    """Stores scored records in a `table` partitioned by date."""

    def __init__(self, outputs: Outputs, settings: Settings = DEFAULT_SETTINGS):
        self.table = outputs.table("scored_days")
        self.settings = settings
        self.records = DatePartitionedRecordStore(
            outputs, "scored_days", settings.time_zone
        )

    def rebuild(self, records: DataFrame) -> None:
        """Store the records and rescore all dates."""
        self.records.rebuild(records)
        self.table.replace(self._score(), partition_by="date", gather=False)

    def restate(self, updates: DataFrame) -> list[str]:
        """Apply `updates` and return the days that were recomputed."""
        with self.records.revising(updates) as change_set:
            if change_set.days:
                self.table.replace_partitions(
                    self._score(change_set.days), "date", change_set.days, gather=False
                )
        return change_set.days

    def _score(self, days: list[str] | None = None) -> DataFrame:
        """Score the records for `days` (default: all), preserving the stored date partitioning."""
        existing = self.records.by_day.read(days)
        unshuffled, shuffled = score_records_split(
            existing.select(*RECORD_FIELDS), self.settings
        )
        if self.settings.weights.tables:
            # Joining large lookup tables shuffles every record.
            unshuffled, shuffled = unshuffled.limit(0), unshuffled.unionByName(shuffled)
        return arrange_for_partitioned_write(
            existing.selectExpr("day AS date"), "date", unshuffled, shuffled
        )


def diff_rankings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join two rankings, returning each zone's values from `after` plus its `old_rank` and `old_tier`."""
    old = before.selectExpr(
        "cluster_id", "priority_rank AS old_rank", "priority_tier AS old_tier"
    )
    return after.join(old, "cluster_id", "full")


def diff_daily_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join two `daily_totals` results on date, returning old and new totals and an `is_restated` flag."""
    old = before.selectExpr(
        "date", "violation_count AS old_violation_count", "total_cis AS old_total_cis"
    )
    joined = old.join(
        after.select("date", "violation_count", "total_cis"), "date", "full"
    ).fillna(0)
    return joined.selectExpr(
        "*",
        "violation_count != old_violation_count OR total_cis != old_total_cis AS is_restated",
    )


def _cell_bucket() -> Column:
    return F.pmod(F.hash(*CELL), F.lit(CELL_BUCKETS)).alias("bucket")


def _record_bucket(ids_per_bucket: int) -> Column:
    # The modulo caps the number of buckets even when ids are sparse.
    return F.expr(f"int(pmod(record_id div {ids_per_bucket}, {RECORD_BUCKETS}))")
