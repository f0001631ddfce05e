"""Streaming daily totals, zone-hours and zone ranking. Late records update their event-time day and hour."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.clock import make_epoch_hour
from kerbline.functions.impact import milli_to_cis
from kerbline.operators.ordering import collect_partition_values
from kerbline.operators.reports import daily_totals
from kerbline.operators.scoring import CELL
from kerbline.operators.zones import rank_zones, with_derived_metrics
from kerbline.risk.panel import (
    PANEL_GRID_KEY,
    merge_counts,
    panel_from_counts,
    vehicle_type_counts,
)
from kerbline.settings import DEFAULT_SETTINGS, Settings
from kerbline.sources.outputs import Outputs
from kerbline.sources.store import StoredTable
from kerbline.streaming.batches import MicroBatch, cached
from kerbline.streaming.scoring import for_each_scored_batch

DAILY_TREND = "live_daily_trend"
ZONE_HOURS = "live_zone_hours"
ZONE_RANKING = "live_zone_ranking"


def maintain_daily_trend(
    records: DataFrame,
    outputs: Outputs,
    settings: Settings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch's daily totals into `DAILY_TREND`, rewriting only the affected month partitions."""
    table = outputs.table(DAILY_TREND)
    month = F.trunc("date", "month")

    def upsert(batch: MicroBatch) -> None:
        if not batch.is_new_to(table):
            return
        months = collect_partition_values(
            batch.rows.withColumn("period", month), "period"
        )
        daily_df = (
            _union_with_stored(daily_totals(batch.rows), table, months)
            .groupBy("date")
            .agg(
                F.expr("sum(cis_milli) AS cis_milli"),
                F.expr("sum(violation_count) AS violation_count"),
                milli_to_cis(F.sum("cis_milli")).alias("total_cis"),
            )
        )
        table.replace_partitions(
            daily_df.withColumn("period", month),
            "period",
            months,
            batch_id=batch.batch_id,
        )

    return for_each_scored_batch(
        records, upsert, outputs.checkpoint(DAILY_TREND), settings, every, columns=[]
    )


def maintain_zone_hours(
    records: DataFrame,
    outputs: Outputs,
    settings: Settings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch's zone-hours into `ZONE_HOURS`, rewriting only the affected date partitions.

    The dominant vehicle type is not additive, so each row also stores per-type counts in `by_vehicle_type`.
    """
    table = outputs.table(ZONE_HOURS)
    hour_start = F.to_utc_timestamp(
        F.timestamp_seconds(make_epoch_hour() * 3600), settings.time_zone
    )
    by_vehicle_type = F.expr(
        "collect_list(struct(vehicle_type, n, cis_milli)) AS by_vehicle_type"
    )

    def upsert(batch: MicroBatch) -> None:
        if not batch.is_new_to(table):
            batch.consume()
            return
        # Cache the counts: range partitioning scans them twice, once to sample and once to shuffle.
        with ExitStack() as caches:
            counts = caches.enter_context(cached(vehicle_type_counts(batch.rows)))
            dates = collect_partition_values(counts, "date")
            if table.exists:
                stored = table.read(dates).select(
                    *PANEL_GRID_KEY, F.inline("by_vehicle_type")
                )
                counts = counts.unionByName(caches.enter_context(cached(stored)))
            # Spark does not rebalance in a streaming query, so every task would write a file for every date. Range
            # partitioning by time limits the dates per task and serves both aggregations without another shuffle.
            counts = merge_counts(counts.repartitionByRange("date", "hour", *CELL))
            hourly_df = panel_from_counts(counts, by_vehicle_type).withColumn(
                "hour_start", hour_start
            )
            table.replace_partitions(
                hourly_df, "date", dates, gather=False, batch_id=batch.batch_id
            )

    required_columns = ["police_station", "vehicle_type"]
    checkpoint = outputs.checkpoint(ZONE_HOURS)
    return for_each_scored_batch(
        records, upsert, checkpoint, settings, every, required_columns, single_pass=True
    )


def maintain_zone_ranking(
    records: DataFrame,
    outputs: Outputs,
    settings: Settings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> StreamingQuery:
    """Rebuild `ZONE_RANKING` from per-cell running totals after each micro-batch."""
    totals_table = outputs.table(f"{ZONE_RANKING}_cells")
    ranking_table = outputs.table(ZONE_RANKING)

    def refresh_ranking(batch: MicroBatch) -> None:
        if batch.is_new_to(totals_table):
            cell_days = batch.rows.groupBy(*CELL, "date").agg(
                F.expr("count(*) AS total_violations"),
                F.expr("sum(cis_milli) AS cis_milli"),
                F.expr("max(cis_milli) AS max_cis_milli"),
                F.expr("array(date) AS dates"),
            )
            totals = (
                _union_with_stored(cell_days.drop("date"), totals_table)
                .groupBy(*CELL)
                .agg(
                    F.expr("sum(total_violations) AS total_violations"),
                    F.expr("sum(cis_milli) AS cis_milli"),
                    F.expr("max(max_cis_milli) AS max_cis_milli"),
                    F.expr("array_distinct(flatten(collect_list(dates))) AS dates"),
                )
            )
            totals_table.replace(totals, batch_id=batch.batch_id)
        running_totals = totals_table.read().selectExpr(
            "* EXCEPT (dates)", "bigint(size(dates)) AS n_days_active"
        )
        ranking_table.replace(
            rank_zones(with_derived_metrics(running_totals, settings.grid), settings)
        )

    return for_each_scored_batch(
        records,
        refresh_ranking,
        outputs.checkpoint(ZONE_RANKING),
        settings,
        every,
        columns=[],
    )


def _union_with_stored(
    df: DataFrame, table: StoredTable, partitions: list | None = None
) -> DataFrame:
    return (
        df.unionByName(table.read(partitions).select(*df.columns))
        if table.exists
        else df
    )
