"""Jobs that incrementally update stored tables with reviews, corrections and late-arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline import incremental
from kerbline.operators.cleaning import drop_unused_columns
from kerbline.operators.reports import daily_totals
from kerbline.operators.zones import RANKING_COLUMNS
from kerbline.plans.run import DataDir, JobContext
from kerbline.sources.schemas import RECORD_FIELDS


def merge_violation_updates(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Upsert each nightly update batch into the records table, creating the table on the first run."""
    ctx = JobContext(spark, data_dir, out_dir)
    records = incremental.RecordTable(ctx.outputs.table("merged_records"))
    records.create_if_absent(drop_unused_columns(ctx.table("violations")))
    records.upsert_deliveries(ctx.table("violation_updates"))
    record_id, *fields = RECORD_FIELDS
    return records.table.read().select(record_id, "update_id", *fields)


def incremental_zone_refresh(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write the zone ranking, refresh the cells affected by updates, and return the ranking diff."""
    ctx = JobContext(spark, data_dir, out_dir)
    store = incremental.ZoneStore(ctx.outputs, ctx.settings)
    store.rebuild(ctx.table("violations"))
    before = store.ranking.read()
    store.refresh(ctx.table("violation_updates"))
    after = store.ranking.read().select(
        "cluster_id",
        "total_violations",
        "total_cis",
        "max_cis",
        "n_unique_vehicles",
        *RANKING_COLUMNS,
    )
    return incremental.diff_rankings(before, after)


def restate_daily_trend(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write the scored records by date, restate the dates affected by updates, and diff the daily totals."""
    ctx = JobContext(spark, data_dir, out_dir)
    store = incremental.ScoredRecordStore(ctx.outputs, ctx.settings)
    store.rebuild(ctx.table("violations"))
    before = store.table.read()
    store.restate(ctx.table("violation_updates"))
    return incremental.diff_daily_totals(
        daily_totals(before), daily_totals(store.table.read())
    )
