"""Jobs that replay stored tables through the streaming queries.

A table is written to a landing directory in batches, and the query is restarted after each batch to
simulate scheduled runs. Each job returns its output table after the last batch. To process a live directory,
call the functions in `kerbline.streaming` directly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbline.operators.zones import RANKING_COLUMNS
from kerbline.plans.run import DataDir, JobContext
from kerbline.sources import csv_files, replay
from kerbline.sources.scratch import temporary_folder
from kerbline.streaming import alerts, backlog, exports, scoring, totals
from kerbline.streaming.batches import read_arrivals


def stream_export_files(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Ingest each CSV export exactly once as it arrives, and return a per-file load report."""
    ctx = JobContext(spark, data_dir)
    with temporary_folder(spark) as landing_dir:
        for _ in replay.land_export_files(ctx.table("export_lines"), landing_dir):
            exports.load_exports(
                csv_files.read_export_lines(spark.readStream, landing_dir), ctx.outputs
            ).awaitTermination()
    return exports.load_report(ctx.outputs)


def stream_score_violations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Clean, deduplicate and score records as they arrive."""
    ctx = JobContext(spark, data_dir)
    for records in _replay_waves(ctx, "violations", "record_id"):
        scoring.append_scored_records(
            records, ctx.outputs, ctx.settings
        ).awaitTermination()
    scored = ctx.outputs.read_table(scoring.SCORED_RECORDS)
    return scored.select(
        "record_id",
        "created_at",
        "vehicle_number",
        "police_station",
        "cluster_id",
        "cis",
    )


def stream_zone_hour_panel(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Incrementally update the hourly impact per cell and station."""
    hourly_totals = _replay_records(
        JobContext(spark, data_dir), totals.maintain_zone_hours, totals.ZONE_HOURS
    )
    return hourly_totals.select(
        "cluster_id",
        "hour_start",
        "police_station",
        "total_cis",
        "violation_count",
        "dominant_vehicle",
    )


def stream_daily_trend(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Incrementally update the city-wide daily impact and record count."""
    daily_totals = _replay_records(
        JobContext(spark, data_dir), totals.maintain_daily_trend, totals.DAILY_TREND
    )
    return daily_totals.select("date", "total_cis", "violation_count")


def stream_zone_ranking(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Republish the hotspot ranking as records arrive."""
    ranking = _replay_records(
        JobContext(spark, data_dir), totals.maintain_zone_ranking, totals.ZONE_RANKING
    )
    return ranking.select(
        "cluster_id",
        "total_violations",
        "total_cis",
        "max_cis",
        "n_days_active",
        *RANKING_COLUMNS,
    )


def stream_chronic_alerts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Emit one alert per vehicle when it first becomes a chronic offender."""
    ctx = JobContext(spark, data_dir)
    for records in _replay_waves(ctx, "violations", "record_id"):
        scoring.append_scored_records(
            records, ctx.outputs, ctx.settings
        ).awaitTermination()
        alerts.raise_chronic_alerts(ctx.outputs).awaitTermination()
    return ctx.outputs.read_table(alerts.CHRONIC_ALERTS)


def stream_review_backlog(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Update each station's record counts by review status as review outcomes arrive."""
    ctx = JobContext(spark, data_dir)
    for updates in _replay_waves(ctx, "violation_updates", "update_id"):
        backlog.maintain_review_backlog(
            ctx.table("violations"), updates, ctx.outputs
        ).awaitTermination()
    return ctx.outputs.table(backlog.REVIEW_BACKLOG).read()


def _replay_records(
    ctx: JobContext, start_query: Callable[..., StreamingQuery], output_table: str
) -> DataFrame:
    for records in _replay_waves(ctx, "violations", "record_id"):
        start_query(records, ctx.outputs, ctx.settings).awaitTermination()
    return ctx.outputs.table(output_table).read()


def _replay_waves(
    ctx: JobContext, table_name: str, id_column: str
) -> Iterator[DataFrame]:
    """Land each batch and yield the input stream. Its files are unordered, so they are read as one micro-batch."""
    with temporary_folder(ctx.spark) as landing_dir:
        for _ in replay.land_records(ctx.table(table_name), id_column, landing_dir):
            yield read_arrivals(ctx.spark, landing_dir, table_name, batch_bytes=None)
