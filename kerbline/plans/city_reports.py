"""Jobs that build citywide reports by time, station, offence and vehicle type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import documents, reports
from kerbline.plans.run import DataDir, JobContext
from kerbline.sources.outputs import Outputs
from kerbline.sources.scratch import materialize

# Reports published as JSON records: name -> (builder function, sort column).
RECORD_REPORTS = {
    "station_summary": (reports.station_summary, "sort_rank"),
    "violation_breakdown": (reports.violation_breakdown, "sort_rank"),
    "vehicle_breakdown": (reports.vehicle_breakdown, "sort_rank"),
    "daily_trend": (reports.daily_trend, "date"),
}


def publish_record_report(name: str, scored: DataFrame, outputs: Outputs) -> DataFrame:
    """Build, write and return the named report from `RECORD_REPORTS`."""
    build_report, order_by = RECORD_REPORTS[name]
    return outputs.write_records(name, build_report(scored), order_by)


def publish_heatmap(scored: DataFrame, outputs: Outputs) -> DataFrame:
    """Write the weekday-by-hour matrix and return it in long format."""
    heatmap = materialize(reports.hour_dow_heatmap(scored))
    outputs.write_document(
        "hour_dow_heatmap",
        documents.build_matrix_document(heatmap, "dow", "hour", "total_cis"),
    )
    return heatmap


def hour_dow_heatmap(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Publish total impact as a weekday-by-hour matrix."""
    ctx = JobContext(spark, data_dir, out_dir)
    return publish_heatmap(ctx.scored(), ctx.outputs)


def station_summary(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Publish a summary of police stations, ranked by total impact."""
    ctx = JobContext(spark, data_dir, out_dir)
    return publish_record_report("station_summary", ctx.scored(), ctx.outputs)


def violation_breakdown(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Publish the frequency of each offence label."""
    ctx = JobContext(spark, data_dir, out_dir)
    return publish_record_report("violation_breakdown", ctx.scored(), ctx.outputs)


def vehicle_breakdown(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Publish violation counts by vehicle type."""
    ctx = JobContext(spark, data_dir, out_dir)
    return publish_record_report("vehicle_breakdown", ctx.scored(), ctx.outputs)


def daily_trend(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Publish total impact and violation counts per day."""
    ctx = JobContext(spark, data_dir, out_dir)
    return publish_record_report("daily_trend", ctx.scored(), ctx.outputs)


def hourly_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate impact by hour of day and flag night hours."""
    return reports.hourly_profile(JobContext(spark, data_dir).scored())


def vehicle_mix_with_rest(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the top seven vehicle types by violation count, grouping the rest into one category."""
    return reports.vehicle_mix_with_other(JobContext(spark, data_dir).scored())


def top_labels_and_stations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the eight most frequent offence labels and the top ten stations by impact."""
    return reports.top_labels_and_stations(
        JobContext(spark, data_dir).stored_scores("labels", "police_station")
    )
