"""Jobs that ingest, clean and score violation records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.geo import in_bounding_box
from kerbline.operators import cleaning, scoring
from kerbline.plans.run import DataDir, JobContext
from kerbline.sources import csv_files
from kerbline.sources.outputs import Outputs
from kerbline.sources.replay import restore_export_files
from kerbline.sources.scratch import materialize, temporary_folder

log = logging.getLogger(__name__)


def ingest_folder(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a directory of raw CSV exports into `export_records`, writing malformed lines to `export_quarantine`."""
    outputs = Outputs(spark, out_dir)
    parsed = csv_files.parse_export_lines(
        csv_files.read_export_lines(spark.read, exports_dir)
    ).persist()
    try:
        outputs.write_table("export_quarantine", csv_files.malformed_lines(parsed))
        return outputs.write_table(
            "export_records", csv_files.well_formed_records(parsed)
        ).drop("file_name")
    finally:
        parsed.unpersist()


def ingest_export_files(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Restore the archived CSV exports and load them as typed records, quarantining malformed lines."""
    with temporary_folder(spark) as exports_dir:
        restore_export_files(
            JobContext(spark, data_dir).table("export_lines"), exports_dir
        )
        return ingest_folder(spark, exports_dir, out_dir)


def clean_violations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return deduplicated events within the city that have a valid timestamp and status, with calendar columns."""
    ctx = JobContext(spark, data_dir)
    settings = ctx.cleaning_settings
    events = cleaning.filter_valid_event_time(
        cleaning.to_events(ctx.table("violations"))
    )
    deduplicated = materialize(cleaning.counted_first_copies(events))
    is_invalid = in_bounding_box(
        "latitude", "longitude", settings.city
    ) & ~cleaning.is_valid_status(settings.invalid_statuses)
    removed_counts = deduplicated.agg(
        F.expr("coalesce(sum(n_copies - 1), 0)"), F.count_if(is_invalid)
    ).first()
    log.info(
        "Cleaning removed %d resent copies and %d invalid records", *removed_counts
    )
    valid_events = cleaning.exclude_status(
        cleaning.filter_to_bounding_box(deduplicated, settings.city),
        settings.invalid_statuses,
    )
    return cleaning.with_calendar(valid_events, settings.time_zone).select(
        "record_id",
        "created_at",
        "modified_at",
        "latitude",
        "longitude",
        "vehicle_number",
        "vehicle_type",
        "violation_type",
        "validation_status",
        "police_station",
        "location",
        "junction_name",
        "date",
        "hour",
        "month",
        "dow",
        "is_weekend",
        "time_bucket",
    )


def violation_labels(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Explode the cleaned records into one row per offence label."""
    ctx = JobContext(spark, data_dir)
    labelled = scoring.with_labels(
        cleaning.clean_records(ctx.table("violations"), ctx.cleaning_settings)
    )
    return scoring.explode_labels(labelled).select(
        "record_id", "label_index", "label", "n_violations"
    )


def score_violations(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write the cleaned records that affect congestion, with their impact score and grid cell."""
    ctx = JobContext(spark, data_dir, out_dir)
    return ctx.outputs.write_table("scored_records", ctx.scored()).select(
        "record_id",
        "created_at",
        "date",
        "hour",
        "vehicle_number",
        "police_station",
        "severity",
        "vehicle_weight",
        "time_weight",
        "cis",
        *scoring.CELL,
        "cluster_id",
    )
