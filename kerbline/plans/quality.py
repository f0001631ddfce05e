"""Data quality jobs that reconcile a run's row counts and validate its assumptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import audit, documents, intersections, scoring
from kerbline.plans.run import DataDir, JobContext
from kerbline.sources.scratch import materialize


def cleaning_funnel(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the rows retained and dropped at each cleaning and scoring stage."""
    ctx = JobContext(spark, data_dir)
    return audit.build_cleaning_funnel(
        audit.count_rows_by_stage(
            audit.flag_cleaning_stages(ctx.table("violations"), ctx.settings)
        )
    )


def dropped_records(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every raw record that is not scored, along with the reason it was dropped."""
    ctx = JobContext(spark, data_dir, out_dir)
    dropped = audit.dropped_records(ctx.table("violations"), ctx.settings)
    return ctx.outputs.write_table("dropped_records", dropped).select(
        "record_id", "reason", "first_record_id"
    )


def station_data_quality(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarise raw data quality per station: drops by reason, missing reviews and the share recorded at night."""
    ctx = JobContext(spark, data_dir)
    return audit.station_data_quality(ctx.table("violations"), ctx.settings)


def score_distribution(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count zero scores and compute the mean, median and maximum of the non-zero scores."""
    ctx = JobContext(spark, data_dir)
    return audit.compute_score_distribution(
        audit.flag_cleaning_stages(ctx.table("violations"), ctx.settings)
    )


def dataset_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Profile a new export's valid records: row count, date range and stations."""
    ctx = JobContext(spark, data_dir)
    return audit.compute_cleaning_stats(
        audit.flag_cleaning_stages(ctx.table("violations"), ctx.settings)
    ).drop("raw_rows")


def cell_concentration(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Check that no single cell holds so many records that it dominates the ranking."""
    return audit.cell_concentration(JobContext(spark, data_dir).scored())


def run_metadata(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Publish a run summary covering rows, cells, zones, intersections, stations and dates."""
    ctx = JobContext(spark, data_dir, out_dir)
    road_map = ctx.road_map()
    required_cols = (
        "latitude",
        "longitude",
        "date",
        "cis_milli",
        "police_station",
        *audit.SCREENING_COLUMNS,
    )
    flagged = materialize(
        audit.flag_cleaning_stages(ctx.table("violations"), ctx.settings).select(
            *required_cols
        )
    )
    scored = scoring.with_cell(flagged.filter("scored"), ctx.settings.grid)
    zones = intersections.tag_intersections(ctx.ranked_zones(scored), road_map)
    summary = materialize(
        audit.data_summary(audit.compute_cleaning_stats(flagged), scored, zones)
    )
    document = documents.build_metadata_document(
        summary, intersections.get_tagging_method(road_map), ctx.settings
    )
    ctx.outputs.write_document("run_metadata", document)
    return summary
