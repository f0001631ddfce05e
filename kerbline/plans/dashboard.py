"""Publish the dashboard's data files from a single materialized table of scored records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import (
    audit,
    documents,
    intersections,
    reports,
    scoring,
    versions,
    zone_views,
    zones,
)
from kerbline.operators.cleaning import drop_unused_columns
from kerbline.plans import city_reports, inventory, patrolling, vehicles
from kerbline.plans.run import DataDir, JobContext
from kerbline.session import run_concurrently
from kerbline.settings import DEFAULT_SETTINGS, Settings
from kerbline.sources.outputs import Outputs
from kerbline.sources.scratch import ZSTD_OPTIONS, materialize, temporary_folder
from kerbline.sources.tables import RoadMap

DASHBOARD_FILES = {
    "hotspot_zones": inventory.RECORDS,
    **dict.fromkeys(city_reports.RECORD_REPORTS, inventory.RECORDS),
    "hour_dow_heatmap": inventory.MATRIX_VALUES,
    "chronic_offender_analysis": inventory.TOP_OFFENDERS,
    "dispatch_routes": inventory.LISTED_STOPS,
    "metadata": inventory.RECORDS,
}


def store_scores(
    records: DataFrame, outputs: Outputs, settings: Settings = DEFAULT_SETTINGS
) -> list[DataFrame]:
    """Clean and score raw records once, then write and return the `scored_records` and `cleaning_figures` tables."""
    with temporary_folder(outputs.spark) as temp_dir:
        flagged = audit.flag_cleaning_stages(records, settings, store_in=temp_dir)
        tables = {
            "scored_records": scoring.finalize_scored_records(
                flagged.filter("scored").drop(*audit.SCREENING_COLUMNS), settings
            ),
            "cleaning_figures": audit.compute_cleaning_stats(flagged),
        }
        write_tasks = [
            partial(outputs.write_table, *table, **ZSTD_OPTIONS)
            for table in tables.items()
        ]
        return run_concurrently(outputs.spark, write_tasks)


def publish_dashboard(
    scored: DataFrame,
    cleaning_stats: DataFrame,
    road_map: RoadMap | None,
    outputs: Outputs,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Rebuild and overwrite `DASHBOARD_FILES` from the `store_scores` tables, without reading raw records."""
    by_time, by_location, by_type = reports.aggregate_records(scored)

    def publish_zones() -> None:
        ranked = zones.rank_zones(zones.zone_profiles(scored, settings.grid), settings)
        tagged = zone_views.zone_export(
            intersections.tag_intersections(ranked, road_map)
        )
        exported = outputs.write_records("hotspot_zones", tagged, "priority_rank")
        patrolling.publish_city_routes(exported, outputs, settings, "dispatch_routes")
        summary = audit.data_summary(cleaning_stats, by_location, exported)
        method = intersections.get_tagging_method(road_map)
        outputs.write_document(
            "metadata",
            documents.build_metadata_document(materialize(summary), method, settings),
        )

    run_concurrently(
        outputs.spark,
        [
            publish_zones,
            lambda: city_reports.publish_heatmap(by_time, outputs),
            lambda: vehicles.publish_offender_report(
                scored, outputs, "chronic_offender_analysis"
            ),
            lambda: city_reports.publish_record_report(
                "station_summary", by_location, outputs
            ),
            lambda: city_reports.publish_record_report(
                "violation_breakdown", by_type, outputs
            ),
            lambda: city_reports.publish_record_report(
                "vehicle_breakdown", by_type, outputs
            ),
            lambda: city_reports.publish_record_report("daily_trend", by_time, outputs),
        ],
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard files, overwrite them after merging updates, and summarise both versions."""
    ctx = JobContext(spark, data_dir, out_dir)

    def publish_version(version: int, records: DataFrame) -> DataFrame:
        publish_dashboard(
            *store_scores(records, ctx.outputs, ctx.settings),
            ctx.road_map(),
            ctx.outputs,
            ctx.settings,
        )
        return materialize(
            inventory.count_items(ctx.outputs, DASHBOARD_FILES).selectExpr(
                f"{version} AS edition", "*"
            )
        )

    violations = drop_unused_columns(ctx.table("violations"))
    return publish_version(1, violations).union(
        publish_version(
            2, versions.merge_updates(violations, ctx.table("violation_updates"))
        )
    )
