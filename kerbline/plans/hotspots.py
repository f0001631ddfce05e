"""Jobs that compute hotspot zone metrics, rankings and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import corridors, intersections, zone_views, zones
from kerbline.operators.zone_views import Search
from kerbline.plans.run import DataDir, JobContext

SAVED_SEARCHES = (
    Search("Market"),
    Search("market", tier="Critical"),
    Search("(e."),
    Search("É"),
    Search(tier="Low"),
)


def zone_metrics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute volume, impact, persistence and distinct vehicle counts per grid cell."""
    ctx = JobContext(spark, data_dir)
    return zones.zone_metrics(ctx.scored(), ctx.settings.grid).select(
        "cluster_id",
        "centroid_lat",
        "centroid_lon",
        "total_violations",
        "total_cis",
        "mean_cis",
        "max_cis",
        "n_days_active",
        "n_unique_vehicles",
        "violations_per_active_day",
    )


def zone_dominant_values(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the most frequent station, address, junction, offence and vehicle type per grid cell."""
    return zones.dominant_values(JobContext(spark, data_dir).scored()).select(
        "cluster_id",
        "dominant_police_station",
        "sample_location",
        "sample_junction",
        "dominant_violation_type",
        "dominant_vehicle_type",
    )


def zone_ranking(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank hotspot zones by enforcement priority index and assign each to one of four tiers."""
    ranked = JobContext(spark, data_dir).ranked_zones()
    return ranked.select("cluster_id", *zones.SCORE_MEASURES, *zones.RANKING_COLUMNS)


def top_priority_zones(
    spark: SparkSession, data_dir: DataDir, k: int = 20
) -> DataFrame:
    """Return the top `k` zones in priority order, with their location and police station."""
    enriched_zones = JobContext(spark, data_dir).described_zones(
        "sample_location", "dominant_police_station"
    )
    top_zones = zone_views.top_zones(enriched_zones, k).select(
        "priority_rank",
        "cluster_id",
        "priority_tier",
        "epi",
        "centroid_lat",
        "centroid_lon",
        "sample_location",
        "dominant_police_station",
        "total_violations",
        "total_cis",
    )
    return top_zones.orderBy("priority_rank")


def hotspot_zones_export(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Publish the full table of ranked hotspots as JSON records."""
    ctx = JobContext(spark, data_dir, out_dir)
    return ctx.outputs.write_records(
        "hotspot_zones_export", _exported_zones(ctx), "priority_rank"
    )


def priority_zone_map(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Publish the map layer of Critical and High zones as JSON records."""
    ctx = JobContext(spark, data_dir, out_dir)
    map_layer = zone_views.priority_zones(_exported_zones(ctx))
    return ctx.outputs.write_records("priority_zone_map", map_layer, "priority_rank")


def zone_leaderboard(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the top 200 zones with shortened addresses."""
    ctx = JobContext(spark, data_dir)
    return zone_views.leaderboard(
        intersections.tag_by_map(ctx.described_zones("sample_location"), ctx.road_map())
    )


def zone_search(
    spark: SparkSession, data_dir: DataDir, searches: Sequence[Search] = SAVED_SEARCHES
) -> DataFrame:
    """Search the ranked zones by address or station text and by tier."""
    enriched_zones = JobContext(spark, data_dir).described_zones(
        "sample_location", "dominant_police_station"
    )
    searchable_zones = enriched_zones.select(
        "cluster_id",
        "priority_rank",
        "priority_tier",
        "epi",
        "sample_location",
        "dominant_police_station",
    )
    return zone_views.search_zones(searchable_zones, searches)


def tier_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the zone count, intersection count and `epi` range per priority tier."""
    ctx = JobContext(spark, data_dir)
    return zone_views.tier_summary(
        intersections.tag_by_map(ctx.ranked_zones(), ctx.road_map())
    )


def zone_day_part_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Break down each hotspot's impact by day part and flag its peak."""
    ctx = JobContext(spark, data_dir)
    scored = ctx.stored_scores("time_bucket")
    return zone_views.day_part_profile(scored, ctx.ranked_zones(scored))


def hotspot_corridors(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group adjacent Critical and High zones into corridors that a single patrol can cover."""
    return corridors.find_hotspot_corridors(JobContext(spark, data_dir).ranked_zones())


def _exported_zones(ctx: JobContext) -> DataFrame:
    scored = ctx.stored_scores(
        "vehicle_number", *(source for source, _ in zones.DOMINANT_VALUES.values())
    )
    enriched_zones = ctx.described_zones(*zones.DOMINANT_VALUES, scored=scored)
    return zone_views.zone_export(
        intersections.tag_by_map(enriched_zones, ctx.road_map())
    )
