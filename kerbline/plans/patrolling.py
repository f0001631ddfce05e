"""Jobs that plan citywide and per-station patrol routes and evaluate past patrols."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import documents, patrol_log, patrols, road_patrols
from kerbline.plans.run import DataDir, JobContext
from kerbline.settings import Settings
from kerbline.sources.outputs import Outputs
from kerbline.sources.scratch import materialize

_PLAN_COLUMNS = (
    "cluster_id",
    "vehicle",
    "stop_seq",
    "priority_rank",
    "lat",
    "lon",
    "epi",
    "location",
    "plan_cost",
)


def publish_city_routes(
    zones: DataFrame, outputs: Outputs, settings: Settings, name: str = "patrol_routes"
) -> DataFrame:
    """Plan and write citywide routes, and return the plan. `zones` must be ranked and include `sample_location`."""
    plan = materialize(
        patrols.plan_patrols(
            patrols.select_patrol_stops(zones, settings.patrol), settings.patrol
        )
    )
    outputs.write_document(name, documents.build_routes_document(plan, settings))
    return plan.select(*_PLAN_COLUMNS)


def patrol_routes(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Plan and publish routes for three vehicles covering the city's ten most critical zones."""
    ctx = JobContext(spark, data_dir, out_dir)
    return publish_city_routes(
        ctx.described_zones("sample_location"), ctx.outputs, ctx.settings
    )


def road_patrol_routes(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Plan and publish citywide routes by road distance, and compare their cost with the straight-line plan."""
    ctx = JobContext(spark, data_dir, out_dir)
    plan = road_patrols.plan_road_patrols(
        ctx.described_zones("sample_location"), ctx.road_map(), ctx.settings.patrol
    )
    routes = documents.build_routes_document(
        plan.filter("plan_cost IS NOT NULL"), ctx.settings
    )
    ctx.outputs.write_document("road_patrol_routes", routes)
    return plan.select("cluster_id", *road_patrols.PLAN_FIELDS)


def station_patrol_stops(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Select each station's top ten Critical zones as its patrol stops."""
    return _rename_area_columns(_station_stops(JobContext(spark, data_dir)))


def stop_distance_matrix(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute pairwise distances between each station's patrol stops."""
    return _rename_area_columns(
        patrols.distance_matrix(_station_stops(JobContext(spark, data_dir)))
    )


def station_patrol_routes(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Plan and publish three routes per station through its Critical zones."""
    ctx = JobContext(spark, data_dir, out_dir)
    plans = materialize(patrols.plan_patrols(_station_stops(ctx), ctx.settings.patrol))
    routes = _rename_area_columns(patrols.route_lists(plans, ctx.settings.patrol))
    ctx.outputs.write_records("station_patrol_routes", routes, "police_station")
    return _rename_area_columns(plans.select("area", *_PLAN_COLUMNS))


def patrol_route_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the stop count and length of each station's planned routes."""
    ctx = JobContext(spark, data_dir)
    plans = patrols.plan_patrols(_station_stops(ctx), ctx.settings.patrol)
    return _rename_area_columns(patrols.route_summary(plans, ctx.settings.patrol))


def deterrence_scenarios(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the impact reduction from enforcement at each assumed deterrence rate, citywide and per station."""
    ctx = JobContext(spark, data_dir)
    return patrols.deterrence_scenarios(
        ctx.described_zones("dominant_police_station"), ctx.settings.patrol
    )


def patrol_coverage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare impact with patrol time per hotspot and hour, to distinguish low activity from lack of coverage."""
    ctx = JobContext(spark, data_dir)
    scored = ctx.stored_scores("cluster_id", "created_at")
    return patrol_log.patrol_coverage(
        scored, ctx.ranked_zones(scored), ctx.table("patrol_visits")
    )


def patrol_effect(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure the deterrence rate by comparing impact changes in patrolled and similar unpatrolled hotspots."""
    ctx = JobContext(spark, data_dir)
    scored = ctx.stored_scores("cluster_id")
    visits = ctx.table("patrol_visits")
    return patrol_log.patrol_effect(
        scored, ctx.ranked_zones(scored), visits, ctx.settings.time_zone
    )


def _station_stops(ctx: JobContext) -> DataFrame:
    zones = ctx.described_zones("sample_location", "dominant_police_station")
    return patrols.select_patrol_stops(
        zones, ctx.settings.patrol, by="dominant_police_station"
    )


def _rename_area_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {"area": "police_station", "area_stops": "station_stops"}
    )
