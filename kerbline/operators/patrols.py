"""Select patrol stops and plan tours, either city-wide or for all stations at once.

Each area has at most `PatrolRules.max_stops` stops. All steps after stop selection operate on groups of that
size, so their cost depends only on the number of areas.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.geo import haversine_sql, truncated_haversine_m
from kerbline.functions.impact import MILLI_SCALE, milli_to_cis
from kerbline.functions.literals import create_dimension_df, typed_literal
from kerbline.functions.rounding import divide_half_up
from kerbline.functions.text import shorten_address
from kerbline.operators.kernels import make_tour_planner
from kerbline.operators.ordering import top_k_per_group
from kerbline.operators.zone_views import critical_zones
from kerbline.settings import DEFAULT_SETTINGS, PatrolRules
from kerbline.sources.schemas import ddl

CITYWIDE_AREA = "all"
STOP_LABEL_CHARS = 50

# Schema of each stop in a published route.
STOP_FIELDS = {
    "lat": "double",
    "lon": "double",
    "epi": "double",
    "location": "string",
    "cluster_id": "string",
    "priority_rank": "bigint",
}
ROUTES_TYPE = f"array<array<struct<{ddl(STOP_FIELDS)}>>>"


def select_patrol_stops(
    zones: DataFrame,
    rules: PatrolRules = DEFAULT_SETTINGS.patrol,
    by: str | None = None,
) -> DataFrame:
    """Select the top-ranked Critical zones per `area`, which is taken from column `by` or defaults to the whole city."""
    candidates = critical_zones(zones).withColumn(
        "area", F.col(by) if by else F.lit(CITYWIDE_AREA)
    )
    return top_k_per_group(
        candidates, ["area"], ["priority_rank"], rules.max_stops, "stop_rank"
    ).select(
        "area",
        "cluster_id",
        "stop_rank",
        "priority_rank",
        F.expr("centroid_lat AS lat"),
        F.expr("centroid_lon AS lon"),
        "epi",
        shorten_address("sample_location", chars=STOP_LABEL_CHARS).alias("location"),
    )


def distance_matrix(stops: DataFrame) -> DataFrame:
    """Return pairwise distances in whole metres between the stops in each area, including self-pairs."""
    return _with_leg_distances(stops).selectExpr(
        "area",
        "cluster_id AS src_cluster_id",
        "inline(legs) AS (dst_cluster_id, metres)",
    )


def plan_patrols(
    stops: DataFrame, rules: PatrolRules = DEFAULT_SETTINGS.patrol
) -> DataFrame:
    """Compute each area's minimum-cost plan and return its stops with `vehicle`, `stop_seq` and `plan_cost`.

    The first stop is the depot, where all tours start and end; it has a null vehicle and `stop_seq` 0. Areas
    with too few stops, or with no feasible plan within the maximum tour length, are omitted.
    """
    eligible_stops = (
        _with_leg_distances(stops)
        .filter(f"size(legs) >= {rules.min_stops}")
        .withColumn("legs", F.expr("legs.metres"))
    )
    output_schema = (
        f"{ddl(dict(stops.dtypes))}, vehicle int, stop_seq int, plan_cost bigint"
    )
    planner = make_tour_planner(rules.vehicles, rules.max_tour_m, rules.span_cost)
    return eligible_stops.groupBy("area").applyInArrow(planner, output_schema)


def route_summary(
    plans: DataFrame, rules: PatrolRules = DEFAULT_SETTINGS.patrol
) -> DataFrame:
    """Return each vehicle's stop count (counting the depot once) and round-trip tour length."""
    tour_window = Window.partitionBy("area", "vehicle").orderBy("stop_seq")
    coords = F.struct("lat", "lon")
    legs = _stops_with_depots(plans, rules).withColumn(
        "next",
        F.coalesce(F.lead(coords).over(tour_window), F.first(coords).over(tour_window)),
    )
    tours = legs.groupBy("area", "vehicle").agg(
        F.expr("min_by(cluster_id, stop_seq) AS depot_cluster_id"),
        F.expr("count(*) AS n_stops"),
        F.sum(truncated_haversine_m("lat", "lon", "next.lat", "next.lon")).alias(
            "tour_m"
        ),
    )
    area_stops_sql = "1 + sum(n_stops - 1) OVER (PARTITION BY area) AS area_stops"
    return tours.selectExpr(
        "area", "vehicle", "depot_cluster_id", area_stops_sql, "n_stops", "tour_m"
    )


def route_lists(
    plans: DataFrame, rules: PatrolRules = DEFAULT_SETTINGS.patrol
) -> DataFrame:
    """Build each area's `routes`: one ordered stop list per vehicle, depot first and excluding the return leg."""
    stop_sql = f"struct({', '.join(STOP_FIELDS)}) AS stop"
    tours = (
        _stops_with_depots(plans, rules)
        .groupBy("area", "vehicle")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(stop_seq, {stop_sql}))).stop AS stops"
            )
        )
    )
    return tours.groupBy("area").agg(
        F.expr("sort_array(collect_list(struct(vehicle, stops))).stops AS routes")
    )


def deterrence_scenarios(
    zones: DataFrame,
    rules: PatrolRules = DEFAULT_SETTINGS.patrol,
    rates: Iterable[int] = range(20, 81),
) -> DataFrame:
    """Estimate the impact reduction at the patrol targets for each deterrence rate, given as a percentage.

    Returns rows for the city and for every station with a Critical zone. Impact covers the whole period and
    is a score, not a duration in minutes.
    """
    scopes_sql = f"stack(2, 'city', '{CITYWIDE_AREA}', 'station', dominant_police_station) AS (scope, area)"
    candidates = critical_zones(zones).selectExpr(
        scopes_sql, "priority_rank", "cis_milli"
    )
    targets = top_k_per_group(
        candidates, ["scope", "area"], ["priority_rank"], rules.max_stops
    )
    city_placeholder = create_dimension_df(
        zones.sparkSession, "scope", ["city"], "string"
    ).withColumn("area", F.lit(CITYWIDE_AREA))
    area_totals = (
        targets.unionByName(city_placeholder, allowMissingColumns=True)
        .groupBy("scope", "area")
        .agg(
            F.expr("count(priority_rank) AS n_zones"),
            F.expr("coalesce(sum(cis_milli), 0) AS cis_milli"),
        )
    )
    return area_totals.withColumn(
        "rate", F.explode(typed_literal(list(rates), "array<int>"))
    ).select(
        "scope",
        "area",
        "rate",
        "n_zones",
        milli_to_cis("cis_milli").alias("base_cis"),
        divide_half_up(
            "CAST(cis_milli AS DECIMAL(20)) * rate", 100 * MILLI_SCALE
        ).alias("cis_reduction"),
    )


def _with_leg_distances(stops: DataFrame) -> DataFrame:
    """Add `legs`: the `cluster_id` and distance in metres for every stop in the area, ordered by `stop_rank`."""
    destinations_sql = "sort_array(collect_list(struct(stop_rank, cluster_id, lat, lon)) OVER (PARTITION BY area))"
    distance_sql = haversine_sql("lat", "lon", "other.lat", "other.lon")
    legs_sql = f"transform(others, other -> struct(other.cluster_id, floor({distance_sql}) AS metres))"
    return (
        stops.withColumn("others", F.expr(destinations_sql))
        .withColumn("legs", F.expr(legs_sql))
        .drop("others")
    )


def _stops_with_depots(plans: DataFrame, rules: PatrolRules) -> DataFrame:
    """Return the planned stops with the depot row replicated for every vehicle."""
    vehicle_ids = F.expr(
        f"if(vehicle IS NULL, sequence(0, {rules.vehicles - 1}), array(vehicle))"
    )
    return plans.repartition("area").withColumn("vehicle", F.explode(vehicle_ids))
