"""Jobs that match zones and records to the road network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import intersections, road_networks
from kerbline.plans.run import DataDir, JobContext


def road_node_degrees(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the degree of each road node and flag intersections."""
    nodes, edges = JobContext(spark, data_dir).road_map()
    return intersections.with_degrees(nodes.select("node_id"), edges)


def scoped_road_nodes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the road nodes in the area around the top 50 zones."""
    ctx = JobContext(spark, data_dir)
    return intersections.filter_nodes_near_top_zones(
        ctx.table("road_nodes"), ctx.ranked_zones()
    )


def intersection_tags(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Match the top 50 zones to the road network and flag those at an intersection."""
    ctx = JobContext(spark, data_dir)
    return intersections.tag_by_map(ctx.ranked_zones(), ctx.road_map()).select(
        "cluster_id",
        "priority_rank",
        "node_id",
        "degree",
        "is_intersection",
        "intersection_method",
    )


def intersection_fallback_tags(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Flag likely intersections by rank alone, as a fallback when no road network is available."""
    tagged = intersections.tag_by_rank(JobContext(spark, data_dir).ranked_zones())
    return tagged.select(
        "cluster_id", "priority_rank", "is_intersection", "intersection_method"
    )


def zone_nearest_node(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Match every hotspot zone to its nearest road node."""
    ctx = JobContext(spark, data_dir)
    return intersections.find_zone_nearest_nodes(ctx.ranked_zones(), ctx.road_map())


def road_node_impact(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Assign each scored record to its nearest road node and aggregate impact per node."""
    ctx = JobContext(spark, data_dir)
    return intersections.aggregate_node_impact(ctx.scored(), ctx.road_map())


def road_components(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the connected components of the road network to find disconnected subgraphs."""
    components = road_networks.road_components(JobContext(spark, data_dir).road_map())
    return components.select("node_id", "component_id", "component_size")


def depot_drive_distances(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare straight-line and driving distances from the depot to each hotspot."""
    ctx = JobContext(spark, data_dir)
    return road_networks.depot_drive_distances(ctx.ranked_zones(), ctx.road_map())
