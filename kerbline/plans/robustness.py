"""Jobs that measure how sensitive the hotspots are to modelling choices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import chaining, sensitivity
from kerbline.plans.run import DataDir, JobContext


def local_time_ranking(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rescore and rerank in the city's local time zone, and compare with the UTC ranking."""
    ctx = JobContext(spark, data_dir)
    return sensitivity.local_time_ranking(ctx.scored(), ctx.settings)


def status_policy_ranking(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure how including unreviewed or rejected records affects the ranking."""
    ctx = JobContext(spark, data_dir)
    return sensitivity.status_policy_ranking(ctx.table("violations"), ctx.settings)


def grid_size_comparison(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare grid cell sizes by the resulting hotspots and by how much the top cell dominates."""
    ctx = JobContext(spark, data_dir)
    return sensitivity.grid_size_comparison(ctx.scored(), ctx.settings)


def monthly_zone_ranking(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank hotspots per month to identify new, rising and declining zones."""
    ctx = JobContext(spark, data_dir)
    return sensitivity.monthly_ranking(ctx.scored(), ctx.settings)


def ranking_holdout_check(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Evaluate how well historical tiers predict where impact occurs in a four-week holdout period."""
    ctx = JobContext(spark, data_dir)
    return sensitivity.holdout_check(ctx.stored_scores(), ctx.settings)


def density_chaining_check(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure how much single-linkage clustering at 20 m chains records into oversized clusters."""
    ctx = JobContext(spark, data_dir)
    return chaining.find_single_linkage_clusters(ctx.scored(), ctx.settings)
