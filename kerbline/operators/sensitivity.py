"""Sensitivity of the ranking to the time zone, validation status policy, cell size and time period.

Variants are ranked in a single pass, as separate groups within the same job.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions import clock, geo, impact
from kerbline.functions.literals import create_dimension_df
from kerbline.functions.rounding import percent
from kerbline.operators.cleaning import is_valid_status
from kerbline.operators.scoring import CELL, score_records
from kerbline.operators.zones import (
    RANKING_COLUMNS,
    is_hotspot,
    rank_zones,
    zone_metrics,
)
from kerbline.settings import DEFAULT_SETTINGS, TIERS, Settings

CITY_TIME_ZONE = "+05:30"

_RANKING = ("total_cis", *RANKING_COLUMNS)


def local_time_ranking(
    scored: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    time_zone: str = CITY_TIME_ZONE,
) -> DataFrame:
    """Rank zones using local hours and dates, and add each zone's UTC-based rank and tier for comparison."""

    def build_time_struct(tz: str, is_local: bool) -> Column:
        return F.struct(
            F.lit(is_local).alias("is_local"),
            clock.local_date("created_at", tz).alias("date"),
            impact.traffic_weight(
                clock.local_hour("created_at", tz), settings.weights
            ).alias("time_weight"),
        )

    variants = scored.select(
        *CELL,
        "severity",
        "vehicle_weight",
        F.inline(
            F.array(build_time_struct("UTC", False), build_time_struct(time_zone, True))
        ),
    ).withColumn(
        "cis_milli", impact.impact_milli("severity", "vehicle_weight", "time_weight")
    )
    ranked = _rank_by_variant(variants, "is_local", settings).withColumns(
        {
            "utc_rank": _value_in_variant("NOT is_local", "priority_rank"),
            "utc_tier": _value_in_variant("NOT is_local", "priority_tier"),
        }
    )
    return ranked.filter("is_local").select(
        "cluster_id", *_RANKING, "utc_rank", "utc_tier"
    )


def status_policy_ranking(
    records: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank zones from raw records under three validation status policies: standard, all statuses and approved only."""
    policy_filters = {
        "standard": is_valid_status(settings.invalid_statuses),
        "all": F.lit(True),
        "approved_only": F.expr("validation_status = 'approved'"),
    }
    policies = F.array(
        *(F.when(condition, policy) for policy, condition in policy_filters.items())
    )
    scored_all_statuses = score_records(records, replace(settings, invalid_statuses=()))
    by_policy = scored_all_statuses.withColumn("policy", F.explode(policies)).filter(
        "policy IS NOT NULL"
    )
    return _rank_by_variant(by_policy, "policy", settings).select(
        "policy",
        "cluster_id",
        "total_violations",
        *_RANKING,
        _value_in_variant("policy = 'standard'", "priority_rank").alias(
            "standard_rank"
        ),
    )


def monthly_ranking(
    scored: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank zones within each calendar month, and add each zone's rank in the previous calendar month."""
    ranked = _rank_by_variant(
        scored.withColumn("month_start", F.trunc("date", "month")),
        "month_start",
        settings,
    )
    month_index = F.expr("year(month_start) * 12 + month(month_start)")
    previous_month_window = (
        Window.partitionBy("cluster_id").orderBy(month_index).rangeBetween(-1, -1)
    )
    previous_rank = (
        F.max("priority_rank").over(previous_month_window).alias("previous_rank")
    )
    return ranked.select(
        "month_start", "cluster_id", "total_violations", *_RANKING, previous_rank
    )


def grid_size_comparison(
    scored: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    sizes_m: Sequence[int] = (75, 150, 300, 600),
) -> DataFrame:
    """Compare cell sizes by cell count, hotspot count, hotspot share of impact and the top cell's share of violations."""

    def build_cell_struct(size_m: int) -> Column:
        indexes = geo.grid_cell(
            "latitude", "longitude", replace(settings.grid, cell_size_m=size_m)
        )
        return F.struct(
            F.lit(size_m).alias("cell_size_m"),
            *(index.alias(name) for name, index in zip(CELL, indexes)),
        )

    regridded = scored.select(
        "date", "cis_milli", F.inline(F.array(*map(build_cell_struct, sizes_m)))
    )
    cells = zone_metrics(regridded, by=["cell_size_m"]).select(
        "cell_size_m",
        "total_violations",
        "cis_milli",
        is_hotspot(settings.ranking).alias("is_hotspot"),
    )
    size_spine = create_dimension_df(scored.sparkSession, "cell_size_m", sizes_m, "int")
    return (
        cells.unionByName(size_spine, allowMissingColumns=True)
        .groupBy("cell_size_m")
        .agg(
            F.expr("count(total_violations) AS n_cells"),
            F.expr("count_if(is_hotspot) AS n_hotspot_zones"),
            percent("sum(if(is_hotspot, cis_milli, 0))", "sum(cis_milli)").alias(
                "hotspot_cis_share_pct"
            ),
            percent("max(total_violations)", "sum(total_violations)").alias(
                "top_share_pct"
            ),
        )
    )


def holdout_check(
    scored: DataFrame, settings: Settings = DEFAULT_SETTINGS, holdout_days: int = 28
) -> DataFrame:
    """Aggregate impact over the last `holdout_days` by priority tier, assigning tiers from earlier records only.

    `scored` is scanned three times, so pass a materialized table.
    """
    last_date = scored.agg(F.max("date")).first()[0] or datetime.date.max
    flagged = scored.withColumn(
        "held_out", F.expr(f"datediff(DATE'{last_date}', date) < {holdout_days}")
    )
    historical_tiers = rank_zones(
        zone_metrics(flagged.filter("NOT held_out"), settings.grid), settings
    )
    cells = flagged.groupBy(*CELL).agg(
        F.expr("count_if(held_out) AS n"),
        F.expr("sum(if(held_out, cis_milli, 0)) AS cis_milli"),
    )
    cells_with_tier = cells.join(
        historical_tiers.select(*CELL, "priority_tier"), list(CELL), "left"
    )
    tier_spine = create_dimension_df(
        scored.sparkSession, "priority_tier", [*TIERS, None], "string"
    )
    tier_totals = (
        cells_with_tier.unionByName(tier_spine, allowMissingColumns=True)
        .groupBy(F.expr("coalesce(priority_tier, 'Unranked') AS priority_tier"))
        .agg(
            F.expr("count(n) AS n_cells"),
            F.expr("count_if(n > 0) AS n_active_cells"),
            F.expr("coalesce(sum(n), 0) AS holdout_violations"),
            F.expr("coalesce(sum(cis_milli), 0) AS cis_milli"),
        )
    )
    return tier_totals.withColumns(
        {
            "holdout_cis": impact.milli_to_cis("cis_milli"),
            "holdout_share_pct": percent("cis_milli", "sum(cis_milli) OVER ()"),
        }
    ).drop("cis_milli")


def _rank_by_variant(
    scored: DataFrame, variant_col: str, settings: Settings
) -> DataFrame:
    return rank_zones(
        zone_metrics(scored, settings.grid, [variant_col]), settings, [variant_col]
    )


def _value_in_variant(condition: str, column: str) -> Column:
    """Return the same zone's `column` value from the single variant that matches `condition`."""
    return F.expr(
        f"max(if({condition}, {column}, NULL)) OVER (PARTITION BY cluster_id)"
    )
