"""Planner-facing views of the ranked zones: exports, leaderboards, searches and summaries."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import DAY_PART_BY_START_HOUR
from kerbline.functions.impact import milli_to_cis
from kerbline.functions.literals import create_dimension_df, typed_literal
from kerbline.functions.rounding import percent
from kerbline.functions.text import contains_ignore_case, shorten_address
from kerbline.operators.ordering import top_k_per_group
from kerbline.operators.scoring import CELL
from kerbline.settings import TIERS

EXPORT_COLUMNS = (
    "cluster_id",
    "priority_rank",
    "priority_tier",
    "epi",
    "centroid_lat",
    "centroid_lon",
    "sample_location",
    "sample_junction",
    "dominant_police_station",
    "total_violations",
    "total_cis",
    "mean_cis",
    "max_cis",
    "n_days_active",
    "n_unique_vehicles",
    "violations_per_active_day",
    "dominant_violation_type",
    "dominant_vehicle_type",
    "is_intersection",
)

LIST_LENGTH = 200


class Search(NamedTuple):
    """A literal substring to match in a zone's address or station, and a tier filter (None for all tiers)."""

    text: str = ""
    tier: str | None = None


def zone_export(tagged_zones: DataFrame) -> DataFrame:
    """Select the export columns from ranked, profiled and intersection-tagged zones."""
    return tagged_zones.select(*EXPORT_COLUMNS)


def top_zones(zones: DataFrame, k: int) -> DataFrame:
    """Return the zones ranked 1 to `k`."""
    return zones.filter(f"priority_rank <= {k}")


def priority_zones(zones: DataFrame, tiers: Sequence[str] = TIERS[:2]) -> DataFrame:
    """Filter zones to the given tiers, defaulting to those shown on the map."""
    return zones.filter(F.col("priority_tier").isin(*tiers))


def critical_zones(zones: DataFrame) -> DataFrame:
    """Return the zones in the highest priority tier."""
    return priority_zones(zones, TIERS[:1])


def leaderboard(tagged_zones: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the top `k` zones, each labelled with the first two parts of its address."""
    return top_zones(tagged_zones, k).select(
        "cluster_id",
        "priority_rank",
        shorten_address("sample_location", parts=2).alias("short_location"),
        "priority_tier",
        "epi",
        "total_violations",
        "is_intersection",
    )


def search_zones(
    zones: DataFrame, searches: Sequence[Search], limit: int = LIST_LENGTH
) -> DataFrame:
    """Run all searches in one pass and return the top `limit` matches per search (`search_no` is 1-based)."""
    search_rows = [
        {"search_no": search_no, **search._asdict()}
        for search_no, search in enumerate(searches, 1)
    ]
    candidates = zones.select(
        "*",
        F.inline(
            typed_literal(
                search_rows, "array<struct<search_no:int,text:string,tier:string>>"
            )
        ),
    )
    matches_text = (
        F.expr("text = ''")
        | contains_ignore_case("sample_location", "text")
        | contains_ignore_case("dominant_police_station", "text")
    )
    matches = candidates.filter("tier IS NULL OR tier = priority_tier").filter(
        matches_text
    )
    return top_k_per_group(matches, ["search_no"], ["priority_rank"], limit).select(
        "search_no", *zones.columns
    )


def tier_summary(tagged_zones: DataFrame) -> DataFrame:
    """Return the zone count, intersection count and `epi` range per tier, including empty tiers."""
    all_tiers = create_dimension_df(
        tagged_zones.sparkSession, "priority_tier", TIERS, "string"
    )
    return (
        tagged_zones.unionByName(all_tiers, allowMissingColumns=True)
        .groupBy("priority_tier")
        .agg(
            F.expr("count(cluster_id) AS n_zones"),
            F.expr("count_if(is_intersection = 1) AS n_intersections"),
            F.expr("min(epi) AS min_epi"),
            F.expr("max(epi) AS max_epi"),
        )
    )


def day_part_profile(scored: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate violations and impact by zone and day part, flagging the peak by impact (earliest on ties)."""
    day_part_structs = ", ".join(
        f"struct('{day_part}' AS time_bucket, count_if(time_bucket = '{day_part}') AS violation_count,"
        f" sum(if(time_bucket = '{day_part}', cis_milli, 0)) AS cis_milli)"
        for day_part in DAY_PART_BY_START_HOUR.values()
    )
    cell_totals = scored.groupBy(*CELL).agg(
        F.expr(f"array({day_part_structs}) AS parts"),
        F.expr("sum(cis_milli) AS zone_milli"),
    )
    exploded = cell_totals.join(
        zones.select("cluster_id", *CELL), list(CELL)
    ).selectExpr("*", "posexplode(parts) AS (part_no, part)")
    return exploded.select(
        "cluster_id",
        "part.time_bucket",
        "part.violation_count",
        milli_to_cis("part.cis_milli").alias("total_cis"),
        percent("part.cis_milli", "zone_milli").alias("cis_share_pct"),
        F.expr(
            "part_no + 1 = array_position(parts.cis_milli, array_max(parts.cis_milli)) AS is_peak"
        ),
    )
