"""Grid cell metrics and hotspot ranking.

To limit data skew, every aggregation is partially computed map-side before the shuffle, and values are
counted per (cell, value) before being compared per cell. This spreads a hot cell across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions import geo
from kerbline.functions.impact import milli_to_cis
from kerbline.operators.ordering import SortOrder, with_group_row_number
from kerbline.operators.scoring import CELL
from kerbline.settings import DEFAULT_SETTINGS, TIERS, Grid, RankingRules, Settings
from kerbline.sources.scratch import materialize

# Output column -> (source column in the scored records, default if the cell has no non-null value).
DOMINANT_VALUES = {
    "dominant_police_station": ("police_station", "Unknown"),
    "sample_location": ("location", None),
    "sample_junction": ("junction_name", "No Junction"),
    "dominant_vehicle_type": ("vehicle_type", "Unknown"),
    "dominant_violation_type": ("labels", "Unknown"),
}

# Source metric for each component of the enforcement priority index.
SCORE_MEASURES = {
    "score_volume": "total_cis",
    "score_persistence": "violations_per_active_day",
    "score_severity": "max_cis",
}

RANKING_COLUMNS = ("epi", "priority_rank", "priority_tier")

# The number of zones is bounded by the city's area, not by the number of records: the default grid has
# under 200,000 cells. Up to this threshold a single task sorts them; above it the sort is range-partitioned.
MAX_CELLS_SORTED_IN_ONE_TASK = 1_000_000


def zone_metrics(
    scored: DataFrame, grid: Grid = DEFAULT_SETTINGS.grid, by: Sequence[str] = ()
) -> DataFrame:
    """Compute volume, impact and persistence metrics per cell within each `by` group.

    The distinct vehicle count, by far the most expensive metric, is computed only if `vehicle_number` is present.
    """
    agg_exprs = [
        "count(*) AS total_violations",
        "sum(cis_milli) AS cis_milli",
        "max(cis_milli) AS max_cis_milli",
        "count(DISTINCT date) AS n_days_active",
    ]
    if "vehicle_number" in scored.columns:
        agg_exprs.append("count(DISTINCT vehicle_number) AS n_unique_vehicles")
    return with_derived_metrics(
        scored.groupBy(*by, *CELL).agg(*map(F.expr, agg_exprs)), grid
    )


def with_derived_metrics(
    cell_totals: DataFrame, grid: Grid = DEFAULT_SETTINGS.grid
) -> DataFrame:
    """Add the cell ID, centroid, decimal scores and violations per active day to per-cell totals."""
    centroid_lat, centroid_lon = geo.cell_centroid(*CELL, grid)
    return cell_totals.withColumns(
        {
            "cluster_id": geo.cell_id(*CELL),
            "centroid_lat": centroid_lat,
            "centroid_lon": centroid_lon,
            "total_cis": milli_to_cis("cis_milli"),
            "mean_cis": F.try_divide(milli_to_cis("cis_milli"), "total_violations"),
            "max_cis": milli_to_cis("max_cis_milli"),
            "violations_per_active_day": F.expr(
                "total_violations / greatest(n_days_active, 1)"
            ),
        }
    )


def most_frequent(value_col: str, count_col: str, condition: str = "true") -> Column:
    """Return an aggregate for the non-null mode of pre-counted values, breaking ties by smallest value."""
    return F.expr(
        f"(min(struct(-{count_col}, {value_col})) FILTER (WHERE {value_col} IS NOT NULL AND {condition})).{value_col}"
    )


def dominant_values(
    scored: DataFrame, output_cols: Sequence[str] = tuple(DOMINANT_VALUES)
) -> DataFrame:
    """Find the most frequent station, address, junction, vehicle type and offence per cell in one pass."""
    # `labels` is an array, so it must come last: every position from its offset onward holds a label.
    output_cols = sorted(output_cols, key=list(DOMINANT_VALUES).index)
    source_cols = [DOMINANT_VALUES[name][0] for name in output_cols]
    values = F.concat(
        *(source if source == "labels" else F.array(source) for source in source_cols)
    )
    value_counts = (
        scored.select(*CELL, F.posexplode(values).alias("position", "value"))
        .groupBy(
            *CELL, F.expr(f"least(position, {len(output_cols) - 1}) AS kind"), "value"
        )
        .count()
    )
    mode_exprs = (
        F.coalesce(
            most_frequent("value", "count", f"kind = {index}"),
            F.lit(DOMINANT_VALUES[name][1]),
        ).alias(name)
        for index, name in enumerate(output_cols)
    )
    return (
        value_counts.groupBy(*CELL)
        .agg(*mode_exprs)
        .withColumn("cluster_id", geo.cell_id(*CELL))
    )


def zone_profiles(
    scored: DataFrame,
    grid: Grid = DEFAULT_SETTINGS.grid,
    dominant_cols: Sequence[str] = tuple(DOMINANT_VALUES),
) -> DataFrame:
    """Join each cell's metrics to its dominant values. `scored` is read twice, so pass a materialized table."""
    return zone_metrics(scored, grid).join(
        dominant_values(scored, dominant_cols).drop("cluster_id"), list(CELL)
    )


def is_hotspot(rules: RankingRules = DEFAULT_SETTINGS.ranking) -> Column:
    """Return whether a cell meets the violation and active-day thresholds used to filter out noise."""
    return F.expr(
        f"total_violations >= {rules.min_violations} AND n_days_active >= {rules.min_active_days}"
    )


def priority_index(rules: RankingRules = DEFAULT_SETTINGS.ranking) -> Column:
    """Compute the enforcement priority index: the weighted sum of scores, rounded half-even to two decimals."""
    weighted_sum = (
        f"{rules.volume_weight}D * score_volume + {rules.persistence_weight}D * score_persistence"
        f" + {rules.severity_weight}D * score_severity"
    )
    return F.expr(f"rint(({weighted_sum}) * 100) / 100")


def priority_tier(
    rank_col: str, n_zones_col: str, rules: RankingRules = DEFAULT_SETTINGS.ranking
) -> Column:
    """Assign a priority tier based on rank as a fraction of the zone count."""
    when_clauses = (
        f"WHEN {rank_col} / {n_zones_col} <= {cutoff}D THEN '{tier}'"
        for tier, cutoff in zip(TIERS, rules.tier_cuts)
    )
    return F.expr(f"CASE {' '.join(when_clauses)} ELSE '{TIERS[-1]}' END")


def rank_zones(
    metrics: DataFrame, settings: Settings = DEFAULT_SETTINGS, by: Sequence[str] = ()
) -> DataFrame:
    """Filter to hotspots and add their scores, `epi`, `priority_rank` and `priority_tier` per `by` group.

    Each score is its metric min-max scaled to 0-100 across hotspots. Ties on `epi` are broken by `cluster_id`.
    """
    hotspots = metrics.filter(is_hotspot(settings.ranking))
    order_by = [F.desc("epi"), "cluster_id"]
    if settings.grid.cells_in(settings.city) <= MAX_CELLS_SORTED_IN_ONE_TASK:
        ranked = _rank_in_windows(hotspots, settings.ranking, by, order_by)
    else:
        ranked = _rank_distributed(hotspots, settings.ranking, by, order_by)
    tier = priority_tier("priority_rank", "peers.n_zones", settings.ranking)
    return ranked.withColumn("priority_tier", tier).drop("peers")


def _comparison_stats(over_clause: str = "") -> Column:
    """Build the `peers` struct with the hotspot count and the min and max of each metric."""
    min_max_exprs = (
        f"{agg}({metric}) {over_clause} AS {agg}_{metric}"
        for metric in SCORE_MEASURES.values()
        for agg in ("min", "max")
    )
    return F.expr(
        f"struct(count(*) {over_clause} AS n_zones, {', '.join(min_max_exprs)}) AS peers"
    )


def _with_priority_index(hotspots: DataFrame, rules: RankingRules) -> DataFrame:
    # The epsilon avoids division by zero, so a metric that is constant across zones scores 0.
    scores = {
        score: F.expr(
            f"100 * ({metric} - peers.min_{metric}) / (peers.max_{metric} - peers.min_{metric} + 1e-9)"
        )
        for score, metric in SCORE_MEASURES.items()
    }
    return hotspots.withColumns(scores).withColumn("epi", priority_index(rules))


def _rank_in_windows(
    hotspots: DataFrame, rules: RankingRules, by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    with_stats = hotspots.select(
        "*",
        _comparison_stats(f"OVER (PARTITION BY {', '.join(by)})" if by else "OVER ()"),
    )
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return _with_priority_index(with_stats, rules).withColumn(
        "priority_rank", rank.cast("long")
    )


def _rank_distributed(
    hotspots: DataFrame, rules: RankingRules, by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    hotspots = materialize(hotspots)
    stats = hotspots.groupBy(*by).agg(_comparison_stats())
    with_stats = (
        hotspots.join(stats, list(by))
        if by
        else hotspots.withColumn("peers", stats.scalar())
    )
    return with_group_row_number(
        _with_priority_index(with_stats, rules), by, order_by, "priority_rank"
    )
