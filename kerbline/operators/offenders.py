"""Identify repeat offenders and compute their share of the impact.

Plates are compared without normalisation, and records with a null plate are excluded. A placeholder plate or
a fleet can heavily skew the data, so no step collects all of a vehicle's records or addresses in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.impact import milli_to_cis
from kerbline.functions.rounding import percent, rounded_percent
from kerbline.operators.ordering import top_k_per_group, top_k_rows
from kerbline.operators.scoring import CELL
from kerbline.operators.zones import most_frequent
from kerbline.sources.scratch import materialize

CHRONIC_MIN_RECORDS = 3
TOP_PERCENTS = (1, 5, 10, 20)
CURVE_PERCENTS = (*TOP_PERCENTS, 50)
MAX_LISTED_ADDRESSES = 5


def aggregate_by_vehicle(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate record counts and impact per vehicle within each `by` group."""
    # Keep the sum first to match Spark's plan for `compute_impact_concentration`: exchange reuse needs the same order.
    totals = (
        _drop_null_vehicle_numbers(scored)
        .groupBy(*by, "vehicle_number")
        .agg(F.expr("sum(cis_milli) AS cis_milli"), F.expr("count(*) AS n_violations"))
    )
    return totals.withColumn("total_cis", milli_to_cis("cis_milli"))


def get_first_addresses(
    scored: DataFrame, n: int = MAX_LISTED_ADDRESSES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each vehicle's first `n` distinct addresses, including null, in arrival order as `zones_hit`.

    Columns listed in `keep` are passed through and must have a single value per vehicle.
    """
    vehicle_cols = ["vehicle_number", *keep]
    addresses = (
        _drop_null_vehicle_numbers(scored)
        .groupBy(*vehicle_cols, "location")
        .agg(F.expr("min(record_id) AS first_id"))
    )
    first_addresses = top_k_per_group(addresses, ["vehicle_number"], ["first_id"], n)
    return first_addresses.groupBy(*vehicle_cols).agg(
        F.expr(
            "sort_array(collect_list(struct(first_id, location))).location AS zones_hit"
        )
    )


def offender_profiles(scored: DataFrame) -> DataFrame:
    """Return each vehicle's totals and first addresses. `scored` is scanned twice, so pass a materialized table."""
    profiles = aggregate_by_vehicle(scored).join(
        get_first_addresses(scored), "vehicle_number"
    )
    return profiles.select("vehicle_number", "n_violations", "total_cis", "zones_hit")


def top_chronic_offenders(
    scored: DataFrame, k: int = 20, min_records: int = CHRONIC_MIN_RECORDS
) -> DataFrame:
    """Return the top `k` chronic offenders by impact. Addresses are looked up only for those vehicles."""
    chronic_offenders = aggregate_by_vehicle(scored).filter(
        f"n_violations >= {min_records}"
    )
    top_offenders = F.broadcast(
        top_k_rows(
            chronic_offenders,
            [F.desc("cis_milli"), "vehicle_number"],
            k,
            "offender_rank",
        )
    )
    offender_records = scored.select("record_id", "vehicle_number", "location").join(
        top_offenders, "vehicle_number"
    )
    return get_first_addresses(
        offender_records, keep=["offender_rank", "n_violations", "total_cis"]
    )


def compute_impact_concentration(
    scored: DataFrame,
    by: Sequence[str] = (),
    percents: Sequence[int] = TOP_PERCENTS,
    min_records: int = CHRONIC_MIN_RECORDS,
) -> DataFrame:
    """Compute the exact impact share of the highest-impact vehicles and of chronic offenders in each group.

    Vehicles with equal totals are interchangeable, so shares are computed from a histogram of totals instead
    of sorting the vehicles. The histogram size grows at most with the square root of the total impact.
    """
    histogram = (
        aggregate_by_vehicle(scored, by)
        .groupBy(*by, "cis_milli")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"count_if(n_violations >= {min_records}) AS n_chronic"),
        )
    )
    group_window = Window.partitionBy(*by)
    cumulative_counts = histogram.withColumns(
        {
            "n_down_to": F.sum("n").over(group_window.orderBy(F.desc("cis_milli"))),
            "n_all": F.sum("n").over(group_window),
        }
    )
    total_impact_sql = "sum(n * cis_milli)"

    def build_top_impact_sql(pct: int) -> str:
        n_remaining_sql = f"n_all * {pct} div 100 - (n_down_to - n)"
        return f"sum(cis_milli * greatest(0, least(n, {n_remaining_sql})))"

    return cumulative_counts.groupBy(*by).agg(
        F.expr("coalesce(sum(n), 0) AS n_vehicles"),
        *(
            rounded_percent(build_top_impact_sql(pct), total_impact_sql).alias(
                share_column(pct)
            )
            for pct in percents
        ),
        F.expr("coalesce(sum(n_chronic), 0) AS chronic_count"),
        rounded_percent("sum(n_chronic)", "sum(n)").alias(
            "chronic_population_share_pct"
        ),
        rounded_percent("sum(n_chronic * cis_milli)", total_impact_sql).alias(
            "chronic_cis_share_pct"
        ),
    )


def share_column(pct: int) -> str:
    """Return the `compute_impact_concentration` column name for the share of the top `pct` percent of vehicles."""
    return f"top_{pct}_pct_cis_share"


def build_tier_breakdown(city_concentration: DataFrame) -> DataFrame:
    """Select the summary metrics from the city-wide `compute_impact_concentration` result."""
    return city_concentration.select(
        *map(share_column, TOP_PERCENTS),
        "chronic_count",
        "chronic_population_share_pct",
        "chronic_cis_share_pct",
        F.expr("n_vehicles AS total_unique_vehicles"),
    )


def build_lorenz_curve(
    city_concentration: DataFrame, percents: Sequence[int] = CURVE_PERCENTS
) -> DataFrame:
    """Build the curve of cumulative impact share (y) against vehicle share (x), highest impact first.

    `city_concentration` must be a `compute_impact_concentration` result that covers `percents`.
    """
    points = [(0, "0D"), *((pct, share_column(pct)) for pct in percents), (100, "100D")]
    points_sql = ", ".join(f"struct({x} AS x, {y} AS y)" for x, y in points)
    return city_concentration.selectExpr(f"inline(array({points_sql}))")


def zone_chronic_share(
    scored: DataFrame, zones: DataFrame, min_records: int = CHRONIC_MIN_RECORDS
) -> DataFrame:
    """Compute each zone's share of impact from city-wide chronic offenders, and its top chronic offender."""
    # There is at most one row per vehicle and cell, so each window partition is bounded by the grid size.
    citywide_count = F.sum("n_violations").over(Window.partitionBy("vehicle_number"))
    vehicle_cell_totals = aggregate_by_vehicle(scored, by=CELL).withColumn(
        "n_city_wide", citywide_count
    )
    chronic_totals = (
        vehicle_cell_totals.filter(f"n_city_wide >= {min_records}")
        .groupBy(*CELL)
        .agg(
            F.expr("count(*) AS n_chronic_vehicles"),
            F.expr("sum(cis_milli) AS chronic_milli"),
            most_frequent("vehicle_number", "cis_milli").alias("top_chronic_vehicle"),
        )
    )
    joined = zones.join(chronic_totals, list(CELL), "left").fillna(
        0, ["n_chronic_vehicles", "chronic_milli"]
    )
    return joined.select(
        "cluster_id",
        "priority_rank",
        "total_cis",
        "n_chronic_vehicles",
        milli_to_cis("chronic_milli").alias("chronic_cis"),
        percent("chronic_milli", "cis_milli").alias("chronic_share_pct"),
        "top_chronic_vehicle",
    )


def _drop_null_vehicle_numbers(scored: DataFrame) -> DataFrame:
    return scored.filter("vehicle_number IS NOT NULL")
