"""Approximate vehicle statistics from mergeable sketches, for when shuffling every plate is too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import cell_id
from kerbline.functions.impact import milli_to_cis
from kerbline.functions.literals import typed_literal
from kerbline.operators.offenders import CURVE_PERCENTS, aggregate_by_vehicle
from kerbline.operators.scoring import CELL

# 2**13 HyperLogLog registers: at most 8 KB per sketch and a standard error of about 1.1%.
HLL_PRECISION = 13

# The quantile rank error is at most 1/10,000 of the vehicle count.
QUANTILE_ACCURACY = 10_000

# Per-partition sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256


def zone_vehicle_estimates(scored: DataFrame) -> DataFrame:
    """Return the exact record count and approximate distinct vehicle count for each cell."""
    cells = scored.groupBy(*CELL).agg(
        F.expr("count(*) AS total_violations"),
        F.hll_sketch_estimate(_plate_sketch()).alias("approx_vehicles"),
    )
    return cells.select(
        cell_id(*CELL).alias("cluster_id"), "total_violations", "approx_vehicles"
    )


def station_day_sketches(scored: DataFrame) -> DataFrame:
    """Return the count of records with a plate and an HLL sketch of those plates, per station and date."""
    valid = scored.filter("police_station IS NOT NULL AND vehicle_number IS NOT NULL")
    return valid.groupBy("police_station", "date").agg(
        F.expr("count(*) AS violation_count"), _plate_sketch().alias("vehicles")
    )


def roll_up_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct vehicles per station and month, with subtotals and a grand total."""
    monthly_sketches = daily_sketches.groupBy(
        "police_station", F.expr("left(string(date), 7) AS month")
    ).agg(
        F.expr("sum(violation_count) AS violation_count"),
        F.expr("hll_union_agg(vehicles) AS vehicles"),
    )
    rollups = monthly_sketches.cube("police_station", "month").agg(
        F.expr(
            "array('station_month', 'station', 'city_month', 'city')[int(grouping_id())] AS level"
        ),
        F.expr("sum(violation_count) AS violation_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(vehicles)) AS approx_vehicles"),
    )
    return rollups.selectExpr(
        "level",
        "coalesce(police_station, 'all') AS area",
        "coalesce(month, 'all') AS period",
        "violation_count",
        "approx_vehicles",
    )


def offender_cutoffs(
    scored: DataFrame, percents: Sequence[int] = CURVE_PERCENTS
) -> DataFrame:
    """Estimate the total impact threshold for the top N% of vehicles, for each N in `percents`."""
    quantiles = [1 - pct / 100 for pct in percents]
    summary = aggregate_by_vehicle(scored).agg(
        F.expr("count(*) AS n_vehicles"),
        F.percentile_approx("cis_milli", quantiles, QUANTILE_ACCURACY).alias("cutoffs"),
    )
    return summary.selectExpr(
        "n_vehicles", "posexplode(cutoffs) AS (place, cutoff)"
    ).select(
        F.get(typed_literal(list(percents), "array<int>"), "place").alias("top_pct"),
        "n_vehicles",
        milli_to_cis("cutoff").alias("cutoff_cis"),
    )


def frequent_vehicles(scored: DataFrame, min_share: float = 0.0004) -> DataFrame:
    """Return every plate with at least `min_share` of the records that have a plate, and none below half that share.

    With a materialized input, no plates are shuffled: each task emits one fixed-size frequent-items sketch. A
    sketch that tracks m plates has a count error below 3/m of the records, even after merging. It is sized for an
    error of a quarter of `min_share`, and the reporting threshold is three quarters of `min_share`.
    """
    max_items_tracked = math.ceil(12 / min_share)
    max_candidates = math.ceil(2 / min_share)
    records_with_plate = scored.filter("vehicle_number IS NOT NULL")
    partial_sketches = records_with_plate.groupBy(
        F.spark_partition_id() % MERGE_GROUPS
    ).agg(
        F.expr("count(*) AS n"),
        F.expr(
            f"approx_top_k_accumulate(vehicle_number, {max_items_tracked}) AS plates"
        ),
    )
    # approx_top_k_combine fails on empty input, so group by a constant, which yields no groups in that case.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr("sum(n) AS n_records"),
        F.expr(f"approx_top_k_combine(plates, {max_items_tracked}) AS plates"),
    )
    candidates = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(plates, {max_candidates})) AS (vehicle_number, approx_violations)",
        "n_records",
    )
    return candidates.filter(f"approx_violations >= {0.75 * min_share}D * n_records")


def _plate_sketch() -> Column:
    # Hash the plate first, because the sketch ignores empty strings, which count as valid plates here.
    return F.hll_sketch_agg(
        F.expr("if(vehicle_number IS NULL, NULL, xxhash64(vehicle_number))"),
        HLL_PRECISION,
    )
