"""City-wide reports over all scored records, including those outside hotspots."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import HOURS, WEEKDAYS, is_night
from kerbline.functions.impact import MILLI_SCALE, milli_to_cis
from kerbline.functions.literals import create_dimension_df, typed_literal
from kerbline.functions.rounding import divide_half_up
from kerbline.operators.ordering import top_k_rows, with_row_number
from kerbline.operators.scoring import CELL, explode_labels
from kerbline.sources.scratch import materialize


class RecordAggregates(NamedTuple):
    """Pre-aggregated `n_records` and `cis_milli` totals that reports accept in place of the scored records."""

    by_time: DataFrame
    by_place: DataFrame
    by_kind: DataFrame


def aggregate_records(scored: DataFrame) -> RecordAggregates:
    """Aggregate records in one pass: by date and hour, by station and cell, and by vehicle type and labels."""
    grouping_sets = [
        ("date", "dow", "hour"),
        ("police_station", *CELL),
        ("vehicle_type", "labels"),
    ]
    totals = scored.groupingSets(
        grouping_sets, *(name for keys in grouping_sets for name in keys)
    ).agg(
        *(
            (F.grouping(keys[0]) == 0).alias(name)
            for name, keys in zip(RecordAggregates._fields, grouping_sets)
        ),
        F.expr("count(*) AS n_records"),
        F.expr("sum(cis_milli) AS cis_milli"),
    )
    materialized = materialize(totals)
    return RecordAggregates(
        *(
            materialized.filter(name).select(*keys, "n_records", "cis_milli")
            for name, keys in zip(RecordAggregates._fields, grouping_sets)
        )
    )


def hour_dow_heatmap(scored: DataFrame) -> DataFrame:
    """Return the total impact for each of the week's 168 hours, filling missing hours with 0."""
    week_spine = create_dimension_df(
        scored.sparkSession, "dow", WEEKDAYS, "int"
    ).select(
        "dow",
        F.explode(typed_literal(list(HOURS), "array<int>")).alias("hour"),
        F.expr("0L AS cis_milli"),
    )
    zero_filled = scored.select(*week_spine.columns).union(week_spine)
    return zero_filled.groupBy("dow", "hour").agg(
        milli_to_cis(F.sum("cis_milli")).alias("total_cis")
    )


def hourly_profile(scored: DataFrame) -> DataFrame:
    """Return the total impact per hour of day, rounded to an integer, with an `is_night` flag."""
    hour_spine = create_dimension_df(
        scored.sparkSession, "hour", HOURS, "int"
    ).selectExpr("hour", "0L AS cis_milli")
    zero_filled = scored.select(*hour_spine.columns).union(hour_spine)
    totals = zero_filled.groupBy("hour").agg(
        divide_half_up("sum(cis_milli)", MILLI_SCALE).alias("total_cis")
    )
    return totals.withColumn("is_night", is_night("hour"))


def daily_totals(scored: DataFrame) -> DataFrame:
    """Return the record count and total impact for each date that has records."""
    totals = scored.groupBy("date").agg(
        F.expr("sum(cis_milli) AS cis_milli"),
        _n_records(scored).alias("violation_count"),
    )
    return totals.withColumn("total_cis", milli_to_cis("cis_milli"))


def daily_trend(scored: DataFrame) -> DataFrame:
    """Return the daily totals in the published schema, with the date cast to a string."""
    return daily_totals(scored).selectExpr(
        "string(date) AS date", "total_cis", "violation_count"
    )


def station_summary(scored: DataFrame, k: int | None = None) -> DataFrame:
    """Rank stations by impact, optionally keeping only the top `k`.

    `n_hotspot_zones` counts every cell in which the station has records, not just hotspots.
    """
    totals = (
        scored.filter("police_station IS NOT NULL")
        .groupBy("police_station")
        .agg(
            _n_records(scored).alias("total_violations"),
            milli_to_cis(F.sum("cis_milli")).alias("total_cis"),
            F.count_distinct(*CELL).alias("n_hotspot_zones"),
        )
    )
    return _rank_totals(totals, "total_cis", "police_station", k)


def violation_breakdown(scored: DataFrame, k: int | None = None) -> DataFrame:
    """Rank labels by frequency, optionally keeping only the top `k`. Every label on a scored record is counted."""
    counts = (
        explode_labels(scored)
        .groupBy(F.expr("label AS violation_type"))
        .agg(_n_records(scored).alias("count"))
    )
    return _rank_totals(counts, "count", "violation_type", k)


def vehicle_breakdown(scored: DataFrame, k: int | None = None) -> DataFrame:
    """Rank vehicle types by record count, optionally keeping only the top `k`."""
    counts = (
        scored.filter("vehicle_type IS NOT NULL")
        .groupBy("vehicle_type")
        .agg(_n_records(scored).alias("count"))
    )
    return _rank_totals(counts, "count", "vehicle_type", k)


def vehicle_mix_with_other(
    scored: DataFrame, k: int = 7, other_label: str = "Others"
) -> DataFrame:
    """Return the top `k` vehicle types plus one bucket for all others, which is included even when empty."""
    buckets = vehicle_breakdown(scored).select(
        F.expr(f"int(least(sort_rank, {k + 1})) AS slot"),
        F.when(F.col("sort_rank") <= k, F.col("vehicle_type"))
        .otherwise(other_label)
        .alias("label"),
        "count",
    )
    empty_other = create_dimension_df(
        scored.sparkSession, "slot", [k + 1], "int"
    ).select("slot", F.lit(other_label), F.lit(0))
    return (
        buckets.union(empty_other)
        .groupBy("slot", "label")
        .agg(F.expr("sum(count) AS count"))
    )


def top_labels_and_stations(
    scored: DataFrame, n_labels: int = 8, n_stations: int = 10
) -> DataFrame:
    """Return the dashboard's top labels by frequency and top stations by impact, rounded to an integer."""
    labels = violation_breakdown(scored, n_labels).selectExpr(
        "'labels' AS chart", "sort_rank", "violation_type AS label", "count AS amount"
    )
    stations = station_summary(scored, n_stations).selectExpr(
        "'stations' AS chart",
        "sort_rank",
        "police_station AS label",
        "floor(total_cis + 0.5D) AS amount",
    )
    return labels.union(stations)


def _n_records(scored: DataFrame) -> Column:
    """Return an aggregate expression that counts records in either record-level or pre-aggregated input."""
    return F.sum("n_records") if "n_records" in scored.columns else F.expr("count(*)")


def _rank_totals(
    totals: DataFrame, metric_col: str, name_col: str, k: int | None
) -> DataFrame:
    # Names are free text, so their cardinality is unbounded.
    order_by = [F.desc(metric_col), name_col]
    return (
        with_row_number(totals, order_by, "sort_rank")
        if k is None
        else top_k_rows(totals, order_by, k, "sort_rank")
    )
