"""Measure hotspot patrol coverage and effectiveness from the patrol log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions import clock
from kerbline.functions.impact import milli_to_cis
from kerbline.operators.ordering import collect_partition_values
from kerbline.sources.scratch import materialize

HOUR_MICROS = 3_600_000_000


def patrol_coverage(
    scored: DataFrame, zones: DataFrame, visits: DataFrame
) -> DataFrame:
    """Compute patrolled time, total impact and impact during patrols for each hotspot and UTC hour of the day.

    Visits are clipped to the date range of `scored`, which should be materialized, and overlaps are counted once.
    They are split at hour boundaries and unioned with the records into one timeline per cell and hour. This
    distributes even a heavily skewed cell across the cluster and avoids a range join between visits and records.
    """
    records = scored.select(
        "cluster_id", "cis_milli", F.unix_micros("created_at").alias("start")
    )
    day_micros = 24 * HOUR_MICROS
    min_micros, max_micros = records.selectExpr(
        "coalesce(min(start), 0)", "coalesce(max(start), 0)"
    ).first()
    intervals = visits.filter("arrived_at < left_at").selectExpr(
        "cluster_id",
        f"greatest(unix_micros(arrived_at), {min_micros // day_micros * day_micros}) AS start",
        f"least(unix_micros(left_at), {(max_micros // day_micros + 1) * day_micros}) AS end",
    )
    hour_starts = F.explode(
        F.sequence(_hour_start("start"), _hour_start("end - 1"), F.lit(HOUR_MICROS))
    )
    hourly_intervals = (
        intervals.filter("start < end")
        .withColumn("slot", hour_starts)
        .selectExpr(
            "cluster_id",
            "greatest(start, slot) AS start",
            f"least(end, slot + {HOUR_MICROS}) AS end",
        )
    )
    events = (
        hourly_intervals.unionByName(records, allowMissingColumns=True)
        .groupBy("cluster_id", "start")
        .agg(
            F.expr("max(end) AS end"),
            F.expr("count(cis_milli) AS n"),
            F.expr("sum(cis_milli) AS cis_milli"),
        )
    )
    preceding_window = (
        Window.partitionBy("cluster_id", "slot")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    timeline = events.withColumn("slot", _hour_start("start")).withColumn(
        "watched_until", F.max("end").over(preceding_window)
    )
    is_patrolled = "greatest(end, watched_until) > start"
    totals = timeline.groupBy(
        "cluster_id", F.expr(f"int(pmod(slot div {HOUR_MICROS}, 24)) AS hour")
    ).agg(
        F.expr("sum(greatest(end - greatest(start, watched_until), 0)) AS micros"),
        F.expr("sum(cis_milli) AS cis_milli"),
        F.expr(f"sum(n) FILTER (WHERE {is_patrolled}) AS watched_violations"),
        F.expr(f"sum(cis_milli) FILTER (WHERE {is_patrolled}) AS watched_milli"),
    )
    zone_hours = zones.selectExpr("cluster_id", "explode(sequence(0, 23)) AS hour")
    report = (
        zone_hours.join(totals, ["cluster_id", "hour"], "left")
        .fillna(0)
        .select(
            "cluster_id",
            "hour",
            (F.col("micros") / HOUR_MICROS).alias("watched_hours"),
            milli_to_cis("cis_milli").alias("total_cis"),
            "watched_violations",
            milli_to_cis("watched_milli").alias("watched_cis"),
        )
    )
    return report.withColumn(
        "cis_per_watched_hour", F.try_divide("watched_cis", "watched_hours")
    )


def patrol_effect(
    scored: DataFrame,
    zones: DataFrame,
    visits: DataFrame,
    time_zone: str = "UTC",
    days: int = 28,
    n_controls: int = 5,
) -> DataFrame:
    """Estimate each patrolled hotspot's impact reduction relative to matched, unpatrolled control hotspots.

    Compares the `days` before and after a zone's first patrol, if the materialized `scored` table covers both periods.
    Controls are matched on pre-period impact, and their combined relative change gives the zone's expected change
    without patrols. Patrols are not randomly assigned, so this estimate does not establish causation.
    """
    first_patrols = (
        visits.filter("arrived_at <= left_at")
        .groupBy("cluster_id")
        .agg(
            F.min(F.unix_date(clock.local_date("arrived_at", time_zone))).alias(
                "start_day"
            )
        )
    )
    zones = materialize(
        zones.select("cluster_id").join(first_patrols, "cluster_id", "left")
    )
    daily_impact = scored.groupBy("cluster_id", F.unix_date("date").alias("day")).agg(
        F.expr("sum(cis_milli) AS cis_milli")
    )
    min_day, max_day = scored.selectExpr(
        *(f"coalesce(unix_date({agg}(date)), 0)" for agg in ("min", "max"))
    ).first()
    has_full_periods = F.col("start_day").between(min_day + days, max_day - days)

    # Evaluate each patrolled zone around its own start day, and each control zone around every eligible start day.
    all_start_days = F.lit(
        collect_partition_values(zones.filter(has_full_periods), "start_day")
    ).cast("array<int>")
    is_control = F.isnull("start_day")
    start_days = F.when(is_control, all_start_days).when(
        has_full_periods, F.array("start_day")
    )
    zone_start_days = zones.select(
        "cluster_id", is_control.alias("is_control"), F.explode(start_days).alias("day")
    )
    day_window = Window.partitionBy("cluster_id").orderBy("day")
    periods = {
        "before": day_window.rangeBetween(-days, -1),
        "after": day_window.rangeBetween(1, days),
    }
    period_totals = zone_start_days.unionByName(
        daily_impact, allowMissingColumns=True
    ).withColumns(
        {
            name: F.coalesce(F.sum("cis_milli").over(window), F.lit(0))
            for name, window in periods.items()
        }
    )
    matched = period_totals.filter("is_control IS NOT NULL").withColumn(
        "controls", _nearest_controls(n_controls)
    )
    comparisons = matched.filter("NOT is_control").select(
        "cluster_id",
        F.date_from_unix_date("day").alias("start_date"),
        *(milli_to_cis(name).alias(f"{name}_cis") for name in periods),
        *(
            milli_to_cis(
                F.expr(f"aggregate(controls.{name}, 0L, (sum, each) -> sum + each)")
            ).alias(f"control_{name}_cis")
            for name in periods
        ),
    )
    expected_sql = (
        "try_divide(before_cis * control_after_cis, control_before_cis) AS expected_cis"
    )
    effects = materialize(comparisons.selectExpr("*", expected_sql))
    city_effect = effects.filter("expected_cis IS NOT NULL").agg(
        _reduction_pct("sum(after_cis)", "sum(expected_cis)")
    )
    return effects.withColumns(
        {
            "deterrence_pct": _reduction_pct("after_cis", "expected_cis"),
            "city_deterrence_pct": city_effect.scalar(),
        }
    )


def _hour_start(micros: str) -> Column:
    return F.expr(f"({micros}) - pmod({micros}, {HOUR_MICROS})")


def _nearest_controls(n: int) -> Column:
    """Select the `n` controls with the closest pre-period impact.

    Only the `n` neighbours on each side in sort order are candidates. Each day's partition is bounded by the grid size.
    """
    control_sql = "if(is_control, struct(cluster_id, before, after), NULL)"
    neighbours = (
        f"lag({control_sql}, {offset}) IGNORE NULLS OVER (PARTITION BY day ORDER BY {order_by}, cluster_id DESC)"
        for order_by in ("before, is_control DESC", "before DESC, is_control")
        for offset in range(1, n + 1)
    )
    sort_key_sql = "other -> struct(abs(other.before - before) AS gap, other.cluster_id, other.before, other.after)"
    return F.expr(
        f"slice(sort_array(transform(array_compact(array({', '.join(neighbours)})), {sort_key_sql})), 1, {n})"
    )


def _reduction_pct(observed: str, expected: str) -> Column:
    return F.expr(f"round(100 * (1 - try_divide({observed}, {expected})), 9)")
