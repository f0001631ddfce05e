"""Hourly impact time series per cell, with lag features.

Records are aggregated by hour before any window function runs, so a cell's row count is bounded by the
number of hours and stations, regardless of its record count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.clock import make_epoch_hour, is_weekend
from kerbline.functions.geo import cell_id
from kerbline.functions.impact import milli_to_cis
from kerbline.operators.scoring import CELL
from kerbline.operators.zones import most_frequent

PANEL_KEY = ("cluster_id", "date", "hour", "police_station")
UNKNOWN_VEHICLE = "OTHERS"

# Lag offsets, in panel rows and in clock hours respectively.
ROW_LAGS = {"lag_1h_cis": 1, "lag_24h_cis": 24}
CLOCK_LAGS = {"prev_hour_cis": 1, "prev_day_cis": 24}

PANEL_GRID_KEY = (*CELL, "date", "hour", "police_station")


def vehicle_type_counts(scored: DataFrame) -> DataFrame:
    """Aggregate count `n` and impact per zone-hour, station and vehicle type. Unlike the panel, these are additive."""
    return merge_counts(
        scored.filter("police_station IS NOT NULL").withColumn("n", F.lit(1))
    )


def merge_counts(counts: DataFrame) -> DataFrame:
    """Merge partial aggregates from `vehicle_type_counts` by key."""
    return counts.groupBy(*PANEL_GRID_KEY, "vehicle_type").agg(
        F.expr("sum(n) AS n"), F.expr("sum(cis_milli) AS cis_milli")
    )


def panel_from_counts(counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Roll up `vehicle_type_counts` into panel rows, including grid indexes and any `extra_aggs`."""
    aggregated = counts.groupBy(*PANEL_GRID_KEY).agg(
        *extra_aggs,
        F.expr("sum(cis_milli) AS cis_milli"),
        F.expr("sum(n) AS violation_count"),
        F.coalesce(most_frequent("vehicle_type", "n"), F.lit(UNKNOWN_VEHICLE)).alias(
            "dominant_vehicle"
        ),
    )
    derived_columns = {
        "cluster_id": cell_id(*CELL),
        "dow": F.weekday("date"),
        "is_weekend": is_weekend("date"),
        "total_cis": milli_to_cis("cis_milli"),
    }
    return aggregated.withColumns(derived_columns)


def zone_hour_panel(scored: DataFrame) -> DataFrame:
    """Return one row per observed cell, date, hour and station. Records with a null station are excluded."""
    return panel_from_counts(vehicle_type_counts(scored)).drop(*CELL)


def with_row_lags(panel: DataFrame) -> DataFrame:
    """Add the impact lagged by 1 and 24 panel rows within each cell, defaulting to 0.

    The panel omits hours with no records, so despite their names these lags may span weeks.
    """
    cell_window = Window.partitionBy("cluster_id").orderBy(
        "date", "hour", "police_station"
    )
    return panel.withColumns(
        {
            name: F.lag("total_cis", offset, 0.0).over(cell_window)
            for name, offset in ROW_LAGS.items()
        }
    )


def with_clock_lags(panel: DataFrame) -> DataFrame:
    """Add the cell's impact across all stations exactly one hour and one day earlier, defaulting to 0."""
    cell_window = Window.partitionBy("cluster_id").orderBy("epoch_hour")
    lags = {
        name: F.coalesce(
            milli_to_cis(
                F.sum("cis_milli").over(cell_window.rangeBetween(-hours, -hours))
            ),
            F.lit(0.0),
        )
        for name, hours in CLOCK_LAGS.items()
    }
    return (
        panel.withColumn("epoch_hour", make_epoch_hour())
        .withColumns(lags)
        .drop("epoch_hour")
    )


def zero_filled_hours(scored: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a zero-filled hourly series per zone over the full date range, with time-based lags.

    Only active hours are shuffled; each is then exploded to fill the gap up to the next. `scored` is
    scanned twice, so pass a materialized table.
    """
    first_hour, end_hour = scored.selectExpr(
        "coalesce(unix_date(min(date)) * 24L, 0)",
        "coalesce(unix_date(max(date)) * 24L + 24, 0)",
    ).first()
    records = scored.select(
        *CELL, make_epoch_hour().alias("busy_hour"), F.lit(1).alias("n"), "cis_milli"
    )
    seed_rows = zones.selectExpr(
        *CELL, f"{first_hour}L AS busy_hour", "0 AS n", "0L AS cis_milli"
    )
    active_hours = (
        records.join(zones, list(CELL), "left_semi")
        .unionByName(seed_rows)
        .groupBy(cell_id(*CELL).alias("cluster_id"), "busy_hour")
        .agg(F.expr("sum(n) AS n"), F.expr("sum(cis_milli) AS cis_milli"))
    )
    # An explicit partition count stops AQE from coalescing partitions based on their size before the explode.
    n_partitions = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    next_active_hour = F.lead("busy_hour", 1, end_hour).over(
        Window.partitionBy("cluster_id").orderBy("busy_hour")
    )
    filled_hours = (
        active_hours.repartition(n_partitions, "cluster_id")
        .withColumn("next_busy", next_active_hour)
        .withColumn("epoch_hour", F.expr("explode(sequence(busy_hour, next_busy - 1))"))
        .select(
            "cluster_id",
            "epoch_hour",
            F.expr("date_from_unix_date(floor(epoch_hour / 24)) AS date"),
            F.expr("int(pmod(epoch_hour, 24)) AS hour"),
            F.expr("if(epoch_hour = busy_hour, n, 0) AS violation_count"),
            milli_to_cis(F.expr("if(epoch_hour = busy_hour, cis_milli, 0)")).alias(
                "total_cis"
            ),
        )
    )
    cell_window = Window.partitionBy("cluster_id").orderBy("epoch_hour")
    return filled_hours.withColumns(
        {
            name: F.lag("total_cis", offset, 0.0).over(cell_window)
            for name, offset in CLOCK_LAGS.items()
        }
    )
