"""Risk model inference for observed zone-hours, planner requests and next-day forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions import clock
from kerbline.functions.geo import in_bounding_box
from kerbline.operators.scoring import with_cell
from kerbline.operators.skew import join_lookup
from kerbline.risk.features import (
    LABEL,
    risk_features,
    with_calendar_features,
    with_codes,
)
from kerbline.risk.model import PREDICTION, RiskModel, predict
from kerbline.risk.panel import PANEL_KEY, ROW_LAGS, UNKNOWN_VEHICLE
from kerbline.settings import DEFAULT_SETTINGS, Settings
from kerbline.sources.scratch import materialize

_ZONE_HOUR = ("cluster_id", "date", "hour")


def score_panel(model: RiskModel, panel: DataFrame) -> DataFrame:
    """Return the predicted impact and residual (actual minus predicted) for each observed zone-hour."""
    predictions = predict(model.forest, risk_features(panel, model.codes))
    return predictions.selectExpr(
        *PANEL_KEY, LABEL, PREDICTION, f"{LABEL} - {PREDICTION} AS residual_cis"
    )


def score_zone_hours(
    model: RiskModel, panel: DataFrame, inference_rows: DataFrame
) -> DataFrame:
    """Predict impact for rows with a cell, date, hour, station and `dominant_vehicle`, whether observed or not.

    Lag features come from the cell's panel rows in earlier hours. `known_cell` indicates whether the cell
    appears anywhere in the panel.
    """
    lags = materialize(
        _lags_as_of(
            panel,
            inference_rows.groupBy(*_ZONE_HOUR).agg(F.expr("count(*) AS n_asked")),
        )
    )
    with_lags = join_lookup(inference_rows, lags, _ZONE_HOUR, "n_asked")
    return predict(
        model.forest, with_calendar_features(with_codes(with_lags, model.codes))
    )


def score_requests(
    model: RiskModel,
    panel: DataFrame,
    requests: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one prediction per request, with nulls if it has no target time or no location within the city."""
    is_valid = F.coalesce(
        F.expr("target_time IS NOT NULL")
        & in_bounding_box("latitude", "longitude", settings.city),
        F.lit(False),
    )
    inference_rows = with_cell(requests.filter(is_valid), settings.grid).select(
        "request_id",
        "cluster_id",
        clock.local_date("target_time", settings.time_zone).alias("date"),
        clock.local_hour("target_time", settings.time_zone).alias("hour"),
        "police_station",
        F.coalesce("vehicle_type", F.lit(UNKNOWN_VEHICLE)).alias("dominant_vehicle"),
    )
    predictions = score_zone_hours(
        model, panel, materialize(inference_rows.distinct())
    ).select("request_id", "cluster_id", "known_cell", *ROW_LAGS, PREDICTION)
    return predictions.unionByName(
        requests.filter(~is_valid).select("request_id").distinct(),
        allowMissingColumns=True,
    )


def forecast_next_day(
    model: RiskModel, panel: DataFrame, zones: DataFrame
) -> DataFrame:
    """Forecast each hotspot's hourly impact for the day after the panel ends, ranked within each hour.

    Each zone's dominant station and dominant vehicle type are used as model inputs.
    """
    next_day = panel.agg(F.date_add(F.max("date"), 1)).first()[0]
    inference_rows = zones.filter(F.lit(next_day is not None)).select(
        "cluster_id",
        F.lit(next_day).cast("date").alias("date"),
        F.expr("explode(sequence(0, 23)) AS hour"),
        F.expr("dominant_police_station AS police_station"),
        F.expr("dominant_vehicle_type AS dominant_vehicle"),
    )
    # Each hour has one row per hotspot, so window partition size is bounded by the number of grid cells.
    rank_window = Window.partitionBy("hour").orderBy(F.desc(PREDICTION), "cluster_id")
    return score_zone_hours(model, panel, materialize(inference_rows)).select(
        "cluster_id",
        F.expr("date AS forecast_date"),
        "hour",
        *ROW_LAGS,
        PREDICTION,
        F.row_number().over(rank_window).cast("long").alias("risk_rank"),
    )


def _lags_as_of(panel: DataFrame, zone_hours: DataFrame) -> DataFrame:
    """Compute point-in-time lags for distinct zone-hours from each cell's earlier observed rows."""
    timeline = panel.select(*PANEL_KEY, LABEL).unionByName(
        zone_hours, allowMissingColumns=True
    )
    # Inference rows have a null station, so they sort before the observed rows of the same hour.
    window_spec = (
        "PARTITION BY cluster_id ORDER BY date, hour, police_station NULLS FIRST"
    )
    lags = (
        f"lag({LABEL}, {offset}, 0D) IGNORE NULLS OVER ({window_spec}) AS {name}"
        for name, offset in ROW_LAGS.items()
    )
    known_cell = f"count({LABEL}) OVER (PARTITION BY cluster_id) > 0 AS known_cell"
    return (
        timeline.selectExpr("*", known_cell, *lags)
        .filter(f"{LABEL} IS NULL")
        .drop(LABEL, "police_station")
    )
