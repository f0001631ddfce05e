"""Jobs that train, validate and apply the zone-hour risk model."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators.ordering import collect_partition_values
from kerbline.operators.zone_views import critical_zones
from kerbline.plans.run import DataDir, JobContext
from kerbline.risk import features, forecasts, hourly, model, panel, validation
from kerbline.risk.model import RiskModel
from kerbline.session import run_concurrently
from kerbline.settings import Settings
from kerbline.sources.outputs import Outputs
from kerbline.sources.scratch import materialize

SAVED_MODEL = "risk_model"

# Enough candidate splits to divide the cells into a few hundred contiguous ranges.
CALIBRATION_BINS = 384


class TrainingData:
    """The materialized zone-hour `panel` of scored records, with lazily computed category `codes` and `features`."""

    def __init__(self, scored: DataFrame):
        self.panel = materialize(panel.zone_hour_panel(scored))

    @cached_property
    def codes(self) -> DataFrame:
        return materialize(features.category_codes(self.panel))

    @cached_property
    def features(self) -> DataFrame:
        return materialize(features.risk_features(self.panel, self.codes))


def publish_model(
    features_df: DataFrame, codes: DataFrame, outputs: Outputs, settings: Settings
) -> DataFrame:
    """Train on materialized features, save the model and encoders, and write and return the feature importances."""
    risk_model = RiskModel(model.fit_forest(features_df, settings.forest), codes)
    importances = model.feature_importances(risk_model.forest, features_df)
    _, published_importances = run_concurrently(
        outputs.spark,
        [
            lambda: outputs.publish(SAVED_MODEL, risk_model.save),
            lambda: outputs.write_records(
                "risk_model_training", importances, "importance_rank"
            ),
        ],
    )
    return published_importances


def publish_backtest(
    features_df: DataFrame, outputs: Outputs, settings: Settings
) -> DataFrame:
    """Write and return the random forest's backtest errors per fold."""
    return outputs.write_records(
        "risk_backtest", validation.backtest(features_df, settings.forest), "fold"
    )


def zone_hour_panel(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the sparse zone-hour panel used to train the risk model."""
    return panel.zone_hour_panel(JobContext(spark, data_dir).scored()).select(
        *panel.PANEL_KEY,
        "dow",
        "is_weekend",
        "total_cis",
        "violation_count",
        "dominant_vehicle",
    )


def clock_lags(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each zone-hour with time-based lags of its impact: one hour and one day earlier."""
    lagged = panel.with_clock_lags(
        panel.zone_hour_panel(JobContext(spark, data_dir).scored())
    )
    return lagged.select(*panel.PANEL_KEY, "total_cis", *panel.CLOCK_LAGS)


def zero_filled_zone_hours(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build a zero-filled hourly time series for each Critical zone."""
    return _critical_zone_series(JobContext(spark, data_dir)).drop("epoch_hour")


def category_codes(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the categorical encoders for stations, vehicle types and cells."""
    ctx = JobContext(spark, data_dir, out_dir)
    return ctx.outputs.write_table(
        "category_codes", features.category_codes(panel.zone_hour_panel(ctx.scored()))
    )


def risk_features(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the risk model's eleven features and its label for every zone-hour."""
    data = TrainingData(JobContext(spark, data_dir).scored())
    return features.risk_features(data.panel, data.codes)


def time_folds(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Split the zone-hours into five chronological validation folds."""
    panel_keys = panel.zone_hour_panel(JobContext(spark, data_dir).scored()).select(
        *panel.PANEL_KEY
    )
    return validation.with_folds(panel_keys)


def lag_baseline_errors(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute per-fold errors for three naive forecasts, as baselines for the risk model."""
    lagged = panel.with_row_lags(
        panel.zone_hour_panel(JobContext(spark, data_dir).scored())
    )
    baseline_inputs = lagged.select(*panel.PANEL_KEY, features.LABEL, *panel.ROW_LAGS)
    return validation.baseline_errors(validation.with_folds(baseline_inputs))


def risk_backtest(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Run walk-forward validation of the risk model and publish per-fold and overall errors."""
    ctx = JobContext(spark, data_dir, out_dir)
    data = TrainingData(ctx.scored())
    return publish_backtest(
        features.risk_features(data.panel, data.codes), ctx.outputs, ctx.settings
    )


def forest_size_comparison(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare the default random forest with a larger one on the last fold."""
    ctx = JobContext(spark, data_dir)
    data = TrainingData(ctx.scored())
    features_df = features.risk_features(data.panel, data.codes)
    return validation.compare_forests(
        features_df, validation.forest_sizes(ctx.settings.forest)
    )


def risk_feature_ablation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure how last-fold errors change with time-based lags, and without the target hour's vehicle type."""
    ctx = JobContext(spark, data_dir)
    data = TrainingData(ctx.scored())
    features_df = features.risk_features(
        panel.with_clock_lags(data.panel), data.codes, keep=panel.CLOCK_LAGS
    )
    comparison = validation.compare_forests(
        features_df, validation.feature_sets(ctx.settings.forest)
    )
    return comparison.drop("n_trees", "max_depth", "min_leaf_rows")


def zone_risk_calibration(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure per-cell prediction bias on held-out hours, using a forest with enough bins to distinguish cells."""
    ctx = JobContext(spark, data_dir)
    data = TrainingData(ctx.scored())
    forest_params = replace(
        ctx.settings.forest,
        max_bins=max(ctx.settings.forest.max_bins, CALIBRATION_BINS),
    )
    return validation.cell_calibration(
        features.risk_features(data.panel, data.codes), forest_params
    )


def risk_model_training(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Train the risk model on the full history, save it with its encoders, and publish the feature importances."""
    ctx = JobContext(spark, data_dir, out_dir)
    data = TrainingData(ctx.scored())
    return publish_model(data.features, data.codes, ctx.outputs, ctx.settings)


def risk_panel_scoring(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Train and save the model, then return predicted and actual impact for every observed zone-hour."""
    ctx = JobContext(spark, data_dir, out_dir)
    data = TrainingData(ctx.scored())
    return forecasts.score_panel(
        _load_or_train_model(ctx, data, retrain=True), data.panel
    )


def risk_request_scoring(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Predict impact for the requested locations, times and vehicle types, including unseen ones."""
    ctx = JobContext(spark, data_dir, out_dir)
    data = TrainingData(ctx.scored())
    return forecasts.score_requests(
        _load_or_train_model(ctx, data),
        data.panel,
        ctx.table("risk_requests"),
        ctx.settings,
    )


def next_day_risk_forecast(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Forecast next-day impact per hotspot and hour, overwriting only that forecast date's partition."""
    ctx = JobContext(spark, data_dir, out_dir)
    scored = ctx.stored_scores("hour", "police_station", "vehicle_type")
    zones = ctx.described_zones(
        "dominant_police_station", "dominant_vehicle_type", scored=scored
    )
    data = TrainingData(scored)
    forecast = materialize(
        forecasts.forecast_next_day(_load_or_train_model(ctx, data), data.panel, zones)
    )
    table = ctx.outputs.table("next_day_risk_forecast")
    dates = collect_partition_values(forecast, "forecast_date")
    table.replace_partitions(forecast, "forecast_date", dates)
    return table.read(dates)


def critical_zone_hourly_forecast(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Forecast Critical zones one hour ahead over a holdout period, including hours with no violations."""
    return hourly.forecast_test_hours(
        _critical_zone_series(JobContext(spark, data_dir))
    )


def _load_or_train_model(
    ctx: JobContext, data: TrainingData, retrain: bool = False
) -> RiskModel:
    """Load the model from the output directory, first training and saving it if missing or `retrain` is set."""
    if retrain or not ctx.outputs.files.holds(SAVED_MODEL):
        risk_model = RiskModel(
            model.fit_forest(data.features, ctx.settings.forest), data.codes
        )
        ctx.outputs.publish(SAVED_MODEL, risk_model.save)
    return RiskModel.load(ctx.spark, ctx.outputs.files.path_of(SAVED_MODEL))


def _critical_zone_series(ctx: JobContext) -> DataFrame:
    scored = ctx.stored_scores("hour")
    return panel.zero_filled_hours(
        scored, materialize(critical_zones(ctx.ranked_zones(scored)))
    )
