"""One-hour-ahead impact forecasts per zone, including hours with no violations.

The hourly series are sparse, so the main signal is a zone's historical mean multiplied by daily and weekly
seasonality. A linear model on these interaction terms is fitted in a single pass over the rows.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import HOURS
from kerbline.risk.features import LABEL, with_calendar_features
from kerbline.risk.model import PREDICTION
from kerbline.risk.panel import CLOCK_LAGS
from kerbline.sources.scratch import materialize

# The last sixth of the hours is held out as the test set.
TEST_PARTS = 6

# A small ridge penalty keeps the fit well-defined when features are constant or collinear.
RIDGE_PENALTY = 1e-3

_HISTORY_WINDOW = "ORDER BY epoch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

_FEATURES = (
    *CLOCK_LAGS,
    "usual_at_this_hour",
    *(f"if(hour = {hour}, usual, 0D)" for hour in HOURS),
    *(f"usual * {feature}" for feature in ("dow_sin", "dow_cos", "is_weekend")),
)


def forecast_test_hours(series: DataFrame) -> DataFrame:
    """Split the output of `zero_filled_hours` by time, fit on the training set and predict test hours one step ahead."""
    history = materialize(
        series.selectExpr(
            "*",
            f"coalesce(avg({LABEL}) OVER (PARTITION BY cluster_id {_HISTORY_WINDOW}), 0D) AS usual",
            f"coalesce(avg({LABEL}) OVER (PARTITION BY cluster_id, hour {_HISTORY_WINDOW}), 0D) AS usual_at_this_hour",
        )
    )
    output_columns = ("cluster_id", "date", "hour", LABEL)
    first_hour, last_hour = history.agg(
        F.min("epoch_hour"), F.max("epoch_hour")
    ).first()
    if first_hour is None:
        return history.selectExpr(*output_columns, f"0D AS {PREDICTION}")

    last_train_hour = last_hour - (last_hour - first_hour + 1) // TEST_PARTS
    features = with_calendar_features(history).withColumn(
        "features", array_to_vector(F.array(*map(F.expr, _FEATURES)))
    )
    regression = LinearRegression(
        labelCol=LABEL, solver="normal", regParam=RIDGE_PENALTY
    )
    model = regression.fit(features.filter(f"epoch_hour <= {last_train_hour}"))
    predictions = model.transform(features.filter(f"epoch_hour > {last_train_hour}"))
    return predictions.selectExpr(
        *output_columns, f"greatest(prediction, 0D) AS {PREDICTION}"
    )
