"""Build nested JSON documents for the dashboard, each as a single-row, single-column DataFrame.

The inputs are aggregated reports of a fixed size, such as 168 hours or 20 vehicles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators import offenders, patrols
from kerbline.settings import Settings


def build_matrix_document(
    cells: DataFrame, row: str, column: str, value: str
) -> DataFrame:
    """Convert matrix cells to a nested object of the form {row: {column: value}}."""
    rows = cells.groupBy(row).agg(
        F.expr(f"sort_array(collect_list(struct({column}, {value}))) AS cells")
    )
    sorted_rows = f"sort_array(collect_list(struct({row} AS name, cells)))"
    cells_by_name = f"map_from_arrays(CAST(each.cells.{column} AS ARRAY<STRING>), each.cells.{value})"
    map_entries = (
        f"transform({sorted_rows}, each -> struct(string(each.name), {cells_by_name}))"
    )
    return rows.selectExpr(f"map_from_entries({map_entries}) AS document")


def build_offender_document(
    city_concentration: DataFrame, top_offenders: DataFrame
) -> DataFrame:
    """Build a document with the offender tier breakdown, the Lorenz curve and the top chronic offenders."""
    tier_breakdown = offenders.build_tier_breakdown(city_concentration).selectExpr(
        *map(offenders.share_column, offenders.TOP_PERCENTS),
        "struct(chronic_count AS count, chronic_population_share_pct AS population_share_pct,"
        " chronic_cis_share_pct AS cis_share_pct) AS chronic_offenders_3_plus",
        "total_unique_vehicles",
    )
    return _build_document(
        city_concentration.sparkSession,
        tier_breakdown=_to_struct_subquery(tier_breakdown),
        lorenz_curve_data=_to_array_subquery(
            offenders.build_lorenz_curve(city_concentration), ["x"]
        ),
        top_chronic_offenders=_to_array_subquery(top_offenders, ["offender_rank"]),
    )


def build_routes_document(city_plan: DataFrame, settings: Settings) -> DataFrame:
    """Build the list of each vehicle's stops, or an empty list if there is no plan."""
    return patrols.route_lists(city_plan, settings.patrol).selectExpr(
        "flatten(collect_list(routes)) AS document"
    )


def build_metadata_document(
    data_summary: DataFrame,
    intersection_method: str,
    settings: Settings,
    model_performance: DataFrame | None = None,
) -> DataFrame:
    """Build the run metadata: data summary, methodology and, if a model was trained, its performance."""
    routing = (
        f"Exhaustive search for the cheapest {settings.patrol.vehicles} patrol tours"
        f" over the top {settings.patrol.max_stops} critical zones."
    )
    return _build_document(
        data_summary.sparkSession,
        data_summary=_to_struct_subquery(data_summary),
        **(
            {}
            if model_performance is None
            else {"model_performance": _to_struct_subquery(model_performance)}
        ),
        methodology_upgrades=_to_literal_struct(
            intersection_mapping=intersection_method, routing_optimization=routing
        ),
        epi_methodology=_to_literal_struct(formula=settings.ranking.formula),
    )


def summarise_model_performance(
    backtest: DataFrame, importances: DataFrame
) -> DataFrame:
    """Return a single row for `build_metadata_document`: backtest metrics to four decimals and feature importances."""
    metric_columns = {
        "r2_score": "r2_mean",
        "mae": "mae_mean",
        "rmse": "rmse_mean",
        "cv_r2_std": "r2_std",
        "cv_mae_std": "mae_std",
    }
    summary = backtest.selectExpr(
        *(
            f"bround(max({column}), 4) AS {name}"
            for name, column in metric_columns.items()
        )
    )
    ranked_importances = _to_array_subquery(
        importances, ["importance_rank"], ["feature", "importance"]
    )
    return summary.select(
        F.lit("Random forest regression of zone-hour impact").alias("model_type"),
        "*",
        F.map_from_entries(ranked_importances).alias("feature_importances"),
        F.lit(
            "Each fold is tested on rows later than all that it was trained on."
        ).alias("validation_note"),
        F.lit(
            "Predicts a zone-hour's total impact, given that it has a violation."
        ).alias("anti_leakage_note"),
        F.lit(
            "is_monsoon marks the rainy months and stands in for weather data."
        ).alias("weather_proxy_note"),
    )


def _build_document(spark: SparkSession, **parts: Column) -> DataFrame:
    document = F.struct(*(part.alias(name) for name, part in parts.items()))
    return spark.range(1, numPartitions=1).select(document.alias("document"))


def _to_struct_subquery(single_row_df: DataFrame) -> Column:
    return single_row_df.select(F.struct("*")).scalar()


def _to_array_subquery(
    df: DataFrame, order_by: Sequence[str], columns: Sequence[str] | None = None
) -> Column:
    entry = F.struct(*order_by, F.struct(*(columns or df.columns)).alias("item"))
    return df.agg(F.sort_array(F.collect_list(entry)).getField("item")).scalar()


def _to_literal_struct(**fields: str) -> Column:
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
