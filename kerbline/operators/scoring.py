"""Enrich events with their labels, congestion impact score and grid cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions import geo, impact
from kerbline.functions.clock import local_hour
from kerbline.functions.labels import parse_labels
from kerbline.operators import cleaning
from kerbline.operators.skew import join_lookup
from kerbline.settings import DEFAULT_SETTINGS, Grid, Settings, Weights
from kerbline.sources.scratch import materialize

CELL = ("grid_lat_idx", "grid_lon_idx")


def with_labels(events: DataFrame) -> DataFrame:
    """Add the `labels` array of offences parsed from `violation_type`, and its size as `n_violations`."""
    return events.withColumn("labels", parse_labels("violation_type")).withColumn(
        "n_violations", F.size("labels")
    )


def filter_labelled(labelled: DataFrame) -> DataFrame:
    """Keep records with at least one offence label."""
    return labelled.filter("n_violations > 0")


def explode_labels(labelled: DataFrame) -> DataFrame:
    """Explode `labels` into one row per `label`, keeping duplicates, with a zero-based `label_index`."""
    # posexplode_outer stops Spark from inferring an upstream filter that would parse every label string again.
    exploded = labelled.select(
        "*", F.posexplode_outer("labels").alias("label_index", "label")
    )
    return exploded.filter("label_index IS NOT NULL").drop("labels")


def with_impact(events: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add `labels`, the three score factors and `cis_milli`, which is null when `created_at` is null."""
    weights = settings.weights
    labelled = events.withColumn("labels", parse_labels("violation_type"))
    weighted = (
        _join_weights(labelled, weights)
        if weights.tables
        else _look_up_weights(labelled, weights)
    )
    time_weighted = weighted.withColumn(
        "time_weight",
        impact.traffic_weight(local_hour("created_at", settings.time_zone), weights),
    )
    return time_weighted.withColumn(
        "cis_milli", impact.impact_milli("severity", "vehicle_weight", "time_weight")
    )


def _look_up_weights(labelled: DataFrame, weights: Weights) -> DataFrame:
    # If a job does not read `labels`, Spark inlines the parsing into this fallback, which most records never evaluate.
    fallback = impact.max_severity("labels", weights)
    severity = F.coalesce(
        impact.single_label_severity("violation_type", weights), fallback
    )
    vehicle_weight = impact.vehicle_weight("vehicle_type", weights)
    return labelled.withColumns(
        {"severity": severity, "vehicle_weight": vehicle_weight}
    )


def _join_weights(labelled: DataFrame, weights: Weights) -> DataFrame:
    """Compute weights per distinct (violation_type, vehicle_type) pair and join them back to the records.

    The join is skew-aware because a few pairs account for most records.
    """
    (severities, footprints), join_keys = weights.tables, [
        "violation_type",
        "vehicle_type",
    ]
    key_counts = labelled.groupBy(*join_keys).agg(F.expr("count(*) AS n_alike"))
    offences = key_counts.withColumn(
        "offence", F.explode_outer(parse_labels("violation_type"))
    )
    max_severities = (
        offences.join(severities, "offence", "left")
        .groupBy(*join_keys, "n_alike")
        .agg(F.expr("greatest(max(severity), 0) AS severity"))
    )
    vehicle_weight = F.coalesce(
        "footprint_weight", F.lit(float(weights.unlisted_footprint))
    ).alias("vehicle_weight")
    lookup = materialize(
        max_severities.join(footprints, "vehicle_type", "left").select(
            *max_severities.columns, vehicle_weight
        )
    )
    return join_lookup(labelled, lookup, join_keys, "n_alike").drop("n_alike")


def filter_congestion_records(events: DataFrame) -> DataFrame:
    """Keep records with a positive impact score. This also drops records without labels or `created_at`."""
    return events.filter("cis_milli > 0")


def with_cell(events: DataFrame, grid: Grid = DEFAULT_SETTINGS.grid) -> DataFrame:
    """Add the grid indexes and `cluster_id` of the cell containing each row's coordinates."""
    indexed = events.withColumns(
        dict(zip(CELL, geo.grid_cell("latitude", "longitude", grid)))
    )
    return indexed.withColumn("cluster_id", geo.cell_id(*CELL))


def finalize_scored_records(
    scored: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter `with_impact` output to valid rows with a positive score, and add calendar columns, `cis` and the cell."""
    valid = filter_congestion_records(
        cleaning.exclude_status(scored, settings.invalid_statuses)
    )
    enriched = cleaning.with_calendar(valid, settings.time_zone)
    return with_cell(
        enriched.withColumn("cis", impact.milli_to_cis("cis_milli")), settings.grid
    )


def score_records(
    records: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Clean and score records, keeping those with a positive impact. The result feeds all downstream jobs.

    Scoring runs before deduplication, the only shuffle, so that a numeric score is shuffled
    instead of the label and vehicle type strings.
    """
    scored = with_impact(cleaning.get_city_events(records, settings), settings)
    return finalize_scored_records(cleaning.first_copies(scored), settings)


def score_records_split(
    records: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> tuple[DataFrame, DataFrame]:
    """Return the output of `score_records` in two parts: unshuffled unique records and the shuffled remainder.

    Intended for jobs that keep every column. `records` is scanned three times, so pass a materialized table.
    """
    candidates, unique = cleaning.split_duplicate_candidates(
        cleaning.get_city_events(records, settings)
    )
    unshuffled, shuffled = (
        with_impact(events, settings)
        for events in (unique, cleaning.first_copies(candidates))
    )
    return finalize_scored_records(unshuffled, settings), finalize_scored_records(
        shuffled, settings
    )
