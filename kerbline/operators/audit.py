"""Row count reconciliation for raw records, and sanity checks on scored records."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions import clock, geo
from kerbline.functions.impact import milli_to_cis
from kerbline.functions.labels import parse_labels
from kerbline.functions.rounding import percent
from kerbline.operators import cleaning, scoring
from kerbline.operators.sieve import prefilter_by_keys
from kerbline.operators.skew import join_lookup
from kerbline.settings import DEFAULT_SETTINGS, Settings
from kerbline.sources.scratch import materialize

# The stages from raw input to scored records, in order, each mapped to its drop reason.
REASON_BY_STAGE = {
    "valid_time": "bad_time",
    "deduplicated": "repeat",
    "in_box": "outside_box",
    "status_kept": "invalid_status",
    "has_labels": "no_labels",
    "scored": "zero_score",
}
STAGES = ("input", *REASON_BY_STAGE)

# Columns that `flag_cleaning_stages` adds besides the score and calendar columns.
SCREENING_COLUMNS = ("n_copies", "is_labelled", *STAGES[2:])


def flag_cleaning_stages(
    records: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    store_in: str | None = None,
    drop_columns: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate records and add `n_copies`, date, hour, score and a flag for each stage from `deduplicated` on.

    A flag is true if the record passed that stage and all earlier ones. The result accounts for every raw record.
    Jobs that read it repeatedly should pass a new folder as `store_in` and any unneeded columns as `drop_columns`.
    """
    passes_all, flags = F.lit(True), {}
    for stage, passes in {
        "deduplicated": F.expr("created_at IS NOT NULL"),
        **_build_stage_predicates(settings),
    }.items():
        passes_all = flags[stage] = passes_all & passes
    events = _with_impact_and_label_flag(cleaning.to_events(records), settings).drop(
        *drop_columns
    )
    deduped = (
        cleaning.deduplicate_and_store(events, store_in)
        if store_in
        else cleaning.counted_first_copies(events)
    )
    return cleaning.with_calendar(deduped.withColumns(flags), settings.time_zone)


def count_rows_by_stage(flagged: DataFrame) -> DataFrame:
    """Return a single row with the number of records remaining after each of `STAGES`."""
    return flagged.selectExpr(
        "coalesce(sum(n_copies), 0) AS input",
        "coalesce(sum(n_copies) FILTER (WHERE deduplicated), 0) AS valid_time",
        *(f"count_if({stage}) AS {stage}" for stage in STAGES[2:]),
    )


def build_cleaning_funnel(counts: DataFrame) -> DataFrame:
    """Unpivot the citywide `count_rows_by_stage` result to one row per stage, with remaining and removed counts."""
    stages = ", ".join(
        f"struct({stage_no} AS stage_no, '{stage}' AS stage, {stage} AS n_rows, {previous} - {stage} AS n_removed)"
        for stage_no, (previous, stage) in enumerate(pairwise([STAGES[0], *STAGES]))
    )
    return counts.selectExpr(f"inline(array({stages}))")


def station_data_quality(
    records: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each station's raw record count, drop counts by reason and night-time share of scored records."""
    records = records.fillna({"police_station": "Unknown"})
    # A duplicate may have a different station from its first occurrence, so raw rows are counted separately.
    raw_counts = (
        cleaning.parse_records(records)
        .groupBy("police_station")
        .agg(
            F.expr("count(*) AS input"),
            F.expr("count(created_at) AS valid_time"),
            F.expr("count_if(validation_status IS NULL) AS unreviewed"),
        )
    )
    stage_counts = (
        flag_cleaning_stages(records, settings)
        .groupBy("police_station")
        .agg(
            *(F.count_if(stage).alias(stage) for stage in STAGES[2:]),
            F.count_if(F.col("scored") & clock.is_night("hour")).alias(
                "scored_at_night"
            ),
        )
    )
    counts = raw_counts.join(stage_counts, "police_station", "left").fillna(0)
    return counts.select(
        "police_station",
        F.expr("input AS n_records"),
        F.expr("unreviewed AS n_unreviewed"),
        *(
            F.expr(f"{previous} - {stage} AS n_{REASON_BY_STAGE[stage]}")
            for previous, stage in pairwise(STAGES)
        ),
        F.expr("scored AS n_scored"),
        percent("scored_at_night", "scored").alias("night_share_pct"),
    )


def dropped_records(
    records: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each unscored raw record with its first drop `reason` and, for duplicates, the `first_record_id`."""
    events = cleaning.parse_records(records.withColumn("raw", F.struct("*")))
    duplicate_keys = materialize(
        events.groupBy(*cleaning.DEDUP_KEY)
        .agg(
            F.expr("min(record_id) AS first_record_id"), F.expr("count(*) AS n_copies")
        )
        .filter("n_copies > 1")
    )
    candidates, unique = prefilter_by_keys(events, duplicate_keys, cleaning.DEDUP_KEY)
    joined = join_lookup(
        candidates, duplicate_keys, cleaning.DEDUP_KEY, "n_copies", "left"
    )
    enriched = _with_impact_and_label_flag(
        unique.unionByName(joined, allowMissingColumns=True), settings
    )
    checks = {
        "valid_time": F.expr("created_at IS NOT NULL"),
        "deduplicated": F.expr(
            "first_record_id IS NULL OR first_record_id = record_id"
        ),
        **_build_stage_predicates(settings),
    }
    reason = F.coalesce(
        *(F.when(~passes, REASON_BY_STAGE[stage]) for stage, passes in checks.items())
    )
    # Exploding a single-element array blocks predicate pushdown, which would parse every string a second time.
    dropped = enriched.withColumn("reason", F.explode_outer(F.array(reason))).filter(
        "reason IS NOT NULL"
    )
    return dropped.selectExpr(
        "raw.*",
        "reason",
        "if(reason = 'repeat', first_record_id, NULL) AS first_record_id",
    )


def compute_score_distribution(flagged: DataFrame) -> DataFrame:
    """Count the labelled clean records that score 0, and compute the mean, exact median and maximum of the rest.

    A score is a product of three lookups, so there are only a few hundred distinct values. The median is computed
    from their histogram.
    """
    # Aggregates ignore nulls, so nulling out zero scores excludes them from the statistics.
    score = F.expr("if(scored, cis_milli, NULL) AS score")
    histogram = (
        flagged.filter("has_labels")
        .groupBy("scored", score)
        .agg(F.expr("count(*) AS n"))
    )
    window = Window.partitionBy("scored")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("n").over(window.orderBy("score")),
            "total": F.sum("n").over(window),
        }
    )
    median_low = "min(score) FILTER (WHERE 2 * up_to >= total)"
    median_high = "min(score) FILTER (WHERE 2 * up_to > total)"
    return cumulative.agg(
        F.expr("coalesce(sum(n) FILTER (WHERE NOT scored), 0) AS n_zero"),
        F.expr("coalesce(sum(n) FILTER (WHERE scored), 0) AS n_positive"),
        milli_to_cis(F.expr("sum(n * score) / sum(n) FILTER (WHERE scored)")).alias(
            "mean_cis"
        ),
        milli_to_cis(F.expr(f"({median_low} + {median_high}) / 2")).alias("median_cis"),
        milli_to_cis(F.max("score")).alias("max_cis"),
    )


def compute_cleaning_stats(flagged: DataFrame) -> DataFrame:
    """Return a single row with the clean and scored counts, and the date range and station count of labelled records.

    `raw_rows` counts records with a valid timestamp, including duplicates.
    """
    return flagged.selectExpr(
        "coalesce(sum(n_copies) FILTER (WHERE deduplicated), 0) AS raw_rows",
        "count_if(status_kept) AS after_cleaning",
        "count_if(scored) AS congestion_relevant_rows",
        "string(min(date) FILTER (WHERE has_labels)) AS date_range_start",
        "string(max(date) FILTER (WHERE has_labels)) AS date_range_end",
        "count(DISTINCT if(has_labels, police_station, NULL)) AS n_police_stations",
    )


def data_summary(
    cleaning_stats: DataFrame, scored: DataFrame, tagged_zones: DataFrame
) -> DataFrame:
    """Build a single-row run summary from `compute_cleaning_stats` and the cell, zone and intersection counts."""
    n_cells = scored.agg(F.count_distinct(*scoring.CELL))
    zone_counts = tagged_zones.selectExpr(
        "struct(count(*) AS n, count_if(is_intersection = 1) AS at_intersection)"
    )
    return cleaning_stats.withColumn("zones", zone_counts.scalar()).select(
        "raw_rows",
        "after_cleaning",
        "congestion_relevant_rows",
        F.expr("congestion_relevant_rows AS clustered_rows"),
        n_cells.scalar().alias("n_grid_cells_touched"),
        F.expr("zones.n AS n_qualifying_hotspot_zones"),
        F.expr("zones.at_intersection AS n_intersection_chokepoints"),
        "date_range_start",
        "date_range_end",
        "n_police_stations",
    )


def cell_concentration(scored: DataFrame, limit_pct: float = 2.0) -> DataFrame:
    """Return a single row with the cell that has the most records and whether its share is below `limit_pct`."""
    cells = (
        scored.groupBy(*scoring.CELL)
        .count()
        .withColumn("cluster_id", geo.cell_id(*scoring.CELL))
    )
    top_cell = cells.selectExpr(
        "coalesce(sum(count), 0) AS n_records",
        "count(*) AS n_cells",
        "min_by(cluster_id, struct(-count, cluster_id)) AS top_cluster_id",
        "max(count) AS top_records",
    )
    share = percent("top_records", "n_records")
    return top_cell.withColumns(
        {"top_share_pct": share, "under_limit": share < limit_pct}
    )


def _with_impact_and_label_flag(events: DataFrame, settings: Settings) -> DataFrame:
    is_labelled = F.expr("severity > 0") | (F.size(parse_labels("violation_type")) > 0)
    return scoring.with_impact(events, settings).withColumn("is_labelled", is_labelled)


def _build_stage_predicates(settings: Settings) -> dict[str, Column]:
    """Return a predicate for each stage after deduplication, never null for records with a valid timestamp."""
    return {
        "in_box": F.coalesce(
            geo.in_bounding_box("latitude", "longitude", settings.city), F.lit(False)
        ),
        "status_kept": cleaning.is_valid_status(settings.invalid_statuses),
        "has_labels": F.col("is_labelled"),
        "scored": F.expr("cis_milli > 0"),
    }
