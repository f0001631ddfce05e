"""Clean, deduplicate and score streaming records.

Duplicates can arrive at any time and late records are never dropped, so there is no watermark and state is
retained for every event. To keep it small, the state tracks the deduplication key and first record id rather
than full records. The records bypass the state store and are matched to new event ids within each batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.operators.cleaning import (
    DEDUP_KEY,
    get_city_events,
    filter_valid_event_time,
)
from kerbline.operators.scoring import finalize_scored_records, with_impact
from kerbline.settings import DEFAULT_SETTINGS, Settings
from kerbline.sources.outputs import Outputs
from kerbline.streaming.batches import MicroBatch, for_each_batch

SCORED_RECORDS = "live_scored_records"

_REQUIRED_COLUMNS = (
    "record_id",
    "created_at",
    "latitude",
    "longitude",
    "validation_status",
)
_WEIGHT_LOOKUP_COLUMNS = ("violation_type", "vehicle_type")


def for_each_scored_batch(
    records: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    checkpoint_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    every: str | None = None,
    columns: Sequence[str] | None = None,
    single_pass: bool = False,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with the deduplicated, scored records of each micro-batch.

    Records always include their id, time, score and cell columns. `columns` selects which others to keep (all
    by default). See `for_each_batch` for `single_pass`.
    """
    events = filter_valid_event_time(get_city_events(records, settings))
    projected_df = (
        events
        if columns is None
        else events.select(
            *dict.fromkeys([*_REQUIRED_COLUMNS, *_WEIGHT_LOOKUP_COLUMNS, *columns])
        )
    )
    stream = projected_df.withColumn("is_marker", F.lit(False)).unionByName(
        _new_event_markers(events), True
    )

    def score_new_records(batch_df: DataFrame) -> DataFrame:
        scored_df = with_impact(batch_df, settings)
        if columns is not None:
            scored_df = scored_df.select(
                *_REQUIRED_COLUMNS, *columns, "cis_milli", "is_marker"
            )
        follows_marker = F.expr(
            "lag(is_marker) OVER (PARTITION BY record_id ORDER BY is_marker DESC)"
        )
        deduplicated_df = scored_df.withColumn("is_first", follows_marker).filter(
            "is_first"
        )
        return finalize_scored_records(
            deduplicated_df.drop("is_marker", "is_first"), settings
        )

    return for_each_batch(
        stream,
        process_batch,
        checkpoint_dir,
        every,
        prepare=score_new_records,
        single_pass=single_pass,
    )


def append_scored_records(
    records: DataFrame,
    outputs: Outputs,
    settings: Settings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> StreamingQuery:
    """Append every scored record to the `SCORED_RECORDS` table."""

    def append_batch(batch: MicroBatch) -> None:
        batch.append_once(outputs, SCORED_RECORDS, batch.rows)

    return for_each_scored_batch(
        records,
        append_batch,
        outputs.checkpoint(SCORED_RECORDS),
        settings,
        every,
        single_pass=True,
    )


def _new_event_markers(events: DataFrame) -> DataFrame:
    """Return a marker row with the minimum `record_id` for each event first seen in the current batch."""
    # In a streaming query, `current_timestamp` is the batch timestamp, which is stable across replays.
    return (
        events.withColumn("batch_time", F.current_timestamp())
        .groupBy(*DEDUP_KEY)
        .agg(
            F.expr("min(record_id) AS record_id"),
            F.expr("min(batch_time) = max(batch_time) AS is_marker"),
        )
        .filter("is_marker")
        .select("record_id", "is_marker")
    )
