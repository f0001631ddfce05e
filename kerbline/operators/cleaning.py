"""Parse, filter and deduplicate raw records into clean events.

Order matters: deduplication runs before the status filter, so if the first occurrence was rejected, its
approved duplicate is dropped too. The bounding box filter reads only deduplication key columns, so it can run
first and be pushed down to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions import clock
from kerbline.functions.geo import in_bounding_box
from kerbline.operators.ordering import top_k_per_group
from kerbline.operators.sieve import PrefilterResult, key_hash, prefilter_by_hashes
from kerbline.settings import DEFAULT_SETTINGS, Box, Settings
from kerbline.sources.schemas import UNUSED_FIELDS
from kerbline.sources.scratch import ZSTD_OPTIONS, materialize

# Records that match on these columns are duplicates. The timestamp comes first because it sorts fastest.
DEDUP_KEY = ("created_at", "latitude", "longitude", "vehicle_number")


def drop_unused_columns(records: DataFrame) -> DataFrame:
    """Drop the remark and follow-up columns, which no job reads."""
    return records.drop(*UNUSED_FIELDS)


def parse_records(records: DataFrame) -> DataFrame:
    """Add `created_at` and `modified_at` timestamps (null if unparseable) and replace NaN coordinates with null."""
    return records.withColumns(
        {
            "created_at": clock.parse_timestamp("created_datetime"),
            "modified_at": clock.parse_timestamp("modified_datetime"),
            "latitude": F.expr("nanvl(latitude, NULL)"),
            "longitude": F.expr("nanvl(longitude, NULL)"),
        }
    )


def filter_to_bounding_box(records: DataFrame, box: Box) -> DataFrame:
    """Keep records inside the bounding box or on its boundary. Records without coordinates are dropped."""
    return records.filter(in_bounding_box("latitude", "longitude", box))


def to_events(records: DataFrame) -> DataFrame:
    """Convert raw records to events, replacing datetime strings with timestamps and dropping unused columns."""
    return parse_records(drop_unused_columns(records)).drop(
        "created_datetime", "modified_datetime"
    )


def get_city_events(
    records: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the events inside the city's bounding box, including duplicates."""
    return to_events(filter_to_bounding_box(records, settings.city))


def filter_valid_event_time(events: DataFrame) -> DataFrame:
    """Keep events with a valid `created_at` timestamp."""
    return events.filter("created_at IS NOT NULL")


def first_copies(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the first to arrive. Null keys compare as equal."""
    return top_k_per_group(events, DEDUP_KEY, ["record_id"])


def counted_first_copies(events: DataFrame) -> DataFrame:
    """Deduplicate like `first_copies`, adding each key's row count as `n_copies` to avoid rescanning the input."""
    arrival_order = F.coalesce("record_id", F.lit(-(2**63)))
    first_values = (
        F.min_by(name, arrival_order).alias(name)
        for name in events.columns
        if name not in DEDUP_KEY
    )
    return (
        events.groupBy(*DEDUP_KEY)
        .agg(*first_values, F.expr("count(*) AS n_copies"))
        .select(*events.columns, "n_copies")
    )


def split_duplicate_candidates(events: DataFrame) -> PrefilterResult:
    """Split events into duplicate candidates and unique events, shuffling only the key hashes."""
    hashes = events.groupBy(key_hash(DEDUP_KEY).alias("key_hash")).count()
    return prefilter_by_hashes(
        events, materialize(hashes.filter("count > 1").select("key_hash")), DEDUP_KEY
    )


def deduplicate_and_store(events: DataFrame, folder: str) -> DataFrame:
    """Like `counted_first_copies`, but materialized in a new folder. Only duplicate candidates are shuffled."""
    candidates, unique = split_duplicate_candidates(
        materialize(events, f"{folder}/events", **ZSTD_OPTIONS)
    )
    deduped = materialize(
        counted_first_copies(candidates), f"{folder}/first_copies", **ZSTD_OPTIONS
    )
    return unique.withColumn("n_copies", F.lit(1).cast("long")).unionByName(deduped)


def is_valid_status(invalid_statuses: Sequence[str]) -> Column:
    """Return a predicate that is false only for `invalid_statuses`. Unreviewed records have a null status and pass."""
    return F.coalesce(~F.col("validation_status").isin(*invalid_statuses), F.lit(True))


def exclude_status(events: DataFrame, invalid_statuses: Sequence[str]) -> DataFrame:
    """Drop records whose validation status is in `invalid_statuses`."""
    return events.filter(is_valid_status(invalid_statuses))


def with_calendar(events: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add date, hour, month, dow (Monday is 0), is_weekend and time_bucket, computed in `time_zone`."""
    dated = events.withColumns(
        {
            "date": clock.local_date("created_at", time_zone),
            "hour": clock.local_hour("created_at", time_zone),
        }
    )
    return dated.withColumns(
        {
            "month": F.month("date"),
            "dow": F.weekday("date"),
            "is_weekend": clock.is_weekend("date"),
            "time_bucket": clock.day_part("hour"),
        }
    )


def clean_records(
    records: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return deduplicated events that have a valid timestamp, are inside the city and were not marked invalid."""
    events = first_copies(filter_valid_event_time(get_city_events(records, settings)))
    return with_calendar(
        exclude_status(events, settings.invalid_statuses), settings.time_zone
    )
