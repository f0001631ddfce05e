"""Timestamp parsing and date/time features.

Date and time fields are derived from epoch seconds, so they do not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.literals import typed_literal

HOURS = range(24)
WEEKDAYS = range(7)

# Each day part runs from its start hour until the next listed hour.
DAY_PART_BY_START_HOUR = {
    0: "late_night_early_morning",
    6: "morning_peak",
    10: "daytime_offpeak",
    16: "evening_peak",
    20: "night",
}

# Months of heavy rain.
MONSOON_MONTHS = (4, 5, 9, 10, 11)

_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::\d\d)?)"


def parse_timestamp(text_col: str) -> Column:
    """Parse `YYYY-MM-DD HH:MM:SS[.ffffff][Z|(+|-)HH[:MM]]`, defaulting to UTC. Return null for any other format."""
    raw = F.col(text_col)
    with_offset = F.when(
        raw.rlike(_DATETIME_PATTERN + _UTC_OFFSET_PATTERN + r"\z"), raw
    ).when(raw.rlike(_DATETIME_PATTERN + r"\z"), F.concat(raw, F.lit("Z")))
    return with_offset.try_cast("timestamp")


def epoch_hour(timestamp_col: str, time_zone: str = "UTC") -> Column:
    """Return the whole hours since 1970-01-01 00:00, in the local time of `time_zone`."""
    local_timestamp = (
        timestamp_col
        if time_zone == "UTC"
        else F.from_utc_timestamp(timestamp_col, time_zone)
    )
    return F.floor(F.unix_seconds(local_timestamp) / 3600)


def local_hour(timestamp_col: str, time_zone: str = "UTC") -> Column:
    """Return the hour of day (0-23) in `time_zone`."""
    return F.pmod(epoch_hour(timestamp_col, time_zone), F.lit(24)).cast("int")


def local_date(timestamp_col: str, time_zone: str = "UTC") -> Column:
    """Return the calendar date in `time_zone`."""
    return F.date_from_unix_date(F.floor(epoch_hour(timestamp_col, time_zone) / 24))


def make_epoch_hour(date_col: str = "date", hour_col: str = "hour") -> Column:
    """Build an `epoch_hour` from a date and an hour of day."""
    return F.expr(f"unix_date({date_col}) * 24L + {hour_col}")


def lookup_by_hour(
    hour_col: Column | str, value_by_start_hour: Mapping[int, object], data_type: str
) -> Column:
    """Look up the value for an hour in a step function keyed by start hour."""
    values = [
        value_by_start_hour[
            max(start for start in value_by_start_hour if start <= hour)
        ]
        for hour in HOURS
    ]
    return F.get(typed_literal(values, f"array<{data_type}>"), hour_col)


def day_part(hour_col: Column | str) -> Column:
    """Return the day-part label for an hour."""
    return lookup_by_hour(hour_col, DAY_PART_BY_START_HOUR, "string")


def is_weekend(date_col: str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return F.expr(f"int(weekday({date_col}) >= 5)")


def is_night(hour_col: str) -> Column:
    """Return true from 21:00 to 07:59, when most violations are recorded."""
    return F.expr(f"{hour_col} >= 21 OR {hour_col} < 8")


def season_flag(date_col: str, months: Sequence[int] = MONSOON_MONTHS) -> Column:
    """Return 1 if the date falls in one of `months`, otherwise 0."""
    return F.month(date_col).isin(*months).cast("int")


def cyclical_encoding(value_col: str, period: int) -> tuple[Column, Column]:
    """Encode a periodic value as sine and cosine, so the end of the cycle is adjacent to its start.

    Both are rounded to nine decimal places so mathematically equal values match despite floating-point error.
    """
    angle = f"2 * pi() * {value_col} / {period}"
    # Tiny negative values round to -0.0; adding zero normalizes that to 0.0.
    return F.expr(f"rint(sin({angle}) * 1e9) / 1e9 + 0D"), F.expr(
        f"rint(cos({angle}) * 1e9) / 1e9 + 0D"
    )
