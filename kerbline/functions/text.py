"""String expressions for truncating and searching addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shorten_address(
    address: Column | str, *, chars: int | None = None, parts: int | None = None
) -> Column:
    """Truncate an address for display to its first `parts` comma-separated parts or first `chars` characters."""
    if (chars is None) == (parts is None):
        raise ValueError("give either chars or parts")
    return (
        F.substring(address, 1, chars)
        if parts is None
        else F.substring_index(address, ",", parts)
    )


def contains_ignore_case(text: Column | str, substring: Column | str) -> Column:
    """Return whether `text` contains the literal `substring`, ignoring case. Null input returns false."""
    return F.coalesce(F.contains(F.lower(text), F.lower(substring)), F.lit(False))
