"""Integer ratios, rounded with integer arithmetic so that halfway cases are detected exactly.

Arguments are column names or SQL expressions that evaluate to non-negative integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def divide_half_up(numerator: str, denominator: int) -> Column:
    """Divide and round half-up to the nearest integer."""
    return F.expr(
        f"(CAST({numerator} AS DECIMAL(30)) * 2 + {denominator}) div {2 * denominator}"
    )


def percent(part: str, total: str) -> Column:
    """Return the unrounded percentage, or null if `total` is 0 or null."""
    return F.expr(f"try_divide(100D * ({part}), {total})")


def rounded_percent(part: str, total: str) -> Column:
    """Return the percentage rounded half-even to two decimal places, or 0 if `total` is 0 or null."""
    scaled = f"(CAST({part} AS DECIMAL(30)) * 10000)"
    quotient = f"({scaled} div ({total}))"
    # An odd quotient rounds up at or above the halfway point; an even one only above it.
    rounds_up = f"2 * ({scaled} % ({total})) + {quotient} % 2 > ({total})"
    return F.expr(f"if(({total}) > 0, ({quotient} + int({rounds_up})) / 100D, 0D)")
