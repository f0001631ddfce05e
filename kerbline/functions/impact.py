"""Congestion impact score (CIS): offence severity x vehicle footprint x hourly traffic weight.

Scores are stored as integer thousandths in `cis_milli` columns. Integer sums are exact, so totals and
ties do not depend on partitioning. `milli_to_cis` converts them to the published decimal score.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.clock import lookup_by_hour
from kerbline.functions.literals import typed_literal
from kerbline.settings import Weights

MILLI_SCALE = 1000


def max_severity(labels: Column | str, weights: Weights) -> Column:
    """Return the highest severity among the labels, or 0 if none is a known offence."""
    severities = dict(sorted(weights.severities.items(), key=lambda entry: -entry[1]))
    # array_intersect preserves the order of its first array, so the most severe offence comes first.
    most_severe = F.get(
        F.array_intersect(typed_literal(list(severities), "array<string>"), labels), 0
    )
    return F.greatest(
        F.try_element_at(typed_literal(severities, "map<string,int>"), most_severe),
        F.lit(0),
    )


def single_label_severity(raw_labels: Column | str, weights: Weights) -> Column:
    """Return the severity if the raw label list is a single known offence in canonical form, otherwise null.

    This fast path covers most records and avoids parsing when the labels themselves are not needed.
    """
    severity_by_text = {
        f"[{quote}{offence}{quote}]": max(severity, 0)
        for quote in "\"'"
        for offence, severity in weights.severities.items()
        if quote not in offence and "\\" not in offence
    }
    return F.try_element_at(
        typed_literal(severity_by_text, "map<string,int>"), raw_labels
    )


def vehicle_weight(vehicle_type: Column | str, weights: Weights) -> Column:
    """Look up the vehicle type's footprint, falling back to the default for unknown or null types."""
    footprints = typed_literal(dict(weights.footprints), "map<string,double>")
    return F.coalesce(
        F.try_element_at(footprints, vehicle_type),
        F.lit(float(weights.unlisted_footprint)),
    )


def traffic_weight(hour: Column | str, weights: Weights) -> Column:
    """Look up the traffic volume weight for an hour of day."""
    return lookup_by_hour(hour, weights.traffic_from_hour, "double")


def impact_milli(severity: str, footprint: str, traffic: str) -> Column:
    """Return the product of the three factors as integer thousandths."""
    return F.expr(f"bigint(rint({severity} * {footprint} * {traffic} * {MILLI_SCALE}))")


def milli_to_cis(cis_milli: Column | str) -> Column:
    """Convert thousandths to the decimal score."""
    return F.try_divide(cis_milli, F.lit(float(MILLI_SCALE)))
