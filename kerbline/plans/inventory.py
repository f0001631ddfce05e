"""Read published JSON outputs and summarise their item counts and total impact."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from kerbline.sources.outputs import Outputs


class ItemSpec(NamedTuple):
    """A partial read schema for a record or document `item`, and a SQL expression for its array of impact scores."""

    data_type: str
    impacts: str


RECORDS = ItemSpec("struct<total_cis double>", "array(item.total_cis)")
MATRIX_VALUES = ItemSpec(
    "map<string, map<string, double>>",
    "flatten(transform(map_values(item), row -> map_values(row)))",
)
TOP_OFFENDERS = ItemSpec(
    "struct<top_chronic_offenders array<struct<total_cis double>>>",
    "item.top_chronic_offenders.total_cis",
)
LISTED_STOPS = ItemSpec(
    "array<array<struct<cluster_id string, total_cis double>>>",
    "flatten(item).total_cis",
)
DISTINCT_STOPS = LISTED_STOPS._replace(
    impacts="array_distinct(flatten(item)).total_cis"
)


def count_items(outputs: Outputs, artifacts: Mapping[str, ItemSpec]) -> DataFrame:
    """Read each `artifact` and return a row with its `n_items` and `total_cis` (null if no item has a score)."""
    decimal_sum = "double(sum(CAST(cis AS DECIMAL(24, 3))))"
    summaries = (
        outputs.read_json(name, spec.data_type)
        .selectExpr(f"explode({spec.impacts}) AS cis")
        .selectExpr(
            f"'{name}' AS artifact",
            "count(*) AS n_items",
            f"{decimal_sum} AS total_cis",
        )
        for name, spec in artifacts.items()
    )
    return reduce(DataFrame.union, summaries)
