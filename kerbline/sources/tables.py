"""A data folder holds each table as `<name>.parquet`, a file or a folder, and may hold a `settings.json`."""

from __future__ import annotations

import json
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from kerbline.settings import DEFAULT_SETTINGS, Settings
from kerbline.sources.files import Folder
from kerbline.sources.schemas import TABLE_SCHEMAS

# Weight lookups with up to this many rows in total are inlined as literals. Larger ones are joined.
MAX_CONSTANT_WEIGHTS = 10_000

SETTINGS_FILE = "settings.json"


class RoadMap(NamedTuple):
    """Road graph of `nodes` (node_id, lat, lon) and `edges` (src, dst, length_m), one edge per direction of travel."""

    nodes: DataFrame
    edges: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from `data_dir` using its predefined schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_road_map(spark: SparkSession, nodes_path: str, edges_path: str) -> RoadMap:
    """Read the drivable road network from its node and edge Parquet tables."""
    return RoadMap(
        nodes=spark.read.schema(TABLE_SCHEMAS["road_nodes"]).parquet(nodes_path),
        edges=spark.read.schema(TABLE_SCHEMAS["road_edges"]).parquet(edges_path),
    )


def read_settings(spark: SparkSession, data_dir: str) -> Settings:
    """Return the default settings with any city-specific overrides from the settings file in `data_dir`."""
    folder = Folder(spark, data_dir)
    return (
        DEFAULT_SETTINGS.changed(json.loads(folder.read_text(SETTINGS_FILE)))
        if folder.holds(SETTINGS_FILE)
        else DEFAULT_SETTINGS
    )


def with_weight_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> Settings:
    """Return `settings` with weights from the `offence_severities` and `vehicle_weights` lookup tables."""
    severities, footprints = (
        read_table(spark, data_dir, name)
        for name in ("offence_severities", "vehicle_weights")
    )
    rows = (
        severities.unionByName(footprints, allowMissingColumns=True)
        .coalesce(1)
        .take(MAX_CONSTANT_WEIGHTS + 1)
    )
    if len(rows) > MAX_CONSTANT_WEIGHTS:
        return replace(
            settings, weights=replace(settings.weights, tables=(severities, footprints))
        )
    weights = replace(
        settings.weights,
        severities={
            row.offence: row.severity for row in rows if row.offence is not None
        },
        footprints={
            row.vehicle_type: row.footprint_weight
            for row in rows
            if row.vehicle_type is not None
        },
    )
    return replace(settings, weights=weights)
