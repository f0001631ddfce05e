"""Job context that provides the input tables and the pipeline stages shared by most jobs."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import zones
from kerbline.operators.scoring import CELL, score_records
from kerbline.settings import Settings
from kerbline.sources import tables
from kerbline.sources.outputs import Outputs
from kerbline.sources.scratch import materialize


class ScoredDataDir(NamedTuple):
    """A data directory and the path to its scored records table, as written by `score_violations`.

    Pass this instead of the directory to reuse the precomputed scores. Jobs then skip reading and cleaning the raw
    records unless they need them directly. The table must have been built with the directory's settings.
    """

    folder: str
    scored_records: str


DataDir = str | ScoredDataDir


class JobContext:
    """Provides a job's input tables, settings and outputs."""

    def __init__(
        self, spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
    ):
        self.spark, self.out_dir = spark, out_dir
        self.data_dir, self.scored_path = (
            data_dir if isinstance(data_dir, ScoredDataDir) else (data_dir, None)
        )

    @cached_property
    def cleaning_settings(self) -> Settings:
        """The data directory's settings without weight tables, for jobs that do no scoring."""
        return tables.read_settings(self.spark, self.data_dir)

    @cached_property
    def settings(self) -> Settings:
        """The data directory's settings, including weight tables."""
        return tables.with_weight_tables(
            self.spark, self.data_dir, self.cleaning_settings
        )

    @cached_property
    def outputs(self) -> Outputs:
        return Outputs(self.spark, self.out_dir)

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    def road_map(self) -> tables.RoadMap:
        return tables.RoadMap(self.table("road_nodes"), self.table("road_edges"))

    def scored(self) -> DataFrame:
        """Return the scored records, for single-pass jobs."""
        if self.scored_path:
            return self.spark.read.parquet(self.scored_path)
        return score_records(self.table("violations"), self.settings)

    def stored_scores(self, *columns: str) -> DataFrame:
        """Return materialized scored records with cell, date, score and `columns`, for multi-pass jobs."""
        projected = self.scored().select(*CELL, "date", "cis_milli", *columns)
        return projected if self.scored_path else materialize(projected)

    def ranked_zones(self, scored: DataFrame | None = None) -> DataFrame:
        """Return the hotspot zones with their metrics and ranking."""
        scored = (
            self.scored().select(*CELL, "date", "cis_milli")
            if scored is None
            else scored
        )
        return zones.rank_zones(
            zones.zone_metrics(scored, self.settings.grid), self.settings
        )

    def described_zones(
        self, *dominant_columns: str, scored: DataFrame | None = None
    ) -> DataFrame:
        """Return the ranked zones with the requested dominant-value columns."""
        if scored is None:
            scored = self.stored_scores(
                *(zones.DOMINANT_VALUES[name][0] for name in dominant_columns)
            )
        return zones.rank_zones(
            zones.zone_profiles(scored, self.settings.grid, dominant_columns),
            self.settings,
        )
