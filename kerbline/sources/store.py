"""Versioned tables with atomic multi-partition overwrites.

Spark's overwrite mode replaces partitions one at a time, so an interrupted write leaves the table inconsistent,
and a job cannot overwrite its own input. Here each write goes to a new version folder, and a small commit file
then maps each partition to its location::

    scored_days/_commits/0000000002.json    the highest-numbered commit is the current state
    scored_days/v2-5f3a9c1e/part=2026-01-05/part-*.parquet

Readers always see a consistent snapshot. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.session import small_splits
from kerbline.sources.files import Folder
from kerbline.sources.scratch import ZSTD_OPTIONS

# A long-running writer retains this many of its own commits for in-flight queries.
COMMITS_KEPT = 10

# Skip the pre-write shuffle only if the output files would average at least this many rows.
MIN_ROWS_PER_FILE = 2_500

_COMMITS = "_commits"
_PART = "part"
_VERSION_NAME = re.compile(r"v\d+-[0-9a-f]+")


class StoredTable:
    """A versioned Parquet table that can be overwritten in full or by partition.

    Extra keyword arguments to a write are stored as `properties` and committed atomically with the data, which
    is how a streaming job records its last applied batch. Partitioned writes first shuffle by the partition
    column. Pass `gather=False` to skip this for data prepared by `arrange_for_partitioned_write`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._own_commits: list[dict] = []
        self._own_versions: set[str] = set()

    @property
    def exists(self) -> bool:
        return self._current()["number"] > 0

    @property
    def properties(self) -> dict:
        return self._current()["properties"]

    def superseded_folders(self) -> list[str]:
        """Return the version folders that the current commit does not reference, for a retention job to expire."""
        active_versions = _referenced_versions(self._current())
        versions = (
            name for name in self._folder.names_in("") if _VERSION_NAME.fullmatch(name)
        )
        return [
            self._folder.path_of(name)
            for name in versions
            if name not in active_versions
        ]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partition values."""
        state = self._current()
        if not state["number"]:
            raise FileNotFoundError(f"nothing has been written to {self._folder.path}")
        partition_paths = state["parts"]
        partition_values = (
            partition_paths
            if partitions is None
            else partition_paths.keys() & set(map(str, partitions))
        )
        schema = StructType.fromJson(state["properties"]["schema"])
        if not partition_values:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [
            self._folder.path_of(partition_paths[value])
            for value in sorted(partition_values)
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def replace(
        self,
        df: DataFrame,
        *,
        partition_by: str | None = None,
        gather: bool = True,
        **properties,
    ):
        """Overwrite the entire table with `df`."""
        self._commit(self._current(), df, partition_by, gather, {}, properties)

    def replace_partitions(
        self,
        df: DataFrame,
        partition_by: str,
        partitions: Iterable,
        *,
        gather: bool = True,
        **properties,
    ):
        """Overwrite the given partitions with `df`, dropping any of them that receive no rows."""
        state = self._current()
        replaced = set(map(str, partitions))
        retained = {
            value: path
            for value, path in state["parts"].items()
            if value not in replaced
        }
        self._commit(
            state, df, partition_by, gather, retained, state["properties"] | properties
        )

    def _current(self) -> dict:
        commits = [
            name for name in self._folder.names_in(_COMMITS) if name.endswith(".json")
        ]
        if not commits:
            return {"number": 0, "parts": {}, "properties": {}}
        return json.loads(self._folder.read_text(f"{_COMMITS}/{commits[-1]}"))

    def _commit(
        self,
        prev_state: dict,
        df: DataFrame,
        partition_by: str | None,
        gather: bool,
        retained: dict,
        properties: dict,
    ):
        commit_number = prev_state["number"] + 1
        version = f"v{commit_number}-{uuid.uuid4().hex[:12]}"
        try:
            with small_splits(self.spark):
                _build_writer(df, partition_by, gather).options(**ZSTD_OPTIONS).parquet(
                    self._folder.path_of(version)
                )
            written = (
                self._partitions_in(version) if partition_by else {version: version}
            )
            if conflicts := written.keys() & retained.keys():
                raise ValueError(
                    f"rows fall in partitions that are not being replaced: {sorted(conflicts)}"
                )
        except Exception:
            self._folder.discard(version)
            raise
        properties = properties | {"schema": df.schema.jsonValue()}
        state = {
            "number": commit_number,
            "parts": retained | written,
            "properties": properties,
        }
        self._folder.write_text(f"{_COMMITS}/{version}.draft", json.dumps(state))
        self._folder.move(f"{_COMMITS}/{version}.draft", _commit_name(state))
        self._own_versions.add(version)
        self._own_commits.append(state)
        self._tidy()

    def _partitions_in(self, version: str) -> dict[str, str]:
        names = (
            name
            for name in self._folder.names_in(version)
            if name.startswith(f"{_PART}=")
        )
        return {unquote(name.partition("=")[2]): f"{version}/{name}" for name in names}

    def _tidy(self):
        """Delete this writer's expired commits and unreferenced versions. Files from earlier runs are not deleted."""
        if len(self._own_commits) <= COMMITS_KEPT:
            return
        self._folder.discard(_commit_name(self._own_commits.pop(0)))
        active_versions = set().union(*map(_referenced_versions, self._own_commits))
        for version in self._own_versions - active_versions:
            self._folder.discard(version)
        self._own_versions &= active_versions


def arrange_for_partitioned_write(
    source_df: DataFrame,
    partition_by: str,
    unshuffled_df: DataFrame,
    shuffled_df: DataFrame | None = None,
) -> DataFrame:
    """Union `unshuffled_df` and `shuffled_df`, rebalancing as needed to avoid small files in a partitioned write.

    `unshuffled_df` must derive from `source_df` without a shuffle. If `source_df` is already clustered by
    `partition_by`, only `shuffled_df` is rebalanced. Otherwise all rows are, which also compacts small files.
    """
    if not _is_clustered(source_df, partition_by):
        return _rebalance(
            (
                unshuffled_df
                if shuffled_df is None
                else unshuffled_df.unionByName(shuffled_df)
            ),
            partition_by,
        )
    return (
        unshuffled_df
        if shuffled_df is None
        else unshuffled_df.unionByName(_rebalance(shuffled_df, partition_by))
    )


def _is_clustered(df: DataFrame, partition_by: str) -> bool:
    with small_splits(df.sparkSession):
        rows_per_file = (
            df.select(partition_by)
            .groupBy(F.spark_partition_id(), partition_by)
            .count()
        )
        return (rows_per_file.agg(F.avg("count")).first()[0] or 0) >= MIN_ROWS_PER_FILE


def _rebalance(df: DataFrame, partition_by: str) -> DataFrame:
    # Rebalancing coalesces a small partition into one file and splits a large one across multiple tasks.
    return df.hint("rebalance", partition_by)


def _commit_name(state: dict) -> str:
    return f"{_COMMITS}/{state['number']:010d}.json"


def _referenced_versions(state: dict) -> set[str]:
    return {path.partition("/")[0] for path in state["parts"].values()}


def _build_writer(
    df: DataFrame, partition_by: str | None, gather: bool
) -> DataFrameWriter:
    if not partition_by:
        return df.write
    keyed_df = df.withColumn(_PART, F.col(partition_by))
    return (_rebalance(keyed_df, _PART) if gather else keyed_df).write.partitionBy(
        _PART
    )
