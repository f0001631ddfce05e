"""Replay stored tables as incoming files, to backfill or test the file-based and streaming jobs.

Rows are delivered exactly as stored, with none added, modified or dropped. Files arrive in groups called waves.
All waves are staged in one pass in a subfolder that Spark readers ignore, and each step of the returned
iterator moves the next wave into the landing folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from kerbline.session import small_splits
from kerbline.sources.csv_files import PARTS_FOLDER_KEY, PARTS_FOLDER_SUFFIX
from kerbline.sources.files import Folder

WAVES = 3

# Small row groups let all cores read a wave in parallel, even if only a few tasks wrote it.
ROW_GROUP_BYTES = 8 * 2**20

_WAVE = "wave"


def land_records(
    df: DataFrame, id_column: str, landing_dir: str, n_waves: int = WAVES
) -> Iterator[str]:
    """Write all rows to the landing folder as Parquet files, in waves of ascending id ranges."""
    # An empty partitioned write produces no files, and a stream with no input files never creates its table.
    writer = (
        df.write
        if df.isEmpty()
        else _with_wave(df, id_column, n_waves).write.partitionBy(_WAVE)
    )
    return _land_waves(
        df.sparkSession,
        landing_dir,
        writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet,
    )


def land_export_files(
    lines: DataFrame, landing_dir: str, n_waves: int = WAVES
) -> Iterator[str]:
    """Rebuild exports from archived lines (file_name, line_no, line_text) and land them in waves of whole files."""
    return _land_waves(
        lines.sparkSession,
        landing_dir,
        _build_file_writer(_with_wave(lines, "hash(file_name)", n_waves), _WAVE).text,
    )


def restore_export_files(lines: DataFrame, folder: str) -> None:
    """Rebuild all export files from archived lines and append them to `folder` in a single write."""
    _build_file_writer(lines).mode("append").text(folder)


def _build_file_writer(lines: DataFrame, *outer_partition_cols: str) -> DataFrameWriter:
    """Build a writer that preserves each file's line order. Large files are split across tasks as consecutive parts."""
    partition_cols = [*outer_partition_cols, PARTS_FOLDER_KEY]
    keyed_df = lines.withColumn(
        PARTS_FOLDER_KEY, F.concat("file_name", F.lit(PARTS_FOLDER_SUFFIX))
    )
    return (
        keyed_df.orderBy(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
    )


def _with_wave(df: DataFrame, key: str, n_waves: int) -> DataFrame:
    """Add a wave column by splitting an integer key's range into equal-width buckets."""
    min_key, max_key = df.selectExpr(
        f"coalesce(min({key}), 0)", f"coalesce(max({key}), 0)"
    ).first()
    upper_bounds = (
        min_key + (max_key - min_key) * wave // n_waves
        for wave in range(1, n_waves + 1)
    )
    return df.withColumn(
        _WAVE, F.expr(" + ".join(f"int({key} > {bound})" for bound in upper_bounds))
    )


def _land_waves(
    spark: SparkSession, landing_dir: str, write_fn: Callable[[str], None]
) -> Iterator[str]:
    folder = Folder(spark, landing_dir)
    staging_dir = f"_staged-{uuid.uuid4().hex}"
    with small_splits(spark):
        write_fn(folder.path_of(staging_dir))
    waves = (
        name for name in folder.names_in(staging_dir) if not name.startswith(("_", "."))
    )
    for wave in sorted(waves, key=lambda name: (len(name), name)):
        folder.move(f"{staging_dir}/{wave}", wave)
        yield folder.path_of(wave)
