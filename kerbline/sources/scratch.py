"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kerbline.session import is_single_machine
from kerbline.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Parquet options for full-record tables, which account for most of the data written.
ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

_application_folders: dict[tuple[str, str], str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if not sc.getCheckpointDir():
        if not folder and not is_single_machine(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="kerbline-"))
    return folder or sc.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch folder, which is deleted when the application exits."""
    shared_dir = shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_dir)
    if key not in _application_folders:
        _application_folders[key] = Folder(spark, shared_dir).create_temporary(
            f"kerbline-{uuid.uuid4().hex}"
        )
    return f"{_application_folders[key]}/{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch path for large files and delete it when the context exits."""
    parent, _, name = scratch_path(spark).rpartition("/")
    try:
        yield f"{parent}/{name}"
    finally:
        Folder(spark, parent).discard(name)


def materialize(df: DataFrame, path: str | None = None, **options: str) -> DataFrame:
    """Write `df` to a scratch table with the given Parquet `options` and read it back, so it is computed only once.

    This truncates the lineage, enables column pruning downstream, and gives the planner accurate size
    statistics, so it only chooses a broadcast join if the table is small.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
