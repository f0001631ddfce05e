"""Publishing job results to an output folder.

Each output has a stable path that any reader can open: `<name>.json` or `<name>.parquet`. It is written under
`_staged` and renamed into place once complete, so readers never see partial or mixed results. The previous
version is moved to `_superseded`, where retention is the folder owner's responsibility.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.sources.files import Folder
from kerbline.sources.scratch import scratch_path
from kerbline.sources.store import StoredTable

STAGED, SUPERSEDED = "_staged", "_superseded"


class Outputs:
    """Reads and writes named tables, JSON records and JSON documents. Writing to an existing name replaces it.

    If no folder is given, outputs go to a scratch path that is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else scratch_path(spark)
        self.files = Folder(spark, self.folder)

    def table(self, name: str) -> StoredTable:
        """Return the named table, which supports incremental updates by partition overwrite."""
        return StoredTable(self.spark, self.files.path_of(name))

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the stream that writes the named table."""
        return self.files.path_of(f"_checkpoints/{name}")

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call `write_fn` with a staging path, rename its output to `name`, and return the final path."""
        staging_name = f"{name.replace('/', '-')}-{uuid.uuid4().hex[:12]}"
        try:
            write_fn(self.files.path_of(f"{STAGED}/{staging_name}"))
        except Exception:
            self.files.discard(f"{STAGED}/{staging_name}")
            raise
        if had_previous_version := self.files.holds(name):
            self.files.move(name, f"{SUPERSEDED}/{staging_name}")
        try:
            self.files.move(f"{STAGED}/{staging_name}", name)
        except BaseException:
            if had_previous_version and not self.files.holds(name):
                self.files.move(f"{SUPERSEDED}/{staging_name}", name)
            raise
        return self.files.path_of(name)

    def write_table(self, name: str, df: DataFrame, **options: str) -> DataFrame:
        """Write `df` to the folder `<name>.parquet` with the given Parquet `options`, and read it back."""
        path = self.publish(f"{name}.parquet", df.write.options(**options).parquet)
        return self.spark.read.schema(df.schema).parquet(path)

    def read_table(self, name: str) -> DataFrame:
        """Read a table written by `write_table` or appended to by a stream."""
        return self.spark.read.parquet(
            self.files.path_of(f"{name}.parquet"), recursiveFileLookup=True
        )

    def write_records(self, name: str, df: DataFrame, order_by: str) -> DataFrame:
        """Write `df` to the folder `<name>.json` as sorted JSON Lines with explicit nulls, and read it back."""
        writer = df.orderBy(order_by).write.option("ignoreNullFields", False)
        return self.spark.read.json(
            self.publish(f"{name}.json", writer.json), df.schema
        )

    def write_document(self, name: str, document: DataFrame) -> None:
        """Write the struct, map or array in a single-row, single-column DataFrame to the file `<name>.json`."""
        ((text,),) = document.select(
            F.to_json(document.columns[0], {"ignoreNullFields": "false"})
        ).collect()

        def write_json(path: str) -> None:
            parent, _, file_name = path.rpartition("/")
            Folder(self.spark, parent).write_text(file_name, f"{text}\n")

        self.publish(f"{name}.json", write_json)

    def read_json(self, name: str, data_type: str) -> DataFrame:
        """Read `<name>.json` into an `item` column with schema `data_type`, one row per record or document."""
        lines = self.spark.read.text(self.files.path_of(f"{name}.json"))
        return lines.select(F.from_json("value", data_type).alias("item"))
