"""Streaming ingestion of raw CSV exports from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.literals import create_literal_df
from kerbline.sources import csv_files
from kerbline.sources.outputs import Outputs
from kerbline.streaming.batches import MicroBatch, for_each_batch

LOADED_RECORDS = "live_export_records"
QUARANTINED_LINES = "live_export_quarantine"


def load_exports(
    lines: DataFrame, outputs: Outputs, every: str | None = None
) -> StreamingQuery:
    """Parse a `read_export_lines` stream into `LOADED_RECORDS`, appending malformed lines to `QUARANTINED_LINES`."""

    def load_batch(batch: MicroBatch) -> None:
        batch.append_once(
            outputs, LOADED_RECORDS, csv_files.well_formed_records(batch.rows)
        )
        batch.append_once(
            outputs, QUARANTINED_LINES, csv_files.malformed_lines(batch.rows)
        )

    return for_each_batch(
        lines,
        load_batch,
        outputs.checkpoint(LOADED_RECORDS),
        every,
        prepare=csv_files.parse_export_lines,
    )


def load_report(outputs: Outputs) -> DataFrame:
    """Return the loaded, quarantined and missing-coordinate counts and the record id range for each export file."""
    schema = "file_name string, line_text string, record_id bigint, latitude double, longitude double"
    lines = create_literal_df(outputs.spark, [], schema)
    for name in (LOADED_RECORDS, QUARANTINED_LINES):
        if outputs.files.names_in(f"{name}.parquet"):
            lines = lines.unionByName(
                outputs.read_table(name), allowMissingColumns=True
            )
    return lines.groupBy("file_name").agg(
        F.expr("count(record_id) AS n_loaded"),
        F.expr("count(line_text) AS n_quarantined"),
        F.expr(
            "count(record_id) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS n_no_position"
        ),
        F.expr("min(record_id) AS first_record_id"),
        F.expr("max(record_id) AS last_record_id"),
    )
