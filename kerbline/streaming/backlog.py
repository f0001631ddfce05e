"""Record counts by police station and review status, updated incrementally from a stream of review outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.incremental import RecordTable
from kerbline.sources.outputs import Outputs
from kerbline.streaming.batches import MicroBatch, for_each_batch

REVIEW_BACKLOG = "review_backlog"

_BACKLOG_KEY = ("police_station", "validation_status")


def maintain_review_backlog(
    records: DataFrame, updates: DataFrame, outputs: Outputs, every: str | None = None
) -> StreamingQuery:
    """Initialize `REVIEW_BACKLOG` from `records` and republish it after each micro-batch of `updates`.

    Counts are stored per record bucket and recomputed for the buckets that a batch affects. Unlike
    applying deltas, this is idempotent, so a batch can safely be replayed after a restart.
    """
    status_table = RecordTable(outputs.table(f"{REVIEW_BACKLOG}_statuses"))
    bucket_counts_table = outputs.table(f"{REVIEW_BACKLOG}_buckets")
    backlog_table = outputs.table(REVIEW_BACKLOG)

    def publish_counts(counts: DataFrame) -> None:
        bucket_counts_table.replace(counts)
        sum_exprs = (F.sum(name).alias(name) for name in ("n_records", "n_updated"))
        backlog_table.replace(
            bucket_counts_table.read().groupBy(*_BACKLOG_KEY).agg(*sum_exprs)
        )

    def apply_updates(batch: MicroBatch) -> None:
        affected_buckets = status_table.upsert(batch.rows)
        unchanged_counts = bucket_counts_table.read().filter(
            ~F.col("bucket").isin(affected_buckets)
        )
        publish_counts(
            unchanged_counts.unionByName(
                _count_by_bucket(status_table.table.read(affected_buckets))
            )
        )

    status_table.create_if_absent(
        records.select("record_id", "modified_datetime", *_BACKLOG_KEY)
    )
    if not backlog_table.exists:
        publish_counts(_count_by_bucket(status_table.table.read()))
    status_updates = updates.select(
        "update_id", "record_id", "modified_datetime", *_BACKLOG_KEY
    )
    return for_each_batch(
        status_updates, apply_updates, outputs.checkpoint(REVIEW_BACKLOG), every
    )


def _count_by_bucket(statuses: DataFrame) -> DataFrame:
    filled_df = statuses.fillna(
        {"police_station": "Unknown", "validation_status": "unreviewed"}
    )
    return filled_df.groupBy("bucket", *_BACKLOG_KEY).agg(
        F.expr("count(*) AS n_records"), F.expr("count(update_id) AS n_updated")
    )
