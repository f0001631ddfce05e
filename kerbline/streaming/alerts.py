"""Streaming alerts for vehicles that reach the chronic offender threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.impact import milli_to_cis
from kerbline.operators.offenders import CHRONIC_MIN_RECORDS
from kerbline.operators.ordering import top_k_per_group
from kerbline.sources.outputs import Outputs
from kerbline.streaming.batches import MicroBatch, for_each_batch, read_appended
from kerbline.streaming.scoring import SCORED_RECORDS

CHRONIC_ALERTS = "chronic_alerts"

_BOOKING_SCHEMA = "vehicle_number string, record_id bigint, created_at timestamp, cluster_id string, cis_milli bigint"


def raise_chronic_alerts(
    outputs: Outputs, every: str | None = None, min_records: int = CHRONIC_MIN_RECORDS
) -> StreamingQuery:
    """Append one alert per vehicle to `CHRONIC_ALERTS`, in the batch where it reaches `min_records` scored records.

    The stream reads the table written by `append_scored_records`. Its state is a running count and sum per
    vehicle, and each batch only reads and updates the state of the vehicles it contains.
    """
    scored_df = read_appended(outputs, SCORED_RECORDS, _BOOKING_SCHEMA)
    bookings = scored_df.filter("vehicle_number IS NOT NULL").withColumn("n", F.lit(1))
    totals = bookings.groupBy("vehicle_number").agg(
        F.expr("sum(n) AS n"), F.expr("sum(cis_milli) AS cis_milli")
    )

    def drop_totals_below_threshold(df: DataFrame) -> DataFrame:
        return df.filter(f"record_id IS NOT NULL OR n >= {min_records}")

    def write_alerts(batch: MicroBatch) -> None:
        # A vehicle's totals row (null `record_id`) already includes this batch, so subtract the batch's records.
        previous_totals = batch.rows.groupBy("vehicle_number").agg(
            *(
                F.expr(f"sum(if(record_id IS NULL, {name}, -{name})) AS {name}_before")
                for name in ("n", "cis_milli")
            )
        )
        # `n_before` is negative if the vehicle's totals row was dropped for being below the threshold.
        newly_chronic_df = previous_totals.filter(
            f"n_before >= 0 AND n_before < {min_records}"
        )
        records = batch.rows.filter("record_id IS NOT NULL")
        earliest_records = top_k_per_group(
            records, ["vehicle_number"], ["record_id"], min_records, "nth"
        )
        running_totals = earliest_records.join(
            newly_chronic_df, "vehicle_number"
        ).withColumn(
            "cis_milli",
            F.expr("sum(cis_milli) OVER (PARTITION BY vehicle_number ORDER BY nth)"),
        )
        threshold_records = running_totals.filter(f"n_before + nth = {min_records}")
        cis_at_alert = milli_to_cis(F.expr("cis_milli_before + cis_milli")).alias(
            "cis_at_alert"
        )
        alerts = threshold_records.select(
            "vehicle_number", "record_id", "created_at", "cluster_id", cis_at_alert
        )
        batch.append_once(outputs, CHRONIC_ALERTS, alerts)

    stream = bookings.unionByName(totals, allowMissingColumns=True)
    return for_each_batch(
        stream,
        write_alerts,
        outputs.checkpoint(CHRONIC_ALERTS),
        every,
        prepare=drop_totals_below_threshold,
    )
