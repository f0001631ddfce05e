"""Upsert record updates: reviews, corrections and late-arriving records.

An update is a complete new version of a record. The latest `modified_datetime` wins, and a null or unparseable
timestamp sorts as oldest. On a tie, updates take precedence over the original, and later updates over earlier
ones. Applying updates is idempotent and order-independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import parse_timestamp
from kerbline.operators.ordering import top_k_per_group
from kerbline.operators.sieve import prefilter_by_keys


def with_update_id(records: DataFrame) -> DataFrame:
    """Add an `update_id` column if it is missing. It is null for original records."""
    return (
        records
        if "update_id" in records.columns
        else records.withColumn("update_id", F.expr("bigint(NULL)"))
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each record."""
    newest_first = [
        F.desc_nulls_last(parse_timestamp("modified_datetime")),
        F.desc_nulls_last("update_id"),
    ]
    return top_k_per_group(versions, ["record_id"], newest_first)


def merge_updates(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `records`, keeping the latest version of each record and the columns of `records`."""
    unshuffled, shuffled = merge_updates_split(records, updates)
    return unshuffled.unionByName(shuffled)


def merge_updates_split(
    records: DataFrame, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the output of `merge_updates` in two parts: unshuffled records with no update and the shuffled remainder."""
    candidates, unshuffled = prefilter_by_keys(
        with_update_id(records), updates, ["record_id"]
    )
    updated_ids = updates.selectExpr("record_id AS updated_id").dropna().distinct()
    # Plain equality would push a not-null filter below only one join, stopping the two from sharing a scan and shuffle.
    join_condition = F.expr("record_id <=> updated_id")
    versions = candidates.join(updated_ids, join_condition, "left_semi").unionByName(
        updates.select(*unshuffled.columns)
    )
    shuffled = candidates.join(updated_ids, join_condition, "left_anti").unionByName(
        get_latest_versions(versions)
    )
    return unshuffled.select(*shuffled.columns), shuffled


def get_affected_versions(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the existing versions of the records in `updates`, prefiltering to avoid shuffling the rest."""
    candidates = prefilter_by_keys(existing, updates, ["record_id"]).suspected
    return candidates.join(
        updates.select("record_id").distinct(), "record_id", "left_semi"
    )


def get_effective_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updates that insert a new record or supersede its existing version.

    `existing` must have the columns `record_id`, `update_id` and `modified_datetime`.
    """
    affected = get_affected_versions(existing, updates)
    version_keys = ["record_id", "update_id"]
    versions = affected.withColumn("is_known", F.lit(True)).unionByName(
        updates.join(affected, version_keys, "left_anti"), allowMissingColumns=True
    )
    return (
        get_latest_versions(versions)
        .filter("is_known IS NULL")
        .select(*updates.columns)
    )
