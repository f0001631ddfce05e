"""Jobs that compute exact and approximate repeat-offender metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators import documents, offenders, sketches
from kerbline.plans.run import DataDir, JobContext
from kerbline.sources.outputs import Outputs
from kerbline.sources.scratch import materialize

_PROFILE_COLUMNS = ("record_id", "vehicle_number", "location")


def publish_offender_report(
    scored: DataFrame, outputs: Outputs, name: str = "chronic_offender_report"
) -> DataFrame:
    """Write a report of impact shares, Lorenz curve and top offenders from materialized scores; return the shares."""
    shares = offenders.compute_impact_concentration(
        scored, percents=offenders.CURVE_PERCENTS
    )
    top_offenders = offenders.top_chronic_offenders(scored)
    # Both derive from the per-vehicle totals, so running them as one query reuses that scan and shuffle.
    combined = materialize(shares.unionByName(top_offenders, allowMissingColumns=True))
    shares = combined.filter("offender_rank IS NULL").select(*shares.columns)
    top_offenders = combined.filter("offender_rank IS NOT NULL").select(
        *top_offenders.columns
    )
    outputs.write_document(
        name, documents.build_offender_document(shares, top_offenders)
    )
    return offenders.build_tier_breakdown(shares)


def offender_profiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each vehicle's record count, total impact and first recorded locations."""
    return offenders.offender_profiles(
        JobContext(spark, data_dir).stored_scores(*_PROFILE_COLUMNS)
    )


def chronic_offender_report(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Publish the share of impact caused by top offenders and by chronic offenders."""
    ctx = JobContext(spark, data_dir, out_dir)
    return publish_offender_report(ctx.stored_scores(*_PROFILE_COLUMNS), ctx.outputs)


def offender_concentration_curve(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the Lorenz curve of impact over vehicles, in descending order of impact."""
    scored = JobContext(spark, data_dir).scored()
    return offenders.build_lorenz_curve(
        offenders.compute_impact_concentration(
            scored, percents=offenders.CURVE_PERCENTS
        )
    )


def top_chronic_offenders(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the top 20 chronic offenders by impact, for follow-up."""
    return offenders.top_chronic_offenders(
        JobContext(spark, data_dir).stored_scores(*_PROFILE_COLUMNS)
    )


def station_offender_concentration(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the impact shares of top offenders and chronic offenders per police station."""
    station_records = (
        JobContext(spark, data_dir).scored().filter("police_station IS NOT NULL")
    )
    return offenders.compute_impact_concentration(
        station_records, by=["police_station"]
    ).drop("chronic_population_share_pct")


def zone_chronic_share(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each hotspot's chronic-offender share, to show where follow-up would be more effective than patrols."""
    ctx = JobContext(spark, data_dir)
    scored = ctx.stored_scores("vehicle_number")
    return offenders.zone_chronic_share(scored, ctx.ranked_zones(scored))


def approx_zone_vehicles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the distinct vehicle count per cell."""
    return sketches.zone_vehicle_estimates(JobContext(spark, data_dir).scored())


def approx_station_vehicle_rollup(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write a vehicle sketch per station and day, and estimate distinct vehicle counts by month and city-wide."""
    ctx = JobContext(spark, data_dir, out_dir)
    daily_sketches = ctx.outputs.write_table(
        "station_day_vehicles", sketches.station_day_sketches(ctx.scored())
    )
    return sketches.roll_up_sketches(daily_sketches)


def approx_offender_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the impact thresholds for the top 1, 5, 10, 20 and 50 percent of vehicles."""
    return sketches.offender_cutoffs(JobContext(spark, data_dir).scored())


def approx_frequent_vehicles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find heavy hitters, such as fleets and placeholder plates, without counting every vehicle."""
    return sketches.frequent_vehicles(JobContext(spark, data_dir).scored())
