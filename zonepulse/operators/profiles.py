"""Data profiling: volume, sparsity and skew."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.wallclock import bucket_start, to_hour_index
from zonepulse.functions.zones import short_label
from zonepulse.operators.ordering import global_rank

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Distinct counts are exact up to 2 ** 14 values, with a standard error of 0.8% above that.
SKETCH_SIZE_LOG2 = 14


def profile_stages(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the size, coverage and sparsity of each named zone-hour table. Empty tables also get a row."""
    combined = reduce(
        DataFrame.unionByName,
        (
            df.select(
                F.lit(stage).alias("stage"), "zone_id", "time_bucket", "trip_count"
            )
            for stage, df in stages.items()
        ),
    )
    stage_names = combined.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(stages))).alias("stage")
    )
    return (
        combined.unionByName(stage_names, allowMissingColumns=True)
        .groupBy("stage")
        .agg(
            F.count("trip_count").alias("n_rows"),
            F.count_if(F.col("trip_count") == 0).alias("n_zero_rows"),
            F.count_distinct("zone_id").alias("n_zones"),
            F.count_distinct("time_bucket").alias("n_hours"),
            F.coalesce(F.sum("trip_count"), F.lit(0)).alias("n_trips"),
            F.min("time_bucket").alias("first_bucket"),
            F.max("time_bucket").alias("last_bucket"),
        )
    )


def rank_zone_volumes(features: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank city zones by total demand, with each zone's average volume, zero-trip hours and earliest peak."""
    return (
        features.groupBy("zone_id")
        .agg(
            F.count("*").alias("n_hours"),
            F.count_if(F.col("trip_count") == 0).alias("n_zero_hours"),
            F.sum("trip_count").alias("n_trips"),
            F.max("trip_count").alias("peak_count"),
            F.min_by(
                "time_bucket", F.struct(-F.col("trip_count"), "time_bucket")
            ).alias("peak_bucket"),
        )
        .join(zones, "zone_id", "left")
        .select(
            "zone_id",
            global_rank(F.desc("n_trips"), "zone_id"),
            short_label(),
            "n_hours",
            "n_zero_hours",
            "n_trips",
            (F.col("n_trips") / F.col("n_hours")).alias("avg_volume"),
            "peak_count",
            "peak_bucket",
        )
    )


def sketch_files(trips: DataFrame) -> DataFrame:
    """Return each raw file's row count, time range and approximate distinct zones, hours and zone-hours.

    A theta sketch retains the smallest hashes it has seen, so estimates are unaffected by duplicates,
    row order or partitioning. Updating a sketch costs ten times as much as counting, so trips are
    pre-aggregated to one row per zone-hour.
    """

    def approx_distinct(value: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(value, SKETCH_SIZE_LOG2))

    zone = F.col("zone_id")
    hour = to_hour_index(F.col("hour"))
    zone_hour_hash = F.when(zone.isNotNull() & hour.isNotNull(), F.xxhash64(zone, hour))
    return (
        trips.groupBy(
            "source_file", "zone_id", bucket_start(F.col("pickup_time")).alias("hour")
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.min("pickup_time").alias("first"),
            F.max("pickup_time").alias("last"),
        )
        .groupBy("source_file")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first").alias("first_pickup"),
            F.max("last").alias("last_pickup"),
            approx_distinct(zone).alias("approx_zones"),
            approx_distinct(hour).alias("approx_hours"),
            approx_distinct(zone_hour_hash).alias("approx_zone_hours"),
        )
    )


def compute_zone_quantiles(
    df: DataFrame, value: Column, count_alias: str, max_alias: str
) -> DataFrame:
    """Compute the exact count and maximum of ``value`` per zone, plus approximate quantiles from mergeable sketches."""
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        df.select("zone_id", value.alias("value"))
        .groupBy("zone_id")
        .agg(
            F.count("*").alias(count_alias),
            F.max("value").alias(max_alias),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
