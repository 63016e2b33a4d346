"""Infer the data period, filter and count valid trips, and audit rejected rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.filenames import PREFIX, SUFFIX, parse_file_month, is_trip_file
from zonepulse.functions.wallclock import (
    bucket_start,
    timestamp_ntz_literal,
    is_in_period,
)
from zonepulse.functions.zones import is_city_zone
from zonepulse.operators.series import by_key
from zonepulse.spec import Period


def infer_period_from_filenames(file_names: DataFrame) -> Period:
    """Return the period from the earliest through the latest month parsed from ``file_name``."""
    # Safe to collect: each month has only one valid file name, so there is at most one row per month and folder.
    file_months = file_names.select(
        parse_file_month(F.col("file_name")).cast("timestamp_ntz").alias("month")
    ).dropna()
    months = [row.month for row in file_months.collect()]
    if not months:
        raise FileNotFoundError(
            f"No file is named {PREFIX}YYYY-MM{SUFFIX}, so the period is unknown."
        )
    return Period(min(months), (max(months) + timedelta(days=31)).replace(day=1))


def _in_period(period: Period) -> Column:
    """Check pickup time against inclusive bounds. A trip exactly at the end adds its zone but fills no bucket."""
    return F.col("pickup_time").between(
        timestamp_ntz_literal(period.start), timestamp_ntz_literal(period.end)
    )


def filter_usable_trips(trips: DataFrame) -> DataFrame:
    """Keep rows from trip files that have a pickup time and a city zone. Duplicates are preserved."""
    return trips.filter(
        is_trip_file(F.col("source_file"))
        & F.col("pickup_time").isNotNull()
        & is_city_zone()
    )


def clean_trips(trips: DataFrame, period: Period) -> DataFrame:
    """Return the usable trips in the period, regardless of which monthly file contains them."""
    return filter_usable_trips(trips).filter(_in_period(period))


def count_by_file(trips: DataFrame, file_names: DataFrame, role: str) -> DataFrame:
    """Count usable trips per file, zone and hour, and add one row per file recording its ``file_name``.

    ``file_id`` is a hash of ``role`` and the file name, independent of the directory. No period filter
    is applied: ``aggregate_counts_in_period`` derives exact counts for any period from this summary.
    """

    def build_file_id(name_col: str) -> Column:
        return F.xxhash64(F.xxhash64(F.lit(role)), name_col).alias("file_id")

    counts = (
        filter_usable_trips(trips)
        .withColumn("time_bucket", bucket_start(F.col("pickup_time")))
        .groupBy(build_file_id("source_file"), "zone_id", "time_bucket")
        .agg(
            F.count("*").alias("trip_count"),
            F.expr("count_if(pickup_time = time_bucket) AS n_on_the_hour"),
        )
    )
    trip_files = file_names.filter(is_trip_file(F.col("file_name"))).select(
        build_file_id("file_name"), "file_name"
    )
    return counts.unionByName(trip_files, allowMissingColumns=True)


def clean_trip_count(period: Period) -> Column:
    """Return the number of trips in a ``count_by_file`` row that fall within the period."""
    return (
        F.when(is_in_period(F.col("time_bucket"), period), F.col("trip_count"))
        .when(
            F.col("time_bucket") == timestamp_ntz_literal(period.end),
            F.col("n_on_the_hour"),
        )
        .otherwise(0)
    )


def aggregate_counts_in_period(file_counts: DataFrame, period: Period) -> DataFrame:
    """Aggregate ``count_by_file`` output to clean trips per zone and hour, partitioned by zone for gap filling."""
    return (
        file_counts.withColumn("trip_count", clean_trip_count(period))
        .filter("trip_count > 0")
        .transform(by_key)
        .groupBy("zone_id", "time_bucket")
        .agg(F.sum("trip_count").alias("trip_count"))
    )


def audit_files(trips: DataFrame, file_names: DataFrame, period: Period) -> DataFrame:
    """Count each file's clean rows and its rejected rows by reason. A rejected row has exactly one reason."""
    pickup_time = F.col("pickup_time")
    file_name = F.col("file_name")
    outcomes = ("n_null", "n_bad_zone", "n_out_of_period", "n_clean")
    outcome = (
        F.when(pickup_time.isNull() | F.col("zone_id").isNull(), "n_null")
        .when(~is_city_zone(), "n_bad_zone")
        .when(~_in_period(period), "n_out_of_period")
        .otherwise("n_clean")
    )
    # Aggregate first so that file names and months are evaluated per group instead of per trip.
    daily_counts = trips.groupBy(
        F.col("source_file").alias("file_name"),
        outcome.alias("outcome"),
        bucket_start(pickup_time, timedelta(days=1)).alias("day"),
    ).count()

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    is_other_month = (F.col("outcome") == "n_clean") & (
        F.trunc("day", "month") != F.col("file_month")
    )
    return (
        daily_counts.unionByName(file_names, allowMissingColumns=True)
        .withColumns(
            {
                "is_read": is_trip_file(file_name),
                "file_month": parse_file_month(file_name),
            }
        )
        .groupBy("file_name", "is_read", "file_month")
        .agg(
            count_where(F.lit(True)).alias("n_rows"),
            *(
                count_where(F.col("is_read") & (F.col("outcome") == label)).alias(label)
                for label in outcomes
            ),
            count_where(is_other_month).alias("n_other_month"),
        )
    )
