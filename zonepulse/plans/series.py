"""Queries on raw trips, the hourly series and the feature tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.functions.wallclock import is_in_period
from zonepulse.jobs.features import refresh_features, store_features
from zonepulse.jobs.hourly import merge_delivery, preprocess
from zonepulse.model.encoding import input_array, with_zone_codes
from zonepulse.operators import profiles, splits
from zonepulse.operators.series import build_features, count_events, fill_gaps
from zonepulse.operators.trips import audit_files
from zonepulse.plans.dataset import Dataset
from zonepulse.session import create_scratch_dir
from zonepulse.sources.tables import FEATURE_TABLE, HOURLY_TABLE
from zonepulse.spec import (
    CANDIDATE_SPEC,
    TEN_MINUTE_SPEC,
    TRAINING_SPEC,
    FeatureSpec,
    Period,
)

EVENT_PERIOD = Period(datetime(2024, 1, 1), datetime(2024, 2, 1))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips from all monthly files that have a valid zone and a pickup time in the period."""
    return Dataset(spark, data_dir).clean_trips()


def trip_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file was read or skipped, with counts of clean rows and dropped rows by reason."""
    dataset = Dataset(spark, data_dir)
    return audit_files(
        dataset.trip_files.rows, dataset.trip_files.names, dataset.period
    )


def approx_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw file cheaply: row count, time range, and approximate distinct zones and hours."""
    return profiles.sketch_files(Dataset(spark, data_dir).trip_files.rows)


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean trips per zone and hour, omitting hours with no trips."""
    return Dataset(spark, data_dir).counts()


def preprocess_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the series of pickup counts for every zone and every hour of the period."""
    report = preprocess(spark, data_dir, create_scratch_dir(spark, "series"))
    return HOURLY_TABLE.read(spark, report.table)


def merge_new_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the recent trips into the stored series and return it with each row's change type."""
    output_dir = create_scratch_dir(spark, "merge")
    preprocess(spark, data_dir, output_dir)
    return merge_delivery(spark, data_dir, output_dir)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training table: calendar and history features for each hour after the first week."""
    output_dir = create_scratch_dir(spark, "features")
    report = store_features(
        spark, preprocess(spark, data_dir, output_dir).table, output_dir
    )
    return FEATURE_TABLE.read(spark, report.table)


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the recent trips, refresh the feature table, and return the inserted and updated rows."""
    output_dir = create_scratch_dir(spark, "refresh")
    hourly_table = preprocess(spark, data_dir, output_dir).table
    store_features(spark, hourly_table, output_dir)
    merge_delivery(spark, data_dir, output_dir)
    return refresh_features(spark, hourly_table, output_dir)


def candidate_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with an additional 24-hour lag, for feature experiments."""
    features = Dataset(spark, data_dir).features(CANDIDATE_SPEC)
    return features.select(
        "zone_id", "time_bucket", "trip_count", *TRAINING_SPEC.feature_types, "lag_24"
    )


def iso_weekday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table for models that encode Monday as 1. This also flags Friday as weekend."""
    return Dataset(spark, data_dir).features(FeatureSpec(weekday_base=1))


def ten_minute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features over ten-minute buckets, with a lookback of up to two hours."""
    return Dataset(spark, data_dir).features(TEN_MINUTE_SPEC)


def keyed_event_features(
    spark: SparkSession, data_dir: str, period: Period = EVENT_PERIOD
) -> DataFrame:
    """Build the training features per user from an event table with unbounded key cardinality."""
    spec = FeatureSpec(key="user_id", count="event_count")
    events = Dataset(spark, data_dir).events().filter(is_in_period(F.col("ts"), period))
    return build_features(
        fill_gaps(count_events(events, "ts", spec), period, spec), spec
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, coverage and sparsity of each pipeline stage, from hourly counts to the holdout."""
    dataset = Dataset(spark, data_dir)
    counts = dataset.counts()
    series = fill_gaps(counts, dataset.period)
    train_period = dataset.split.train
    holdout_period = dataset.split.test
    # The feature table has the same rows as the series after the warm-up, so skip computing features.
    stage_periods = {
        "features": Period(train_period.start, holdout_period.end),
        "train": train_period,
        "holdout": holdout_period,
    }
    return profiles.profile_stages(
        {
            "counts": counts,
            "series": series,
            **{
                stage: splits.filter_to_period(series, period)
                for stage, period in stage_periods.items()
            },
        }
    )


def zone_volume_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by descending trip volume, with their average, number of zero-trip hours and peak."""
    dataset = Dataset(spark, data_dir)
    return profiles.rank_zone_volumes(dataset.features(), dataset.zones())


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's approximate hourly demand quantiles and peak, as context for its error metrics."""
    return profiles.compute_zone_quantiles(
        Dataset(spark, data_dir).series(), F.col("trip_count"), "n_hours", "max_count"
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each feature row as train or holdout, holding out the last two weeks."""
    dataset = Dataset(spark, data_dir)
    return splits.add_split_labels(
        dataset.features().select("zone_id", "time_bucket", "trip_count"), dataset.split
    )


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and validation ranges and sizes for five expanding-window folds of the training rows."""
    dataset = Dataset(spark, data_dir)
    return splits.describe_folds(
        dataset.features(), splits.make_expanding_folds(dataset.split.train)
    )


def sample_holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 5,000 holdout rows."""
    holdout = Dataset(spark, data_dir).holdout()
    return splits.sample_rows(
        holdout.select("zone_id", "time_bucket", "trip_count", "lag_1")
    )


def encode_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row as a 16-element feature vector and a target. The learner quantizes the counts later."""
    return with_zone_codes(Dataset(spark, data_dir).features()).select(
        "zone_id",
        "time_bucket",
        "zone_code",
        input_array().alias("inputs"),
        F.col("trip_count").cast("double").alias("target"),
    )
