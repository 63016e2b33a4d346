"""Time-based train/test splits that prevent future data from leaking into training.

A feature table contains every hour of its period, so splits are computed from the period's bounds
and applied as literal filters that can be pushed down to the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.wallclock import timestamp_ntz_literal, is_in_period
from zonepulse.spec import HOLDOUT_LENGTH, HOUR, SEED, Period

N_FOLDS = 5
SAMPLE_SIZE = 5000


@dataclass(frozen=True)
class Split:
    """A training period and the test period that immediately follows it."""

    train: Period
    test: Period

    @property
    def cutoff(self) -> datetime:
        """The last training hour."""
        return self.test.start - HOUR


def get_table_period(df: DataFrame) -> Period:
    """Return the period covered by a stored hourly or feature table."""
    first, last = df.agg(F.min("time_bucket"), F.max("time_bucket")).first()
    if first is None:
        raise ValueError("The table has no rows.")
    return Period(first, last + HOUR)


def filter_to_period(df: DataFrame, period: Period) -> DataFrame:
    return df.filter(is_in_period(F.col("time_bucket"), period))


def make_holdout_split(period: Period) -> Split:
    """Hold out the last two weeks."""
    boundary = period.end - HOLDOUT_LENGTH
    return Split(
        Period(min(period.start, boundary), boundary), Period(boundary, period.end)
    )


def holdout_rows(features: DataFrame) -> DataFrame:
    """Return the last two weeks of a stored feature table."""
    return filter_to_period(
        features, make_holdout_split(get_table_period(features)).test
    )


def make_expanding_folds(period: Period, n_folds: int = N_FOLDS) -> list[Split]:
    """Build expanding-window folds with equal-length test periods at the end of ``period``.

    Each fold trains on all hours before its test period, and any remainder goes to the first training
    set. Returns no folds if the period has fewer than ``n_folds + 1`` hours.
    """
    test_length = period.hours // (n_folds + 1) * HOUR
    test_starts = (
        [period.end - n * test_length for n in range(n_folds, 0, -1)]
        if test_length
        else []
    )
    return [
        Split(Period(period.start, start), Period(start, start + test_length))
        for start in test_starts
    ]


def add_split_labels(features: DataFrame, split: Split) -> DataFrame:
    """Add the ``cutoff`` and a ``side`` column labelling each row 'train' or 'holdout'."""
    cutoff = timestamp_ntz_literal(split.cutoff)
    split_label = F.when(F.col("time_bucket") <= cutoff, "train").otherwise("holdout")
    return features.withColumns({"cutoff": cutoff, "side": split_label})


def describe_folds(features: DataFrame, folds: list[Split]) -> DataFrame:
    """Return the time range, row count and trip count of each fold's training and validation sets."""
    bucket = F.col("time_bucket")
    fold_bounds = F.array(
        *(
            F.struct(
                F.lit(number),
                timestamp_ntz_literal(fold.test.start),
                timestamp_ntz_literal(fold.test.end),
            )
            for number, fold in enumerate(folds, start=1)
        )
    ).cast("array<struct<fold: int, since: timestamp_ntz, until: timestamp_ntz>>")
    subset_filters = {
        "train": bucket < F.col("since"),
        "valid": bucket >= F.col("since"),
    }
    range_aggs = [
        agg_fn(F.when(in_subset, bucket)).alias(f"{subset}_{suffix}")
        for subset, in_subset in subset_filters.items()
        for suffix, agg_fn in (("start", F.min), ("end", F.max))
    ]
    count_aggs = [
        F.sum(F.when(in_subset, F.col(metric))).alias(f"{subset}_{metric}")
        for metric in ("rows", "trips")
        for subset, in_subset in subset_filters.items()
    ]
    return (
        features.groupBy(bucket)
        .agg(F.count("*").alias("rows"), F.sum("trip_count").alias("trips"))
        .select("*", F.inline(fold_bounds))
        .filter(bucket < F.col("until"))
        .groupBy("fold")
        .agg(*range_aggs, *count_aggs)
    )


def sample_rows(
    features: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if there are fewer.

    Selecting the rows with the smallest seeded key hash makes the sample independent of input order
    and partitioning. Each task keeps only its local top ``size`` rows.
    """
    key_cols = ["zone_id", "time_bucket"]
    return features.orderBy(F.xxhash64(F.lit(seed), *key_cols), *key_cols).limit(size)
