"""Aggregate events into a gap-free time series per key and derive features from it.

Events are pre-aggregated before any shuffle. After that, a key has at most one row per bucket of
the period regardless of its event volume, so hot keys cause no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.features import all_features
from zonepulse.functions.wallclock import bucket_start, timestamp_ntz_literal
from zonepulse.session import get_parallelism
from zonepulse.spec import TRAINING_SPEC, FeatureSpec, Period


def count_events(
    events: DataFrame, time_col: str, spec: FeatureSpec = TRAINING_SPEC
) -> DataFrame:
    """Count events per key and bucket, skipping null keys and timestamps. Empty buckets produce no row."""
    return (
        events.filter(F.col(spec.key).isNotNull() & F.col(time_col).isNotNull())
        .groupBy(
            spec.key, bucket_start(F.col(time_col), spec.width).alias("time_bucket")
        )
        .agg(F.count("*").alias(spec.count))
    )


def fill_gaps(
    counts: DataFrame, period: Period, spec: FeatureSpec = TRAINING_SPEC
) -> DataFrame:
    """Return every bucket of the period for every key in ``counts``, filling missing counts with 0.

    Each row is exploded to cover the gap before it, and a key's last row also covers the gap after
    it, which avoids joining to a full grid. A row outside the period contributes only its key.
    """
    key_window = Window.partitionBy(spec.key).orderBy("time_bucket")
    bucket = F.col("time_bucket")
    step = F.lit(spec.width)
    first = timestamp_ntz_literal(period.start)
    last = timestamp_ntz_literal(period.end - spec.width)
    has_next = F.lead(bucket).over(key_window).isNotNull()
    fill_ranges = by_key(counts, spec).select(
        spec.key,
        spec.count,
        bucket.alias("counted"),
        F.greatest(first, F.lag(bucket).over(key_window) + step).alias("since"),
        F.least(last, F.when(has_next, bucket)).alias("until"),
    )
    return (
        fill_ranges.filter("since <= until")
        .withColumn("time_bucket", F.explode(F.sequence("since", "until", step)))
        .select(
            spec.key,
            bucket,
            F.when(bucket == F.col("counted"), F.col(spec.count))
            .otherwise(0)
            .alias(spec.count),
        )
    )


def build_features(series: DataFrame, spec: FeatureSpec = TRAINING_SPEC) -> DataFrame:
    """Add feature columns to a gap-free series and drop each key's warm-up buckets."""
    window_sql = f"PARTITION BY `{spec.key}` ORDER BY time_bucket"
    lagged = by_key(series, spec).selectExpr(
        "*",
        *(
            f"lag(`{spec.count}`, {n}) OVER ({window_sql}) AS past_{n}"
            for n in spec.offsets
        ),
    )
    return (
        lagged.filter(f"past_{spec.warmup} IS NOT NULL")
        .withColumns(all_features(spec, "time_bucket", "past_{}".format))
        .select(spec.key, "time_bucket", spec.count, *spec.feature_types)
    )


def by_key(rows: DataFrame, spec: FeatureSpec = TRAINING_SPEC) -> DataFrame:
    """Repartition by key. The partition count is fixed because row count and width grow after the shuffle."""
    return rows.repartition(get_parallelism(rows.sparkSession), spec.key)


def mark_changes(
    new_df: DataFrame, old_df: DataFrame, compare_cols: Sequence[str]
) -> DataFrame:
    """Add ``change`` to each zone-hour in ``new_df``: 'inserted', 'updated' or 'unchanged' relative to ``old_df``."""
    join_keys = ["zone_id", "time_bucket"]
    old_values = old_df.select(*join_keys, F.struct(*compare_cols).alias("before"))
    change_type = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") != F.struct(*compare_cols), "updated")
        .otherwise("unchanged")
    )
    return new_df.join(old_values, join_keys, "left").select(
        *new_df.columns, change_type.alias("change")
    )
