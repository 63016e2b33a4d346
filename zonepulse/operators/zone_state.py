"""Per-zone state (an event-time watermark and a week of hourly counts), updated in bulk.

A zone's *open hour* is its watermark: the maximum event hour of its messages so far. A message
counts towards the hour that is open when it arrives, and is *late* if its event hour is earlier.

The watermark is a running maximum in arrival order, so it needs no loop over a zone's messages. It
is computed in parallel within each block of arrivals; the messages are pre-aggregated to a few rows
per block and hour; and only those rows are shuffled by zone. This avoids skew: a zone with a third
of all messages is spread over all tasks. The resulting *aggregates* feed everything else here:

    zone_id, open_hour, bucket   the grouping key; ``bucket`` is the messages' event hour
    trip_count                   their contribution to the open hour's count
    n_messages, n_late           total and late message counts
    first_seq, last_seq          first and last arrival sequence number; null for counts from prior state
    was_closed                   true for an hour that had closed before these messages arrived

The same code handles a micro-batch, which starts from stored state, and a batch over all messages.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.features import all_features, history_features
from zonepulse.functions.wallclock import (
    add_hours,
    to_hour_index,
    hours_between,
    timestamp_ntz_literal,
)
from zonepulse.operators.ordering import SENTINEL_BLOCK_ID, repartition_by_block
from zonepulse.operators.splits import filter_to_period
from zonepulse.spec import (
    HOUR,
    ONLINE_SPEC,
    SERVING_SPEC,
    TRAINING_SPEC,
    FeatureSpec,
    Period,
)

HISTORY_HOURS = ONLINE_SPEC.warmup


class LatePolicy(Enum):
    """Whether a late message is counted in the open hour or dropped."""

    FOLD = "fold"
    DROP = "drop"


def aggregate_messages(
    messages: DataFrame,
    state: DataFrame | None = None,
    policy: LatePolicy = LatePolicy.FOLD,
) -> DataFrame:
    """Aggregate valid, block-partitioned ``messages``, resuming from the per-zone ``state`` if given."""
    runs = (
        _with_block_watermark(messages)
        .groupBy("zone_id", "block", "block_clock", F.col("event_hour").alias("bucket"))
        .agg(
            F.count("*").alias("n_messages"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .selectExpr(
            "*", "n_messages AS trip_count", "0L AS n_late", "false AS was_closed"
        )
    )
    if state is not None:
        runs = runs.unionByName(_state_to_runs(state), allowMissingColumns=True)
    arrival_window = Window.partitionBy("zone_id").orderBy("block", "block_clock")
    aggregates = (
        runs.withColumn("open_hour", F.max("block_clock").over(arrival_window))
        .groupBy("zone_id", "open_hour", "bucket")
        .agg(*_merge_agg_exprs())
        .withColumn("n_late", F.expr("if(bucket < open_hour, n_messages, n_late)"))
    )
    if policy is LatePolicy.DROP:
        return aggregates.withColumn(
            "trip_count", F.expr("if(bucket < open_hour, 0, trip_count)")
        )
    return aggregates


def build_initial_aggregates(series: DataFrame, period: Period) -> DataFrame:
    """Bootstrap aggregates from an hourly series, with its last week closed and the next hour open."""
    closed_hours = filter_to_period(series, period.last(HISTORY_HOURS * HOUR))
    open_hours = filter_to_period(series, period.last(HOUR)).withColumns(
        {"time_bucket": timestamp_ntz_literal(period.end), "trip_count": F.lit(0)}
    )
    return (
        closed_hours.unionByName(open_hours)
        .withColumn(
            "was_closed", F.col("time_bucket") < timestamp_ntz_literal(period.end)
        )
        .selectExpr(
            "zone_id",
            "time_bucket AS open_hour",
            "time_bucket AS bucket",
            "trip_count",
            "0L AS n_messages",
            "0L AS n_late",
            "bigint(NULL) AS first_seq",
            "bigint(NULL) AS last_seq",
            "was_closed",
        )
        .repartition("zone_id")
    )


def get_latest_state(aggregates: DataFrame) -> DataFrame:
    """Return each zone's latest state: its open hour, the previous 168 hourly counts, and its last write."""
    age = hours_between(
        F.col("open_hour"), F.max("open_hour").over(Window.partitionBy("zone_id"))
    )
    last_write_bucket = F.max_by(
        "bucket", F.when(_has_feature_write(), F.col("last_seq"))
    ).alias("bucket")
    history_entry = F.when(F.col("age") <= HISTORY_HOURS, F.struct("age", "trip_count"))
    return (
        _aggregate_by_open_hour(aggregates, last_write_bucket)
        .withColumn("age", age)
        .groupBy("zone_id")
        .agg(
            F.max("open_hour").alias("open_hour"),
            F.map_from_entries(F.collect_list(history_entry)).alias("count_by_age"),
            F.max_by("bucket", "open_hour").alias("bucket"),
            *_merge_agg_exprs(),
        )
        .selectExpr(
            "zone_id",
            "open_hour",
            "count_by_age[0] AS open_count",
            f"transform(sequence({HISTORY_HOURS}, 1), age -> coalesce(count_by_age[age], 0)) AS history",
            "coalesce(bucket, open_hour) AS bucket",
            "last_seq",
            "n_messages",
            "n_late",
        )
    )


def with_online_features(state: DataFrame) -> DataFrame:
    """Add calendar features from each zone's last write and history features from its closed hours."""
    return state.withColumns(
        all_features(SERVING_SPEC, "bucket", "element_at(history, -{})".format)
    )


def online_rows(state: DataFrame) -> DataFrame:
    """Return the online feature store row for each zone."""
    return with_online_features(state).select(
        "zone_id", "bucket", *ONLINE_SPEC.feature_types
    )


def get_feature_writes(
    aggregates: DataFrame, spec: FeatureSpec = ONLINE_SPEC
) -> DataFrame:
    """Return every distinct online row written by the aggregated messages, including superseded ones."""
    return (
        with_lagged_counts(aggregates, "open_hour", "trip_count", spec.offsets)
        .filter(_has_feature_write())
        .withColumns(all_features(spec, "bucket", "past_{}".format))
        .select(
            "zone_id",
            "open_hour",
            "bucket",
            "first_seq",
            "last_seq",
            *spec.feature_types,
        )
    )


def merge_feature_writes(writes: DataFrame) -> DataFrame:
    """Merge writes of the same row that span several batches. Their feature values are identical."""
    return writes.groupBy("zone_id", "open_hour", "bucket").agg(
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        *(F.expr(f"min({name}) AS {name}") for name in ONLINE_SPEC.feature_types),
    )


def get_open_hours(aggregates: DataFrame) -> DataFrame:
    """Return each hour that was open during the batch, with its count so far and its history features."""
    return (
        with_lagged_counts(
            _aggregate_by_open_hour(aggregates),
            "open_hour",
            "trip_count",
            TRAINING_SPEC.offsets,
        )
        .filter("NOT was_closed")
        .withColumns(history_features(TRAINING_SPEC, "past_{}".format))
        .select("zone_id", "open_hour", "trip_count", *TRAINING_SPEC.history_types)
    )


def get_closed_hours(aggregates: DataFrame) -> DataFrame:
    """Return the hours closed by the aggregated messages, zero-filling up to the last week of each gap."""
    hour_window = Window.partitionBy("zone_id").orderBy("open_hour")
    hours_to_next = F.col("jump")
    hours_back = F.col("back")
    return (
        _aggregate_by_open_hour(aggregates)
        .filter("NOT was_closed")
        .withColumns(
            {
                "jump": hours_between(
                    F.col("open_hour"), F.lead("open_hour").over(hour_window)
                ),
                "closed_by_seq": F.lead("first_seq").over(hour_window),
            }
        )
        .filter(hours_to_next.isNotNull())
        .selectExpr(
            "*",
            f"explode(array_union(sequence(1, least(jump, {HISTORY_HOURS})), array(jump))) back",
        )
        .select(
            "zone_id",
            add_hours(F.col("open_hour"), hours_to_next - hours_back).alias(
                "time_bucket"
            ),
            F.when(hours_back == hours_to_next, F.col("trip_count"))
            .otherwise(0)
            .alias("trip_count"),
            "closed_by_seq",
        )
    )


def find_late_messages(
    messages: DataFrame, state: DataFrame | None = None
) -> DataFrame:
    """Filter valid, block-partitioned ``messages`` to the late ones, each with the open hour at arrival."""
    block_watermarks = messages.groupBy("zone_id", "block").agg(
        F.max("event_hour").alias("block_clock")
    )
    if state is not None:
        block_watermarks = block_watermarks.union(
            state.select("zone_id", F.lit(SENTINEL_BLOCK_ID), "open_hour")
        )
    prior_window = (
        Window.partitionBy("zone_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_watermarks = block_watermarks.select(
        "zone_id", "block", F.max("block_clock").over(prior_window).alias("inherited")
    )
    # Co-partition the watermarks with the messages to avoid shuffling a large batch again.
    return (
        _with_block_watermark(messages)
        .join(repartition_by_block(prior_watermarks), ["zone_id", "block"])
        .select(
            "seq",
            "zone_id",
            "event_hour",
            F.greatest("block_clock", "inherited").alias("open_hour"),
        )
        .filter("event_hour < open_hour")
        .withColumn(
            "hours_late", hours_between(F.col("event_hour"), F.col("open_hour"))
        )
    )


def with_lagged_counts(
    df: DataFrame, hour_col: str, count_col: str, offsets: list[int]
) -> DataFrame:
    """Add ``past_n``, the zone's sum of ``count_col`` n hours earlier. Missing hours count as 0."""
    window_template = "PARTITION BY zone_id ORDER BY hour_no RANGE BETWEEN {0} PRECEDING AND {0} PRECEDING"
    return df.withColumn("hour_no", to_hour_index(F.col(hour_col))).selectExpr(
        "*",
        *(
            f"coalesce(sum({count_col}) OVER ({window_template.format(n)}), 0) AS past_{n}"
            for n in offsets
        ),
    )


def _with_block_watermark(messages: DataFrame) -> DataFrame:
    """Add ``block_clock``, the running maximum event hour within each zone and block."""
    running_window = (
        Window.partitionBy("zone_id", "block")
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return messages.withColumn("block_clock", F.max("event_hour").over(running_window))


def _state_to_runs(state: DataFrame) -> DataFrame:
    """Explode state into one row for the open hour, with the zone's totals, and one per non-empty closed hour."""
    return (
        state.selectExpr(
            "*",
            "posexplode(reverse(array_append(history, open_count))) AS (age, trip_count)",
        )
        .filter("age = 0 OR trip_count > 0")
        .withColumn("bucket", add_hours(F.col("open_hour"), -F.col("age")))
        .selectExpr(
            "zone_id",
            f"{SENTINEL_BLOCK_ID} AS block",
            "bucket AS block_clock",
            "bucket",
            "trip_count",
            "if(age = 0, n_messages, 0) AS n_messages",
            "if(age = 0, n_late, 0) AS n_late",
            "age > 0 AS was_closed",
        )
    )


def _merge_agg_exprs() -> list[Column]:
    agg_funcs = {
        "trip_count": "sum",
        "n_messages": "sum",
        "n_late": "sum",
        "first_seq": "min",
        "last_seq": "max",
        "was_closed": "bool_or",
    }
    return [F.expr(f"{func}({name}) AS {name}") for name, func in agg_funcs.items()]


def _aggregate_by_open_hour(aggregates: DataFrame, *extra_aggs: Column) -> DataFrame:
    return aggregates.groupBy("zone_id", "open_hour").agg(
        *_merge_agg_exprs(), *extra_aggs
    )


def _has_feature_write() -> Column:
    """Return a predicate that is false for counts from prior state and for dropped late messages."""
    return F.expr("last_seq IS NOT NULL AND trip_count > 0")
