"""Point-in-time reconstruction of served predictions from the request log and trip messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.wallclock import bucket_start, to_second_index
from zonepulse.operators.ordering import RangeBlocks


def reconstruct_served_predictions(
    lookups: DataFrame, messages: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return each served ``bucket`` and ``predicted_trip_count`` with its ``n_lookups``, per zone and request hour.

    Each lookup is matched to the zone's highest-``seq`` message received by request time; if there is none, both
    values are null. ``predictions`` has one row per ``seq`` range that wrote the same online row. The as-of join
    is a running maximum, computed in time blocks so that a hot zone is distributed across all tasks.
    """
    message_events = messages.selectExpr(
        "zone_id", "received_at AS moment", "struct(seq, event_hour) AS message"
    )
    lookup_events = lookups.selectExpr(
        "zone_id", "requested_at AS moment", "1L AS n_lookups"
    )
    events = message_events.unionByName(lookup_events, allowMissingColumns=True)
    blocks = RangeBlocks(events, to_second_index(F.col("moment")), events.count())
    latest_message = F.max("message").alias("message")
    n_lookups = F.sum("n_lookups").alias("n_lookups")

    preceding_blocks = (
        Window.partitionBy("zone_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_latest = blocks.label(events).groupBy("zone_id", "block").agg(latest_message)
    prior_latest = block_latest.select(
        "zone_id", "block", F.max("message").over(preceding_blocks).alias("inherited")
    )
    running_window = (
        Window.partitionBy("zone_id", "block")
        .orderBy("moment")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lookup_counts = (
        blocks.label(events.groupBy("zone_id", "moment").agg(latest_message, n_lookups))
        .withColumn("message", F.max("message").over(running_window))
        .filter("n_lookups > 0")
        .join(prior_latest, ["zone_id", "block"], "left")
        .groupBy(
            "zone_id",
            bucket_start(F.col("moment")).alias("hour"),
            F.greatest("message", "inherited").alias("by"),
        )
        .agg(n_lookups)
    )
    join_cond = F.expr(
        "zone_id = served_zone AND by.event_hour = bucket AND by.seq BETWEEN first_seq AND last_seq"
    )
    return lookup_counts.join(
        predictions.withColumnRenamed("zone_id", "served_zone"), join_cond, "left"
    ).select(
        "zone_id",
        F.col("hour").alias("time_bucket"),
        "bucket",
        "predicted_trip_count",
        "n_lookups",
    )


def compute_daily_quality(
    served_predictions: DataFrame, actuals: DataFrame
) -> DataFrame:
    """Count missing, stale and ahead lookups per zone and day, and compute RMSE and MAE over answered lookups."""
    weight = F.col("n_lookups")
    bucket = F.col("bucket")
    hour = F.col("time_bucket")
    abs_error = F.abs(
        F.col("predicted_trip_count") - F.coalesce("trip_count", F.lit(0))
    )
    n_answered = F.sum(F.when(bucket.isNotNull(), weight))
    conditions = {
        "n_missing": bucket.isNull(),
        "n_stale": bucket < hour,
        "n_ahead": bucket > hour,
    }
    return (
        served_predictions.join(actuals, ["zone_id", "time_bucket"], "left")
        .groupBy("zone_id", hour.cast("date").alias("request_day"))
        .agg(
            F.sum(weight).alias("n_lookups"),
            *(
                F.sum(F.when(condition, weight).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
            F.sqrt(F.sum(weight * abs_error * abs_error) / n_answered).alias("rmse"),
            (F.sum(weight * abs_error) / n_answered).alias("mae"),
        )
    )
