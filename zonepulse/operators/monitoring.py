"""Streaming health metrics: progress, freshness, latency and skew against the batch counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.wallclock import bucket_start, hours_between, to_second_index
from zonepulse.functions.zones import is_city_zone
from zonepulse.operators.messages import decode_messages, filter_valid_messages
from zonepulse.operators.ordering import SENTINEL_BLOCK_ID, with_running_totals
from zonepulse.operators.profiles import compute_zone_quantiles
from zonepulse.operators.zone_state import with_lagged_counts
from zonepulse.spec import FIRST_ZONE, LAST_ZONE, TRAINING_SPEC

REPORT_INTERVAL = 10_000


def compute_zone_freshness(messages: DataFrame) -> DataFrame:
    """Classify each city zone's served row as 'missing', 'ahead', 'stale' or 'current'.

    Freshness is measured against the hour in which the topic last received any message.
    """
    served = (
        filter_valid_messages(decode_messages(messages))
        .filter(is_city_zone())
        .groupBy("zone_id")
        .agg(
            F.max_by("event_hour", "seq").alias("bucket"),
            F.max("event_hour").alias("open_hour"),
            F.max_by("received_at", "seq").alias("last_received_at"),
        )
    )
    reference_hour = F.col("clock")
    bucket = F.col("bucket")
    status = (
        F.when(bucket.isNull(), "missing")
        .when(F.col("open_hour") > reference_hour, "ahead")
        .when(bucket < reference_hour, "stale")
        .otherwise("current")
    )
    return (
        messages.sparkSession.range(FIRST_ZONE, LAST_ZONE + 1, numPartitions=1)
        .toDF("zone_id")
        .join(served, "zone_id", "left")
        .withColumn(
            "clock", messages.agg(F.max(bucket_start(F.col("received_at")))).scalar()
        )
        .select(
            "zone_id",
            status.alias("status"),
            "bucket",
            "open_hour",
            "last_received_at",
            hours_between(bucket, reference_hour).alias("hours_behind"),
        )
    )


def compute_message_delays(valid_messages: DataFrame) -> DataFrame:
    """Compute per-zone quantiles of the delay from event time to arrival, in whole seconds."""
    delay = to_second_index(F.col("received_at")) - to_second_index(F.col("event_time"))
    return compute_zone_quantiles(valid_messages, delay, "n_messages", "max_delay")


def compute_serving_skew(message_counts: DataFrame) -> DataFrame:
    """Measure the per-zone skew between served and batch lag features caused by late messages.

    A late message overcounts the hour that was open when it arrived and undercounts its event hour.
    The gap in a lag feature is the net count error of the hour that the lag refers to.
    """
    count_deltas = (
        message_counts.selectExpr(
            "zone_id",
            "stack(2, open_hour, n_late, true, bucket, -n_late, false) AS (hour, surplus, was_open)",
        )
        .groupBy("zone_id", "hour")
        .agg(
            F.sum("surplus").alias("surplus"),
            F.sum(F.when(F.col("was_open"), F.col("surplus"))).alias("n_late"),
            F.bool_or("was_open").alias("was_open"),
        )
    )
    gaps = [f"abs(past_{n})" for n in TRAINING_SPEC.lags]
    return (
        with_lagged_counts(count_deltas, "hour", "surplus", list(TRAINING_SPEC.lags))
        .filter("was_open")
        .selectExpr(
            "zone_id",
            "n_late",
            f"{' + '.join(gaps)} AS gap",
            f"greatest({', '.join(gaps)}) AS worst",
        )
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("n_hours"),
            F.count_if(F.col("gap") > 0).alias("n_skewed_hours"),
            F.sum("gap").alias("total_gap"),
            F.max("worst").alias("max_gap"),
            F.sum("n_late").alias("n_late"),
        )
    )


def update_zone_totals(
    decoded: DataFrame, previous_totals: DataFrame | None
) -> DataFrame:
    """Return cumulative message counts for the zones in ``decoded``. Invalid messages count under a null zone."""
    totals = decoded.selectExpr("zone_id", "1L AS n_messages", "true AS touched")
    if previous_totals is not None:
        totals = totals.unionByName(previous_totals, allowMissingColumns=True)
    return (
        totals.groupBy("zone_id")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.bool_or("touched").alias("touched"),
        )
        .filter("touched")
        .drop("touched")
    )


def build_progress_reports(
    decoded: DataFrame,
    previous_totals: DataFrame | None,
    interval: int = REPORT_INTERVAL,
) -> DataFrame:
    """Report running totals after every ``interval`` valid messages and at the last valid message.

    ``decoded`` must have a ``block`` column. ``previous_totals`` holds the ``update_zone_totals``
    counts for all earlier messages. A final partial report shares its ``report_no`` with the next
    full report, which supersedes it.
    """

    def to_increments(
        df: DataFrame, valid: str = "0", new_zone: str = "0", invalid: str = "0"
    ) -> DataFrame:
        return df.selectExpr(
            "block",
            "seq",
            f"{valid} AS valid",
            f"{new_zone} AS debut",
            f"{invalid} AS invalid",
        )

    valid_messages = filter_valid_messages(decoded)
    first_seen = valid_messages.groupBy("zone_id").agg(
        F.min("block").alias("block"), F.min("seq").alias("seq")
    )
    increments = to_increments(
        decoded, valid="nvl2(zone_id, 1, 0)", invalid="nvl2(zone_id, 0, 1)"
    )
    if previous_totals is not None:
        first_seen = first_seen.join(previous_totals, "zone_id", "left_anti")
        initial_totals = previous_totals.selectExpr(
            f"{SENTINEL_BLOCK_ID} AS block",
            "sum(nvl2(zone_id, n_messages, 0)) AS valid",
            "count(zone_id) AS debut",
            "sum(nvl2(zone_id, 0, n_messages)) AS invalid",
        )
        increments = increments.unionByName(initial_totals, allowMissingColumns=True)
    increments = increments.unionByName(to_increments(first_seen, new_zone="1"))
    totals = {"n_processed": "valid", "n_zones": "debut", "n_rejected": "invalid"}
    is_last = F.col("seq") == valid_messages.agg(F.max("seq")).scalar()
    return (
        with_running_totals(increments, ["seq", "valid"], totals)
        .filter("seq IS NOT NULL AND valid = 1")
        .filter((F.col("n_processed") % interval == 0) | is_last)
        .selectExpr(
            f"(n_processed - 1) div {interval} AS report_no",
            "n_processed",
            "seq",
            "n_zones",
            "n_rejected",
        )
    )
