"""Decode trip messages and build replay messages from recorded trips."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.functions import payloads
from zonepulse.functions.wallclock import bucket_start, to_second_index
from zonepulse.operators.ordering import (
    RangeBlocks,
    repartition_by_block,
    with_running_totals,
)
from zonepulse.session import get_parallelism

VALID_STATUS = "ok"

# Maximum number of identical trips exploded from a single row.
MAX_PIECE = 1_000_000


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``status``, plus ``zone_id``, ``event_time`` and ``event_hour`` for valid messages.

    The status is the first failed check ('bad_json', 'bad_zone', 'bad_time'), or 'ok' if all pass.
    """
    payload = F.col("payload")
    zone_width = F.col("zone_width")
    parsed_payload = F.col("sealed")
    is_canonical = zone_width.isNotNull()
    canonical_zone, canonical_time = payloads.parse_canonical_payload(
        payload, zone_width
    )
    parsed_zone, parsed_time = payloads.extract_parsed_fields(parsed_payload)
    parsed_columns = {
        "is_json": is_canonical
        | payloads.is_single_json_object(payload, parsed_payload),
        "zone": F.when(is_canonical, canonical_zone).otherwise(parsed_zone),
        "time": F.when(is_canonical, canonical_time).otherwise(parsed_time),
    }
    result_expr = f"""struct(
        CASE WHEN is_json IS NOT TRUE THEN 'bad_json'
             WHEN zone IS NULL THEN 'bad_zone'
             WHEN time IS NULL THEN 'bad_time'
             ELSE '{VALID_STATUS}' END AS status,
        if(is_json AND time IS NOT NULL, zone, NULL) AS zone_id,
        if(is_json AND zone IS NOT NULL, time, NULL) AS event_time
    )"""
    # The inline() generator blocks predicate pushdown. Without it, every filter would repeat the parsing.
    return (
        messages.withColumn("zone_width", payloads.canonical_zone_width(payload))
        .withColumn(
            "sealed", F.when(~is_canonical, payloads.parse_with_checksum(payload))
        )
        .withColumns(parsed_columns)
        .selectExpr(*messages.columns, f"inline(array({result_expr}))")
        .withColumn("event_hour", bucket_start(F.col("event_time")))
    )


def decode_in_blocks(messages: DataFrame) -> DataFrame:
    """Decode messages and range-partition them into blocks by ``seq``. Only invalid ones keep their payload.

    There is a single shuffle. It runs after decoding, when the rows are narrow, unless the input has
    so few partitions that decoding first would leave most tasks idle.
    """
    partition_ids = messages.select(F.spark_partition_id().alias("source"))
    n_messages, n_input_partitions = partition_ids.selectExpr(
        "count(*)", "coalesce(max(source) + 1, 0)"
    ).first()
    blocks = RangeBlocks(messages, F.col("seq"), n_messages)
    labelled = blocks.label(messages)
    if 2 * n_input_partitions <= blocks.count:
        return drop_valid_payloads(
            decode_messages(repartition_by_block(labelled, blocks.count))
        )
    return repartition_by_block(
        drop_valid_payloads(decode_messages(labelled)), blocks.count
    )


@contextmanager
def decoded_once(batch: DataFrame) -> Iterator[tuple[DataFrame, RangeBlocks]]:
    """Read a micro-batch once and yield its cached, narrow decoded rows and their ``seq`` range blocks."""
    n_tasks = get_parallelism(batch.sparkSession)
    if 2 * batch.rdd.getNumPartitions() <= n_tasks:
        batch = batch.repartition(n_tasks, "seq")
    decoded = drop_valid_payloads(decode_messages(batch)).drop("event_time").persist()
    try:
        yield decoded, RangeBlocks(decoded, F.col("seq"), decoded.count())
    finally:
        decoded.unpersist()


def drop_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Null out the payload of valid messages, since only quarantined messages need it."""
    return decoded.withColumn(
        "payload", F.when(F.col("status") != VALID_STATUS, F.col("payload"))
    )


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("status") == VALID_STATUS)


def filter_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return invalid messages with their payload and rejection reason, in the quarantine schema."""
    return decoded.filter(F.col("status") != VALID_STATUS).select(
        "seq", "received_at", "payload", "status"
    )


def count_messages_per_hour(trips: DataFrame) -> DataFrame:
    return trips.groupBy(bucket_start(F.col("pickup_time")).alias("event_hour")).agg(
        F.count("*").alias("n_events")
    )


def compute_hourly_totals(trips: DataFrame) -> DataFrame:
    """Return the hourly and cumulative counts of messages published by a replay of ``trips``."""
    hourly_counts = count_messages_per_hour(trips).withColumn(
        "block", F.year("event_hour")
    )
    return with_running_totals(
        hourly_counts, ["event_hour"], {"n_published": "n_events"}
    ).drop("block")


def build_replay_messages(trips: DataFrame, n_trips: int) -> DataFrame:
    """Build a message for each of the ``n_trips`` trips, with a 1-based ``position`` ordered by time and zone.

    The output is sorted and evenly range-partitioned by position. Identical trips are shuffled as one
    row with a count. That row is split into chunks at fixed position boundaries, and each chunk is
    exploded only in its target partition, so even heavily duplicated trips cause no skew.
    """
    n_partitions = get_parallelism(trips.sparkSession)
    rows_per_partition = max(n_trips, 1) / n_partitions
    chunks_per_partition = math.ceil(rows_per_partition / MAX_PIECE)
    size = math.ceil(rows_per_partition / chunks_per_partition)

    blocks = RangeBlocks(trips, to_second_index(F.col("pickup_time")), n_trips)
    trip_counts = blocks.label(trips.groupBy("pickup_time", "zone_id").count())
    first = F.col("last") - F.col("count") + 1
    last = F.col("last")
    chunk = F.col("piece")
    positions = F.sequence(
        F.greatest(first, chunk * size + 1), F.least(last, (chunk + 1) * size)
    )
    return (
        with_running_totals(trip_counts, ["pickup_time", "zone_id"], {"last": "count"})
        .withColumn(
            "piece",
            F.expr(
                f"explode(sequence((last - count) div {size}, (last - 1) div {size}))"
            ),
        )
        .repartitionById(n_partitions, F.expr(f"int(piece div {chunks_per_partition})"))
        .sortWithinPartitions(last, chunk)
        .withColumn(
            "payload", payloads.encode_payload(F.col("zone_id"), F.col("pickup_time"))
        )
        .select(
            F.explode(positions).alias("position"),
            "zone_id",
            F.col("pickup_time").alias("event_time"),
            "payload",
        )
    )
