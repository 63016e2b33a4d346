"""Batch jobs for the trip topic: publish messages, validate them, and rebuild the feature store."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.operators.messages import (
    decode_in_blocks,
    decode_messages,
    count_messages_per_hour,
    build_replay_messages,
    drop_valid_payloads,
    filter_valid_messages,
)
from zonepulse.operators.serving import build_store_entries
from zonepulse.operators.trips import filter_usable_trips
from zonepulse.operators.zone_state import (
    LatePolicy,
    get_latest_state,
    aggregate_messages,
)
from zonepulse.sources.tables import write_table
from zonepulse.sources.topics import read_messages, send_messages
from zonepulse.sources.trips import RECENT_TRIPS, open_trip_folder
from zonepulse.streaming.outputs import FEATURE_STORE

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    """Counts of published messages and their distinct event-time hours."""

    n_messages: int
    n_hours: int


def publish(spark: SparkSession, replay_folder: str, topic: str) -> PublishReport:
    """Append one message per usable trip in ``replay_folder`` to ``topic``, in time order."""
    trip_files = open_trip_folder(spark, replay_folder, RECENT_TRIPS)
    trips_df = filter_usable_trips(trip_files.rows)
    n_messages, n_hours = (
        count_messages_per_hour(trips_df).agg(F.sum("n_events"), F.count("*")).first()
    )
    if not n_messages:
        trip_files.require_any()
    report = PublishReport(n_messages or 0, n_hours)
    send_messages(build_replay_messages(trips_df, report.n_messages), topic)
    log.info("%s", report)
    return report


def validate_messages(spark: SparkSession, topic: str, output_folder: str) -> DataFrame:
    """Decode all retained messages, write them to a table partitioned by status, and return it.

    Invalid messages are quarantined with their raw payloads in the partitions other than 'ok'.
    """
    decoded_df = drop_valid_payloads(decode_messages(read_messages(spark, topic)))
    return write_table(
        decoded_df, output_folder, "decoded_messages", partition_by=["status"]
    )


def rebuild_store(
    spark: SparkSession,
    topic: str,
    store_path: str,
    late_policy: LatePolicy = LatePolicy.FOLD,
) -> DataFrame:
    """Upsert each zone's latest online features from all retained messages, and return the feature store."""
    valid_df = filter_valid_messages(decode_in_blocks(read_messages(spark, topic)))
    state_df = get_latest_state(aggregate_messages(valid_df, policy=late_policy))
    FEATURE_STORE.table(spark, store_path).upsert(build_store_entries(state_df))
    return FEATURE_STORE.read(spark, store_path)
