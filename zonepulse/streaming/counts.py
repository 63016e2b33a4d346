"""Streaming pickup counts per zone and event-time hour, computed from messages or trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from zonepulse import schemas
from zonepulse.operators.messages import decode_messages, filter_valid_messages
from zonepulse.operators.series import count_events
from zonepulse.operators.trips import filter_usable_trips
from zonepulse.sources.files import join
from zonepulse.sources.sinks import KeyedTable
from zonepulse.streaming.runner import start_stream

MESSAGE_COUNTS = "message_counts"
TRIP_COUNTS = "trip_counts"


def get_counts_table(spark: SparkSession, store: str, table_name: str) -> KeyedTable:
    """Return a counts table in ``store``. ``table_name`` is ``MESSAGE_COUNTS`` or ``TRIP_COUNTS``."""
    return KeyedTable(
        spark,
        join(store, table_name),
        schemas.HOURLY_SERIES,
        keys=["zone_id", "time_bucket"],
    )


def count_messages(
    messages: DataFrame, store: str, live: bool = False
) -> StreamingQuery:
    """Count valid messages by zone and event-time hour, no matter how late they arrive."""
    counts = count_events(
        filter_valid_messages(decode_messages(messages)), "event_time"
    )
    return _start_counts_upsert(counts, store, MESSAGE_COUNTS, live)


def count_trips_from_files(
    trips: DataFrame, store: str, live: bool = False
) -> StreamingQuery:
    """Count each file's usable trips once. No period filter is applied because more files may arrive."""
    return _start_counts_upsert(
        count_events(filter_usable_trips(trips), "pickup_time"),
        store,
        TRIP_COUNTS,
        live,
    )


def _start_counts_upsert(
    counts: DataFrame, store: str, table_name: str, live: bool
) -> StreamingQuery:
    """Start a query that upserts updated counts into the given table.

    No watermark is set because it would drop late rows; the state is only one count per zone-hour.
    Each batch upserts totals rather than increments, so retries are idempotent.
    """
    table = get_counts_table(counts.sparkSession, store, table_name)
    return start_stream(
        counts, lambda batch_df, _: table.upsert(batch_df), store, table_name, live
    )
