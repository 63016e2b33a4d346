"""Stream progress reporting that is independent of micro-batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from zonepulse import schemas
from zonepulse.operators.messages import decoded_once
from zonepulse.operators.monitoring import (
    REPORT_INTERVAL,
    build_progress_reports,
    update_zone_totals,
)
from zonepulse.sources.files import join
from zonepulse.sources.sinks import KeyedTable
from zonepulse.streaming.runner import start_stream


def get_activity_table(spark: SparkSession, store: str) -> KeyedTable:
    """Return the table of progress reports that ``track_activity`` writes to ``store``."""
    return KeyedTable(
        spark, join(store, "activity"), schemas.ACTIVITY, keys=["report_no"]
    )


def track_activity(
    messages: DataFrame,
    store: str,
    report_interval: int = REPORT_INTERVAL,
    live: bool = False,
) -> StreamingQuery:
    """Start a query that records the number of messages processed, zones seen and messages rejected.

    A report is written every ``report_interval`` messages and at the end of the input.
    """
    spark = messages.sparkSession
    reports_table = get_activity_table(spark, store)
    totals_table = KeyedTable(
        spark, join(store, "zone_totals"), schemas.ZONE_TOTALS, keys=["zone_id"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_totals = totals_table.read_before(batch_id)
        with decoded_once(batch_df) as (decoded_df, blocks):
            labelled_df = blocks.label(decoded_df.select("seq", "status", "zone_id"))
            totals_table.upsert(
                update_zone_totals(labelled_df, previous_totals), version=batch_id
            )
            reports_table.upsert(
                build_progress_reports(labelled_df, previous_totals, report_interval),
                version=batch_id,
            )

    return start_stream(messages, write_batch, store, "activity", live)
