"""Serve predictions from the feature store to clients and the dashboard."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse import schemas
from zonepulse.functions.zones import is_city_zone
from zonepulse.model.ensemble import Ensemble
from zonepulse.operators import dashboard
from zonepulse.operators.messages import decode_in_blocks, filter_valid_messages
from zonepulse.operators.service_quality import (
    reconstruct_served_predictions,
    compute_daily_quality,
)
from zonepulse.operators.serving import BATCH_ENDPOINT, build_responses, parse_requests
from zonepulse.operators.zone_state import get_feature_writes, aggregate_messages
from zonepulse.session import create_summary_df, create_scratch_dir
from zonepulse.sources.files import join
from zonepulse.sources.sinks import KeyedTable
from zonepulse.sources.tables import write_table
from zonepulse.sources.zones import read_zones
from zonepulse.spec import SERVING_SPEC
from zonepulse.streaming.outputs import FEATURE_STORE

_HISTORY_KEYS = ["session_id", "zone_id"]


def current_predictions(
    spark: SparkSession, store_path: str, model_path: str
) -> DataFrame:
    """Return each zone's online features and prediction. A single read ensures both refer to the same hour."""
    return Ensemble.load(spark, model_path).serve(FEATURE_STORE.read(spark, store_path))


def serve_requests(
    requests_df: DataFrame, store_path: str, model_path: str
) -> DataFrame:
    """Build responses for a request log. Each zone is scored once, regardless of how often it is requested."""
    predictions_df = current_predictions(
        requests_df.sparkSession, store_path, model_path
    )
    return build_responses(
        parse_requests(requests_df),
        predictions_df.select("zone_id", "bucket", "predicted_trip_count"),
    )


def predict_zones(
    spark: SparkSession, zones: str, store_path: str, model_path: str
) -> DataFrame:
    """Answer one request for the comma-separated ``zones``, in the order in which it names them."""
    request_df = create_summary_df(
        spark,
        [{"request_id": 0, "endpoint": BATCH_ENDPOINT, "zones": zones}],
        schemas.REQUESTS,
    )
    if parse_requests(request_df).first().zone_ids is None:
        raise ValueError(f"{zones!r} is not a comma-separated list of zone ids.")
    return (
        serve_requests(request_df, store_path, model_path)
        .orderBy("position")
        .drop("request_id", "position")
    )


def report_service_quality(
    requests_df: DataFrame, messages_df: DataFrame, model_path: str, output_folder: str
) -> DataFrame:
    """Write daily availability, staleness and error metrics per zone for predictions as of request time."""
    spark = requests_df.sparkSession
    model = Ensemble.load(spark, model_path)
    scratch_dir = create_scratch_dir(spark, "quality")
    valid_df = filter_valid_messages(decode_in_blocks(messages_df)).select(
        "block", "seq", "received_at", "zone_id", "event_hour"
    )
    valid_df = write_table(valid_df, scratch_dir, "messages")
    counts_df = write_table(aggregate_messages(valid_df), scratch_dir, "tally")
    lookups_df = parse_requests(requests_df).select(
        "requested_at", F.explode("zone_ids").alias("zone_id")
    )
    predictions_df = model.serve(get_feature_writes(counts_df, SERVING_SPEC))
    served_df = reconstruct_served_predictions(
        write_table(lookups_df, scratch_dir, "lookups"), valid_df, predictions_df
    )
    by_zone_hour = counts_df.groupBy("zone_id", F.col("bucket").alias("time_bucket"))
    actuals_df = by_zone_hour.agg(F.sum("n_messages").alias("trip_count"))
    return write_table(
        compute_daily_quality(served_df, actuals_df), output_folder, "service_quality"
    )


def upsert_prediction_history(polls_df: DataFrame, store_path: str) -> DataFrame:
    """Upsert ``polls_df`` into the prediction history table and return the updated history.

    All rows for a session and zone are rewritten together, retaining only the latest eight hourly buckets.
    """
    table = KeyedTable(
        polls_df.sparkSession,
        join(store_path, "prediction_history"),
        schemas.HISTORY,
        _HISTORY_KEYS,
    )
    if table.latest_version() is not None:
        existing_df = table.read().join(
            polls_df.select(_HISTORY_KEYS).distinct(), _HISTORY_KEYS, "left_semi"
        )
        polls_df = polls_df.unionByName(existing_df, allowMissingColumns=True)
    table.upsert(dashboard.build_prediction_history(polls_df))
    return table.read()


class Dashboard:
    """Dashboard tables for a single refresh."""

    def __init__(
        self, predictions_df: DataFrame, history_df: DataFrame, zones: DataFrame
    ):
        self._predictions = predictions_df
        self._history = history_df
        self._zones = zones

    def top_zones(self) -> DataFrame:
        return dashboard.get_top_predicted_zones(self._predictions, self._zones)

    def timeline(self) -> DataFrame:
        return dashboard.build_prediction_timeline(self._predictions)

    def predicted_vs_actual(self) -> DataFrame:
        return dashboard.predicted_vs_actual(self._history, self._predictions)

    def zone_comparison(self, zone_ids: Sequence[int] | None = None) -> DataFrame:
        return dashboard.zone_comparison(
            self._history, self._predictions, self._zones, zone_ids
        )


def refresh_dashboard(
    spark: SparkSession,
    store_path: str,
    model_path: str,
    zones_path: str,
    session_id: int = 0,
) -> Dashboard:
    """Score all city zones, upsert the predictions into the session's hourly history, and return the dashboard."""
    zones = read_zones(spark, zones_path)
    predictions_df = current_predictions(spark, store_path, model_path).filter(
        is_city_zone()
    )
    poll_df = predictions_df.select(
        F.lit(session_id).cast("bigint").alias("session_id"),
        "zone_id",
        F.col("bucket").alias("time_bucket"),
        F.lit(time.time_ns()).alias("poll_id"),
        "predicted_trip_count",
    )
    history_df = upsert_prediction_history(poll_df, store_path).filter(
        F.col("session_id") == session_id
    )
    return Dashboard(predictions_df, history_df, zones)
