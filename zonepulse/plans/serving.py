"""Queries for the prediction service and the dashboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.jobs.messages import rebuild_store
from zonepulse.jobs.serving import (
    upsert_prediction_history,
    refresh_dashboard,
    report_service_quality,
    serve_requests,
)
from zonepulse.operators import dashboard, serving
from zonepulse.operators.messages import decode_messages, filter_valid_messages
from zonepulse.plans.dataset import Dataset
from zonepulse.session import create_scratch_dir

# Default zones to compare: a mix of high-volume, low-volume and placeholder zones.
DEFAULT_SELECTED_ZONES = (132, 117, 63, 224, 1, 110, 264, 265, 263)


def serve_batch_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each logged batch request, preserving the requested zone order."""
    return _serve_endpoint(spark, data_dir, serving.BATCH_ENDPOINT)


def serve_zone_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each logged single-zone request."""
    return _serve_endpoint(spark, data_dir, serving.ZONE_ENDPOINT).drop("position")


def lookup_batch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the online features for each zone in each logged request, to trace a response to its inputs."""
    dataset = Dataset(spark, data_dir)
    return serving.build_responses(
        serving.parse_requests(dataset.requests()), dataset.online_rows()
    )


def missing_zone_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested zones that have no online row because they never received a valid message."""
    dataset = Dataset(spark, data_dir)
    valid_messages = filter_valid_messages(decode_messages(dataset.messages()))
    return serving.find_unserved_zones(
        serving.parse_requests(dataset.requests()), valid_messages
    )


def dashboard_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard, recording all predictions, and return the top 30 zones by predicted demand."""
    dataset = Dataset(spark, data_dir)
    store_dir = create_scratch_dir(spark, "store")
    rebuild_store(spark, dataset.topic, store_dir)
    return refresh_dashboard(
        spark, store_dir, dataset.model_path, dataset.zone_list
    ).top_zones()


def top_recent_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine zones with the most trips in their last six closed hours."""
    dataset = Dataset(spark, data_dir)
    return dashboard.get_top_recent_zones(dataset.online_rows(), dataset.zones())


def prediction_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's last three actual counts, followed by its current prediction."""
    dataset = Dataset(spark, data_dir)
    return dashboard.build_prediction_timeline(
        dataset.model.serve(dataset.online_rows())
    )


def prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the history: each session's latest prediction for every zone's eight most recent hours."""
    return upsert_prediction_history(
        Dataset(spark, data_dir).polls(), create_scratch_dir(spark, "store")
    )


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each session's predictions with the actual counts for each zone's last six closed hours."""
    dataset = Dataset(spark, data_dir)
    return dashboard.predicted_vs_actual(
        dashboard.build_prediction_history(dataset.polls()), dataset.online_rows()
    )


def zone_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the busiest zones per session, over the past five hours and the current prediction."""
    return picked_zone_comparison(spark, data_dir, picks=None).drop("position")


def picked_zone_comparison(
    spark: SparkSession,
    data_dir: str,
    picks: Sequence[int] | None = DEFAULT_SELECTED_ZONES,
) -> DataFrame:
    """Build the zone comparison for up to nine caller-selected zones, regardless of their volume."""
    dataset = Dataset(spark, data_dir)
    return dashboard.zone_comparison(
        dataset.polls(),
        dataset.model.serve(dataset.online_rows()),
        dataset.zones(),
        picks,
    )


def service_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per zone and day, how often responses were missing or for the wrong hour, and their prediction error."""
    dataset = Dataset(spark, data_dir)
    return report_service_quality(
        dataset.requests(),
        dataset.messages(),
        dataset.model_path,
        create_scratch_dir(spark, "report"),
    )


def _serve_endpoint(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    store_dir = create_scratch_dir(spark, "store")
    rebuild_store(spark, dataset.topic, store_dir)
    return serve_requests(
        dataset.requests().filter(F.col("endpoint") == endpoint),
        store_dir,
        dataset.model_path,
    )
