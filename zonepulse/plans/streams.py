"""Queries on the trip topic. ``stream_*`` functions run a streaming query over all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse import schemas
from zonepulse.functions.wallclock import bucket_start
from zonepulse.jobs.hourly import preprocess
from zonepulse.jobs.live import replay
from zonepulse.jobs.messages import publish, rebuild_store, validate_messages
from zonepulse.operators import monitoring
from zonepulse.operators.messages import (
    decode_messages,
    compute_hourly_totals,
    filter_valid_messages,
)
from zonepulse.operators.trips import filter_usable_trips
from zonepulse.operators.zone_state import LatePolicy
from zonepulse.plans.dataset import Dataset
from zonepulse.session import create_scratch_dir
from zonepulse.sources.files import join
from zonepulse.sources.tables import read_table
from zonepulse.sources.topics import read_message_stream
from zonepulse.sources.trips import RECENT_TRIPS, open_trip_folder, read_trip_stream
from zonepulse.spec import ONLINE_SPEC
from zonepulse.streaming import counts, outputs
from zonepulse.streaming.activity import get_activity_table, track_activity
from zonepulse.streaming.consumer import ZoneConsumer

_ONLINE_COLUMNS = ["zone_id", "bucket", *ONLINE_SPEC.feature_types]


def publish_trip_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the recent trips to a new topic and return the messages, numbered in event-time order."""
    topic_path = join(create_scratch_dir(spark, "publish"), "topic")
    publish(spark, data_dir, topic_path)
    return read_table(spark, topic_path, schemas.PUBLISHED_MESSAGES).select(
        F.col("seq").alias("position"),
        "zone_id",
        "event_time",
        bucket_start(F.col("event_time")).alias("event_hour"),
        "payload",
    )


def replay_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and consume the recent trips, returning each hour's live prediction and actual count."""
    return replay(
        spark,
        data_dir,
        Dataset(spark, data_dir).model_path,
        create_scratch_dir(spark, "replay"),
    ).hours


def replay_hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count and cumulative total for each hour of the replay."""
    return compute_hourly_totals(
        filter_usable_trips(open_trip_folder(spark, data_dir, RECENT_TRIPS).rows)
    )


def decode_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's zone and event time, or the reason it was quarantined."""
    decoded_df = validate_messages(
        spark, Dataset(spark, data_dir).topic, create_scratch_dir(spark, "decode")
    )
    return decoded_df.select("seq", "status", "zone_id", "event_time", "event_hour")


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid messages in the stream by zone and event hour."""
    store_dir = create_scratch_dir(spark, "stream")
    counts.count_messages(
        _read_topic_stream(spark, data_dir), store_dir
    ).awaitTermination()
    return counts.get_counts_table(spark, store_dir, counts.MESSAGE_COUNTS).read()


def stream_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly counts incrementally as trip files arrive."""
    store_dir = create_scratch_dir(spark, "stream")
    counts.count_trips_from_files(
        read_trip_stream(spark, data_dir), store_dir
    ).awaitTermination()
    return counts.get_counts_table(spark, store_dir, counts.TRIP_COUNTS).read()


def stream_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report processed messages, distinct zones and rejected messages every 10,000 messages and at the end."""
    store_dir = create_scratch_dir(spark, "stream")
    track_activity(_read_topic_stream(spark, data_dir), store_dir).awaitTermination()
    return get_activity_table(spark, store_dir).read().drop("report_no")


def stream_zone_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's open hour, its count, and the counts of the preceding 168 closed hours."""
    consumer = ZoneConsumer(spark, create_scratch_dir(spark, "stream"), outputs=[])
    consumer.start(_read_topic_stream(spark, data_dir)).awaitTermination()
    return consumer.state.read().select(
        "zone_id", "open_hour", "open_count", "history", "last_seq"
    )


def stream_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's feature store row as of its latest message."""
    return _run_consumer(spark, data_dir, outputs.FEATURE_STORE).select(_ONLINE_COLUMNS)


def stream_features_drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature store with late messages dropped, plus counted and dropped totals per zone."""
    consumer = ZoneConsumer(
        spark, create_scratch_dir(spark, "stream"), late_policy=LatePolicy.DROP
    )
    consumer.start(_read_topic_stream(spark, data_dir)).awaitTermination()
    totals_df = consumer.state.read().selectExpr(
        "zone_id", "n_messages - n_late AS n_counted", "n_late AS n_dropped"
    )
    return (
        consumer.read(outputs.FEATURE_STORE)
        .select(_ONLINE_COLUMNS)
        .join(totals_df, "zone_id")
    )


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's closed hours, with gaps zero-filled."""
    return _run_consumer(spark, data_dir, outputs.CLOSED_HOURS)


def stream_feature_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct row written to the feature store, with its first and last message sequence numbers."""
    return _run_consumer(spark, data_dir, outputs.FEATURE_LOG)


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each late message with the open hour it was counted in instead of its event hour."""
    return _run_consumer(spark, data_dir, outputs.LATE_MESSAGES)


def stream_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream with the saved model and return each zone's current prediction."""
    return _run_consumer(spark, data_dir, outputs.PREDICTIONS).drop("last_seq")


def stream_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest streaming prediction for each of a zone's eight most recent hours."""
    return _run_consumer(spark, data_dir, outputs.PREDICTION_LOG)


def stream_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from the stored hourly series and return the count and history of every hour that was open."""
    store_dir = create_scratch_dir(spark, "stream")
    consumer = ZoneConsumer(spark, store_dir, [outputs.OPEN_HOURS])
    consumer.warm_start(preprocess(spark, data_dir, store_dir).table)
    consumer.start(_read_topic_stream(spark, data_dir)).awaitTermination()
    return consumer.read(outputs.OPEN_HOURS)


def rebuild_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the feature store in one batch and return its keys, JSON values and selected parsed fields."""
    return rebuild_store(
        spark, Dataset(spark, data_dir).topic, create_scratch_dir(spark, "store")
    ).select(
        "zone_id",
        "store_key",
        "store_value",
        F.get_json_object("store_value", "$.bucket").alias("bucket_text"),
        "lag_1",
        "lag_168",
        "rolling_mean_6",
        "last_seq",
    )


def stale_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each city zone's online row is missing, ahead of the current hour, stale or current."""
    return monitoring.compute_zone_freshness(Dataset(spark, data_dir).messages())


def online_offline_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the per-zone skew that late messages cause between online and batch lag features."""
    return monitoring.compute_serving_skew(Dataset(spark, data_dir).tally())


def approx_message_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's message delay in seconds, to help choose a late-data policy."""
    return monitoring.compute_message_delays(
        filter_valid_messages(decode_messages(Dataset(spark, data_dir).messages()))
    )


def _read_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_message_stream(spark, Dataset(spark, data_dir).topic)


def _run_consumer(
    spark: SparkSession, data_dir: str, output: outputs.OutputTable
) -> DataFrame:
    model = (
        Dataset(spark, data_dir).model
        if output in outputs.MODEL_DEPENDENT_OUTPUTS
        else None
    )
    consumer = ZoneConsumer(
        spark, create_scratch_dir(spark, "stream"), [output], model=model
    )
    consumer.start(_read_topic_stream(spark, data_dir)).awaitTermination()
    return consumer.read(output)
