"""The consumer's output tables and the transformations that populate them from each micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from zonepulse import schemas
from zonepulse.model.ensemble import Ensemble
from zonepulse.operators import zone_state
from zonepulse.operators.dashboard import build_prediction_history
from zonepulse.operators.serving import decode_entries, build_store_entries
from zonepulse.sources.files import join
from zonepulse.sources.sinks import AppendLog, KeyedTable
from zonepulse.spec import SERVING_SPEC


@dataclass(frozen=True)
class ZoneUpdate:
    """A micro-batch's valid messages, their aggregated counts, and the affected zones' state before and after it."""

    messages: DataFrame | None
    tally: DataFrame
    before: DataFrame | None
    after: DataFrame
    model: Ensemble | None


@dataclass(frozen=True)
class OutputTable:
    """An output table in the store. Rows are upserted if ``keys`` is set and appended otherwise.

    New rows overwrite existing rows with the same key. If ``merge`` is set, it selects the rows
    to write from the union of new and existing rows.
    """

    name: str
    schema: str
    rows: Callable[[ZoneUpdate], DataFrame]
    keys: tuple[str, ...] = ()
    reads_tally: bool = False
    present: Callable[[DataFrame], DataFrame] = lambda df: df
    merge: Callable[[DataFrame], DataFrame] | None = None

    def table(self, spark: SparkSession, store: str) -> KeyedTable | AppendLog:
        path = join(store, self.name)
        return (
            KeyedTable(spark, path, self.schema, self.keys)
            if self.keys
            else AppendLog(spark, path, self.schema)
        )

    def upsert(self, table: KeyedTable, update: ZoneUpdate) -> None:
        updates_df = self.rows(update)
        if self.merge:
            updates_df = self.merge(
                updates_df.unionByName(
                    table.read().join(update.after, "zone_id", "left_semi")
                )
            )
        table.upsert(updates_df)

    def read(self, spark: SparkSession, store: str) -> DataFrame:
        """Read the stored rows and apply the ``present`` transformation."""
        return self.present(self.table(spark, store).read())


def _predict_trip_counts(model: Ensemble, online_features: DataFrame) -> DataFrame:
    return model.serve(online_features).select(
        "zone_id", "bucket", "last_seq", "predicted_trip_count"
    )


def _get_latest_predictions(log: DataFrame) -> DataFrame:
    """Build the prediction history, treating the log as a single session that polled after every message."""
    polls = log.selectExpr(
        "0L AS session_id",
        "zone_id",
        "bucket AS time_bucket",
        "last_seq AS poll_id",
        "predicted_trip_count",
    )
    return (
        build_prediction_history(polls)
        .drop("session_id")
        .withColumnRenamed("poll_id", "last_seq")
    )


def _build_hourly_predictions(update: ZoneUpdate) -> DataFrame:
    """Return each hour's features as they were while the hour was open, with the unrounded prediction."""
    feature_writes = zone_state.get_feature_writes(update.tally, SERVING_SPEC).filter(
        "bucket = open_hour"
    )
    return update.model.predict(
        feature_writes.selectExpr(
            "zone_id", "bucket AS time_bucket", *SERVING_SPEC.feature_types
        )
    )


FEATURE_STORE = OutputTable(
    "feature_store",
    schemas.STORE_ENTRIES,
    lambda update: build_store_entries(update.after),
    keys=("store_key",),
    present=decode_entries,
)
FEATURE_LOG = OutputTable(
    "feature_log",
    schemas.FEATURE_LOG,
    lambda update: zone_state.get_feature_writes(update.tally),
    reads_tally=True,
    present=zone_state.merge_feature_writes,
)
OPEN_HOURS = OutputTable(
    "open_hours",
    schemas.OPEN_HOURS,
    lambda update: zone_state.get_open_hours(update.tally),
    keys=("zone_id", "open_hour"),
    reads_tally=True,
)
CLOSED_HOURS = OutputTable(
    "closed_hours",
    schemas.CLOSED_HOURS,
    lambda update: zone_state.get_closed_hours(update.tally),
    reads_tally=True,
)
LATE_MESSAGES = OutputTable(
    "late_messages",
    schemas.LATE_MESSAGES,
    lambda update: zone_state.find_late_messages(update.messages, update.before),
)
PREDICTIONS = OutputTable(
    "predictions",
    schemas.PREDICTIONS,
    lambda update: _predict_trip_counts(
        update.model, zone_state.with_online_features(update.after)
    ),
    keys=("zone_id",),
)
PREDICTION_LOG = OutputTable(
    "prediction_log",
    schemas.PREDICTIONS,
    lambda update: _predict_trip_counts(
        update.model, zone_state.get_feature_writes(update.tally, SERVING_SPEC)
    ),
    keys=("zone_id",),
    reads_tally=True,
    present=_get_latest_predictions,
    merge=lambda df: _get_latest_predictions(df)
    .withColumnRenamed("time_bucket", "bucket")
    .drop("rank"),
)
HOURLY_PREDICTIONS = OutputTable(
    "hourly_predictions",
    schemas.HOURLY_PREDICTIONS,
    _build_hourly_predictions,
    keys=("zone_id", "time_bucket"),
    reads_tally=True,
)

MODEL_DEPENDENT_OUTPUTS = (PREDICTIONS, PREDICTION_LOG, HOURLY_PREDICTIONS)
ALL_OUTPUTS = (
    FEATURE_STORE,
    FEATURE_LOG,
    OPEN_HOURS,
    CLOSED_HOURS,
    LATE_MESSAGES,
    *MODEL_DEPENDENT_OUTPUTS,
)
