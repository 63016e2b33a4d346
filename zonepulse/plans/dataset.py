"""Access to a directory of input tables and the derived tables shared by the named queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from zonepulse import schemas
from zonepulse.model.ensemble import Ensemble
from zonepulse.operators.messages import decode_in_blocks, filter_valid_messages
from zonepulse.operators.series import build_features, count_events, fill_gaps
from zonepulse.operators.splits import Split, make_holdout_split
from zonepulse.operators.trips import clean_trips, infer_period_from_filenames
from zonepulse.operators.zone_state import (
    get_latest_state,
    online_rows,
    aggregate_messages,
)
from zonepulse.sources.files import join
from zonepulse.sources.tables import FEATURE_TABLE, read_table
from zonepulse.sources.topics import read_messages
from zonepulse.sources.trips import TripFiles, open_trip_folder
from zonepulse.sources.zones import read_zones
from zonepulse.spec import HOLDOUT_LENGTH, TRAINING_SPEC, FeatureSpec, Period

_WARMUP_DURATION = TRAINING_SPEC.warmup * TRAINING_SPEC.width


class Dataset:
    """Input tables and lazily derived DataFrames, which are only written or cached on request."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.topic = join(folder, "trip_messages.parquet")
        self.model_path = join(folder, "model_nodes.parquet")
        self.zone_list = join(folder, "zone_lookup.parquet")

    @cached_property
    def trip_files(self) -> TripFiles:
        return open_trip_folder(self._spark, self._folder)

    @cached_property
    def period(self) -> Period:
        return infer_period_from_filenames(self.trip_files.names)

    @cached_property
    def model(self) -> Ensemble:
        return Ensemble.load(self._spark, self.model_path)

    @property
    def split(self) -> Split:
        """The holdout split, derived from the period alone because the series has no gaps."""
        return make_holdout_split(
            Period(self.period.start + _WARMUP_DURATION, self.period.end)
        )

    def clean_trips(self) -> DataFrame:
        return clean_trips(self.trip_files.rows, self.period)

    def counts(self, spec: FeatureSpec = TRAINING_SPEC) -> DataFrame:
        return count_events(self.clean_trips(), "pickup_time", spec)

    def series(self, spec: FeatureSpec = TRAINING_SPEC) -> DataFrame:
        return fill_gaps(self.counts(spec), self.period, spec)

    def features(self, spec: FeatureSpec = TRAINING_SPEC) -> DataFrame:
        return build_features(self.series(spec), spec)

    def store_features(self, folder: str) -> str:
        """Write the feature table to ``folder`` and return its path."""
        FEATURE_TABLE.overwrite(self.features(), folder)
        return FEATURE_TABLE.path(folder)

    def holdout(self) -> DataFrame:
        """Return the last two weeks of feature rows, gap-filling only that period and its warm-up."""
        return build_features(
            fill_gaps(
                self.counts(), self.period.last(HOLDOUT_LENGTH + _WARMUP_DURATION)
            )
        )

    def scored_holdout(self) -> DataFrame:
        return self.model.predict(self.holdout())

    def zones(self) -> DataFrame:
        return read_zones(self._spark, self.zone_list)

    def messages(self) -> DataFrame:
        return read_messages(self._spark, self.topic)

    def tally(self) -> DataFrame:
        return aggregate_messages(
            filter_valid_messages(decode_in_blocks(self.messages()))
        )

    def online_rows(self) -> DataFrame:
        """Return the online feature store rows after all messages have been consumed."""
        return online_rows(get_latest_state(self.tally()))

    def requests(self) -> DataFrame:
        return self._table("prediction_requests", schemas.REQUESTS)

    def polls(self) -> DataFrame:
        return self._table("prediction_polls", schemas.POLLS)

    def events(self) -> DataFrame:
        return self._table("events", schemas.KEYED_EVENTS)

    def _table(self, name: str, schema: str) -> DataFrame:
        return read_table(self._spark, join(self._folder, f"{name}.parquet"), schema)
