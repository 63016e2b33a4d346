"""Build the dashboard tables.

``online_features`` is the online feature table, with one row per zone. ``predictions`` is the same table
with each zone's current ``predicted_trip_count``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.wallclock import add_hours, format_hour_minute
from zonepulse.functions.zones import full_label, is_city_zone, short_label
from zonepulse.operators.ordering import global_rank, salted_join

TOP_PREDICTED = 30
TOP_RECENT = 9
HISTORY_BUCKETS = 8
PAIRED_HOURS = 6
COMPARISON_HOURS = 5
TIMELINE_HOURS = 3


def add_zone_labels(zones: DataFrame) -> DataFrame:
    """Add the display label used in the zone selector to the zone lookup table."""
    return zones.select("*", full_label())


def get_top_predicted_zones(
    predictions: DataFrame, zones: DataFrame, top_n: int = TOP_PREDICTED
) -> DataFrame:
    """Return the city zones with the highest predicted demand, with their labels."""
    return (
        _rank_top_city_zones(predictions, "predicted_trip_count", top_n)
        .join(zones, "zone_id", "left")
        .select("zone_id", "rank", short_label(), "bucket", "predicted_trip_count")
    )


def get_busiest_zones(
    online_features: DataFrame, zones: DataFrame, top_n: int = TOP_RECENT
) -> DataFrame:
    """Return the rows of the city zones with the most trips in their last six completed hours, with rank and name.

    Zones missing from the lookup table are dropped after the limit is applied and are not replaced.
    """
    return _rank_top_city_zones(online_features, "rolling_mean_6", top_n).join(
        zones, "zone_id"
    )


def get_top_recent_zones(
    online_features: DataFrame, zones: DataFrame, top_n: int = TOP_RECENT
) -> DataFrame:
    """Return the busiest zones with their labels and mean hourly trips over the last six completed hours."""
    return get_busiest_zones(online_features, zones, top_n).select(
        "zone_id", "rank", full_label(), F.col("rolling_mean_6").alias("recent_traffic")
    )


def build_prediction_timeline(predictions: DataFrame) -> DataFrame:
    """Return each zone's last three actual counts and its current prediction."""
    is_current = F.col("hours_back") == 0
    return _explode_past_hours(predictions, range(TIMELINE_HOURS + 1)).select(
        "zone_id",
        "hours_back",
        "time_bucket",
        F.when(is_current, "predicted").otherwise("actual").alias("kind"),
        F.when(is_current, F.col("predicted_trip_count"))
        .otherwise(F.col("actual"))
        .alias("trips"),
    )


def build_prediction_history(
    polls: DataFrame, n_buckets: int = HISTORY_BUCKETS
) -> DataFrame:
    """Return the latest prediction per session, zone and hour for the newest ``n_buckets`` hours (rank 1 is newest)."""
    recency_window = Window.partitionBy("session_id", "zone_id").orderBy(
        F.desc("time_bucket")
    )
    return (
        polls.filter(F.col("time_bucket").isNotNull())
        .groupBy("session_id", "zone_id", "time_bucket")
        .agg(
            F.max("poll_id").alias("poll_id"),
            F.max_by("predicted_trip_count", "poll_id").alias("predicted_trip_count"),
        )
        .withColumn("rank", F.row_number().over(recency_window))
        .filter(F.col("rank") <= n_buckets)
        .select(
            "session_id",
            "zone_id",
            "time_bucket",
            "rank",
            "poll_id",
            "predicted_trip_count",
        )
    )


def predicted_vs_actual(history: DataFrame, online_features: DataFrame) -> DataFrame:
    """Join recorded predictions to the actual counts for each zone's last six completed hours."""
    actuals = _explode_past_hours(online_features, range(1, PAIRED_HOURS + 1)).select(
        "zone_id",
        "time_bucket",
        "hours_back",
        format_hour_minute(F.col("time_bucket")).alias("hour_label"),
        "actual",
    )
    return salted_join(
        history, actuals, ["zone_id", "time_bucket"], spread_by="session_id"
    ).select(
        "session_id",
        "zone_id",
        "time_bucket",
        "hours_back",
        "hour_label",
        F.col("predicted_trip_count").alias("predicted"),
        "actual",
    )


def get_selected_zones(
    online_features: DataFrame, zones: DataFrame, zone_ids: Sequence[int]
) -> DataFrame:
    """Return the rows for the ``zone_ids`` found in the lookup table, with names, ranked by order in ``zone_ids``."""
    if len(zone_ids) > TOP_RECENT or len(set(zone_ids)) < len(zone_ids):
        raise ValueError(f"Pick at most {TOP_RECENT} zones, each once.")
    rank = F.array_position(
        F.lit(list(zone_ids)).cast("array<bigint>"), F.col("zone_id")
    ).cast("int")
    return (
        online_features.withColumn("rank", rank)
        .filter("rank > 0")
        .join(zones, "zone_id")
    )


def zone_comparison(
    polls: DataFrame,
    predictions: DataFrame,
    zones: DataFrame,
    zone_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return actual counts and any recorded predictions for the compared zones' last five hours, per session.

    Compares ``zone_ids`` if given, otherwise the busiest zones; ``position`` is a zone's rank among them.
    A city zone's current prediction is included at ``hours_back`` 0 if one of those hours has a recorded prediction.
    All sessions share the same panel of at most 9 zones x 6 hours. It is computed first so that it can be
    passed as a single array value and only the polls for its zones need to be read.
    """
    ranked_zones = (
        get_busiest_zones(predictions, zones)
        if zone_ids is None
        else get_selected_zones(predictions, zones, zone_ids)
    )
    collected_zones = ranked_zones.toArrow()
    zone_hours = _explode_past_hours(
        polls.sparkSession.createDataFrame(collected_zones, ranked_zones.schema),
        range(COMPARISON_HOURS + 1),
    )
    zone_hour_struct = F.struct(
        "zone_id",
        "hours_back",
        F.col("rank").alias("position"),
        short_label(),
        "time_bucket",
        "actual",
        F.col("predicted_trip_count").alias("current"),
    )
    history = build_prediction_history(
        polls.filter(F.col("zone_id").isin(collected_zones["zone_id"].to_pylist()))
    )
    session_panels = (
        polls.select("session_id")
        .distinct()
        .withColumn("panel", zone_hours.agg(F.collect_list(zone_hour_struct)).scalar())
        .select("session_id", F.inline_outer("panel"))
        .filter(F.col("zone_id").isNotNull())
    )
    is_past = F.col("hours_back") > 0
    recorded_prediction = F.when(is_past, F.col("predicted_trip_count"))
    return (
        session_panels.join(history, ["session_id", "zone_id", "time_bucket"], "left")
        .withColumn(
            "n_recorded",
            F.count(recorded_prediction).over(
                Window.partitionBy("session_id", "zone_id")
            ),
        )
        .filter(is_past | (F.col("n_recorded") > 0) & is_city_zone())
        .select(
            "session_id",
            "zone_id",
            "hours_back",
            "position",
            "label",
            "time_bucket",
            "actual",
            recorded_prediction.otherwise(F.col("current")).alias("predicted"),
        )
    )


def _rank_top_city_zones(df: DataFrame, metric_col: str, top_n: int) -> DataFrame:
    sort_keys = [F.desc(metric_col), "zone_id"]
    return (
        df.filter(is_city_zone())
        .orderBy(*sort_keys)
        .limit(top_n)
        .select("*", global_rank(*sort_keys))
    )


def _explode_past_hours(online_features: DataFrame, lags: range) -> DataFrame:
    """Unpivot to one row per lag with ``hours_back``, ``time_bucket`` and the ``actual`` count (null at lag 0)."""

    def build_lag_struct(lag: int) -> Column:
        return F.expr(
            f"struct({lag} AS hours_back, bigint({f'lag_{lag}' if lag else 'NULL'}) AS actual)"
        )

    return online_features.select(
        "*", F.inline(F.array(*map(build_lag_struct, lags)))
    ).withColumn("time_bucket", add_hours(F.col("bucket"), -F.col("hours_back")))
