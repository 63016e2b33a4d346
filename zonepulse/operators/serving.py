"""Serialize feature store entries and build responses to logged prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse import schemas
from zonepulse.functions.wallclock import format_iso_time
from zonepulse.functions.zones import parse_zone_list
from zonepulse.operators.ordering import salted_join
from zonepulse.operators.zone_state import with_online_features
from zonepulse.spec import ONLINE_SPEC

STORE_KEY_PREFIX = "features:"

# The batch endpoint accepts a list of zones; the zone endpoint accepts exactly one.
BATCH_ENDPOINT = "batch"
ZONE_ENDPOINT = "zone"


def build_store_entries(state: DataFrame) -> DataFrame:
    """Serialize each zone's online row to a key and a JSON value for any key-value store.

    ``lag_24`` is not part of the online row, so it is a separate column for the models that need it.
    """
    value = F.struct(
        "zone_id",
        format_iso_time(F.col("bucket")).alias("bucket"),
        *ONLINE_SPEC.feature_types,
    )
    return with_online_features(state).select(
        F.concat(F.lit(STORE_KEY_PREFIX), F.col("zone_id").cast("string")).alias(
            "store_key"
        ),
        F.to_json(value).alias("store_value"),
        "last_seq",
        "lag_24",
    )


def decode_entries(entries: DataFrame) -> DataFrame:
    """Parse each entry's JSON value and prepend the typed columns of its online row."""
    online_row = F.from_json("store_value", schemas.ONLINE_ROW)
    return entries.select(F.inline(F.array(online_row)), *entries.columns)


def parse_requests(request_log: DataFrame) -> DataFrame:
    """Deduplicate logged requests and parse ``zone_ids``. Any invalid token rejects the request, leaving it null."""
    zone_ids = F.col("zone_ids")
    endpoint = F.col("endpoint")
    is_valid = F.forall(zone_ids, lambda zone: zone.isNotNull()) & (
        (endpoint == BATCH_ENDPOINT) | (F.size(zone_ids) == 1)
    )
    return (
        request_log.filter(endpoint.isin(BATCH_ENDPOINT, ZONE_ENDPOINT))
        .distinct()
        .withColumn("zone_ids", parse_zone_list(F.col("zones")))
        .select(
            "request_id", "requested_at", F.when(is_valid, zone_ids).alias("zone_ids")
        )
    )


def build_responses(requests: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Join each requested zone to ``zone_lookup``, which has one row and ``bucket`` per zone.

    Duplicates are preserved, and the 1-based ``position`` records the requested order. ``status`` is
    'ok' or 'missing'; a rejected request produces a single row with status 'rejected' and position 0.
    """
    requested_zones = requests.select(
        "request_id", F.posexplode_outer("zone_ids").alias("index", "zone_id")
    )
    status = (
        F.when(F.col("zone_id").isNull(), "rejected")
        .when(F.col("bucket").isNull(), "missing")
        .otherwise("ok")
    )
    return salted_join(
        requested_zones, zone_lookup, ["zone_id"], spread_by="request_id", how="left"
    ).select(
        "request_id",
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("position"),
        status.alias("status"),
        *zone_lookup.columns,
    )


def find_unserved_zones(requests: DataFrame, served: DataFrame) -> DataFrame:
    """Return requested zones missing from ``served``, with request counts and first and last request times."""
    # Append each list's distinct IDs so both totals are plain counts, partially aggregated before the shuffle.
    requested_zones = requests.withColumn("n_tokens", F.size("zone_ids")).selectExpr(
        "requested_at",
        "n_tokens",
        "posexplode(concat(zone_ids, array_distinct(zone_ids))) AS (index, zone_id)",
    )
    return (
        requested_zones.groupBy("zone_id")
        .agg(
            F.count_if(F.col("index") >= F.col("n_tokens")).alias("n_requests"),
            F.count_if(F.col("index") < F.col("n_tokens")).alias("n_mentions"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
        )
        .join(served.select("zone_id").distinct(), "zone_id", "left_anti")
    )
