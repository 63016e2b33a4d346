"""DuckDB SQL equivalents of the queries in ``plans.serving``."""

from zonepulse.plans.scoring_sql import score_sql
from zonepulse.plans.serving import DEFAULT_SELECTED_ZONES
from zonepulse.plans.streams_sql import (
    CURRENT_PREDICTIONS,
    FEATURE_LOG,
    MESSAGE_COUNTS,
    ONLINE_ROWS,
    MESSAGES_WITH_OPEN_HOUR,
)

_SHORT_LABEL = "coalesce(nullif(zone_name, ''), zone_id::VARCHAR)"

_REQUESTS = r"""
SELECT request_id, requested_at, endpoint,
  if(list_count(ids) = len(ids) AND (endpoint = 'batch' OR len(ids) = 1), ids, NULL) AS zone_ids
FROM (
  SELECT DISTINCT *,
    [try_cast(regexp_extract(token, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) FOR token IN split(zones, ',')] AS ids
  FROM prediction_requests WHERE endpoint IN ('batch', 'zone')
)
"""

_EXPLODED_REQUESTS = f"""
SELECT request_id, requested_at, endpoint, generate_subscripts(zone_ids, 1)::INT AS position,
  unnest(zone_ids) AS zone_id
FROM ({_REQUESTS})
UNION ALL SELECT request_id, requested_at, endpoint, 0, NULL FROM ({_REQUESTS}) WHERE zone_ids IS NULL
"""


def _responses_sql(per_zone_query: str, endpoints: str) -> str:
    return f"""
SELECT request_id, position,
  CASE WHEN position = 0 THEN 'rejected' WHEN bucket IS NULL THEN 'missing' ELSE 'ok' END AS status,
  m.zone_id, z.* EXCLUDE (zone_id)
FROM ({_EXPLODED_REQUESTS}) m LEFT JOIN ({per_zone_query}) z ON z.zone_id = m.zone_id WHERE endpoint IN ({endpoints})
"""


BATCH_RESPONSES = _responses_sql(CURRENT_PREDICTIONS, "'batch'")
REQUESTED_FEATURES = _responses_sql(ONLINE_ROWS, "'batch', 'zone'")
ZONE_RESPONSES = f"""SELECT * EXCLUDE (position) FROM ({_responses_sql(CURRENT_PREDICTIONS, "'zone'")})"""

UNSERVED_ZONES = f"""
SELECT zone_id, count(DISTINCT request_id) AS n_requests, count(*) AS n_mentions,
  min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM ({_EXPLODED_REQUESTS}) ANTI JOIN ({ONLINE_ROWS}) USING (zone_id) WHERE position > 0 GROUP BY zone_id
"""

TOP_PREDICTED_ZONES = f"""
SELECT zone_id, row_number() OVER (ORDER BY predicted_trip_count DESC, zone_id)::INT AS rank,
  {_SHORT_LABEL} AS label, bucket, predicted_trip_count
FROM ({CURRENT_PREDICTIONS}) LEFT JOIN zone_lookup ON locationid = zone_id
WHERE zone_id BETWEEN 1 AND 263 QUALIFY rank <= 30
"""

TOP_RECENT_ZONES = f"""
WITH ranked AS (
  SELECT zone_id, (lag_1 + lag_2 + lag_3 + lag_4 + lag_5 + lag_6) / 6 AS recent_traffic,
    row_number() OVER (ORDER BY recent_traffic DESC, zone_id)::INT AS rank
  FROM ({ONLINE_ROWS}) WHERE zone_id BETWEEN 1 AND 263
)
SELECT zone_id, rank,
  coalesce(nullif(zone_name, '') || ' (' || nullif(borough, '') || ')', zone_id::VARCHAR) AS label,
  recent_traffic
FROM ranked JOIN zone_lookup ON locationid = zone_id WHERE rank <= 9
"""

_PAST_HOURS = f"""
SELECT *, bucket - to_hours(hours_back) AS time_bucket
FROM (
  SELECT zone_id, bucket, unnest(range(7))::INT AS hours_back,
    unnest([NULL, lag_1, lag_2, lag_3, lag_4, lag_5, lag_6]) AS actual
  FROM ({ONLINE_ROWS})
)
"""

PREDICTION_TIMELINE = f"""
SELECT zone_id, hours_back, time_bucket, 'actual' AS kind, actual::DOUBLE AS trips
FROM ({_PAST_HOURS}) WHERE hours_back BETWEEN 1 AND 3
UNION ALL SELECT zone_id, 0, bucket, 'predicted', predicted_trip_count FROM ({CURRENT_PREDICTIONS})
"""

PREDICTION_HISTORY = """
SELECT session_id, zone_id, time_bucket,
  row_number() OVER (PARTITION BY session_id, zone_id ORDER BY time_bucket DESC)::INT AS rank,
  max(p.poll_id) AS poll_id, arg_max(p.predicted_trip_count, p.poll_id) AS predicted_trip_count
FROM prediction_polls p WHERE time_bucket IS NOT NULL
GROUP BY session_id, zone_id, time_bucket QUALIFY rank <= 8
"""

PREDICTED_VS_ACTUAL = f"""
SELECT session_id, zone_id, time_bucket, hours_back, strftime(time_bucket, '%H:%M') AS hour_label,
  predicted_trip_count AS predicted, actual
FROM ({PREDICTION_HISTORY}) JOIN ({_PAST_HOURS}) USING (zone_id, time_bucket) WHERE hours_back > 0
"""


def _comparison_sql(ranked_zones_query: str) -> str:
    return f"""
WITH panels AS (
  SELECT unnest((SELECT list(DISTINCT session_id) FROM prediction_polls)) AS session_id,
    zone_id, hours_back, rank AS position, {_SHORT_LABEL} AS label, time_bucket, actual
  FROM ({_PAST_HOURS}) JOIN ({ranked_zones_query}) USING (zone_id) JOIN zone_lookup ON locationid = zone_id
  WHERE hours_back <= 5
),
past AS (
  SELECT panels.*, predicted_trip_count AS predicted
  FROM panels LEFT JOIN ({PREDICTION_HISTORY}) USING (session_id, zone_id, time_bucket) WHERE hours_back > 0
)
FROM past
UNION ALL
SELECT panels.*, predicted_trip_count
FROM panels JOIN ({CURRENT_PREDICTIONS}) USING (zone_id)
SEMI JOIN (FROM past WHERE predicted IS NOT NULL) USING (session_id, zone_id)
WHERE hours_back = 0
"""


ZONE_COMPARISON = (
    f"SELECT * EXCLUDE (position) FROM ({_comparison_sql(TOP_RECENT_ZONES)})"
)
SELECTED_ZONE_COMPARISON = _comparison_sql(
    "SELECT unnest(picks)::BIGINT AS zone_id, generate_subscripts(picks, 1)::INT AS rank "
    f"FROM (SELECT {list(DEFAULT_SELECTED_ZONES)} AS picks)"
)

SERVICE_QUALITY = f"""
WITH newest AS (
  SELECT DISTINCT zone_id, received_at, max(seq) OVER (PARTITION BY zone_id ORDER BY received_at) AS seq
  FROM ({MESSAGES_WITH_OPEN_HOUR}) JOIN trip_messages USING (seq)
),
answers AS (
  SELECT seq, bucket, predicted_trip_count
  FROM (SELECT *, event_hour AS bucket FROM ({MESSAGES_WITH_OPEN_HOUR}))
  JOIN ({score_sql(FEATURE_LOG, "zone_id, last_seq")}) USING (zone_id, open_hour, bucket)
),
lookups AS (
  SELECT m.zone_id, date_trunc('hour', requested_at) AS time_bucket, seq
  FROM (FROM ({_EXPLODED_REQUESTS}) WHERE position > 0) m
  ASOF LEFT JOIN newest n ON m.zone_id = n.zone_id AND requested_at >= received_at
)
SELECT zone_id, time_bucket::DATE AS request_day, count(*) AS n_lookups, count(*) - count(seq) AS n_missing,
  count(*) FILTER (bucket < time_bucket) AS n_stale, count(*) FILTER (bucket > time_bucket) AS n_ahead,
  sqrt(avg((predicted_trip_count - coalesce(trip_count, 0)) ** 2)) AS rmse,
  avg(abs(predicted_trip_count - coalesce(trip_count, 0))) AS mae
FROM lookups LEFT JOIN answers USING (seq) LEFT JOIN ({MESSAGE_COUNTS}) USING (zone_id, time_bucket)
GROUP BY zone_id, request_day
"""
