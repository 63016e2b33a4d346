"""DuckDB SQL equivalents of the queries in ``plans.streams``, each run as one batch over all messages."""

from zonepulse.plans.scoring_sql import score_sql
from zonepulse.plans.series_sql import (
    HOURLY_SERIES,
    PERIOD,
    calendar_features_sql,
    cyclical,
    usable_trips_sql,
)

_ONLINE_LAGS = (1, 2, 3, 4, 5, 6, 12, 168)

PUBLISHED_MESSAGES = f"""
SELECT row_number() OVER (ORDER BY pickup_time, zone_id) AS position, zone_id, pickup_time AS event_time,
  date_trunc('hour', pickup_time) AS event_hour,
  '{{"zone_id": ' || zone_id || ', "timestamp": "'
    || replace(strftime(pickup_time, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') || '"}}' AS payload
FROM ({usable_trips_sql("FROM recent_trips")})
"""

HOURLY_TOTALS = f"""
SELECT event_hour, count(*) AS n_events, max(position) AS n_published
FROM ({PUBLISHED_MESSAGES}) GROUP BY event_hour
"""

TRIP_FILE_COUNTS = f"""
SELECT zone_id, date_trunc('hour', pickup_time) AS time_bucket, count(*) AS trip_count
FROM ({usable_trips_sql("FROM trips")}) GROUP BY ALL
"""

DECODED_MESSAGES = r"""
WITH fields AS (
  SELECT seq, json_type(body) AS kind, body ->> 'zone_id' AS zone_text, body ->> 'timestamp' AS time_text
  FROM (SELECT seq, try_cast(payload AS JSON) AS body FROM trip_messages)
),
classified AS (
  SELECT *, CASE
    WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    WHEN regexp_full_match(zone_text, '-?\d{1,18}') IS NOT TRUE THEN 'bad_zone'
    WHEN try_cast(time_text AS TIMESTAMP) IS NULL
      OR NOT regexp_full_match(time_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
      THEN 'bad_time'
    ELSE 'ok' END AS status
  FROM fields
)
SELECT seq, status, if(status = 'ok', try_cast(zone_text AS BIGINT), NULL) AS zone_id,
  if(status = 'ok', try_cast(time_text AS TIMESTAMP), NULL) AS event_time,
  date_trunc('hour', event_time) AS event_hour
FROM classified
"""

MESSAGES_WITH_OPEN_HOUR = f"""
SELECT seq, zone_id, event_hour, max(event_hour) OVER (PARTITION BY zone_id ORDER BY seq) AS open_hour
FROM ({DECODED_MESSAGES}) WHERE status = 'ok'
"""

MESSAGE_COUNTS = f"""
SELECT zone_id, event_hour AS time_bucket, count(*) AS trip_count FROM ({MESSAGES_WITH_OPEN_HOUR}) GROUP BY ALL
"""

LATE_MESSAGES = f"""
SELECT *, date_diff('hour', event_hour, open_hour) AS hours_late
FROM ({MESSAGES_WITH_OPEN_HOUR}) WHERE event_hour < open_hour
"""


def _open_hours_sql(messages_query: str) -> str:
    return f"""
SELECT zone_id, open_hour, count(*) AS trip_count, min(seq) AS opened_by, max(seq) AS last_message
FROM ({messages_query}) GROUP BY ALL
"""


def _with_history_sql(hours_query: str) -> str:
    """Add a ``history`` column to ``hours_query`` with the counts of the preceding 168 hours, oldest first."""
    return f"""
SELECT * EXCLUDE (week), [coalesce(week[open_hour - to_hours(n)], 0) FOR n IN range(168, 0, -1)] AS history
FROM (
  SELECT *, map(list(open_hour) OVER recent, list(trip_count) OVER recent) AS week FROM ({hours_query})
  WINDOW recent AS (PARTITION BY zone_id ORDER BY open_hour RANGE INTERVAL 168 HOUR PRECEDING)
)
"""


def _history_features_sql(lags: tuple[int, ...]) -> str:
    return f"""
{", ".join(f"history[-{n}] AS lag_{n}" for n in lags)},
list_avg(history[-3:]) AS rolling_mean_3, list_avg(history[-6:]) AS rolling_mean_6,
list_avg(history[-12:]) AS rolling_mean_12, list_stddev_samp(history[-6:]) AS rolling_std_6
"""


def _feature_log_sql(messages_query: str) -> str:
    return f"""
SELECT zone_id, open_hour, bucket, first_seq, last_seq,
  {calendar_features_sql("bucket")}, {_history_features_sql(_ONLINE_LAGS)}, {cyclical("bucket")}
FROM (
  SELECT zone_id, open_hour, event_hour AS bucket, min(seq) AS first_seq, max(seq) AS last_seq
  FROM ({messages_query}) GROUP BY ALL
)
JOIN ({_with_history_sql(_open_hours_sql(messages_query))}) USING (zone_id, open_hour)
"""


def _online_rows_sql(messages_query: str) -> str:
    return f"""
SELECT * EXCLUDE (open_hour, first_seq, last_seq) FROM ({_feature_log_sql(messages_query)})
QUALIFY last_seq = max(last_seq) OVER (PARTITION BY zone_id)
"""


FEATURE_LOG = _feature_log_sql(MESSAGES_WITH_OPEN_HOUR)
ONLINE_ROWS = _online_rows_sql(MESSAGES_WITH_OPEN_HOUR)

ONLINE_ROWS_WITHOUT_LATE = f"""
SELECT * FROM ({_online_rows_sql(f"FROM ({MESSAGES_WITH_OPEN_HOUR}) WHERE event_hour = open_hour")})
JOIN (
  SELECT zone_id, count(*) FILTER (event_hour = open_hour) AS n_counted,
    count(*) FILTER (event_hour < open_hour) AS n_dropped
  FROM ({MESSAGES_WITH_OPEN_HOUR}) GROUP BY zone_id
) USING (zone_id)
"""

ZONE_STATE = f"""
SELECT zone_id, open_hour, trip_count AS open_count, history, last_message AS last_seq
FROM ({_with_history_sql(_open_hours_sql(MESSAGES_WITH_OPEN_HOUR))})
QUALIFY open_hour = max(open_hour) OVER (PARTITION BY zone_id)
"""

CLOSED_HOURS = f"""
WITH closings AS (
  SELECT *, lead(open_hour) OVER by_hour AS next_hour, lead(opened_by) OVER by_hour AS closed_by_seq
  FROM ({_open_hours_sql(MESSAGES_WITH_OPEN_HOUR)})
  WINDOW by_hour AS (PARTITION BY zone_id ORDER BY open_hour) QUALIFY next_hour IS NOT NULL
)
SELECT zone_id, open_hour AS time_bucket, trip_count, closed_by_seq FROM closings
UNION ALL
SELECT zone_id,
  unnest(range(greatest(open_hour + INTERVAL 1 HOUR, next_hour - INTERVAL 168 HOUR), next_hour, INTERVAL 1 HOUR)),
  0, closed_by_seq
FROM closings
"""

_WARM_START_COUNTS = f"""
WITH seeds AS (SELECT DISTINCT zone_id, (SELECT until FROM ({PERIOD})) AS first_hour FROM ({HOURLY_SERIES})),
additions AS (
  SELECT zone_id, time_bucket AS open_hour, trip_count, false AS was_open FROM ({HOURLY_SERIES})
  UNION ALL SELECT zone_id, first_hour, 0, true FROM seeds
  UNION ALL SELECT zone_id, greatest(open_hour, first_hour), 1, true
  FROM ({MESSAGES_WITH_OPEN_HOUR}) LEFT JOIN seeds USING (zone_id)
)
SELECT zone_id, open_hour, sum(trip_count)::BIGINT AS trip_count, was_open FROM additions GROUP BY ALL
"""
WARM_STARTED_HOURS = f"""
SELECT zone_id, open_hour, trip_count, {_history_features_sql((1, 2, 3, 6, 12, 168))}
FROM ({_with_history_sql(_WARM_START_COUNTS)}) WHERE was_open
"""

CURRENT_PREDICTIONS = f"SELECT zone_id, bucket, predicted_trip_count FROM ({score_sql(ONLINE_ROWS, 'zone_id')})"

LATEST_PREDICTIONS = f"""
SELECT zone_id, bucket AS time_bucket, row_number() OVER (PARTITION BY zone_id ORDER BY bucket DESC)::INT AS rank,
  max(w.last_seq) AS last_seq, arg_max(w.predicted_trip_count, w.last_seq) AS predicted_trip_count
FROM ({score_sql(FEATURE_LOG, "zone_id, last_seq")}) w
GROUP BY zone_id, bucket QUALIFY rank <= 8
"""

_REPLAYED_MESSAGES = f"SELECT position AS seq, zone_id, event_hour, event_hour AS open_hour FROM ({PUBLISHED_MESSAGES})"
REPLAYED_HOURS = f"""
SELECT zone_id, bucket, lag_1, lag_168, predicted_trip_count,
  if(bucket < max(bucket) OVER (PARTITION BY zone_id), trip_count, NULL) AS actual
FROM ({score_sql(_feature_log_sql(_REPLAYED_MESSAGES), "zone_id, bucket")}) JOIN ({_open_hours_sql(_REPLAYED_MESSAGES)}) USING (zone_id, open_hour)
"""

PROGRESS_REPORTS = f"""
SELECT count(zone_id) OVER so_far AS n_processed, seq, count(DISTINCT zone_id) OVER so_far AS n_zones,
  count(*) FILTER (status <> 'ok') OVER so_far AS n_rejected
FROM ({DECODED_MESSAGES})
WINDOW so_far AS (ORDER BY seq)
QUALIFY status = 'ok' AND (n_processed % 10000 = 0 OR n_processed = count(zone_id) OVER ())
"""

ZONE_FRESHNESS = f"""
WITH served AS (
  SELECT zone_id, arg_max(event_hour, seq) AS bucket, max(event_hour) AS open_hour,
    arg_max(received_at, seq) AS last_received_at,
    (SELECT date_trunc('hour', max(received_at)) FROM trip_messages) AS clock
  FROM ({DECODED_MESSAGES}) JOIN trip_messages USING (seq) GROUP BY zone_id
)
SELECT zone_id,
  CASE WHEN bucket IS NULL THEN 'missing' WHEN open_hour > clock THEN 'ahead'
       WHEN bucket < clock THEN 'stale' ELSE 'current' END AS status,
  bucket, open_hour, last_received_at, date_diff('hour', bucket, clock) AS hours_behind
FROM range(1, 264) zones(zone_id) LEFT JOIN served USING (zone_id)
"""

SERVING_SKEW = f"""
WITH online AS ({_open_hours_sql(MESSAGES_WITH_OPEN_HOUR)}),
looks AS (SELECT zone_id, open_hour, open_hour - to_hours(unnest([1, 2, 3, 6, 12, 168])) AS seen FROM online),
gaps AS (
  SELECT l.zone_id, l.open_hour, abs(coalesce(a.trip_count, 0) - coalesce(b.trip_count, 0)) AS gap
  FROM looks l
  LEFT JOIN online a ON a.zone_id = l.zone_id AND a.open_hour = seen
  LEFT JOIN ({MESSAGE_COUNTS}) b ON b.zone_id = l.zone_id AND b.time_bucket = seen
)
SELECT zone_id, count(DISTINCT open_hour) AS n_hours, count(DISTINCT open_hour) FILTER (gap > 0) AS n_skewed_hours,
  sum(gap)::BIGINT AS total_gap, max(gap) AS max_gap, n_late
FROM gaps
JOIN (
  SELECT zone_id, count(*) FILTER (event_hour < open_hour) AS n_late FROM ({MESSAGES_WITH_OPEN_HOUR}) GROUP BY zone_id
) USING (zone_id)
GROUP BY zone_id, n_late
"""
