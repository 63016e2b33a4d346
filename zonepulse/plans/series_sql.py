"""DuckDB SQL equivalents of the ``plans.series`` queries, over views named after the dataset's tables."""

_IS_TRIP_FILE = r"regexp_full_match({}, '(?s)yellow_tripdata_.*\.parquet')"
_FILE_MONTH = r"try_cast(regexp_extract({}, '^yellow_tripdata_(\d{{4}}-\d\d)\.parquet$', 1) || '-01' AS DATE)"


def usable_trips_sql(trips_query: str) -> str:
    return f"""
SELECT source_file, tpep_pickup_datetime AS pickup_time, pulocationid AS zone_id
FROM ({trips_query})
WHERE {_IS_TRIP_FILE.format("source_file")} AND pulocationid BETWEEN 1 AND 263
  AND tpep_pickup_datetime IS NOT NULL
"""


def calendar_features_sql(time_col: str, monday: int = 0) -> str:
    weekday_expr = f"(isodow({time_col}) - 1 + {monday})"
    return f"hour({time_col})::INT AS hour_of_day, {weekday_expr}::INT AS day_of_week, ({weekday_expr} >= 5)::INT AS is_weekend"


def cyclical(time_col: str) -> str:
    return f"sin(hour({time_col}) * 2 * pi() / 24) AS hour_sin, cos(hour({time_col}) * 2 * pi() / 24) AS hour_cos"


def _period_sql(filenames_query: str) -> str:
    return f"""
SELECT min(month)::TIMESTAMP AS since, max(month) + INTERVAL 1 MONTH AS until
FROM (SELECT {_FILE_MONTH.format("file_name")} AS month FROM ({filenames_query}))
"""


def _clean_trips_sql(trips_query: str, period_query: str) -> str:
    return f"SELECT t.* FROM ({usable_trips_sql(trips_query)}) t JOIN ({period_query}) ON pickup_time BETWEEN since AND until"


def _counts(trips_query: str, bucket_width: str = "1 HOUR") -> str:
    return f"""
SELECT zone_id, time_bucket(INTERVAL {bucket_width}, pickup_time) AS time_bucket, count(*) AS trip_count
FROM ({trips_query}) GROUP BY ALL
"""


def _series_sql(
    trips_query: str, period_query: str, bucket_width: str = "1 HOUR"
) -> str:
    return f"""
WITH counts AS ({_counts(trips_query, bucket_width)}),
grid AS (
  SELECT zone_id, unnest((SELECT range(since, until, INTERVAL {bucket_width}) FROM ({period_query}))) AS time_bucket
  FROM (SELECT DISTINCT zone_id FROM counts)
)
SELECT zone_id, time_bucket, coalesce(trip_count, 0) AS trip_count
FROM grid LEFT JOIN counts USING (zone_id, time_bucket)
"""


def _features_sql(series_query: str, monday: int = 0, warmup: int = 168) -> str:
    lags = ", ".join(
        f"lag(trip_count, {n}) OVER past AS lag_{n}" for n in (1, 2, 3, 6, 12, 168)
    )
    return f"""
SELECT *, {calendar_features_sql("time_bucket", monday)}, {lags},
  avg(trip_count) OVER (past ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_mean_3,
  avg(trip_count) OVER (past ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rolling_mean_6,
  avg(trip_count) OVER (past ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS rolling_mean_12,
  stddev_samp(trip_count) OVER (past ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rolling_std_6,
  {cyclical("time_bucket")}
FROM ({series_query})
WINDOW past AS (PARTITION BY zone_id ORDER BY time_bucket)
QUALIFY row_number() OVER past > {warmup}
"""


PERIOD = _period_sql("FROM trip_files")
CLEAN_TRIPS = _clean_trips_sql("FROM trips", PERIOD)
HOURLY_COUNTS = _counts(CLEAN_TRIPS)
HOURLY_SERIES = _series_sql(CLEAN_TRIPS, PERIOD)
FEATURES = _features_sql(HOURLY_SERIES)
ISO_WEEKDAY_FEATURES = _features_sql(HOURLY_SERIES, monday=1)

FILE_AUDIT = f"""
WITH files AS (
  SELECT file_name, {_IS_TRIP_FILE.format("file_name")} AS is_read,
    {_FILE_MONTH.format("file_name")} AS file_month
  FROM (SELECT file_name FROM trip_files UNION SELECT source_file FROM trips)
),
classified AS (
  SELECT source_file, date_trunc('month', tpep_pickup_datetime) AS pickup_month,
    CASE WHEN tpep_pickup_datetime IS NULL OR pulocationid IS NULL THEN 'null'
         WHEN pulocationid NOT BETWEEN 1 AND 263 THEN 'zone'
         WHEN since IS NULL THEN 'period'
         ELSE 'clean' END AS outcome
  FROM trips LEFT JOIN ({PERIOD}) ON tpep_pickup_datetime BETWEEN since AND until
)
SELECT file_name, is_read, file_month, count(outcome) AS n_rows,
  count(*) FILTER (is_read AND outcome = 'null') AS n_null,
  count(*) FILTER (is_read AND outcome = 'zone') AS n_bad_zone,
  count(*) FILTER (is_read AND outcome = 'period') AS n_out_of_period,
  count(*) FILTER (is_read AND outcome = 'clean') AS n_clean,
  count(*) FILTER (outcome = 'clean' AND pickup_month <> file_month) AS n_other_month
FROM files LEFT JOIN classified ON source_file = file_name
GROUP BY ALL
"""

CANDIDATE_FEATURES = f"""
SELECT f.*, s.trip_count AS lag_24
FROM ({FEATURES}) f
JOIN ({HOURLY_SERIES}) s ON s.zone_id = f.zone_id AND s.time_bucket = f.time_bucket - INTERVAL 24 HOUR
"""

TEN_MINUTE_FEATURES = f"""
SELECT * EXCLUDE (lag_168, rolling_mean_3, rolling_mean_12, rolling_std_6, hour_sin, hour_cos)
FROM ({_features_sql(_series_sql(CLEAN_TRIPS, PERIOD, "10 MINUTE"), warmup=12)})
"""

_EVENT_PERIOD = (
    "SELECT TIMESTAMP '2024-01-01' AS since, TIMESTAMP '2024-02-01' AS until"
)
_EVENTS = f"""
SELECT user_id AS zone_id, ts AS pickup_time
FROM events JOIN ({_EVENT_PERIOD}) ON ts >= since AND ts < until WHERE user_id IS NOT NULL
"""
KEYED_EVENT_FEATURES = f"""
SELECT * RENAME (zone_id AS user_id, trip_count AS event_count)
FROM ({_features_sql(_series_sql(_EVENTS, _EVENT_PERIOD))})
"""

_MERGED_PERIOD = _period_sql(
    "SELECT file_name FROM trip_files UNION SELECT source_file FROM recent_trips"
)
_MERGED_HOURLY_SERIES = _series_sql(
    _clean_trips_sql("FROM trips UNION ALL FROM recent_trips", _MERGED_PERIOD),
    _MERGED_PERIOD,
)
MERGED_SERIES = f"""
SELECT m.*, CASE WHEN s.trip_count IS NULL THEN 'inserted'
                 WHEN s.trip_count <> m.trip_count THEN 'updated' ELSE 'unchanged' END AS change
FROM ({_MERGED_HOURLY_SERIES}) m LEFT JOIN ({HOURLY_SERIES}) s USING (zone_id, time_bucket)
"""

REFRESHED_FEATURES = f"""
WITH affected AS (
  SELECT DISTINCT zone_id, time_bucket + to_hours(unnest(list_append(range(13), 168))) AS time_bucket
  FROM ({MERGED_SERIES}) WHERE change = 'updated'
)
SELECT m.*, if(f.zone_id IS NULL, 'inserted', 'updated') AS change
FROM ({_features_sql(_MERGED_HOURLY_SERIES)}) m
LEFT JOIN ({FEATURES}) f USING (zone_id, time_bucket)
LEFT JOIN affected a USING (zone_id, time_bucket)
WHERE f.zone_id IS NULL OR a.zone_id IS NOT NULL
"""

_FEATURES_WITH_SPLIT = f"""
SELECT *, max(time_bucket) OVER () - INTERVAL 14 DAY AS cutoff,
  if(time_bucket <= cutoff, 'train', 'holdout') AS side
FROM ({FEATURES})
"""
HOLDOUT_SPLIT = f"SELECT zone_id, time_bucket, trip_count, cutoff, side FROM ({_FEATURES_WITH_SPLIT})"
HOLDOUT_ROWS = f"SELECT * EXCLUDE (cutoff, side) FROM ({_FEATURES_WITH_SPLIT}) WHERE side = 'holdout'"

STAGE_PROFILE = f"""
WITH staged AS (
  SELECT 'counts' AS stage, * FROM ({HOURLY_COUNTS})
  UNION ALL SELECT 'series', * FROM ({HOURLY_SERIES})
  UNION ALL SELECT unnest(['features', side]), zone_id, time_bucket, trip_count FROM ({HOLDOUT_SPLIT})
)
SELECT stage, count(zone_id) AS n_rows, count(*) FILTER (trip_count = 0) AS n_zero_rows,
  count(DISTINCT zone_id) AS n_zones, count(DISTINCT time_bucket) AS n_hours,
  coalesce(sum(trip_count), 0)::BIGINT AS n_trips,
  min(time_bucket) AS first_bucket, max(time_bucket) AS last_bucket
FROM (SELECT unnest(['counts', 'series', 'features', 'train', 'holdout']) AS stage)
LEFT JOIN staged USING (stage) GROUP BY stage
"""

ZONE_VOLUMES = f"""
SELECT zone_id, row_number() OVER (ORDER BY sum(trip_count) DESC, zone_id)::INT AS rank,
  coalesce(nullif(zone_name, ''), zone_id::VARCHAR) AS label,
  count(*) AS n_hours, count(*) FILTER (trip_count = 0) AS n_zero_hours,
  sum(trip_count)::BIGINT AS n_trips, avg(trip_count) AS avg_volume, max(trip_count) AS peak_count,
  first(time_bucket ORDER BY trip_count DESC, time_bucket) AS peak_bucket
FROM ({FEATURES}) LEFT JOIN zone_lookup ON locationid = zone_id
GROUP BY zone_id, zone_name
"""

FOLDS = f"""
WITH hours AS (
  SELECT time_bucket, count(*) AS n_rows, sum(trip_count) AS n_trips,
    5 - (row_number() OVER (ORDER BY time_bucket DESC) - 1) // nullif(count(*) OVER () // 6, 0) AS block
  FROM ({HOLDOUT_SPLIT}) WHERE side = 'train' GROUP BY time_bucket
)
SELECT fold::INT AS fold,
  min(time_bucket) AS train_start, max(time_bucket) FILTER (block < fold) AS train_end,
  min(time_bucket) FILTER (block = fold) AS valid_start, max(time_bucket) AS valid_end,
  (sum(n_rows) FILTER (block < fold))::BIGINT AS train_rows,
  (sum(n_rows) FILTER (block = fold))::BIGINT AS valid_rows,
  (sum(n_trips) FILTER (block < fold))::BIGINT AS train_trips,
  (sum(n_trips) FILTER (block = fold))::BIGINT AS valid_trips
FROM range(1, 6) folds(fold) JOIN hours ON block <= fold GROUP BY fold
"""

ENCODED_INPUTS = f"""
SELECT zone_id, time_bucket, zone_code,
  [zone_code, hour_of_day, day_of_week, is_weekend, lag_1, lag_2, lag_3, lag_6, lag_12, rolling_mean_6,
   lag_168, rolling_mean_3, rolling_std_6, rolling_mean_12, hour_sin, hour_cos]::DOUBLE[] AS inputs,
  trip_count::DOUBLE AS target
FROM (SELECT *, (dense_rank() OVER (ORDER BY zone_id) - 1)::INT AS zone_code FROM ({FEATURES}))
"""
