"""DuckDB SQL equivalents of the ``plans.scoring`` queries. Trees are traversed with a recursive CTE."""

from zonepulse.plans.series_sql import FEATURES, HOLDOUT_ROWS
from zonepulse.spec import MODEL_FEATURE_COLUMNS


def _leaves_sql(input_query: str, key_cols: str) -> str:
    """Build SQL for the leaf reached in each tree by each row of ``input_query``, keyed by ``key_cols``."""
    feature_cases = " ".join(
        f"WHEN '{name}' THEN {name}" for name in MODEL_FEATURE_COLUMNS
    )
    return f"""
WITH RECURSIVE inputs AS MATERIALIZED ({input_query}),
walk AS (
  SELECT {key_cols}, unnest((SELECT list(node_id) FROM model_nodes WHERE is_root)) AS node_id FROM inputs
  UNION ALL
  SELECT {key_cols},
    if(if(node_kind = 'category', list_contains(left_zones, zone_id), CASE feature {feature_cases} END <= threshold),
       left_id, right_id)
  FROM walk JOIN model_nodes USING (node_id) JOIN inputs USING ({key_cols}) WHERE node_kind <> 'leaf'
)
SELECT {key_cols}, tree_no, leaf_value FROM walk JOIN model_nodes USING (node_id) WHERE node_kind = 'leaf'
"""


def score_sql(input_query: str, key_cols: str = "zone_id, time_bucket") -> str:
    """Build SQL that adds ``score``, unrounded ``predicted`` and rounded ``predicted_trip_count`` columns."""
    return f"""
SELECT *, greatest(score, 0) AS predicted, round_even(greatest(score, 0), 2) AS predicted_trip_count
FROM ({input_query})
JOIN (SELECT {key_cols}, sum(leaf_value) AS score FROM ({_leaves_sql(input_query, key_cols)}) GROUP BY ALL) USING ({key_cols})
"""


_ERROR_METRICS = """
sqrt(avg((predicted - trip_count) ** 2)) AS rmse, avg(abs(predicted - trip_count)) AS mae,
100 * avg(abs(predicted - trip_count) / nullif(trip_count, 0)) AS mape
"""


def _zone_report_sql(holdout_query: str, error_expr: str) -> str:
    return f"""
SELECT zone_id, row_number() OVER (ORDER BY {error_expr} DESC, zone_id)::INT AS rank, count(*) AS n_rows,
  {_ERROR_METRICS}, avg_volume
FROM ({holdout_query})
JOIN (SELECT zone_id, avg(trip_count) AS avg_volume FROM ({FEATURES}) GROUP BY ALL) USING (zone_id)
GROUP BY zone_id, avg_volume
"""


_SCORED_HOLDOUT = score_sql(HOLDOUT_ROWS)

SCORED_FEATURES = f"SELECT zone_id, time_bucket, trip_count, score, predicted FROM ({score_sql(FEATURES)})"

NAIVE_ZONE_ERRORS = _zone_report_sql(
    f"SELECT *, lag_1 AS predicted FROM ({HOLDOUT_ROWS})",
    "sum((lag_1 - trip_count) * (lag_1 - trip_count))",
)

ZONE_ERRORS = _zone_report_sql(
    _SCORED_HOLDOUT, "round(sqrt(avg((predicted - trip_count) ** 2)), 9)"
)

OVERALL_ERRORS = f"""
SELECT count(*) AS n_rows, count(*) FILTER (trip_count > 0) AS n_nonzero, {_ERROR_METRICS},
  (SELECT avg(trip_count) FROM ({FEATURES})) AS avg_volume
FROM ({_SCORED_HOLDOUT})
"""

SEGMENT_ERRORS = f"""
SELECT dimension, segment, count(*) AS n_rows, {_ERROR_METRICS}, avg(predicted - trip_count) AS bias
FROM (
  SELECT predicted, trip_count, unnest(['borough', 'hour_of_day', 'day_of_week']) AS dimension,
    unnest([coalesce(nullif(borough, ''), '(none)'), hour_of_day::VARCHAR, day_of_week::VARCHAR]) AS segment
  FROM ({_SCORED_HOLDOUT}) LEFT JOIN zone_lookup ON locationid = zone_id
)
GROUP BY dimension, segment
"""

_ISO_WEEKDAY_HOLDOUT = f"""
SELECT * REPLACE (isodow(time_bucket) AS day_of_week, (isodow(time_bucket) >= 5)::INT AS is_weekend)
FROM ({HOLDOUT_ROWS})
"""
WEEKDAY_SHIFTS = f"""
SELECT a.day_of_week, count(*) AS n_rows,
  count(*) FILTER (abs(a.predicted - b.predicted) > 1e-9) AS n_changed,
  avg(abs(a.predicted - b.predicted)) AS mean_abs_shift,
  sqrt(avg((a.predicted - a.trip_count) ** 2)) AS rmse_base_0,
  sqrt(avg((b.predicted - a.trip_count) ** 2)) AS rmse_base_1
FROM ({_SCORED_HOLDOUT}) a JOIN ({score_sql(_ISO_WEEKDAY_HOLDOUT)}) b USING (zone_id, time_bucket)
GROUP BY a.day_of_week
"""

HIT_RATES = f"""
SELECT time_bucket, count_if(listed)::INT AS n_listed, count_if(listed AND busiest)::INT AS n_hits,
  n_hits / n_listed AS hit_rate,
  (sum(trip_count) FILTER (listed))::BIGINT AS listed_trips,
  (sum(trip_count) FILTER (busiest))::BIGINT AS best_trips
FROM (
  SELECT time_bucket, trip_count,
    row_number() OVER (PARTITION BY time_bucket ORDER BY predicted_trip_count DESC, zone_id) <= 30 AS listed,
    row_number() OVER (PARTITION BY time_bucket ORDER BY trip_count DESC, zone_id) <= 30 AS busiest
  FROM ({_SCORED_HOLDOUT})
)
GROUP BY time_bucket
"""

ERRORS_BY_TREE = f"""
WITH misses AS (
  SELECT tree_no, sum(leaf_value) OVER (PARTITION BY zone_id, time_bucket ORDER BY tree_no) - trip_count AS miss
  FROM ({_leaves_sql(HOLDOUT_ROWS, "zone_id, time_bucket")}) JOIN ({HOLDOUT_ROWS}) USING (zone_id, time_bucket)
),
errors AS MATERIALIZED (SELECT tree_no, sqrt(avg(miss * miss)) AS rmse FROM misses GROUP BY tree_no),
best AS (
  SELECT e.tree_no, e.rmse, first(b.tree_no ORDER BY b.rmse, b.tree_no) AS best_round
  FROM errors e JOIN errors b ON b.tree_no <= e.tree_no GROUP BY ALL
)
SELECT *, bool_or(tree_no - best_round >= 50) OVER (ORDER BY tree_no) AS stopped FROM best
"""
