"""Feature definitions shared by training and serving.

Callers supply only the lag expression, which may read from a window over a time series, an array in
zone state, or a range frame over sparse hours. This keeps training and serving features bit-identical.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonepulse.spec import FeatureSpec

FIRST_WEEKEND_DAY = 5

# Maps n to a SQL expression for the count n buckets before the current row.
LagExprBuilder = Callable[[int], str]


def calendar_features(time_col: str, weekday_base: int = 0) -> dict[str, Column]:
    """Return the hour, day of week and weekend flag for ``time_col``. Monday is day ``weekday_base``."""
    day_expr = f"weekday({time_col}) + {weekday_base}"
    return {
        "hour_of_day": F.expr(f"hour({time_col})"),
        "day_of_week": F.expr(day_expr),
        "is_weekend": F.expr(f"int({day_expr} >= {FIRST_WEEKEND_DAY})"),
    }


def cyclical_features(time_col: str) -> dict[str, Column]:
    """Encode the hour as sine and cosine so that 23:00 is adjacent to midnight."""
    angle = f"hour({time_col}) * (2 * pi() / 24)"
    return {"hour_sin": F.expr(f"sin({angle})"), "hour_cos": F.expr(f"cos({angle})")}


def history_features(spec: FeatureSpec, lag_expr: LagExprBuilder) -> dict[str, Column]:
    """Return lags, rolling means and rolling sample standard deviations, all excluding the current bucket."""

    def mean_expr(window: int) -> str:
        return f"({' + '.join(lag_expr(n) for n in range(1, window + 1))}) / {window}"

    def stddev_expr(window: int) -> str:
        sum_of_squares = " + ".join(
            f"pow({lag_expr(n)} - {mean_expr(window)}, 2)" for n in range(1, window + 1)
        )
        return f"sqrt(({sum_of_squares}) / {window - 1})"

    return {
        **{f"lag_{n}": F.expr(lag_expr(n)) for n in spec.lags},
        **{f"rolling_mean_{n}": F.expr(mean_expr(n)) for n in spec.mean_windows},
        **{f"rolling_std_{n}": F.expr(stddev_expr(n)) for n in spec.std_windows},
    }


def all_features(
    spec: FeatureSpec, time_col: str, lag_expr: LagExprBuilder
) -> dict[str, Column]:
    """Return all feature expressions in ``spec``, keyed by name in table column order."""
    return {
        **calendar_features(time_col, spec.weekday_base),
        **history_features(spec, lag_expr),
        **(cyclical_features(time_col) if spec.cyclical else {}),
    }
