"""Error measures as aggregate expressions, and the finishing of raw model scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SERVED_DECIMALS = 2


def clip_to_zero(score: Column) -> Column:
    """A prediction from a raw score: demand cannot be negative. Null stays null."""
    return F.when(score < 0, 0.0).otherwise(score)


def round_for_serving(predicted: Column) -> Column:
    """A prediction as callers see it: two decimals, halves to even."""
    return F.bround(predicted, SERVED_DECIMALS)


def error(predicted: str = "predicted") -> Column:
    return F.col(predicted) - F.col("trip_count")


def rmse(predicted: str = "predicted") -> Column:
    return F.sqrt(F.avg(F.pow(error(predicted), 2)))


def naive_rmse() -> Column:
    """The error of repeating the previous hour, which any useful model must beat."""
    return rmse("lag_1").alias("naive_rmse")


def error_metrics() -> list[Column]:
    """``rmse``, ``mae`` and ``mape``. The last skips hours without trips; it is null if all are."""
    miss, actual = F.abs(error()), F.col("trip_count")
    return [
        rmse().alias("rmse"),
        F.avg(miss).alias("mae"),
        (F.avg(F.when(actual > 0, miss / actual)) * 100).alias("mape"),
    ]
