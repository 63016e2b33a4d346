"""Time series, period and feature definitions shared by the batch, streaming and scoring jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

HOUR = timedelta(hours=1)
FIRST_ZONE = 1
LAST_ZONE = 263
HOLDOUT_LENGTH = timedelta(weeks=2)
SEED = 42

CALENDAR_COLUMNS = ("hour_of_day", "day_of_week", "is_weekend")
CYCLICAL_COLUMNS = ("hour_sin", "hour_cos")

# Input columns of the demand model, in the order it expects them.
MODEL_FEATURE_COLUMNS = (
    "zone_id",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "lag_1",
    "lag_2",
    "lag_3",
    "lag_6",
    "lag_12",
    "rolling_mean_6",
    "lag_168",
    "rolling_mean_3",
    "rolling_std_6",
    "rolling_mean_12",
    "hour_sin",
    "hour_cos",
)


def is_count_feature(name: str) -> bool:
    """Return True for lag and rolling features, which derive from past counts and are measured in trips."""
    return name.startswith(("lag_", "rolling_"))


@dataclass(frozen=True)
class Period:
    """A wall-clock time interval covering the buckets from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def __contains__(self, timestamp: datetime) -> bool:
        return self.start <= timestamp < self.end

    @property
    def hours(self) -> int:
        return (self.end - self.start) // HOUR

    def last(self, duration: timedelta) -> Period:
        """Return the last ``duration`` of this period, or the whole period if it is shorter."""
        return Period(max(self.start, self.end - duration), self.end)


@dataclass(frozen=True)
class FeatureSpec:
    """Configuration for a time series and its features. Lags and window sizes are measured in buckets.

    ``weekday_base`` is the index assigned to Monday. Days with index 5 or higher count as the weekend, so
    base 1 also includes Friday; it is supported for compatibility with models trained on that numbering.
    """

    key: str = "zone_id"
    count: str = "trip_count"
    width: timedelta = HOUR
    lags: tuple[int, ...] = (1, 2, 3, 6, 12, 168)
    mean_windows: tuple[int, ...] = (3, 6, 12)
    std_windows: tuple[int, ...] = (6,)
    cyclical: bool = True
    weekday_base: int = 0

    def __post_init__(self) -> None:
        if min((*self.lags, *self.mean_windows), default=0) < 1:
            raise ValueError(
                "Features need a lag or mean, and each must look at least one bucket back."
            )
        if min(self.std_windows, default=2) < 2:
            raise ValueError(
                "A standard deviation needs a window of at least two buckets."
            )

    @property
    def offsets(self) -> list[int]:
        """Sorted lookback offsets, in buckets, required by the lag and rolling features."""
        max_window = max((*self.mean_windows, *self.std_windows), default=0)
        return sorted({*self.lags, *range(1, max_window + 1)})

    @property
    def warmup(self) -> int:
        """Number of preceding buckets required to compute all features for a row."""
        return self.offsets[-1]

    @property
    def history_types(self) -> dict[str, str]:
        """Name and SQL type of each lag and rolling feature."""
        return {
            **{f"lag_{n}": "bigint" for n in self.lags},
            **{f"rolling_mean_{n}": "double" for n in self.mean_windows},
            **{f"rolling_std_{n}": "double" for n in self.std_windows},
        }

    @property
    def feature_types(self) -> dict[str, str]:
        """Name and SQL type of every feature, in column order."""
        return {
            **dict.fromkeys(CALENDAR_COLUMNS, "int"),
            **self.history_types,
            **dict.fromkeys(CYCLICAL_COLUMNS if self.cyclical else (), "double"),
        }


TRAINING_SPEC = FeatureSpec()
CANDIDATE_SPEC = FeatureSpec(lags=(*TRAINING_SPEC.lags, 24))
ONLINE_SPEC = FeatureSpec(lags=(1, 2, 3, 4, 5, 6, 12, 168))
# Union of the online and candidate features, covering every feature a served model may use.
SERVING_SPEC = FeatureSpec(lags=(*ONLINE_SPEC.lags, 24))
TEN_MINUTE_SPEC = FeatureSpec(
    width=timedelta(minutes=10),
    lags=(1, 2, 3, 6, 12),
    mean_windows=(6,),
    std_windows=(),
    cyclical=False,
)
