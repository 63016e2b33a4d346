"""Column expressions for matching and parsing trip file names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trip files are named yellow_tripdata_YYYY-MM.parquet.
PREFIX = "yellow_tripdata_"
SUFFIX = ".parquet"
TRIP_FILE_GLOB = f"{PREFIX}*{SUFFIX}"


def is_trip_file(file_name: Column) -> Column:
    """Check whether the file name matches ``TRIP_FILE_GLOB``. It need not contain a valid month."""
    return file_name.startswith(PREFIX) & file_name.endswith(SUFFIX)


def parse_file_month(file_name: Column) -> Column:
    """Return the first day of the month in the file name, or null if the month is missing or invalid."""
    month = F.regexp_extract(
        file_name, rf"\A{PREFIX}((?!0000)\d{{4}}-\d\d){re.escape(SUFFIX)}\z", 1
    )
    return month.try_cast("date")
