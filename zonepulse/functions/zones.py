"""Column expressions for validating and parsing zone IDs and building display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonepulse.spec import FIRST_ZONE, LAST_ZONE


def is_city_zone() -> Column:
    return F.col("zone_id").between(FIRST_ZONE, LAST_ZONE)


def parse_zone_list(text: Column) -> Column:
    """The ids in comma-separated ``text``, in order. A bad token makes its id, or the whole list, null.

    A token is an integer that may have white space around it, a sign and leading zeros.
    """
    return F.when(
        text.rlike(r"\A[-+,\d\s]*+\z"), F.split(text, ",").try_cast("array<bigint>")
    )


def null_if_empty(col_name: str) -> Column:
    return F.nullif(F.col(col_name), F.lit(""))


def short_label() -> Column:
    """Return the zone name, falling back to the zone ID if it is missing."""
    return F.coalesce(
        null_if_empty("zone_name"), F.col("zone_id").cast("string")
    ).alias("label")


def full_label() -> Column:
    """Return ``Name (Borough)``, falling back to the zone ID if either part is missing."""
    label = F.concat(
        null_if_empty("zone_name"), F.lit(" ("), null_if_empty("borough"), F.lit(")")
    )
    return F.coalesce(label, F.col("zone_id").cast("string")).alias("label")
