"""Read the zone lookup table, which maps each zone ID to its borough and name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from zonepulse import schemas
from zonepulse.functions.zones import null_if_empty
from zonepulse.sources.files import escape_glob
from zonepulse.sources.tables import read_table

# CSV header names for the zone ID, borough and zone name.
CSV_COLUMNS = ("LocationID", "Borough", "Zone")

_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read ``zone_id, borough, zone_name`` from a ``.parquet`` table or CSV file. Empty strings become null."""
    if path.rstrip("/").endswith(".parquet"):
        zones = read_table(spark, path, schemas.ZONE_TABLE)
    else:
        zones = _read_csv(spark, escape_glob(path))
    return zones.toDF("zone_id", "borough", "zone_name").withColumns(
        {name: null_if_empty(name) for name in ("borough", "zone_name")}
    )


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone CSV, matching columns by trimmed header name in any order and ignoring extra columns."""
    header = [
        name.strip() for name in spark.read.options(**_CSV_OPTIONS).csv(path).columns
    ]
    if missing_columns := [name for name in CSV_COLUMNS if name not in header]:
        raise ValueError(
            f"The zone list {path} lacks the columns {missing_columns}; it has {header}."
        )
    schema = StructType(
        [
            StructField(name, LongType() if name == CSV_COLUMNS[0] else StringType())
            for name in header
        ]
    )
    zones = spark.read.options(**_CSV_OPTIONS).schema(schema).csv(path)
    return zones.select(*CSV_COLUMNS).filter(F.col(CSV_COLUMNS[0]).isNotNull())
