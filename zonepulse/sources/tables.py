"""Readers and writers for plain Parquet tables: inputs, intermediate tables and reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from zonepulse import schemas
from zonepulse.session import get_parallelism
from zonepulse.sources.files import Location, escape_glob, join

_MONTHLY_SORT_COLUMNS = ("month", "zone_id", "time_bucket")


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(escape_glob(path))


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    pattern: str = "",
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, or a directory's files oldest first, optionally filtered by the glob ``pattern``."""
    # With the default maxFileAge, the source would skip new files that have an old modification time.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if Location(spark, path).is_file():
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path, _, file_name = (path if "/" in path else f"./{path}").rpartition("/")
        pattern = f"{{{escape_glob(file_name)}}}"
    return reader.parquet(join(escape_glob(path), pattern))


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table ``name`` in ``folder`` with ``df`` and return the stored table."""
    path = join(folder, name)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


@dataclass(frozen=True)
class MonthlyTable:
    """A table with one row per zone and hour, partitioned by month and sorted by zone and hour.

    A month has at most 263 x 744 rows regardless of trip volume, so one file per partition is enough.
    """

    name: str
    schema: str
    made_by: str

    def path(self, folder: str) -> str:
        return join(folder, self.name)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table at ``path``. If it is missing or incomplete, raise an error naming the job to run."""
        self._require(spark, path)
        return read_table(spark, path, self.schema).drop("month")

    def read_all_columns(self, spark: SparkSession, path: str) -> DataFrame:
        """Like ``read``, but infer the schema so that a table with extra columns can be used instead."""
        self._require(spark, path)
        if not Location(spark, path).has_data():
            return self.read(spark, path)
        return spark.read.parquet(escape_glob(path)).drop("month")

    def _require(self, spark: SparkSession, path: str) -> None:
        if not Location(spark, path).is_complete_table():
            raise FileNotFoundError(
                f"There is no {self.name} table at {path}. Run {self.made_by} first."
            )

    def overwrite(self, df: DataFrame, folder: str, *metrics: Column) -> dict:
        """Overwrite the table and return ``n_rows`` and any aggregate ``metrics`` observed during the write."""
        observation = Observation()
        observed_df = _repartition_by_month(_with_month(df)).observe(
            observation, F.count("*").alias("n_rows"), *metrics
        )
        _write_month_partitions(observed_df, self.path(folder), "static")
        return observation.get

    def upsert(self, df: DataFrame, folder: str) -> None:
        """Upsert ``df`` by zone and hour. Only the affected month partitions are read and rewritten."""
        path = self.path(folder)
        updates_df = _with_month(df)
        existing_df = read_table(
            df.sparkSession, path, f"{self.schema}, month date"
        ).join(updates_df.select("month").distinct(), "month", "left_semi")
        combined_df = updates_df.withColumn("age", F.lit(0)).unionByName(
            existing_df.withColumn("age", F.lit(1))
        )
        dedup_window = Window.partitionBy(*_MONTHLY_SORT_COLUMNS).orderBy("age")
        merged_df = (
            _repartition_by_month(combined_df)
            .withColumn("age", F.row_number().over(dedup_window))
            .filter("age = 1")
        )
        _write_month_partitions(merged_df.drop("age"), path, "dynamic")


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.trunc("time_bucket", "month"))


def _repartition_by_month(df: DataFrame) -> DataFrame:
    return df.repartition(get_parallelism(df.sparkSession), "month")


def _write_month_partitions(df: DataFrame, path: str, overwrite_mode: str) -> None:
    writer = (
        df.sortWithinPartitions(*_MONTHLY_SORT_COLUMNS)
        .write.mode("overwrite")
        .partitionBy("month")
    )
    writer.option("partitionOverwriteMode", overwrite_mode).parquet(path)


HOURLY_TABLE = MonthlyTable("hourly", schemas.HOURLY_SERIES, made_by="'preprocess'")
FEATURE_TABLE = MonthlyTable(
    "features", schemas.FEATURES, made_by="'preprocess' and then 'features'"
)
CANDIDATE_TABLE = MonthlyTable(
    "candidates",
    schemas.CANDIDATE_FEATURES,
    made_by="'preprocess' and then 'candidates'",
)
