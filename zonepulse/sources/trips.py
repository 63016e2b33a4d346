"""Read folders of monthly trip files.

A folder contains either the individual files or a single packed table whose ``source_file``
column identifies each row's original file. Both layouts return ``source_file, pickup_time, zone_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse import schemas
from zonepulse.functions.filenames import TRIP_FILE_GLOB, is_trip_file
from zonepulse.session import create_summary_df
from zonepulse.sources.files import Location, escape_glob, join
from zonepulse.sources.tables import read_table, read_table_stream


@dataclass(frozen=True)
class PackedTripLayout:
    """Paths of a packed trip table and its optional file listing, relative to the trip folder."""

    rows: str
    listing: str | None = None


TRAINING_TRIPS = PackedTripLayout("trips.parquet", listing="trip_files.parquet")
RECENT_TRIPS = PackedTripLayout("recent_trips.parquet")


@dataclass(frozen=True)
class TripFiles:
    """File ``names`` (including empty files) and trip ``rows`` read from the ``origin`` path."""

    origin: str
    names: DataFrame
    rows: DataFrame

    def require_any(self) -> None:
        if self.names.filter(is_trip_file(F.col("file_name"))).isEmpty():
            raise _no_trip_files_error(self.origin)


def open_trip_folder(
    spark: SparkSession, folder: str, layout: PackedTripLayout = TRAINING_TRIPS
) -> TripFiles:
    """Load trips from the packed table in ``folder``, falling back to the monthly files."""
    if Location(spark, join(folder, layout.rows)).exists():
        return _open_packed_table(spark, folder, layout)
    location = Location(spark, folder)
    paths = location.glob(TRIP_FILE_GLOB)
    if not paths:
        raise _no_trip_files_error(folder)
    listing_df = create_summary_df(
        spark,
        [{"file_name": path.rpartition("/")[2]} for path in paths],
        schemas.FILE_LISTING,
    )
    trips_df = spark.read.schema(schemas.TRIP_FILE).parquet(*map(escape_glob, paths))
    return TripFiles(location.full_name, listing_df, _with_source_file(trips_df))


def read_trip_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    layout: PackedTripLayout = TRAINING_TRIPS,
) -> DataFrame:
    """Read the trips in ``folder`` as a stream, ingesting each file once as it arrives."""
    packed_path = join(folder, layout.rows)
    if Location(spark, packed_path).exists():
        return _rename_trip_columns(
            read_table_stream(spark, packed_path, schemas.PACKED_TRIPS, files_per_batch)
        )
    return _with_source_file(
        read_table_stream(
            spark, folder, schemas.TRIP_FILE, files_per_batch, TRIP_FILE_GLOB
        )
    )


def _open_packed_table(
    spark: SparkSession, folder: str, layout: PackedTripLayout
) -> TripFiles:
    path = join(folder, layout.rows)
    trips_df = _rename_trip_columns(read_table(spark, path, schemas.PACKED_TRIPS))
    if layout.listing:
        listing_df = read_table(
            spark, join(folder, layout.listing), schemas.FILE_LISTING
        )
    else:
        listing_df = trips_df.select(F.col("source_file").alias("file_name")).distinct()
    return TripFiles(Location(spark, path).full_name, listing_df, trips_df)


def _rename_trip_columns(df: DataFrame) -> DataFrame:
    return df.toDF("source_file", "pickup_time", "zone_id")


def _with_source_file(df: DataFrame) -> DataFrame:
    # File names are percent-encoded, but "+" is literal. Decoding is expensive, so only decode names containing "%".
    file_name = F.col("_metadata.file_name")
    decoded_name = F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B")))
    return _rename_trip_columns(
        df.select(
            F.when(file_name.contains("%"), decoded_name).otherwise(file_name), "*"
        )
    )


def _no_trip_files_error(path: str) -> FileNotFoundError:
    return FileNotFoundError(f"There are no files named {TRIP_FILE_GLOB} in {path}.")
