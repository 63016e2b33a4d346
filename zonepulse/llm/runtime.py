"""Runtime helpers for running Python on executors and staging intermediate tables in shared storage."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from zonepulse.llm.arrays import split_batches
from zonepulse.session import configured, create_scratch_dir
from zonepulse.sources.files import Location, escape_glob, join

MAX_BROADCAST_ROWS = 2_000_000

# Downstream steps read only the staged table, so its shuffle files can be cleaned up immediately. The
# checksums make Spark retry the whole stage if a retried task partitions its rows differently.
_STAGING_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}

_contexts_with_package = weakref.WeakSet()


class StagingArea:
    """A new folder under ``spark.checkpoint.dir`` for tables that cut lineage and outlive executors.

    It is removed at the end of a ``with`` block, or else when the application ends.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self.folder = create_scratch_dir(spark, purpose)

    def __enter__(self) -> StagingArea:
        return self

    def __exit__(self, *_) -> None:
        Location(self._spark, self.folder).remove()

    def stage(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and return a DataFrame that reads it back."""
        path = join(self.folder, uuid.uuid4().hex)
        with configured(self._spark, _STAGING_SETTINGS):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(escape_glob(path))

    def stage_for_tasks(self, df: DataFrame, partition_col: str) -> str:
        """Write ``df`` as uncompressed Parquet partitioned by ``partition_col`` and return the output path."""
        path = join(self.folder, uuid.uuid4().hex)
        with configured(self._spark, _STAGING_SETTINGS):
            df.write.parquet(path, partitionBy=partition_col, compression="none")
        return path


def stage_result(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` for the lifetime of the application and return the staged table."""
    return StagingArea(df.sparkSession, purpose).stage(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a staged numeric table unless it has too many rows. Array elements count as rows."""
    array_sizes = [
        F.size(field.name)
        for field in df.schema
        if isinstance(field.dataType, ArrayType)
    ]
    n_rows = df.agg(F.sum(sum(array_sizes, F.lit(1)))).first()[0] or 0
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest hash of the unique ``key`` column.

    Filtering first keeps most rows out of the single task that merges the results.
    """
    normalized_hash = F.xxhash64(key) / 2.0**64 + 0.5
    return (
        df.where(normalized_hash * df.count() <= 2 * size + 100)
        .orderBy(normalized_hash, key)
        .limit(size)
    )


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the Python workers, unless it was already provided as an archive via ``--py-files``."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parent.parent
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = join(
        create_scratch_dir(spark, "code"), f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    Location(spark, path).write_bytes(buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_package.add(sc)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Stream each partition's Arrow batches through ``func``, which yields dicts of column name to values."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to batches containing about 1 MB of ``column`` data, or a single larger value."""
    return map_partitions(
        df, lambda batches: map(func, split_batches(batches, column)), schema
    )


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path that a task uses to access the shared location ``uri``."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
