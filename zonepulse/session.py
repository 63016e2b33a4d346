"""SparkSession creation, configuration and utilities."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonepulse.sources.files import Location, join

T = TypeVar("T")

# These settings avoid repeated codegen compilation and call-site capture. They do not affect results.
SESSION_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(app_name: str = "zonepulse") -> SparkSession:
    """Get or create a session for the CLI. Master, memory and partitions are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle partitions if set, otherwise the default parallelism."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None) or ""
    return (
        int(shuffle_partitions)
        if shuffle_partitions.isdigit()
        else spark.sparkContext.defaultParallelism
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory accessible to all executors. It is deleted when the application exits."""
    scratch_dir = join(
        _ensure_checkpoint_dir(spark), f"zonepulse-{purpose}-{uuid.uuid4().hex}"
    )
    Location(spark, scratch_dir).make_temporary_folder()
    return scratch_dir


def _ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, also setting it on the SparkContext if unset.

    MLlib needs it there to truncate lineage during long training runs.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="zonepulse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_summary_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of summary rows, such as one per fitted model."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
