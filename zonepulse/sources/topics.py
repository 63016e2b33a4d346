"""Read and write the trip topic, backed by either Kafka or a folder of Parquet files.

A Kafka topic is addressed as ``kafka://host:port/topic`` and requires Spark's Kafka connector.
Any other value is treated as a path. Both backends return ``seq, received_at, payload``.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse import schemas
from zonepulse.functions.wallclock import bucket_start
from zonepulse.session import get_parallelism, create_scratch_dir
from zonepulse.sources.files import Location, join
from zonepulse.sources.tables import read_table, read_table_stream, write_table

KAFKA_SCHEME = "kafka://"
MAX_KAFKA_PARTITIONS = 2**14
KAFKA_BATCH_SIZE = 30_000_000
BATCH_BYTES_PER_TASK = 1 << 26

# Spark readers use this log to find committed files. Every tenth log file is a compaction of all entries.
COMMIT_LOG_DIR = "_spark_metadata"
LOG_COMPACT_INTERVAL = 10
_ADD_FILE_ENTRY_DEFAULTS = {
    "isDir": False,
    "blockReplication": 1,
    "blockSize": 1 << 27,
    "action": "add",
}


def read_messages(spark: SparkSession, topic: str) -> DataFrame:
    """Read all messages retained in the topic as a batch DataFrame."""
    if topic.startswith(KAFKA_SCHEME):
        return from_kafka_records(
            spark.read.format("kafka")
            .options(**_kafka_source_options(spark, topic))
            .load()
        )
    return read_table(spark, topic, schemas.MESSAGES)


def read_message_stream(
    spark: SparkSession, topic: str, batch_size: int | None = None
) -> DataFrame:
    """Read the topic as a stream, starting from the earliest message.

    ``batch_size`` limits each micro-batch, in messages for Kafka and in files for a folder. A default limit
    applies only when ordering is known, since externally written files may have arbitrary modification times.
    """
    if not topic.startswith(KAFKA_SCHEME):
        is_ordered = Location(spark, join(topic, COMMIT_LOG_DIR)).exists()
        max_bytes = (
            BATCH_BYTES_PER_TASK * get_parallelism(spark) if is_ordered else None
        )
        return read_table_stream(
            spark, topic, schemas.MESSAGES, batch_size, bytes_per_batch=max_bytes
        )
    reader = spark.readStream.format("kafka").options(
        **_kafka_source_options(spark, topic)
    )
    return from_kafka_records(
        reader.option("maxOffsetsPerTrigger", batch_size or KAFKA_BATCH_SIZE).load()
    )


def send_messages(messages: DataFrame, topic: str) -> None:
    """Append ``messages`` to the topic. They must be sorted by ``position`` across and within partitions."""
    if topic.startswith(KAFKA_SCHEME):
        _send_to_kafka(messages, topic)
    else:
        _send_to_folder(messages, topic)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    ``seq`` is unique and preserves partition order. Records are keyed by zone, so it also preserves per-zone order.
    """
    return records.select(
        (F.col("offset") * MAX_KAFKA_PARTITIONS + F.col("partition")).alias("seq"),
        F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )


def iter_hourly_kafka_batches(messages: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch of Kafka records per hour, in order, keyed by zone and repartitioned across all tasks.

    Kafka guarantees ordering only per producer, but ordering within an hour does not affect the counts.
    """
    hour_ranges = messages.groupBy(bucket_start(F.col("event_time"))).agg(
        F.min("position"), F.max("position")
    )
    for _, min_position, max_position in sorted(hour_ranges.collect()):
        batch_df = messages.filter(
            F.col("position").between(min_position, max_position)
        ).repartition("position")
        yield batch_df.select(
            F.col("zone_id").cast("string").alias("key"),
            F.col("payload").alias("value"),
        )


def _parse_kafka_address(topic: str) -> tuple[dict[str, str], str]:
    address = urlsplit(topic)
    return {"kafka.bootstrap.servers": address.netloc}, address.path.lstrip("/")


def _kafka_source_options(spark: SparkSession, topic: str) -> dict[str, str]:
    servers, name = _parse_kafka_address(topic)
    return {
        **servers,
        "subscribe": name,
        "startingOffsets": "earliest",
        "minPartitions": str(get_parallelism(spark)),
    }


def _send_to_kafka(messages: DataFrame, topic: str) -> None:
    servers, name = _parse_kafka_address(topic)
    for batch_df in iter_hourly_kafka_batches(
        write_table(
            messages, create_scratch_dir(messages.sparkSession, "publish"), "messages"
        )
    ):
        batch_df.write.format("kafka").options(**servers, topic=name).save()


def _send_to_folder(messages: DataFrame, folder: str) -> None:
    """Write the files in place, then commit them together. Once the log exists, readers see only committed files."""
    spark = messages.sparkSession
    location = Location(messages.sparkSession, folder)
    existing_files = location.data_files()
    if not Location(spark, join(folder, COMMIT_LOG_DIR)).glob("[0-9]*"):
        _commit(spark, folder, existing_files)
    last_seq = (
        read_messages(spark, folder).agg(F.max("seq")).first()[0]
        if existing_files
        else None
    )
    messages.select(
        (F.col("position") + (last_seq or 0)).alias("seq"),
        F.localtimestamp().alias("received_at"),
        "payload",
        "zone_id",
        "event_time",
    ).write.mode("append").parquet(folder)
    all_files = location.data_files()
    new_paths = sorted(
        all_files.keys() - existing_files.keys(), key=lambda path: (len(path), path)
    )
    _commit(spark, folder, {path: all_files[path] for path in new_paths})


def _commit(spark: SparkSession, folder: str, file_sizes: dict[str, int]) -> None:
    """Record files in the commit log, using the format of Spark's file sink.

    Streams process files in order of logged modification time, so the timestamps must be increasing.
    """
    log_dir = Location(spark, join(folder, COMMIT_LOG_DIR))
    log_files = sorted(
        log_dir.glob("[0-9]*"),
        key=lambda path: int(path.rpartition("/")[2].removesuffix(".compact")),
    )
    active_logs = log_files[
        max(len(log_files) // LOG_COMPACT_INTERVAL * LOG_COMPACT_INTERVAL - 1, 0) :
    ]
    old_entries = [
        json.loads(line)
        for path in active_logs
        for line in Location(spark, path).read_bytes().splitlines()[1:]
    ]
    now_ms = max(
        [
            time.time_ns() // 1_000_000,
            *(entry["modificationTime"] + 1 for entry in old_entries),
        ]
    )
    new_entries = [
        {
            "path": path,
            "size": size,
            "modificationTime": now_ms + i,
            **_ADD_FILE_ENTRY_DEFAULTS,
        }
        for i, (path, size) in enumerate(file_sizes.items())
    ]
    should_compact = (len(log_files) + 1) % LOG_COMPACT_INTERVAL == 0
    content = "\n".join(
        [
            "v1",
            *map(
                json.dumps, old_entries + new_entries if should_compact else new_entries
            ),
        ]
    )
    Location(
        spark,
        join(folder, COMMIT_LOG_DIR, f"{len(log_files)}{'.compact' * should_compact}"),
    ).write_bytes(content.encode())
