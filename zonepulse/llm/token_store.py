"""Store a corpus as a single stream of token ids for training.

A token store is a directory containing ``shards`` (files in the ``plane_files`` format) and ``manifest`` (a Parquet
table with each shard's ``file``, ``start`` offset in the stream, ``n_ids`` and ``n_docs``). Each task attempt writes
to unique file names and Spark commits the manifest, so files orphaned by a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm.arrays import as_binary, as_lists, find_run_starts, split_batches
from zonepulse.llm.documents import KEY, document_id, document_key, sanitized_text
from zonepulse.llm.plane_files import PlaneReader, PlaneWriter
from zonepulse.llm.runtime import StagingArea, map_partitions, resolve_filesystem
from zonepulse.llm.word_encoder import WordEncoder
from zonepulse.operators.ordering import with_running_totals
from zonepulse.session import get_parallelism
from zonepulse.sources.files import Location, join
from zonepulse.sources.tables import read_table

_MANIFEST_SCHEMA = "file string, start bigint, n_ids bigint, n_docs bigint"
_ENCODE_BATCH_BYTES = 6 << 20
_READ_BATCH_TOKENS = 1 << 20

_get_encoder = lru_cache(maxsize=1)(WordEncoder)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    plane_bits: int = 8,
    chunk_ids: int = 1 << 16,
    shard_ids: int = 1 << 25,
) -> None:
    """Tokenize each document, append ``end_id``, and write the ids in corpus order to a new store at ``path``.

    ``plane_bits`` is 8 for byte planes or 1 for bit planes. Documents never span shards, and a shard is closed soon
    after it reaches ``shard_ids`` ids. Null or empty text produces only ``end_id``, and long text is not truncated.
    Null document ids sort last, ties are broken as described in the ``documents`` module, and duplicate rows are
    kept. Other columns are ignored, and empty input produces an empty store.
    """
    if plane_bits not in (1, 8) or chunk_ids < 1 or not 0 <= end_id < 2**31:
        raise ValueError(
            "plane_bits must be 1 or 8, chunk_ids positive, and end_id from 0 to 2**31 - 1."
        )
    spark = docs.sparkSession
    if Location(spark, join(path, "manifest")).exists():
        raise FileExistsError(f"There is a token store at {path} already.")
    shards_location = Location(spark, join(path, "shards"))
    shards_location.make_folder()
    shards_uri = shards_location.full_name
    broadcast_tokenizer = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        fs, shards_dir = resolve_filesystem(shards_uri)
        partition_id = TaskContext.get().partitionId()
        encoded_batches = _encode_batches(batches, broadcast_tokenizer.value, end_id)
        for part, first_batch in enumerate(encoded_batches):
            file_name = f"{partition_id:06d}-{part:04d}-{uuid.uuid4().hex}.ids"
            with fs.open_output_stream(join(shards_dir, file_name)) as stream:
                writer = PlaneWriter(stream, plane_bits, chunk_ids)
                for encoded_batch in chain([first_batch], encoded_batches):
                    writer.append(*encoded_batch)
                    if writer.n_ids >= shard_ids:
                        break
                writer.finish()
            yield {
                "block": [partition_id],
                "part": [part],
                "file": [file_name],
                "n_ids": [writer.n_ids],
                "n_docs": [writer.n_docs],
            }

    partitioned_docs = docs.select(
        *document_key(), document_id(), sanitized_text()
    ).repartitionByRange(*KEY)
    sorted_docs = partitioned_docs.sortWithinPartitions(*KEY).select("doc_id", "text")
    with StagingArea(spark, "shards") as staging:
        schema = "block int, part int, file string, n_ids bigint, n_docs bigint"
        shard_stats = staging.stage(map_partitions(sorted_docs, write_shards, schema))
        shard_offsets = with_running_totals(shard_stats, ["part"], {"end": "n_ids"})
        manifest = shard_offsets.select(
            "file", (F.col("end") - F.col("n_ids")).alias("start"), "n_ids", "n_docs"
        )
        manifest.hint("rebalance").write.parquet(join(path, "manifest"))


def _encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[tuple]:
    for batch in split_batches(batches, "text", _ENCODE_BATCH_BYTES):
        ids, offsets = _get_encoder(tokenizer_json).encode(batch["text"])
        yield batch["doc_id"].to_pylist(), np.insert(ids, offsets[1:], end_id), np.diff(
            offsets
        ) + 1


def read_token_store(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Return one row per stored document with ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` includes the end id. It is an array, or a binary of little-endian 32-bit integers if ``packed``.
    """
    shards_uri = Location(spark, join(path, "shards")).full_name

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        fs, shards_dir = resolve_filesystem(shards_uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(join(shards_dir, shard["file"])) as file:
                yield from _read_shard_documents(
                    PlaneReader(file), shard["start"], packed
                )

    manifest = read_table(spark, join(path, "manifest"), _MANIFEST_SCHEMA).repartition(
        get_parallelism(spark)
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return map_partitions(manifest, read_shards, schema)


def _read_shard_documents(
    reader: PlaneReader, shard_start: int, packed: bool
) -> Iterator[dict]:
    for start, end in pairwise(
        [
            *find_run_starts(reader.offsets[:-1] // _READ_BATCH_TOKENS),
            len(reader.doc_ids),
        ]
    ):
        offsets = reader.offsets[start : end + 1]
        ids = reader.read(offsets[0], offsets[-1]).view("<i4")
        yield {
            "doc_id": reader.doc_ids[start:end],
            "start": shard_start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "token_ids": (as_binary if packed else as_lists)(ids, offsets - offsets[0]),
        }
