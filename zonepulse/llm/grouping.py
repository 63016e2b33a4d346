"""Skew-tolerant grouping for data in which most keys are unique and a few are hot."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonepulse.llm.arrays import (
    as_binary,
    to_byte_buffer,
    column_to_numpy,
    find_run_starts,
)
from zonepulse.llm.runtime import map_partitions
from zonepulse.session import get_parallelism

ENTRIES_PER_BUCKET = 1 << 19
FAN_OUT = 1 << 14
BLOCK_BYTES = 1 << 21
BLOCK_ROWS = 1 << 11

Entries = dict[str, np.ndarray]
GroupFunction = Callable[[pa.RecordBatch, np.ndarray], dict]


def _batches_to_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
    return (
        {name: column_to_numpy(batch, name) for name in batch.schema.names}
        for batch in batches
    )


def find_duplicate_key_entries(
    rows: DataFrame,
    schema: str,
    n_entries: int,
    extract: Callable[
        [Iterator[pa.RecordBatch]], Iterable[Entries]
    ] = _batches_to_entries,
) -> DataFrame:
    """Return the entries whose 64-bit ``key`` occurs more than once. ``n_entries`` is the estimated input total.

    Entries are the rows themselves or the output of ``extract``; ``schema`` must have only numeric columns.
    They are shuffled as packed arrays, one per hash bucket, which is much cheaper than one row per entry.
    A key that repeats within a batch is a known duplicate, so only one of its entries goes to the key's
    bucket and the rest are spread across buckets. This prevents skew from hot keys.
    With more than ``FAN_OUT`` buckets the arrays would be too small, so the shuffle runs in multiple stages.
    """
    dtypes = {
        field.name: field.type.to_pandas_dtype()
        for field in to_arrow_schema(StructType.fromDDL(schema))
    }
    packed_dtypes = dtypes | {"known": np.bool_}
    n_buckets = max(
        4 * get_parallelism(rows.sparkSession), n_entries // ENTRIES_PER_BUCKET
    )
    packed_schema = ", ".join(
        ["bucket bigint", *(f"{name} binary" for name in packed_dtypes)]
    )
    strides = [1]
    while strides[0] * FAN_OUT < n_buckets:
        strides.insert(0, strides[0] * FAN_OUT)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            _pack_buckets(entries, n_buckets, strides[0])
            for entries in _unpack_buckets(extract(batches), dtypes)
        )

    def unpack(bucket: pa.Table) -> Entries:
        return {
            name: to_byte_buffer(bucket[name].combine_chunks())[0].view(dtype)
            for name, dtype in packed_dtypes.items()
        }

    def make_rebucket_fn(stride: int) -> Callable[[pa.Table], pa.Table]:
        return lambda bucket: pa.table(_pack_buckets(unpack(bucket), n_buckets, stride))

    def keep_duplicates(bucket: pa.Table) -> pa.Table:
        entries = unpack(bucket)
        is_duplicate = entries.pop("known") | _duplicate_key_masks(entries["key"])[0]
        return pa.table(
            {name: values[is_duplicate] for name, values in entries.items()}
        )

    packed = map_partitions(rows, pack, packed_schema)
    for stride in strides[1:]:
        packed = packed.groupBy("bucket").applyInArrow(
            make_rebucket_fn(stride), packed_schema
        )
    return packed.groupBy("bucket").applyInArrow(keep_duplicates, schema)


def _pack_buckets(entries: Entries, n_buckets: int, stride: int) -> dict:
    """Pack entries into one row per bucket, routing each key to one of the ``stride`` buckets around its final one."""
    is_duplicate, is_extra_copy = _duplicate_key_masks(entries["key"])
    entries = entries | {"known": is_duplicate | entries.get("known", False)}
    salt = int(entries["key"].sum()) % (n_buckets * stride)
    bucket = entries["key"] % n_buckets // stride * stride + salt % stride
    bucket[is_extra_copy] = (
        salt + np.arange(np.count_nonzero(is_extra_copy)) % FAN_OUT
    ) % n_buckets
    order = np.argsort(
        bucket.astype(np.min_scalar_type(n_buckets + stride)), kind="stable"
    )
    starts = find_run_starts(bucket[order])
    offsets = np.append(starts, len(order))
    return {"bucket": bucket[order[starts]]} | {
        name: as_binary(values[order], offsets) for name, values in entries.items()
    }


def _unpack_buckets(chunks: Iterable[Entries], dtypes: dict) -> Iterator[Entries]:
    def concat_buffer() -> Entries:
        return {
            name: np.concatenate([chunk[name] for chunk in buffer]).astype(dtype)
            for name, dtype in dtypes.items()
        }

    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk["key"])
        if n_buffered >= ENTRIES_PER_BUCKET:
            yield concat_buffer()
            buffer, n_buffered = [], 0
    if n_buffered:
        yield concat_buffer()


def _duplicate_key_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all entries with a duplicate key, and the same entries excluding one per key."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    ties = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    is_extra_copy = np.zeros(len(keys), bool)
    is_extra_copy[order[ties + 1]] = True
    is_duplicate = is_extra_copy.copy()
    is_duplicate[order[ties]] = True
    return is_duplicate, is_extra_copy


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    spread_by: Sequence[str],
    **aggs: tuple[Callable[..., Column], Column | str],
) -> DataFrame:
    """Add per-``key`` aggregates to each row. Each is given as a pair of ``sum``, ``min`` or ``max`` and its input.

    A window, or a join with the plain aggregate, would send all rows of a hot key to one task. Instead, rows
    are salted by the ``spread_by`` columns, and only one partial aggregate per salt is combined for each key.
    """
    salted = rows.withColumn(
        "salt", F.pmod(F.hash(*spread_by), F.lit(get_parallelism(rows.sparkSession)))
    )
    partial_aggs = salted.groupBy(key, "salt").agg(
        *(agg_fn(col).alias(name) for name, (agg_fn, col) in aggs.items())
    )
    final_aggs = {
        name: agg_fn(name).over(Window.partitionBy(key))
        for name, (agg_fn, _) in aggs.items()
    }
    return salted.join(partial_aggs.withColumns(final_aggs), [key, "salt"]).drop("salt")


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: GroupFunction,
    schema: str,
) -> DataFrame:
    """Call ``func(batch, offsets)`` on batches of complete groups. The caller must keep each group small.

    Unlike ``applyInArrow``, this handles thousands of tiny groups in one call. The ``keys`` must be numeric.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        carryover = []
        for input_batch in batches:
            batch = pa.concat_batches([*carryover, input_batch])
            starts = find_run_starts(*(column_to_numpy(batch, key) for key in keys))
            if len(starts) > 1:
                yield func(batch.slice(0, starts[-1]), starts)
            carryover = [batch.slice(starts[-1])]
        for batch in carryover:
            yield func(batch, np.array([0, batch.num_rows]))

    return map_partitions(
        rows.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_partition,
        schema,
    )


def compare_in_tiles(
    members: DataFrame,
    contents: DataFrame,
    id_cols: Sequence[str],
    compare: GroupFunction,
    schema: str,
) -> DataFrame:
    """Compare each ``active`` member of a ``group`` with all other members, in tasks of bounded size.

    ``members`` must also have ``id_cols``, the join key for ``contents``, and the content size as ``weight``.
    Large groups are salted into blocks, and each tile holds two blocks. Rows in a tile are sorted by
    ``id_cols``, and each should be compared with the rows whose ``block`` equals its ``partner``.
    Pairs are never shuffled: ``compare`` filters them within the task and returns only the matches.
    """
    row_bytes = F.greatest("weight", F.lit(BLOCK_BYTES // BLOCK_ROWS))
    is_active = F.col("active")
    size_aggs = {
        "active_blocks": (F.sum, F.when(is_active, row_bytes)),
        "passive_blocks": (F.sum, F.when(~is_active, row_bytes)),
    }
    with_block_counts = (
        with_group_aggregates(
            members, "group", id_cols, **size_aggs, n_members=(F.sum, F.lit(1))
        )
        .withColumns({name: F.ceil(F.col(name) / BLOCK_BYTES) for name in size_aggs})
        .where("active_blocks > 0 AND n_members > 1")
    )
    n_blocks = F.when(is_active, F.col("active_blocks")).otherwise(
        F.col("passive_blocks")
    )
    block = F.pmod(F.xxhash64(*id_cols), n_blocks)
    n_partners = F.when(
        is_active, F.greatest("active_blocks", "passive_blocks")
    ).otherwise(F.col("active_blocks"))
    tiled = (
        with_block_counts.select(
            *members.columns, block.alias("block"), n_partners.alias("partner")
        )
        .join(contents, list(id_cols))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("partner") - 1)))
        .withColumn(
            "tile",
            F.shiftleft(F.least("block", "partner"), 32)
            + F.greatest("block", "partner"),
        )
    )
    return map_groups(tiled, ["group", "tile"], id_cols, compare, schema)
