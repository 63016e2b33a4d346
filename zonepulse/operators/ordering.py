"""Ranking, running totals and joins that avoid partition skew."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.session import get_parallelism
from zonepulse.spec import SEED

N_SALTS = 64
MIN_ROWS_PER_BLOCK = 2000
SAMPLES_PER_BLOCK = 400

# Block ID for state carried over from earlier micro-batches.
SENTINEL_BLOCK_ID = -1


class RangeBlocks:
    """Range partitioner that splits ``rows`` (``n_rows`` in total) into similarly sized blocks by a numeric ``key``.

    Order-dependent work can run on all blocks in parallel and be merged using one summary per block.
    Boundaries are quantiles, so gaps in the key do not matter. They are estimated from a fixed-size
    sample per block and affect only load balancing, never results.
    """

    def __init__(self, rows: DataFrame, key: Column, n_rows: int):
        self._key, self._cuts = key, []
        n_blocks = min(get_parallelism(rows.sparkSession), n_rows // MIN_ROWS_PER_BLOCK)
        if n_blocks > 1:
            sample = rows.sample(SAMPLES_PER_BLOCK * n_blocks / n_rows, SEED).select(
                key.cast("double").alias("key")
            )
            quantiles = [n / n_blocks for n in range(1, n_blocks)]
            self._cuts = sorted(
                set(
                    sample.approxQuantile(
                        "key", quantiles, relativeError=0.02 / n_blocks
                    )
                )
            )
        self.count = len(self._cuts) + 1

    def label(self, rows: DataFrame) -> DataFrame:
        """Add ``block``, the 0-based index of the row's key range."""
        if not self._cuts:
            return rows.withColumn("block", F.lit(0))
        bucketizer = Bucketizer(
            splits=[-math.inf, *self._cuts, math.inf],
            inputCol="block_key",
            outputCol="block",
        )
        labelled = bucketizer.transform(
            rows.withColumn("block_key", self._key.cast("double"))
        )
        return labelled.selectExpr("* EXCEPT (block_key, block)", "int(block) AS block")


def repartition_by_block(rows: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Assign block n to partition n. Hash partitioning would give some tasks several blocks and others none."""
    return rows.repartitionById(
        n_partitions or get_parallelism(rows.sparkSession), "block"
    )


def with_running_totals(
    rows: DataFrame, order_by: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    """Add global running totals. ``totals`` maps each output column to the source column it sums.

    ``rows`` needs a low-cardinality ``block`` column that is non-decreasing in ``order_by`` order.
    Only one row per block is globally sorted and broadcast.
    """
    preceding_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        rows.groupBy("block")
        .agg(*(F.sum(source).alias(name) for name, source in totals.items()))
        .withColumns(
            {
                name: F.coalesce(F.sum(name).over(preceding_blocks), F.lit(0))
                for name in totals
            }
        )
    )
    running_window = (
        Window.partitionBy("block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # An inner join would add a filter to only one side, preventing the two sides from reusing the same input.
    return (
        repartition_by_block(rows)
        .join(F.broadcast(offsets), "block", "left")
        .withColumns(
            {
                name: F.col(name) + F.sum(source).over(running_window)
                for name, source in totals.items()
            }
        )
    )


def global_rank(*order_by: Column | str) -> Column:
    """Return ``rank`` over an unpartitioned window. Use only on bounded tables (a row per zone, input or trial)."""
    return F.row_number().over(Window.orderBy(*order_by)).alias("rank")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with one row per key, salting the join key to handle hot keys.

    Spark broadcasts the lookup if it is small enough. Otherwise both sides are shuffled, and a
    salt hashed from ``spread_by`` distributes a hot key's rows across several tasks.
    """
    salted_rows = rows.withColumn("salt", F.pmod(F.hash(spread_by), F.lit(N_SALTS)))
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(N_SALTS - 1)))
    )
    return salted_rows.join(replicated_lookup, [*keys, "salt"], how).drop("salt")
