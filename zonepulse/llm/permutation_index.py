"""Approximate maximum inner product search with a sharded permutation index.

Input DataFrames have ``vec_id`` and ``embedding``; other columns are ignored. A row is excluded if its id or
vector is null, if the vector is zero or has a null or non-finite component, or if its dimension differs from the
most common one among the indexed vectors. Duplicate ids are resolved by keeping the lexicographically smallest vector.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.llm.arrays import (
    as_binary,
    as_lists,
    mix64,
    column_to_numpy,
    lengths_to_offsets,
    concat_ranges,
)
from zonepulse.llm.pivot_files import (
    PivotPostings,
    top_k_inner_products,
    l2_normalize,
    find_nearest_pivots,
    search_shard,
    drop_near_duplicate_vectors,
)
from zonepulse.llm.runtime import (
    StagingArea,
    bounded_sample,
    map_partitions,
    ship_package,
    stage_result,
)

QUERIES_PER_BLOCK = 8_192
# Queries probe the shards of enough pivots to reach this recall on the training sample.
ROUTING_RECALL = 0.98

_SAMPLE_QUERIES = 200
_SAMPLE_NEIGHBOURS = 10
_SHARD_FIELD_DTYPES = {
    "ids": np.int64,
    "vectors": np.float64,
    "offsets": np.int64,
    "rows": np.int32,
    "positions": np.int16,
}
_SHARD_SCHEMA = ", ".join(
    ["shard bigint", *(f"{name} binary" for name in _SHARD_FIELD_DTYPES)]
)
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class PermutationIndex:
    """A DataFrame of ``shards``, plus the small per-pivot metadata used to route queries to them.

    Vectors are ordered by nearest pivot and split into shards of about ``shard_rows`` rows. ``layout`` holds the start
    offset of each pivot's vectors, so a pivot with many vectors spans several shards and those with few share one.
    """

    shards: DataFrame
    pivots: np.ndarray
    layout: np.ndarray
    shard_rows: int
    query_depth: int
    n_probes: int
    cosine_line: np.ndarray

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        n_pivots: int = 2_048,
        depth: int = 64,
        max_sample: int = 8_192,
        shard_rows: int = 8_192,
    ) -> PermutationIndex:
        """Index each vector by its ``depth`` nearest pivots, fitting pivots and routing on ``max_sample`` rows."""
        if min(n_pivots, depth, max_sample, shard_rows) < 1 or depth > 10_000:
            raise ValueError("All sizes must be at least 1, and depth at most 10,000.")
        spark = embeddings.sparkSession
        ship_package(spark)
        with StagingArea(spark, "pivots") as staging:
            dimensions = _most_common_dimension(embeddings)
            vectors = staging.stage(_prepare_vectors(embeddings, dimensions))
            sample_table = bounded_sample(vectors, "vec_id", max_sample).toArrow()
            sample = drop_near_duplicate_vectors(
                l2_normalize(_lists_to_matrix(sample_table["vector"], dimensions))
            )
            pivots = sample[:n_pivots]

            def assign_pivots(batch: pa.RecordBatch) -> dict:
                permutations = find_nearest_pivots(
                    _lists_to_matrix(batch["vector"], dimensions), pivots, depth
                )
                salt = (
                    mix64(column_to_numpy(batch, "vec_id").view(np.uint64)) >> 1
                ).view(np.int64)
                columns = {
                    "order": _matrix_to_lists(permutations),
                    "home": permutations[:, 0],
                    "salt": salt,
                }
                return {"vec_id": batch["vec_id"], "vector": batch["vector"]} | columns

            schema = "vec_id bigint, vector array<double>, order array<int>, home int, salt bigint"
            assigned = staging.stage(
                map_partitions(vectors, partial(map, assign_pivots), schema)
            )
            pivot_sizes = np.zeros(len(pivots), np.int64)
            for pivot_id, size in assigned.groupBy("home").count().collect():
                pivot_sizes[pivot_id] = size
            layout = lengths_to_offsets(pivot_sizes)
            # Pass the offsets as JSON so they reach the JVM in one call rather than one per element.
            offsets = F.from_json(F.lit(str(layout.tolist())), "array<bigint>")
            start = F.get(offsets, F.col("home"))
            end = F.get(offsets, F.col("home") + 1)
            sharded = assigned.withColumn(
                "shard", F.floor((start + F.col("salt") % (end - start)) / shard_rows)
            )
            shards = sharded.groupBy("shard").applyInArrow(
                lambda rows: _pack_shard(rows, len(pivot_sizes)), _SHARD_SCHEMA
            )
            shards = stage_result(shards, "permutation-index")
        n_probes = _estimate_probe_count(sample[n_pivots:], pivots)
        cosine_bound = _fit_cosine_bound(sample, pivots, depth)
        return cls(
            shards, pivots, layout, shard_rows, 2 * depth, n_probes, cosine_bound
        )

    def search(
        self, queries: DataFrame, k: int = 20, rerank_fraction: float = 0.1
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` for the top ``k`` rows found per query.

        In each probed shard, at least ``rerank_fraction`` of the rows, and no fewer than ``10 * k``, are scored
        exactly. A query never matches its own id, and ties are broken by the smaller id. The result is empty if
        there are no valid queries or indexed vectors.
        """
        if k < 1 or not 0 <= rerank_fraction <= 1:
            raise ValueError("k must be at least 1 and rerank_share from 0 to 1.")
        pivots = self.pivots
        query_depth = self.query_depth
        n_probes = self.n_probes
        cosine_bound = self.cosine_line
        dimensions = pivots.shape[1]
        first_shard = self.layout[:-1] // self.shard_rows
        n_shards = np.where(
            np.diff(self.layout) > 0,
            (self.layout[1:] - 1) // self.shard_rows - first_shard + 1,
            0,
        )
        pivot_sizes = np.diff(self.layout)

        def route_queries(batch: pa.RecordBatch) -> dict:
            permutations, shard_ids = [], []
            for vector in _lists_to_matrix(batch["vector"], dimensions):
                permutation = find_nearest_pivots(vector[None], pivots, len(pivots))[0]
                probed = permutation[
                    : max(
                        n_probes,
                        np.searchsorted(np.cumsum(pivot_sizes[permutation]), 10 * k)
                        + 1,
                    )
                ]
                permutations.append(permutation[:query_depth].copy())
                shard_ids.append(
                    np.unique(concat_ranges(first_shard[probed], n_shards[probed]))
                )
            shards = as_lists(
                np.concatenate(shard_ids),
                lengths_to_offsets([len(ids) for ids in shard_ids]),
            )
            columns = {
                "order": _matrix_to_lists(np.stack(permutations)),
                "shard": shards,
            }
            return {"vec_id": batch["vec_id"], "vector": batch["vector"]} | columns

        def search_block(shard: pa.Table, query_block: pa.Table) -> list:
            ids, vectors, postings = _unpack_shard(shard)
            permutations = _lists_to_matrix(
                query_block["order"], min(query_depth, len(pivot_sizes))
            )
            query_rows = list(
                zip(
                    query_block["vec_id"].to_numpy(),
                    _lists_to_matrix(query_block["vector"], dimensions),
                    permutations,
                    strict=True,
                )
            )
            return search_shard(
                ids,
                vectors,
                postings,
                cosine_bound,
                query_rows,
                k,
                max(10 * k, math.ceil(rerank_fraction * len(ids))),
            )

        valid_queries = _prepare_vectors(queries, dimensions).filter(
            F.lit(len(pivots) > 0)
        )
        schema = (
            "vec_id bigint, vector array<double>, order array<int>, shard array<bigint>"
        )
        routed = map_partitions(
            valid_queries, partial(map, route_queries), schema
        ).withColumn("shard", F.explode("shard"))
        return _search_in_blocks(self.shards, routed, queries.count(), search_block, k)


def find_exact_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 8_192
) -> DataFrame:
    """Return the exact top ``k`` by brute force, as ground truth for the recall of ``PermutationIndex.search``."""
    ship_package(embeddings.sparkSession)
    dimensions = _most_common_dimension(embeddings)
    n_shards = embeddings.count() // shard_rows + 1

    def search_block(
        shard: pa.Table, query_block: pa.Table
    ) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        vectors = _lists_to_matrix(shard["vector"], dimensions)
        for query_id, query in zip(
            query_block["vec_id"].to_numpy(),
            _lists_to_matrix(query_block["vector"], dimensions),
            strict=True,
        ):
            rows, scores = top_k_inner_products(vectors, query, k + 1)
            yield ids[rows][ids[rows] != query_id], scores[ids[rows] != query_id]

    shards = _prepare_vectors(embeddings, dimensions).withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards))
    )
    all_shard_ids = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_shards - 1)))
    routed = _prepare_vectors(queries, dimensions).withColumn("shard", all_shard_ids)
    return _search_in_blocks(shards, routed, queries.count(), search_block, k)


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``retrieved``, or 1 if ``exact`` is empty."""
    hits = exact.select("query_id", "vec_id").join(
        retrieved, ["query_id", "vec_id"], "left"
    )
    return hits.agg(
        F.coalesce(F.avg(F.col("rank").isNotNull().cast("double")), F.lit(1.0))
    ).first()[0]


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS vector"
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    return vectors.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _most_common_dimension(embeddings: DataFrame) -> int:
    length_counts = (
        _filter_valid_vectors(embeddings)
        .groupBy(F.size("vector").alias("length"))
        .count()
    )
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    return most_common.length if most_common else 1


def _prepare_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(embeddings).filter(
        F.size("vector") == dimensions
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return as_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _pack_shard(rows: pa.Table, n_pivots: int) -> pa.Table:
    rows = rows.sort_by("vec_id")
    postings = PivotPostings.build(
        pc.list_flatten(rows["order"]).to_numpy().reshape(len(rows), -1), n_pivots
    )
    fields = {
        "ids": rows["vec_id"].to_numpy(),
        "vectors": pc.list_flatten(rows["vector"]).to_numpy(),
        **vars(postings),
    }
    packed = {
        name: as_binary(values, np.array([0, len(values)]))
        for name, values in fields.items()
    }
    return pa.table({"shard": rows["shard"][:1]} | packed)


def _unpack_shard(shard: pa.Table) -> tuple[np.ndarray, np.ndarray, PivotPostings]:
    ids, vectors, *posting_arrays = (
        np.frombuffer(shard[name][0].as_py(), dtype)
        for name, dtype in _SHARD_FIELD_DTYPES.items()
    )
    return ids, vectors.reshape(len(ids), -1), PivotPostings(*posting_arrays)


def _estimate_probe_count(sample: np.ndarray, pivots: np.ndarray) -> int:
    """Estimate how many of its nearest pivots a query must probe to reach ``ROUTING_RECALL``.

    The estimate is conservative because the sample is sparser than the full dataset.
    """
    if len(sample) < _SAMPLE_QUERIES:
        return len(pivots)
    queries = sample[:_SAMPLE_QUERIES]
    neighbours = np.argsort(-queries @ sample.T, axis=1)[:, 1 : _SAMPLE_NEIGHBOURS + 1]
    pivot_ranks = np.argsort(find_nearest_pivots(queries, pivots, len(pivots)), axis=1)
    nearest_pivots = find_nearest_pivots(sample, pivots, 1)[:, 0]
    return (
        int(
            np.quantile(
                np.take_along_axis(pivot_ranks, nearest_pivots[neighbours], axis=1),
                ROUTING_RECALL,
            )
        )
        + 1
    )


def _fit_cosine_bound(sample: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    """Fit an approximate upper bound on cosine similarity as a decreasing linear function of footrule distance.

    Return ``[slope, intercept]``: the least-squares fit on the sample, raised by two residual standard deviations.
    """
    if len(sample) < 2:
        return np.array([0.0, 1.0])
    queries = sample[-_SAMPLE_QUERIES:]
    postings = PivotPostings.build(
        find_nearest_pivots(sample, pivots, depth), len(pivots)
    )
    permutations = find_nearest_pivots(queries, pivots, 2 * depth)
    distances = np.concatenate(
        [postings.footrule(permutation, len(sample)) for permutation in permutations]
    )
    cosines = (queries @ sample.T).ravel()
    centred = distances - distances.mean()
    slope = min(centred @ cosines / max(centred @ centred, 1.0), -1e-12)
    residuals = cosines - slope * distances
    return np.array([slope, residuals.mean() + 2 * residuals.std()])


def _search_in_blocks(
    shards: DataFrame,
    queries: DataFrame,
    n_queries: int,
    search_fn: Callable[[pa.Table, pa.Table], Iterable],
    k: int,
) -> DataFrame:
    """Cogroup each ``shard`` with its queries, one block at a time, and merge the results into a top ``k`` per query."""
    n_blocks = n_queries // QUERIES_PER_BLOCK + 1

    def search_cogroup(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        results = (
            list(search_fn(shard, query_block))
            if len(shard) and len(query_block)
            else []
        )
        return pa.table(
            {
                "query_id": np.repeat(
                    query_block["vec_id"].to_numpy(),
                    [len(ids) for ids, _ in results] or 0,
                ),
                "vec_id": np.concatenate(
                    [np.zeros(0, np.int64), *(ids for ids, _ in results)]
                ),
                "score": np.concatenate(
                    [np.zeros(0), *(scores for _, scores in results)]
                ),
            }
        )

    replicated_shards = shards.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    query_blocks = queries.withColumn(
        "block", F.pmod(F.hash("vec_id"), F.lit(n_blocks))
    )
    candidates = (
        replicated_shards.groupBy("shard", "block")
        .cogroup(query_blocks.groupBy("shard", "block"))
        .applyInArrow(search_cogroup, _RESULT_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
