"""Detect benchmark contamination in documents using only built-in DataFrame functions.

A short item in a long document has a Jaccard similarity near zero, so matching uses containment instead:

1. Items are partitioned by shingle set size, in powers of two. A partition's maximum size bounds how many
   shingles a match can be missing, which sets the length of its MinHash sketches: the k smallest hashes, with k
   slightly above that bound. A document that contains an item therefore always hits the item's sketch.
2. A document's sketch consists of its hashes up to the maximum hash in any item sketch. It is a candidate for an
   item if it meets the partition's minimum size and the number of missing sketch hashes is within the item's limit.
3. Candidates are verified against the actual shingles.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.llm.documents import (
    KEY,
    document_key,
    to_keyed_rows,
    unpack_rows,
    sanitized_text,
)
from zonepulse.llm.runtime import StagingArea, broadcast_if_small, stage_result

MIN_HITS = 3


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.75, n_words: int = 5
) -> DataFrame:
    """Add ``contaminated`` and ``leaks``, the (item_id, containment) of each matched item sorted by id, to ``docs``.

    Words are lowercased runs of letters, marks and digits. Each text becomes a set of distinct shingles of
    ``n_words`` words. A text with fewer words becomes a single shingle, so a very short item only flags texts
    with exactly the same words. An item of ``benchmark`` (``item_id``, ``text``) matches a document that contains
    at least ``threshold`` of its shingles. Items with the same words are deduplicated, keeping the smallest id.

    All rows are returned. Null, empty and wordless texts never match, on either side, and long texts are not
    truncated. Ids do not affect matching, so they may be null or duplicated. Other columns are handled as
    described in ``documents``. An empty benchmark flags nothing, and an empty corpus returns no rows.
    """
    matches = _find_contamination(docs, benchmark, threshold, n_words)
    doc_matches = matches.groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.struct("item_id", "containment"))).alias("leaks")
    )
    joined = to_keyed_rows(docs).join(doc_matches, list(KEY), "left")
    return unpack_rows(
        joined,
        contaminated=F.col("leaks").isNotNull(),
        leaks=F.coalesce("leaks", F.array()),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    n_words: int = 5,
    run_words: int | None = None,
) -> DataFrame:
    """Return ``docs`` without the rows that ``flag_contamination`` flags. The schema is unchanged.

    If ``run_words`` is set, also drop rows that share that many consecutive words with an item of any length.
    """
    flagged_keys = _find_contamination(docs, benchmark, threshold, n_words).select(*KEY)
    if run_words is not None:
        flagged_keys = flagged_keys.unionByName(
            _find_exact_ngram_matches(docs, benchmark, run_words)
        )
    return unpack_rows(
        to_keyed_rows(docs).join(
            broadcast_if_small(flagged_keys), list(KEY), "left_anti"
        )
    )


def _words() -> Column:
    return F.array_remove(
        F.split(F.lower(sanitized_text()), r"[^\p{L}\p{M}\p{N}]+"), ""
    ).alias("words")


def _shingle_starts(n_words: int) -> Column:
    return F.when(
        F.size("words") > 0,
        F.sequence(F.lit(0), F.greatest(F.size("words") - n_words, F.lit(0))),
    )


def _shingle_at(start: Column, n_words: int) -> Column:
    return F.concat_ws(" ", *(F.get("words", start + i) for i in range(n_words)))


def _shingles(n_words: int) -> Column:
    return F.transform(
        _shingle_starts(n_words), lambda start: _shingle_at(start, n_words)
    )


def _max_missing_shingles(size: Column, threshold: Fraction) -> Column:
    """Return how many of ``size`` shingles can be missing while still meeting the containment ``threshold``."""
    return F.call_function(
        "div",
        size.cast("bigint") * (1 - threshold).numerator,
        F.lit((1 - threshold).denominator),
    )


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, threshold: float, n_words: int
) -> DataFrame:
    """Return ``KEY``, ``item_id`` and ``containment`` for each matching (document, item) pair."""
    if not 0 < threshold <= 1 or n_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and n_words at least 1."
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    with StagingArea(docs.sparkSession, "leaks") as staging:
        unique_items = (
            benchmark.groupBy(_words())
            .agg(F.min("item_id").alias("item_id"))
            .filter(F.size("words") > 0)
        )
        items = staging.stage(
            unique_items.select(
                F.monotonically_increasing_id().alias("item"),
                "item_id",
                F.array_distinct(_shingles(n_words)).alias("shingles"),
            )
        )
        candidates = _find_candidates(
            docs, staging.stage(_build_sketch_index(items, exact_threshold)), n_words
        )
        candidate_items = staging.stage(candidates.join(items, "item"))
        return stage_result(
            _verify_candidates(docs, candidate_items, exact_threshold, n_words), "leaks"
        )


def _find_exact_ngram_matches(
    docs: DataFrame, benchmark: DataFrame, run_words: int
) -> DataFrame:
    """Return the ``KEY`` of each document that shares ``run_words`` consecutive words with an item."""
    if run_words < 1:
        raise ValueError("run_words must be at least 1.")

    def explode_ngrams(df: DataFrame) -> DataFrame:
        starts = df.withColumn(
            "start",
            F.explode(F.when(F.size("words") >= run_words, _shingle_starts(run_words))),
        )
        return starts.withColumn(
            "run", _shingle_at(F.col("start"), run_words)
        ).withColumn("hash", F.xxhash64("run"))

    with StagingArea(docs.sparkSession, "runs") as staging:
        item_ngrams = staging.stage(
            explode_ngrams(benchmark.select(_words())).select("hash", "run").distinct()
        )
        hits = explode_ngrams(docs.select(*document_key(), _words())).join(
            broadcast_if_small(item_ngrams.select("hash")), "hash"
        )
        verified = staging.stage(hits.select(*KEY, "run")).join(
            item_ngrams, "run", "left_semi"
        )
        return stage_result(verified.select(*KEY).distinct(), "runs")


def _build_sketch_index(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per ``item`` and sketch ``hash``, with the minimum hits and size a candidate document needs."""
    size = F.size("shingles")
    partition_max = F.pow(2, F.ceil(F.log2(size - 0.25))).cast("bigint")
    partition_min = F.floor(partition_max / 2) + 1
    hashes = F.sort_array(
        F.array_distinct(F.transform("shingles", lambda shingle: F.xxhash64(shingle)))
    )
    sketches = items.select(
        "item",
        F.slice(
            hashes,
            1,
            (_max_missing_shingles(partition_max, threshold) + MIN_HITS).cast("int"),
        ).alias("sketch"),
        _max_missing_shingles(size, threshold).alias("may_lack"),
        (partition_min - _max_missing_shingles(partition_min, threshold)).alias(
            "min_size"
        ),
    )
    min_hits = (F.size("sketch") - F.col("may_lack")).alias("min_hits")
    return sketches.select(
        "item", min_hits, "min_size", F.explode("sketch").alias("hash")
    )


def _find_candidates(docs: DataFrame, index: DataFrame, n_words: int) -> DataFrame:
    """Return candidate (``KEY``, ``item``) pairs. If the index can be broadcast, only the hits are shuffled."""
    max_hash = index.agg(F.max("hash")).first()[0]
    starts = docs.select(*document_key(), _words()).select(
        "*", F.explode(_shingle_starts(n_words)).alias("start")
    )
    sketches = starts.select(
        *KEY,
        F.greatest(F.size("words") - n_words + 1, F.lit(1)).alias("size"),
        F.xxhash64(_shingle_at(F.col("start"), n_words)).alias("hash"),
    ).filter(F.col("hash") <= F.lit(max_hash))
    hits = sketches.join(broadcast_if_small(index), "hash")
    hit_counts = (
        hits.filter("size >= min_size")
        .groupBy(*KEY, "item", "min_hits")
        .agg(F.count_distinct("hash").alias("n"))
    )
    return hit_counts.filter("n >= min_hits").select(*KEY, "item")


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, threshold: Fraction, n_words: int
) -> DataFrame:
    """Filter ``candidates`` by exact containment. Each document is shingled once, however many items it may match."""
    item_shingles = candidates.selectExpr(
        *KEY,
        "item",
        "item_id",
        "size(shingles) AS size",
        "explode(shingles) AS shingle",
    )
    lookup_sets = item_shingles.groupBy(*KEY).agg(
        F.collect_set("shingle").alias("wanted")
    )
    candidate_docs = docs.select(*document_key(), "text").join(
        broadcast_if_small(candidates.select(*KEY)), list(KEY), "left_semi"
    )
    tokenized = candidate_docs.join(lookup_sets, list(KEY)).select(
        *KEY, "wanted", _words()
    )
    shared_shingles = tokenized.select(
        *KEY,
        F.explode(F.array_intersect(_shingles(n_words), "wanted")).alias("shingle"),
    )
    counts = (
        item_shingles.join(shared_shingles, [*KEY, "shingle"], "left_semi")
        .groupBy(*KEY, "item", "item_id", "size")
        .count()
    )
    matches = counts.filter(
        F.col("size") - F.col("count")
        <= _max_missing_shingles(F.col("size"), threshold)
    )
    return matches.select(
        *KEY, "item_id", (F.col("count") / F.col("size")).alias("containment")
    )
