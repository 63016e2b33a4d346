"""Exact corpus token statistics, computed from a single histogram of document lengths.

The corpus is tokenized once. The histogram has one row per distinct length, so its size is bounded by about
``sqrt(2 * total_tokens)``, and all other statistics are derived from its suffix sums.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.llm.byte_bpe import broadcast_tokenizer
from zonepulse.llm.documents import sanitized_text
from zonepulse.llm.runtime import map_text_batches, stage_result
from zonepulse.operators.ordering import RangeBlocks, with_running_totals


def compute_length_histogram(docs: DataFrame, rank_file: str) -> DataFrame:
    """Return one row per distinct token length ``n_tokens``, with these columns:

    - ``n_docs``: the number of documents of that length;
    - ``docs_longer``, ``tokens_longer``: the document and token counts of longer documents;
    - ``truncated_total``: the tokens remaining if every document is truncated to that length;
    - ``quantile``: the fraction of documents of that length or shorter;
    - ``total_docs``, ``total_tokens``: totals for the whole corpus.

    All rows are counted, including duplicates, and only ``text`` is read. Null or empty text has length 0,
    long text is tokenized in full, and empty input returns no rows.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, rank_file)

    def count_tokens(batch: pa.RecordBatch) -> dict:
        return {
            "n_tokens": [
                len(tokenizer.value.encode(text)) for text in batch["text"].to_pylist()
            ]
        }

    lengths = map_text_batches(
        docs.select(sanitized_text()), count_tokens, "n_tokens bigint"
    )
    counts = lengths.groupBy("n_tokens").agg(
        F.count("*").alias("n_docs"), F.sum("n_tokens").alias("tokens")
    )
    counts = stage_result(counts, "lengths")
    n_lengths, total_docs, total_tokens = counts.agg(
        F.count("*"), F.sum("n_docs"), F.sum("tokens")
    ).first()

    longest_first = counts.withColumn("order", -F.col("n_tokens"))
    blocks = RangeBlocks(longest_first, F.col("order"), n_lengths).label(longest_first)
    suffix_sums = with_running_totals(
        blocks, ["order"], {"docs_from": "n_docs", "tokens_from": "tokens"}
    ).withColumns(
        {
            "docs_longer": F.col("docs_from") - F.col("n_docs"),
            "tokens_longer": F.col("tokens_from") - F.col("tokens"),
            "total_docs": F.lit(total_docs).cast("bigint"),
            "total_tokens": F.lit(total_tokens).cast("bigint"),
        }
    )
    return suffix_sums.selectExpr(
        "n_tokens",
        "n_docs",
        "docs_longer",
        "tokens_longer",
        "total_tokens - tokens_longer + n_tokens * docs_longer AS truncated_total",
        "(total_docs - docs_longer) / total_docs AS quantile",
        "total_docs",
        "total_tokens",
    )


def compute_length_quantiles(
    histogram: DataFrame, shares: Sequence[float]
) -> DataFrame:
    """For each ``share``, return the smallest length ``n_tokens`` that covers at least that fraction of documents."""
    if not shares or not all(0 <= share <= 1 for share in shares):
        raise ValueError("Give one or more shares from 0 to 1.")
    share = F.col("share")
    exploded = histogram.withColumn(
        "share", F.explode(F.lit(sorted(set(map(float, shares)))))
    )
    # Use decimal arithmetic to avoid floating-point error, so that 7% of 100 documents is exactly 7.
    required_docs = share.cast("decimal(13, 12)") * F.col("total_docs")
    candidates = exploded.filter(
        F.col("total_docs") - F.col("docs_longer") >= required_docs
    )
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def compute_truncation_stats(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_truncated``, ``tokens_lost`` and the remaining ``truncated_total`` for each ``context_limit``."""
    if not limits or min(limits) < 0:
        raise ValueError("Give one or more limits that are not negative.")
    limit = F.col("context_limit")
    exceeds_limit = F.col("n_tokens") > limit
    # Suffix sums decrease with length, so max() picks the sums at the shortest length above the limit.
    docs_over_limit = F.max(
        F.when(exceeds_limit, F.col("docs_longer") + F.col("n_docs")).otherwise(0)
    )
    long_doc_tokens = F.max(
        F.when(
            exceeds_limit, F.col("tokens_longer") + F.col("n_docs") * F.col("n_tokens")
        ).otherwise(0)
    )
    tokens_lost = long_doc_tokens - limit * docs_over_limit
    exploded = histogram.withColumn(
        "context_limit", F.explode(F.lit(sorted(set(limits))).cast("array<bigint>"))
    )
    return exploded.groupBy(limit).agg(
        docs_over_limit.alias("docs_truncated"),
        tokens_lost.alias("tokens_lost"),
        (F.max("total_tokens") - tokens_lost).alias("truncated_total"),
    )
